"""Hand-built fixtures for the semantics that are easy to get wrong.

The addresses and orders below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopvalue.operators import clv, cohorts, forecast, products
from shopvalue.sources.tables import ORDER_LINES_SCHEMA, cohort_cells

T = dt.datetime
LINES = [
    # line_id, order_id, customer, placed, product, quantity, total
    (1, 1, "a", T(2023, 12, 31, 9), "p1", 2, "30"),
    (2, 1, "a", T(2023, 12, 31, 9), "p2", 1, "30"),
    (3, 2, "a", T(2024, 1, 1, 10), "p1", None, "20"),
    (4, 3, "a", T(2024, 2, 10, 12), "p2", 4, "40"),
    (5, 4, "b", T(2024, 1, 15, 8), "other", 5, "10"),
    (6, 5, "b", T(2024, 1, 31, 18), "other", 1, "50"),
    (7, 6, "c", T(2024, 2, 5, 11), "p1", 3, "60"),
    (8, 7, None, T(2024, 1, 20, 14), "p2", 2, "140"),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(lid, oid, cust, ts, prod, "name", q, None, Decimal(tot), ts)
            for lid, oid, cust, ts, prod, q, tot in LINES]
    return spark.createDataFrame(rows, ORDER_LINES_SCHEMA)


@pytest.fixture(scope="module")
def orders(lines):
    return lines.select("order_id", "billing_email", "date_created").distinct()


def one(df):
    return df.first().asDict()


def test_monthly_spend_line_and_order_grain(lines):
    assert one(clv.avg_monthly_revenue(lines))["avg_monthly_revenue"] == pytest.approx(48)
    assert one(clv.avg_monthly_revenue(lines, "order"))["avg_monthly_revenue"] == pytest.approx(42)


def test_lifespan_counts_month_boundaries(orders):
    spans = {r["billing_email"]: r["lifespan_months"] for r in clv.customer_lifespan(orders).collect()}
    assert spans == {"a": 2, "b": 0, "c": 0, None: 0}
    assert one(clv.avg_lifespan(orders))["lifespan_months"] == pytest.approx(0.5)


def test_order_value_frequency_and_clv(lines, orders):
    assert one(clv.revenue_per_purchase(lines))["revenue_per_purchase"] == pytest.approx(50)
    assert one(clv.purchase_frequency(lines))["purchase_frequency"] == pytest.approx(1.2)
    assert one(clv.basic_clv(lines, orders))["clv"] == pytest.approx(24)
    assert one(clv.basic_clv(lines, orders, "order"))["clv"] == pytest.approx(21)
    assert one(clv.granular_clv(lines, orders))["clv"] == pytest.approx(30)


def test_product_matrix_keeps_buyers_of_other_products(lines):
    m = {r["billing_email"]: tuple(r)[1:] for r in products.product_matrix(lines, ["p1", "p2", "p3"]).collect()}
    assert m == {"a": (2, 5, 0), "b": (0, 0, 0), "c": (3, 0, 0), None: (0, 2, 0)}
    stats = {r["feature"]: (r["mean"], r["stddev"]) for r in
             products.column_mean_std(products.product_matrix(lines, ["p1", "p2", "p3"]), ["p1"]).collect()}
    assert stats["p1"][0] == pytest.approx(1.25) and stats["p1"][1] == pytest.approx(1.5)


def test_snapshot_features_lose_the_last_day(lines):
    got = {r["billing_email"]: tuple(r)[1:] for r in forecast.rfm_features(lines, "2024-02-01").collect()}
    assert got == {"a": (31, 2, 80.0, 1.5, 3), "b": (17, 1, 10.0, 5.0, 5)}
    late = {r["billing_email"]: tuple(r)[1:] for r in
            forecast.rfm_features(lines, "2024-02-01", include_last_day=True).collect()}
    assert late["b"] == (1, 2, 60.0, 3.0, 6)


def test_next_month_label_only_for_known_customers(lines):
    labels = {r["billing_email"]: r["label"] for r in forecast.training_set(lines, "2024-02-01").collect()}
    assert labels == {"a": 1, "b": 0}


def test_known_customers_match_null_to_null(lines):
    got = sorted(r["line_id"] for r in forecast.known_customer_lines(lines, "2024-02-01").collect())
    assert got == [1, 2, 3, 4, 5, 6, 8]


@pytest.fixture(scope="module")
def cells(spark):
    wide = spark.createDataFrame([("2022-11", 100, 50, 20), ("2022-12", 50, 10, 0), ("2023-01", 10, 8, None)],
                                 "cohort_month string, m0 bigint, m1 bigint, m2 bigint")
    return cohort_cells(wide)


def test_retention_is_a_mean_of_means(spark, cells):
    by_offset = {r["month_offset"]: r["retention"] for r in cohorts.retention_by_offset(cells).collect()}
    assert by_offset == pytest.approx({1: 0.5, 2: 0.1})
    overall = one(cohorts.retention_overall(cells))
    assert overall["retention_rate"] == pytest.approx(0.3) and overall["churn_rate"] == pytest.approx(0.7)
    report = {r["period"]: r["retention_rate"] for r in
              cohorts.retention_report(spark, cells, ["2021", "2022", "2023"]).collect()}
    assert report["2021"] is None
    assert report["2022"] == pytest.approx(0.225) and report["2023"] == pytest.approx(0.8)
    assert report["overall"] == pytest.approx(0.3)


def test_retention_plus_churn_is_one(cells):
    r = cohorts.retention_matrix(cells).join(cohorts.churn_matrix(cells), ["cohort_month", "month_offset"])
    for row in r.filter(F.col("retention").isNotNull()).collect():
        assert row["retention"] + row["churn"] == pytest.approx(1.0)


def test_zero_cohort_size_gives_null(spark):
    wide = spark.createDataFrame([("2020-01", 0, 0)], "cohort_month string, a bigint, b bigint")
    assert all(r["retention"] is None for r in cohorts.retention_matrix(cohort_cells(wide)).collect())


def test_traditional_clv(lines, cells):
    got = one(clv.traditional_clv(lines, cohorts.retention_overall(cells)))
    assert got["clv"] == pytest.approx(48 * 0.3 / 0.7)
    assert got["retention_pct"] == pytest.approx(30)


def test_cohort_matrix_fill_modes(spark):
    orders = spark.createDataFrame(
        [("x", T(2024, 1, 5)), ("x", T(2024, 3, 1)), ("y", T(2024, 2, 9)), ("z", T(2024, 3, 30)),
         (None, T(2024, 4, 2))],
        "billing_email string, date_created timestamp_ntz")
    got = {(r["cohort_month"], r["month_offset"]): r["customers"]
           for r in cohorts.build_cohort_matrix(orders).collect()}
    assert got == {("2024-01", 0): 1, ("2024-01", 1): 0, ("2024-01", 2): 1,
                   ("2024-02", 0): 1, ("2024-02", 1): 0, ("2024-03", 0): 1}
    sparse = {(r["cohort_month"], r["month_offset"]) for r in
              cohorts.build_cohort_matrix(orders, fill="null").collect()}
    assert sparse == {("2024-01", 0), ("2024-01", 2), ("2024-02", 0), ("2024-03", 0)}
    zero = cohorts.build_cohort_matrix(orders, fill="zero")
    assert zero.count() == 9


def test_split_is_independent_of_partitioning(spark):
    df = spark.range(2000).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("billing_email"))
    a = {r[0]: r[1] for r in forecast.train_test_split(df).collect()}
    b = {r[0]: r[1] for r in forecast.train_test_split(df.repartition(7)).collect()}
    assert a == b
    n_test = sum(v == "test" for v in a.values())
    assert abs(n_test - 500) <= max(20, 3 * 2000 ** 0.5)
