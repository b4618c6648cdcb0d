"""Jobs whose tasks must stay small as the tables grow.  All lines here are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shopvalue.operators import forecast, growth

SCHEMA = "order_id bigint, billing_email string, date_created timestamp_ntz, total decimal(18,2), quantity bigint"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_offers_are_not_dealt_by_product(spark, monkeypatch):
    monkeypatch.setattr(growth, "TASK_CUSTOMERS", 1)
    lines = spark.createDataFrame([(c, p) for c, ps in {"a": "xy", "b": "xyz", "c": "x"}.items() for p in ps],
                                  "billing_email string, base_product string")
    catalog = spark.createDataFrame([(p, False) for p in "xyz"], "base_product string, discontinued boolean")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        offers = growth.next_product_offers(lines, catalog)
        customers = plan(offers).split("BroadcastExchange")[0]
        assert "hashpartitioning(billing_email" in customers and "hashpartitioning(x#" not in customers
        assert "SortMergeJoin" not in customers
        assert sorted(map(tuple, offers.select("billing_email", "offer_rank", "base_product").collect())) == [
            ("a", 1, "z"), ("c", 1, "y"), ("c", 2, "z")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def orders(spark):
    day = lambda *d: dt.datetime(2024, *d)
    rows = [(1, "a", day(1, 5), 10, 2), (1, "a", day(1, 5), 10, None), (2, "a", day(2, 3), 5, 1), (2, "a", day(2, 3), 5, 1),
            (3, "a", day(3, 9), 7, 4), (4, "b", day(2, 9), 8, None), (None, "b", day(2, 10), 1, None), (5, None, day(1, 1), 9, 9)]
    return spark.createDataFrame([(o, c, at, Decimal(total), q) for o, c, at, total, q in rows], SCHEMA)


def test_customers_are_summed_without_copies_of_their_lines(spark):
    found = forecast.training_sets(orders(spark), [dt.date(2024, 2, 1), dt.date(2024, 3, 1)])
    steps = plan(found)
    assert "Expand" not in steps and steps.count("Generate") == 1
    assert steps.index("Generate") < steps.index("HashAggregate")  # the plan's last step comes first
    assert sorted(map(tuple, found.select("snapshot", "billing_email", *forecast.FEATURES, "label").collect())) == [
        (dt.date(2024, 2, 1), "a", 27, 1, 20.0, 2.0, 2, 1),
        (dt.date(2024, 3, 1), "a", 27, 2, 30.0, 4 / 3, 4, 1),
        (dt.date(2024, 3, 1), "b", 20, 1, 9.0, None, 0, 0)]
