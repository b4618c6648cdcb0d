"""Lifetime-value jobs and their factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopvalue.operators import clv, cohorts
from shopvalue.plans.inputs import clean_lines, cohort_cells, orders
from shopvalue.sources.catalog import NamedTables
from shopvalue.sources.tables import read_table

LINE_KEYS = ("order_id", "billing_email", "date_created", "total")


def order_lines_with_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines tagged with the ``YYYY-MM`` month of their order."""
    lines = clean_lines(spark, tables_dir, *LINE_KEYS)
    return clv.with_year_month(lines).select("line_id", *LINE_KEYS, "year_month")


def customer_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per customer and month, summing the order total on every line."""
    return clv.customer_monthly_revenue(clean_lines(spark, tables_dir, *LINE_KEYS))


def avg_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clv.avg_monthly_revenue(clean_lines(spark, tables_dir, *LINE_KEYS))


def customer_lifespan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clv.customer_lifespan(orders(spark, tables_dir, "billing_email", "date_created"))


def avg_lifespan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clv.avg_lifespan(orders(spark, tables_dir, "billing_email", "date_created"))


def revenue_per_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clv.revenue_per_purchase(clean_lines(spark, tables_dir, "order_id", "total"))


def purchase_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clv.purchase_frequency(clean_lines(spark, tables_dir, *LINE_KEYS))


def basic_clv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean monthly spend (line grain) times mean lifespan."""
    return clv.basic_clv(clean_lines(spark, tables_dir, *LINE_KEYS),
                         orders(spark, tables_dir, "billing_email", "date_created"))


def basic_clv_order_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basic CLV with each order's total counted once per order."""
    return clv.basic_clv(clean_lines(spark, tables_dir, *LINE_KEYS),
                         orders(spark, tables_dir, "billing_email", "date_created"),
                         revenue_grain="order")


def granular_clv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clv.granular_clv(clean_lines(spark, tables_dir, *LINE_KEYS),
                            orders(spark, tables_dir, "billing_email", "date_created"))


def traditional_clv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean monthly spend times retention over churn, from the upstream cohort matrix."""
    rates = cohorts.retention_overall(cohort_cells(spark, tables_dir))
    return clv.traditional_clv(clean_lines(spark, tables_dir, *LINE_KEYS), rates)


def traditional_clv_from_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traditional CLV with retention from cohorts built out of the order table."""
    cells = cohorts.build_cohort_matrix(orders(spark, tables_dir, "billing_email", "date_created"))
    rates = cohorts.retention_overall(cells)
    return clv.traditional_clv(clean_lines(spark, tables_dir, *LINE_KEYS), rates).select(
        "avg_monthly_revenue", "retention_rate", "churn_rate", "clv")


def clv_from_named_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basic, granular and traditional CLV of a shop whose catalog tables have their own names and columns.

    The folder's ``orders`` and ``lineitem`` are entered in the session's catalog first.
    """
    names = {"order_headers": "clv_orders", "order_lines": "clv_order_items"}
    for table, name in zip(("orders", "lineitem"), names.values()):
        read_table(spark, tables_dir, table).createOrReplaceTempView(name)
    shop = NamedTables(names, {
        "order_headers": {"billing_email": "o_custkey", "order_id": "o_orderkey", "date_created": "o_orderdate", "total": "o_totalprice"},
        "order_lines": {"order_id": "l_orderkey"}})
    return clv.clv_models(shop.read(spark, "order_headers"), shop.read(spark, "order_lines"))


def customer_value_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clv.customer_value_summary(clean_lines(spark, tables_dir, *LINE_KEYS))


def monthly_shop_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clv.monthly_shop_revenue(
        orders(spark, tables_dir, "billing_email", "date_created", "total", "is_subscription"))


def monthly_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct orders per customer and month, zero-filled over every month present."""
    return clv.monthly_order_counts(clean_lines(spark, tables_dir, *LINE_KEYS))


def monthly_order_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct orders per customer, one column per month present, 0 where none."""
    return clv.monthly_order_matrix(clean_lines(spark, tables_dir, *LINE_KEYS))
