"""Data-quality and approximate-statistics jobs over the order tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvalue.functions.columns import year_month
from shopvalue.operators import approx, quality
from shopvalue.plans.inputs import clean_lines, orders
from shopvalue.session import work_dir
from shopvalue.sources import tables


def order_line_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = clean_lines(spark, tables_dir, "order_id", "line_total", "total")
    return quality.line_reconciliation(lines, orders(spark, tables_dir, "order_id", "total"))


def order_line_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = tables.read_order_lines(spark, tables_dir, ["line_id", "date_created", "loaded_at"])
    return quality.arrival_lag(raw)


def merge_order_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upserts each order's latest status from the change feed into a table of all orders.

    The table before and after the merge lies in the work folder.
    """
    folder = work_dir(spark, f"order_status/{uuid.uuid4().hex}")
    quality.order_status_table(orders(spark, tables_dir, "order_id", "status")).write.parquet(f"{folder}/0")
    changes = tables.read_status_changes(spark, tables_dir,
                                         ["change_id", "order_id", "status", "changed_at"])
    quality.upsert_status(spark.read.parquet(f"{folder}/0"), changes).write.parquet(f"{folder}/1")
    return quality.current_status(spark.read.parquet(f"{folder}/1"))


def monthly_active_customers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct buyers per month; repeated loads do not change a distinct count."""
    raw = tables.read_order_lines(spark, tables_dir, ["billing_email", "date_created"])
    months = raw.filter(F.col("date_created").isNotNull()).withColumn(
        "year_month", year_month("date_created"))
    return approx.approx_distinct_by(months, "year_month", "billing_email",
                                     name="customers_estimate")


def order_value_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    q = approx.approx_quantiles(orders(spark, tables_dir, "total"), "total", [0.5, 0.9, 0.99],
                                name="order_total")
    return q.select("quantile", F.col("order_total").cast("decimal(18,2)").alias("order_total"))


def customer_ltv_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = tables.read_customer_metrics(spark, tables_dir)
    return approx.approx_quantiles(m, "ltv", [i / 10 for i in range(1, 10)])
