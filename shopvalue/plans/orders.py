"""Jobs on what orders bring in after refunds, who placed them and what they hold together."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shopvalue.operators import deciles, orders as ops
from shopvalue.plans.inputs import clean_lines, orders
from shopvalue.session import work_dir
from shopvalue.sources import tables


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_status_changes(spark, tables_dir, ["change_id", "order_id", "status", "total", "changed_at"])


def customer_net_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime revenue per customer without unpaid, cancelled and refunded money."""
    heads = orders(spark, tables_dir, "order_id", "billing_email", "status", "total")
    return ops.customer_net_value(heads, _changes(spark, tables_dir))


def cohort_value_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net revenue that an acquired customer has brought in by each month, per cohort."""
    heads = orders(spark, tables_dir, "order_id", "billing_email", "date_created", "status", "total")
    return ops.cohort_value_curve(heads, _changes(spark, tables_dir))


def merge_customer_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per customer, all spellings of an address together.

    The table from each address as typed to its customer is written to the work folder.
    """
    path = work_dir(spark, f"addresses/{uuid.uuid4().hex}")
    ops.address_table(orders(spark, tables_dir, "billing_email", "date_created", "total")).write.parquet(path)
    return ops.merge_addresses(spark.read.parquet(path))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products sold in the same order, compared with chance."""
    return ops.products_bought_together(clean_lines(spark, tables_dir, "order_id", "base_product"))


def metric_decile_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How customers spread over ten bins of every pair of upstream metrics."""
    return deciles.decile_pairs(tables.read_customer_metrics(spark, tables_dir), tables.METRIC_COLUMNS)
