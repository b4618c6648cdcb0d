"""Inputs shared by the jobs: clean order lines, orders and the product list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopvalue.sources import tables


def clean_lines(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Order lines, one row per ``line_id`` from its latest load, with ``columns``."""
    needed = list(dict.fromkeys(["line_id", *columns, "loaded_at"])) if columns else None
    raw = tables.read_order_lines(spark, tables_dir, needed)
    return tables.latest_lines(raw, list(columns) if columns else None)


def orders(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return tables.read_order_headers(spark, tables_dir, list(columns) if columns else None)


def cohort_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_cohort_cells(spark, tables_dir)


def products(spark: SparkSession, tables_dir: str) -> list[str]:
    return tables.profiled_products(tables.read_product_catalog(spark, tables_dir))
