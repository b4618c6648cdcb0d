"""Streaming jobs run over a folder of tables until every arrived row is read.

Each job keeps its checkpoint and tables under
``<spark.checkpoint.dir>/shopvalue/streams/<job>/<source digest>``, so running it
again resumes where it stopped and gives the same result.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from shopvalue.session import work_dir
from shopvalue.sources.tables import table_path
from shopvalue.streaming import jobs


def stream_source(path: str) -> str:
    """A file-stream location for a table stored as one Parquet file or a folder."""
    if os.path.isfile(path):
        return path[:-1] + f"[{path[-1]}]"   # a one-file glob: file streams need a pattern or folder
    return path


def _out(spark: SparkSession, job: str, tables_dir: str) -> str:
    digest = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:12]
    return work_dir(spark, f"streams/{job}/{digest}")


def stream_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = stream_source(table_path(tables_dir, "order_lines"))
    return jobs.stream_order_lines(spark, src, _out(spark, "order_lines", tables_dir))


def stream_customer_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = stream_source(table_path(tables_dir, "order_lines"))
    return jobs.stream_customer_monthly_revenue(spark, src, _out(spark, "monthly_revenue", tables_dir))


def stream_order_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = stream_source(table_path(tables_dir, "order_status_changes"))
    return jobs.stream_order_status(spark, src, _out(spark, "order_status", tables_dir))


def stream_customer_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = stream_source(table_path(tables_dir, "order_headers"))
    return jobs.stream_customer_metrics(spark, src, _out(spark, "customer_metrics", tables_dir))


def stream_cohort_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = stream_source(table_path(tables_dir, "order_headers"))
    return jobs.stream_cohort_matrix(spark, src, _out(spark, "cohort_matrix", tables_dir))
