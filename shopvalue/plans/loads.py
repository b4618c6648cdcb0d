"""Load jobs over a folder of raw tables, writing clean tables to the work folder.

Every run writes a new version under ``<spark.checkpoint.dir>/shopvalue/clean/<source>/``
(see :func:`shopvalue.session.work_dir`) and returns it.  Loads of different folders, and a
run that fails half way, leave the tables of other runs as they are.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from shopvalue.session import work_dir
from shopvalue.sources import loaders
from shopvalue.sources.tables import table_path


def _version_dir(spark: SparkSession, tables_dir: str) -> str:
    source = hashlib.md5(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_dir(spark, f"clean/{source}/{uuid.uuid4().hex}")


def load_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean order lines (latest load per line, dated), with a quarantine table."""
    version = _version_dir(spark, tables_dir)
    return loaders.load_order_lines(spark, table_path(tables_dir, "order_lines"),
                                    f"{version}/order_lines", f"{version}/order_lines_quarantine")


def load_order_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaders.load_order_headers(spark, table_path(tables_dir, "order_headers"),
                                      f"{_version_dir(spark, tables_dir)}/order_headers")


def load_product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaders.load_product_catalog(spark, table_path(tables_dir, "product_catalog"),
                                        f"{_version_dir(spark, tables_dir)}/product_catalog")
