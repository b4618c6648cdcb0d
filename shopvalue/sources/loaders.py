"""Load jobs: validate a raw table and write its clean version.

Each job checks the schema before anything is written, so a failing job leaves
no output.  Outputs are written with ``overwrite``; the clean content depends
only on the input, so running a job again on the same input leaves the table as
it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvalue.sources import tables
from shopvalue.sources.tables import (
    ORDER_HEADERS_SCHEMA,
    ORDER_LINES_SCHEMA,
    PRODUCT_CATALOG_SCHEMA,
    check_columns,
)

QUARANTINE_REASON = "missing date_created"


def _require_unique(df: DataFrame, key: str) -> None:
    repeated = df.groupBy(key).count().filter(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise ValueError(f"{key} {repeated[0][0]!r} occurs {repeated[0][1]} times")


def clean_order_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest copy per ``line_id``, split into clean rows and quarantined rows.

    A line whose latest copy has no ``date_created`` is quarantined with a reason.
    Values are passed through unchanged: no trimming, case folding or Unicode
    normalisation, and zero or negative quantities stay.
    """
    latest = tables.latest_lines(raw.select(*tables.LINE_COLUMNS))
    clean = latest.filter(F.col("date_created").isNotNull())
    quarantine = latest.filter(F.col("date_created").isNull()).withColumn(
        "reason", F.lit(QUARANTINE_REASON))
    return clean, quarantine


def load_order_lines(spark: SparkSession, source: str, target: str, quarantine: str) -> DataFrame:
    """Validate raw order lines at ``source`` and write the clean and quarantine tables.

    Fails, writing nothing, when a column is missing or has another type.  The
    clean table is sorted within its files by ``line_id``, which keeps later
    lookups and merges by line cheap.
    """
    raw = spark.read.parquet(source)
    check_columns(raw, ORDER_LINES_SCHEMA, strict_types=True)
    clean, bad = clean_order_lines(raw)
    clean.sortWithinPartitions("line_id").write.mode("overwrite").parquet(target)
    bad.write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(target)


def load_order_headers(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Validate the order table (columns, unique ``order_id``) and write it unchanged."""
    raw = spark.read.parquet(source)
    check_columns(raw, ORDER_HEADERS_SCHEMA, strict_types=True)
    df = raw.select(*[f.name for f in ORDER_HEADERS_SCHEMA.fields])
    _require_unique(df, "order_id")
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def load_product_catalog(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Validate the product catalog (columns, types, unique slug) and write it unchanged."""
    raw = spark.read.parquet(source)
    check_columns(raw, PRODUCT_CATALOG_SCHEMA, strict_types=True)
    df = raw.select(*[f.name for f in PRODUCT_CATALOG_SCHEMA.fields])
    _require_unique(df, "base_product")
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
