"""Schemas and readers of the shop tables.

The tables live as Parquet in one folder, one file or folder per table named
``<table>.parquet``.  Readers select columns by name so that Catalyst prunes the
scan, and they never collect rows; only the ten-entry product list of the small
product catalog is brought to the driver, because it names output columns.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopvalue.functions.columns import nan_to_null
from shopvalue.sources.catalog import NamedTables

MONEY = T.DecimalType(18, 2)

ORDER_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("billing_email", T.StringType()),
    T.StructField("date_created", T.TimestampNTZType()),
    T.StructField("base_product", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("line_total", MONEY),
    T.StructField("total", MONEY),
    T.StructField("loaded_at", T.TimestampNTZType()),
])
LINE_COLUMNS = [f.name for f in ORDER_LINES_SCHEMA.fields]

ORDER_HEADERS_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("billing_email", T.StringType()),
    T.StructField("date_created", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("total", MONEY),
    T.StructField("is_subscription", T.BooleanType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("customer_note", T.StringType()),
])

STATUS_CHANGES_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("total", MONEY),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

CUSTOMER_METRICS_SCHEMA = T.StructType([
    T.StructField("billing_email", T.StringType()),
    T.StructField("ltv", T.DoubleType()),
    T.StructField("total_order_count", T.LongType()),
    T.StructField("avg_order_value", T.DoubleType()),
    T.StructField("avg_time_between_orders", T.DoubleType()),
    T.StructField("non_subscription_orders", T.LongType()),
    T.StructField("subscription_orders", T.LongType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])
METRIC_COLUMNS = [f.name for f in CUSTOMER_METRICS_SCHEMA.fields[1:-1]]

PRODUCT_CATALOG_SCHEMA = T.StructType([
    T.StructField("base_product", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("unit_price", MONEY),
    T.StructField("in_profile", T.BooleanType()),
    T.StructField("launched_on", T.DateType()),
    T.StructField("discontinued", T.BooleanType()),
])

COHORT_KEY = "cohort_month"


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table in a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str | NamedTables, name: str) -> DataFrame:
    """One table of a folder, or of the catalog where ``tables_dir`` names tables there."""
    if isinstance(tables_dir, NamedTables):
        return tables_dir.read(spark, name)
    return spark.read.parquet(table_path(tables_dir, name))


def check_columns(df: DataFrame, schema: T.StructType, strict_types: bool = True) -> None:
    """Fail when a required column is missing or, with ``strict_types``, has another type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    if strict_types:
        wrong = [f"{f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}"
                 for f in schema.fields if have[f.name] != f.dataType]
        if wrong:
            raise ValueError("columns of the wrong type: " + "; ".join(wrong))


def _conform(df: DataFrame, schema: T.StructType, columns=None) -> DataFrame:
    names = columns or [f.name for f in schema.fields]
    check_columns(df, T.StructType([f for f in schema.fields if f.name in names]), strict_types=False)
    types = {f.name: f.dataType for f in schema.fields}
    return df.select(*[F.col(n).cast(types[n]).alias(n) if n in types else F.col(n) for n in names])


def read_order_lines(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    """Raw order lines as loaded, repeated loads included."""
    return _conform(read_table(spark, tables_dir, "order_lines"), ORDER_LINES_SCHEMA, columns)


def latest_lines(lines: DataFrame, columns=None) -> DataFrame:
    """One row per ``line_id``: the copy with the latest ``loaded_at``.

    Copies that share ``line_id`` and ``loaded_at`` are identical, so ties do not
    matter.  Few lines are loaded twice, so the rows are dealt by ``line_id`` first and
    aggregated once.  Each column has an aggregate of its own: the optimizer drops those
    that a job does not use, and their columns never reach the shuffle.
    """
    wanted = [c for c in (columns or LINE_COLUMNS) if c != "line_id"]
    return (lines.repartition("line_id").groupBy("line_id")
            .agg(*[F.max_by(c, "loaded_at").alias(c) for c in wanted]))


def read_order_headers(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    return _conform(read_table(spark, tables_dir, "order_headers"), ORDER_HEADERS_SCHEMA, columns)


def read_status_changes(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    return _conform(read_table(spark, tables_dir, "order_status_changes"), STATUS_CHANGES_SCHEMA,
                    columns)


def read_customer_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The upstream per-customer metrics, NaN read as NULL and ``updated_at`` dropped."""
    df = _conform(read_table(spark, tables_dir, "customer_metrics"), CUSTOMER_METRICS_SCHEMA)
    out = [F.col("billing_email")]
    for f in CUSTOMER_METRICS_SCHEMA.fields[1:-1]:
        c = F.col(f.name)
        out.append((nan_to_null(c) if isinstance(f.dataType, T.DoubleType) else c).alias(f.name))
    return df.select(*out)


def read_product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _conform(read_table(spark, tables_dir, "product_catalog"), PRODUCT_CATALOG_SCHEMA)


# Column order of the product profile reports: the shop's ten profiled products.
PROFILE_ORDER = ["hibiscus_brew", "ginger_switchel", "brew_mix_6", "starter_crate", "lemon_brew",
                 "classic_brew", "culture_vials", "brew_mix_12", "kefir_plain", "soda_sampler"]


def profiled_products(catalog: DataFrame, order: list[str] | None = None) -> list[str]:
    """Slugs the catalog marks ``in_profile``, in report order.

    The set comes from the catalog; slugs listed in ``order`` (default
    :data:`PROFILE_ORDER`) come first in that order, any other profiled slug after
    them in catalog order.  The catalog is a small fixed dimension table (tens of
    rows), so its product list is collected to name the matrix columns.
    """
    order = PROFILE_ORDER if order is None else order
    rows = (catalog.withColumn("_pos", F.monotonically_increasing_id())
            .filter(F.col("in_profile")).orderBy("_pos").select("base_product").collect())
    slugs = [r[0] for r in rows]
    rank = {p: i for i, p in enumerate(order)}
    return sorted(slugs, key=lambda p: (rank.get(p, len(rank)), slugs.index(p)))


def read_cohort_cells(spark: SparkSession, tables_dir: str, table: str = "cohort_counts",
                      key: str = COHORT_KEY) -> DataFrame:
    """The wide cohort matrix in long form, one row per cohort and month offset.

    The first column is the cohort label; every other column, in table order, is a
    month offset 0, 1, 2, ... whatever its name.  Returns ``cohort_month``,
    ``month_offset``, ``customers`` (NULL cells kept) and ``cohort_size`` (the
    offset-0 cell).  The matrix has one row per acquisition month, so it stays small
    however many customers it counts.
    """
    df = read_table(spark, tables_dir, table)
    return cohort_cells(df, key)


def cohort_cells(wide: DataFrame, key: str = COHORT_KEY) -> DataFrame:
    """Long form of a wide cohort matrix; see :func:`read_cohort_cells`."""
    others = [c for c in wide.columns if c != key]
    if not others:
        raise ValueError("the cohort matrix has no count columns")
    cells: list[Column] = [F.struct(F.lit(i).alias("month_offset"),
                                    F.col(c).cast("bigint").alias("customers"))
                           for i, c in enumerate(others)]
    return (wide.select(F.col(key).cast("string").alias("cohort_month"),
                        F.col(others[0]).cast("bigint").alias("cohort_size"),
                        F.inline(F.array(*cells)))
            .select("cohort_month", F.col("month_offset").cast("int"), "customers", "cohort_size"))
