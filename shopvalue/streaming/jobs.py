"""Streaming jobs over the shop's tables.

Every job takes the source location, an output folder (which also holds the
stream's checkpoint) and optionally ``max_files_per_trigger``, runs the stream
with an ``availableNow`` trigger (everything that has arrived, then stop), and
returns the current result table.  Running a job again later processes only
files that arrived since.

State is kept in two ways:

* Spark's state store (RocksDB when configured) where the result is a plain
  streaming aggregate: latest copy per line, latest status per order, metrics per
  customer.  The store does point lookups per key; the updated keys of each
  micro-batch are upserted into a :class:`~shopvalue.streaming.ledger.KeyedLedger`.
* An explicit lookup of earlier state where a change must be undone somewhere
  else (a line that moves to another customer-month, a customer whose first order
  moves to an earlier cohort).  Those jobs write additive deltas per cell.

State grows with the number of keys (lines, orders, customers); no watermark is
used, because late and repeated deliveries have no promised bound.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvalue.functions.columns import month_index, year_month
from shopvalue.operators.cohorts import cohort_grid
from shopvalue.sources import tables
from shopvalue.sources.loaders import QUARANTINE_REASON
from shopvalue.streaming.ledger import KeyedLedger, near_keys, run_to_end


def _reader(spark: SparkSession, schema, source: str, max_files: int | None):
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(source)


def _start(df: DataFrame, out_dir: str, sink, mode: str = "update"):
    q = (df.writeStream.outputMode(mode)
         .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
         .foreachBatch(sink).trigger(availableNow=True).start())
    run_to_end(q)


# ---------------------------------------------------------------- order lines

def _lines_ledger(spark, out_dir):
    return KeyedLedger(spark, os.path.join(out_dir, "lines"), ["line_id"])


def stream_order_lines(spark: SparkSession, source: str, out_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the clean order-line table (latest load per ``line_id``) current.

    Returns the clean table; :func:`quarantined_lines` gives the lines whose
    latest copy has no ``date_created``.
    """
    stream = _reader(spark, tables.ORDER_LINES_SCHEMA, source, max_files_per_trigger)
    values = [c for c in tables.LINE_COLUMNS if c != "line_id"]
    latest = (stream.groupBy("line_id")
              .agg(F.max_by(F.struct(*values), "loaded_at").alias("_l"))
              .select("line_id", *[F.col("_l")[c].alias(c) for c in values]))
    ledger = _lines_ledger(spark, out_dir)
    _start(latest, out_dir, lambda batch, n: ledger.write(batch, n))
    return current_lines(spark, out_dir)


def current_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    cur = _lines_ledger(spark, out_dir).current()
    if cur is None:
        return spark.createDataFrame([], tables.ORDER_LINES_SCHEMA)
    return cur.filter(F.col("date_created").isNotNull()).select(*tables.LINE_COLUMNS)


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    cur = _lines_ledger(spark, out_dir).current()
    if cur is None:
        return spark.createDataFrame([], tables.ORDER_LINES_SCHEMA).withColumn("reason", F.lit(""))
    return (cur.filter(F.col("date_created").isNull()).select(*tables.LINE_COLUMNS)
            .withColumn("reason", F.lit(QUARANTINE_REASON)))


# ---------------------------------------------------- revenue per customer-month

REVENUE_LINE_COLUMNS = ["line_id", "billing_email", "date_created", "total", "loaded_at"]


def _cell(prefix: str = ""):
    email, date = F.col(f"{prefix}billing_email"), F.col(f"{prefix}date_created")
    return email.isNotNull() & date.isNotNull(), email, year_month(date)


def _revenue_ledger(spark, out_dir):
    return KeyedLedger(spark, os.path.join(out_dir, "revenue_deltas"), ["billing_email", "year_month"], sums=["revenue", "lines"])


def stream_customer_monthly_revenue(spark: SparkSession, source: str, out_dir: str,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Revenue per customer and month over distinct lines (latest copy), kept current.

    Per micro-batch: the latest copy of each arriving line is compared with the
    version already applied (looked up in the neighbourhood of the arrived ids, so
    Parquet statistics skip unrelated files).  A line
    that is new or newer adds its total to its cell and, if it replaces an earlier
    version, takes that version's total out of the old cell.  The deltas per cell
    are summed into the revenue table.
    """
    lines = KeyedLedger(spark, os.path.join(out_dir, "lines"), ["line_id"])
    deltas = _revenue_ledger(spark, out_dir)
    stream = _reader(spark, tables.ORDER_LINES_SCHEMA, source, max_files_per_trigger)

    def sink(batch: DataFrame, n: int) -> None:
        arrived = tables.latest_lines(batch.select(*REVENUE_LINE_COLUMNS), REVENUE_LINE_COLUMNS)
        arrived = arrived.persist()
        try:
            near = near_keys(arrived, "line_id")
            if near is None:
                return
            before = lines.current(before=n, only=near)
            if before is None:
                before = arrived.limit(0)
            earlier = before.select("line_id", *[F.col(c).alias(f"p_{c}") for c in REVENUE_LINE_COLUMNS[1:]])
            changed = arrived.join(earlier, "line_id", "left").filter(
                F.col("p_loaded_at").isNull() | (F.col("loaded_at") > F.col("p_loaded_at")))
            changed = changed.persist()
            lines.write(changed.select(*REVENUE_LINE_COLUMNS), n)
            ok_new, email_new, month_new = _cell()
            ok_old, email_old, month_old = _cell("p_")
            plus = changed.filter(ok_new).select(email_new.alias("billing_email"),
                                                 month_new.alias("year_month"),
                                                 F.col("total").alias("revenue"),
                                                 F.lit(1).alias("lines"))
            minus = changed.filter(ok_old & F.col("p_loaded_at").isNotNull()).select(
                email_old.alias("billing_email"), month_old.alias("year_month"),
                (-F.col("p_total")).alias("revenue"), F.lit(-1).alias("lines"))
            cell = (plus.unionByName(minus).groupBy("billing_email", "year_month")
                    .agg(F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines")))
            deltas.write(cell, n)
            changed.unpersist()
        finally:
            arrived.unpersist()

    _start(stream.select(*REVENUE_LINE_COLUMNS), out_dir, sink, mode="append")
    return current_monthly_revenue(spark, out_dir)


def current_monthly_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    cells = _revenue_ledger(spark, out_dir).current()
    if cells is None:
        return spark.createDataFrame([], "billing_email string, year_month string, revenue decimal(28,2)")
    return (cells.filter(F.col("lines") > 0)
            .select("billing_email", "year_month", F.col("revenue").cast("decimal(28,2)").alias("revenue")))


# ------------------------------------------------------------- order status

def stream_order_status(spark: SparkSession, source: str, out_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Each order's current status from the change feed.

    Repeated events are dropped by the state store on ``change_id``; the latest
    change per order (greatest ``changed_at``, ties to the greater ``change_id``)
    is a streaming aggregate, so a late event older than the current one never
    replaces it.
    """
    stream = _reader(spark, tables.STATUS_CHANGES_SCHEMA, source, max_files_per_trigger)
    order = F.struct("changed_at", "change_id")
    status = (stream.dropDuplicates(["change_id"])
              .groupBy("order_id")
              .agg(F.max_by(F.struct("status", "changed_at", "change_id"), order).alias("_l"),
                   F.count("*").alias("changes"))
              .select("order_id", F.col("_l.status").alias("status"),
                      F.col("_l.changed_at").alias("changed_at"),
                      F.col("_l.change_id").alias("change_id"), "changes"))
    ledger = KeyedLedger(spark, os.path.join(out_dir, "status"), ["order_id"])
    _start(status, out_dir, lambda batch, n: ledger.write(batch, n))
    cur = ledger.current()
    if cur is None:
        return spark.createDataFrame([], "order_id bigint, status string, changed_at timestamp_ntz, "
                                         "change_id bigint, changes bigint")
    return cur.select("order_id", "status", "changed_at", "change_id", "changes")


# --------------------------------------------------------- customer metrics

METRIC_SCHEMA = ("billing_email string, ltv double, total_order_count bigint, avg_order_value double, "
                 "avg_time_between_orders double, non_subscription_orders bigint, "
                 "subscription_orders bigint")


def stream_customer_metrics(spark: SparkSession, source: str, out_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-customer metrics, upserted as orders arrive (definitions as in
    :func:`shopvalue.operators.metrics.build_customer_metrics`).

    Every metric is a mergeable aggregate (sums, counts, first and last date), so
    an order arriving out of date order still moves the first and last dates.
    """
    stream = _reader(spark, tables.ORDER_HEADERS_SCHEMA, source, max_files_per_trigger)
    n = F.count("*")
    span = F.datediff(F.to_date(F.max("date_created")), F.to_date(F.min("date_created")))
    agg = (stream.filter(F.col("billing_email").isNotNull())
           .groupBy("billing_email")
           .agg(F.coalesce(F.sum("total").cast("double"), F.lit(0.0)).alias("ltv"),
                n.alias("total_order_count"),
                F.avg(F.col("total").cast("double")).alias("avg_order_value"),
                F.when(n > 1, span / (n - 1)).otherwise(F.lit(0.0)).cast("double")
                .alias("avg_time_between_orders"),
                F.count_if(F.col("is_subscription") == F.lit(False)).alias("non_subscription_orders"),
                F.count_if(F.col("is_subscription")).alias("subscription_orders")))
    ledger = KeyedLedger(spark, os.path.join(out_dir, "metrics"), ["billing_email"])
    _start(agg, out_dir, lambda batch, b: ledger.write(batch, b))
    cur = ledger.current()
    if cur is None:
        return spark.createDataFrame([], METRIC_SCHEMA)
    return cur.select(*[c.split()[0] for c in METRIC_SCHEMA.split(", ")])


# ------------------------------------------------------------ cohort matrix

def stream_cohort_matrix(spark: SparkSession, source: str, out_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The order-based cohort matrix, with only the cells a new order changes rewritten.

    Each customer's state is the set of months with an order (bounded by the
    months the table spans).  Per micro-batch the arriving months are merged into
    the customers' earlier sets; for a customer whose set grew, the old cells
    (old cohort, old months) get -1 and the new ones +1.  An earlier order arriving
    late so moves the customer to the earlier cohort.
    """
    customers = KeyedLedger(spark, os.path.join(out_dir, "customers"), ["billing_email"])
    cells = KeyedLedger(spark, os.path.join(out_dir, "cell_deltas"), ["cohort", "month_offset"], sums=["customers"])
    stream = _reader(spark, tables.ORDER_HEADERS_SCHEMA, source, max_files_per_trigger)

    def sink(batch: DataFrame, n: int) -> None:
        arrived = (batch.filter(F.col("billing_email").isNotNull() & F.col("date_created").isNotNull())
                   .groupBy("billing_email")
                   .agg(F.collect_set(month_index("date_created")).alias("months")))
        before = customers.current(before=n)
        if before is not None:
            prev = before.join(arrived.select("billing_email"), "billing_email", "left_semi") \
                .withColumnRenamed("months", "old")
            merged = arrived.join(prev, "billing_email", "left")
        else:
            merged = arrived.withColumn("old", F.lit(None).cast("array<int>"))
        merged = (merged.withColumn("months", F.array_sort(F.array_union(
            F.coalesce("old", F.array().cast("array<int>")), "months")))
            .filter(F.col("old").isNull() | (F.size("months") > F.size("old")))).persist()
        try:
            customers.write(merged.select("billing_email", "months"), n)
            plus = merged.select(F.array_min("months").alias("cohort"),
                                 F.explode("months").alias("m"), F.lit(1).alias("d"))
            minus = merged.filter(F.col("old").isNotNull()).select(
                F.array_min("old").alias("cohort"), F.explode("old").alias("m"), F.lit(-1).alias("d"))
            delta = (plus.unionByName(minus)
                     .groupBy("cohort", (F.col("m") - F.col("cohort")).alias("month_offset"))
                     .agg(F.sum("d").alias("customers")))
            cells.write(delta.filter(F.col("customers") != 0), n)
        finally:
            merged.unpersist()

    _start(stream.select("billing_email", "date_created"), out_dir, sink, mode="append")
    counts = cells.current()
    if counts is None:
        return spark.createDataFrame([], "cohort_month string, month_offset int, customers bigint")
    return cohort_grid(counts).select("cohort_month", "month_offset", "customers")
