"""Data-quality views of the order tables: reconciliation, arrival lag and the
status merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopvalue.functions.columns import seconds_between, year_month

DAY_SECONDS = 86400
#: An order's latest change; compares by time, then by id.
LATEST = "struct<changed_at:timestamp_ntz,change_id:bigint,status:string>"


def line_reconciliation(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders without lines, lines without an order, and totals that disagree.

    ``lines`` are clean (one row per ``line_id``).  Lines are reduced per order
    first, so the full outer join pairs one row per order on each side.
    """
    per_order = (lines.groupBy("order_id")
                 .agg(F.count("*").alias("line_count"), F.sum("line_total").alias("line_sum"),
                      F.max("total").alias("line_order_total")))
    head = orders.select("order_id", F.col("total").alias("header_total"),
                         F.lit(True).alias("_in"))
    j = per_order.join(head, "order_id", "full_outer")
    return j.select("order_id", F.coalesce("_in", F.lit(False)).alias("in_headers"),
                    F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
                    F.col("line_sum").cast("decimal(28,2)").alias("line_sum"),
                    "header_total", "line_order_total",
                    (F.col("header_total") == F.col("line_order_total")).alias("total_matches"))


def arrival_lag(raw_lines: DataFrame) -> DataFrame:
    """How late lines arrive after their order was placed, per order month.

    A line arrives with its earliest load; its order time is that copy's.  Returns
    ``year_month, lines, late_lines`` (more than 24 hours late), ``late_share`` and
    ``max_lag_days`` (whole days, rounded down).
    """
    first = (raw_lines.groupBy("line_id")
             .agg(F.min("loaded_at").alias("arrived"),
                  F.min_by("date_created", "loaded_at").alias("placed"))
             .filter(F.col("placed").isNotNull())
             .withColumn("lag", seconds_between("placed", "arrived")))
    return (first.groupBy(year_month("placed").alias("year_month"))
            .agg(F.count("*").alias("lines"),
                 F.count_if(F.col("lag") > DAY_SECONDS).alias("late_lines"),
                 F.floor(F.max("lag") / DAY_SECONDS).cast("bigint").alias("max_lag_days"))
            .select("year_month", "lines", "late_lines",
                    (F.col("late_lines") / F.col("lines")).alias("late_share"), "max_lag_days"))


def order_status_table(orders: DataFrame) -> DataFrame:
    """The order table before any change: one row per order with the status it came with."""
    return orders.select("order_id", F.col("status").alias("header_status"), F.lit(True).alias("in_headers"),
                         F.lit(None).cast(LATEST).alias("latest"), F.array().cast("array<bigint>").alias("change_ids"))


def upsert_status(table: DataFrame, changes: DataFrame) -> DataFrame:
    """``table`` (see :func:`order_status_table`) with ``changes`` merged in by ``order_id``.

    An order keeps the ids of its changes (a handful) and the latest of them, so changes may
    come again, in parts and in any order.  Changes of unknown orders add a row.
    """
    change = F.struct("changed_at", "change_id", "status").cast(LATEST)
    fresh = changes.groupBy("order_id").agg(F.max(change).alias("new"), F.collect_set("change_id").alias("new_ids"))
    none = F.array().cast("array<bigint>")
    return table.join(fresh, "order_id", "full_outer").select(
        "order_id", "header_status", F.coalesce("in_headers", F.lit(False)).alias("in_headers"),
        F.greatest("latest", "new").alias("latest"),
        F.array_sort(F.array_union(F.coalesce("change_ids", none), F.coalesce("new_ids", none))).alias("change_ids"))


def current_status(table: DataFrame) -> DataFrame:
    """Each order's status: that of its latest change, or else the one it came with."""
    return table.select("order_id", F.coalesce("latest.status", "header_status").alias("status"),
                        F.col("latest.changed_at").alias("status_changed_at"), "header_status", "in_headers",
                        F.size("change_ids").cast("bigint").alias("changes"))
