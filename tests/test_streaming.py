"""Streaming jobs give the batch result for any arrival order and survive restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopvalue.operators import clv, cohorts, metrics, quality
from shopvalue.sources import loaders, tables
from shopvalue.streaming import jobs
from shopvalue.streaming.ledger import FOLDED_BATCHES, KeyedLedger, near_keys
from tests.compare import rows_equal, spark_rows
from tests.conftest import data_root


def _arrivals(spark, table: str, order_col: str, parts: int, extra_copies: bool = False):
    """Split a table into files that arrive one after another, in ``order_col`` order."""
    src = os.path.join(data_root(), "sf0.001", f"{table}.parquet")
    df = spark.read.parquet(src)
    if extra_copies:
        df = df.unionByName(df.limit(50))        # exact copies delivered again later
    folder = tempfile.mkdtemp(prefix=f"arrive-{table}-")
    bucket = F.ntile(parts).over(Window.orderBy(order_col))   # small fixture, one partition is fine
    staged = df.withColumn("_part", bucket)
    for p in range(1, parts + 1):
        (staged.filter(F.col("_part") == p).drop("_part").coalesce(1)
         .write.parquet(os.path.join(folder, "stage", f"part{p:02d}")))
    return df, folder


def _release(folder: str, upto: int):
    """Move staged files into the watched folder, as if they had just arrived."""
    landing = os.path.join(folder, "landing")
    os.makedirs(landing, exist_ok=True)
    for p in range(1, upto + 1):
        stage = os.path.join(folder, "stage", f"part{p:02d}")
        if not os.path.isdir(stage):
            continue
        for f in os.listdir(stage):
            if f.endswith(".parquet"):
                os.rename(os.path.join(stage, f), os.path.join(landing, f"p{p:02d}-{f}"))
    return landing


@pytest.fixture(scope="module")
def lines_arrivals(spark):
    return _arrivals(spark, "order_lines", "loaded_at", 4, extra_copies=True)


def test_order_lines_stream_with_restart(spark, lines_arrivals):
    df, folder = lines_arrivals
    out = tempfile.mkdtemp(prefix="stream-lines-")
    landing = _release(folder, 2)
    jobs.stream_order_lines(spark, landing, out, max_files_per_trigger=1)
    landing = _release(folder, 4)               # the job stops; more data arrives; it restarts
    got = jobs.stream_order_lines(spark, landing, out, max_files_per_trigger=1)
    clean, bad = loaders.clean_order_lines(df)
    ok, msg = rows_equal(spark_rows(got), spark_rows(clean))
    assert ok, msg
    ok, msg = rows_equal(spark_rows(jobs.quarantined_lines(spark, out)), spark_rows(bad))
    assert ok, msg
    again = jobs.stream_order_lines(spark, landing, out)   # nothing new: same table
    assert rows_equal(spark_rows(again), spark_rows(clean))[0]


def test_monthly_revenue_stream_counts_each_line_once(spark, lines_arrivals):
    df, folder = lines_arrivals
    out = tempfile.mkdtemp(prefix="stream-revenue-")
    landing = os.path.join(folder, "landing")
    got = jobs.stream_customer_monthly_revenue(spark, landing, out, max_files_per_trigger=1)
    want = clv.customer_monthly_revenue(tables.latest_lines(df))
    ok, msg = rows_equal(spark_rows(got), spark_rows(want))
    assert ok, msg


def test_revenue_stream_moves_a_reloaded_line(spark):
    """A later load of a line with another date moves its total to the new month."""
    schema = tables.ORDER_LINES_SCHEMA
    import datetime as dt
    from decimal import Decimal
    first = [(1, 10, "x", dt.datetime(2024, 1, 5), "p", "n", 1, Decimal("5"), Decimal("5"), dt.datetime(2024, 1, 6))]
    later = [(1, 10, "x", dt.datetime(2024, 2, 5), "p", "n", 1, Decimal("5"), Decimal("7"), dt.datetime(2024, 2, 6))]
    folder = tempfile.mkdtemp(prefix="stream-move-")
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(os.path.join(folder, "a"))
    out = tempfile.mkdtemp(prefix="stream-move-out-")
    jobs.stream_customer_monthly_revenue(spark, os.path.join(folder, "a"), out)
    spark.createDataFrame(later, schema).coalesce(1).write.parquet(os.path.join(folder, "b"))
    for f in os.listdir(os.path.join(folder, "b")):
        if f.endswith(".parquet"):
            os.rename(os.path.join(folder, "b", f), os.path.join(folder, "a", "late-" + f))
    got = spark_rows(jobs.stream_customer_monthly_revenue(spark, os.path.join(folder, "a"), out))
    assert got == [("x", "2024-02", Decimal("7.00"))]


def test_status_stream_ignores_late_and_repeated_events(spark):
    df, folder = _arrivals(spark, "order_status_changes", "received_at", 3, extra_copies=True)
    landing = _release(folder, 3)
    got = jobs.stream_order_status(spark, landing, tempfile.mkdtemp(prefix="stream-status-"),
                                   max_files_per_trigger=1)
    merged = quality.upsert_status(quality.order_status_table(df.limit(0)), df)
    expected = merged.select("order_id", "latest.status", "latest.changed_at", "latest.change_id",
                             F.size("change_ids").cast("bigint").alias("changes"))
    ok, msg = rows_equal(spark_rows(got), spark_rows(expected))
    assert ok, msg


def test_metrics_and_cohort_streams_match_batch(spark):
    df, folder = _arrivals(spark, "order_headers", "order_id", 3)
    landing = _release(folder, 3)
    got = jobs.stream_customer_metrics(spark, landing, tempfile.mkdtemp(prefix="stream-metrics-"),
                                       max_files_per_trigger=1)
    ok, msg = rows_equal(spark_rows(got), spark_rows(metrics.build_customer_metrics(df)))
    assert ok, msg
    cells = jobs.stream_cohort_matrix(spark, landing, tempfile.mkdtemp(prefix="stream-cohorts-"),
                                      max_files_per_trigger=1)
    want = cohorts.build_cohort_matrix(df).select("cohort_month", "month_offset", "customers")
    ok, msg = rows_equal(spark_rows(cells), spark_rows(want))
    assert ok, msg


def test_cohort_stream_moves_customer_on_an_earlier_late_order(spark):
    import datetime as dt
    schema = tables.ORDER_HEADERS_SCHEMA
    row = lambda oid, d: (oid, "x", d, "completed", None, False, None, None)
    folder = tempfile.mkdtemp(prefix="stream-late-")
    spark.createDataFrame([row(1, dt.datetime(2024, 3, 2))], schema).write.parquet(os.path.join(folder, "a"))
    out = tempfile.mkdtemp(prefix="stream-late-out-")
    jobs.stream_cohort_matrix(spark, os.path.join(folder, "a"), out)
    spark.createDataFrame([row(2, dt.datetime(2024, 1, 2))], schema).write.parquet(os.path.join(folder, "b"))
    for f in os.listdir(os.path.join(folder, "b")):
        if f.endswith(".parquet"):
            os.rename(os.path.join(folder, "b", f), os.path.join(folder, "a", "late-" + f))
    got = {(r[0], r[1]): r[2] for r in spark_rows(jobs.stream_cohort_matrix(spark, os.path.join(folder, "a"), out))}
    assert got == {("2024-01", 0): 1, ("2024-01", 1): 0, ("2024-01", 2): 1}


def test_a_long_stream_is_read_from_few_folders(spark):
    """A hundred batches, one of them written twice as after a failure."""
    folder = tempfile.mkdtemp(prefix="ledger-")
    newest = KeyedLedger(spark, os.path.join(folder, "newest"), ["id"])
    sums = KeyedLedger(spark, os.path.join(folder, "sums"), ["id"], sums=["n"])
    for number in [*range(42), *range(41, 100)]:
        batch = spark.createDataFrame([(number % 7, number), (100 + number, number)], "id int, n long").coalesce(1)
        if number % 9 == 0:
            assert number == 0 or {r.id: r.n for r in newest.current(before=number).collect()}[100 + number - 1] == number - 1
        newest.write(batch, number)
        if number < 30:
            sums.write(batch, number)
    assert {r.id: r.n for r in newest.current().collect()} == {**{100 + n: n for n in range(100)}, **{n % 7: n for n in range(100)}}
    assert {r.id: r.n for r in sums.current().filter("id < 7").collect()} == {k: sum(range(k, 30, 7)) for k in range(7)}
    assert max(len(ledger.folders(before)) for ledger in (newest, sums) for before in (None, 40, 41, 99)) <= FOLDED_BATCHES + 2


def test_a_late_key_adds_only_its_neighbourhood(spark):
    arrived = spark.createDataFrame([(5,), *((i,) for i in range(10_000, 10_050))], "id long")
    kept = spark.range(20_000).filter(near_keys(arrived, "id"))
    assert {r.id for r in kept.collect()} == {5, *range(10_000, 10_050)}
    assert near_keys(arrived.limit(0), "id") is None
