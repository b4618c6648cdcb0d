"""Load jobs validate before writing and are idempotent."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shopvalue.sources import loaders, tables
from tests.compare import rows_equal, spark_rows
from tests.conftest import data_root


def _src(name):
    return os.path.join(data_root(), "sf0.001", f"{name}.parquet")


def test_order_lines_load_quarantines_and_reruns_unchanged(spark):
    out = tempfile.mkdtemp(prefix="load-lines-")
    target, bad = os.path.join(out, "clean"), os.path.join(out, "quarantine")
    first = spark_rows(loaders.load_order_lines(spark, _src("order_lines"), target, bad))
    latest = tables.latest_lines(spark.read.parquet(_src("order_lines")))
    assert len(first) == latest.filter(F.col("date_created").isNotNull()).count()
    assert len({r[0] for r in first}) == len(first)
    q = spark.read.parquet(bad)
    assert q.filter(F.col("reason") != "missing date_created").count() == 0
    assert q.filter(F.col("date_created").isNotNull()).count() == 0
    second = spark_rows(loaders.load_order_lines(spark, _src("order_lines"), target, bad))
    assert rows_equal(first, second)[0]


def test_load_fails_on_missing_or_mistyped_column_and_writes_nothing(spark):
    scratch = tempfile.mkdtemp(prefix="load-bad-")
    broken = os.path.join(scratch, "lines")
    (spark.read.parquet(_src("order_lines")).drop("loaded_at").write.parquet(broken))
    target = os.path.join(scratch, "clean")
    with pytest.raises(ValueError):
        loaders.load_order_lines(spark, broken, target, os.path.join(scratch, "q"))
    assert not os.path.exists(target)
    typed = os.path.join(scratch, "catalog")
    (spark.read.parquet(_src("product_catalog")).withColumn("unit_price", F.col("unit_price").cast("double"))
     .write.parquet(typed))
    with pytest.raises(ValueError):
        loaders.load_product_catalog(spark, typed, os.path.join(scratch, "cat_out"))
    assert not os.path.exists(os.path.join(scratch, "cat_out"))


def test_load_fails_on_a_repeated_key(spark):
    scratch = tempfile.mkdtemp(prefix="load-dup-")
    dup = os.path.join(scratch, "orders")
    df = spark.read.parquet(_src("order_headers"))
    df.unionByName(df.limit(1)).write.parquet(dup)
    with pytest.raises(ValueError):
        loaders.load_order_headers(spark, dup, os.path.join(scratch, "out"))
    assert not os.path.exists(os.path.join(scratch, "out"))
    ok = loaders.load_order_headers(spark, _src("order_headers"), os.path.join(scratch, "good"))
    assert ok.count() == df.count()
