"""Approximate statistics stay within their stated error."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shopvalue.plans import quality
from shopvalue.sources import tables
from tests.conftest import data_root


def test_monthly_active_customers_within_error(spark):
    d = os.path.join(data_root(), "sf0.01")
    est = {r[0]: r[1] for r in quality.monthly_active_customers_approx(spark, d).collect()}
    raw = tables.read_order_lines(spark, d).filter(F.col("date_created").isNotNull())
    exact = {r[0]: r[1] for r in raw.groupBy(F.date_format("date_created", "yyyy-MM"))
             .agg(F.count_distinct("billing_email")).collect()}
    assert est.keys() == exact.keys()
    errs = sorted(abs(est[m] - exact[m]) / exact[m] for m in exact if exact[m])
    assert errs[-1] <= 0.06 and errs[int(0.95 * (len(errs) - 1))] <= 0.04


def test_quantiles_have_rank_within_tolerance(spark):
    d = os.path.join(data_root(), "sf0.01")
    totals = sorted(float(r[0]) for r in tables.read_order_headers(spark, d, ["total"])
                    .filter(F.col("total").isNotNull()).collect())
    n = len(totals)
    for r in quality.order_value_quantiles_approx(spark, d).collect():
        v = float(r["order_total"])
        lo = sum(t < v for t in totals) + 1
        hi = sum(t <= v for t in totals)
        assert lo - 0.001 * n - 1 <= r["quantile"] * n <= hi + 0.001 * n + 1
