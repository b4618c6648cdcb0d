"""The wide monthly order matrix and the Box-Cox transform, against brute force.

The addresses and orders below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest

from shopvalue.operators import clv, products
from shopvalue.sources.tables import ORDER_LINES_SCHEMA, latest_lines

T = dt.datetime
RAW = [
    # line_id, order_id, customer, placed, quantity, loaded_at
    (1, 1, "a", T(2023, 12, 31, 9), 2, T(2024, 3, 1)),
    (2, 1, "a", T(2023, 12, 31, 9), 1, T(2024, 3, 1)),
    (3, 2, "a", T(2024, 1, 1, 10), None, T(2024, 3, 1)),
    # line 3 loaded earlier with another date: the later load wins
    (3, 2, "a", T(2023, 11, 5, 10), None, T(2024, 2, 1)),
    (4, 3, "b", T(2024, 1, 15, 8), 5, T(2024, 3, 1)),
    (4, 3, "b", T(2024, 1, 15, 8), 5, T(2024, 3, 1)),
    (5, 4, "b", T(2024, 1, 31, 18), 1, T(2024, 3, 1)),
    (6, 5, "A", T(2024, 2, 5, 11), 3, T(2024, 3, 1)),
    (7, 6, None, T(2024, 1, 20, 14), 2, T(2024, 3, 1)),
    (8, 7, "c", None, 4, T(2024, 3, 1)),
    (9, 8, "c", T(2024, 2, 29, 23), 0, T(2024, 3, 1)),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(lid, oid, cust, ts, "p", "name", q, None, Decimal("10"), load)
            for lid, oid, cust, ts, q, load in RAW]
    return spark.createDataFrame(rows, ORDER_LINES_SCHEMA)


def brute_force_matrix():
    latest = {}
    for lid, oid, cust, ts, _, load in RAW:
        if lid not in latest or load > latest[lid][3]:
            latest[lid] = (oid, cust, ts, load)
    kept = [(oid, cust, ts) for oid, cust, ts, _ in latest.values()
            if cust is not None and ts is not None]
    months = sorted({ts.strftime("%Y-%m") for _, _, ts in kept})
    customers = sorted({cust for _, cust, _ in kept})
    return months, {c: [len({o for o, cu, ts in kept if cu == c and ts.strftime("%Y-%m") == m})
                        for m in months] for c in customers}


def test_monthly_order_matrix_matches_brute_force(raw):
    months, want = brute_force_matrix()
    got = clv.monthly_order_matrix(latest_lines(raw))
    assert got.columns == ["billing_email"] + months
    assert {r[0]: list(r[1:]) for r in got.collect()} == want


def test_monthly_order_matrix_agrees_with_long_counts(raw):
    lines = latest_lines(raw)
    wide = {r[0]: r.asDict() for r in clv.monthly_order_matrix(lines).collect()}
    long = clv.monthly_order_counts(lines).collect()
    assert len(long) == len(wide) * (len(next(iter(wide.values()))) - 1)
    for r in long:
        assert wide[r["billing_email"]][r["year_month"]] == r["orders"]


def test_given_months_keep_every_customer(raw):
    lines, months = latest_lines(raw), ["2024-01", "2022-07"]
    _, counts = brute_force_matrix()
    january = brute_force_matrix()[0].index("2024-01")
    wide = clv.monthly_order_matrix(lines, months)
    assert wide.columns == ["billing_email", *months]
    assert {r[0]: (r[1], r[2]) for r in wide.collect()} == {c: (n[january], 0) for c, n in counts.items()}
    long = {(r[0], r[1]): r[2] for r in clv.monthly_order_counts(lines, months).collect()}
    assert long == {(c, m): n[january] if m == "2024-01" else 0 for c, n in counts.items() for m in months}


MATRIX = [("u1", 0, 5), ("u2", 1, 5), ("u3", 3, 7), ("u4", 10, 9), ("u5", 2, 5), ("u6", -1, 6)]


def loglik(x: np.ndarray, lam: float) -> float:
    y = np.log(x) if abs(lam) < 1e-12 else (x ** lam - 1) / lam
    return (lam - 1) * np.log(x).sum() - len(x) / 2 * math.log(y.var())


def test_boxcox_transform_applies_the_fitted_power(spark):
    df = spark.createDataFrame(MATRIX, "billing_email string, p1 bigint, p2 bigint")
    cols = ["p1", "p2"]
    fit = products.fit_boxcox(df, cols)
    got = {r["billing_email"]: r for r in products.boxcox_transform(df, cols, fit).collect()}
    for j, c in enumerate(cols):
        values = np.array([row[j + 1] for row in MATRIX], dtype=float)
        lam, ll, shift = fit[c]
        x = values - values.min() + 1
        assert shift == pytest.approx(1 - values.min())
        assert ll == pytest.approx(loglik(x, lam), rel=1e-6)
        # the fitted power is a maximum of the likelihood on a fine neighbourhood
        assert all(ll >= loglik(x, lam + d) - 1e-6 for d in (-0.01, -0.001, 0.001, 0.01))
        want = np.log(x) if abs(lam) < 1e-12 else (x ** lam - 1) / lam
        for row, w in zip(MATRIX, want):
            assert got[row[0]][c] == pytest.approx(w, rel=1e-9, abs=1e-12)


def test_boxcox_lambdas_report_the_same_fit(spark):
    df = spark.createDataFrame(MATRIX, "billing_email string, p1 bigint, p2 bigint")
    fit = products.fit_boxcox(df, ["p1", "p2"])
    table = {r["feature"]: (r["lambda"], r["loglik"])
             for r in products.boxcox_lambdas(df, ["p1", "p2"]).collect()}
    assert table == {c: fit[c][:2] for c in ("p1", "p2")}
