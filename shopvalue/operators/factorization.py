"""Non-negative matrix factorisation X ~ W H of a customer x metric table.

X has one row per customer and d non-negative columns (unscaled); H is k x d
model state kept on the driver; W has one row of k weights per customer and stays
distributed.  The fit alternates exact non-negative least squares:

* W step: with H fixed, every row's k weights are solved exactly inside the
  tasks (numpy over Arrow batches, ``mapInPandas``); each task returns only the
  partial sums W'W (k x k) and W'X (k x d), which executors add up to one row.
* H step: with those sums, each column of H is an exact k-variable NNLS on the
  driver.

So each pass is one Spark job returning k(k + d) numbers, W is recomputed from
the cached X every pass (no growing lineage), and the squared error follows from
the same sums.  The start is NNDSVDa (Boutsidis and Gallopoulos, 2008): the top
singular vectors come from the eigenvectors of the d x d matrix X'X and one more
aggregate gives the norms of their positive and negative parts.
"""

from __future__ import annotations

import itertools
import warnings
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopvalue.session import ship_package

CUSTOMER = "billing_email"


def _subsets(k: int) -> list[tuple[int, ...]]:
    return [s for r in range(1, k + 1) for s in itertools.combinations(range(k), r)]


def nnls_rows(x: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Exact argmin over w >= 0 of ||x_i - H' w||^2 for every row x_i of ``x``.

    For small k every face of the orthant is tried: the unconstrained solution on
    the face, kept when it is non-negative; the best of those (and w = 0) is the
    optimum, since the problem is convex.
    """
    n, k = x.shape[0], h.shape[0]
    hx = x @ h.T                     # n x k
    hh = h @ h.T                     # k x k
    best_w = np.zeros((n, k))
    best_obj = np.zeros(n)           # objective minus x'x; w = 0 gives 0
    for s in _subsets(k):
        idx = list(s)
        sub = hh[np.ix_(idx, idx)]
        ws = hx[:, idx] @ np.linalg.pinv(sub, hermitian=True).T
        ok = np.all(ws >= 0, axis=1)
        if not ok.any():
            continue
        obj = -2 * np.einsum("ij,ij->i", ws, hx[:, idx]) + np.einsum("ij,jk,ik->i", ws, sub, ws)
        better = ok & (obj < best_obj - 1e-12 * np.abs(best_obj))
        if better.any():
            w = np.zeros((int(better.sum()), k))
            w[:, idx] = ws[better]
            best_w[better] = w
            best_obj[better] = obj[better]
    return best_w


def _nnls_columns(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """argmin over h >= 0 of h'Ah - 2 b'h, for every column of ``b`` (the H step)."""
    k, d = b.shape
    best = np.zeros((k, d))
    best_obj = np.zeros(d)
    for s in _subsets(k):
        idx = list(s)
        sub = a[np.ix_(idx, idx)]
        hs = np.linalg.pinv(sub, hermitian=True) @ b[idx, :]
        ok = np.all(hs >= 0, axis=0)
        obj = -2 * np.einsum("ij,ij->j", hs, b[idx, :]) + np.einsum("ij,ik,kj->j", hs, sub, hs)
        for j in np.where(ok & (obj < best_obj - 1e-12 * np.abs(best_obj)))[0]:
            best[:, j] = 0.0
            best[idx, j] = hs[:, j]
            best_obj[j] = obj[j]
    return best


def _check_input(df: DataFrame, cols: list[str]) -> None:
    bad = F.lit(False)
    for c in cols:
        bad = bad | F.col(c).isNull() | F.isnan(F.col(c)) | (F.col(c) < 0)
    n_bad = df.filter(bad).count()
    if n_bad:
        raise ValueError(f"{n_bad} rows hold a NULL, NaN or negative value; "
                         "a non-negative factorisation needs non-negative input")


def valid_rows(df: DataFrame, cols: list[str]) -> "F.Column":
    """Predicate: every factorised column is present and non-negative."""
    ok = F.lit(True)
    for c in cols:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c)) & (F.col(c) >= 0)
    return ok


def _gram_sums(h: np.ndarray, cols: list[str]):
    k, d = h.shape

    def run(batches):
        ww = np.zeros((k, k))
        wx = np.zeros((k, d))
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float)
            if len(x):
                w = nnls_rows(x, h)
                ww += w.T @ w
                wx += w.T @ x
        yield pd.DataFrame([np.concatenate([ww.ravel(), wx.ravel()])],
                           columns=[f"s{i}" for i in range(k * k + k * d)])
    return run


def _nndsvda_start(x: DataFrame, cols: list[str], k: int) -> tuple[np.ndarray, float]:
    d = len(cols)
    c = [F.col(n).cast("double") for n in cols]
    row = x.agg(F.count("*").alias("n"), F.sum(sum(c)).alias("total"),
                *[F.sum(c[i] * c[j]).alias(f"g{i}_{j}") for i in range(d) for j in range(i, d)]).first()
    n = row["n"]
    g = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            g[i, j] = g[j, i] = row[f"g{i}_{j}"]
    vals, vecs = np.linalg.eigh(g)
    order = np.argsort(vals)[::-1][:k]
    sig = np.sqrt(np.clip(vals[order], 0, None))
    v = vecs[:, order]                                     # d x k
    if v[:, 0].sum() < 0:
        v[:, 0] = -v[:, 0]
    norms = []
    for j in range(1, k):
        if sig[j] <= 0:
            norms.append((0.0, 0.0))
            continue
        u = sum(c[i] * float(v[i, j]) for i in range(d)) / float(sig[j])
        norms.append((F.sum(F.greatest(u, F.lit(0.0)) ** 2).alias(f"p{j}"),
                      F.sum(F.least(u, F.lit(0.0)) ** 2).alias(f"m{j}")))
    exprs = [e for pair in norms for e in pair if not isinstance(e, float)]
    un = x.agg(*exprs).first() if exprs else None
    h = np.zeros((k, d))
    h[0] = np.sqrt(sig[0]) * np.abs(v[:, 0])
    for j in range(1, k):
        if sig[j] <= 0:
            continue
        up, um = np.sqrt(un[f"p{j}"]), np.sqrt(un[f"m{j}"])
        vp, vm = np.clip(v[:, j], 0, None), np.clip(-v[:, j], 0, None)
        nvp, nvm = np.linalg.norm(vp), np.linalg.norm(vm)
        if up * nvp >= um * nvm:
            h[j] = np.sqrt(sig[j] * up * nvp) * (vp / nvp if nvp else vp)
        else:
            h[j] = np.sqrt(sig[j] * um * nvm) * (vm / nvm if nvm else vm)
    # NNDSVDa: entries left at zero start at the mean of X instead
    h[h == 0] = (row["total"] or 0.0) / (n * d) if n else 0.0
    return h, float(np.trace(g))


@dataclass
class Factorisation:
    """Fitted components (k x d) and how the fit went."""

    components: np.ndarray
    squared_error: float
    passes: int
    converged: bool
    customers: int
    left_out: int  # rows that a non-negative factorisation can't take


def factorise(df: DataFrame, cols: list[str], k: int = 4, max_iter: int = 200, tol: float = 1e-4) -> Factorisation:
    """Fits the rows of ``df`` whose ``cols`` are all present and non-negative.

    ``df`` is read twice, so pass a table that is already written.  The fit ends when the
    error falls by less than ``tol`` x the starting error, and warns if ``max_iter`` passes
    do not get there.
    """
    ship_package(df.sparkSession)
    ok = valid_rows(df, cols)
    total = df.agg(F.count_if(ok).alias("fitted"), F.count_if(~ok).alias("left_out")).first()
    x = df.filter(ok).select(*[F.col(c).cast("double").alias(c) for c in cols]).cache()
    try:
        h, xx = _nndsvda_start(x, cols, k)
        d = len(cols)
        names = [f"s{i}" for i in range(k * k + k * d)]
        first_err = prev_err = None
        err, it, converged = float("nan"), 0, False
        while it < max_iter and not converged:
            it += 1
            sums = x.mapInPandas(_gram_sums(h, cols), ", ".join(f"{n} double" for n in names))
            vec = np.array([value or 0.0 for value in sums.agg(*map(F.sum, names)).first()])
            ww, wx = vec[:k * k].reshape(k, k), vec[k * k:].reshape(k, d)
            h = _nnls_columns(ww, wx)
            err = float(xx - 2 * np.sum(h * wx) + np.sum(h * (ww @ h)))
            if first_err is None:
                first_err = err
            else:
                converged = abs(prev_err - err) <= tol * max(first_err, 1e-300)
            prev_err = err
    finally:
        x.unpersist()
    if not converged:
        warnings.warn(f"the factorisation still improves after {it} passes", RuntimeWarning, stacklevel=2)
    return Factorisation(h, max(err, 0.0), it, converged, total.fitted, total.left_out)


def fit_nmf(df: DataFrame, cols: list[str], k: int = 4, max_iter: int = 200,
            tol: float = 1e-4) -> tuple[np.ndarray, float, int]:
    """Components H (k x d), final squared error and passes used.

    As :func:`factorise`, but raises ``ValueError`` when a value is NULL, NaN or negative.
    """
    _check_input(df, cols)
    fit = factorise(df, cols, k, max_iter, tol)
    return fit.components, fit.squared_error, fit.passes


def components_frame(spark, h: np.ndarray, cols: list[str]) -> DataFrame:
    rows = [(int(j), c, float(h[j, i])) for j in range(h.shape[0]) for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "component int, feature string, loading double")


def nmf_weights(df: DataFrame, cols: list[str], h: np.ndarray, key: str = CUSTOMER) -> DataFrame:
    """Adds ``weights`` (array of k doubles) for every row, with H fixed.

    The exact per-row NNLS runs in the tasks with H shipped in the closure; rows
    with a NULL, NaN or negative value get NULL weights.  No shuffle.
    """
    k = h.shape[0]
    ship_package(df.sparkSession)
    out_schema = T.StructType(df.schema.fields + [
        T.StructField("weights", T.ArrayType(T.DoubleType()))])

    def run(batches):
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float)
            ok = np.all(np.isfinite(x) & (x >= 0), axis=1) if len(x) else np.zeros(0, bool)
            w = np.full((len(x), k), np.nan)
            if ok.any():
                w[ok] = nnls_rows(x[ok], h)
            pdf = pdf.copy()
            pdf["weights"] = [list(r) if good else None for r, good in zip(w, ok)]
            yield pdf
    return df.mapInPandas(run, out_schema)


def dominant_component(weights: str = "weights") -> "F.Column":
    """Index of the largest weight, the first one on ties; NULL without weights."""
    w = F.col(weights)
    return (F.array_position(w, F.array_max(w)) - 1).cast("int")
