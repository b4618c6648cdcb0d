"""The customer x product matrix and the distributions drawn from it.

The matrix has one row per customer (NULL customers form one group) and one
column per profiled product: units bought, 0 where none.  Customers who bought
only other products stay as rows of zeros, since the product list selects
columns, not rows.

Everything here is a grouped aggregate, a projection with model-sized constants,
or an aggregate over value counts.  Per-column value counts are bounded by the
number of distinct unit totals, never by the number of customers, so grids of
lambdas or density points are applied to them rather than to customer rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopvalue.session import checkpointed

CUSTOMER = "billing_email"


def product_matrix(lines: DataFrame, products: list[str], key: str = CUSTOMER) -> DataFrame:
    """Units per customer of each listed product, summed over all the customer's lines.

    One conditional sum per product keeps this to a single aggregate with one
    shuffle (a ``pivot`` would first scan for the pivot values).  NULL quantities
    count 0; zero and negative quantities are kept.  Product slugs match exactly.
    """
    units = F.coalesce(F.col("quantity"), F.lit(0))
    sums = [F.coalesce(F.sum(F.when(F.col("base_product") == p, units)), F.lit(0))
            .cast("bigint").alias(p) for p in products]
    return lines.groupBy(key).agg(*sums)


def _unpivot(df: DataFrame, cols: list[str], value: str = "value") -> DataFrame:
    cells = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias(value))
             for c in cols]
    return df.select(F.inline(F.array(*cells)))


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(feature, value, n)``: how many rows hold each value of each column."""
    return _unpivot(df, cols).groupBy("feature", "value").agg(F.count("*").alias("n"))


def column_mean_std(df: DataFrame, cols: list[str]) -> DataFrame:
    """Mean and sample standard deviation per column, as ``(feature, mean, stddev)``.

    The standard deviation uses divisor n - 1 and is NULL with fewer than two rows.
    """
    stats = df.agg(*[F.struct(F.lit(c).alias("feature"),
                              F.avg(F.col(c).cast("double")).alias("mean"),
                              F.stddev_samp(F.col(c).cast("double")).alias("stddev")).alias(c)
                     for c in cols])
    return stats.select(F.inline(F.array(*[F.col(c) for c in cols])))


def fit_standardizer(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Column means and population standard deviations, collected as model state."""
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{i}") for i, c in enumerate(cols)],
                 *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{i}")
                   for i, c in enumerate(cols)]).first()
    return {c: (row[f"m_{i}"], row[f"s_{i}"]) for i, c in enumerate(cols)}


def standardized_exprs(cols: list[str], stats: dict[str, tuple[float, float]]) -> list[Column]:
    """``(x - mean) / population std`` per column; a constant column gives 0."""
    out = []
    for c in cols:
        mean, std = stats[c]
        if mean is None:
            out.append(F.lit(None).cast("double"))
        elif not std:
            out.append(F.lit(0.0))
        else:
            out.append((F.col(c).cast("double") - F.lit(mean)) / F.lit(std))
    return out


def standardized_columns(cols: list[str], stats: dict[str, tuple[float, float]]) -> list[Column]:
    """:func:`standardized_exprs`, each named after its column."""
    return [e.alias(c) for e, c in zip(standardized_exprs(cols, stats), cols)]


def standardize(df: DataFrame, cols: list[str], key: str = CUSTOMER) -> DataFrame:
    """z-scores with the population standard deviation (divisor n).

    The statistics are one aggregate of 2 x d numbers; the scaling is then a
    projection with those numbers as literals, so rows are never joined.
    """
    stats = fit_standardizer(df, cols)
    return df.select(key, *standardized_columns(cols, stats))


def log_transform(df: DataFrame, cols: list[str], key: str = CUSTOMER) -> DataFrame:
    """Natural log of every cell, NULL where the value is 0 or negative (no shift)."""
    return df.select(key, *[F.when(F.col(c) > 0, F.log(F.col(c).cast("double"))).alias(c)
                            for c in cols])


def pair_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Joint distribution of every column pair (first column before second).

    Each row emits one ``(feature_x, feature_y, x, y)`` per pair; the partial
    aggregate collapses them before the shuffle, so the fan-out never crosses the
    network in full.  Returns ``feature_x, feature_y, x, y, customers``.
    """
    pairs = [F.struct(F.lit(a).alias("feature_x"), F.lit(b).alias("feature_y"),
                      F.col(a).alias("x"), F.col(b).alias("y"))
             for i, a in enumerate(cols) for b in cols[i + 1:]]
    return (df.select(F.inline(F.array(*pairs)))
            .groupBy("feature_x", "feature_y", "x", "y")
            .agg(F.count("*").alias("customers")))


def kernel_density(df: DataFrame, cols: list[str], grid_size: int = 200, cut: float = 3.0) -> DataFrame:
    """Gaussian kernel density per column on an even grid, as ``(feature, grid_index, x, density)``.

    Bandwidth is Scott's rule, h = sample std x n^(-1/5); the grid runs from
    min - cut*h to max + cut*h inclusive.  Constant columns get no rows.  The
    kernel sums run over value counts joined to the grid of their own column
    (columns x grid points rows, broadcast), so the cost grows with the number of
    distinct values, not with customers.
    """
    counts = value_counts(df, cols)
    stats = (counts.groupBy("feature")
             .agg(F.sum("n").alias("total"),
                  F.min("value").alias("lo"), F.max("value").alias("hi"),
                  (F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("mean")))
    spread = (counts.join(F.broadcast(stats.select("feature", "mean", "total")), "feature")
              .groupBy("feature")
              .agg(F.sum(F.col("n") * (F.col("value") - F.col("mean")) ** 2).alias("ss")))
    params = (stats.join(spread, "feature")
              .filter((F.col("total") > 1) & (F.col("hi") > F.col("lo")))
              .withColumn("h", F.sqrt(F.col("ss") / (F.col("total") - 1))
                          * F.pow(F.col("total").cast("double"), -0.2)))
    step = ((F.col("hi") + cut * F.col("h")) - (F.col("lo") - cut * F.col("h"))) / (grid_size - 1)
    grid = params.select("feature", "h", "total",
                         F.explode(F.sequence(F.lit(0), F.lit(grid_size - 1))).alias("grid_index"),
                         (F.col("lo") - cut * F.col("h")).alias("start"), step.alias("step")) \
        .withColumn("x", F.col("start") + F.col("grid_index") * F.col("step"))
    z = (F.col("x") - F.col("value")) / F.col("h")
    kernel = F.col("n") * F.exp(-0.5 * z * z)
    norm = F.col("total") * F.col("h") * math.sqrt(2 * math.pi)
    return (F.broadcast(grid).join(counts, "feature")
            .groupBy("feature", "grid_index", "x", "h", "total")
            .agg(F.sum(kernel).alias("_k"))
            .select("feature", F.col("grid_index").cast("int"), "x", (F.col("_k") / norm).alias("density")))


def _boxcox_loglik(counts: DataFrame, lambdas: DataFrame) -> DataFrame:
    """f(lambda) = (lambda - 1) * sum ln x - n/2 * ln var_pop(y) for each candidate.

    One aggregate of n, sum n*y and sum n*y^2 per (column, lambda).  A variance lost
    to cancellation (below 1e-12 of the mean square) is reported as NULL rather than
    as a spuriously large likelihood.
    """
    lam = F.col("lam")
    logx = F.log(F.col("x"))
    y = F.when(F.abs(lam) < 1e-12, logx).otherwise((F.pow(F.col("x"), lam) - 1) / lam)
    per = (counts.join(F.broadcast(lambdas), "feature")
           .groupBy("feature", "lam")
           .agg(F.sum("n").alias("total"), F.sum(F.col("n") * logx).alias("slog"),
                F.sum(F.col("n") * y).alias("sy"), F.sum(F.col("n") * y * y).alias("syy")))
    mean_sq = F.col("syy") / F.col("total")
    var = mean_sq - (F.col("sy") / F.col("total")) ** 2
    return per.select("feature", "lam",
                      F.when(var > 1e-12 * mean_sq,
                             (lam - 1) * F.col("slog") - F.col("total") / 2 * F.log(var))
                      .alias("loglik"))


def boxcox_lambdas(df: DataFrame, cols: list[str], lo: float = -10.0, hi: float = 10.0,
                   points: int = 101, rounds: int = 60) -> DataFrame:
    """Maximum-likelihood Box-Cox power per column, as ``(feature, lambda, loglik)``.

    See :func:`fit_boxcox` for the search.
    """
    fit = fit_boxcox(df, cols, lo, hi, points, rounds)
    return df.sparkSession.createDataFrame(
        [(c, fit[c][0], fit[c][1]) for c in cols], "feature string, lambda double, loglik double")


def boxcox_transform(df: DataFrame, cols: list[str], fit: dict[str, tuple[float, float, float]],
                     key: str = CUSTOMER) -> DataFrame:
    """Box-Cox transform of every column with its own fitted power.

    ``fit`` maps each column to ``(lambda, loglik, shift)`` from :func:`fit_boxcox`.
    A cell becomes ``x = value + shift`` (the column's minimum moved to 1), then
    ``(x^lambda - 1) / lambda``, or ``ln x`` when lambda is 0.  A plain projection:
    no shuffle, and the matrix keeps its partitioning.
    """
    out = []
    for c in cols:
        lam, _, shift = fit[c]
        x = F.col(c).cast("double") + F.lit(shift)
        y = F.log(x) if abs(lam) < 1e-12 else (F.pow(x, F.lit(lam)) - F.lit(1.0)) / F.lit(lam)
        out.append(y.alias(c))
    return df.select(key, *out)


def fit_boxcox(df: DataFrame, cols: list[str], lo: float = -10.0, hi: float = 10.0,
               points: int = 101, rounds: int = 60) -> dict[str, tuple[float, float, float]]:
    """Maximum-likelihood Box-Cox power per column, as ``{column: (lambda, loglik, shift)}``.

    Each column is first shifted so its minimum is 1.  The likelihood is evaluated
    on a grid of lambdas over the column's value counts (whose size is the number of
    distinct values, not of customers).  While the best point is on the grid's edge the
    grid moves there and doubles; once the maximum lies inside, it is narrowed round by
    round.  Each round
    is one aggregate returning ``columns x points`` numbers.  Near its maximum f is
    quadratic, so the gain of a round is about the error left before it: a column
    whose best point is inside the grid and gained at most 1e-9 x |f| in a round
    is finished, and later rounds evaluate only the other columns.  A constant
    column raises ``ValueError``.
    """
    counts = checkpointed(value_counts(df, cols))
    mins = counts.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi")).collect()
    constant = [r["feature"] for r in mins if r["lo"] == r["hi"]]
    if constant:
        raise ValueError(f"Box-Cox needs a non-constant column: {constant}")
    shift = F.create_map(*[v for r in mins for v in (F.lit(r["feature"]), F.lit(1.0 - r["lo"]))])
    shifted = (counts.withColumn("x", F.col("value") + shift[F.col("feature")])
               .select("feature", "x", "n").cache())
    spark = df.sparkSession
    centre = {c: (lo + hi) / 2 for c in cols}
    width = {c: (hi - lo) / 2 for c in cols}
    best: dict[str, tuple[float, float]] = {}
    done: set[str] = set()
    try:
        for _ in range(rounds):
            open_cols = [c for c in cols if c not in done]
            if not open_cols:
                break
            cand = [(c, centre[c] - width[c] + 2 * width[c] * i / (points - 1))
                    for c in open_cols for i in range(points)]
            lambdas = spark.createDataFrame(cand, "feature string, lam double")
            by_col: dict[str, list[tuple[float, float]]] = {}
            for r in _boxcox_loglik(shifted, lambdas).collect():
                if r["loglik"] is not None and not math.isnan(r["loglik"]):
                    by_col.setdefault(r["feature"], []).append((r["lam"], r["loglik"]))
            for c in open_cols:
                pts = sorted(by_col.get(c, []))
                if not pts:
                    continue
                lam, ll = max(pts, key=lambda p: p[1])
                edge = lam in (pts[0][0], pts[-1][0])
                if c in best and not edge and ll - best[c][1] <= 1e-9 * abs(ll):
                    done.add(c)
                if c not in best or ll >= best[c][1]:
                    best[c] = (lam, ll)
                centre[c] = best[c][0]
                width[c] = width[c] * (2.0 if edge else 4.0 / (points - 1))
    finally:
        shifted.unpersist()
    if len(done) < len(cols):
        raise RuntimeError(f"Box-Cox found no maximum for {sorted(set(cols) - done)}")
    shifts = {r["feature"]: 1.0 - float(r["lo"]) for r in mins}
    return {c: (float(best[c][0]), float(best[c][1]), shifts[c]) for c in cols}
