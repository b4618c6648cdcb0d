"""Next-month order forecast: snapshot features, labels, split, fit and scoring.

Features at snapshot S use the history up to 00:00 of the day before S (see
:func:`shopvalue.functions.columns.history_filter`): per customer ``recency``
(days from the last order date to S), ``frequency`` (distinct orders),
``monetary`` (sum of ``total`` per line), ``quantity_avg`` and ``quantity_total``.
The label is the number of distinct orders the customer places in S's calendar
month.

Least squares is solved from one distributed aggregate of the centred Gram
matrix of ``[x, y]`` (d + 1 squared sums, a model-sized result), after a first
aggregate for the means.  Centring before squaring keeps the normal equations
well conditioned; the driver solves the small system with a pseudo-inverse, so
collinear features still give a least-squares minimiser.  Scoring is a column
expression, so predictions are a projection and never a join.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopvalue.functions.columns import history_filter, in_month_of, safe_divide

CUSTOMER = "billing_email"
FEATURES = ["recency", "frequency", "monetary", "quantity_avg", "quantity_total"]


def _snapshot_lit(snapshot):
    return F.to_date(F.lit(str(snapshot)[:10]))


def history_lines(lines: DataFrame, snapshot, include_last_day: bool = False) -> DataFrame:
    """Lines placed before the snapshot's cutoff; lines without a date are left out."""
    return lines.filter(history_filter("date_created", snapshot, include_last_day))


def known_customer_lines(lines: DataFrame, snapshot, include_last_day: bool = False) -> DataFrame:
    """Every line, of any date, of the customers seen by the cutoff.

    A NULL customer is a value like any other and matches NULL.  The known set has
    one row per customer; the semi join shuffles by customer and adaptive execution
    splits a customer with a very large share of lines across tasks.
    """
    known = (history_lines(lines, snapshot, include_last_day)
             .select(F.col(CUSTOMER).alias("_known")).distinct())
    return lines.join(known, lines[CUSTOMER].eqNullSafe(known["_known"]), "left_semi")


def totals_at_grain(lines: DataFrame, revenue_grain: str) -> DataFrame:
    """``lines`` whose ``total`` adds up once per line, or once per order (on the order's earliest line)."""
    if revenue_grain == "line":
        return lines
    if revenue_grain != "order":
        raise ValueError("revenue_grain must be 'line' or 'order'")
    first = F.row_number().over(Window.partitionBy(CUSTOMER, "order_id").orderBy(F.col("date_created").asc_nulls_last())) == 1
    return lines.withColumn("_first", first).withColumn("total", F.when(F.col("_first"), F.col("total"))).drop("_first")


def rfm_features(lines: DataFrame, snapshot, include_last_day: bool = False, revenue_grain: str = "line") -> DataFrame:
    """Recency, frequency, monetary and quantity features per customer at ``snapshot``."""
    return training_set(lines, snapshot, include_last_day, revenue_grain).drop("label")


def training_sets(lines: DataFrame, snapshots: list, include_last_day: bool = False,
                  revenue_grain: str = "line") -> DataFrame:
    """Features at each snapshot with ``label``, the orders in the snapshot's month.

    One scan: lines are summed per order, then orders per customer, with columns of their own for
    each snapshot.  Distinct orders are thus plain counts, and no line is copied for a snapshot or
    for a count.  Customers without history at a snapshot get no row for it.
    """
    known = [history_filter("date_created", s, include_last_day) for s in snapshots]
    now = [in_month_of("date_created", s) for s in snapshots]
    per_order, per_customer, rows = [], [], []
    is_order = F.col("order_id").isNotNull()
    for i, snapshot in enumerate(snapshots):
        quantity = F.when(known[i], F.col("quantity"))
        per_order += [F.max(F.when(known[i], F.col("date_created"))).alias(f"last{i}"),
                      F.sum(F.when(known[i], F.col("total"))).alias(f"total{i}"),
                      F.sum(quantity).alias(f"quantity{i}"), F.count(quantity).alias(f"quantities{i}"),
                      F.max(now[i]).alias(f"now{i}")]
        per_customer += [F.max(f"last{i}").alias(f"last{i}"),
                         F.count_if(F.col(f"last{i}").isNotNull() & is_order).alias(f"frequency{i}"),
                         *[F.sum(f"{c}{i}").alias(f"{c}{i}") for c in ("total", "quantity", "quantities")],
                         F.count_if(F.col(f"now{i}") & is_order).alias(f"label{i}")]
        day = _snapshot_lit(snapshot)
        rows.append(F.struct(
            day.alias("snapshot"), F.datediff(day, F.to_date(f"last{i}")).cast("int").alias("recency"),
            F.col(f"frequency{i}").alias("frequency"),
            F.coalesce(F.col(f"total{i}").cast("double"), F.lit(0.0)).alias("monetary"),
            safe_divide(f"quantity{i}", f"quantities{i}").alias("quantity_avg"),
            F.coalesce(F.col(f"quantity{i}"), F.lit(0)).cast("bigint").alias("quantity_total"),
            F.col(f"label{i}").alias("label")))
    return (totals_at_grain(lines, revenue_grain)
            .filter(F.col(CUSTOMER).isNotNull() & reduce(or_, known + now))
            .groupBy(CUSTOMER, "order_id").agg(*per_order)
            .groupBy(CUSTOMER).agg(*per_customer)
            .select(CUSTOMER, F.inline(F.array(*rows)))
            .filter(F.col("recency").isNotNull()))


def training_set(lines: DataFrame, snapshot, include_last_day: bool = False, revenue_grain: str = "line") -> DataFrame:
    """:func:`training_sets` of a single snapshot."""
    return training_sets(lines, [snapshot], include_last_day, revenue_grain).drop("snapshot")


def train_test_split(df: DataFrame, key: str = CUSTOMER, test_size: float = 0.25,
                     seed: int = 99) -> DataFrame:
    """Adds ``split``: ``'test'`` when md5("<seed>:<key>") falls in the lowest ``test_size``.

    The first 8 hex digits of the hash, as a number below 2^32, decide; the share is
    approximate but depends only on the seed and the key, never on partitioning.
    """
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(key))), 1, 8), 16, 10) \
        .cast("bigint")
    return df.withColumn("split", F.when(h < F.lit(int(test_size * 2 ** 32)), "test")
                         .otherwise("train"))


@dataclass
class LinearModel:
    """A fitted least-squares model, small enough to live on the driver."""

    features: list[str]
    coefficients: list[float]
    intercept: float
    n: int
    gram: np.ndarray = field(repr=False)       # raw X'X of the fitted rows (no constant column)
    xty: np.ndarray = field(repr=False)
    yty: float = 0.0
    fit_intercept: bool = True

    def prediction(self) -> Column:
        """The model's value for a row; NULL when a feature is NULL."""
        expr = F.lit(float(self.intercept))
        for f, b in zip(self.features, self.coefficients):
            expr = expr + F.lit(float(b)) * F.col(f).cast("double")
        return expr

    def terms(self) -> list[tuple[str, float]]:
        return [("intercept", float(self.intercept))] + list(zip(self.features,
                                                                  map(float, self.coefficients)))


def complete_rows(df: DataFrame, features: list[str], label: str) -> DataFrame:
    ok = F.col(label).isNotNull()
    for f in features:
        ok = ok & F.col(f).isNotNull()
    return df.filter(ok)


def solve_symmetric(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least-squares solution of a x = b for a symmetric PSD a, scaled to unit diagonal."""
    d = np.sqrt(np.where(np.diag(a) > 0, np.diag(a), 1.0))
    scaled = a / np.outer(d, d)
    x = np.linalg.pinv(scaled, rcond=1e-12, hermitian=True) @ (b / d)
    return x / d


def fit_least_squares(df: DataFrame, features: list[str], label: str,
                      fit_intercept: bool = True) -> LinearModel:
    """Least squares of ``label`` on ``features`` over rows without NULLs.

    Two aggregates: the means, then the centred Gram matrix of ``[x, y]``.
    """
    rows = complete_rows(df, features, label)
    cols = [F.col(c).cast("double") for c in features + [label]]
    k = len(cols)
    first = rows.agg(F.count("*").alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    n = int(first["n"])
    if n == 0:
        raise ValueError("no complete rows to fit")
    means = np.array([first[f"m{i}"] for i in range(k)], dtype=float)
    centred = [c - F.lit(float(m)) for c, m in zip(cols, means)]
    prods = [F.sum(centred[i] * centred[j]).alias(f"c{i}_{j}") for i in range(k) for j in range(i, k)]
    second = rows.agg(*prods).first()
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = second[f"c{i}_{j}"]
    raw = cov + n * np.outer(means, means)
    p = k - 1
    if fit_intercept:
        beta = solve_symmetric(cov[:p, :p], cov[:p, p])
        intercept = float(means[p] - means[:p] @ beta)
    else:
        beta = solve_symmetric(raw[:p, :p], raw[:p, p])
        intercept = 0.0
    return LinearModel(features=list(features), coefficients=[float(b) for b in beta],
                       intercept=intercept, n=n, gram=raw[:p, :p], xty=raw[:p, p],
                       yty=float(raw[p, p]), fit_intercept=fit_intercept)


def score(df: DataFrame, model: LinearModel, name: str = "prediction") -> DataFrame:
    return df.withColumn(name, model.prediction())


def regression_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                       split: str = "split") -> DataFrame:
    """Rows, RMSE and MAE per split over rows with a prediction."""
    e = F.col(label).cast("double") - F.col(prediction)
    return (scored.filter(F.col(prediction).isNotNull())
            .groupBy(split)
            .agg(F.count("*").alias("rows"), F.sqrt(F.avg(e * e)).alias("rmse"),
                 F.avg(F.abs(e)).alias("mae")))
