"""Inference for a least-squares fit: coefficient table, fit statistics and
residual diagnostics.

The fit itself comes from :func:`shopvalue.operators.forecast.fit_least_squares`.
Besides the model-sized Gram matrix, coefficient table and fit statistics need only
the sum of squared residuals; the diagnostics also look at their shape and order.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from shopvalue.functions import stats
from shopvalue.operators.forecast import LinearModel, complete_rows


def _df_resid(model: LinearModel) -> int:
    return model.n - len(model.features) - (1 if model.fit_intercept else 0)


def _residuals(rows: DataFrame, model: LinearModel, label: str, *columns: str) -> DataFrame:
    """``columns`` and the residual ``e`` of each complete row."""
    return complete_rows(rows, model.features, label).select(
        *columns, (F.col(label).cast("double") - model.prediction()).alias("e"))


def squared_error(rows: DataFrame, model: LinearModel, label: str) -> float:
    """The sum of squared residuals."""
    return float(_residuals(rows, model, label).agg(F.sum(F.col("e") * F.col("e"))).first()[0])


def squared_steps(residuals: DataFrame, key: str, buckets: int) -> float:
    """Sum of squared differences of residuals that follow each other.

    They are ordered by (hash bucket of the key, key): differences are taken within each bucket,
    and the bucket edges are joined up on a table of one row per bucket, so no task sees all rows.
    """
    dealt = residuals.withColumn("_b", F.pmod(F.xxhash64(key), F.lit(buckets)))
    step = F.col("e") - F.lag("e").over(Window.partitionBy("_b").orderBy(key))
    inner = dealt.withColumn("_d", step).groupBy("_b").agg(
        F.sum(F.col("_d") * F.col("_d")).alias("inside"),
        F.min_by("e", key).alias("first_e"), F.max_by("e", key).alias("last_e"))
    edge = F.col("first_e") - F.lag("last_e").over(Window.orderBy("_b"))  # one row per bucket
    inside, between = inner.withColumn("_edge", edge).agg(F.sum("inside"), F.sum(F.col("_edge") * F.col("_edge"))).first()
    return (inside or 0.0) + (between or 0.0)


def coefficient_table(spark: SparkSession, rows: DataFrame, model: LinearModel, label: str) -> DataFrame:
    """``feature, coefficient, std_err, t, p_value, ci_low, ci_high`` of a fit.

    sigma^2 = SSR / (n - p); standard errors from the diagonal of the
    pseudo-inverse of X'X (a collinear design still gives numbers).  p values are
    two-sided Student t with n - p degrees of freedom.
    """
    dof = _df_resid(model)
    sigma2 = squared_error(rows, model, label) / dof if dof > 0 else math.nan
    gram = model.gram
    if model.fit_intercept:
        raise ValueError("the coefficient table is built for fits without an intercept")
    inv = np.linalg.pinv(gram, hermitian=True)
    tq = stats.t_quantile(0.975, dof) if dof > 0 else math.nan
    out = []
    for j, (name, b) in enumerate(zip(model.features, model.coefficients)):
        se = math.sqrt(max(sigma2 * inv[j, j], 0.0)) if not math.isnan(sigma2) else math.nan
        t = b / se if se > 0 else math.nan
        p = stats.t_two_sided_p(t, dof) if dof > 0 and not math.isnan(t) else math.nan
        out.append((name, float(b), se, t, p, b - tq * se, b + tq * se))
    return spark.createDataFrame(out, "feature string, coefficient double, std_err double, t double, "
                                      "p_value double, ci_low double, ci_high double")


def fit_statistics(spark: SparkSession, rows: DataFrame, model: LinearModel, label: str) -> DataFrame:
    """n, degrees of freedom, uncentred R^2 and adjusted R^2, F and its p value,
    log-likelihood, AIC and BIC of a fit without an intercept."""
    n, p, ssr, yty = model.n, len(model.features), squared_error(rows, model, label), model.yty
    dof = n - p
    r2 = 1 - ssr / yty if yty else math.nan
    adj = 1 - (1 - r2) * n / dof if dof > 0 else math.nan
    f = ((yty - ssr) / p) / (ssr / dof) if dof > 0 and ssr > 0 else math.nan
    fp = stats.f_upper_tail(f, p, dof) if not math.isnan(f) else math.nan
    ll = -(n / 2.0) * (math.log(2 * math.pi) + math.log(ssr / n) + 1) if ssr > 0 else math.nan
    row = (n, p, dof, r2, adj, f, fp, ll, 2 * p - 2 * ll, p * math.log(n) - 2 * ll)
    return spark.createDataFrame([row], "n bigint, df_model bigint, df_resid bigint, r_squared double, "
                                        "adj_r_squared double, f_statistic double, f_pvalue double, "
                                        "log_likelihood double, aic double, bic double")


def residual_diagnostics(spark: SparkSession, rows: DataFrame, model: LinearModel, label: str,
                         key: str, rows_per_task: int = 100_000) -> DataFrame:
    """Skew, kurtosis, omnibus and Jarque-Bera tests, Durbin-Watson and the
    condition number of X'X.

    Residuals are put in order in buckets of about ``rows_per_task``, however many there are.
    """
    res, n = _residuals(rows, model, label, key), model.n
    ssr, skew, excess = res.agg(F.sum(F.col("e") * F.col("e")), F.skewness("e"), F.kurtosis("e")).first()
    skew, kurt = (math.nan, math.nan) if skew is None else (skew, excess + 3)
    try:
        k2 = stats.omnibus(skew, kurt, n)
    except (ValueError, ZeroDivisionError):
        k2 = math.nan
    jb = (n / 6.0) * (skew ** 2 + (kurt - 3) ** 2 / 4.0)
    eig = np.linalg.eigvalsh(model.gram)
    cond = math.sqrt(eig.max() / eig.min()) if eig.min() > 0 else math.inf
    dw = squared_steps(res, key, math.ceil(n / rows_per_task)) / ssr if ssr else math.nan
    row = (skew, kurt, k2, math.exp(-k2 / 2), jb, math.exp(-jb / 2), dw, cond)
    return spark.createDataFrame([tuple(float(v) for v in row)],
                                 "skew double, kurtosis double, omnibus double, omnibus_p double, "
                                 "jarque_bera double, jb_p double, durbin_watson double, "
                                 "condition_number double")
