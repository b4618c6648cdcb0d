"""Approximate aggregates: distinct counts by HyperLogLog++ and quantiles by
Greenwald-Khanna sketches, both merged across partitions without a full shuffle
of the values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, group: str, col: str, rsd: float = 0.01,
                       name: str = "estimate") -> DataFrame:
    """Estimated distinct non-NULL values of ``col`` per ``group`` (relative std ``rsd``)."""
    return df.groupBy(group).agg(F.approx_count_distinct(col, rsd).alias(name))


def approx_quantiles(df: DataFrame, col: str, quantiles: list[float], accuracy: int = 10000,
                     name: str | None = None) -> DataFrame:
    """``(quantile, value)`` rows; each value occurs in the data and its rank is within
    n / ``accuracy`` of quantile x n."""
    q = df.filter(F.col(col).isNotNull()).agg(
        F.percentile_approx(col, quantiles, accuracy).alias("_v"))
    return q.select(F.posexplode("_v").alias("_i", name or col)).select(
        F.element_at(F.array(*[F.lit(float(x)) for x in quantiles]), F.col("_i") + 1).alias("quantile"),
        name or col)
