"""Joint distribution of pairs of continuous columns in rank bins."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopvalue.session import checkpointed


def bin_starts(df: DataFrame, features: list[str], bins: int = 10) -> dict[str, list[tuple[int, float]]]:
    """For each feature its non-empty bins and their smallest values.

    A value's bin is ``bins * smaller / n`` rounded down: ``smaller`` of the ``n`` non-NULL
    values are less than it.  Distinct values are sorted into ranges, one task each; the
    number of rows in the ranges before gives every task its starting rank.
    """
    cells = F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features))
    counts = (df.select(F.inline(cells)).filter(F.col("value").isNotNull())
              .groupBy("feature", "value").agg(F.count("*").alias("n"))
              .repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()))
    counts = checkpointed(counts)
    parts = counts.groupBy("feature", "part").agg(F.sum("n").alias("rows"))  # one row per range
    whole = Window.partitionBy("feature")
    parts = parts.select("feature", "part", F.sum("rows").over(whole).alias("total"),
                         (F.sum("rows").over(whole.orderBy("part")) - F.col("rows")).alias("before"))
    within = Window.partitionBy("feature", "part").orderBy("value")
    smaller = F.col("before") + F.sum("n").over(within) - F.col("n")
    found = (counts.join(F.broadcast(parts), ["feature", "part"])
             .select("feature", "value", F.floor(smaller * bins / F.col("total")).cast("int").alias("bin"))
             .groupBy("feature", "bin").agg(F.min("value").alias("start")).collect())  # features x bins rows
    return {f: sorted((r["bin"], r["start"]) for r in found if r["feature"] == f) for f in features}


def decile_pairs(df: DataFrame, features: list[str], bins: int = 10) -> DataFrame:
    """Rows per pair of features and pair of bins: ``feature_x, feature_y, bin_x, bin_y, x_from, y_from, customers``."""
    starts = bin_starts(df, features, bins)

    def place(feature: str) -> Column:
        found = F.lit(None).cast("struct<bin:int,start:double>")
        for number, start in starts[feature]:
            found = F.when(F.col(feature) >= start, F.struct(F.lit(number).alias("bin"), F.lit(start).alias("start"))).otherwise(found)
        return found.alias(feature)

    placed = df.select(*map(place, features)).groupBy(*features).agg(F.count("*").alias("n"))
    pairs = F.array(*(F.struct(F.lit(x).alias("feature_x"), F.lit(y).alias("feature_y"), F.col(x).alias("x"), F.col(y).alias("y"))
                      for x, y in combinations(features, 2)))
    return (placed.select("n", F.inline(pairs)).filter("x is not null and y is not null")
            .groupBy("feature_x", "feature_y", F.col("x.bin").alias("bin_x"), F.col("y.bin").alias("bin_y"),
                     F.col("x.start").alias("x_from"), F.col("y.start").alias("y_from"))
            .agg(F.sum("n").alias("customers")))
