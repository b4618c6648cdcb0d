"""Selects the documents most like a target corpus by importance resampling.

Two generative models, one of the target texts and one of all texts, give each hashed word
and word pair a probability.  A document's weight is the log ratio of its probabilities under
both.  Adding Gumbel noise to the weights and taking the ``k`` largest draws ``k`` documents
without replacement in proportion to their weights.

All documents are counted and scored.  Defined results: NULL and empty texts have weight 0;
repeated rows share weight and noise and are drawn together; without target texts all weights
are 0; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from ..session import checkpointed
from .text import ascii_lower, let, split_words, window_hashes

#: Hashed words and word pairs share so many counters.
BUCKETS = 10_000


def hashed_features(text: Column) -> Column:
    """A counter's number for each word and each pair of neighbours."""
    both = let(split_words(ascii_lower(text)), lambda w: F.concat(window_hashes(w, 1), window_hashes(w, 2)))
    return F.transform(both, lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))


def log_ratios(docs: DataFrame, text_col: str, is_target: Column) -> np.ndarray:
    """Log ratio of each counter's share in the target and in all texts.

    The target's shares start from those of all texts, worth :data:`BUCKETS` words, so that
    rarely seen words say little.
    """
    counts = np.zeros((2, BUCKETS))
    seen = (docs.select(F.coalesce(is_target, F.lit(False)).cast("long").alias("target"), F.explode(hashed_features(F.col(text_col))).alias("b"))
            .groupBy("b").agg(F.sum("target"), F.count("*")))
    for bucket, target, total in seen.collect():  # at most BUCKETS rows
        counts[:, bucket] = target, total
    if not counts[0].any():
        return np.zeros(BUCKETS)
    target, share = counts[0], counts[1] / counts[1].sum()
    smoothed = (target + BUCKETS * share) / (target.sum() + BUCKETS)
    return np.log(np.divide(smoothed, share, out=np.ones(BUCKETS), where=share > 0))


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest value, found by counting ever narrower ranges."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    while low < high:
        step = (high - low) / 1000
        part = F.floor((F.col(column) - low) / step) if step else F.col(column)
        ranges = (df.filter(F.col(column).between(low, high)).groupBy(part.alias("part"))
                  .agg(F.min(column), F.max(column), F.count("*")).collect())  # about 1000 rows
        for _, low, high, n in sorted(ranges, key=lambda r: -r[1]):
            if k <= n:
                break
            k -= n
    return low


def resample(docs: DataFrame, is_target: Column, share: float, id_col: str = "doc_id", text_col: str = "text", seed: int = 11) -> DataFrame:
    """``id_col, log_ratio, selected`` for every document; ``share`` of all are selected.

    ``is_target`` marks the target texts among ``docs``.
    """
    ratios = F.lit(log_ratios(docs, text_col, is_target))
    weight = F.aggregate(hashed_features(F.col(text_col)), F.lit(0.0), lambda total, b: total + F.get(ratios, b))
    uniform = (F.pmod(F.xxhash64(F.col(id_col), F.col(text_col), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = checkpointed(docs.select(F.col(id_col), weight.alias("log_ratio"), (-F.log(-F.log(uniform))).alias("noise"))
                          .withColumn("key", F.col("log_ratio") + F.col("noise")))
    k = round(share * scored.count())
    least = kth_largest(scored, "key", k) if k else float("inf")
    return scored.select(id_col, "log_ratio", (F.col("key") >= least).alias("selected"))
