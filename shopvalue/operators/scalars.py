"""Combining one-row results without a join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def combine_rows(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates side by side in one row.

    Each column must come from exactly one frame.  The frames are stacked with
    missing columns as NULL and folded by ``max``, which plans as a union and a
    tiny global aggregate instead of a join.
    """
    names: list[str] = []
    for f in frames:
        for c in f.columns:
            if c in names:
                raise ValueError(f"column {c!r} appears in more than one frame")
            names.append(c)
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.agg(*[F.max(c).alias(c) for c in names])
