"""Tables of vectors with whole-number components, and their columns as arrays inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def whole_vectors(df: DataFrame, id_col: str, vector_col: str, scale: int, *others: str) -> DataFrame:
    """``id_col``, ``others`` and ``vector``: each component x as ``floor(scale * x)``.

    Vectors that are NULL or empty, or that hold a NULL or a non-finite component, are left out,
    and so are those of another length than the vector of the smallest id.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = df.filter((F.size(vector_col) > 0) & finite)
    first = kept.orderBy(id_col, vector_col).select(F.size(vector_col)).first()
    vector = F.transform(vector_col, lambda x: F.floor(F.lit(scale) * x.cast("double")))
    return kept.filter(F.size(vector_col) == (first[0] if first else 0)).select(id_col, *others, vector.alias("vector"))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def lists(values: np.ndarray) -> pa.ListArray:
    """A matrix as a column of lists."""
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))
