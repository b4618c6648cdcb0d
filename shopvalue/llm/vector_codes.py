"""Compresses vectors to short codes: product quantization with whole numbers.

Every vector is cut into equal parts, and a part is stored as the number of the nearest entry in
the codebook of its position.  Codebooks are fitted by Lloyd rounds that look only where
something can have changed.  A part keeps its entry and the exact distance to it between rounds:

* if that entry stayed where it was, only the entries that moved are compared with the distance;
* if it moved, the part is compared with all entries again.

Of equally near entries the one with the lower number wins in both cases, so the codes are those
of full comparisons.  Each round is one pass over a written table; only sums for each entry reach
Spark's driver.

Defined results: vectors that are NULL, empty, of another length than that of the smallest id, or
that hold NULL or non-finite components are left out; repeated rows are coded alike and count as
often as they appear; an empty table gives an empty result; columns that aren't asked for,
whatever their names, are left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from ..session import StepTables, ship_package
from .vectors import lists, matrix, whole_vectors

#: Scaled components are smaller than this, or squared distances would not fit into 64 bits.
LARGEST = 1 << 28


def reassign(vectors: np.ndarray, codes: np.ndarray, distances: np.ndarray, entries: np.ndarray, moved: np.ndarray) -> None:
    """Updates ``codes`` and ``distances`` (row × part) to the nearest entries, of which ``moved`` ones have changed."""
    for part in range(codes.shape[1]):
        own_moved = moved[part][codes[:, part]]
        for rows, others in ((np.flatnonzero(own_moved), np.arange(moved.shape[1])), (np.flatnonzero(~own_moved), np.flatnonzero(moved[part]))):
            if not len(rows) or not len(others):
                continue
            away = np.square(vectors[rows, None, part] - entries[part, others]).sum(-1)
            best = away.argmin(1)
            code, distance = others[best], away[np.arange(len(rows)), best]
            if len(others) < moved.shape[1]:
                before = distances[rows, part]
                nearer = (distance < before) | (distance == before) & (code < codes[rows, part])
                rows, code, distance = rows[nearer], code[nearer], distance[nearer]
            codes[rows, part], distances[rows, part] = code, distance


def entry_sums(vectors: np.ndarray, codes: np.ndarray, size: int) -> np.ndarray:
    """For each part and entry the sums of its parts' components, then their number."""
    parts = np.concatenate([vectors, np.ones((*codes.shape, 1), np.int64)], 2)
    sums = np.zeros((codes.shape[1], size, parts.shape[2]), np.int64)
    for part in range(codes.shape[1]):
        np.add.at(sums[part], codes[:, part], parts[:, part])
    return sums


def compress(df: DataFrame, *others: str, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 8, size: int = 16,
             rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, list[list[list[int]]]]:
    """Codes of all vectors, and the codebooks as components by part, entry and position.

    The table has ``id_col``, ``others``, ``codes`` (an entry number for each part) and
    ``distances`` (the squared distance to it).  Components count in steps of 1 / ``scale``.
    Codebooks start with the parts of the ``size`` smallest ids and take ``rounds`` rounds.
    """
    spark = df.sparkSession
    ship_package(spark)
    steps = StepTables(spark, "vector-codes")
    whole = whole_vectors(df, id_col, vector_col, scale, *others)
    vectors = F.when(F.forall("vector", lambda x: F.abs(x) < LARGEST), F.col("vector")).otherwise(
        F.raise_error(F.lit(f"scaled components must be smaller than {LARGEST}")))
    none = F.array().cast("array<bigint>")
    table = steps.write(whole.select(id_col, *others, vectors.alias("vector"), none.alias("codes"), none.alias("distances"), none.alias("sums")))
    start = [row.vector for row in table.orderBy(id_col, "vector").select("vector").limit(size).collect()]
    if not start:
        return table.select(id_col, *others, "codes", "distances"), []
    if len(start[0]) % parts:
        raise ValueError(f"vectors of {len(start[0])} components can't be cut into {parts} equal parts")
    entries = np.array(start, np.int64).reshape(len(start), parts, -1).swapaxes(0, 1)
    moved = np.ones(entries.shape[:2], bool)
    for left in range(rounds, -1, -1):
        table = steps.write(_assigned(table, entries, moved))
        if left:
            sums = table.select(F.posexplode("sums")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(20,0)")).alias("total"))
            total = [int(row.total) for row in sums.orderBy("pos").collect()]
            by_entry = np.array(total, object).reshape(*entries.shape[:2], -1)
            used = by_entry[..., -1] > 0
            means = by_entry[..., :-1] // np.where(used, by_entry[..., -1], 1)[..., None]
            new = np.where(used[..., None], means, entries).astype(np.int64)
            moved, entries = (new != entries).any(-1), new
            if not moved.any():
                break
    return table.select(id_col, *others, "codes", "distances"), entries.tolist()


def _assigned(table: DataFrame, entries: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``table`` with updated codes and distances; the first row of each batch has the batch's sums."""
    def assign(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = dict(zip(batch.schema.names[-4:], batch.columns[-4:]))
            vectors = matrix(columns["vector"]).reshape(batch.num_rows, len(entries), -1)
            state = [matrix(columns[name]).copy() for name in ("codes", "distances")]
            if not state[0].size:
                state = [np.zeros(vectors.shape[:2], np.int64) for _ in state]
            reassign(vectors, *state, entries, moved)
            sums = entry_sums(vectors, state[0], entries.shape[1]).ravel()
            ends = np.full(batch.num_rows + 1, len(sums), np.int32)
            ends[0] = 0
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-3], *map(lists, state), pa.ListArray.from_arrays(pa.array(ends), pa.array(sums))], batch.schema.names)

    schema = StructType(table.schema.fields[:-3])
    for name in ("codes", "distances", "sums"):
        schema = schema.add(name, ArrayType(LongType()))
    return table.mapInArrow(assign, schema)
