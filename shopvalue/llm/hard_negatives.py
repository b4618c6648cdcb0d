"""Mines hard negatives: rows of other labels that score nearly as high with an anchor as its positives.

A score is the inner product of two vectors with whole-number components.  Every row keeps its
norm and its angles to a few reference directions.  By the triangle inequality the angle between
two vectors lies between the difference and the sum of their angles to any direction, which bounds
their cosine and, times both norms, their score.  Rows are ordered by these angles and read in
windows; a window is scored with an anchor only if the bounds of its rows overlap the range of
scores that the anchor still looks for.  Bounds are widened by more than rounding can take away,
and scores are exact, so the result is that of scoring every row.

Anchors are taken in blocks of bounded size.  Each block goes to all tasks, which read their share
of the rows and return only the best ones for each anchor.

Defined results: rows without a label or with a vector that is NULL, empty, of another length than
that of the smallest id, or has NULL or non-finite components take no part; of equal scores the
smaller id comes first; rows that share the anchor's id count as the anchor, other repeated rows
count one by one; a table without anchors gives an empty result; columns that aren't asked for,
whatever their names, are left out.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from ..session import checkpointed, ship_package, work_dir
from .vectors import matrix, whole_vectors

#: Anchors in a block, rows in a window, and rows from which the reference directions are picked.
BLOCK, WINDOW, SAMPLE = 4096, 256, 1000
#: What rounding may take from an angle, with much to spare.
SLACK = 1e-6
PAIR = "slot bigint, score bigint, id bigint"


def reference_directions(rows: DataFrame, number: int) -> np.ndarray:
    """Directions that lie far apart, from at most :data:`SAMPLE` rows with the least hashes."""
    found = rows.orderBy(F.xxhash64("vector")).select("vector").limit(SAMPLE).collect()
    vectors = [np.array(row.vector, float) for row in found if any(row.vector)]
    if not vectors or not number:
        return np.zeros((0, len(found[0].vector) if found else 0))
    vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    picked = [vectors[0]]
    while len(picked) < min(number, len(vectors)):
        picked.append(vectors[np.max(vectors @ np.array(picked).T, axis=1).argmin()])
    return np.array(picked)


def angles(vectors: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Norms of ``vectors`` and their angles to unit ``directions``."""
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors @ directions.T / np.where(norms, norms, 1)[:, None]
    return norms, np.arccos(np.clip(cosines, -1, 1))


def score_bounds(norms, own, least_norm, most_norm, least, most) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible score of anchors with rows whose norms and angles lie in the given ranges."""
    apart = np.maximum(np.maximum(least - own, own - most), 0).max(1, initial=0)
    reach = np.where(own + most <= np.pi, own + most, np.where(own + least >= np.pi, 2 * np.pi - own - least, np.pi)).min(1, initial=np.pi)
    high, low = np.cos(np.maximum(apart - SLACK, 0)), np.cos(np.minimum(reach + SLACK, np.pi))
    high, low = high * np.where(high > 0, most_norm, least_norm), low * np.where(low < 0, most_norm, least_norm)
    room = norms * most_norm * SLACK + 1
    return np.floor(norms * low - room), np.ceil(norms * high + room)


class BestRows:
    """The best ``size`` rows found so far for each slot, by greater score and then by smaller id."""

    def __init__(self, slots: int, size: int):
        self.size, self.found = size, [np.zeros((3, 0), np.int64)]
        self.needed = np.full(slots, np.iinfo(np.int64).min)  # the score that a row must reach to matter

    def add(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        self.found.append(np.stack([slots, scores, ids]))
        if sum(f.shape[1] for f in self.found[1:]) > 10 * len(self.needed):
            self.best()

    def best(self) -> np.ndarray:
        slot, score, row = found = np.concatenate(self.found, 1)
        found = found[:, np.lexsort((row, -score, slot))]
        first = np.searchsorted(found[0], found[0])
        rank = np.arange(found.shape[1]) - first
        found = found[:, rank < self.size]
        last = rank[rank < self.size] == self.size - 1
        self.needed[found[0][last]] = found[1][last]
        self.found = [found]
        return found


class AnchorBlock:
    """Anchors with, for each of them, the same number of score ranges (slots) to search rows in."""

    def __init__(self, rows: list, low: np.ndarray, high: np.ndarray, same_label: bool, size: int):
        self.ids, self.labels = np.array([r.id for r in rows]), np.array([r.label for r in rows])
        self.vectors = np.array([r.vector for r in rows], np.int64)
        self.norms, self.angles = np.array([r.norm for r in rows]), np.array([r.angles for r in rows]).reshape(len(rows), -1)
        self.low, self.high, self.same_label, self.size = low, high, same_label, size

    def search(self, batches: Iterator[pd.DataFrame]) -> np.ndarray:
        """The best rows of ``batches`` for each slot, as slot, score and id."""
        best = BestRows(self.low.size, self.size)
        for ids, labels, norms, own, vectors in batches:
            for start in range(0, len(ids), WINDOW):
                part = slice(start, start + WINDOW)
                self._search_window(best, ids[part], labels[part], norms[part], own[part], vectors[part])
        return best.best()

    def _search_window(self, best: BestRows, ids, labels, norms, own, vectors) -> None:
        least, most = score_bounds(self.norms, self.angles, norms.min(), norms.max(), own.min(0), own.max(0))
        low = np.maximum(self.low, best.needed.reshape(self.low.shape))
        overlap = (low <= np.minimum(self.high, most[:, None])) & (self.high >= least[:, None])
        anchors = np.flatnonzero(overlap.any(1))
        if not len(anchors):
            return
        exact = float if norms.max() * self.norms.max() < 2**52 else np.int64  # such sums of floats are whole numbers
        scores = (self.vectors[anchors].astype(exact) @ vectors.astype(exact).T).astype(np.int64)
        fits = (self.labels[anchors, None] == labels) == self.same_label
        fits &= self.ids[anchors, None] != ids
        for slot in range(self.low.shape[1]):
            anchor, row = np.nonzero(fits & (scores >= low[anchors, slot, None]) & (scores <= self.high[anchors, slot, None]))
            if len(anchor):
                best.add(anchors[anchor] * self.low.shape[1] + slot, scores[anchor, row], ids[row])


def _best_of_all(rows: DataFrame, block: AnchorBlock) -> DataFrame:
    """``slot, score, id, rank`` of the best rows for each slot of ``block``."""
    shared = rows.sparkSession.sparkContext.broadcast(block)

    def search(batches):
        columns = ((b["id"].to_numpy(), b["label"].to_numpy(), b["norm"].to_numpy(), np.stack(b["angles"]), np.stack(b["vector"]))
                   for b in batches if len(b))
        yield pd.DataFrame(shared.value.search(columns).T, columns=["slot", "score", "id"])

    rank = F.row_number().over(Window.partitionBy("slot").orderBy(F.desc("score"), "id"))
    return rows.mapInPandas(search, PAIR).withColumn("rank", rank).filter(F.col("rank") <= block.size)


def mine(df: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding", positives: int = 5,
         negatives: int = 3, least: int = 50, most: int = 95, scale: int = 256, directions: int = 8) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are its best other rows of the same label.  A positive's negatives are
    the best rows of other labels that score from ``least`` to ``most`` percent of what it does.
    Components count in steps of 1 / ``scale``; ids and labels are whole numbers.
    """
    spark = df.sparkSession
    ship_package(spark)
    named = df.filter(F.col(label_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("given"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    whole = checkpointed(whole_vectors(named, "id", "given", scale, "label", "anchor"))
    refs = reference_directions(whole, directions)

    def measure(batches):
        for batch in batches:
            vectors = np.stack(batch["vector"]).astype(float) if len(batch) else np.zeros((0, refs.shape[1]))
            norms, own = angles(vectors, refs)
            yield batch.assign(norm=norms, angles=list(own), nearest=own.argmin(1) if len(refs) else 0, angle=own.min(1, initial=np.pi))

    measured = whole.mapInPandas(measure, "id long, label long, anchor boolean, vector array<long>, norm double, angles array<double>, nearest int, angle double")
    # rows at like angles come together, so that their windows have narrow bounds
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = checkpointed(measured.repartitionByRange(parts, "nearest", "angle", "id").sortWithinPartitions("nearest", "angle", "id"))
    folder = work_dir(spark, f"hard-negatives-{uuid.uuid4().hex}")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(folder)
    anchors = rows.filter("anchor").select("id", "label", "vector", "norm", "angles").toLocalIterator()
    while block := list(islice(anchors, BLOCK)):
        _mine_block(rows, block, positives, negatives, least, most).write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def _mine_block(rows: DataFrame, anchors: list, positives: int, negatives: int, least: int, most: int) -> DataFrame:
    ends = np.iinfo(np.int64)
    every = np.full((len(anchors), 1), ends.min)
    found = _best_of_all(rows, AnchorBlock(anchors, every, np.full_like(every, ends.max), True, positives)).collect()
    # an unused slot keeps a range that no score lies in
    low, high = np.full((len(anchors), positives), ends.max), np.full((len(anchors), positives), ends.min)
    for pair in found:
        low[pair.slot, pair.rank - 1] = -(-least * pair.score // 100)
        high[pair.slot, pair.rank - 1] = most * pair.score // 100
    named = rows.sparkSession.createDataFrame(
        [(p.slot * positives + p.rank - 1, anchors[p.slot].id, p.id, p.score) for p in found],
        "slot long, anchor_id long, positive_id long, positive_score long")
    best = _best_of_all(rows, AnchorBlock(anchors, low, high, False, negatives))
    return best.join(F.broadcast(named), "slot").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
