"""Vector operators against full comparisons, on small made-up rows with ties, copies and unusable vectors."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopvalue.llm import hard_negatives, vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, vector string, score bigint, codes int"


def vectors(count: int, size: int, seed: int = 1) -> list[tuple]:
    pick = random.Random(seed)
    centres = [[pick.gauss(0, 1) for _ in range(size)] for _ in range(4)]
    rows = [(i, [c + pick.gauss(0, 0.3) for c in pick.choice(centres)], pick.randrange(4)) for i in range(count)]
    rows += [(count + i, rows[7][1], i % 3) for i in range(count // 3)]  # one vector holds a quarter of all rows
    rows += [(2 * count, [0.0] * size, 1), (2 * count + 1, None, 1), (2 * count + 2, [1.0] * (size - 1) + [None], 1), (2 * count + 3, rows[3][1], None),
             (2 * count + 4, [math.nan] * size, 2), (2 * count + 5, [math.inf] * size, 2), (2 * count + 6, [], 2), (2 * count + 7, [1.0], 2)]
    pick.shuffle(rows)
    return rows


def usable(rows: list[tuple], size: int, scale: int) -> list[tuple]:
    kept = [r for r in rows if r[1] and len(r[1]) == size and all(x is not None and math.isfinite(x) for x in r[1])]
    return [(i, np.floor(scale * np.array(v, np.float32).astype(float)).astype(int), label) for i, v, label in sorted(kept, key=lambda r: r[0])]


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", "y", 0, 0) for r in rows], SCHEMA).repartition(3)


def test_hard_negatives_are_those_of_all_scores(spark):
    rows = vectors(300, 6)
    known = [r for r in usable(rows, 6, 256) if r[2] is not None]
    expected = Counter()
    for anchor, vector, label in (r for r in known if r[0] % 9 == 0):
        scored = sorted((-int(v @ vector), i, other) for i, v, other in known if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [s for s in scored if s[2] != label and -50 * score <= -100 * s[0] <= -95 * score][:3]
            expected.update((anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fitting, 1))
    for directions in (0, 8):
        got = hard_negatives.mine(table(spark, rows), F.col("vec_id") % 9 == 0, directions=directions)
        assert Counter(map(tuple, got.collect())) == expected
    assert hard_negatives.mine(table(spark, rows), F.lit(False)).isEmpty()
    assert hard_negatives.mine(table(spark, rows).limit(0), F.lit(True)).isEmpty()


def test_windows_out_of_reach_are_not_scored():
    """Rows that point away from the anchor can't hold its best partner."""
    here, away = np.tile([100, 1], (300, 1)), np.tile([-100, 1], (300, 1))
    refs = np.array([[1.0, 0.0]])
    norms, own = hard_negatives.angles(np.array([[100, 0]]), refs)
    for rows, reachable in ((here, True), (away, False)):
        sizes, angles = hard_negatives.angles(rows, refs)
        low, high = hard_negatives.score_bounds(norms, own, sizes.min(), sizes.max(), angles.min(0), angles.max(0))
        assert low[0] <= rows[0] @ [100, 0] <= high[0] and (high[0] > 5000) == reachable


def test_codes_are_those_of_full_comparisons(spark):
    rows = vectors(400, 8, 2)
    known = usable(rows, 8, 4096)
    parts = np.array([v for _, v, _ in known]).reshape(len(known), 4, 2)
    entries = parts[:5].swapaxes(0, 1).copy()
    for turn in range(7):
        away = np.square(parts[:, :, None] - entries).sum(-1)
        codes, distances = away.argmin(2), away.min(2)
        for part in range(4 if turn < 6 else 0):
            for entry in set(codes[:, part]):
                own = parts[codes[:, part] == entry, part]
                entries[part, entry] = own.sum(0) // len(own)
    got, codebooks = vector_codes.compress(table(spark, rows), "label", parts=4, size=5)
    assert codebooks == entries.tolist()
    assert Counter((r.vec_id, r.label, *r.codes, *r.distances) for r in got.collect()) == Counter(
        (i, label, *c, *d) for (i, _, label), c, d in zip(known, codes.tolist(), distances.tolist()))


def test_codes_of_few_rows_and_of_none(spark):
    rows = [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)]
    got, codebooks = vector_codes.compress(table(spark, rows), parts=2)
    assert [(r.codes, r.distances) for r in got.collect()] == [([0, 0], [0, 0])] * 2 and len(codebooks[0]) == 2
    got, codebooks = vector_codes.compress(table(spark, rows).limit(0), parts=2)
    assert got.isEmpty() and codebooks == []
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress(table(spark, rows), parts=3)
