"""Customer segments by k-means, and segment profiles.

Segments start from MLlib's ``KMeans``; the fits of an elbow start together from centres
found on a small weighted draw of customers, which holds the far ones, and come close to their
end with customers drawn by how near they are to a border.  Both go on with exact Lloyd steps
over all customers until each is nearest the mean of its own segment.  One pass serves many
steps, and all fits asked for together:
far from the borders between segments nothing changes while the centres move little, so
a pass returns the sums of those customers and a bounded number of customers near a
border.  Segments are renumbered by sorted centroid, so labels do not depend on the order
in which the clusters were found.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopvalue.functions.columns import safe_divide
from shopvalue.operators.products import fit_standardizer, standardized_exprs
from shopvalue.session import ship_package

CUSTOMER = "billing_email"
#: Customers drawn to find the first centres of a fit.
START_ROWS = 20_000
#: Rows near a border between segments that a pass returns to the driver per fit, over all tasks.
BORDER_ROWS = 60_000
SEGMENT_SUMS = ("fit int, cost double, gap double, counts array<double>, sums array<double>, far array<double>, "
                "far_at array<double>, near array<double>, near_in array<bigint>, weight array<double>")


def _sq_distances(feats: list[Column], centres: list[list[float]]) -> Column:
    """Array of squared Euclidean distances from the row to each centre."""
    return F.array(*[sum(((f - F.lit(float(c))) * (f - F.lit(float(c))) for f, c in zip(feats, centre)),
                         F.lit(0.0))
                     for centre in centres])


def _index_of_min(dist: Column) -> Column:
    return (F.array_position(dist, F.array_min(dist)) - 1).cast("int")


def nearest(feats: list[Column], centres: list[list[float]]) -> Column:
    """Index of the nearest centre (first one on ties), as a column expression."""
    return _index_of_min(_sq_distances(feats, centres))


def _same_centres(a: np.ndarray, b: np.ndarray, rtol: float) -> bool:
    return bool(np.all(np.abs(a - b) <= rtol * np.maximum(1.0, np.maximum(np.abs(a), np.abs(b)))))


def _squares(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, one line per centre."""
    columns = np.ascontiguousarray(x.T)
    return np.stack([((columns - c[:, None]) ** 2).sum(axis=0) for c in centres])


def _moved(a: np.ndarray, b: np.ndarray) -> float:
    """The most by which two centres together have moved: rows with a wider gap keep their segment."""
    return float(np.sort(np.sqrt(((a - b) ** 2).sum(axis=1)))[-2:].sum())


def _nearest_and_gap(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row the nearest centre, its squared distance, and how much farther the second one is."""
    squares = _squares(x, centres)
    nearest_in, least = squares.argmin(axis=0), squares.min(axis=0)
    squares[nearest_in, np.arange(len(x))] = np.inf
    return nearest_in, least, np.sqrt(squares.min(axis=0)) - np.sqrt(least)


def _members(nearest_in: np.ndarray, k: int) -> np.ndarray:
    return (np.arange(k)[:, None] == nearest_in).astype(float)


class SegmentSums:
    """A task's rows, summed per nearest centre, without the ``most`` rows nearest to a border.

    Those are kept as they are.  ``gap`` is how much farther the second centre is than the
    nearest one, at least, for the summed rows; ``far`` is the farthest row of each centre.

    With a ``seed`` the kept rows are a draw instead: a row's chance falls with its distance
    from the border, and it weighs as much as its chance was small.  The sums are then what
    the weighted rows leave of the whole, so that both together are always the sums of all rows.
    """

    def __init__(self, centres: np.ndarray, most: int, seed: int | None = None):
        k, d = centres.shape
        self.rng = None if seed is None else np.random.default_rng(seed)
        self.centres, self.most, self.cost, self.gap = centres, most, 0.0, np.inf
        self.counts, self.sums, self.far, self.far_at = np.zeros(k), np.zeros((k, d)), np.zeros(k), np.zeros((k, d))
        self.near, self.near_in, self.near_gap = np.zeros((0, d)), np.zeros(0, dtype=int), np.zeros(0)
        self.near_rank = np.zeros(0)

    def add(self, x: np.ndarray) -> None:
        nearest_in, least, gap = _nearest_and_gap(x, self.centres)
        self.cost += least.sum()
        for i in np.unique(nearest_in[least > self.far[nearest_in]]):
            at = np.where(nearest_in == i, least, -1.0).argmax()
            self.far[i], self.far_at[i] = least[at], x[at]
        near = np.concatenate([self.near, x])
        near_in = np.concatenate([self.near_in, nearest_in])
        gaps = np.concatenate([self.near_gap, gap])
        ranks = np.concatenate([self.near_rank, gap if self.rng is None else gap * self.rng.random(len(x))])
        keep = slice(None)
        if len(near) > self.most:
            order = np.argpartition(ranks, self.most)
            keep, rest = order[:self.most], order[self.most:]
            self.gap = min(self.gap, ranks[rest].min())
            member = _members(near_in[rest], len(self.centres))
            self.counts += member.sum(axis=1)
            self.sums += member @ near[rest]
        self.near, self.near_in, self.near_gap, self.near_rank = near[keep], near_in[keep], gaps[keep], ranks[keep]

    def row(self) -> tuple:
        """The columns of ``SEGMENT_SUMS`` after ``fit``."""
        weight = np.ones(len(self.near))
        if self.rng is not None and self.gap > 0:
            weight = np.maximum(weight, self.near_gap / self.gap)
        more = _members(self.near_in, len(self.centres)) * (weight - 1)
        return (self.cost, self.gap, self.counts - more.sum(axis=1), (self.sums - more @ self.near).ravel(), self.far,
                self.far_at.ravel(), self.near.ravel(), self.near_in, weight)


def _sum_segments(fits: dict[int, np.ndarray], most: int, seeds: dict[int, int] | None = None):
    def run(batches):
        found = {fit: SegmentSums(centres, most, (seeds or {}).get(fit)) for fit, centres in fits.items()}
        for pdf in batches:
            x = pdf.to_numpy(dtype=float)
            for sums in found.values():
                if len(x):
                    sums.add(x)
        yield pd.DataFrame([(fit, *s.row()) for fit, s in found.items()],
                           columns=["fit", "cost", "gap", "counts", "sums", "far", "far_at", "near", "near_in", "weight"])
    return run


def _lloyd_steps(found, cur: np.ndarray, before: float, k: int, rtol: float, bounded: bool = True) -> tuple[np.ndarray, float, bool]:
    """The steps that one pass allows: new centres, the cost of ``cur``, and whether ``cur`` is a fixed point.

    Steps that are not ``bounded`` go on until the returned rows settle, while summed rows keep their segment.
    """
    d = cur.shape[1]
    part = {c: np.concatenate([np.asarray(v, dtype=float) for v in found[c].to_pylist()]) for c in ("counts", "sums", "far", "far_at")}
    near, near_in, weight = (found[c].combine_chunks().flatten().to_numpy() for c in ("near", "near_in", "weight"))
    near = near.reshape(-1, d)
    counts, sums = part["counts"].reshape(-1, len(cur)).sum(axis=0), part["sums"].reshape(-1, len(cur), d).sum(axis=0)
    cost = float(np.sum(found["cost"].to_numpy()))

    def add_up(at, near_in: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        member = _members(near_in, len(cur)) * weight[at]
        return member.sum(axis=1), member @ near[at]

    def means(n: np.ndarray, total: np.ndarray, where_empty: np.ndarray) -> np.ndarray:
        return np.where(n[:, None] > 0.5, total / np.maximum(n, 0.5)[:, None], where_empty)

    n, total = (a + b for a, b in zip((counts, sums), add_up(slice(None), near_in)))
    settled, used = means(n, total, cur), n > 0.5
    far, far_at = part["far"].reshape(-1, len(cur)), part["far_at"].reshape(-1, len(cur), d)
    farthest = [i for i in np.argsort(-far.max(axis=0)) if far[:, i].max() > 0]
    if used.sum() < k and farthest:
        more = [far_at[far[:, i].argmax(), i] for i in farthest[:k - int(used.sum())]]
        return np.array([*settled[used], *more]), float("inf"), False
    if _same_centres(settled, cur, rtol) or cost >= before:
        return cur, cost, True
    gap, start = float(np.min(found["gap"].to_numpy())) * (1 - 1e-9) if bounded else float("inf"), cur
    seen, near_gap = cur, np.full(len(near), -1.0)
    for _ in range(1000):
        now = settled
        if _moved(now, start) >= gap:
            break
        turn = np.flatnonzero(near_gap <= _moved(now, seen) * (1 + 1e-9))
        if len(turn) > len(near) / 10:  # assign all returned rows; until the centres are far from here, few of them can turn
            seen, (near_in, _, near_gap) = now, _nearest_and_gap(near, now)
            n, total = (a + b for a, b in zip((counts, sums), add_up(slice(None), near_in)))
            settled = means(n, total, now)
        else:
            before_in, after_in = add_up(turn, near_in[turn]), add_up(turn, _squares(near[turn], now).argmin(axis=0))
            settled = means(n - before_in[0] + after_in[0], total - before_in[1] + after_in[1], now)
        if _same_centres(settled, now, rtol) or not bounded and len(turn) > 1000 and _moved(settled, now) < 1e-3 * _moved(now, start):
            break
    return now, cost, False


def _pass(rows: DataFrame, task, current: dict[int, np.ndarray], before: dict[int, float], rtol: float, bounded: bool = True) -> dict:
    """One pass of ``task`` over all rows, and for each fit what :func:`_lloyd_steps` makes of it."""
    found = rows.mapInPandas(task, SEGMENT_SUMS).toArrow()
    with ThreadPoolExecutor() as pool:
        return dict(zip(current, pool.map(
            lambda k: _lloyd_steps(found.filter(pc.equal(found["fit"], k)), current[k], before[k], k, rtol, bounded), current)))


def _border_rows(rows: DataFrame) -> int:
    """Rows near a border that each task of a pass returns per fit."""
    return BORDER_ROWS // max(1, rows.rdd.getNumPartitions()) + 1


def approach_fixed_points(rows: DataFrame, feats: list[str], starts: dict[int, np.ndarray],
                          rtol: float = 1e-12) -> dict[int, np.ndarray]:
    """Centres from which few exact Lloyd steps are left, for each number of segments.

    Lloyd steps are short near their end, and among many rows only a few of them fit into a
    pass.  Here the steps after a pass go on until they settle on a weighted draw of rows.
    A draw errs only by the rows that change their segment, so the error shrinks with
    the way that is left.  Where a draw did not lower the cost over all rows, the fit goes back and
    takes steps with the rows nearest to a border alone, which always lower it; each time for twice as many passes.
    """
    ship_package(rows.sparkSession)
    most, passes = _border_rows(rows), 0
    current, best, before, ends = dict(starts), dict(starts), dict.fromkeys(starts, float("inf")), {}
    nearest_only, back, came_by_draw = dict.fromkeys(starts, 0), dict.fromkeys(starts, 1), set()
    while current:
        passes += 1
        task = _sum_segments(current, most, {k: passes for k in current if not nearest_only[k]})
        for k, (now, cost, settled) in _pass(rows, task, current, before, rtol, bounded=False).items():
            if cost >= before[k] and k in came_by_draw:
                current[k], before[k] = best[k], float("inf")
                back[k] *= 2
                nearest_only[k] = back[k]
                came_by_draw.discard(k)
            elif settled:
                ends[k] = current.pop(k)
            else:
                current[k], best[k], before[k] = now, current[k], cost
                (came_by_draw.discard if nearest_only[k] or cost == float("inf") else came_by_draw.add)(k)
                nearest_only[k] = max(0, nearest_only[k] - 1)
    return ends


def lloyd_fixed_points(data: DataFrame, feats: list[str], starts: dict[int, np.ndarray],
                       rtol: float = 1e-12) -> dict[int, tuple[list[list[float]], float]]:
    """For each number of segments, Lloyd steps from its start until every row is nearest the mean of its own segment.

    Each pass assigns every row to its nearest centre.  A row whose second centre is
    ``gap`` farther than its nearest one keeps its segment while no two centres have moved
    by that much together, so the pass returns such rows as sums, and the steps that follow
    assign only the rows near a border again, on the driver.  They are the steps that passes
    over all rows would take.  A last pass confirms the fixed point.

    While there are fewer than ``k`` segments with rows, the rows farthest from their
    centres become centres too, so a fit ends with ``k`` segments unless there are
    fewer distinct rows.  Every step but the last lowers the cost, so the steps end.
    """
    ship_package(data.sparkSession)
    rows = data.select(*[F.col(c).cast("double").alias(c) for c in feats])
    most = _border_rows(rows)
    current, before, done = dict(starts), dict.fromkeys(starts, float("inf")), {}
    while current:
        for k, (now, cost, settled) in _pass(rows, _sum_segments(current, most), current, before, rtol).items():
            current[k], before[k] = now, cost
            if settled:
                done[k] = (sorted(current.pop(k).tolist()), before[k])
    return done


def placed_rows(data: DataFrame, feats: list[str], key: str = CUSTOMER) -> DataFrame:
    """Feature columns, placed repeatably and cached.

    The rows are hash-partitioned by key into a fixed number of partitions and
    sorted within them: a seeded draw depends on row placement, and this
    makes it repeat from run to run.  The caller unpersists the result.
    """
    parts = int(data.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (data.select(key, *[F.col(c).cast("double").alias(c) for c in feats]).repartition(parts, key)
            .sortWithinPartitions(key, *feats).select(*feats).cache())


def _first_centres(x: np.ndarray, weight: np.ndarray, k: int, seed: int) -> np.ndarray:
    """k-means++ centres of weighted rows, after Lloyd steps on them; fewer where there are fewer distinct rows."""
    rng = np.random.default_rng(seed)
    centres = x[[rng.choice(len(x), p=weight / weight.sum())]]
    while len(centres) < k:
        chance = weight * _squares(x, centres).min(axis=0)
        if not chance.sum() > 0:
            break
        centres = np.vstack([centres, x[rng.choice(len(x), p=chance / chance.sum())]])
    for _ in range(100):
        member = _members(_squares(x, centres).argmin(axis=0), len(centres)) * weight
        n = member.sum(axis=1)[:, None]
        moved = np.where(n > 0, member @ x / np.where(n > 0, n, 1), centres)
        if _same_centres(moved, centres, 1e-9):
            break
        centres = moved
    return centres


def fit_kmeans_rows(rows: DataFrame, feats: list[str], ks: list[int], seed: int) -> dict[int, tuple[list[list[float]], float]]:
    """Centres and cost per number of segments, each a Lloyd fixed point over all of the placed rows.

    For k = 1 the cost is n x the sum of population variances.  The first centres of the other
    fits come from a draw in which half of a row's chance grows with its squared distance from
    the mean; rows weigh as much as their chance was small.
    """
    row = rows.agg(F.count("*").alias("n"), F.array(*map(F.avg, feats)).alias("means"),
                   F.array(*map(F.var_pop, feats)).alias("variances")).first()
    means, total = [m or 0.0 for m in row.means], float(row.n * sum(v or 0.0 for v in row.variances))
    fits = {1: ([means], total)} if 1 in ks else {}
    several = [k for k in ks if k > 1]
    if several:
        if not row.n:
            raise ValueError("no rows to cluster")
        far = _sq_distances([F.col(c) for c in feats], [means])[0] / F.lit(total) if total else F.lit(0.0)
        chance = F.least(F.lit(1.0), F.lit(START_ROWS / 2) * (far + F.lit(1.0 / row.n)))
        drawn = rows.withColumn("_chance", chance).filter(F.rand(seed) < F.col("_chance")).toArrow()
        x = np.column_stack([drawn[c].to_numpy() for c in feats])
        if not len(x):
            x = np.array([means])
        weight = 1 / drawn["_chance"].to_numpy() if drawn.num_rows else np.ones(1)
        starts = {k: _first_centres(x, weight, k, seed) for k in several}
        if row.n > BORDER_ROWS:
            starts = approach_fixed_points(rows, feats, starts)
        fits |= lloyd_fixed_points(rows, feats, starts)
    return fits


def fit_kmeans(data: DataFrame, feats: list[str], k: int, seed: int, key: str = CUSTOMER,
               max_iter: int = 300) -> tuple[list[list[float]], float]:
    """Centres and cost of MLlib's k-means fit, continued to a Lloyd fixed point where it isn't one."""
    rows = placed_rows(data, feats, key)
    try:
        vectors = VectorAssembler(inputCols=feats, outputCol="features").transform(rows)
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="features").fit(vectors)
        return lloyd_fixed_points(rows, feats, {k: np.array(model.clusterCenters())})[k]
    finally:
        rows.unpersist()


def kmeans_segments(df: DataFrame, cols: list[str], k: int = 4, seed: int = 123,
                    key: str = CUSTOMER, scale: bool = True) -> DataFrame:
    """Adds ``segment`` (0 .. k-1) to every row, clustering on z-scored columns.

    The clustering uses the standardized values (population standard deviation);
    the returned rows keep their unscaled values, so profiles can be taken on them.
    """
    if scale:
        zcols = standardized_exprs(cols, fit_standardizer(df, cols))
    else:
        zcols = [F.col(c).cast("double") for c in cols]
    znames = [f"_z{i}" for i in range(len(cols))]
    scaled = df.select(key, *[z.alias(n) for z, n in zip(zcols, znames)])
    centres, _ = fit_kmeans(scaled, znames, k, seed, key)
    return df.withColumn("segment", nearest(zcols, centres))


def kmeans_elbow(df: DataFrame, cols: list[str], ks=range(1, 11), seed: int = 333, key: str = CUSTOMER) -> DataFrame:
    """Centres and within-cluster sum of squares per k on the columns as they are: ``(k, centres, sse)``.

    The fits for all k share their passes over the rows.
    """
    rows = placed_rows(df, cols, key)
    try:
        fits = fit_kmeans_rows(rows, cols, list(ks), seed)
    finally:
        rows.unpersist()
    return df.sparkSession.createDataFrame([(int(k), *fits[k]) for k in ks], "k int, centres array<array<double>>, sse double")


def segment_values(matrix: DataFrame, cols: list[str], monthly: DataFrame, lifespans: DataFrame, k: int = 4, seed: int = 123) -> DataFrame:
    """Segments of customers by ``cols``, with the mean monthly spend, the lifespan and the value of their customers.

    ``monthly`` holds the revenue per customer and month, ``lifespans`` the months from first to
    last order.  Customers without an address count as one customer of a segment, not in its
    money.  ``matrix`` is read several times, so pass a table that is already written.
    """
    found = kmeans_segments(matrix, cols, k, seed)
    spend = monthly.groupBy(CUSTOMER).agg(F.sum("revenue").alias("revenue"), F.count("*").alias("months"))
    centre = F.array(*map(F.avg, standardized_exprs(cols, fit_standardizer(matrix, cols))))
    return (found.join(spend, CUSTOMER, "left").join(lifespans.filter(F.col(CUSTOMER).isNotNull()), CUSTOMER, "left")
            .groupBy("segment")
            .agg(centre.alias("centre"), F.count("*").alias("customers"),
                 safe_divide(F.sum("revenue"), F.sum("months")).alias("avg_monthly_revenue"),
                 F.avg("lifespan_months").alias("lifespan_months"))
            .withColumn("clv", F.col("avg_monthly_revenue") * F.col("lifespan_months")))


def segment_profile(df: DataFrame, cols: list[str], segment: str = "segment") -> DataFrame:
    """Mean of each column per segment, rounded half to even to a whole number.

    Returns ``(segment, feature, mean_value, customers)``; means skip NULLs.
    """
    cells = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in cols]
    # every row yields one cell per column, so the cell count is the segment size
    return (df.select(segment, F.inline(F.array(*cells)))
            .groupBy(segment, "feature")
            .agg(F.bround(F.avg("v"), 0).alias("mean_value"), F.count("*").alias("customers"))
            .select(F.col(segment).cast("int").alias("segment"), "feature", "mean_value",
                    "customers"))
