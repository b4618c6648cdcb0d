"""A keyed table maintained by micro-batches.

Every micro-batch writes the rows it changes into its own folder
``<path>/batch_id=<n>``, overwriting that folder only; a replay of batch n after
a failure therefore produces the same folder again.  After every
:data:`FOLDED_BATCHES` batches the table as it stood is also written as a whole,
sorted by key, to ``<path>_snapshots/batch_id=<n>``.  The current table is the
latest snapshot together with the batches after it, so reading it takes a bounded
number of folders however long the stream runs; older folders are no longer read
and may be deleted.  Lookups of earlier state use only what earlier batches wrote,
so a replayed batch sees exactly the state it saw the first time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"
#: Batches after which the table is written as a whole.
FOLDED_BATCHES = 20


class KeyedLedger:
    """``sums`` names columns whose rows add up per key; without it the newest row of a key counts."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], sums: list[str] | None = None):
        self.spark = spark
        self.path = path
        self.snapshots = f"{path}_snapshots"
        self.keys = list(keys)
        self.sums = sums

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id}")
        folded = max(self._written(self.snapshots, batch_id), default=-1)
        if batch_id - folded > FOLDED_BATCHES:
            state = self.current(before=batch_id)
            if state is not None:
                (state.repartitionByRange(*self.keys).sortWithinPartitions(*self.keys)
                 .write.mode("overwrite").parquet(f"{self.snapshots}/{BATCH}={batch_id - 1}"))

    def _written(self, root: str, before: int | None) -> list[int]:
        """Numbers of the complete batch folders in ``root``; none if it doesn't exist."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(root)
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not files.exists(path):
            return []
        names = [f.getPath().getName() for f in files.listStatus(path)]
        numbers = sorted(int(n.split("=")[1]) for n in names if n.startswith(f"{BATCH}="))
        recent = [n for n in numbers if before is None or n < before][-2 * FOLDED_BATCHES:]
        return [n for n in recent if files.exists(self.spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{BATCH}={n}/_SUCCESS"))]

    def folders(self, before: int | None = None) -> list[str]:
        """What holds the table: the latest snapshot, if there is one, and the batches after it."""
        folded = max(self._written(self.snapshots, before), default=-1)
        recent = [f"{self.path}/{BATCH}={n}" for n in self._written(self.path, before) if n > folded]
        return ([f"{self.snapshots}/{BATCH}={folded}"] if folded >= 0 else []) + recent

    def current(self, before: int | None = None, only: Column | None = None) -> DataFrame | None:
        """The table, or its rows where ``only`` holds for the key; None before anything is written.

        With ``before``, as it stood before that batch.
        """
        folders = self.folders(before)
        if not folders:
            return None
        read = [self.spark.read.option("basePath", f.rsplit("/", 1)[0]).parquet(f) for f in folders]
        rows = reduce(DataFrame.unionByName, read)
        if only is not None:
            rows = rows.filter(only)
        values = [c for c in rows.columns if c not in self.keys and c != BATCH]
        if self.sums:
            return rows.groupBy(*self.keys).agg(*[F.sum(c).cast(rows.schema[c].dataType).alias(c) for c in self.sums])
        return (rows.groupBy(*self.keys)
                .agg(F.max_by(F.struct(*values), BATCH).alias("_v"))
                .select(*self.keys, *[F.col("_v")[c].alias(c) for c in values]))


def near_keys(arrived: DataFrame, key: str, ranges: int = 32) -> Column | None:
    """A filter for a numeric ``key`` that lets the scan skip files and row groups without arrived keys.

    The arrived keys lie in at most ``ranges`` narrow ranges, so a single late key adds only
    its own neighbourhood.  None if nothing has arrived.
    """
    low, high = arrived.agg(F.min(key), F.max(key)).first()
    if low is None:
        return None
    part = F.floor((F.col(key).cast("double") - low) * ranges / (high - low + 1))
    found = arrived.groupBy(part.alias("part")).agg(F.min(key).alias("low"), F.max(key).alias("high")).collect()
    return reduce(Column.__or__, [F.col(key).between(r.low, r.high) for r in found])


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and raise its error, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
