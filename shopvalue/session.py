"""Session helpers: a tuned SparkSession builder and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


#: Session setting that names the work folder; unlike Spark's own it can be changed while a session runs.
WORK_DIR = "shopvalue.work.dir"


def build_session(master: str | None = None, app_name: str = "shopvalue",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs are tuned for.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` so that a
    shuffle partition holds roughly 100-200 MB; adaptive execution then coalesces
    small partitions and splits skewed ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder for what jobs write: ``shopvalue.work.dir``, else ``spark.checkpoint.dir``.

    Where neither is set and Spark runs in local mode, a fresh local folder is made and
    noted in ``shopvalue.work.dir``; on a cluster one of them is required, because all
    executors must see the folder.
    """
    base = spark.conf.get(WORK_DIR, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set spark.checkpoint.dir or {WORK_DIR} to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="shopvalue-")
        spark.conf.set(WORK_DIR, base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


def work_dir(spark: SparkSession, name: str) -> str:
    """Folder for tables and stream checkpoints that jobs write, under :func:`checkpoint_base`."""
    return os.path.join(checkpoint_base(spark).rstrip("/"), "shopvalue", name)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once, written to the shared checkpoint folder and read back.

    For inputs a job reads several times around driver-side fits (statistics, then
    model iterations, then scoring): every later read scans the written rows instead
    of recomputing the scans and shuffles behind them, and a lost executor costs a
    re-read, not a re-run of that lineage.
    """
    checkpoint_base(df.sparkSession)
    return df.checkpoint(eager=True)


class StepTables:
    """Tables that a job of several steps writes for itself, each taking the place of the one before.

    They lie in a new folder of the shared work folder, so a failure repeats one step only.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.steps = spark, work_dir(spark, f"{name}-{uuid.uuid4().hex}"), 0

    def write(self, df: DataFrame) -> DataFrame:
        """``df`` written and read again; the table of the step before is removed, as ``df`` has been computed."""
        before, self.steps = f"{self.folder}/{self.steps}", self.steps + 1
        df.write.parquet(f"{self.folder}/{self.steps}")
        if self.steps > 1:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(before)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{self.steps}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Operators that run Python inside tasks (``mapInPandas``) call this.  When the
    package is installed on every executor it is harmless; otherwise the package's
    sources are zipped and distributed with ``addPyFile``.
    """
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="shopvalue-py-"), "shopvalue.zip")
    with zipfile.ZipFile(target, "w") as z:
        for dirpath, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, f)
                    z.write(full, os.path.relpath(full, root))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
