"""Jobs that write run on a Spark session without any configuration of its own."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

SCRIPT = """
import sys
from pyspark.sql import SparkSession
from shopvalue.plans.products import kmeans_segments
from shopvalue.session import WORK_DIR, work_dir
spark = SparkSession.builder.master("local[2]").config("spark.sql.shuffle.partitions", 2).config("spark.ui.enabled", False).getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert kmeans_segments(spark, sys.argv[1]).select("segment").distinct().count() == 4
spark.conf.set(WORK_DIR, "/elsewhere")
assert work_dir(spark, "x") == "/elsewhere/shopvalue/x"
"""


def test_an_unconfigured_session_gets_a_work_folder(sf0001):
    env = os.environ | {"SPARK_CONF_DIR": tempfile.mkdtemp(prefix="no-conf-"), "PYTHONPATH": os.pathsep.join(sys.path)}
    subprocess.run([sys.executable, "-c", SCRIPT, sf0001], env=env, check=True, timeout=300)
