"""Spark session settings and shared working folders.

Every job in the library is a lazy DataFrame plan; the helpers here only pick
sensible defaults for a session and find the shared folder that jobs use to
materialise intermediate tables (lineage cuts, sink outputs, stream progress).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a fraud-lake session should run with.  Adaptive execution re-plans
# joins and shuffle sizes from runtime statistics and splits skewed join
# partitions, which matters because merchants, cards and devices are skewed.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "fraudlake",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  Only a
    local-mode session without that setting (a test or a laptop run) gets a
    fresh folder of its own, because there the local disk is the whole cluster.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        # The configured folder itself is stable across sessions; Spark adds a
        # per-application subfolder only for checkpoint() data.
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    made = tempfile.mkdtemp(prefix="fraudlake-")
    sc.setCheckpointDir(made)
    return made


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique output folder for one run of ``job`` under the shared folder."""
    path = os.path.join(shared_dir(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")
    return path


def state_dir(spark: SparkSession, name: str) -> str:
    """A stable folder under the shared folder, kept between runs (tables, progress)."""
    return os.path.join(shared_dir(spark), "state", name)
