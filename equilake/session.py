"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (partition coalescing,
# skew-join splitting, runtime broadcast of small sides), UTC session time so
# dates derived from instants never depend on the machine, and Arrow for the
# Python-worker stages that parse HTML.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 << 20


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "equilake", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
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
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming checkpoints or land intermediate
    tables write below this folder, so every executor sees the same files and a
    lost executor's work can be recomputed or re-read. On a cluster the
    setting must be present (it is the deployer's choice, never a machine-local
    guess); only a local-mode session without it gets a fresh temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        path = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="equilake-"))
    return path.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the shared folder for one run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` only when none is set."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    os.makedirs(fallback, exist_ok=True)
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df`` for a Python step over long texts, which Spark then hands over a few MB at a time.

    A worker holds whole batches, and Spark's own ones grow with the table up to ten times
    this size. The setting is the session's, as it counts when the step runs; one that the
    session was given stays.
    """
    if df.sparkSession.conf.get(BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)
    return df


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and continue from it.

    Used after Python-worker stages (HTML parsing) whose output feeds several
    branches of a plan: the parse runs once, later stages read the written
    files, and a lost executor's share is re-read rather than re-parsed.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))
    # Without a persisted copy, writing the checkpoint recomputes the plan a
    # second time after the eager count.
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    written = df.checkpoint(eager=True)
    df.unpersist()
    return written
