"""Stream sources, run-to-completion helper and a batch-versioned upsert table.

Upserts use ``foreachBatch``: each micro-batch folds its partial results into
the previous table version and writes version ``v=<batch_id>``. A batch that
is replayed after a stop rewrites the same version, and readers only ever see
complete versions (those with a ``_SUCCESS`` marker), so restarts neither lose
nor repeat rows. Each version is a full rewrite, which suits the states kept
this way: one row per symbol, per ticker, per open bar or per (series, date),
sizes set by the number of entities rather than by the volume streamed. The
trade tables, which grow with the stream, are appended instead.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def watch_path(path: str) -> str:
    """A path the file stream source can watch: directories as they are; a
    single file as a one-file glob (the source lists directories or globs)."""
    if os.path.isdir(path) or not path.endswith(".parquet"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving under ``path`` as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(watch_path(path))


def run_to_completion(df: DataFrame, checkpoint: str, batch_fn: Callable | None = None,
                      output_mode: str = "append", sink=None) -> None:
    """Process everything currently available, then stop (restartable from ``checkpoint``)."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True)
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    elif sink is not None:
        writer = sink(writer)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


class VersionedTable:
    """A table kept as complete snapshots, one per committed micro-batch."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self._written: list[int] = []

    def _versions(self, spark: SparkSession) -> list[int]:
        fs, path = _fs(spark, self.root)
        if not fs.exists(path):
            return []
        out = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def latest(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The newest complete version (older than ``before`` when given)."""
        versions = [v for v in self._versions(spark) if before is None or v < before]
        if not versions:
            return None
        return spark.read.parquet(f"{self.root}/v={versions[-1]}")

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Commit a version. Of the versions that this object wrote, the last two stay: one
        for readers and one to build on should the batch be replayed."""
        df.write.mode("overwrite").parquet(f"{self.root}/v={batch_id}")
        self._written.append(batch_id)
        fs, root = _fs(df.sparkSession, self.root)
        for old in self._written[:-2]:
            fs.delete(root.suffix(f"/v={old}"), True)
        self._written = self._written[-2:]

    def upsert(self, batch: DataFrame, batch_id: int,
               combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Fold ``batch`` into the previous version with ``combine`` (an
        associative per-key reduction) and commit it as this batch's version."""
        prev = self.latest(batch.sparkSession, before=batch_id)
        merged = batch if prev is None else prev.unionByName(batch)
        out = combine(merged)
        self.write(out, batch_id)
        return out
