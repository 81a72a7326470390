"""Exact copies of documents, found by a stateful stream.

Documents are read as a stream. For each digest of a text, Spark's keyed state on disk
keeps how often it has come, the largest document id and where that document's text lies
(file and row), but never the text. State has no expiry, so a copy is recognised however
long after its original it arrives, and a stream that is started again on the same
checkpoint reads only new files.

A digest that comes again is a hit, and hits are checked by their full bytes: texts that
share a digest but differ are told apart by the texts themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.llm.common import write_once
from equilake.session import new_work_path

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Else every partition of the state reserves several MB of disk, however small it is.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _located(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """``text`` (null as empty), its ``digest`` and ``at``: id, file and row of the document."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select(text.alias("text"), digest(text).alias("digest"), F.struct(
        F.col("doc_id"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("at"))


def _watched(path: str) -> str:
    """``path`` as a pattern that matches only itself: file streams take folders or patterns,
    so this serves single files too."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def update_state(spark: SparkSession, path: str, checkpoint: str, digest: Callable[[Column], Column] = sha256) -> None:
    """Take the documents that landed in ``path`` since the last run into the state at ``checkpoint``."""
    stream = spark.readStream.schema(spark.read.parquet(path).schema).parquet(_watched(path))
    state = _located(stream, digest).groupBy("digest").agg(F.max("at").alias("keep"), F.count(F.lit(1)).alias("copies"))
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:  # the query takes the settings over when it starts
        query = (state.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).format("noop").start())
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()


def read_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``digest``, ``keep`` (id, file and row of the document that stays) and ``copies``."""
    state = spark.read.format("statestore").load(checkpoint)
    names = state.schema["value"].dataType.names
    return state.select("key.digest", F.col("value")[names[0]].alias("keep"), F.col("value")[names[1]].alias("copies"))


def exact_copies(spark: SparkSession, path: str, checkpoint: str | None = None,
                 digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document in ``path``: ``doc_id``, ``keep_id`` (the largest id among equal
    texts), ``group_size``, ``kept`` and ``text_sha256``.

    ``checkpoint`` names the state of an earlier run to go on from; it must have seen the same
    folder. Null texts are empty, and empty texts are copies of each other. Of repeated rows
    with the same id exactly one is kept. A null id is smaller than any other. An empty
    table gives an empty result.
    """
    checkpoint = checkpoint or new_work_path(spark, "copies-state")
    update_state(spark, path, checkpoint, digest)
    groups = write_once(read_state(spark, checkpoint), "copies")
    docs = _located(spark.read.parquet(path), digest)
    # The smallest and largest bytes of a digest are equal only if all its texts are. Tasks
    # combine their copies first, so a text that a third of all documents share stays a row per
    # task; while the list of hits is small, Spark drops other texts before the shuffle.
    hits = groups.filter("copies > 1").select("digest")
    differ = write_once(docs.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high"))
                        .join(hits, "digest", "left_semi").filter("low <> high").select("digest"), "clashes")
    rows = docs.select("digest", "at", F.sha2("text", 256).alias("text_sha256"))
    if differ.isEmpty():
        found = rows.join(groups, "digest")
    else:
        by_text = (docs.join(differ, "digest", "left_semi").groupBy("text")
                   .agg(F.max("at").alias("keep"), F.count(F.lit(1)).alias("copies")))
        texts = docs.join(differ, "digest", "left_semi").select("text", "at", F.sha2("text", 256).alias("text_sha256"))
        kinds = ["at", "text_sha256", "keep", "copies"]
        found = (rows.join(differ, "digest", "left_anti").join(groups, "digest").select(kinds)
                 .union(texts.join(by_text, "text").select(kinds)))
    return found.select(F.col("at.doc_id").alias("doc_id"), F.col("keep.doc_id").alias("keep_id"),
                        F.col("copies").alias("group_size"), F.col("at").eqNullSafe(F.col("keep")).alias("kept"),
                        "text_sha256")
