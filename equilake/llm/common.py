"""Helpers shared by the corpus operators: word rules, written tables, ASCII case."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.session import new_work_path

# Characters that separate words: the space and the ASCII controls from tab to
# carriage return. Python's ``bytes.split()`` separates at exactly the same ones.
WORD_GAP = r"[\x20\x09-\x0D]"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of ``text`` as an array."""
    return F.array_remove(F.split(text, WORD_GAP + "+"), "")


def write_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return a reader of that table.

    Cuts the lineage, so a lost executor costs a re-read of the table and not a
    second pass over the corpus.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_and_free(df: DataFrame, name: str) -> DataFrame:
    """``write_once``, after which Spark deletes the shuffle files of the write at once."""
    conf, setting = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        return write_once(df, name)
    finally:
        conf.set(setting, before)
