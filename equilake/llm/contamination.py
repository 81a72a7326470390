"""Benchmark passages inside training documents.

A benchmark item counts as found where 13 of its words in a row (all of them, if
it has fewer) stand in a document. Such a window can only lie in a document that
holds the window's rarest word, so documents are joined with the benchmark on
those words alone; the words around each occurrence then decide exactly.

Columns are built-in functions and joins throughout, so the work runs inside the
JVM and spreads over documents whatever the benchmark's size.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equilake.llm.common import text_or_empty, write_once

WINDOW = 13
# Everything in ASCII but letters and digits ends a word; other characters belong to words.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Stands for the document itself among its words, none of which is a space.
DOCUMENT = " "


def tokens(text: Column) -> Column:
    """Words of ``text`` with A-Z in lower case and other letters as they are."""
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lowered, BREAKS), "")


def item_windows(benchmark: DataFrame) -> DataFrame:
    """One row per item and distinct window: ``item_id``, ``window`` (its words)."""
    items = (benchmark.select("item_id", tokens(text_or_empty()).alias("__w"))
             .withColumn("__n", F.size("__w")).filter("__n > 0"))
    starts = F.sequence(F.lit(1), F.greatest(F.col("__n") - WINDOW + 1, F.lit(1)))
    return (items.select("item_id", "__w", F.explode(starts).alias("__s"))
            .select("item_id", F.slice("__w", F.col("__s"), F.lit(WINDOW)).alias("window")).distinct())


def _benchmark_words(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Per document, which words of the benchmark it holds, and one row for itself."""
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    vocabulary = vocabulary.union(docs.sparkSession.createDataFrame([(DOCUMENT,)], "word string"))
    words = docs.select("doc_id", tokens(text_or_empty()).alias("__w"))
    words = words.select("doc_id", F.size("__w").cast("long").alias("n_words"),
                         F.explode(F.array_append(F.array_distinct("__w"), DOCUMENT)).alias("word"))
    return words.join(vocabulary, "word")


def _rarest_words(windows: DataFrame, found: DataFrame) -> DataFrame:
    """Each distinct window with its rarest word over all documents, and where it stands."""
    counts = found.groupBy("word").agg(F.count(F.lit(1)).alias("__df"))
    words = (windows.select("window").distinct()
             .select("window", F.posexplode("window").alias("offset", "word")))
    first = F.min(F.struct("__df", "word", "offset")).alias("__first")
    return (words.join(counts, "word").groupBy("window").agg(first)
            .select("window", "__first.word", "__first.offset"))


def occurrences(docs: DataFrame, found: DataFrame, windows: DataFrame) -> DataFrame:
    """Where each window stands: ``doc_id``, ``start`` (word number from 0), ``window``.

    A window that lacks one of its words in every document has no rarest word and
    can't occur.
    """
    rarest = write_once(_rarest_words(windows, found), "rarest-words")
    candidates = (found.join(rarest.select("word").distinct(), "word")
                  .groupBy("doc_id").agg(F.collect_set("word").alias("__rare"))
                  .withColumnRenamed("doc_id", "__id"))
    texts = (docs.select("doc_id", "text")
             .join(candidates, F.col("doc_id").eqNullSafe(F.col("__id")))
             .select("doc_id", "__rare", tokens(text_or_empty()).alias("__w")))
    places = F.filter(F.transform("__w", lambda x, i: F.struct(x.alias("word"), i.alias("at"))),
                      lambda p: F.array_contains("__rare", p["word"]))
    before = F.lit(WINDOW - 1)
    around = F.transform(places, lambda p: F.struct(
        p["word"].alias("word"), p["at"].alias("at"),
        F.least(p["at"], before).alias("before"),
        F.slice("__w", F.greatest(p["at"] - before, F.lit(0)) + 1, F.lit(2 * WINDOW - 1)).alias("near")))
    near = texts.select("doc_id", F.inline(around))
    # Bounds first: the window has to begin and end inside the words at hand.
    begins = F.col("before") - F.col("offset")
    fits = (begins >= 0) & (begins + F.size("window") <= F.size("near"))
    return (near.join(rarest, "word").filter(fits)
            .filter(F.slice("near", begins + 1, F.size("window")) == F.col("window"))
            .select("doc_id", (F.col("at") - F.col("offset")).alias("start"), "window").distinct())


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: words, words inside benchmark windows, items and verdict.

    ``contaminated`` means that at least a twentieth of the words are hit. Null texts
    have no words, an item without words or id is never named, and rows that share a
    ``doc_id`` are judged together.
    """
    windows = write_once(item_windows(benchmark), "benchmark-windows")
    found = write_once(_benchmark_words(docs, windows), "benchmark-words")
    hits = write_once(occurrences(docs, found, windows), "benchmark-hits")

    spans = hits.groupBy("doc_id", "start").agg((F.col("start") + F.max(F.size("window"))).alias("end"))
    so_far = Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("end") - F.greatest("start", F.coalesce("__reached", F.lit(0)))
    covered = (spans.withColumn("__reached", F.max("end").over(so_far))
               .groupBy("doc_id").agg(F.sum(F.greatest(new, F.lit(0))).alias("n_hit")))
    named = (hits.select("doc_id", "window").distinct().join(windows, "window")
             .groupBy("doc_id").agg(F.collect_set(F.col("item_id").cast("string")).alias("items")))
    per_doc = (covered.join(named, covered["doc_id"].eqNullSafe(named["doc_id"]), "left")
               .select(covered["doc_id"].alias("__id"), "n_hit", "items"))

    result = (found.filter(F.col("word") == DOCUMENT).select("doc_id", "n_words")
              .join(per_doc, F.col("doc_id").eqNullSafe(F.col("__id")), "left"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return result.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array(items), ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose document is not contaminated."""
    bad = (find_contamination(docs, benchmark).filter("contaminated")
           .select(F.col("doc_id").alias("__id")).distinct())
    return docs.join(bad, F.col("doc_id").eqNullSafe(F.col("__id")), "left_anti")
