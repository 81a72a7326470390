"""Ranked full-text search by best positions.

A document's score for a query adds one impact per query term that it holds. Documents are
indexed once, as the query terms that each holds; searching goes through the index in blocks
of documents. In a block every term has an impact list, its documents by falling impact.

The lists of a query are read from the top. Every document met there is looked up in all of
the query's lists at once, so its score is final, and its places in those lists count as
seen. A list's best position is the end of its unbroken run of seen places. A document that
was never met stands behind the best position of every list, so the impacts right behind
them add up to a bound for all such documents. Places seen by look-up push best positions
further than reading alone would, and the search of a block stops as soon as the bound is
strictly below the score of the last ranked document, ties included.

Ranks carry over from block to block within a task, so later blocks stop earlier; each task
returns its best documents, and the best of those are the result.
"""

from __future__ import annotations

import math
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equilake.llm.common import write_once

# Ship this module's code with the tasks, so Python workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOP = 50
K = 20  # how much a term's first occurrences count beside further ones
# Bytes of query text that are searched for at once, and cells of a block's look-up table
# (terms times documents); both bound memory.
QUERY_BYTES = 1 << 18
CELLS = 1 << 24
FIRST_READ = 16

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; in UTF-8
# the latter are exactly the bytes from 0x80. Everything else becomes a space.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in order, A-Z lower-cased. None has none."""
    return (text or b"").translate(_FOLD).split()


def _index(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, its number of terms ``n``, and the numbers and counts of the query terms it
    holds. Documents without terms are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sizes, ends, found, times = [], [], [0], [], []
            for row, text in enumerate(batch.column(1)):
                words = terms(text.as_py())
                if not words:
                    continue
                counts = Counter(words)
                held = counts.keys() & numbers.keys()
                found.extend(map(numbers.__getitem__, held))
                times.extend(map(counts.__getitem__, held))
                rows.append(row)
                sizes.append(len(words))
                ends.append(len(found))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(found, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(times, pa.int64()))], ["doc_id", "n", "terms", "times"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id bigint, n bigint, terms array<int>, times array<bigint>")


class Ranking:
    """The best documents of one query so far: highest scores first, then smallest ids."""

    def __init__(self, top: int):
        self.top, self.scores, self.ids = top, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def last(self) -> int:
        """The score to reach: that of the last rank, or 0 while ranks are free."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 0

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = (scores > 0) & (scores >= self.last())
        if good.any():
            scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, ids[good])
            order = np.lexsort((ids, -scores))[:self.top]
            self.scores, self.ids = scores[order], ids[order]


class Block:
    """Impact lists of a block of documents, with a table to look up any document in any list."""

    def __init__(self, ids: np.ndarray, owner: np.ndarray, term: np.ndarray, impact: np.ndarray, n_terms: int):
        order = np.lexsort((-impact, term))
        self.ids, self.docs = ids, owner[order]
        self.impact = np.append(impact[order], 0)  # the last place stands for "not in the list"
        self.starts = np.searchsorted(term[order], np.arange(n_terms + 1))
        self.place = np.full((n_terms, len(ids)), len(order), np.int32)
        self.place[term[order], self.docs] = np.arange(len(order))
        self.seen = np.zeros(len(order) + 1, bool)
        self.met = np.zeros(len(ids), bool)

    def search(self, query: np.ndarray, ranking: Ranking) -> None:
        """Bring the block's documents for the terms ``query`` into ``ranking``."""
        lists = [(t, self.starts[t], self.starts[t + 1]) for t in query if self.starts[t] < self.starts[t + 1]]
        if not lists:
            return
        listed = np.array([t for t, _, _ in lists])
        best = np.array([start for _, start, _ in lists])  # the first place not seen
        ends = np.array([end for _, _, end in lists])
        for start, end in zip(best, ends):
            self.seen[start:end] = False
        self.met[:] = False
        read = FIRST_READ
        while True:
            bound = int(self.impact[np.where(best < ends, best, -1)].sum())
            if bound == 0 or bound < ranking.last():
                return
            met = np.concatenate([self.docs[a:min(a + read, b)] for a, b in zip(best, ends)])
            new = np.unique(met[~self.met[met]])
            self.met[new] = True
            places = self.place[listed[:, None], new]
            self.seen[places] = True
            ranking.add(self.impact[places].sum(axis=0), self.ids[new])
            for i, (a, b) in enumerate(zip(best, ends)):
                ahead = self.seen[a:b]
                run = int(ahead.argmin()) if a < b else 0
                best[i] = b if a < b and ahead[run] else a + run
            read *= 2


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows of an index part in tables of ``size`` documents."""
    held, n = [], 0
    for batch in batches:
        while len(batch):
            part = batch.slice(0, size - n)
            held.append(part)
            n += len(part)
            batch = batch.slice(len(part))
            if n == size:
                yield pa.Table.from_batches(held)
                held, n = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _search(index: DataFrame, queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_words: int,
            top: int) -> DataFrame:
    """``query`` (its number), ``doc_id`` and ``score``: the best documents of every task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rankings = [Ranking(top) for _ in queries]
        for table in _blocks(batches, max(64, CELLS // max(1, len(weights)))):
            term, times = (table[c].combine_chunks().flatten().to_numpy() for c in ("terms", "times"))
            size = table["n"].to_numpy()
            held = np.diff(np.concatenate([[0], np.cumsum([len(x) for x in table["terms"]])]))
            owner = np.repeat(np.arange(len(table)), held)
            damping = K * (50 + (50 * size * n_docs) // n_words)
            impact = weights[term] * ((1_000_000_000 * times) // (1000 * times + damping[owner]))
            block = Block(table["doc_id"].to_numpy(), owner, term, impact, len(weights))
            for query, ranking in zip(queries, rankings):
                block.search(query, ranking)
        for number, ranking in enumerate(rankings):
            if len(ranking.ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ranking.ids), number, np.int32)), pa.array(ranking.ids),
                     pa.array(ranking.scores)], ["query", "doc_id", "score"])

    return index.mapInArrow(run, "query int, doc_id bigint, score bigint")


def _ranked(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    """Search for the items of one block of queries."""
    spark = docs.sparkSession
    wanted = defaultdict(set)
    for row in items.select("item_id", F.col("text").cast("binary").alias("text")).collect():
        wanted[row["item_id"]].update(terms(row["text"]))
    numbers = {term: i for i, term in enumerate(sorted(set().union(*wanted.values())))}
    index = write_once(_index(docs, numbers), "search-index")
    n_docs, n_words = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = {r["term"]: r["df"] for r in index.select(F.explode("terms").alias("term")).groupBy("term")
            .agg(F.count(F.lit(1)).alias("df")).collect()}
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(i, 0) + 1)))
                        for i in range(len(numbers))], np.int64)
    queries = [np.array(sorted(numbers[t] for t in found), np.int64) for found in wanted.values()]
    named = spark.createDataFrame(list(enumerate(wanted)), f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
    best = _search(index.filter("doc_id is not null"), queries, weights, n_docs, n_words, top)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .join(named, "query").select("item_id", "rank", "doc_id", "score"))


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents (``doc_id``, ``text``) for each of ``items`` (``item_id``,
    ``text``): ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    * Only scores above 0 are ranked; equal ones go by the smaller ``doc_id``.
    * A null text has no terms. Items without terms, or whose terms no document holds, have
      no rows; rows that share an ``item_id`` are one item with the terms of all.
    * Repeated documents are ranked as often as they occur. Documents without an id count for
      the statistics but aren't ranked.
    * Empty tables give an empty result.

    Items are taken in blocks of about ``QUERY_BYTES`` of text, each with a pass of its own over
    the documents; terms and weights of a block are what tasks and the Spark driver hold.
    """
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // QUERY_BYTES
    found = [_ranked(docs, items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), top)
             for block in range(blocks)]
    for more in found[1:]:
        found[0] = found[0].union(more)
    return found[0]
