"""Removal of repeated passages, byte by byte.

A byte goes where it lies in a string of ``LENGTH`` bytes that also starts earlier in
the corpus. Such strings are found by putting suffixes in order, as far as their first
``LENGTH`` bytes, one bucket at a time:

1. A difference cover picks about a seventh of all places so that any two places have
   picked ones at the same distance, less than ``PERIOD``, behind them. The strings at
   picked places are ranked first; of the ranks, only whether another place shares it
   is needed.
2. A suffix can only repeat for ``LENGTH`` bytes if a picked place close behind its
   start shares its rank. All others, most of the corpus, need no ordering.
3. The rest is ordered in rounds of buckets, so disk and memory hold a part of it at
   any moment. Keys are 64-bit fingerprints of the strings, as only equality counts.

Tasks pack suffixes into arrays. Equal strings inside one stretch of text are settled
there and only the first goes on, so a string found everywhere costs a bucket one entry
for each stretch and not one for each occurrence.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilake.llm.common import write_and_free

LENGTH = 100
PERIOD = 57
# Differences of these numbers give every remainder of PERIOD.
COVER = [0, 1, 3, 13, 32, 36, 43, 52]
COVER_ROUNDS = 2
ROUNDS = 5
STRETCH = 1 << 20  # bytes of text that are fingerprinted at once

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        step = min(done, n - done)
        out[done:done + step] = out[:step] * np.uint64(pow(base, done, 2**64))
        done += step
    return out


class Fingerprints:
    """Fingerprints of all strings of ``length`` bytes in a stretch of bytes, or of those that start at given places."""

    def __init__(self, length: int):
        self.length = length
        self.up = _powers(_BASE, STRETCH + length)
        self.down = _powers(pow(_BASE, -1, 2**64), STRETCH + length)
        self.room, self.sums = np.zeros((2, STRETCH + 1), np.uint64)  # used again for every stretch

    def __call__(self, data: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
        n = len(data)
        values, sums = self.room[:n], self.sums[:n + 1]
        np.take(_VALUES, data, out=values, mode="clip")
        values *= self.up[:n]
        np.cumsum(values, out=sums[1:])
        if at is None:
            marks = np.subtract(sums[self.length:], sums[:-self.length], out=self.room[:n - self.length + 1])
            marks *= self.down[:len(marks)]
        else:
            marks = (sums[at + self.length] - sums[at]) * self.down[at]
        return (marks ^ (marks >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Texts joined into stretches: bytes, and for each piece its start, doc and offset.

    A text longer than a stretch is cut so that neighbours share ``length - 1`` bytes.
    """
    held, size = [], 0
    for batch in batches:
        for doc, first, text in zip(*(column.to_numpy(zero_copy_only=False) for column in batch.columns)):
            data = np.frombuffer(text, np.uint8)
            for at in range(0, len(data) - length + 1, STRETCH - length + 1):
                piece = data[at:at + STRETCH]
                if size + len(piece) > STRETCH:
                    yield _joined(held)
                    held, size = [], 0
                held.append((doc, first + at, piece))
                size += len(piece)
    if held:
        yield _joined(held)


def _joined(held: list) -> tuple[np.ndarray, ...]:
    held = sorted(held, key=lambda piece: piece[:2])
    sizes = np.array([len(p) for _, _, p in held])
    return (np.concatenate([p for _, _, p in held]), np.cumsum(sizes) - sizes,
            np.array([d for d, _, _ in held], np.int64), np.array([a for _, a, _ in held], np.int64))


def _in_order(keys: np.ndarray, *minor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``keys``, the first of equal ones being the least by ``minor``, and which equal the one before."""
    order = np.argsort(keys)
    again = np.append(False, keys[order][1:] == keys[order][:-1]) if len(keys) else np.zeros(0, bool)
    tied = np.flatnonzero(again | np.append(again[1:], False))
    if len(tied):
        ties, starts = order[tied], np.flatnonzero(~again[tied])
        group = np.cumsum(~again[tied]) - 1
        least = np.ones(len(tied), bool)
        for values in minor:
            values = np.where(least, values[ties], np.iinfo(values.dtype).max)
            least &= values == np.minimum.reduceat(values, starts)[group]
        least = np.flatnonzero(least)
        least = least[np.append(True, np.diff(group[least]) > 0)]
        order[tied[starts]], order[tied[least]] = ties[least], ties[starts]
    return order, again


def _sorted(docs: np.ndarray, places: np.ndarray, parts: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Documents and places in order, those of each part together."""
    # One number for both sorts much faster: places have 32 bits, and so few documents are numbered.
    known = np.unique(docs)
    order = np.argsort(known % parts, kind="stable")
    number = np.empty(len(known), np.int64)
    number[order] = np.arange(len(known))
    both = np.sort(number[np.searchsorted(known, docs)] << 32 | places)
    return known[order][both >> 32], both & 0xFFFFFFFF


def _marks(docs: np.ndarray, places: np.ndarray, parts: int) -> dict[str, list]:
    """Places as one row for each part of the documents, in order."""
    docs, places = _sorted(docs, places, parts)
    part = docs % parts
    cuts = np.flatnonzero(np.diff(part)) + 1
    rows = [(int(p[0]), d.tobytes(), a.tobytes()) for p, d, a in
            zip(np.split(part, cuts), np.split(docs, cuts), np.split(places, cuts)) if len(p)]
    return dict(zip(("part", "docs", "places"), map(list, zip(*rows)))) if rows else {
        "part": [], "docs": [], "places": []}


def _unpacked(marks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Documents and places of packed rows, in order."""
    return _sorted(*(np.concatenate([np.zeros(0, np.int64)] + [np.frombuffer(x.as_buffer(), np.int64) for x in marks[c]])
                     for c in ("docs", "places")))


_SUFFIXES = pa.schema([("bucket", pa.int32()), ("keys", pa.binary()), ("docs", pa.binary()), ("places", pa.binary()),
                       ("settled", pa.bool_())])
_MARKS = pa.schema([("part", pa.int64()), ("docs", pa.binary()), ("places", pa.binary())])


def suffixes(texts: DataFrame, length: int, turn: int, rounds: int, buckets: int, cover: bool) -> DataFrame:
    """The suffixes of one round, or those at picked places only, packed by bucket.

    ``settled`` rows hold places that are known to repeat.
    """
    picked = np.flatnonzero(np.isin(np.arange(STRETCH + PERIOD) % PERIOD, COVER)) if cover else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = Fingerprints(length)
        # The low half of a key decides about its round, the whole key about its bucket.
        least, most = (np.uint32(min((k << 32) // rounds, 2**32 - 1)) for k in (turn, turn + 1))
        for data, starts, docs, offsets in _stretches(batches, length):
            ends = np.append(starts[1:], len(data))
            at = None
            if cover:
                skip = offsets % PERIOD
                first, last = np.searchsorted(picked, skip), np.searchsorted(picked, skip + ends - starts - length + 1)
                at = np.concatenate([picked[i:j] + d for i, j, d in zip(first, last, starts - skip)])
            keys = prints(data, at)
            low = keys.astype(np.uint32)
            chosen = (low >= least) & ((low < most) | (turn == rounds - 1))
            if not cover:
                for end in ends[:-1]:  # strings over the end of a text are none
                    chosen[end - length + 1:end] = False
            chosen = np.flatnonzero(chosen)
            keys, at = keys[chosen], at[chosen] if cover else chosen
            piece = np.repeat(np.arange(len(starts)), np.diff(np.searchsorted(at, np.append(starts, len(data)))))
            order, again = _in_order(keys, at)
            keys, doc, place = keys[order], docs[piece][order], (at + (offsets - starts)[piece])[order]
            known = again | np.append(again[1:], False) if cover else again
            if known.any():
                yield pa.RecordBatch.from_pydict({
                    "bucket": [int(keys[0] % np.uint64(buckets))], "keys": [b""], "docs": [doc[known].tobytes()],
                    "places": [place[known].tobytes()], "settled": [True]}, _SUFFIXES)
            keys, doc, place = keys[~again], doc[~again], place[~again].astype(np.uint32)
            cuts = np.searchsorted(keys, (np.arange(1, buckets, dtype=object) * 2**64 // buckets).astype(np.uint64))
            slices = list(zip(np.append(0, cuts), np.append(cuts, len(keys))))
            yield pa.RecordBatch.from_pydict({
                "bucket": [b for b, (i, j) in enumerate(slices) if j > i],
                **{name: [a[i:j].tobytes() for i, j in slices if j > i]
                   for name, a in (("keys", keys), ("docs", doc), ("places", place))},
                "settled": [False for i, j in slices if j > i]}, _SUFFIXES)

    return texts.mapInArrow(run, "bucket int, keys binary, docs binary, places binary, settled boolean")


def repeated(packed: DataFrame, parts: int, cover: bool) -> DataFrame:
    """Places whose string another place shares, packed by part of the documents.

    The first of equal strings only counts among picked places (``cover``).
    """
    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pydict()
        join = lambda name, kind, settled: np.concatenate([np.zeros(0, kind)] + [
            np.frombuffer(x, kind) for x, s in zip(rows[name], rows["settled"]) if s == settled])
        keys, docs, places = join("keys", np.uint64, False), join("docs", np.int64, False), join("places", np.uint32, False)
        order, again = _in_order(keys, docs, places)
        found = order[again | np.append(again[1:], False) if cover and len(again) else again]
        return pa.Table.from_pydict(_marks(
            np.concatenate([docs[found], join("docs", np.int64, True)]),
            np.concatenate([places[found].astype(np.int64), join("places", np.int64, True)]), parts), _MARKS)

    def thin(table: pa.Table) -> pa.Table:
        # Of places less than 100 bytes apart, the first and last cover what lies between.
        doc, place = _unpacked(table)
        cell = (np.diff(doc) != 0) | (np.diff(place // LENGTH) != 0)
        ends = np.append(True, cell) | np.append(cell, True) if len(doc) else np.zeros(0, bool)
        return pa.Table.from_pydict(_marks(doc[ends], place[ends], parts), _MARKS)

    kinds = "part bigint, docs binary, places binary"
    return packed.groupBy("bucket").applyInArrow(run, kinds).groupBy("part").applyInArrow(thin, kinds)


def _in_rounds(texts: DataFrame, length: int, rounds: int, parts: int, cover: bool) -> DataFrame:
    """Repeated places, found one round of buckets after the other."""
    found, buckets = None, max(1, parts // 2)  # a round has a fraction of all suffixes
    for turn in range(rounds):
        marks = write_and_free(repeated(suffixes(texts, length, turn, rounds, buckets, cover), parts, cover), "repeats")
        found = marks if found is None else found.union(marks)
    return found


def _spans(places: np.ndarray, before: int, after: int) -> tuple[list, list]:
    """Starts and ends of the stretches from ``before`` to ``after`` the sorted ``places``."""
    if not len(places):
        return [], []
    gap = np.flatnonzero(np.diff(places) > before + after) + 1
    return (np.maximum(places[np.append(0, gap)] - before, 0).tolist(),
            (places[np.append(gap - 1, len(places) - 1)] + after).tolist())


def _with_marks(texts: DataFrame, marks: DataFrame, parts: int, row, kinds: str) -> DataFrame:
    """Apply ``row(doc_id, text, places)``, which yields rows, to every text and its places."""
    names = [k.split()[0] for k in kinds.split(", ")]

    def run(texts: pa.Table, marks: pa.Table) -> pa.Table:
        doc, place = _unpacked(marks)
        ids = texts["doc_id"].to_numpy()
        rows = [r for i, j, d, text in zip(np.searchsorted(doc, ids), np.searchsorted(doc, ids, side="right"),
                                           ids.tolist(), texts["text"])
                for r in row(d, text.as_py(), place[i:j])]
        types = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
        columns = list(zip(*rows)) or [()] * len(names)
        return pa.table([pa.array(c, types[k.split()[1]]) for c, k in zip(columns, kinds.split(", "))], names)

    by_part = texts.withColumn("part", F.expr(f"pmod(doc_id, {parts}L)")).groupBy("part")
    return by_part.cogroup(marks.groupBy("part")).applyInArrow(run, kinds)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` (of the
    bytes left).

    ``doc_id`` is a whole number, and the first occurrence is that in the document of
    the smallest. Null texts are empty, texts under ``LENGTH`` bytes stay whole. Rows
    without an id, or that repeat one, are treated as one document's text each and share
    what is removed.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), F.lit(0).cast("long").alias("at"),
                        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    def near_repeats(doc, text, places):
        for a, b in zip(*_spans(places, PERIOD - 1, LENGTH)):
            yield doc, a, text[a:b]

    def what_is_left(doc, text, places):
        starts, ends = _spans(places, 0, LENGTH)
        kept = b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))
        yield doc, len(text), len(text) - len(kept), len(starts), hashlib.sha256(kept).hexdigest()

    ranked = _in_rounds(texts, LENGTH - PERIOD + 1, COVER_ROUNDS, parts, cover=True)
    candidates = write_and_free(_with_marks(texts, ranked, parts, near_repeats, "doc_id bigint, at bigint, text binary"),
                                "candidates")
    found = _in_rounds(candidates, LENGTH, ROUNDS, parts, cover=False)
    return _with_marks(texts, found, parts, what_is_left,
                       "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
