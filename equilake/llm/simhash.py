"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint has a bit set where over half the hashes of its
three-word shingles have it set, so similar texts differ in few bits. Pairs within
three bits are found in three steps:

1. fingerprints that agree in three of six bit groups become candidates (three
   differing bits leave at least three groups untouched, so no pair is missed);
2. each fingerprint carries its distances to a fixed set of reference fingerprints,
   the pivots. Distances obey the triangle inequality, so a candidate pair whose
   distances to any one pivot differ by more than three is discarded;
3. the exact number of differing bits decides about the rest.

Equal fingerprints are joined as one, so any number of copies costs one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equilake.llm.common import write_once
from equilake.llm.components import components

SHINGLE = 3
MAX_BITS = 3
SEED = 42
N_PIVOTS = 16
GROUPS = [(0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10)]
_STEP = 1 << 16


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """The fingerprint as a signed 64-bit number; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    n = len(words) - size + 1
    ones, digest = np.zeros(64, np.int64), partial(xxhash.xxh64_digest, seed=SEED)
    for at in range(0, n, _STEP):  # a bounded stretch at a time, however long the text
        part = words[at:min(at + _STEP, n) + size - 1]
        shingles = zip(*(part[k:] for k in range(size)))
        hashes = b"".join(map(digest, map(b" ".join, shingles)))
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``fp`` of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fp"])

    ids = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return ids.mapInArrow(run, f"doc_id {ids.schema['doc_id'].dataType.simpleString()}, fp bigint")


def _group_keys(fp: Column) -> Column:
    """A key for each choice of three bit groups: which choice, and the bits there."""
    keys = []
    for number, chosen in enumerate(combinations(GROUPS, 3)):
        mask = sum(((1 << width) - 1) << start for start, width in chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(number).alias("choice"), fp.bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)


def close_pairs(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints that differ in ``max_bits`` (up to 3) bits."""
    if max_bits > 3:
        raise ValueError("three unchanged bit groups are only certain for up to 3 differing bits")
    pivots = [F.xxhash64(F.lit(k)) for k in range(N_PIVOTS)]
    table = fps.select("fp", F.array(*[F.bit_count(F.col("fp").bitwiseXOR(p)) for p in pivots]).alias("d"))
    rows = table.select("fp", "d", F.inline(_group_keys(F.col("fp"))))
    # The table of fingerprints may be small enough to broadcast, its keys for all choices aren't.
    a, b = rows.alias("a").hint("merge"), rows.alias("b")
    apart = [F.abs(F.col("a.d")[k] - F.col("b.d")[k]) for k in range(N_PIVOTS)]
    within_pivots = F.greatest(*apart) <= max_bits
    bits = F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp")))
    same = (F.col("a.choice") == F.col("b.choice")) & (F.col("a.bits") == F.col("b.bits"))
    return (a.join(b, same & (F.col("a.fp") < F.col("b.fp")) & within_pivots & (bits <= max_bits))
            .select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex) and ``component_id`` of every document.

    The component is the smallest ``doc_id`` reachable over fingerprints that differ
    in at most ``max_bits`` bits. Texts without words share fingerprint zero.
    """
    by_doc = write_once(fingerprints(docs, shingle), "fingerprints")
    first = by_doc.groupBy("fp").agg(F.min("doc_id").alias("first"))
    linked = components(close_pairs(first, max_bits))
    groups = (first.join(linked, first["fp"] == linked["node"], "left")
              .select("fp", "first", F.coalesce("component", "fp").alias("component")))
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    by_fp = groups.join(smallest, "component").select("fp", "component_id")
    return by_doc.join(by_fp, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without the near copies of a document of smaller id."""
    copies = (near_duplicates(docs, shingle, max_bits).filter("doc_id <> component_id")
              .select(F.col("doc_id").alias("__id")).distinct())
    return docs.join(copies, F.col("doc_id") == F.col("__id"), "left_anti")
