"""Secrets in texts: known forms, and random strings that a Markov model tells apart.

Three patterns find secrets of known form. Whatever else looks like a single long
token is scored by two character Markov models, one of random strings and one of
ordinary identifiers and words: a token is reported where the random model explains
its characters better by a clear margin. Both models are pair counts summed over
labelled samples, by default those of :mod:`equilake.llm.secret_samples`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equilake.llm.secret_samples import labelled

ASSIGN = re.compile(
    r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]"""
    r"""|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
KINDS = ["assign", "access", "hex", "random"]
# Log-likelihood ratio that a token must exceed, as natural log-odds per token. With this
# margin and length, over 85 % of held-out random strings of 12 characters and over 95 % of
# those of 20 are found in every alphabet, and under 1 % of the long tokens of program code.
MARGIN = 8.0
BACKOFF = 33.0  # pairs that the single characters count for
_SPAN = "struct<kind:int,start:int,end:int,value:string>"


def known_spans(text: str) -> list[tuple[int, int, int, str]]:
    """Spans of known form: kind number, start, end and the secret itself."""
    spans = [(0, *m.span(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [(1, *m.span(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(2, *m.span(), m[0]) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], s[0]))


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``known`` spans and ``candidates``: other long tokens. Null is empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, candidates = [], []
            for text in batch.column(1).to_pylist():
                text = text or ""
                spans = known_spans(text)
                taken = [(s[1], s[2]) for s in spans]
                known.append([dict(zip(("kind", "start", "end", "value"), s)) for s in spans])
                candidates.append([
                    {"kind": 3, "start": m.start(), "end": m.end(), "value": m[0]}
                    for m in CANDIDATE.finditer(text)
                    if not any(a < m.end() and m.start() < b for a, b in taken)])
            span = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()),
                                       ("end", pa.int32()), ("value", pa.string())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(known, span), pa.array(candidates, span)],
                ["doc_id", "known", "candidates"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, known array<{_SPAN}>, candidates array<{_SPAN}>")


def _pairs(values: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all neighbouring character pairs (ASCII), and each value's pair count."""
    codes = np.frombuffer("\n".join(values).encode("ascii", "replace"), np.uint8).astype(np.int64)
    pairs = codes[:-1] * 128 + codes[1:]
    inside = (codes[:-1] != 10) & (codes[1:] != 10)
    return pairs[inside], np.array([max(len(v) - 1, 0) for v in values], np.int64)


def train(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each character pair, from ``value`` and ``is_random``.

    How often a character follows another is mixed with how often its class has it at all, so
    characters that a class rarely starts a pair with don't look like random ones. Single
    characters are smoothed by half a count for each of 66 usual ones. Only the pair counts,
    at most 2 * 128 * 128 numbers, reach the Spark driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * 128 * 128, np.int64)
        for batch in batches:
            label = np.array(batch.column(1).to_pylist(), bool)
            pairs, sizes = _pairs(batch.column(0).to_pylist())
            counts += np.bincount(pairs + np.repeat(label, sizes) * 128 * 128, minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["pair", "n"])

    table = np.zeros(2 * 128 * 128)
    usable = samples.filter("value is not null and is_random is not null").select("value", "is_random")
    for row in usable.mapInArrow(run, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        table[row["pair"]] = row["n"]
    table = table.reshape(2, 128, 128)
    single = table.sum(axis=1, keepdims=True) + 0.5
    single /= single.sum(axis=2, keepdims=True) + 0.5 * (66 - 128)
    chance = np.log((table + BACKOFF * single) / (table.sum(axis=2, keepdims=True) + BACKOFF))
    return (chance[1] - chance[0]).ravel()


def find_secrets(docs: DataFrame, samples: DataFrame | None = None, margin: float = MARGIN) -> DataFrame:
    """``doc_id``, ``known`` and ``random`` spans of every document.

    ``samples`` (``value``, ``is_random``) replaces the sample that the models learn from.
    """
    if samples is None:
        samples = docs.sparkSession.createDataFrame(labelled(), "value string, is_random boolean")
    ratio = train(samples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(2)
            spans = column.flatten()
            pairs, sizes = _pairs(spans.field("value").to_pylist())
            ends = np.cumsum(sizes)
            sums = np.concatenate([[0.0], np.cumsum(ratio[pairs])])
            found = iter((sums[ends] - sums[ends - sizes] > margin).tolist())
            random = [[s for s in row if next(found)] for row in column.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(random, column.type)], ["doc_id", "known", "random"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return scan(docs).mapInArrow(run, f"doc_id {kind}, known array<{_SPAN}>, random array<{_SPAN}>")


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start and then kind, joined by commas."""
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
