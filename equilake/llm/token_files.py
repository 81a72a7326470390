"""Tokenised text in compact binary form.

Documents are put in ``doc_id`` order, encoded, and written as a table of segments.
A segment holds the ids of some whole documents in Simple-8b words: the top four
bits of each 64-bit word select how many ids share the other 60 bits. A field with
all bits set is an escape; its id, too large to be worth wider fields, stands in a
list of its own. Ids come in blocks of ``BLOCK``, and each block's number of words
and escapes is stored, so a reader can decode any block alone, with array operations.

Columns of a segment: ``part`` and ``first`` (its place: ids of the part before it),
``doc_ids``, ``lengths``, ``words``, ``escapes``, ``block_words``, ``block_escapes``.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equilake.llm.common import text_or_empty, write_once

END_ID = 2
BLOCK = 1 << 16
SEGMENT_IDS = 1 << 20
ESCAPE_BITS = 15  # ids that need more bits are escaped
# Width of the fields for each selector; 60 // width ids share a word.
WIDTHS = [1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15]
LINES = 64  # pieces that are encoded as one text
DOCS_AT_ONCE = 2000  # documents whose distinct pieces are looked up together
KEPT_BYTES = 100 << 20  # of pieces and their ids that a worker remembers
# White space that keeps a text from being cut at single spaces and line ends: any two in a
# row, any other kind, or the mark that texts are cut at.
_OTHER_SPACE = r"\t\x0b-\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_UNUSUAL_SPACE = rf"[ \n][ \n]|[\x00{_OTHER_SPACE}]"


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit words and the escaped ids of one block."""
    n = len(ids)
    escaped = ids >= (1 << ESCAPE_BITS) - 1
    need = np.searchsorted((1 << np.array(WIDTHS)) - 1, ids, side="right").astype(np.uint8)
    need[escaped] = 0
    most, span = np.concatenate([need, np.zeros(60, np.uint8)]), 1
    choice = np.empty(n, np.uint8)
    for selector in range(len(WIDTHS) - 1, -1, -1):  # more and more ids in narrower fields
        count = 60 // WIDTHS[selector]
        while span < count:
            step = min(span, count - span)
            most[:-step] = np.maximum(most[:-step], most[step:])
            span += step
        choice[most[:n] <= selector] = selector
    counts = (60 // np.array(WIDTHS))[choice].tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += counts[at]
    starts = np.array(starts, np.int64)
    selectors = choice[starts]
    padded = np.concatenate([ids, np.zeros(60, ids.dtype)]).astype(np.uint64)
    is_escape = np.concatenate([escaped, np.zeros(60, bool)])
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(selectors):
        width = WIDTHS[selector]
        here = np.flatnonzero(selectors == selector)
        for k in range(60 // width):
            place = starts[here] + k
            field = np.where(is_escape[place], np.uint64((1 << width) - 1), padded[place])
            words[here] |= field << np.uint64(k * width)
    return words, ids[escaped].astype(np.uint32)


def unpack(words: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids of one block."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = (60 // np.array(WIDTHS))[selectors]
    starts = np.cumsum(counts) - counts
    ids, is_escape = np.zeros(n + 60, np.uint32), np.zeros(n + 60, bool)
    for selector in np.unique(selectors):
        width = WIDTHS[selector]
        here, mask = selectors == selector, np.uint64((1 << width) - 1)
        for k in range(60 // width):
            field = (words[here] >> np.uint64(k * width)) & mask
            ids[starts[here] + k] = field
            is_escape[starts[here] + k] = field == mask
    ids, is_escape = ids[:n], is_escape[:n]
    ids[is_escape] = escapes
    return ids


class Encoder:
    """Encodes texts with a ``tokenizers`` file, each distinct piece of text once.

    Where a single space or line end stands between other characters, the tokenizer
    cuts there too, so the pieces' ids joined are the ids of the whole text. Texts
    with any other white space are encoded whole and not remembered. What is remembered
    is bounded by its bytes.

    Arrow cuts the texts and numbers their distinct pieces; only those that are new are
    encoded, and the ids of all pieces are gathered as arrays.
    """

    _by_definition: dict[int, Encoder] = {}

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task's core is busy already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.line_end = self._encode("\n")
        self.numbers: dict[str, int] = {}  # in order, from 0
        self.ids, self.ends, self.uses = np.zeros(1, np.uint32), np.zeros(1, np.int64), np.zeros(1, np.int32)
        self.held = 0

    def _forget_rare(self) -> None:
        """Keep at most half of the pieces: those that came up most often."""
        n, least = len(self.numbers), 1
        while (self.uses[:n] > least).sum() > n // 2:
            least *= 2
        kept = np.flatnonzero(self.uses[:n] > least)
        pieces, sizes = list(self.numbers), self.ends[kept + 1] - self.ends[kept]
        self.ids = self._gathered(kept, sizes)
        self.ends = np.concatenate([[0], np.cumsum(sizes)])
        self.uses = np.zeros(len(kept), np.int32)
        self.numbers = {pieces[k]: i for i, k in enumerate(kept.tolist())}
        self.held = sum(map(_held, self.numbers))

    def _gathered(self, numbers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The ids of pieces one after the other."""
        upto = np.cumsum(sizes)
        places = np.repeat(self.ends[numbers] - (upto - sizes), sizes) + np.arange(upto[-1] if len(upto) else 0)
        return self.ids[places]

    @classmethod
    def of(cls, definition: str) -> Encoder:
        """One encoder for all tasks that a worker process runs."""
        key = hash(definition)
        if key not in cls._by_definition:
            cls._by_definition[key] = cls(definition)
        return cls._by_definition[key]

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, one after the other, and how many each has. They are encoded as
        the lines of texts, which costs less than each alone."""
        texts = ["\n".join([*pieces[at:at + LINES], ""]) for at in range(0, len(pieces), LINES)]
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in found), np.uint32)
        ends = np.flatnonzero(ids == self.line_end[0])
        if len(self.line_end) == 1 and len(ends) == len(pieces):
            return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        parts = [self._encode(piece) for piece in pieces]
        return np.concatenate(parts), np.array([len(part) for part in parts])

    def _remember(self, new: list[str]) -> None:
        ids, sizes = self._pieces(new)
        n, at = len(self.numbers), int(self.ends[len(self.numbers)])
        ends = at + np.cumsum(sizes)
        self.ids, self.ends = _with_room(self.ids, int(ends[-1])), _with_room(self.ends, n + len(new) + 1)
        self.uses = _with_room(self.uses, n + len(new))
        self.ids[at:ends[-1]] = ids
        self.ends[n + 1:n + 1 + len(new)] = ends
        self.numbers.update(zip(new, range(n, n + len(new))))
        self.held += sum(map(_held, new))

    def _usual(self, texts: pa.Array) -> list[np.ndarray]:
        marked = pc.replace_substring(pc.replace_substring(texts, " ", "\0 "), "\n", "\0\n\0")
        pieces = pc.split_pattern(marked, "\0")
        coded = pieces.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        if self.held > KEPT_BYTES:
            self._forget_rare()
        if "\n" not in self.numbers:  # the only piece that can't be encoded as a line
            self._remember(["\n"])
        known = len(self.numbers)
        number = np.fromiter(map(self.numbers.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(number < 0)
        if len(new):
            self._remember(distinct[new].tolist())
            number[new] = np.arange(known, known + len(new))
        self.uses[number] += 1
        number = number[coded.indices.to_numpy()]
        sizes = self.ends[number + 1] - self.ends[number]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        offsets = pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
        return np.split(self._gathered(number, sizes), upto[offsets[1:-1]])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of every text, with the end id."""
        odd = pc.match_substring_regex(texts, _UNUSUAL_SPACE)
        usual = texts.filter(pc.invert(odd))
        found = iter(self._usual(usual) if len(usual) else [])
        return [np.append(self._encode(text.as_py()) if whole else next(found), np.uint32(END_ID))
                for text, whole in zip(texts, odd.to_pylist())]


def _held(piece: str) -> int:
    """About how many bytes a remembered piece takes."""
    return 230 + len(piece)


def _with_room(values: np.ndarray, size: int) -> np.ndarray:
    """``values`` with at least ``size`` places."""
    return values if size <= len(values) else np.concatenate([values, np.zeros(max(size, len(values)), values.dtype)])


def _segment(part: int, first: int, doc_ids: list, texts_ids: list[np.ndarray]) -> dict:
    ids = np.concatenate(texts_ids)
    blocks = [pack(ids[at:at + BLOCK]) for at in range(0, len(ids), BLOCK)]
    return {
        "part": part, "first": first, "doc_ids": doc_ids, "lengths": [len(x) for x in texts_ids],
        "words": b"".join(w.tobytes() for w, _ in blocks), "escapes": b"".join(e.tobytes() for _, e in blocks),
        "block_words": [len(w) for w, _ in blocks], "block_escapes": [len(e) for _, e in blocks],
    }


def write_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode ``docs`` in ``doc_id`` order; returns a reader of the written segments.

    Null texts count as empty and yield the end id alone; documents of equal id are
    ordered by text. The tokenizer's definition travels with the tasks, so only the
    submitting machine needs the file.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"part int, first bigint, doc_ids array<{kind}>, lengths array<int>, words binary, "
              "escapes binary, block_words array<int>, block_escapes array<int>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first, held, size, part = Encoder.of(definition), 0, [], 0, 0
        out = None

        def flush():
            row = _segment(part, first, [d for d, _ in held], [x for _, x in held])
            return pa.RecordBatch.from_pylist([row], schema=out)

        for batch in batches:
            out = out or pa.schema([
                ("part", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(batch.schema.field(1).type)),
                ("lengths", pa.list_(pa.int32())), ("words", pa.binary()), ("escapes", pa.binary()),
                ("block_words", pa.list_(pa.int32())), ("block_escapes", pa.list_(pa.int32()))])
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                rows = batch.slice(at, DOCS_AT_ONCE)
                part = rows.column(0)[0].as_py()
                for doc, ids in zip(rows.column(1).to_pylist(), encoder.encode(rows.column(2))):
                    held.append((doc, ids))
                    size += len(ids)
                    if size >= SEGMENT_IDS:
                        yield flush()
                        first, held, size = first + size, [], 0
        if held:
            yield flush()

    ordered = (docs.select("doc_id", text_or_empty().alias("text")).repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    return write_once(ordered.select(F.spark_partition_id().alias("part"), "doc_id", "text")
                      .mapInArrow(run, schema), "tokens")


def read_tokens(segments: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray]]:
    """Each segment's row with all of its ids decoded."""
    for batch in segments:
        for row in batch.to_pylist():
            words, escapes = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["escapes"], np.uint32)
            left, ids = sum(row["lengths"]), []
            for n_words, n_escapes in zip(row["block_words"], row["block_escapes"]):
                ids.append(unpack(words[:n_words], escapes[:n_escapes], min(BLOCK, left)))
                words, escapes, left = words[n_words:], escapes[n_escapes:], left - BLOCK
            yield row, np.concatenate(ids)


def token_index(segments: DataFrame) -> DataFrame:
    """Read segments back: ``doc_id``, ``start`` (ids before the document, over all
    parts), ``n_tokens`` and the ``ids_crc32`` of its ids as little-endian integers."""
    kind = segments.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, ids in read_tokens(batches):
            lengths = np.array(row["lengths"], np.int64)
            ends = np.cumsum(lengths)
            data = memoryview(ids.astype("<u4").tobytes())
            crcs = [zlib.crc32(data[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["part"]] * len(crcs), pa.int32()), pa.array(row["first"] + ends - lengths),
                 pa.array(row["doc_ids"]), pa.array(lengths), pa.array(crcs, pa.int64())],
                ["part", "at", "doc_id", "n_tokens", "ids_crc32"])

    docs = segments.mapInArrow(run, f"part int, at bigint, doc_id {kind}, n_tokens bigint, ids_crc32 bigint")
    sizes = segments.groupBy("part").agg(
        F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, x: a + x)).alias("n"))
    # One row for each part: a running sum over all of them is small.
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return docs.join(before, "part").select(
        "doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
