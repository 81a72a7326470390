"""Word n-gram scores from a weighted backoff automaton that is learnt from the corpus.

The automaton's states are word sequences. An arc reads one word after a state's
sequence; where a state has no arc for a word, its failure arc drops the sequence's first
word at the cost of a weight. Every word of the training documents is in the model, and
every longer sequence that they hold ``MIN_COUNT`` times, so the model grows with the
corpus and is never in one place:

1. Texts are packed into blocks of about ``BLOCK_WORDS`` words, each read once.
2. Each block sends its distinct sequences to the parts that own them by key range. The
   owner sums their counts over all blocks and answers each block for its own sequences.
   This takes ``ROUNDS`` rounds for each length, so that disk holds a share of them at a time.
3. Each block so holds the piece of the automaton that its texts can reach, and reads its
   texts with it. The state before a word is the longest sequence of the model that ends
   there, so all words of a block are read at once. Blocks take turns as well.

Probabilities are interpolated: each seen continuation gives up ``DISCOUNT`` counts, and
what a state doesn't spend on its continuations goes to the state behind its failure arc.

Sequences are told apart by 64-bit keys. Among n distinct ones about n * n / 2**65 pairs
share a key and their counts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilake.llm.common import write_and_free, write_once

# Ship this module's code with the tasks, so Python workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ORDER = 3
MIN_COUNT = 2
DISCOUNT = 0.75
END = ""  # the end of a text; no word is empty
BLOCK_WORDS = 1 << 19
PART_WORDS = 1 << 20  # words of the corpus for each part that owns sequences
ROUNDS = 3
TEXT_BYTES = 1 << 20  # of texts that are cut into words together
NO_ARC = 1.0  # log10 probabilities are never positive
TURN, SPREAD = 21, 0x9E3779B97F4A7C15

REQUEST = "part bigint, block bigint, keys binary, last binary, n binary, spent binary"
ANSWER = "part bigint, block bigint, found binary, n binary, continued binary, distinct bigint, keys binary, spent binary"


def held_out(docs: DataFrame):
    """Whether a document is kept from training: a fifth of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))


def tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The tokens of all texts, one after the other, and how many each text has.

    These are its words with A-Z in lower case, then the end.
    """
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()).fill_null("")))
    ended = pc.if_else(pc.equal(texts, ""), END, pc.binary_join_element_wise(texts, END, " "))
    words = pc.ascii_split_whitespace(ended)
    return words.flatten(), pc.list_value_length(words).to_numpy().astype(np.int64)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows whose texts have about ``TEXT_BYTES`` together."""
    sizes = pc.fill_null(pc.binary_length(batch.column(2)), 0).to_numpy().astype(np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // TEXT_BYTES)) + 1
    for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
        yield batch.slice(start, stop - start)


def packed(docs: DataFrame, block_words: int) -> DataFrame:
    """Blocks of whole texts: their ids, and their words as places in a sorted list of hashes."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"block bigint, ids array<{kind}>, held array<boolean>, sizes array<bigint>, n_training bigint, "
              "hashes binary, places binary")

    def block(number: int, about: list[pa.RecordBatch], words: list[pa.Array], sizes: np.ndarray) -> pa.RecordBatch:
        coded = pa.concat_arrays(words).dictionary_encode()
        known = coded.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, known), np.uint64, len(known))
        distinct, places = np.unique(hashes, return_inverse=True)
        places = places.astype(np.uint32)[coded.indices.to_numpy()]
        ids, held = (pa.concat_arrays(column) for column in zip(*(rows.columns[:2] for rows in about)))
        training = int(sizes[~held.to_numpy(zero_copy_only=False)].sum())
        as_list = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        return pa.record_batch(
            [pa.array([number]), as_list(ids), as_list(held), as_list(pa.array(sizes)), pa.array([training]),
             pa.array([_pack(distinct)]), pa.array([_pack(places)])],
            ["block", "ids", "held", "sizes", "n_training", "hashes", "places"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, about, words, sizes, n = TaskContext.get().partitionId() << 32, [], [], [], 0
        for rows in chain.from_iterable(map(_slices, batches)):
            found, counts = tokens(rows.column(2))
            start = done = 0
            while start < len(counts):  # up to the text that fills the block
                upto = np.cumsum(counts[start:])
                stop = start + min(int(np.searchsorted(upto, block_words - n)) + 1, len(upto))
                size = int(upto[stop - start - 1])
                about.append(rows.slice(start, stop - start))
                words.append(found.slice(done, size))
                sizes.append(counts[start:stop])
                start, done, n = stop, done + size, n + size
                if n >= block_words:
                    yield block(number, about, words, np.concatenate(sizes))
                    number, about, words, sizes, n = number + 1, [], [], [], 0
        if words:
            yield block(number, about, words, np.concatenate(sizes))

    return docs.select("doc_id", held_out(docs).alias("held"), F.col("text").cast("binary")).mapInArrow(run, schema)


def _pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes: all first bytes, then all second ones and so on, as these are alike."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 1)


def _numbers(value: bytes, kind=np.uint64) -> np.ndarray:
    size = np.dtype(kind).itemsize
    data = np.frombuffer(zstandard.decompress(value), np.uint8)
    return data.reshape(size, len(data) // size).T.copy().view(kind).reshape(-1)


def _last_part(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(32)).astype(np.uint32)


def longer(keys: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Keys of sequences that go on with a word; a single word's key is its hash."""
    return (keys << np.uint64(TURN) | keys >> np.uint64(64 - TURN)) ^ last.astype(np.uint64) * np.uint64(SPREAD)


def shorter(keys: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Keys without the last word: what ``longer`` started from."""
    turned = keys ^ last.astype(np.uint64) * np.uint64(SPREAD)
    return turned >> np.uint64(TURN) | turned << np.uint64(64 - TURN)


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, a place of each, and each place's number among them."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    same = np.empty(len(keys), np.int64)
    same[order] = np.cumsum(new) - 1
    return keys[new], order[new], same


class _Block:
    """The words of a packed block, and the sequences of each length in them."""

    def __init__(self, row: dict[str, pa.Scalar]):
        self.words = _numbers(row["hashes"].as_py())[_numbers(row["places"].as_py(), np.uint32)]
        self.sizes = np.array(row["sizes"].as_py())
        self.training = np.repeat(~np.array(row["held"].as_py(), bool), self.sizes)
        self.depth = np.arange(len(self.words)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)

    def sequences(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys of the sequences of ``order`` words, and the place of each one's last word."""
        keys, last = self.words, _last_part(self.words)
        for k in range(1, order):
            keys = longer(keys[:-1], last[k:])
        ends = np.flatnonzero(self.depth >= order - 1)
        return keys[ends - (order - 1)], ends


def _by_part(keys: np.ndarray, step: int) -> Iterator[tuple[int, slice]]:
    """The key ranges that sorted ``keys`` fall in, and where each one's keys lie."""
    parts, starts = np.unique(keys // np.uint64(step), return_index=True)
    for part, start, stop in zip(parts.tolist(), starts, [*starts[1:], len(keys)]):
        yield part, slice(start, stop)


def requests(blocks: DataFrame, order: int, step: int, turn: int) -> DataFrame:
    """Distinct sequences of each block with their counts in training texts, by owning part.

    Each round takes every ``ROUNDS``-th part, from ``turn`` on.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at] for name in batch.schema.names}
                block = _Block(row)
                keys, ends = block.sequences(order)
                now = keys // np.uint64(step) % np.uint64(ROUNDS) == turn
                keys, ends = keys[now], ends[now]
                keys, first, same = _distinct(keys)
                n = np.bincount(same, block.training[ends], len(keys)).astype(np.uint32)
                last = _last_part(block.words[ends[first]])
                rows = [(part, row["block"].as_py(), _pack(keys[own]), _pack(last[own]), _pack(n[own]), None)
                        for part, own in _by_part(keys, step)]
                yield _batch(rows, REQUEST)

    return blocks.select("block", "held", "sizes", "hashes", "places").mapInArrow(run, REQUEST)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    kinds = {"bigint": pa.int64(), "binary": pa.binary()}
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.record_batch([pa.array(column, kinds[kind]) for column, (_, kind) in zip(columns, fields)],
                           [name for name, _ in fields])


def answers(asked: DataFrame, order: int, min_count: int, step: int, is_state: bool) -> DataFrame:
    """For each block and part, which sequences are in the model, their counts and what their continuations spend of these.

    The longest sequences are no states and have no continuations.
    Rows without a block tell the owners of the next shorter sequences what these spend.
    """
    def run(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        asking = table.filter(table["block"].is_valid())
        spending = table.filter(table["block"].is_null())
        gather = lambda rows, name, kind=np.uint64: [np.zeros(0, kind), *(
            _numbers(value.as_py(), kind) for value in rows[name])]
        every = gather(asking, "keys")
        ends = np.cumsum([len(keys) for keys in every])
        keys, first, same = _distinct(np.concatenate(every))
        n = np.bincount(same, np.concatenate(gather(asking, "n", np.uint32)), len(keys)).astype(np.int64)
        found = n >= min_count
        spent = np.bincount(np.searchsorted(keys, np.concatenate(gather(spending, "keys"))),
                            np.concatenate(gather(spending, "spent", np.float64)), len(keys))
        rows, distinct = [], int(found.sum())
        for block, start, end in zip(asking["block"].to_pylist(), ends, ends[1:]):
            own = same[start:end]
            known = own[found[own]]
            rows.append((part, block, np.packbits(found[own]).tobytes(), _pack(n[known]),
                         _pack(spent[known]) if is_state else None, distinct, None, None))
            distinct = 0
        if order > 1:
            last = np.concatenate(gather(asking, "last", np.uint32))[first]
            context, same = np.unique(shorter(keys, last)[found], return_inverse=True)
            spent = np.bincount(same, n[found] - DISCOUNT, len(context))
            rows += [(owner, None, None, None, None, 0, _pack(context[own]), _pack(spent[own]))
                     for owner, own in _by_part(context, step)]
        return pa.Table.from_batches([_batch(rows, ANSWER)])

    return asked.groupBy("part").applyInArrow(run, ANSWER)


def walk(arcs: np.ndarray, failures: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """log10 probability of each word of a block's texts, which begin at ``starts``.

    At a given place a state is known by its number of words. ``arcs[i, state]`` is the
    weight of reading word ``i`` there, and ``failures[i, state]`` that of dropping the
    state's first word. The state without words has an arc for every word.

    A sequence is only in the model with all shorter ones that end or begin as it does. So
    the arcs of the word before tell the state that a text is in, and no text is read in turn.
    """
    places, longest = np.arange(len(arcs)), arcs.shape[1] - 1
    read = np.logical_and.accumulate(arcs != NO_ARC, axis=1).sum(axis=1)
    state = np.minimum(np.append(0, read[:-1]), longest)
    state[starts] = 0
    total = np.zeros(len(arcs))
    for _ in range(longest):
        stuck = np.flatnonzero(arcs[places, state] == NO_ARC)
        total[stuck] += failures[stuck, state[stuck]]
        state[stuck] -= 1
    return total + arcs[places, state]


def score(docs: DataFrame, order: int = ORDER, min_count: int = MIN_COUNT, block_words: int = BLOCK_WORDS,
          part_words: int = PART_WORDS) -> DataFrame:
    """Scores of all documents from a model of those that aren't held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by single words) and ``score`` (by
    the automaton). A null or empty text is its end alone. Repeated rows and rows without
    an id are texts of their own; the latter are never held out. Without training
    documents every token is equally unlikely. Other columns are ignored.
    """
    blocks = write_once(packed(docs, block_words), "text-blocks")
    n_words, n_tokens = blocks.agg(
        F.coalesce(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)), F.lit(0)),
        F.coalesce(F.sum("n_training"), F.lit(0))).first()
    step = 2 ** 64 // (n_words // part_words + 2) + 1
    answered, spending = [], None
    for length in range(order, 0, -1):
        rounds = []
        for turn in range(ROUNDS):
            asked = requests(blocks, length, step, turn)
            if spending is not None:
                asked = asked.union(spending.filter(F.col("part") % ROUNDS == turn))
            rounds.append(write_and_free(answers(
                asked, length, min_count if length > 1 else 1, step, length < max(order, 2)), "sequences"))
        found = reduce(DataFrame.union, rounds)
        nothing = F.lit(None).cast("binary")
        spending = found.filter("block is null").select("part", "block", "keys", nothing, nothing, "spent")
        answered.append(found.filter("block is not null").select(
            "block", F.lit(length).alias("length"), "part", "found", "n", "continued"))
    n_distinct = found.agg(F.coalesce(F.sum("distinct"), F.lit(0))).first()[0]
    total = n_tokens + 0.5 * (n_distinct + 1)

    def run(texts: pa.Table, told: pa.Table) -> pa.Table:
        known = {(row["length"], row["part"]): (row["found"], row["n"], row["continued"]) for row in told.to_pylist()}
        return pa.concat_tables(_scores({name: texts[name][at] for name in texts.column_names}, known, order, step, total)
                                for at in range(texts.num_rows))

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"
    known, rounds = reduce(DataFrame.union, answered), []
    for turn in range(ROUNDS):
        texts, told = (table.filter(F.col("block") % ROUNDS == turn).groupBy("block")
                       for table in (blocks.drop("n_training"), known))
        rounds.append(write_and_free(texts.cogroup(told).applyInArrow(run, schema), "scores"))
    scored = reduce(DataFrame.union, rounds)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")


def _scores(row: dict[str, pa.Scalar], told: dict, order: int, step: int, total: float) -> pa.Table:
    """Scores of a block's texts, from what the owners told about its sequences."""
    block = _Block(row)
    size = len(block.words)
    arcs, failures = np.full((size, order), NO_ARC), np.zeros((size, order))
    chance = known = before = None
    for length in range(1, order + 1):
        keys, ends = block.sequences(length)
        keys, _, same = _distinct(keys)
        n, left = np.zeros(len(keys)), np.ones(len(keys))
        for part, own in _by_part(keys, step):
            found, counts, spent = told[length, part]
            found = np.unpackbits(np.frombuffer(found, np.uint8), count=own.stop - own.start).astype(bool)
            n[own][found] = counts = _numbers(counts, np.int64)
            if spent is not None:
                left[own][found] = np.maximum(1 - _numbers(spent, np.float64) / counts, 1e-9)
        here = np.zeros(size), np.ones(size)
        here[0][ends], here[1][ends] = n[same], left[same]
        if length == 1:
            known = here[0] > 0
            chance = (here[0] + 0.5) / total
            arcs[:, 0] = np.log10(chance)
        else:
            there = np.flatnonzero(here[0])
            chance[there] = ((here[0][there] - DISCOUNT) / before[0][there - 1]
                             + before[1][there - 1] * chance[there])
            arcs[there, length - 1] = np.log10(chance[there])
        if length < order:
            failures[1:, length] = np.log10(here[1][:-1])
        before = here
    starts = np.cumsum(block.sizes) - block.sizes
    return pa.table({
        "doc_id": row["ids"].values, "held_out": row["held"].values, "n_tokens": block.sizes,
        "n_known": np.add.reduceat(known.astype(np.int64), starts), "base_score": np.add.reduceat(arcs[:, 0], starts),
        "score": np.add.reduceat(walk(arcs, failures, starts), starts)})
