"""Mixing sources to target weights.

How many words each source should contribute is a small planning problem: documents
are first added up by the set of sources they belong to, and a minimum-cost flow
routes words from those sets to the sources' quotas. Using a document a second or
third time costs more each time, so repeats happen only where a quota needs them.
The plan then becomes a number of copies per set, plus a threshold on a seeded hash
of the document id for the part that needs one copy more.

Only sums per set of sources reach the Spark driver; their number follows from the
list of sources and not from the number of documents.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equilake.llm.common import text_or_empty, write_once

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
Members = tuple[str | None, ...]
_NO_GOAL = object()


def share_out(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS,
              max_copies: int = MAX_COPIES) -> dict[str | None, float]:
    """Words wanted from each source: the total of all sizes, split by weight.

    Sources in code point order, null last, take the weights in turn. Nothing may
    exceed ``max_copies`` times its size; what is cut off is shared again.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, left, open_ = {}, float(sum(sizes.values())), list(order)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * unit > max_copies * sizes[s]]
        if not full:
            return targets | {s: weight[s] * unit for s in open_}
        for s in full:
            targets[s] = float(max_copies * sizes[s])
            left -= targets[s]
        open_ = [s for s in open_ if s not in full]
    return targets


def route(sets: dict[Members, int], quotas: dict[str | None, int],
          max_copies: int = MAX_COPIES) -> dict[Members, int]:
    """Words to take from each set of sources: a maximum flow of least cost.

    Copy ``k`` of a set's words costs ``k``. Paths of least cost are filled first; one
    may take words back from a source that can be served otherwise.
    """
    room, used = dict(quotas), defaultdict(int)  # used: by (set, source)
    taken = {m: 0 for m in sets}
    served = defaultdict(set)
    while True:
        # Cheapest way from a set with words left to a source with room (Dijkstra: a
        # path's cost is that of its first copy, the links between are free).
        heap = [(taken[m] // sets[m], i, m) for i, m in enumerate(sets)
                if sets[m] and taken[m] < max_copies * sets[m]]
        heapq.heapify(heap)
        came, seen, goal = {}, set(), _NO_GOAL  # None is a source too
        while heap and goal is _NO_GOAL:
            cost, i, start = heapq.heappop(heap)
            reach = [start]
            while reach and goal is _NO_GOAL:
                m = reach.pop()
                if m in seen:
                    continue
                seen.add(m)
                for s in m:
                    if s in came:
                        continue
                    came[s] = m
                    if room.get(s, 0) > 0:
                        goal = s
                        break
                    for other in served[s] - seen:
                        came[other] = s
                        reach.append(other)
        if goal is _NO_GOAL:
            return taken
        level_end = (taken[start] // sets[start] + 1) * sets[start]
        amount, s = min(level_end - taken[start], room[goal]), goal
        steps = []
        while True:
            m = came[s]
            steps.append((m, s, 1))
            if m == start:
                break
            s = came[m]
            steps.append((m, s, -1))
            amount = min(amount, used[m, s])
        for m, s, sign in steps:
            used[m, s] += sign * amount
            (served[s].add if used[m, s] else served[s].discard)(m)
        room[goal] -= amount
        taken[start] += amount


def _dice(seed: int) -> Column:
    """A seeded number from 0 to 2**63 - 1 for each document id."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 1)


def sized(docs: DataFrame, members: Column, seed: int) -> DataFrame:
    """``doc_id``, ``members`` (sources, sorted), ``size`` in words and ``dice``."""
    size = F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    return docs.select("doc_id", F.sort_array(members, asc=False).alias("members"),
                       size.alias("size"), _dice(seed).alias("dice"))


def _thresholds(rows: DataFrame, rest: DataFrame) -> DataFrame:
    """For each set, the dice value up to which documents get one copy more (``cut``),
    and that of a single further document that does (``extra``, if any).

    ``rest`` has the words still wanted. Sums over 65,536 ranges of dice find the range
    where the wanted sum is reached, so only that range is put in order.
    """
    rows = rows.join(rest, rows["members"].eqNullSafe(rest["m"])).withColumn("range", F.shiftright("dice", 47))
    upto = Window.partitionBy("m").orderBy("range")
    sums = (rows.groupBy("m", "rest", "range").agg(F.sum("size").alias("n"))
            .withColumn("before", F.sum("n").over(upto) - F.col("n")))
    last = sums.filter("before < rest").groupBy("m").agg(F.max_by(F.struct("range", "before"), "range").alias("l"))
    last = last.select(F.col("m").alias("lm"), "l.range", "l.before")
    inside = rows.join(last, rows["m"].eqNullSafe(last["lm"]) & (rows["range"] == last["range"]))
    so_far = F.col("before") + F.sum("size").over(Window.partitionBy("m").orderBy("dice"))
    fits = F.col("so_far") <= F.col("rest")
    # Everything before the range is in; a range where nothing fits ends just before it.
    cut = F.coalesce(F.max(F.when(fits, F.col("dice"))), F.min("dice") - 1)
    short = F.first("rest") - F.coalesce(F.max(F.when(fits, F.col("so_far"))), F.first("before"))
    cuts = inside.withColumn("so_far", so_far).groupBy("m").agg(cut.alias("cut"), short.alias("short"))
    # One more document, the largest that still fits, closes most of the gap that is left.
    cuts = write_once(cuts, "thresholds")
    later = rows.drop("m").join(cuts, rows["members"].eqNullSafe(cuts["m"]))
    later = later.filter("dice > cut and size > 0 and size <= short")
    extra = (later.groupBy("members").agg(F.max_by("dice", F.struct("size", "dice")).alias("extra")))
    return cuts.join(extra, cuts["m"].eqNullSafe(extra["members"]), "left").select("m", "cut", "extra")


def plan(rows: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Copies per set of sources: ``m``, ``copies``, ``cut``, ``extra``, ``source_size``,
    ``target``. The last two belong to the set's first source.
    """
    spark = rows.sparkSession
    sets = {tuple(r["members"]): r["n"] for r in
            rows.groupBy("members").agg(F.sum("size").alias("n")).collect()}
    sizes = defaultdict(int)
    for members, n in sets.items():
        for s in members:
            sizes[s] += n
    targets = share_out(sizes, weights, max_copies)
    scale = sum(sets.values()) / max(1, sum(sizes.values()))
    quotas = {s: round(t * scale) for s, t in targets.items()}
    taken = route(sets, quotas, max_copies)
    wanted = [(list(m), taken[m] % n) for m, n in sets.items() if n and taken[m] % n]
    cuts = {}
    if wanted:
        rest = spark.createDataFrame(wanted, "m array<string>, rest bigint")
        cuts = {tuple(r["m"]): (r["cut"], r["extra"]) for r in _thresholds(rows, rest).collect()}
    return spark.createDataFrame(
        [(list(m), taken[m] // n if n else 0, *cuts.get(m, (-1, None)), sizes[m[0]] if m else 0,
          quotas[m[0]] / 1.0 if scale != 1 and m else targets[m[0]] if m else 0.0)
         for m, n in sets.items()],
        "m array<string>, copies int, cut bigint, extra bigint, source_size bigint, target double")


def _copies() -> Column:
    once_more = (F.col("dice") <= F.col("cut")) | F.col("dice").eqNullSafe(F.col("extra"))
    return F.col("copies") + once_more.cast("int")


def mix(docs: DataFrame, members: Column, seed: int = 0, weights: tuple[int, ...] = WEIGHTS,
        max_copies: int = MAX_COPIES) -> DataFrame:
    """How much of every document the mix takes: ``doc_id``, ``size``, ``source_size``,
    ``target`` and ``taken`` in words, repeats counted.

    ``members`` is the array of a document's sources. A null text has size 0 and is
    never taken; a null source is a source of its own.
    """
    rows = write_once(sized(docs, members, seed), "sizes")
    planned = plan(rows, weights, max_copies)
    return (rows.join(planned, rows["members"].eqNullSafe(planned["m"]))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * _copies()).alias("taken")))


def mixed_rows(docs: DataFrame, members: Column, seed: int = 0, weights: tuple[int, ...] = WEIGHTS,
               max_copies: int = MAX_COPIES) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it is taken."""
    planned = plan(write_once(sized(docs, members, seed), "sizes"), weights, max_copies)
    row = docs.select(F.struct(*docs.columns).alias("row"), F.sort_array(members, asc=False).alias("members"),
                      _dice(seed).alias("dice"))
    return (row.join(planned, row["members"].eqNullSafe(planned["m"]))
            .select("row", F.explode(F.array_repeat(F.lit(0), _copies())))
            .select("row.*"))
