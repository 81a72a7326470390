"""Average ranks (ties share the mean of their positions) at any scale.

The ranked value's own distribution decides the work split, so neither a large
universe nor a single crowded group lands in one task:

1. Rows are reduced to one count per distinct ``(group, metric, value)``
   (map-side partial aggregation, so a value held by a third of all rows
   becomes one row before the shuffle).
2. Per group and metric, approximate quantiles of the distinct values split
   them into ``buckets`` ordered value ranges.
3. A running count inside each ``(group, metric, bucket)`` plus the count of
   all lower buckets gives, exactly, how many values lie at or below each
   distinct value.
4. The ranks are joined back to the rows on ``(group, value)``.

The quantiles only balance the work; they never change a rank, so results are
exact. Several rank columns over several grouping scopes (say overall and per
sector) share one counting pipeline, all built from the same input frame.
``method='window'`` computes the same numbers with plain windows and is kept
for small inputs and for checking.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equilake.session import materialize


@dataclass(frozen=True)
class RankSpec:
    """Rank column ``value`` into ``out``; ``ascending=False`` puts the largest first."""

    value: str
    out: str
    ascending: bool = True


Scope = tuple[Sequence[RankSpec], Sequence[str]]


def _union_by(scopes: Sequence[Scope]) -> list[str]:
    cols: list[str] = []
    for _, by in scopes:
        for b in by:
            if b not in cols:
                cols.append(b)
    return cols


def rank_table(df: DataFrame, scopes: Sequence[Scope], buckets: int | None = None,
               accuracy: int = 10000) -> DataFrame:
    """One row per ``(g_<col>..., metric, value)`` with ``n``, ``cnt`` and
    ``c_le`` (number of values at or below ``value`` in its group).

    ``metric`` numbers the specs of all scopes in order; ``g_<col>`` holds the
    group value for columns of that spec's scope and NULL otherwise. Each group is cut into
    ``buckets`` value ranges, by default as many as the session's shuffles have partitions, so
    that a single large group keeps all of them busy.
    """
    buckets = buckets or max(16, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    all_by = _union_by(scopes)
    gcols = [f"g_{b}" for b in all_by]
    entries = []
    metric = 0
    for specs, by in scopes:
        ok = F.lit(True)
        for b in by:
            ok = ok & F.col(b).isNotNull()
        for s in specs:
            v = F.col(s.value).cast("double")
            entries.append(F.struct(
                F.lit(metric).alias("metric"),
                *[(F.col(b) if b in by else F.lit(None).cast(df.schema[b].dataType)).alias(f"g_{b}")
                  for b in all_by],
                v.alias("value"),
                (ok & v.isNotNull() & ~F.isnan(v)).alias("ok")))
            metric += 1
    gm = gcols + ["metric"]
    counts = (df.select(F.inline(F.array(*entries)))
              .where("ok")
              .groupBy(*gm, "value").agg(F.count(F.lit(1)).alias("cnt")))
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = counts.groupBy(*gm).agg(
        F.percentile_approx("value", fractions, accuracy).alias("bounds"))
    bounds = bounds.select(*[F.col(c).alias(f"b_{c}") for c in gm], "bounds")
    bucketed = (counts.join(bounds, [F.col(c).eqNullSafe(F.col(f"b_{c}")) for c in gm])
                .select(*gm, "value", "cnt",
                        F.size(F.filter("bounds", lambda b: b < F.col("value"))).alias("bucket")))
    running = (Window.partitionBy(*gm, "bucket").orderBy("value")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Buckets are assigned once, below this exchange; the running counts and
    # the bucket totals both read it, so an approximate bound can never place
    # a value in different buckets for the two.
    local = (bucketed.repartition(*gm, "bucket")
             .withColumn("c_local", F.sum("cnt").over(running)))
    per_bucket = local.groupBy(*gm, "bucket").agg(F.max("c_local").alias("bcnt"))
    in_group = Window.partitionBy(*gm)
    below = in_group.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *[F.col(c).alias(f"o_{c}") for c in gm], F.col("bucket").alias("o_bucket"),
        F.coalesce(F.sum("bcnt").over(below), F.lit(0)).alias("offset"),
        F.sum("bcnt").over(in_group).alias("n"))
    cond = ([F.col(c).eqNullSafe(F.col(f"o_{c}")) for c in gm]
            + [F.col("bucket") == F.col("o_bucket")])
    return (local.join(offsets, cond)
            .select(*gm, "value", "cnt", "n", (F.col("offset") + F.col("c_local")).alias("c_le")))


def _rank_expr(ascending: bool):
    half_ties = (F.col("cnt") - 1) / 2.0
    if ascending:
        return F.col("c_le") - half_ties
    return F.col("n") - F.col("c_le") + 1 + half_ties


def _window_ranks(df: DataFrame, scopes: Sequence[Scope]) -> DataFrame:
    out = df
    for specs, by in scopes:
        for s in specs:
            v = F.col(s.value).cast("double")
            ok = v.isNotNull() & ~F.isnan(v)
            for b in by:
                ok = ok & F.col(b).isNotNull()
            key = F.when(ok, v)
            order = key.asc_nulls_last() if s.ascending else key.desc_nulls_last()
            w = Window.partitionBy(*by).orderBy(order)
            ties = Window.partitionBy(*by, key)
            out = out.withColumn(
                s.out, F.when(ok, F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / 2.0))
    return out


def average_ranks(df: DataFrame, scopes: Sequence[Scope], method: str = "distributed",
                  buckets: int | None = None) -> DataFrame:
    """Add one double rank column per spec of every ``(specs, by)`` scope.

    Ranks are 1-based over non-null values within the scope's groups; tied
    values get the mean of the positions they occupy; infinities sort beyond
    every finite value; a null or NaN value, or a null in any ``by`` column,
    gets a null rank.
    """
    scopes = [(list(specs), list(by)) for specs, by in scopes]
    if method == "window":
        return _window_ranks(df, scopes)
    if method != "distributed":
        raise ValueError(f"unknown rank method {method!r}")
    # The table (one row per distinct value) feeds one join per rank column;
    # writing it once keeps each join from re-deriving it from the input.
    table = materialize(rank_table(df, scopes, buckets=buckets))
    out = df
    metric = 0
    for specs, by in scopes:
        for s in specs:
            ranks = (table.where(F.col("metric") == metric)
                     .select(*[F.col(f"g_{b}").alias(f"__rk_{b}") for b in by],
                             F.col("value").alias("__rk_value"),
                             _rank_expr(s.ascending).cast("double").alias(s.out)))
            cond = F.col(s.value).cast("double") == F.col("__rk_value")
            for b in by:
                cond = cond & (F.col(b) == F.col(f"__rk_{b}"))
            out = out.join(ranks, cond, "left").drop("__rk_value", *[f"__rk_{b}" for b in by])
            metric += 1
    return out


def average_rank(df: DataFrame, specs: Sequence[RankSpec], by: Sequence[str] = (),
                 method: str = "distributed", buckets: int | None = None) -> DataFrame:
    """Average ranks of ``specs`` within groups ``by`` (see :func:`average_ranks`)."""
    return average_ranks(df, [(specs, by)], method=method, buckets=buckets)
