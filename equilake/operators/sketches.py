"""Mergeable-sketch estimates: percentiles, quantiles, distinct counts, heavy hitters.

Each estimate is one partially aggregated pass: executors build small
summaries map-side and only those summaries cross the shuffle, so the cost per
group stays bounded however many rows a group holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilake.functions.numbers import is_finite, scalar_join
from equilake.functions.ranking import RankSpec, rank_table


def approx_percentile_rank(df: DataFrame, value: str, by: Sequence[str], out: str,
                           points: int = 400, accuracy: int = 40000) -> DataFrame:
    """Add ``out``, the estimated mid-rank percentile (L + E/2) / n of ``value``
    within its group, from a quantile sketch of ``points`` evenly spaced
    fractions; absolute error is about 1/points + 1/accuracy.

    The estimate is a monotone function of the value within a group, so equal
    values get equal percentiles and larger values never get smaller ones.
    """
    by = list(by)
    fractions = [(k + 0.5) / points for k in range(points)]
    v = F.col(value).cast("double")
    sketch = (df.where(v.isNotNull() & ~F.isnan(v))
              .groupBy(*by).agg(F.percentile_approx(v, fractions, accuracy).alias("__sketch")))
    below = F.size(F.filter("__sketch", lambda q: q < v))
    at_or_below = F.size(F.filter("__sketch", lambda q: q <= v))
    est = (below + at_or_below) / F.lit(2.0 * points)
    return (df.join(sketch, by, "left")
            .withColumn(out, F.when(v.isNotNull() & ~F.isnan(v), est))
            .drop("__sketch"))


def quartiles(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Per group: count ``n`` of finite values and the values at nearest ranks
    round(n/4), round(n/2), round(3n/4) (at least 1) as q25, q50, q75.

    The order statistics come from the distributed rank table (pre-counted
    distinct values in quantile buckets), so they are exact without a
    single-task window, and every quartile is an actual value of its group.
    """
    by = list(by)
    finite = df.where(is_finite(F.col(value)))
    table = rank_table(finite, [([RankSpec(value, "__r", True)], by)])
    picks = []
    for x in (25, 50, 75):
        r = F.greatest(F.lit(1.0), F.round(F.col("n") * (x / 100.0)))
        hit = (F.col("c_le") - F.col("cnt") < r) & (r <= F.col("c_le"))
        picks.append(F.max(F.when(hit, F.col("value"))).alias(f"q{x}"))
    return (table.groupBy(*[f"g_{b}" for b in by])
            .agg(F.max("n").alias("n"), *picks)
            .select(*[F.col(f"g_{b}").alias(b) for b in by], "n", "q25", "q50", "q75"))


def approx_distinct(df: DataFrame, value: str, by: Sequence[str], out: str,
                    rsd: float = 0.004) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``value`` per group (relative
    standard deviation ``rsd``; small groups are counted exactly)."""
    return df.groupBy(*by).agg(F.approx_count_distinct(value, rsd).alias(out))


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their share.

    Counts are combined map-side per key, so a key holding a third of the rows
    costs one partial count per task; the grand total is one row broadcast
    back to the per-key counts.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    total = per_key.agg(F.sum("__n").alias("__total"))
    return (scalar_join(per_key, total)
            .select(key, (F.col("__n") / F.col("__total")).alias("share"))
            .where(F.col("share") >= min_share))


def medians(df: DataFrame, value: str, by: Sequence[str], out: str = "median") -> DataFrame:
    """Exact median of the finite ``value`` per group (mean of the two middle
    values for an even count), from the distributed rank table rather than an
    in-memory percentile of each whole group."""
    by = list(by)
    table = rank_table(df.where(is_finite(F.col(value))), [([RankSpec(value, "__r", True)], by)])
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.ceil((F.col("n") + 1) / 2)

    def at(r):
        return F.max(F.when((F.col("c_le") - F.col("cnt") < r) & (r <= F.col("c_le")), F.col("value")))

    return (table.groupBy(*[f"g_{b}" for b in by])
            .agg(((at(lo) + at(hi)) / 2).alias(out))
            .select(*[F.col(f"g_{b}").alias(b) for b in by], out))
