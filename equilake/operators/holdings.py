"""Returns over holding periods that run from one snapshot date to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def holding_days(dates: DataFrame) -> DataFrame:
    """``snapshot_date`` of the period that each calendar ``day`` belongs to.

    ``dates`` holds the snapshot dates. The last one starts no period, as its end isn't known.
    Periods written out as days turn a range join into an equality join.
    """
    following = F.lead("snapshot_date").over(Window.orderBy("snapshot_date"))  # a row per snapshot
    return (dates.select("snapshot_date").distinct().withColumn("__next", following).where(F.col("__next").isNotNull())
            .select("snapshot_date", F.explode(F.sequence("snapshot_date", F.date_sub("__next", 1))).alias("day")))


def period_returns(bars: DataFrame, days: DataFrame) -> DataFrame:
    """``ticker``, ``snapshot_date`` and ``period_return``: last close over first open, less 1.

    Only symbols with a bar in the period, the first of which opened above 0.
    """
    held = bars.join(days, bars["bar_start"] == days["day"])
    first, last = F.min_by("open", "bar_start"), F.max_by("close", "bar_start")
    return (held.groupBy(F.col("symbol").alias("ticker"), "snapshot_date").agg(first.alias("__open"), last.alias("__close"))
            .where(F.col("__open") > 0)
            .select("ticker", "snapshot_date", (F.col("__close") / F.col("__open") - 1).alias("period_return")))


def backtest(held: DataFrame, universe: DataFrame, returns: DataFrame, dates: DataFrame) -> DataFrame:
    """Mean return of each strategy's tickers per period, the universe's, and the growth so far.

    ``held`` has the ``strategy``, ``snapshot_date`` and ``ticker`` of every holding,
    ``universe`` the last two of every security, ``dates`` the ``strategy`` and
    ``snapshot_date`` to report. A period without a priced holding leaves growth as it was.
    """
    key = ["ticker", "snapshot_date"]
    means = held.join(returns, key, "left").groupBy("strategy", "snapshot_date").agg(
        F.count(F.lit(1)).alias("n_held"), F.count("period_return").alias("n_priced"),
        F.avg("period_return").alias("mean_return"))
    market = universe.join(returns, key).groupBy("snapshot_date").agg(F.avg("period_return").alias("universe_return"))
    so_far = Window.partitionBy("strategy").orderBy("snapshot_date")  # a row per period
    return (dates.join(means, ["strategy", "snapshot_date"], "left").join(market, "snapshot_date", "left")
            .select("strategy", "snapshot_date", F.coalesce("n_held", F.lit(0)).cast("bigint").alias("n_held"),
                    F.coalesce("n_priced", F.lit(0)).cast("bigint").alias("n_priced"), "mean_return", "universe_return",
                    F.product(1 + F.coalesce("mean_return", F.lit(0.0))).over(so_far).alias("growth")))
