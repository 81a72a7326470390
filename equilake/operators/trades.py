"""Trade prints and price bars: validation, de-duplication, bars, returns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equilake.functions.numbers import correlation, is_finite, nan_to_null, utc_date

TRADE_COLUMNS = ["trade_id", "symbol", "ts", "price", "size", "venue", "received_at"]
BAR_COLUMNS = ["symbol", "bar_start", "open", "high", "low", "close", "volume"]


def trade_problem() -> Column:
    """First failing check of a trade print, NULL when the print is valid."""
    price = F.col("price")
    return (F.when(price.isNull() | F.isnan(price) | (price <= 0), F.lit("bad_price"))
            .when(F.col("symbol").isNull(), F.lit("null_symbol"))
            .when(F.col("ts").isNull(), F.lit("null_ts"))
            .when(F.col("received_at") < F.col("ts"), F.lit("received_before_trade")))


def split_trades(ticks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid prints, one per trade_id, with trade_date; quarantined prints with reason).

    Redelivered prints are exact copies, so keeping any one per trade_id is
    exact; the de-duplication is a single shuffle on trade_id with map-side
    pre-aggregation.
    """
    tagged = ticks.withColumn("reason", trade_problem())
    valid = (tagged.where(F.col("reason").isNull()).select(*TRADE_COLUMNS)
             .dropDuplicates(["trade_id"])
             .withColumn("trade_date", utc_date(F.col("ts"))))
    bad = tagged.where(F.col("reason").isNotNull())
    return valid, bad


def week_start(day: Column) -> Column:
    """Monday of the ISO week containing ``day``."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def bars_from_trades(trades: DataFrame, interval: str = "week",
                     date_col: str = "bar_start") -> DataFrame:
    """OHLC, volume and trade count per symbol and day or week (UTC).

    Open and close are the prices of the first and last trade by
    ``(ts, trade_id)``; every aggregate is partial-aggregated map-side, so a
    symbol holding a large share of trades still shuffles one partial row per
    task and bar.
    """
    day = utc_date(F.col("ts"))
    if interval == "week":
        start = week_start(day)
    elif interval == "day":
        start = day
    else:
        raise ValueError("interval must be 'week' or 'day'")
    order = F.struct(F.col("ts"), F.col("trade_id"))
    return (trades.withColumn(date_col, start)
            .groupBy("symbol", date_col).agg(
                F.min_by("price", order).alias("open"),
                F.max("price").alias("high"),
                F.min("price").alias("low"),
                F.max_by("price", order).alias("close"),
                F.sum("size").alias("volume"),
                F.count(F.lit(1)).alias("trades")))


def late_trades(trades: DataFrame, allowed_lateness_seconds: int = 86400) -> DataFrame:
    """Per symbol and UTC trade date: trades that arrived later than allowed
    and the worst delay in whole seconds."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("ts")
    return (trades.withColumn("__delay", delay_us)
            .where(F.col("__delay") > allowed_lateness_seconds * 1_000_000)
            .groupBy("symbol", "trade_date").agg(
                F.count(F.lit(1)).alias("late_trades"),
                F.floor(F.max("__delay") / 1_000_000).cast("bigint").alias("max_delay_seconds")))


def bar_problem() -> Column:
    """Why a bar is inconsistent, NULL when it is valid."""
    o, h, lo, c = (F.col(x) for x in ("open", "high", "low", "close"))
    missing = F.lit(False)
    for x in (o, h, lo, c):
        missing = missing | x.isNull() | F.isnan(x)
    return (F.when(missing, F.lit("missing_price"))
            .when(h < lo, F.lit("high_below_low"))
            .when(h < F.greatest(o, c), F.lit("high_below_body"))
            .when(lo > F.least(o, c), F.lit("low_above_body")))


def split_bars(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid bars, one per symbol and bar_start; quarantined bars with reason)."""
    tagged = bars.withColumn("reason", bar_problem())
    valid = (tagged.where(F.col("reason").isNull()).select(*BAR_COLUMNS)
             .dropDuplicates(["symbol", "bar_start"]))
    return valid, tagged.where(F.col("reason").isNotNull())


def repaired_bars(vendor: DataFrame, built: DataFrame) -> DataFrame:
    """One bar per symbol and week that has either, never mixed from both."""
    fields = ["open", "high", "low", "close", "volume"]
    key = ["symbol", "bar_start"]
    both = (vendor.select(*key, F.struct(*fields).alias("v"))
            .join(built.select(*key, F.struct(*fields).alias("t")), key, "full_outer"))
    bar = F.coalesce("v", "t")
    gap = F.try_divide(F.col("t.close"), F.col("v.close")) - 1
    return both.select(*key, F.when(F.col("v").isNotNull(), F.lit("vendor")).otherwise(F.lit("trades")).alias("bar_source"),
                       *[bar[c].alias(c) for c in fields], F.when(is_finite(gap), gap).alias("close_gap"))


def factor_sensitivity(returns: DataFrame, factors: DataFrame) -> DataFrame:
    """Beta and correlation of each symbol's weekly returns with those of each factor.

    ``factors`` has the ``symbol`` and ``name`` of each factor; all other symbols are stocks.
    The figures are central co-moments, which tasks merge, so no task holds a symbol's
    history, and scaling prices doesn't change them. Pairs need two common weeks.
    """
    finite = returns.where(is_finite(F.col("weekly_return"))).select("symbol", "bar_start", F.col("weekly_return").alias("r"))
    of_factors = finite.join(factors, "symbol").select(
        F.col("symbol").alias("factor"), F.col("name").alias("factor_name"), "bar_start", F.col("r").alias("f"))
    stocks = finite.join(factors, "symbol", "left_anti")
    return (stocks.join(of_factors, "bar_start").groupBy("symbol", "factor", "factor_name").agg(
        F.count(F.lit(1)).alias("n_weeks"),
        F.when(F.min("f") < F.max("f"), F.try_divide(F.covar_pop("r", "f"), F.var_pop("f"))).alias("beta"),
        correlation("r", "f").alias("correlation"))
        .where("n_weeks >= 2"))


def ohlc4(o: Column, h: Column, lo: Column, c: Column) -> Column:
    """(open + high + low + close) / 4, NULL if any part is NULL or NaN."""
    return nan_to_null((o + h + lo + c) / 4)


def weekly_returns(bars: DataFrame) -> DataFrame:
    """close / prior close - 1, the prior bar starting exactly 7 days earlier.

    One window per symbol ordered by week: a symbol's bars are bounded by the
    number of weeks, so no partition grows with the number of symbols.
    """
    w = Window.partitionBy("symbol").orderBy("bar_start")
    prev_start = F.lag("bar_start").over(w)
    prev_close = F.lag("close").over(w)
    ok = (prev_start == F.date_sub(F.col("bar_start"), 7)) & (prev_close != 0)
    return bars.select("symbol", "bar_start", "close",
                       F.when(ok, F.col("close") / prev_close - 1).alias("weekly_return"))


def aligned_panel(values: DataFrame, selection: DataFrame, date_col: str,
                  key_col: str, value_cols: Sequence[str]) -> DataFrame:
    """Dense panel: every selected key on every date present in ``values``.

    ``selection`` has one row per key, with its attributes. The result is dense, so
    every date meets every key; the values are left-joined, so gaps stay NULL.
    """
    grid = values.select(date_col).distinct().crossJoin(selection)
    return grid.join(values.select(key_col, date_col, *value_cols), [key_col, date_col], "left")
