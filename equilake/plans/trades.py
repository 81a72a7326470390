"""Jobs over trade prints and vendor price bars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.functions.numbers import nan_to_null, scalar_join, utc_date
from equilake.operators import macro as mo
from equilake.operators import sketches
from equilake.operators import trades as to
from equilake.sources.tables import read_table


def valid_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    return to.split_trades(read_table(spark, base_dir, "ticks"))[0]


def ticks_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid trades, one per trade_id, with their UTC trade date."""
    return valid_trades(spark, base_dir)


def ticks_ingest_job(spark: SparkSession, base_dir: str, out_path: str,
                     quarantine_path: str) -> DataFrame:
    """Write clean trades partitioned by trade_date and invalid prints with reasons.

    Partitions are overwritten dynamically, so a re-run or a restart after a
    failure rewrites whole trade dates and never repeats a trade_id.
    """
    valid, bad = to.split_trades(read_table(spark, base_dir, "ticks"))
    # Ranges put few files in each date and split a busy date over several tasks.
    (valid.repartitionByRange("trade_date", "trade_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("trade_date").parquet(out_path))
    bad.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(out_path)


def price_bars_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid vendor bars, one per symbol and week."""
    return to.split_bars(read_table(spark, base_dir, "price_bars"))[0]


def price_bars_ingest_job(spark: SparkSession, base_dir: str, out_path: str,
                          quarantine_path: str) -> DataFrame:
    """Write the clean bar table and the quarantined bars."""
    valid, bad = to.split_bars(read_table(spark, base_dir, "price_bars"))
    valid.write.mode("overwrite").parquet(out_path)
    bad.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(out_path)


def weekly_bars_from_ticks(spark: SparkSession, base_dir: str, interval: str = "week") -> DataFrame:
    """OHLC, volume and trade count per symbol and week (or day) from trades."""
    return to.bars_from_trades(valid_trades(spark, base_dir), interval)


def ohlc4(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average of open, high, low and close of every landed bar (not validated)."""
    bars = read_table(spark, base_dir, "price_bars").dropDuplicates(["symbol", "bar_start"])
    return bars.select("symbol", "bar_start",
                       to.ohlc4(F.col("open"), F.col("high"), F.col("low"), F.col("close")).alias("ohlc4"))


def weekly_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Week-over-week close-to-close return per symbol from validated bars."""
    return to.weekly_returns(price_bars_ingest(spark, base_dir))


def price_history_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly bars without avoidable gaps: the vendor's where valid, else one built from trades.

    ``close_gap`` compares the closes of weeks that have both.
    """
    return to.repaired_bars(price_bars_ingest(spark, base_dir), weekly_bars_from_ticks(spark, base_dir))


def price_history_repair_job(spark: SparkSession, base_dir: str, out_path: str) -> DataFrame:
    """Write the repaired bars by week; weeks that are built anew replace the written ones."""
    (price_history_repair(spark, base_dir).repartitionByRange("bar_start", "symbol").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("bar_start").parquet(out_path))
    return spark.read.parquet(out_path)


def _as_of_frame(spark: SparkSession, as_of, fallback: DataFrame, col: str) -> DataFrame:
    """One-row frame holding ``__as_of``: the given date, or the latest ``col`` of ``fallback``."""
    if as_of is None:
        return fallback.agg(F.max(col).cast("date").alias("__as_of"))
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return spark.createDataFrame([(as_of,)], "__as_of date")


def _market_symbols(spark: SparkSession, base_dir: str, symbols) -> DataFrame:
    """``symbol`` and ``name`` of the chosen series, or of all market series."""
    selection = mo.select_series(read_table(spark, base_dir, "series_catalogue"), symbols, "market",
                                 defaults_only=False)
    return selection.select(F.col("series_id").alias("symbol"), "name")


def _market_panel(bars: DataFrame, selection: DataFrame, asof: DataFrame) -> DataFrame:
    kept = (scalar_join(bars, asof)
            .where(F.col("bar_start").between(F.date_sub("__as_of", 730), F.col("__as_of")))
            .join(selection.select("symbol"), "symbol", "left_semi")
            .select("symbol", "bar_start",
                    to.ohlc4(F.col("open"), F.col("high"), F.col("low"), F.col("close")).alias("ohlc4")))
    return to.aligned_panel(kept, selection, "bar_start", "symbol", ["ohlc4"]).select(
        "name", "symbol", "bar_start", "ohlc4")


def market_price_panel(spark: SparkSession, base_dir: str, symbols=None, as_of=None) -> DataFrame:
    """Weekly OHLC4 of each market symbol over the two years up to ``as_of``
    (default: the latest landed bar), aligned on the union of bar dates."""
    landed = read_table(spark, base_dir, "price_bars")
    return _market_panel(landed.dropDuplicates(["symbol", "bar_start"]), _market_symbols(spark, base_dir, symbols),
                         _as_of_frame(spark, as_of, landed, "bar_start"))


def price_panel(spark: SparkSession, base_dir: str, symbols=None, as_of=None, period_days: int = 730) -> DataFrame:
    """Open, high, low, close and volume of ``symbols`` (default: the market series of the
    catalogue) over ``period_days`` up to ``as_of`` (default: the latest landed bar).

    Every symbol has a row for each date on which any of them has a bar; gaps stay null.
    """
    bars = read_table(spark, base_dir, "price_bars").dropDuplicates(["symbol", "bar_start"])
    selection = _market_symbols(spark, base_dir, symbols).dropDuplicates(["symbol"])
    latest = _as_of_frame(spark, as_of, read_table(spark, base_dir, "price_bars"), "bar_start")
    prices = ["open", "high", "low", "close"]
    kept = (scalar_join(bars, latest)
            .where(F.col("bar_start").between(F.date_sub("__as_of", period_days), F.col("__as_of")))
            .join(selection.select("symbol"), "symbol", "left_semi")
            .select("symbol", "bar_start", *[nan_to_null(F.col(c)).alias(c) for c in prices], "volume"))
    return to.aligned_panel(kept, selection, "bar_start", "symbol", [*prices, "volume"]).select(
        "name", "symbol", "bar_start", *prices, "volume")


def market_panel_from_ticks(spark: SparkSession, base_dir: str, symbols=None, as_of=None) -> DataFrame:
    """The market panel built from trade prints instead of vendor bars (default ``as_of``:
    the latest week with a valid trade). Only trades of the chosen symbols become bars."""
    ticks, selection = read_table(spark, base_dir, "ticks"), _market_symbols(spark, base_dir, symbols)
    weeks = ticks.where(to.trade_problem().isNull()).select(to.week_start(utc_date(F.col("ts"))).alias("bar_start"))
    chosen = to.split_trades(ticks.join(selection.select("symbol"), "symbol", "left_semi"))[0]
    return _market_panel(to.bars_from_trades(chosen, "week"), selection,
                         _as_of_frame(spark, as_of, weeks, "bar_start"))


def late_tick_report(spark: SparkSession, base_dir: str, allowed_lateness_seconds: int = 86400) -> DataFrame:
    """Per symbol and day, trades that arrived later than allowed and the worst delay."""
    return to.late_trades(valid_trades(spark, base_dir), allowed_lateness_seconds)


def approx_distinct_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct symbols traded per UTC day.

    Redelivered trades don't change it, so they are left in."""
    trades = (read_table(spark, base_dir, "ticks").where(to.trade_problem().isNull())
              .select("symbol", utc_date(F.col("ts")).alias("trade_date")))
    return sketches.approx_distinct(trades, "symbol", ["trade_date"], "symbols")


def heavy_symbols(spark: SparkSession, base_dir: str, min_share: float = 0.01) -> DataFrame:
    """Symbols holding at least ``min_share`` of all valid trades."""
    return sketches.heavy_hitters(valid_trades(spark, base_dir), "symbol", min_share)
