"""Jobs that set fundamentals against prices: backtests, peers, sensitivities, price bands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.functions.asof import join_current
from equilake.functions.numbers import correlation, is_finite
from equilake.functions.ranking import RankSpec, average_rank
from equilake.operators import fundamentals as fo
from equilake.operators import holdings as ho
from equilake.operators import trades as to
from equilake.operators.peers import nearest_by_size
from equilake.plans.fundamentals import composite_score, load_fundamentals, magic_formula, magic_formula_top20
from equilake.plans.trades import price_bars_ingest, weekly_returns
from equilake.session import materialize
from equilake.sources.tables import read_table


def _period_returns(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Snapshot dates that start a period, and every ticker's return over each."""
    days = ho.holding_days(read_table(spark, base_dir, "fundamentals").select("snapshot_date"))
    returns = materialize(ho.period_returns(price_bars_ingest(spark, base_dir), days))
    return days.select("snapshot_date").distinct(), returns


def strategy_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Returns of holding the magic formula top 20 or a quality screen between snapshots."""
    fund = load_fundamentals(spark, base_dir)
    top = magic_formula_top20(spark, base_dir).select(F.lit("magic_formula").alias("strategy"), "snapshot_date", "ticker")
    screens = fo.screen_filter(fund).select(F.col("preset").alias("strategy"), "snapshot_date", "ticker")
    periods, returns = _period_returns(spark, base_dir)
    names = F.array(*[F.lit(s) for s in ("magic_formula", *fo.screen_presets())])
    return ho.backtest(top.unionByName(screens), fund.select(*fo.KEY), returns,
                       periods.select(F.explode(names).alias("strategy"), "snapshot_date"))


def ranking_power(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank correlation of each ranking and fair-value ratio with the returns that followed.

    Low signals are meant to be good, so a negative figure means that the signal worked.
    """
    vals = fo.with_lynch(fo.with_graham(load_fundamentals(spark, base_dir)))
    above = lambda c: F.when(F.col(c) > 0, F.col(c))
    ratios = vals.select(*fo.KEY, F.inline(F.array(
        F.struct(F.lit("graham").alias("signal"), above("current_price_graham_comparison").alias("value")),
        F.struct(F.lit("lynch").alias("signal"), above("current_price_lynch_comparison").alias("value")))))
    ranks = [df.select(*fo.KEY, F.lit(name).alias("signal"), F.col(c).cast("double").alias("value"))
             for name, df, c in (("magic_formula", magic_formula(spark, base_dir), "total_rank"),
                                 ("composite", composite_score(spark, base_dir), "position"))]
    signals = ratios.unionByName(ranks[0]).unionByName(ranks[1]).where(F.col("value").isNotNull())
    # The ranks below count these rows and then join back to them.
    both = materialize(signals.join(_period_returns(spark, base_dir)[1], fo.KEY))
    by = ["signal", "snapshot_date"]
    ranked = average_rank(both, [RankSpec("value", "__a"), RankSpec("period_return", "__b")], by)
    return ranked.groupBy(*by).agg(F.count(F.lit(1)).alias("n_tickers"),
                                   F.round(correlation("__a", "__b"), 6).alias("rank_correlation"))


def _median(values: Column) -> Column:
    """The middle of an array, or the mean of the two middle values; null if empty."""
    in_order, n = F.sort_array(values), F.size(values)
    return (F.get(in_order, F.floor((n - 1) / 2).cast("int")) + F.get(in_order, F.floor(n / 2).cast("int"))) / 2


def peer_valuation(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Each company's earnings yield beside that of the ``k`` industry peers nearest in size."""
    usable = (F.col("industry").isNotNull() & is_finite(F.col("ebit")) & is_finite(F.col("market_cap"))
              & (F.col("market_cap") > 0) & is_finite(F.col("enterprise_value")) & (F.col("enterprise_value") != 0))
    rows = load_fundamentals(spark, base_dir).where(usable).select(
        *fo.KEY, "industry", "market_cap", (F.col("ebit") / F.col("enterprise_value")).alias("earnings_yield"))
    found = nearest_by_size(rows, ["snapshot_date", "industry"], "market_cap", "ticker", "earnings_yield", k)
    return found.select(*fo.KEY, "industry", "earnings_yield", F.size("peers").alias("n_peers"),
                        _median(F.col("peers")).alias("peer_earnings_yield"),
                        (F.col("earnings_yield") - _median(F.col("peers"))).alias("excess_yield"))


def market_sensitivity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Beta and correlation of each stock's weekly returns with each market symbol."""
    factors = read_table(spark, base_dir, "series_catalogue").where(F.col("source") == "market").select(
        F.col("series_id").alias("symbol"), "name")
    return to.factor_sensitivity(weekly_returns(spark, base_dir), factors).select(
        "symbol", "factor", "factor_name", "n_weeks", "beta", "correlation")


def valuation_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """A stock's latest price against Graham number and Lynch value, beside its own past.

    Every week is judged by the snapshot that was current then. A stock's ratios, one a week,
    are gathered for their median.
    """
    vals = fo.with_lynch(fo.with_graham(load_fundamentals(spark, base_dir))).select(
        *fo.KEY, "graham_number", "peter_lynch_value")
    bars = price_bars_ingest(spark, base_dir).select(F.col("symbol").alias("ticker"), "bar_start", "close")
    weekly = join_current(bars, vals, ["ticker"], "bar_start", "snapshot_date", "inner")
    usable = lambda c: is_finite(F.col(c)) & (F.col(c) > 0)
    ratio = lambda c: F.when(usable("close") & usable(c), F.try_divide(F.col("close"), F.col(c)))
    ratios = weekly.select("ticker", "bar_start", F.inline(F.array(
        F.struct(F.lit("graham").alias("measure"), ratio("graham_number").alias("ratio")),
        F.struct(F.lit("lynch").alias("measure"), ratio("peter_lynch_value").alias("ratio"))))).where("ratio is not null")
    groups = ratios.groupBy("ticker", "measure").agg(
        F.count(F.lit(1)).alias("n_weeks"), F.max("bar_start").alias("latest_week"),
        F.max_by("ratio", "bar_start").alias("latest_ratio"), F.min("ratio").alias("low"), F.max("ratio").alias("high"),
        F.collect_list("ratio").alias("__all"))
    cheaper = F.size(F.filter("__all", lambda r: r < F.col("latest_ratio")))
    return groups.select("ticker", "measure", "n_weeks", "latest_week", "latest_ratio", "low",
                         _median(F.col("__all")).alias("median"), "high", (cheaper / F.col("n_weeks")).alias("share_cheaper"))
