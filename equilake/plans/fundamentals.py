"""Jobs over the fundamentals snapshots: ranks, valuations, screens, exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilake.functions.numbers import is_finite, scalar_join
from equilake.operators import fundamentals as fo
from equilake.operators import sketches
from equilake.functions.ranking import RankSpec, average_rank
from equilake.sources.tables import FUNDAMENTALS, read_table

SNAP = ["snapshot_date"]


def load_fundamentals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed fundamentals, NaN as NULL, one row per (ticker, snapshot_date)."""
    return fo.clean_fundamentals(read_table(spark, base_dir, "fundamentals"))


def fundamentals_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean fundamentals table, all columns under their landed names."""
    return load_fundamentals(spark, base_dir).select(*FUNDAMENTALS.fieldNames())


def fundamentals_ingest_job(spark: SparkSession, base_dir: str, out_path: str) -> DataFrame:
    """Write the clean table partitioned by snapshot_date.

    Dynamic partition overwrite replaces exactly the snapshots being written,
    so a re-run after a failure replaces partial output instead of appending.
    """
    df = fundamentals_ingest(spark, base_dir)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_date").parquet(out_path))
    return spark.read.parquet(out_path)


def magic_formula(spark: SparkSession, base_dir: str) -> DataFrame:
    """Magic formula yields, overall and sector ranks and totals per snapshot."""
    return fo.magic_formula(load_fundamentals(spark, base_dir))


def _top20(mf: DataFrame, n: int = 20) -> DataFrame:
    order = [F.col("total_rank").asc_nulls_last(), F.col("ticker").asc()]
    return fo.top_n(mf, SNAP, order, n)


def magic_formula_top20(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best tickers of each snapshot by magic formula total rank."""
    return _top20(magic_formula(spark, base_dir)).select(
        "snapshot_date", "position", "ticker", "sector_key", "earnings_yield",
        "return_on_capital", "earnings_yield_rank", "return_on_capital_rank",
        "total_rank", "total_sector_rank")


def rank_global(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average ranks of ROA (descending) and P/FCF (ascending) per snapshot."""
    df = load_fundamentals(spark, base_dir).select("ticker", "snapshot_date", "roa", "p_fcf")
    return average_rank(df, [RankSpec("roa", "rank_roa", False),
                             RankSpec("p_fcf", "rank_p_fcf", True)], by=SNAP)


def rank_in_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average ranks of ROA and P/FCF within each industry of each snapshot."""
    df = load_fundamentals(spark, base_dir).select(
        "ticker", "snapshot_date", "industry", "roa", "p_fcf")
    return average_rank(df, [RankSpec("roa", "industry_rank_roa", False),
                             RankSpec("p_fcf", "industry_rank_p_fcf", True)],
                        by=SNAP + ["industry"])


def composite_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank-sum scores of non-financial, non-utility tickers, in score order."""
    df = fo.exclude_sectors(load_fundamentals(spark, base_dir).select(
        "ticker", "snapshot_date", "sector", "industry", "roa", "p_fcf"))
    scored = fo.composite_score(df, SNAP)
    order = [F.col("industry_score").asc(), F.col("score").asc(), F.col("ticker").asc()]
    return fo.number_rows(scored, SNAP, order).select(
        "ticker", "snapshot_date", "sector", "industry", "score", "industry_score", "position")


def graham_number(spark: SparkSession, base_dir: str) -> DataFrame:
    """Graham number and price comparison per ticker and snapshot."""
    return fo.graham_number(load_fundamentals(spark, base_dir))


def lynch_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Peter Lynch fair value and price comparison per ticker and snapshot."""
    return fo.lynch_value(load_fundamentals(spark, base_dir))


def _valuation_columns(fund: DataFrame) -> DataFrame:
    """Graham and Lynch results as columns of each row (both are row-local, so
    no join is needed); NULL where a model lacks inputs."""
    return fo.with_lynch(fo.with_graham(fund))


def valuation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Magic formula totals, Graham and Lynch results on one line per ticker and snapshot."""
    fund = load_fundamentals(spark, base_dir)
    mf = fo.magic_formula(fund).select(*fo.KEY, "total_rank", "total_sector_rank")
    vals = _valuation_columns(fund.select(*fo.KEY, "trailing_eps", "book_value", "current_price",
                                          "earnings_growth"))
    return vals.join(mf, fo.KEY, "left").select(
        *fo.KEY, "total_rank", "total_sector_rank", "graham_number",
        "current_price_graham_comparison", "peter_lynch_value", "current_price_lynch_comparison")


def undervalued_screen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Broad-quality tickers priced below both Graham number and Lynch value,
    ordered by magic formula total rank."""
    fund = load_fundamentals(spark, base_dir)
    broad = {"quality_broad": fo.screen_presets()["quality_broad"]}
    vals = _valuation_columns(fund)
    cand = fo.screen_filter(vals, broad, keep=["current_price_graham_comparison",
                                               "current_price_lynch_comparison"])
    cheap = cand.where((F.col("current_price_graham_comparison") > 0)
                       & (F.col("current_price_graham_comparison") < 1)
                       & (F.col("current_price_lynch_comparison") > 0)
                       & (F.col("current_price_lynch_comparison") < 1))
    mf = fo.magic_formula(fund).select(*fo.KEY, "total_rank")
    joined = cheap.join(mf, fo.KEY, "left")
    order = [F.col("total_rank").asc_nulls_last(), F.col("ticker").asc()]
    return fo.number_rows(joined, SNAP, order).select(
        "snapshot_date", "ticker", "current_price_graham_comparison",
        "current_price_lynch_comparison", "total_rank", "position")


def sector_valuation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per snapshot and sector key: count, median yield, mean return on
    capital and the best ticker by sector rank."""
    mf = magic_formula(spark, base_dir)
    keys = ["snapshot_date", "sector_key"]
    roc = F.when(is_finite(F.col("return_on_capital")), F.col("return_on_capital"))
    # min_by skips NULL orderings, so a NULL sector rank never wins.
    best = F.min_by(F.col("ticker"),
                    F.when(F.col("total_sector_rank").isNotNull(),
                           F.struct(F.col("total_sector_rank"), F.col("ticker"))))
    stats = mf.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_tickers"),
        F.avg(roc).alias("mean_return_on_capital"),
        best.alias("best_ticker"))
    med = sketches.medians(fo.yields(load_fundamentals(spark, base_dir)), "earnings_yield", keys,
                           "median_earnings_yield")
    return stats.join(med, keys, "left").select(
        *keys, "n_tickers", "median_earnings_yield", "mean_return_on_capital", "best_ticker")


def screen_filter(spark: SparkSession, base_dir: str, mega_cap_min: float = 200000.0,
                  small_cap_min: float = 50.0) -> DataFrame:
    """Tickers passing each preset quality screen per snapshot."""
    fund = load_fundamentals(spark, base_dir)
    return fo.screen_filter(fund, fo.screen_presets(mega_cap_min, small_cap_min))


def screen_top_n(spark: SparkSession, base_dir: str, n: int = 50) -> DataFrame:
    """First ``n`` passing tickers of each preset and snapshot, best ROA first."""
    if n < 0:
        raise ValueError("n must be >= 0")
    passing = fo.screen_filter(load_fundamentals(spark, base_dir), keep=["roa"])
    order = [F.col("roa").desc(), F.col("ticker").asc()]
    return fo.top_n(passing, ["preset", "snapshot_date"], order, n).select(
        "preset", "snapshot_date", "ticker", "roa", "position")


def records_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed fundamentals row as a JSON record, ticker first, nulls written."""
    raw = read_table(spark, base_dir, "fundamentals")
    cols = FUNDAMENTALS.fieldNames()
    doubles = {f.name for f in FUNDAMENTALS.fields if f.dataType.typeName() == "double"}
    ordered = ["ticker"] + [c for c in cols if c != "ticker"]
    rec = F.struct(*[(F.when(~F.isnan(c), F.col(c)) if c in doubles else F.col(c)).alias(c)
                     for c in ordered])
    return raw.select("ticker", "snapshot_date",
                      F.to_json(rec, {"ignoreNullFields": "false"}).alias("record"))


def records_export_job(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """Write the records as JSON lines files (one record per line)."""
    records_export(spark, base_dir).select("record").write.mode("overwrite").text(out_path)


def screen_membership_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per preset and ticker: first and last passing snapshot, how many, and
    whether it passes at the latest snapshot of the table."""
    fund = load_fundamentals(spark, base_dir)
    passing = fo.screen_filter(fund)
    latest = fund.agg(F.max("snapshot_date").alias("__latest"))
    return (scalar_join(passing, latest)
            .groupBy("preset", "ticker").agg(
                F.min("snapshot_date").alias("first_date"),
                F.max("snapshot_date").alias("last_date"),
                F.count(F.lit(1)).alias("n_snapshots"),
                F.bool_or(F.col("snapshot_date") == F.col("__latest")).alias("current")))


def snapshot_sequence(fund: DataFrame) -> DataFrame:
    """Distinct snapshot dates with the previous one (NULL for the first).

    The window runs over the distinct dates only (one row per snapshot), never
    over the rows of a snapshot.
    """
    dates = fund.select("snapshot_date").distinct()
    return dates.withColumn("prev_date", F.lag("snapshot_date").over(Window.orderBy("snapshot_date")))


def rank_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickers entering or leaving the magic formula top 20 between snapshots."""
    fund = load_fundamentals(spark, base_dir)
    top = _top20(fo.magic_formula(fund)).select("snapshot_date", "ticker", "position")
    seq = snapshot_sequence(fund).where(F.col("prev_date").isNotNull())
    cur = top.join(seq.select("snapshot_date"), "snapshot_date").withColumnRenamed("position", "cpos")
    prev = (top.withColumnRenamed("snapshot_date", "prev_date")
            .join(seq, "prev_date").select("snapshot_date", "ticker", F.col("position").alias("ppos")))
    both = cur.join(prev, ["snapshot_date", "ticker"], "full_outer")
    return (both.where(F.col("cpos").isNull() | F.col("ppos").isNull())
            .select("snapshot_date", "ticker",
                    F.when(F.col("ppos").isNull(), F.lit("entered")).otherwise(F.lit("exited")).alias("change"),
                    F.coalesce("cpos", "ppos").alias("position")))


def approx_rank_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated percentile of each ticker's ROA within its snapshot."""
    df = load_fundamentals(spark, base_dir).select("ticker", "snapshot_date", "roa")
    return sketches.approx_percentile_rank(df, "roa", SNAP, "pct_roa").select(
        "ticker", "snapshot_date", "roa", "pct_roa")


def approx_sector_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earnings-yield quartiles per snapshot and sector key (nearest-rank
    order statistics of the finite yields)."""
    return sketches.quartiles(fo.yields(load_fundamentals(spark, base_dir)), "earnings_yield",
                              ["snapshot_date", "sector_key"])
