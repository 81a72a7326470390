"""Jobs over crawled pages: request keys, states, coverage, extraction,
screener runs, stock summaries and the cross-source ticker map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.functions.asof import join_current
from equilake.functions.numbers import is_finite
from equilake.functions.ordering import positions
from equilake.functions.urls import query_param, summary_ticker
from equilake.operators import crawl as cr
from equilake.operators import fundamentals as fo
from equilake.operators import screener as sc
from equilake.operators import summary as su
from equilake.operators.company import norm_ticker
from equilake.operators.fundamentals import EXCLUDED_SECTORS
from equilake.session import materialize
from equilake.plans.fundamentals import load_fundamentals
from equilake.sources.tables import read_table


DOSSIER_RATIOS = ["price_to_intrinsic_value", "price_to_graham_number", "price_to_lynch_fair_value"]
DOSSIER_RATINGS = ["quality_f_score", "moat_rating"]


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_pages")


def crawl_request_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page keyed by the request its URL encodes."""
    return cr.request_index(_pages(spark, base_dir))


def crawl_page_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages refused (status) or answered with a bot challenge."""
    return cr.page_status(_pages(spark, base_dir))


def raw_pages_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One chosen fetch per URL and snapshot, classified by kind and state."""
    return cr.choose_fetches(_pages(spark, base_dir))[0]


def raw_pages_ingest_job(spark: SparkSession, base_dir: str, out_path: str,
                         side_path: str) -> DataFrame:
    """Write the page table partitioned by snapshot_date, and the fetches not
    chosen in a side table. Both are recomputed from the landed pages and
    written with dynamic partition overwrite, so a re-run after a stop gives
    the same table with no repeated rows."""
    chosen, others = cr.choose_fetches(_pages(spark, base_dir))
    (chosen.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_date").parquet(out_path))
    others.write.mode("overwrite").parquet(side_path)
    return spark.read.parquet(out_path)


def crawl_page_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected page offsets per screen view and whether each landed."""
    return cr.coverage(_pages(spark, base_dir))


def crawl_retry_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chosen fetches that were blocked or empty, and offsets that never landed."""
    pages = _pages(spark, base_dir)
    chosen, _ = cr.choose_fetches(pages)
    failed = (chosen.where(F.col("state").isin("blocked", "empty"))
              .select("snapshot_date", F.col("state").alias("reason"), "url", *cr.request_columns())
              .select("snapshot_date", "reason", "kind", "url", "view", "filters", "order_by",
                      "page_offset", "ticker"))
    missing = (cr.coverage(pages).where(~F.col("landed"))
               .select("snapshot_date", F.lit("missing").alias("reason"), F.lit("screener").alias("kind"),
                       F.lit(None).cast("string").alias("url"), "view", "filters", "order_by",
                       "page_offset", F.lit(None).cast("string").alias("ticker")))
    return failed.unionByName(missing)


def blocked_page_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of refused or challenged fetches per snapshot, page kind and host."""
    return cr.blocked_report(_pages(spark, base_dir))


def screener_cells_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header and raw text of every data cell of landed screener pages."""
    return cr.screener_cells(_pages(spark, base_dir))


def screener_cells_job(spark: SparkSession, base_dir: str, out_path: str) -> DataFrame:
    """Parse each screener page once and keep its cells as a table."""
    screener_cells_extract(spark, base_dir).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def summary_metric_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label and raw value pairs of landed, unblocked summary pages."""
    return su.page_pairs(cr.parse_pages(_pages(spark, base_dir), F.col("kind") == "summary"))


def metric_value_typing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw summary value typed as null, int, float or text."""
    typed = su.typed_pairs(summary_metric_extract(spark, base_dir))
    return typed.select("page_id", "cell_pos", "ticker", "label", "v.kind", "v.num", "v.text")


def stock_summary(spark: SparkSession, base_dir: str, tickers=None) -> DataFrame:
    """Typed metric map per ticker and snapshot, or an error row when blocked.

    ``tickers`` (optional) restricts the pages before any is parsed; they are upper-cased.
    """
    pages = _pages(spark, base_dir)
    if tickers is not None:
        pages = pages.where(summary_ticker(F.col("url")).isin([t.upper() for t in tickers]))
    return su.stock_summary(pages)


def stock_summary_job(spark: SparkSession, base_dir: str, out_path: str) -> DataFrame:
    """Keep the metrics of every summary page as a table, so pages are parsed once."""
    stock_summary(spark, base_dir).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def metric_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per snapshot and metric key: tickers carrying it, numeric ones, share."""
    ok = stock_summary(spark, base_dir).where(F.col("error").isNull())
    per_snap = ok.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("__n"))
    entries = ok.select("snapshot_date", "ticker", F.explode("metrics").alias("key", "value"))
    return (entries.groupBy("snapshot_date", "key").agg(
        F.count(F.lit(1)).alias("n_tickers"),
        F.count_if(F.col("value.kind").isin("int", "float")).alias("n_numeric"))
        .join(per_snap, "snapshot_date")
        .select("snapshot_date", "key", "n_tickers", "n_numeric",
                (F.col("n_tickers") / F.col("__n")).alias("share")))


def valuation_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vendor price-to-Graham and price-to-Lynch ratios where the summary page
    has them, else the computed ones, with the source recorded."""
    fund = load_fundamentals(spark, base_dir)
    vals = fo.with_lynch(fo.with_graham(fund.select("ticker", "snapshot_date", "trailing_eps", "book_value",
                                                          "current_price", "earnings_growth")))
    summ = stock_summary(spark, base_dir).where(F.col("error").isNull())

    def vendor(key):
        v = F.col("metrics")[key]
        return F.when(v["kind"].isin("int", "float"), v["num"])

    vend = summ.select(F.col("ticker").alias("__t"), F.col("snapshot_date").alias("__d"),
                       vendor("price_to_graham_number").alias("__vg"),
                       vendor("price_to_lynch_fair_value").alias("__vl"))
    joined = vals.join(vend, (F.upper("ticker") == F.col("__t")) & (F.col("snapshot_date") == F.col("__d")),
                       "left")
    g, lyn = F.col("current_price_graham_comparison"), F.col("current_price_lynch_comparison")

    def source(v, c):
        return F.when(v.isNotNull(), F.lit("vendor")).when(c.isNotNull(), F.lit("computed"))

    return joined.select(
        "ticker", "snapshot_date", F.coalesce("__vg", g).alias("graham_ratio"),
        source(F.col("__vg"), g).alias("graham_source"),
        F.coalesce("__vl", lyn).alias("lynch_ratio"), source(F.col("__vl"), lyn).alias("lynch_source"))


def _merged(spark: SparkSession, base_dir: str) -> DataFrame:
    return sc.merged_cells(_pages(spark, base_dir))


def screener_run(spark: SparkSession, base_dir: str, limit: int = 50) -> DataFrame:
    """Per screen and snapshot: the merged, typed rows of the first ``limit``
    tickers (0: all), one row per ticker and column."""
    return typed_screens(_merged(spark, base_dir), limit)


def typed_screens(merged: DataFrame, limit: int) -> DataFrame:
    pos = sc.positions(merged, limit)
    return (sc.typed_cells(merged).join(pos, sc.SCREEN + ["ticker"])
            .select(*sc.SCREEN, "position", "ticker", "column", "num_value", "text_value"))


def _json_scalar(col):
    """JSON text of one value ('null' for NULL), via Spark's own JSON writer."""
    return F.regexp_extract(F.to_json(F.array(col)), r"(?s)^\[(.*)\]$", 1)


def screener_records(run: DataFrame) -> DataFrame:
    """One JSON record per kept ticker: ticker first, then its columns in name
    order, numbers for numeric columns, text otherwise, nulls written out."""
    value = F.when(F.col("num_value").isNotNull(), _json_scalar(F.col("num_value"))) \
        .otherwise(_json_scalar(F.col("text_value")))
    pair = F.concat(_json_scalar(F.col("column")), F.lit(":"), value)
    grouped = (run.groupBy(*sc.SCREEN, "position", "ticker")
               .agg(F.sort_array(F.collect_list(F.struct("column", pair.alias("p")))).alias("__e")))
    fields = F.concat_ws(",", F.concat(F.lit('"ticker":'), _json_scalar(F.col("ticker"))),
                         F.concat_ws(",", F.transform("__e", lambda e: e["p"])))
    record = F.concat(F.lit("{"), F.regexp_replace(fields, ",$", ""), F.lit("}"))
    return grouped.select(*sc.SCREEN, "position", "ticker", record.alias("record"))


def screener_records_export(spark: SparkSession, base_dir: str, limit: int = 50) -> DataFrame:
    """One JSON record per kept ticker of every screen, with the screen's row count."""
    records = materialize(screener_records(screener_run(spark, base_dir, limit)))
    # Positions number a screen's tickers from 1, so the last one is their count.
    counts = records.groupBy(*sc.SCREEN).agg(F.max("position").cast("long").alias("row_count"))
    return records.join(counts, sc.SCREEN).select(*sc.SCREEN, "position", "ticker", "row_count", "record")


def screener_records_export_job(spark: SparkSession, base_dir: str, out_path: str, limit: int = 50) -> DataFrame:
    """Write the record table."""
    screener_records_export(spark, base_dir, limit).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def screener_strict_typing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged screener cells, each column numeric only if all of its cells are numbers."""
    return sc.strict_typed_cells(_merged(spark, base_dir))[0]


def screener_strict_typing_job(spark: SparkSession, base_dir: str, out_path: str, rejected_path: str) -> DataFrame:
    """Write the typed cells, and the rejected screens with the column that spoiled each."""
    typed, rejected = sc.strict_typed_cells(_merged(spark, base_dir))
    typed.write.mode("overwrite").parquet(out_path)
    rejected.write.mode("overwrite").parquet(rejected_path)
    return spark.read.parquet(out_path)


def screener_run_job(spark: SparkSession, base_dir: str, out_path: str, url: str | None = None,
                     filters: str | None = None, order: str = "-roa", limit: int = 50) -> DataFrame:
    """Run one screen request (a screener URL, or filters and order) over every
    landed snapshot: write one JSON record per kept ticker and return the row
    count per screen after the limit. Only the screen's own pages are parsed."""
    if url is not None:
        probe = spark.createDataFrame([(url,)], "url string")
        filters, order = probe.select(query_param(F.col("url"), "f"),
                                      F.coalesce(query_param(F.col("url"), "o"), F.lit("-roa"))).first()
    if not filters:
        raise ValueError("a screen needs filters")
    pages = _pages(spark, base_dir).where(
        (query_param(F.col("url"), "f") == filters)
        & (F.coalesce(query_param(F.col("url"), "o"), F.lit("-roa")) == order))
    run = typed_screens(sc.merged_cells(pages), limit)
    screener_records(run).select("record").write.mode("overwrite").text(out_path)
    return run.groupBy(*sc.SCREEN).agg(F.count_distinct("ticker").alias("count"))


def numeric_vote_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per screen column: cells, null cells, parsed cells and the numeric vote."""
    return sc.vote_profile(_merged(spark, base_dir))


def ranked_screener(spark: SparkSession, base_dir: str) -> DataFrame:
    """Screened securities ranked by ROA and P/FCF overall and within industry,
    financial and utility sectors excluded."""
    return ranked_screens(_pages(spark, base_dir))


def ranked_screens(pages: DataFrame) -> DataFrame:
    """The ranked screens of landed or parsed ``pages``."""
    views = materialize(sc.view_cells(pages))
    tickers = views.select(*sc.SCREEN, "ticker").distinct()
    wide = tickers.join(sc.wide_columns(sc.merge_views(views), {
        "sector": "sector", "industry": "industry", "roa": "__roa", "p/fcf": "__p_fcf"}),
        sc.SCREEN + ["ticker"], "left")
    wide = materialize(
        wide.where(F.col("sector").isNull() | ~F.col("sector").isin(EXCLUDED_SECTORS))
        .withColumn("roa", sc.clean_number(F.col("__roa"), drop_grouping=False)[1])
        .withColumn("p_fcf", sc.clean_number(F.col("__p_fcf"), drop_grouping=False)[1]))
    scored = fo.composite_score(wide, sc.SCREEN)
    order = [F.col("industry_score"), F.col("score"), F.col("ticker")]
    return positions(scored, sc.SCREEN, order).select(
        *sc.SCREEN, "ticker", "sector", "industry", "roa", "p_fcf", "rank_roa", "rank_p_fcf",
        "industry_rank_roa", "industry_rank_p_fcf", "score", "industry_score", "position")


def screened_stock_dossier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ranked ticker of every screen with the vendor's ratios and ratings as known then.

    They come from the ticker's latest good summary on or before the screen's snapshot.
    Pages are parsed once for both.
    """
    parsed = materialize(cr.parse_pages(_pages(spark, base_dir)))
    value = lambda key, kinds, field: F.when(F.col("metrics")[key]["kind"].isin(*kinds), F.col("metrics")[key][field]).alias(key)
    summaries = su.stock_summary(parsed).where(F.col("error").isNull()).select(
        F.col("ticker").alias("summary_ticker"), F.col("snapshot_date").alias("summary_date"),
        *[value(k, ("int", "float"), "num") for k in DOSSIER_RATIOS], *[value(k, ("text",), "text") for k in DOSSIER_RATINGS])
    ranks = fo.magic_formula(load_fundamentals(spark, base_dir)).groupBy(
        F.upper("ticker").alias("__ticker"), "snapshot_date").agg(F.min("total_rank").alias("total_rank"))
    rows = ranked_screens(parsed).select(*sc.SCREEN, "ticker", "position", "score", F.upper("ticker").alias("__ticker"))
    known = join_current(rows, summaries, {"__ticker": "summary_ticker"}, "snapshot_date", "summary_date")
    return known.join(ranks, ["__ticker", "snapshot_date"], "left").select(
        *sc.SCREEN, "ticker", "position", "score", "summary_date", *DOSSIER_RATIOS, *DOSSIER_RATINGS, "total_rank")


def ranked_screener_job(spark: SparkSession, base_dir: str, out_path: str) -> DataFrame:
    """Write the ranked screens, replacing the snapshots that were ranked anew."""
    (ranked_screener(spark, base_dir).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_date").parquet(out_path))
    return spark.read.parquet(out_path)


# The same figure of a company as each source names it: snapshot column, screener column,
# summary metric.
SHARED_FIGURES = {
    "price": ("current_price", "price", "price"),
    "roa": ("roa", "roa", "roa"),
    "p_fcf": ("p_fcf", "p/fcf", "price_to_free_cash_flow"),
    "debt_eq": ("debt_eq", "debt/eq", "debt_to_equity"),
}


def source_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same figures of a company from snapshot, screener and summary page, side by side.

    A row needs a value from two of the three; ``gap`` is the distance between the extremes.
    """
    parsed = materialize(cr.parse_pages(_pages(spark, base_dir)))
    finite = lambda c: F.when(is_finite(c), c)
    of = lambda place, value: F.inline(F.array(*[
        F.struct(F.lit(name).alias("figure"), finite(value(names[place])).alias("value")) for name, names in SHARED_FIGURES.items()]))
    metric = lambda key: F.when(F.col("metrics")[key]["kind"].isin("int", "float"), F.col("metrics")[key]["num"])
    key = ["snapshot_date", "__ticker", "figure"]
    names = F.create_map(*[F.lit(x) for name, (_, column, _) in SHARED_FIGURES.items() for x in (column, name)])
    screens = sc.typed_cells(sc.merged_cells(parsed)).select(
        "snapshot_date", F.upper("ticker").alias("__ticker"), names[F.col("column")].alias("figure"),
        finite(F.col("num_value")).alias("value")).where("figure is not null")
    screens = screens.groupBy(*key).agg(F.min("value").alias("screener_low"), F.max("value").alias("screener_high"))
    summaries = su.stock_summary(parsed).select("snapshot_date", F.col("ticker").alias("__ticker"), of(2, metric))
    rows = load_fundamentals(spark, base_dir).select("ticker", "snapshot_date", F.upper("ticker").alias("__ticker"), of(0, F.col))
    joined = (rows.withColumnRenamed("value", "snapshot_value").join(screens, key, "left")
              .join(summaries.withColumnRenamed("value", "summary_value"), key, "left"))
    known = lambda c: F.col(c).isNotNull().cast("int")
    values = ["snapshot_value", "screener_low", "screener_high", "summary_value"]
    return joined.where(known("snapshot_value") + known("screener_low") + known("summary_value") >= 2).select(
        "ticker", "snapshot_date", "figure", *values, (F.greatest(*values) - F.least(*values)).alias("gap"))


def screen_result_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickers entering or leaving each screen between consecutive crawls."""
    pages = _pages(spark, base_dir)
    return sc.result_diff(sc.screen_tickers(pages), sc.screen_crawls(pages))


def ticker_crosswalk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ticker found in any source (case and outer spaces ignored), with
    one flag per source."""
    sources = {
        "in_fundamentals": read_table(spark, base_dir, "fundamentals").select(F.col("ticker").alias("t")),
        "in_screener": sc.screen_tickers(_pages(spark, base_dir)).select(F.col("ticker").alias("t")),
        "in_summary": crawl_request_index(spark, base_dir).where(F.col("kind") == "summary")
        .select(F.col("ticker").alias("t")),
        "in_company_info": read_table(spark, base_dir, "company_info").select(F.col("ticker").alias("t")),
        "in_statements": read_table(spark, base_dir, "statement_items").select(F.col("ticker").alias("t")),
        "in_ticks": read_table(spark, base_dir, "ticks").select(F.col("symbol").alias("t")),
        "in_bars": read_table(spark, base_dir, "price_bars").select(F.col("symbol").alias("t")),
    }
    names = list(sources)
    parts = None
    for i, (name, df) in enumerate(sources.items()):
        part = (df.select(norm_ticker(F.col("t")).alias("ticker")).where(F.col("ticker").isNotNull())
                .distinct().withColumn("src", F.lit(i)))
        parts = part if parts is None else parts.unionByName(part)
    flags = [F.max((F.col("src") == i)).alias(n) for i, n in enumerate(names)]
    return parts.groupBy("ticker").agg(*flags)
