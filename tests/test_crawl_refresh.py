"""Refreshing from stored parses gives the same tables in any number of deliveries."""

import datetime as dt
import math

from pyspark.sql import functions as F

from equilake.functions import html as H
from equilake.operators import crawl as cr
from equilake.plans import crawl as jobs
from equilake.plans import fundamentals
from equilake.sources.tables import RAW_PAGES, read_table
from equilake.streaming.common import VersionedTable
from equilake.streaming.crawl import crawl_refresh_job

DAY = dt.date(2025, 1, 6)
NOON = dt.datetime(2025, 1, 6, 12)
SCREEN = "https://s.example.com/screener.ashx?v=111&f=a&r=1"


def rows(df):
    maps = {c: F.to_json(c) for c, kind in df.dtypes if kind.startswith("map")}
    return sorted(map(str, df.withColumns(maps).select(sorted(df.columns)).collect()))


def test_pages_report_what_they_yield(spark):
    table = "<html><div id='screener-table'><table><tr><td>Ticker</td></tr>{}</table></div>"
    summary = "<td class='semi-bold'>A</td><td>1</td><td class='semi-bold'>B</td><td></td>"
    pages = [  # made-up pages
        (SCREEN, 200, table.format("<tr><td>x</td><td>y</td></tr><tr></tr><tr><td>z</td></tr>") + "</HTML>", "screener", None, 2),
        (SCREEN, 200, table.format("<tr><td>x</td></tr>"), "screener", "cut", None),
        (SCREEN, 200, table.format("<tr></tr>") + "</html>", "screener", "no_data", 0),
        (SCREEN, 403, table, "screener", "blocked", None), (SCREEN, 200, "  \n", "screener", "empty", None),
        (SCREEN, 200, "Just a moment...", "screener", "blocked", None),
        ("https://r.example.com/stock/x/summary", 200, summary + "</html >", "summary", None, 2),
        ("https://r.example.com/stock/x/summary", 200, None, "summary", "empty", None),
        ("https://r.example.com/about", 200, "<html></html>", "other", "unknown", None)]
    landed = spark.createDataFrame([(i, url, status, NOON, DAY, html) for i, (url, status, html, *_) in enumerate(pages)], RAW_PAGES)
    found = {r["page_id"]: (r["kind"], r["fault"], r["n_items"]) for r in cr.page_report(cr.parse_pages(landed)).collect()}
    assert found == {i: p[3:] for i, p in enumerate(pages)}


def test_deliveries_end_in_the_same_tables(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    pages = read_table(spark, base, "raw_pages")
    source, root = str(tmp_path / "landed"), str(tmp_path / "root")
    for part in range(3):
        pages.where(F.col("page_id") % 3 == part).coalesce(1).write.mode("append").parquet(source)
        crawl_refresh_job(spark, source, root)
    crawl_refresh_job(spark, source, root)  # nothing new
    stored = spark.read.parquet(f"{root}/pages")
    assert stored.count() == pages.count() == stored.select("page_id").distinct().count()
    assert rows(cr.page_report(stored)) == rows(cr.page_report(cr.parse_pages(pages)))
    assert spark.read.parquet(f"{root}/faults").count() == cr.page_report(stored).where("fault is not null").count()
    for name, job in (("screens", jobs.screener_run), ("ranked_screens", jobs.ranked_screener), ("summaries", jobs.stock_summary)):
        assert rows(VersionedTable(f"{root}/{name}").latest(spark)) == rows(job(spark, base))


def test_page_bodies_are_not_shuffled(spark, data_root):
    # Without broadcasts, a plan that moved bodies would show html in an exchange.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        parsed = cr.parse_pages(read_table(spark, f"{data_root}/sf0.001", "raw_pages"))
        plan = parsed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Exchange" not in plan and "html" not in parsed.columns and H.ITEMS_DDL.startswith("items")


def test_dossier_takes_the_latest_good_summary(spark, data_root):
    base = f"{data_root}/sf0.001"
    found = {(r["snapshot_date"], r["filters"], r["order_by"], r["ticker"]): r for r in
             jobs.screened_stock_dossier(spark, base).collect()}
    ranked = jobs.ranked_screener(spark, base).collect()
    ranks = {(r["ticker"].upper(), r["snapshot_date"]): r["total_rank"] for r in fundamentals.magic_formula(spark, base).collect()}
    summaries = [r for r in jobs.stock_summary(spark, base).collect() if r["error"] is None]
    assert len(found) == len(ranked) > 0
    for r in ranked:
        row = found[r["snapshot_date"], r["filters"], r["order_by"], r["ticker"]]
        good = [s for s in summaries if s["ticker"] == r["ticker"].upper() and s["snapshot_date"] <= r["snapshot_date"]]
        last = max(good, key=lambda s: s["snapshot_date"], default=None)
        metrics = last["metrics"] if last else {}
        value = lambda key, kinds, field: metrics[key][field] if metrics.get(key) and metrics[key]["kind"] in kinds else None
        assert (row["position"], row["score"], row["summary_date"]) == (r["position"], r["score"], last and last["snapshot_date"])
        assert [row[k] for k in jobs.DOSSIER_RATIOS] == [value(k, ("int", "float"), "num") for k in jobs.DOSSIER_RATIOS]
        assert [row[k] for k in jobs.DOSSIER_RATINGS] == [value(k, ("text",), "text") for k in jobs.DOSSIER_RATINGS]
        assert row["total_rank"] == ranks.get((r["ticker"].upper(), r["snapshot_date"]))


def test_source_conflicts_match_a_plain_comparison(spark, data_root):
    base = f"{data_root}/sf0.001"
    usable = lambda v: None if v is None or math.isinf(v) or math.isnan(v) else v
    screens, summaries = {}, {}
    for r in jobs.screener_run(spark, base, limit=0).collect():
        if usable(r["num_value"]) is not None:
            screens.setdefault((r["ticker"].upper(), r["snapshot_date"], r["column"]), []).append(r["num_value"])
    for r in jobs.stock_summary(spark, base).collect():
        for key, v in (r["metrics"] or {}).items():
            if v and v["kind"] in ("int", "float"):
                summaries[r["ticker"], r["snapshot_date"], key] = usable(v["num"])
    want = {}
    for r in fundamentals.fundamentals_ingest(spark, base).collect():
        for figure, (column, screen, metric) in jobs.SHARED_FIGURES.items():
            at = (r["ticker"].upper(), r["snapshot_date"])
            own, seen, told = usable(r[column]), screens.get((*at, screen)), summaries.get((*at, metric))
            values = [v for v in (own, *(seen or ()), told) if v is not None]
            if (own is not None) + (seen is not None) + (told is not None) >= 2:
                want[r["ticker"], r["snapshot_date"], figure] = (
                    own, min(seen, default=None) if seen else None, max(seen) if seen else None, told, max(values) - min(values))
    assert want and {tuple(r)[:3]: tuple(r)[3:] for r in jobs.source_conflicts(spark, base).collect()} == want
