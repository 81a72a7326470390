"""Writer jobs land their tables, and a second run leaves them unchanged."""

import datetime as dt
import json
import os
import tempfile
from collections import Counter

import pytest

from equilake.plans import crawl, fundamentals, macro, statements, trades
from equilake.sources.tables import SCHEMAS


def _snapshot(spark, path):
    df = spark.read.parquet(path)
    return df.count(), sorted(map(str, df.limit(0).columns))


def test_writers_are_rerunnable(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-")
    jobs = {
        "fund": lambda: fundamentals.fundamentals_ingest_job(spark, sf001, f"{root}/fund"),
        "ticks": lambda: trades.ticks_ingest_job(spark, sf001, f"{root}/ticks", f"{root}/ticks_q"),
        "bars": lambda: trades.price_bars_ingest_job(spark, sf001, f"{root}/bars", f"{root}/bars_q"),
        "stmt": lambda: statements.statement_items_merge_job(spark, sf001, f"{root}/stmt"),
        "macro": lambda: macro.macro_observations_load_job(spark, sf001, f"{root}/macro", f"{root}/macro_q"),
        "pages": lambda: crawl.raw_pages_ingest_job(spark, sf001, f"{root}/pages", f"{root}/pages_side"),
        "cells": lambda: crawl.screener_cells_job(spark, sf001, f"{root}/cells"),
    }
    first = {}
    for name, run in jobs.items():
        run()
        first[name] = _snapshot(spark, f"{root}/{name}")
    for name, run in jobs.items():
        run()
        assert _snapshot(spark, f"{root}/{name}") == first[name], name
    assert first["fund"][0] == fundamentals.fundamentals_ingest(spark, sf001).count()
    assert first["ticks"][0] == trades.ticks_ingest(spark, sf001).count()
    assert os.path.isdir(f"{root}/fund/snapshot_date=2024-07-01")


def test_screener_run_job_by_url_and_filters(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-")
    run = crawl.screener_run(spark, sf001, limit=0)
    screen = run.select("filters", "order_by").first()
    url = (f"https://screener.example.com/screener.ashx?v=111&f={screen.filters.replace(',', '%2C')}"
           f"&o={screen.order_by}")
    counts = crawl.screener_run_job(spark, sf001, f"{root}/by_url", url=url, limit=5).collect()
    assert counts and all(c["count"] <= 5 for c in counts)
    lines = spark.read.text(f"{root}/by_url").collect()
    assert lines and all(line.value.startswith('{"ticker":') for line in lines)
    parsed = [json.loads(line.value) for line in lines]
    assert all(list(p)[0] == "ticker" and len(p) > 1 for p in parsed)
    counts2 = crawl.screener_run_job(spark, sf001, f"{root}/by_filters", filters=screen.filters,
                                     order=screen.order_by, limit=5).collect()
    assert sorted(map(tuple, counts)) == sorted(map(tuple, counts2))


def test_screen_url_without_filters_is_refused(spark, sf001, tmp_path):
    with pytest.raises(ValueError, match="filters"):
        crawl.screener_run_job(spark, sf001, str(tmp_path / "out"), url="https://example.com/screener.ashx?v=111")


def test_records_hold_every_column_of_their_screen(spark, sf001):
    cells = {}
    for r in crawl.screener_run(spark, sf001, 5).collect():
        value = r.text_value if r.num_value is None else r.num_value
        cells.setdefault((r.snapshot_date, r.filters, r.order_by, r.ticker), {"ticker": r.ticker})[r.column] = value
    rows = crawl.screener_records_export(spark, sf001, 5).collect()
    assert {tuple(r[k] for k in ("snapshot_date", "filters", "order_by", "ticker")): json.loads(r.record)
            for r in rows} == cells
    sizes = Counter(k[:3] for k in cells)
    assert all(r.row_count == sizes[r.snapshot_date, r.filters, r.order_by] for r in rows)


def test_tables_keep_rows_of_archived_files(spark, tmp_path):
    day = dt.datetime(2025, 1, 2)
    item = lambda ticker, value, fetched: (ticker, "cash_flow", dt.date(2024, 12, 31), "Free Cash Flow", value, fetched)
    payload = lambda i, date, value: (i, "S", day + dt.timedelta(i), json.dumps(
        {"observations": [{"date": date, "value": value}]}))
    loads = [([item("A", 1.0, day), item("B", 2.0, day)], [payload(1, "2024-12-01", "1"), payload(2, "2025-01-01", "2")]),
             ([item("B", 3.0, day + dt.timedelta(1))], [payload(3, "2025-01-01", "5")])]
    for n, (items, payloads) in enumerate([*loads, loads[1]]):
        base = str(tmp_path / f"landed{n}")
        for name, rows in (("statement_items", items), ("macro_payloads", payloads),
                           ("series_catalogue", [("S", "Series", "macro", True)])):
            spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{base}/{name}.parquet")
        merged = statements.statement_items_merge_job(spark, base, str(tmp_path / "items"))
        loaded = macro.macro_observations_load_job(spark, base, str(tmp_path / "macro"), str(tmp_path / "bad"))
    assert {(r.ticker, r.value, r.restated) for r in merged.collect()} == {("A", 1.0, False), ("B", 3.0, True)}
    assert sorted((str(r.date), r.value, r.name) for r in loaded.collect()) == [
        ("2024-12-01", 1.0, "Series"), ("2025-01-01", 5.0, "Series")]
