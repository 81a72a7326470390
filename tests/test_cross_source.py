"""Jobs that combine several landed tables, on small tables the tests write."""

import datetime as dt
import random
from equilake.plans import crawl as jobs
from equilake.sources.tables import (COMPANY_INFO, FUNDAMENTALS, PRICE_BARS, RAW_PAGES, STATEMENT_ITEMS,
                                     TICKS)

SNAP = dt.date(2025, 1, 6)
TS = dt.datetime(2025, 1, 6, 1, 0)


def _fund_rows(rows):
    out = []
    for r in rows:
        base = {f.name: None for f in FUNDAMENTALS.fields}
        base.update({"snapshot_date": SNAP}, **r)
        out.append(tuple(base[f.name] for f in FUNDAMENTALS.fields))
    return out


def _summary(pairs):
    cells = "".join(f"<tr><td class='semi-bold'>{k}</td><td>{v}</td></tr>" for k, v in pairs)
    return f"<table>{cells}</table>"


def _land(spark, folder, tables):
    schemas = {"fundamentals": FUNDAMENTALS, "raw_pages": RAW_PAGES, "company_info": COMPANY_INFO,
               "statement_items": STATEMENT_ITEMS, "ticks": TICKS, "price_bars": PRICE_BARS}
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas[name]).write.parquet(f"{folder}/{name}.parquet")


def test_valuation_fallback_and_metric_coverage(spark, tmp_path):
    folder = str(tmp_path)
    pages = [
        (1, "https://r.example.net/stock/aaa/summary", 200, TS, SNAP,
         _summary([("Price-to-Graham-Number", "0.5"), ("Price-to-Lynch-Fair-Value", "n/a")])),
        (2, "https://r.example.net/stock/BBB/summary", 200, TS, SNAP, _summary([("Moat", "Wide")])),
        (3, "https://r.example.net/stock/CCC/summary", 403, TS, SNAP, None)]
    fund = _fund_rows([
        {"ticker": "AAA", "trailing_eps": 2.0, "book_value": 20.0, "current_price": 15.0,
         "earnings_growth": 0.25},
        {"ticker": "BBB", "trailing_eps": 2.0, "book_value": 20.0, "current_price": 15.0},
        {"ticker": "CCC"}])
    _land(spark, folder, {"raw_pages": pages, "fundamentals": fund})
    got = {r.ticker: r for r in jobs.valuation_fallback(spark, folder).collect()}
    assert (got["AAA"].graham_ratio, got["AAA"].graham_source) == (0.5, "vendor")
    assert (got["AAA"].lynch_ratio, got["AAA"].lynch_source) == (6.0, "computed")  # vendor text ignored
    assert (got["BBB"].graham_ratio, got["BBB"].graham_source) == (0.5, "computed")
    assert (got["BBB"].lynch_ratio, got["BBB"].lynch_source) == (None, None)
    assert (got["CCC"].graham_source, got["CCC"].lynch_source) == (None, None)
    cov = {r.key: (r.n_tickers, r.n_numeric, r.share) for r in jobs.metric_coverage(spark, folder).collect()}
    assert cov == {"price_to_graham_number": (1, 1, 0.5), "price_to_lynch_fair_value": (1, 0, 0.5),
                   "moat": (1, 0, 0.5)}


def test_ticker_crosswalk_ignores_case_and_spaces(spark, tmp_path):
    folder = str(tmp_path)
    _land(spark, folder, {
        "fundamentals": _fund_rows([{"ticker": "AAA"}]),
        "raw_pages": [(1, "https://r.example.net/stock/bbb/summary", 403, TS, SNAP, None)],
        "company_info": [(" aaa ", TS, "{}")],
        "statement_items": [("ccc", "income_statement", SNAP, "EBIT", 1.0, TS)],
        "ticks": [(1, "AAA", TS, 1.0, 1, None, TS)],
        "price_bars": [("DDD", SNAP, 1.0, 1.0, 1.0, 1.0, 0)]})
    got = {r.ticker: (r.in_fundamentals, r.in_screener, r.in_summary, r.in_company_info, r.in_statements,
                      r.in_ticks, r.in_bars) for r in jobs.ticker_crosswalk(spark, folder).collect()}
    assert got == {"AAA": (True, False, False, True, False, True, False),
                   "BBB": (False, False, True, False, False, False, False),
                   "CCC": (False, False, False, False, True, False, False),
                   "DDD": (False, False, False, False, False, False, True)}


def test_records_export_writes_nulls_infinities_and_text(spark, tmp_path):
    import json

    from equilake.plans import fundamentals as fjobs
    row = {"ticker": "ÄBC", "company": "Café \"Q\"", "roa": float("nan"), "ebit": float("inf"),
           "p_fcf": float("-inf"), "sector": None}
    _land(spark, str(tmp_path), {"fundamentals": _fund_rows([row, row])})
    recs = [json.loads(r.record) for r in fjobs.records_export(spark, str(tmp_path)).collect()]
    assert len(recs) == 2
    rec = recs[0]
    assert list(rec)[0] == "ticker" and list(rec) == ["ticker"] + [f.name for f in FUNDAMENTALS.fields[1:]]
    assert rec["ticker"] == "ÄBC" and rec["company"] == 'Café "Q"'
    assert rec["roa"] is None and rec["sector"] is None and "market_cap" in rec
    assert rec["ebit"] == "Infinity" and rec["p_fcf"] == "-Infinity"
    assert rec["snapshot_date"] == "2025-01-06"


def test_latest_aligned_versus_per_series(spark, tmp_path):
    import json

    from equilake.plans import macro
    from equilake.sources.tables import MACRO_PAYLOADS, SERIES_CATALOGUE

    def body(obs):
        return json.dumps({"observations": [{"date": d, "value": v} for d, v in obs]})

    folder = str(tmp_path)
    payloads = [(1, "A", TS, body([("2024-01-01", "1"), ("2024-02-01", "2"), ("2024-03-01", "3")])),
                (2, "B", TS, body([("2024-01-01", "10"), ("2024-02-01", "20")]))]
    catalogue = [("A", "Series A", "macro", True), ("B", "Series B", "macro", True),
                 ("X", "Index", "market", True)]
    spark.createDataFrame(payloads, MACRO_PAYLOADS).write.parquet(f"{folder}/macro_payloads.parquet")
    spark.createDataFrame(catalogue, SERIES_CATALOGUE).write.parquet(f"{folder}/series_catalogue.parquet")
    report = {r.series_id: [(o.date.isoformat(), o.value) for o in r.observations]
              for r in macro.macro_report(spark, folder, latest_only=True, as_of="2024-06-30").collect()}
    assert report == {"A": [("2024-03-01", 3.0)], "B": []}
    full = {r.series_id: len(r.observations)
            for r in macro.macro_report(spark, folder, as_of="2024-06-30").collect()}
    assert full == {"A": 3, "B": 2}
    latest = {r.series_id: (r.date.isoformat(), r.value)
              for r in macro.series_latest(spark, folder, as_of="2024-06-30").collect()}
    assert latest == {"A": ("2024-03-01", 3.0), "B": ("2024-02-01", 20.0)}
    window = macro.macro_report(spark, folder, look_back_years=1, as_of="2025-01-15").collect()
    assert {r.series_id: len(r.observations) for r in window} == {"A": 2, "B": 1}


def test_market_panel_explicit_symbols_and_gaps(spark, tmp_path):
    from equilake.plans import trades
    from equilake.sources.tables import SERIES_CATALOGUE

    folder = str(tmp_path)
    d0 = dt.date(2025, 1, 6)
    bars = [("^A", d0, 1.0, 3.0, 1.0, 3.0, 0), ("^A", d0, 1.0, 3.0, 1.0, 3.0, 0),
            ("^A", d0 + dt.timedelta(7), 2.0, 2.0, 2.0, None, 0),
            ("^B", d0 + dt.timedelta(7), 4.0, 4.0, 4.0, 4.0, 0),
            ("^B", d0 - dt.timedelta(800), 9.0, 9.0, 9.0, 9.0, 0)]
    spark.createDataFrame(bars, PRICE_BARS).write.parquet(f"{folder}/price_bars.parquet")
    catalogue = [("^A", "Index A", "market", True), ("^B", "Index B", "market", False),
                 ("^C", "Index C", "market", False)]
    spark.createDataFrame(catalogue, SERIES_CATALOGUE).write.parquet(f"{folder}/series_catalogue.parquet")
    out = {(r.symbol, r.bar_start): (r.name, r.ohlc4)
           for r in trades.market_price_panel(spark, folder, symbols=["^A", "^C"]).collect()}
    assert out == {("^A", d0): ("Index A", 2.0), ("^A", d0 + dt.timedelta(7)): ("Index A", None),
                   ("^C", d0): ("Index C", None), ("^C", d0 + dt.timedelta(7)): ("Index C", None)}
    everything = trades.market_price_panel(spark, folder).collect()
    assert len(everything) == 6                       # 3 market symbols x 2 dates in the window
