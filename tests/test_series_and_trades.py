"""Trades, bars, statements, macro payloads and company documents on small made-up rows."""

import datetime as dt
import json
import math
from equilake.operators import macro as mo
from equilake.operators import statements as so
from equilake.operators import trades as to
from equilake.sources.tables import MACRO_PAYLOADS, PRICE_BARS, STATEMENT_ITEMS, TICKS

T0 = dt.datetime(2025, 1, 6, 14, 0, 0)


def _ticks(spark, rows):
    return spark.createDataFrame(rows, TICKS)


def test_split_trades_reasons_and_dedup(spark):
    ok = (1, "AAA", T0, 10.0, 5, "X", T0 + dt.timedelta(seconds=1))
    rows = [ok, ok,
            (2, "AAA", T0, float("nan"), 1, None, T0),
            (3, None, T0, 1.0, 1, None, T0),
            (4, "AAA", T0, 1.0, None, None, T0 - dt.timedelta(seconds=1)),
            (5, "AAA", T0, 0.0, 1, None, T0)]
    valid, bad = to.split_trades(_ticks(spark, rows))
    assert [r.trade_id for r in valid.collect()] == [1]
    assert valid.collect()[0].trade_date == dt.date(2025, 1, 6)
    assert {r.trade_id: r.reason for r in bad.collect()} == {
        2: "bad_price", 3: "null_symbol", 4: "received_before_trade", 5: "bad_price"}


def test_weekly_bars_open_close_by_ts_then_id(spark):
    monday = dt.datetime(2025, 1, 6, 15, 0)
    rows = [(10, "S", monday + dt.timedelta(days=2), 5.0, None, None, monday + dt.timedelta(days=2)),
            (9, "S", monday + dt.timedelta(days=2), 7.0, 3, None, monday + dt.timedelta(days=2)),
            (11, "S", monday, 6.0, 2, None, monday),
            (12, "S", monday + dt.timedelta(days=4), 4.0, None, None, monday + dt.timedelta(days=4))]
    valid, _ = to.split_trades(_ticks(spark, rows))
    bar = to.bars_from_trades(valid, "week").collect()[0]
    assert (bar.bar_start, bar.open, bar.high, bar.low, bar.close, bar.volume, bar.trades) == (
        dt.date(2025, 1, 6), 6.0, 7.0, 4.0, 4.0, 5, 4)
    day = {r.bar_start: r.close for r in to.bars_from_trades(valid, "day").collect()}
    assert day[dt.date(2025, 1, 8)] == 5.0  # same ts: larger trade_id closes


def test_bars_validation_and_returns(spark):
    d = dt.date(2025, 1, 6)
    rows = [("S", d, 10.0, 12.0, 9.0, 11.0, 1), ("S", d, 10.0, 12.0, 9.0, 11.0, 1),
            ("S", d + dt.timedelta(7), 11.0, 13.0, 10.0, 12.1, None),
            ("S", d + dt.timedelta(21), 12.0, 12.5, 11.0, 12.0, 1),
            ("S", d + dt.timedelta(28), 12.0, 11.0, 12.5, 12.0, 1),
            ("T", d, None, 1.0, 1.0, 1.0, 0)]
    valid, bad = to.split_bars(spark.createDataFrame(rows, PRICE_BARS))
    assert valid.count() == 3 and bad.count() == 2
    ret = {r.bar_start: r.weekly_return for r in to.weekly_returns(valid).collect()}
    assert math.isclose(ret[d + dt.timedelta(7)], 0.1)
    assert ret[d] is None and ret[d + dt.timedelta(21)] is None


def test_late_trades_floor_seconds(spark):
    rows = [(1, "S", T0, 1.0, 1, None, T0 + dt.timedelta(days=1, seconds=10, microseconds=900000)),
            (2, "S", T0, 1.0, 1, None, T0 + dt.timedelta(days=1))]
    valid, _ = to.split_trades(_ticks(spark, rows))
    out = to.late_trades(valid).collect()
    assert [(r.late_trades, r.max_delay_seconds) for r in out] == [(1, 86410)]


def test_statement_merge_latest_fetch_and_restated(spark):
    d = dt.date(2024, 12, 31)
    f1, f2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    rows = [("A", "income_statement", d, "Total Revenue", 100.0, f1),
            ("A", "income_statement", d, "totalRevenue", 110.0, f2),
            ("A", "income_statement", d, "Total Revenue", None, f2),
            ("A", "income_statement", d, "EBIT", float("nan"), f1)]
    items = spark.createDataFrame(rows, STATEMENT_ITEMS)
    got = {r.item_key: (r.value, r.fetched_at, r.restated) for r in so.merge_items(items).collect()}
    assert got["total_revenue"] == (110.0, f2, True)
    assert got["ebit"] == (None, f1, False)
    rest = so.restatements(items).collect()[0]
    assert (rest.first_value, rest.last_value, rest.change) == (100.0, 110.0, 10.0)


def test_yoy_growth_leap_day(spark):
    f = dt.datetime(2025, 1, 1)
    rows = [("A", "income_statement", dt.date(2024, 2, 29), "EBIT", 120.0, f),
            ("A", "income_statement", dt.date(2023, 2, 28), "EBIT", -100.0, f)]
    merged = so.merge_items(spark.createDataFrame(rows, STATEMENT_ITEMS))
    got = {r.period_end: r.growth for r in so.yoy_growth(merged).collect()}
    assert got[dt.date(2024, 2, 29)] == 2.2 and got[dt.date(2023, 2, 28)] is None


def test_macro_payloads_latest_wins_and_quarantine(spark):
    def body(obs):
        return json.dumps({"units": "lin", "observations": obs})

    rows = [(1, "S1", T0, body([{"date": "2025-01-01", "value": "1.5"},
                                {"date": "2025-02-01", "value": "."}])),
            (2, "S1", T0 + dt.timedelta(days=1), body([{"date": "2025-01-01", "value": "1.7"}])),
            (3, "S1", T0, '{"observations": [{"date": "2025-0'),
            (4, "S2", T0, None)]
    obs, bad = mo.parse_payloads(spark.createDataFrame(rows, MACRO_PAYLOADS))
    assert sorted(r.payload_id for r in bad.collect()) == [3, 4]
    got = {r.date: (r.value, r.versions) for r in mo.latest_observations(obs).collect()}
    assert got == {dt.date(2025, 1, 1): (1.7, 2), dt.date(2025, 2, 1): (None, 1)}
    rev = mo.revisions(obs).collect()[0]
    assert (rev.first_value, rev.last_value, rev.revised) == (1.5, 1.7, True)


def test_landed_files_must_match_declared_schema(spark, tmp_path):
    import pytest

    from equilake.sources.tables import SchemaMismatch, read_table
    bad = spark.createDataFrame([(1, "AAA")], "trade_id bigint, symbol string")
    bad.write.parquet(f"{tmp_path}/ticks.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "ticks")


def test_pivot_and_latest_period(spark):
    f = dt.datetime(2025, 1, 1)
    d1, d2 = dt.date(2023, 12, 31), dt.date(2024, 12, 31)
    rows = [("A", "income_statement", d1, "EBIT", 1.0, f), ("A", "income_statement", d2, "Total Revenue", 9.0, f),
            ("A", "income_statement", d2, "Other Item", 5.0, f), ("A", "balance_sheet", d1, "Net PPE", None, f),
            ("B", "income_statement", d1, "Other Item", 2.0, f)]
    merged = so.merge_items(spark.createDataFrame(rows, STATEMENT_ITEMS))
    piv = {(r.ticker, r.period_end): (r.ebit, r.total_revenue)
           for r in so.pivot_items(merged, "income_statement", ["ebit", "total_revenue"]).collect()}
    assert piv == {("A", d1): (1.0, None), ("A", d2): (None, 9.0), ("B", d1): (None, None)}
    last = so.pivot_items(merged, "income_statement", ["ebit"], last_date_only=True).collect()
    assert sorted((r.ticker, r.period_end) for r in last) == [("A", d2), ("B", d1)]
    latest = sorted((r.ticker, r.statement, r.item_key, r.value) for r in so.latest_period_items(merged).collect())
    assert latest == [("A", "balance_sheet", "net_ppe", None), ("A", "income_statement", "other_item", 5.0),
                      ("A", "income_statement", "total_revenue", 9.0), ("B", "income_statement", "other_item", 2.0)]
