"""Streaming jobs: stop after some files, restart, and match the batch result."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from equilake.operators import trades as to
from equilake.sources.tables import TICKS
from equilake.streaming import jobs as S
from equilake.streaming.common import VersionedTable

T0 = dt.datetime(2025, 1, 6, 14, 0, 0)


def _land(spark, folder, rows):
    spark.createDataFrame(rows, TICKS).coalesce(1).write.mode("append").parquet(folder)


def _rows(start, n, late_every=0):
    out = []
    for i in range(start, start + n):
        ts = T0 + dt.timedelta(hours=i)
        recv = ts + (dt.timedelta(days=3) if late_every and i % late_every == 0 else dt.timedelta(seconds=5))
        out.append((i, f"S{i % 3}", ts, 10.0 + i, i % 4 or None, None, recv))
    return out


def test_ticks_ingest_restart_without_repeats(spark):
    root = tempfile.mkdtemp(prefix="run-")
    src, table = f"{root}/src", f"{root}/table"
    first = _rows(0, 30)
    _land(spark, src, first)
    S.ticks_stream_ingest_job(spark, src, table, f"{root}/q", f"{root}/ck", max_files_per_trigger=1)
    # Second delivery repeats ten earlier trades and adds new ones, plus one invalid print.
    _land(spark, src, first[:10] + _rows(30, 20) + [(999, "S1", T0, -1.0, None, None, T0)])
    S.ticks_stream_ingest_job(spark, src, table, f"{root}/q", f"{root}/ck", max_files_per_trigger=1)
    out = spark.read.parquet(table)
    assert out.count() == 50 and out.select("trade_id").distinct().count() == 50
    assert spark.read.parquet(f"{root}/q").where(F.col("reason") == "bad_price").count() == 1


def test_last_price_ignores_older_late_print(spark):
    root = tempfile.mkdtemp(prefix="run-")
    src = f"{root}/src"
    _land(spark, src, _rows(0, 12))
    _land(spark, src, [(500, "S0", T0 - dt.timedelta(days=1), 1.0, 1, None, T0)])
    S.last_price_stream_job(spark, src, f"{root}/t", f"{root}/ck", max_files_per_trigger=1)
    got = {r.symbol: r.trade_id for r in VersionedTable(f"{root}/t").latest(spark).collect()}
    assert got == {"S0": 9, "S1": 10, "S2": 11}


def test_tick_bars_stream_matches_batch(spark):
    root = tempfile.mkdtemp(prefix="run-")
    src = f"{root}/src"
    rows = _rows(0, 80, late_every=7)
    for k in range(0, 80, 20):
        _land(spark, src, rows[k:k + 20])
    # Late prints are landed early and a redelivered print late: arrival order is scrambled.
    _land(spark, src, rows[:8])
    S.tick_bars_stream_job(spark, src, f"{root}/bars", f"{root}/open", f"{root}/late", f"{root}/seen",
                           f"{root}/ck", max_files_per_trigger=1)
    S.tick_bars_stream_job(spark, src, f"{root}/bars", f"{root}/open", f"{root}/late", f"{root}/seen",
                           f"{root}/ck", max_files_per_trigger=1)
    closed = spark.read.parquet(f"{root}/bars")
    streamed = S.read_bars(spark, f"{root}/bars", f"{root}/open")
    valid, _ = to.split_trades(spark.createDataFrame(rows, TICKS))
    kept = valid.where((F.unix_micros("received_at") - F.unix_micros("ts")) <= 86400 * 10**6)
    batch = to.bars_from_trades(kept, "day", "bar_date")
    cols = ["symbol", "bar_date", "open", "high", "low", "close", "volume", "trades"]
    a = sorted(tuple(r) for r in streamed.select(*cols).collect())
    b = sorted(tuple(r) for r in batch.select(*cols).collect())
    assert a == b
    assert closed.count() > 0                                  # some bars were final early
    late = spark.read.parquet(f"{root}/late").count()  # redelivered late trades count once
    assert late == len([i for i in range(80) if i % 7 == 0])
    assert os.path.isdir(f"{root}/ck")


def test_macro_stream_restart_matches_batch(spark):
    import json

    from equilake.operators import macro as mo
    from equilake.sources.tables import MACRO_PAYLOADS

    def body(obs):
        return json.dumps({"observations": [{"date": d, "value": v} for d, v in obs]})

    # Made-up payloads: a revision landing before an older fetch, and a truncated body.
    first = [(1, "S1", T0 + dt.timedelta(days=2), body([("2025-01-01", "2.0"), ("2025-02-01", ".")])),
             (2, "S2", T0, '{"observations": [')]
    second = [(3, "S1", T0, body([("2025-01-01", "1.0"), ("2024-12-01", "0.5")]))]
    root = tempfile.mkdtemp(prefix="run-")
    for rows in (first, second):
        spark.createDataFrame(rows, MACRO_PAYLOADS).coalesce(1).write.mode("append").parquet(f"{root}/src")
        S.macro_observations_stream_job(spark, f"{root}/src", f"{root}/t", f"{root}/q", f"{root}/ck",
                                        max_files_per_trigger=1)
    state = VersionedTable(f"{root}/t").latest(spark)
    got = sorted((r.series_id, r.date, r.latest.value, r.versions) for r in state.collect())
    obs, _ = mo.parse_payloads(spark.createDataFrame(first + second, MACRO_PAYLOADS))
    want = sorted((r.series_id, r.date, r.value, r.versions) for r in mo.latest_observations(obs).collect())
    assert got == want
    assert got[1][2] == 2.0                      # the later fetch keeps its value
    assert spark.read.parquet(f"{root}/q").count() == 1


def test_summary_stream_keeps_latest_fetch(spark):
    from equilake.sources.tables import RAW_PAGES

    def page(value):
        return (f"<table><tr><td class='semi-bold'>Price-to-Graham-Number</td><td>{value}</td></tr>"
                "<tr><td class='semi-bold'>Moat</td><td>Wide</td></tr></table>")

    snap = dt.date(2025, 1, 6)
    url = "https://r.example.net/stock/aaa/summary"
    root = tempfile.mkdtemp(prefix="run-")
    landings = [[(2, url, 200, T0 + dt.timedelta(hours=5), snap, page("0.9"))],
                [(1, url, 200, T0, snap, page("0.4")),
                 (3, url, 403, T0 + dt.timedelta(hours=9), snap, None)]]
    for rows in landings:
        spark.createDataFrame(rows, RAW_PAGES).coalesce(1).write.mode("append").parquet(f"{root}/src")
        S.summary_metrics_stream_job(spark, f"{root}/src", f"{root}/t", f"{root}/ck", max_files_per_trigger=1)
    row = VersionedTable(f"{root}/t").latest(spark).collect()
    assert len(row) == 1
    assert (row[0].ticker, row[0].page_id, row[0].n_metrics) == ("AAA", 2, 2)
    assert row[0].metrics["price_to_graham_number"].num == 0.9
