"""Backtests, peers, alerts and published macro values against plain loops over made-up rows."""

import datetime as dt
import itertools
import json
import random
import statistics

import pytest
from pyspark.sql import functions as F

from equilake.functions.asof import join_current
from equilake.operators import holdings as ho
from equilake.operators import macro as mo
from equilake.operators import trades as to
from equilake.operators.peers import nearest_by_size
from equilake.sources.tables import MACRO_PAYLOADS, TICKS
from equilake.streaming import jobs as S

DAY = dt.timedelta(days=1)
START = dt.date(2025, 1, 6)


def test_join_current_takes_the_latest_version(spark):
    versions = spark.createDataFrame([("a", START, 1), ("a", START + 10 * DAY, 2), ("b", START + DAY, 3)],
                                     "key string, since date, v int")
    rows = spark.createDataFrame([(k, START + n * DAY) for k in "abc" for n in (-1, 0, 9, 10, 99)], "name string, day date")
    found = {(r["name"], (r["day"] - START).days): r["v"] for r in
             join_current(rows, versions, {"name": "key"}, "day", "since").collect()}
    assert found == {("a", -1): None, ("a", 0): 1, ("a", 9): 1, ("a", 10): 2, ("a", 99): 2,
                     ("b", -1): None, ("b", 0): None, ("b", 9): 3, ("b", 10): 3, ("b", 99): 3,
                     **{("c", n): None for n in (-1, 0, 9, 10, 99)}}


@pytest.mark.parametrize("k, stretch", [(3, 4), (10, 4096), (5, 5)])
def test_nearest_by_size_equals_all_pairs(spark, k, stretch):
    rng = random.Random(k)
    # One group is large, and a third of its rows share a size.
    rows = [("big", f"t{i:03}", rng.choice([7.0, rng.uniform(1, 50), float(rng.randint(1, 9))]), float(i)) for i in range(90)]
    rows += [("small", f"s{i}", 2.0 ** i, float(i)) for i in range(3)] + [("one", "x", 1.0, 0.0)]
    found = nearest_by_size(spark.createDataFrame(rows, "g string, name string, size double, v double"),
                            ["g"], "size", "name", "v", k, stretch)
    want = {}
    for g, name, size, _ in rows:
        near = sorted((max(s, size) / min(s, size), n, v) for g2, n, s, v in rows if g2 == g and n != name)
        want[name] = [v for _, _, v in near[:k]]
    assert {r["name"]: r["peers"] for r in found.collect()} == want


def payload(number, series, fetched, values):
    body = json.dumps({"observations": [{"date": str(START + d * DAY), "value": v} for d, v in values.items()]})
    return number, series, dt.datetime.combine(START + fetched * DAY, dt.time(12)), body


def test_known_values_ignore_later_payloads(spark):
    rng = random.Random(4)
    payloads = []
    for number in range(60):
        fetched = rng.randint(0, 70)
        values = {d: rng.choice([".", "1.5", "2", str(rng.random())]) for d in range(max(0, fetched - 20), fetched + 3, 7)}
        payloads.append(payload(number, rng.choice("AB"), fetched, values))
    days = [START + n * DAY for n in range(0, 90, 7)]

    def known(rows):
        obs = mo.parse_payloads(spark.createDataFrame(rows, MACRO_PAYLOADS))[0]
        found = mo.known_before(obs, spark.createDataFrame([(d,) for d in days], "day date"))
        return {(r["series_id"], r["day"]): (r["date"], r["value"]) for r in found.collect()}

    want = {}
    for series, day in itertools.product("AB", days):
        latest = {}
        for _, s, fetched, body in sorted(payloads, key=lambda p: (p[2], p[0])):
            if s == series and fetched < dt.datetime.combine(day, dt.time()):
                latest |= {o["date"]: o["value"] for o in json.loads(body)["observations"]}
        dates = [d for d, v in latest.items() if v != "." and d < str(day)]
        if dates:
            want[series, day] = (dt.date.fromisoformat(max(dates)), float(latest[max(dates)]))
    assert known(payloads) == want
    cut = START + 35 * DAY
    early = known([p for p in payloads if p[2].date() < cut])
    assert {k: v for k, v in early.items() if k[1] <= cut} == {k: v for k, v in want.items() if k[1] <= cut}


def test_backtest_counts_periods_without_prices(spark):
    dates = [START, START + 14 * DAY, START + 28 * DAY, START + 42 * DAY]
    bars = [("a", START, 10.0, 11.0), ("a", START + 7 * DAY, 50.0, 12.0), ("a", START + 28 * DAY, 10.0, 5.0),
            ("b", START + 7 * DAY, 0.0, 9.0), ("b", START + 28 * DAY, 4.0, 4.0), ("a", START + 42 * DAY, 1.0, 9.0)]
    days = ho.holding_days(spark.createDataFrame([(d,) for d in dates * 2], "snapshot_date date"))
    returns = ho.period_returns(spark.createDataFrame(bars, "symbol string, bar_start date, open double, close double"), days)
    held = spark.createDataFrame([("s", d, t) for d in dates[:3] for t in "ab"], "strategy string, snapshot_date date, ticker string")
    periods = days.select("snapshot_date").distinct().withColumn("strategy", F.explode(F.array(F.lit("s"), F.lit("none"))))
    found = {(r["strategy"], r["snapshot_date"]): tuple(r)[2:] for r in
             ho.backtest(held, held.drop("strategy"), returns, periods).collect()}
    assert len(found) == 6
    assert found["s", dates[0]] == pytest.approx((2, 1, 0.2, 0.2, 1.2))
    assert found["s", dates[1]] == (2, 0, None, None, pytest.approx(1.2))
    assert found["s", dates[2]] == pytest.approx((2, 2, -0.25, -0.25, 0.9))
    assert found["none", dates[2]] == (0, 0, None, pytest.approx(-0.25), 1.0)


def test_sensitivity_ignores_the_scale_of_prices(spark):
    rng = random.Random(1)
    prices = {s: [rng.uniform(5, 50) for _ in range(30)] for s in ("x", "y", "idx", "gold")} | {"flat": [3.0] * 30}

    def sensitivity(scale):
        rows = [(s, START + 7 * i * DAY, p * scale.get(s, 1)) for s, row in prices.items() for i, p in enumerate(row)
                if s != "gold" or i < 9]
        returns = to.weekly_returns(spark.createDataFrame(rows, "symbol string, bar_start date, close double"))
        factors = spark.createDataFrame([("idx", "Index"), ("gold", "Gold"), ("flat", "Flat")], "symbol string, name string")
        return {(r["symbol"], r["factor"]): (r["n_weeks"], r["beta"], r["correlation"])
                for r in to.factor_sensitivity(returns, factors).collect()}

    found = sensitivity({})
    change = lambda s, n: [b / a - 1 for a, b in zip(prices[s][:n], prices[s][1:n])]
    fit = statistics.linear_regression(change("idx", 30), change("x", 30))
    assert found["x", "idx"] == pytest.approx((29, fit.slope, statistics.correlation(change("idx", 30), change("x", 30))))
    assert found["y", "gold"][0] == 8 and found["x", "flat"][1:] == (None, None) and len(found) == 6
    for pair, row in sensitivity({"x": 1e-6, "idx": 1e9}).items():
        assert row == pytest.approx(found[pair])


def test_alerts_are_the_same_for_any_arrival(spark, tmp_path):
    rng = random.Random(9)
    noon = dt.datetime.combine(START, dt.time(12))
    trades = []
    for i in range(120):
        ts = noon + dt.timedelta(days=rng.randint(-3, 60), minutes=i)
        trades.append((i, rng.choice("AB^"), ts, rng.choice([0.0, 4.0, 6.0, 8.0, 12.0]), 1, None, ts + dt.timedelta(days=rng.randint(0, 9))))
    # The second snapshot of A has no threshold, and none of an earlier one applies then.
    snapshots = [("A", START, 7.0), ("A", START + 28 * DAY, None), ("A", START + 50 * DAY, 5.0), ("B", START, 9.0)]
    values = spark.createDataFrame(snapshots, "ticker string, snapshot_date date, threshold double")
    want = {}
    for i, symbol, ts, price, *_ in sorted(trades, key=lambda t: (t[2], t[0])):
        current = [s for s in snapshots if s[0] == symbol and s[1] <= ts.date()]
        if current and price > 0 and (current[-1][2] or 0) > price:
            row = want.setdefault(current[-1][:2], [current[-1][2], 0, ts, price])
            row[1] += 1
    for number, (order, files, limit) in enumerate([(1, 1, None), (2, 7, 1), (3, 5, 2)]):
        rows = [*trades, *trades[:30]]  # some prints are delivered twice
        random.Random(order).shuffle(rows)
        root = tmp_path / str(number)
        for part in range(files):  # the job stops and starts again between the files
            (spark.createDataFrame(rows[part::files], TICKS).coalesce(1).write.mode("append").parquet(f"{root}/src"))
            if part % 3 == 0 or part == files - 1:
                S.fair_value_alert_stream_job(spark, f"{root}/src", values, f"{root}/table", f"{root}/seen", f"{root}/ck", limit)
        found = {(r[0], r[1]): list(r)[2:] for r in S.read_alerts(spark, f"{root}/table").collect()}
        assert found == want


def test_payloads_are_judged_whole_and_items_one_by_one(spark):
    good = '{"observations": [{"date": "2025-01-01", "value": "1"}]}'
    bodies = [good, f" {good}\n", good + " x", good + "]", good + "," + good, "[" + good + "]", good[:-1], '{"observations": {}}', "", None,
              '{"observations": [5, null, [1], {"value": "3"}, {"date": "2025-01-01", "value": 2.5}]}']
    rows = [(i, "S", dt.datetime(2025, 1, 2), b) for i, b in enumerate(bodies)]
    obs, bad = mo.parse_payloads(spark.createDataFrame(rows, MACRO_PAYLOADS))
    assert {(r["payload_id"], r["value"]) for r in obs.collect()} == {(0, 1.0), (1, 1.0), (10, 2.5)}
    assert sorted(r["payload_id"] for r in bad.collect()) == list(range(2, 10))
