"""Magic formula, Graham and Lynch values on hand-worked rows."""

import datetime as dt
import math

from equilake.operators import fundamentals as fo
from equilake.sources.tables import FUNDAMENTALS

D = dt.date(2025, 1, 6)


def _fund(spark, rows):
    full = []
    for r in rows:
        base = {f.name: None for f in FUNDAMENTALS.fields}
        base.update({"snapshot_date": D}, **r)
        full.append(tuple(base[f.name] for f in FUNDAMENTALS.fields))
    return spark.createDataFrame(full, FUNDAMENTALS)


def _mf_row(**kw):
    row = {"sector_key": "tech", "working_capital": 50.0, "net_tangible_assets": 50.0}
    row.update(kw)
    return row


def test_magic_formula_yields_and_ranks(spark):
    df = _fund(spark, [_mf_row(ticker="A", ebit=10.0, enterprise_value=100.0),
                       _mf_row(ticker="B", ebit=20.0, enterprise_value=200.0),
                       _mf_row(ticker="C", ebit=5.0, enterprise_value=0.0),
                       _mf_row(ticker="D", ebit=0.0, enterprise_value=0.0),
                       _mf_row(ticker="E", ebit=1.0, enterprise_value=None)])
    out = {r.ticker: r for r in fo.magic_formula(df).collect()}
    assert set(out) == {"A", "B", "C", "D"}
    assert out["A"].earnings_yield == 0.1 and out["C"].earnings_yield == math.inf
    assert out["D"].earnings_yield is None
    assert (out["A"].earnings_yield_rank, out["B"].earnings_yield_rank,
            out["C"].earnings_yield_rank, out["D"].earnings_yield_rank) == (2.5, 2.5, 1.0, None)
    assert out["D"].total_rank is None
    assert out["A"].total_rank == out["A"].earnings_yield_rank + out["A"].return_on_capital_rank


def test_negative_over_zero_is_minus_infinity(spark):
    df = _fund(spark, [_mf_row(ticker="N", ebit=-3.0, enterprise_value=0.0)])
    assert fo.magic_formula(df).collect()[0].earnings_yield == -math.inf


def test_graham_number(spark):
    df = _fund(spark, [
        {"ticker": "A", "trailing_eps": 2.0, "book_value": 20.0, "current_price": 15.0},
        {"ticker": "B", "trailing_eps": -2.0, "book_value": -20.0, "current_price": 15.0},
        {"ticker": "C", "trailing_eps": -2.0, "book_value": 20.0, "current_price": 15.0},
        {"ticker": "D", "trailing_eps": 0.0, "book_value": 20.0, "current_price": 15.0},
        {"ticker": "E", "trailing_eps": 0.0, "book_value": 20.0, "current_price": 0.0},
        {"ticker": "F", "trailing_eps": 1.0, "book_value": None, "current_price": 1.0}])
    out = {r.ticker: (r.graham_number, r.current_price_graham_comparison)
           for r in fo.graham_number(df).collect()}
    assert out == {"A": (30.0, 0.5), "B": (30.0, 0.5), "C": (None, None), "D": (0.0, math.inf),
                   "E": (0.0, None)}


def test_lynch_value(spark):
    df = _fund(spark, [
        {"ticker": "A", "trailing_eps": 4.0, "earnings_growth": 0.25, "current_price": 10.0},
        {"ticker": "B", "trailing_eps": 4.0, "earnings_growth": -1.0, "current_price": 10.0},
        {"ticker": "C", "trailing_eps": 4.0, "earnings_growth": -1.0, "current_price": -10.0}])
    out = {r.ticker: (r.peter_lynch_value, r.current_price_lynch_comparison)
           for r in fo.lynch_value(df).collect()}
    assert out == {"A": (5.0, 2.0), "B": (0.0, math.inf), "C": (0.0, -math.inf)}


def test_sector_exclusion_is_case_sensitive(spark):
    df = _fund(spark, [{"ticker": "A", "sector": "Financial"}, {"ticker": "B", "sector": "financial"},
                       {"ticker": "C", "sector": None}, {"ticker": "D", "sector": "Utilities"}])
    assert sorted(r.ticker for r in fo.exclude_sectors(df).collect()) == ["B", "C"]


def test_screen_presets_and_null_fails(spark):
    df = _fund(spark, [
        {"ticker": "M", "market_cap": 300000.0, "debt_eq": 0.5, "eps_growth_5y": 3.0, "roa": 2.0,
         "country": "USA"},
        {"ticker": "S", "market_cap": 60.0, "debt_eq": 0.9, "roa": 1.0},
        {"ticker": "N", "market_cap": 60.0, "debt_eq": None, "roa": 1.0}])
    got = sorted((r.preset, r.ticker) for r in fo.screen_filter(df).collect())
    assert got == [("quality_broad", "M"), ("quality_broad", "S"), ("quality_mega", "M")]


def test_clean_fundamentals_turns_nan_to_null_and_dedups(spark):
    row = {"ticker": "A", "roa": float("nan"), "p_fcf": 3.0}
    df = fo.clean_fundamentals(_fund(spark, [row, row]))
    rows = df.collect()
    assert len(rows) == 1 and rows[0].roa is None and rows[0].p_fcf == 3.0


def test_on_zero_null_option(spark):
    df = _fund(spark, [_mf_row(ticker="C", ebit=5.0, enterprise_value=0.0),
                       _mf_row(ticker="A", ebit=10.0, enterprise_value=100.0)])
    out = {r.ticker: r for r in fo.magic_formula(df, on_zero="null").collect()}
    assert out["C"].earnings_yield is None and out["C"].earnings_yield_rank is None
    assert out["A"].earnings_yield_rank == 1.0


def test_missing_rank_scores(spark):
    df = _fund(spark, [{"ticker": "A", "industry": "x", "roa": 2.0, "p_fcf": None},
                       {"ticker": "B", "industry": "x", "roa": None, "p_fcf": None}])
    zero = {r.ticker: r.score for r in fo.composite_score(df, ["snapshot_date"]).collect()}
    null = {r.ticker: r.score for r in fo.composite_score(df, ["snapshot_date"], missing="null").collect()}
    assert zero == {"A": 1.0, "B": 0.0}
    assert null == {"A": None, "B": None}
