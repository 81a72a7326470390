"""Screening, ranking and valuation operators over fundamentals snapshots.

Every operator works per ``snapshot_date`` (and optionally finer groups), so a
table holding many snapshots is processed in one pass; nothing is looped on
the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equilake.functions.numbers import nans_to_nulls, signed_ratio
from equilake.functions.ordering import positions
from equilake.functions.ranking import RankSpec, average_ranks
from equilake.sources.tables import FUNDAMENTALS_DOUBLES

KEY = ["ticker", "snapshot_date"]

# Sectors left out of the ranked screen (exact, case-sensitive names).
EXCLUDED_SECTORS = ["Financial", "Utilities"]

# Inputs each valuation model requires; a row missing any is dropped.
MAGIC_FORMULA_INPUTS = ["ticker", "sector_key", "enterprise_value", "ebit",
                        "working_capital", "net_tangible_assets"]
GRAHAM_INPUTS = ["trailing_eps", "book_value", "current_price"]
LYNCH_INPUTS = ["earnings_growth", "trailing_eps", "current_price"]


def clean_fundamentals(raw: DataFrame) -> DataFrame:
    """NaN to NULL in every double column; one row per (ticker, snapshot_date).

    Rows sharing that key are delivered copies, so any one of them may stand
    for the rest.
    """
    doubles = [c for c in FUNDAMENTALS_DOUBLES if c in raw.columns]
    return nans_to_nulls(raw, doubles).dropDuplicates(KEY)


def require_complete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows missing any of ``columns``."""
    return df.na.drop(subset=list(columns))


def yields(fund: DataFrame, on_zero: str = "inf") -> DataFrame:
    """Earnings yield and return on capital of every row with complete inputs.

    A non-zero EBIT over a zero denominator is +/-infinity unless ``on_zero='null'``.
    """
    capital = F.col("working_capital") + F.col("net_tangible_assets")
    return require_complete(fund, MAGIC_FORMULA_INPUTS).select(
        *KEY, "sector_key",
        signed_ratio(F.col("ebit"), F.col("enterprise_value"), on_zero).alias("earnings_yield"),
        signed_ratio(F.col("ebit"), capital, on_zero).alias("return_on_capital"))


def magic_formula(fund: DataFrame, by: Sequence[str] = ("snapshot_date",),
                  method: str = "distributed", on_zero: str = "inf") -> DataFrame:
    """Earnings yield, return on capital, their ranks and the two totals.

    Ranks are descending (higher yield is better) over each snapshot and again
    within each ``sector_key`` of a snapshot; totals add a row's two ranks.
    Infinite yields (see :func:`yields`) rank beyond every finite one.
    """
    by = list(by)
    df = average_ranks(yields(fund, on_zero), [
        ([RankSpec("earnings_yield", "earnings_yield_rank", False),
          RankSpec("return_on_capital", "return_on_capital_rank", False)], by),
        ([RankSpec("earnings_yield", "_ey_sector_rank", False),
          RankSpec("return_on_capital", "_roc_sector_rank", False)], by + ["sector_key"]),
    ], method=method)
    return df.select(
        *KEY, "sector_key", "earnings_yield", "return_on_capital",
        "earnings_yield_rank", "return_on_capital_rank",
        (F.col("earnings_yield_rank") + F.col("return_on_capital_rank")).alias("total_rank"),
        (F.col("_ey_sector_rank") + F.col("_roc_sector_rank")).alias("total_sector_rank"))


def _price_ratio(price: Column, value: Column) -> Column:
    """price / value; NULL when value is NULL or both are zero; a non-zero
    price over zero is +/-infinity by the price's sign."""
    return F.when(value.isNotNull(), signed_ratio(price, value))


def _complete(columns: Sequence[str]) -> Column:
    ok = F.lit(True)
    for c in columns:
        ok = ok & F.col(c).isNotNull()
    return ok


def with_graham(df: DataFrame) -> DataFrame:
    """Add graham_number = sqrt(22.5 * EPS * book value) (NULL for a negative
    product) and current_price_graham_comparison; both NULL when an input is
    missing."""
    product = F.lit(22.5) * F.col("trailing_eps") * F.col("book_value")
    ok = _complete(GRAHAM_INPUTS)
    return (df.withColumn("graham_number", F.when(ok & (product >= 0), F.sqrt(product)))
            .withColumn("current_price_graham_comparison",
                        F.when(ok, _price_ratio(F.col("current_price"), F.col("graham_number")))))


def with_lynch(df: DataFrame) -> DataFrame:
    """Add peter_lynch_value = EPS * (growth + 1) and
    current_price_lynch_comparison; both NULL when an input is missing."""
    ok = _complete(LYNCH_INPUTS)
    return (df.withColumn("peter_lynch_value",
                          F.when(ok, F.col("trailing_eps") * (F.col("earnings_growth") + 1)))
            .withColumn("current_price_lynch_comparison",
                        F.when(ok, _price_ratio(F.col("current_price"), F.col("peter_lynch_value")))))


def graham_number(fund: DataFrame) -> DataFrame:
    """Graham number and price comparison for rows with all inputs."""
    return with_graham(require_complete(fund, GRAHAM_INPUTS)).select(
        *KEY, "trailing_eps", "book_value", "current_price", "graham_number",
        "current_price_graham_comparison")


def lynch_value(fund: DataFrame) -> DataFrame:
    """Peter Lynch value and price comparison for rows with all inputs."""
    return with_lynch(require_complete(fund, LYNCH_INPUTS)).select(
        *KEY, F.col("earnings_growth").alias("growth_rate"), "trailing_eps", "current_price",
        "peter_lynch_value", "current_price_lynch_comparison")


def screen_presets(mega_cap_min: float = 200000.0, small_cap_min: float = 50.0) -> dict[str, Column]:
    """The two quality screens as predicates (market cap in millions).

    ``quality_mega``: large US companies with low leverage, positive five-year
    EPS growth and positive return on assets. ``quality_broad``: any company
    above a small-cap floor with debt/equity under 1 and positive ROA.
    A NULL in a tested column fails the screen.
    """
    mega = ((F.col("market_cap") >= mega_cap_min) & (F.col("debt_eq") < 0.7)
            & (F.col("eps_growth_5y") > 0) & (F.col("roa") > 0) & (F.col("country") == "USA"))
    broad = ((F.col("market_cap") >= small_cap_min) & (F.col("debt_eq") < 1)
             & (F.col("roa") > 0))
    return {"quality_mega": mega, "quality_broad": broad}


def screen_filter(fund: DataFrame, presets: dict[str, Column] | None = None,
                  keep: Sequence[str] = ()) -> DataFrame:
    """One row per (preset, snapshot_date, passing ticker), plus ``keep`` columns.

    All presets are evaluated in a single scan: each row carries the array of
    presets it passes and is exploded, instead of one scan per preset.
    """
    presets = presets or screen_presets()
    passed = F.filter(F.array(*[F.when(F.coalesce(p, F.lit(False)), F.lit(name))
                                for name, p in presets.items()]), lambda x: x.isNotNull())
    return fund.select(F.explode(passed).alias("preset"), "snapshot_date", "ticker", *keep)


def exclude_sectors(df: DataFrame, sectors: Sequence[str] = tuple(EXCLUDED_SECTORS)) -> DataFrame:
    """Drop rows whose sector is exactly one of ``sectors``; NULL sectors stay."""
    return df.where(F.col("sector").isNull() | ~F.col("sector").isin(list(sectors)))


def composite_score(df: DataFrame, by: Sequence[str], group: str = "industry",
                    method: str = "distributed", missing: str = "zero") -> DataFrame:
    """Overall and in-group average ranks of ROA (descending) and P/FCF
    (ascending), summed into ``score`` and ``industry_score``. A missing rank
    counts as 0 (so a row without ranks scores 0 and sorts first); with
    ``missing='null'`` a score with a missing rank is NULL instead.
    ``by`` names the independent universes (e.g. snapshot)."""
    if missing not in ("zero", "null"):
        raise ValueError("missing must be 'zero' or 'null'")
    by = list(by)
    df = average_ranks(df, [
        ([RankSpec("roa", "rank_roa", False), RankSpec("p_fcf", "rank_p_fcf", True)], by),
        ([RankSpec("roa", "industry_rank_roa", False),
          RankSpec("p_fcf", "industry_rank_p_fcf", True)], by + [group]),
    ], method=method)
    def part(c):
        return F.coalesce(F.col(c), F.lit(0.0)) if missing == "zero" else F.col(c)

    return (df.withColumn("score", part("rank_roa") + part("rank_p_fcf"))
            .withColumn("industry_score", part("industry_rank_roa") + part("industry_rank_p_fcf")))


def number_rows(df: DataFrame, by: Sequence[str], order: Sequence[Column],
                name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` numbering each group's rows in ``order``
    (range-partitioned, so no group is numbered in a single task)."""
    return positions(df, by, order, name)


def top_n(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int,
          name: str = "position") -> DataFrame:
    """Keep each group's first ``n`` rows in ``order`` (``n == 0`` keeps all).

    With a positive ``n`` the filter on the row number lets Spark plan a
    per-partition group limit before the shuffle, so each task ships at most
    ``n`` rows per group however large the group is.
    """
    if n < 0:
        raise ValueError("n must be >= 0")
    if n == 0:
        return number_rows(df, by, order, name)
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
