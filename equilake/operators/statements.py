"""Financial statement line items: merge, pivot, latest period, growth, restatements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equilake.functions.numbers import nan_to_null
from equilake.functions.text import field_key

ITEM_KEY = ["ticker", "statement", "period_end", "item_key"]

# Line items pivoted into columns by default, per statement (normalised keys).
DEFAULT_INCOME_ITEMS = ["total_revenue", "gross_profit", "operating_income", "ebit", "ebitda",
                        "net_income", "basic_eps", "diluted_eps"]
DEFAULT_BALANCE_ITEMS = ["total_assets", "total_liabilities_net_minority_interest", "stockholders_equity",
                         "total_debt", "cash_and_cash_equivalents", "working_capital", "invested_capital",
                         "net_tangible_assets", "net_ppe", "ordinary_shares_number"]
DEFAULT_CASH_FLOW_ITEMS = ["operating_cash_flow", "capital_expenditure", "free_cash_flow",
                           "cash_dividends_paid", "repurchase_of_capital_stock"]


def keyed_items(items: DataFrame) -> DataFrame:
    """Landed items with ``item_key`` and NaN values as NULL."""
    return items.select("ticker", "statement", "period_end", field_key(F.col("item")).alias("item_key"),
                        nan_to_null(F.col("value")).alias("value"), "fetched_at")


def merge_items(items: DataFrame) -> DataFrame:
    """One row per (ticker, statement, period_end, item_key).

    The latest fetch decides value and fetched_at; among rows of that fetch the
    larger value wins and NULL loses. ``restated`` marks keys that carried at
    least two distinct non-null values over all fetches. One aggregation,
    partial-aggregated map-side.
    """
    k = keyed_items(items)
    winner = F.max_by(F.struct("value", "fetched_at"), F.struct("fetched_at", "value"))
    return (k.groupBy(*ITEM_KEY)
            .agg(winner.alias("__w"), F.coalesce(F.min("value") < F.max("value"), F.lit(False)).alias("restated"))
            .select(*ITEM_KEY, "__w.value", "__w.fetched_at", "restated"))


def newest_items(stored: DataFrame) -> DataFrame:
    """One row per key of merged items: the latest fetch decides, and a value that
    differs from another one of its key counts as restated."""
    winner = F.max_by(F.struct("value", "fetched_at"), F.struct("fetched_at", "value"))
    restated = F.bool_or("restated") | F.coalesce(F.min("value") < F.max("value"), F.lit(False))
    return (stored.groupBy(*ITEM_KEY).agg(winner.alias("__w"), restated.alias("restated"))
            .select(*ITEM_KEY, "__w.value", "__w.fetched_at", "restated"))


def pivot_items(merged: DataFrame, statement: str, items: Sequence[str] = DEFAULT_INCOME_ITEMS,
                last_date_only: bool = False) -> DataFrame:
    """One row per (ticker, period_end) of ``statement``, one column per item.

    The item list is explicit, so the pivot is a single conditional
    aggregation with a fixed output schema (no pass to discover values).
    """
    rows = merged.where(F.col("statement") == statement)
    out = rows.groupBy("ticker", "period_end").agg(
        *[F.max(F.when(F.col("item_key") == i, F.col("value"))).alias(i) for i in items])
    if last_date_only:
        latest = F.max("period_end").over(Window.partitionBy("ticker"))
        out = (out.withColumn("__latest", latest)
               .where(F.col("period_end") == F.col("__latest")).drop("__latest"))
    return out


def latest_period_items(merged: DataFrame) -> DataFrame:
    """Every item of each (ticker, statement)'s most recent period."""
    latest = F.max("period_end").over(Window.partitionBy("ticker", "statement"))
    return (merged.withColumn("__latest", latest)
            .where(F.col("period_end") == F.col("__latest"))
            .select("ticker", "statement", "period_end", "item_key", "value"))


def yoy_growth(merged: DataFrame, statement: str = "income_statement",
               items: Sequence[str] = ("total_revenue", "ebit", "net_income")) -> DataFrame:
    """Growth over the same item one year earlier (29 Feb maps to 28 Feb)."""
    cur = (merged.where((F.col("statement") == statement) & F.col("item_key").isin(list(items)))
           .select("ticker", "period_end", "item_key", "value"))
    prior = cur.select("ticker", "item_key", F.col("period_end").alias("__prior_end"),
                       F.col("value").alias("prior_value"))
    joined = cur.withColumn("__prior_end", F.add_months("period_end", -12)).join(
        prior, ["ticker", "item_key", "__prior_end"], "left")
    growth = F.when(F.col("prior_value") != 0,
                    (F.col("value") - F.col("prior_value")) / F.abs(F.col("prior_value")))
    return joined.select("ticker", "period_end", "item_key", "value", "prior_value",
                         growth.alias("growth"))


def restatements(items: DataFrame) -> DataFrame:
    """Keys whose non-null value changed between fetches, first and last value.

    first: the earliest fetch's non-null value (ties: smaller); last: the
    latest fetch's non-null value (ties: larger), which is also the merged
    value whenever that is non-null.
    """
    k = keyed_items(items).where(F.col("value").isNotNull())
    order = F.struct("fetched_at", "value")
    out = (k.groupBy(*ITEM_KEY).agg(
        F.count_distinct("value").alias("__nd"),
        F.min_by("value", order).alias("first_value"),
        F.max_by("value", order).alias("last_value"))
        .where(F.col("__nd") >= 2))
    change = F.col("last_value") - F.col("first_value")
    return out.select(*ITEM_KEY, "first_value", "last_value", change.alias("change"),
                      F.when(F.col("first_value") != 0, change / F.abs(F.col("first_value")))
                      .alias("pct_change"))


# Items of each statement that the Piotroski tests compare.
PIOTROSKI_ITEMS = {
    "balance_sheet": ["total_assets", "total_debt", "working_capital", "ordinary_shares_number"],
    "income_statement": ["total_revenue", "gross_profit", "net_income"],
    "cash_flow": ["operating_cash_flow"],
}


def piotroski(merged: DataFrame) -> DataFrame:
    """Nine tests of a company's year against its own statements, and how many it passes.

    Six of them compare with the same day a year earlier. A test is NULL where a figure is
    missing or a divisor isn't above 0; ``n_known`` counts the others, ``score`` those passed.
    """
    figure = lambda statement, item: F.max(F.when(
        (F.col("statement") == statement) & (F.col("item_key") == item), F.col("value"))).alias(item)
    items = [(s, i) for s, names in PIOTROSKI_ITEMS.items() for i in names]
    years = merged.groupBy("ticker", "period_end").agg(*[figure(s, i) for s, i in items])
    share = lambda a, b: F.when(F.col(b) > 0, F.try_divide(F.col(a), F.col(b)))
    years = years.select(
        "*", share("net_income", "total_assets").alias("roa"), share("total_debt", "total_assets").alias("debt"),
        share("working_capital", "total_assets").alias("liquidity"), share("gross_profit", "total_revenue").alias("margin"),
        share("total_revenue", "total_assets").alias("turnover"))
    compared = ["roa", "debt", "liquidity", "margin", "turnover", "ordinary_shares_number"]
    prior = years.select("ticker", F.col("period_end").alias("__end"), *[F.col(c).alias(f"__{c}") for c in compared])
    both = years.withColumn("__end", F.add_months("period_end", -12)).join(prior, ["ticker", "__end"], "left")
    rose = lambda c: F.col(c) > F.col(f"__{c}")
    tests = {
        "profitable": F.col("net_income") > 0, "cash_positive": F.col("operating_cash_flow") > 0,
        "cash_backed": F.col("operating_cash_flow") > F.col("net_income"), "roa_up": rose("roa"),
        "debt_down": F.col("debt") < F.col("__debt"), "liquidity_up": rose("liquidity"),
        "no_new_shares": F.col("ordinary_shares_number") <= F.col("__ordinary_shares_number"),
        "margin_up": rose("margin"), "turnover_up": rose("turnover")}
    scored = both.select("ticker", "period_end", *[test.alias(name) for name, test in tests.items()])
    count = lambda mark: sum((mark(F.col(name)) for name in tests), F.lit(0)).cast("int")
    return scored.withColumns({"n_known": count(lambda t: t.isNotNull().cast("int")),
                               "score": count(lambda t: F.coalesce(t, F.lit(False)).cast("int"))})
