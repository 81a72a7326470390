"""Jobs over financial statement line items."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from equilake.operators import statements as so
from equilake.sources.tables import read_table, upsert


def statement_items_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line items under normalised keys, latest fetch winning, restatements flagged."""
    return so.merge_items(read_table(spark, base_dir, "statement_items"))


def statement_items_merge_job(spark: SparkSession, base_dir: str, out_path: str) -> DataFrame:
    """Add the landed items to the merged statement table, partitioned by statement.

    Items whose landed files were archived since stay in it, and a re-run changes nothing.
    """
    return upsert(statement_items_merge(spark, base_dir), out_path, "statement", so.newest_items)


def statement_pivot(spark: SparkSession, base_dir: str,
                    items: Sequence[str] = tuple(so.DEFAULT_INCOME_ITEMS),
                    last_date_only: bool = False) -> DataFrame:
    """Income statement, one row per ticker and period, one column per item."""
    return so.pivot_items(statement_items_merge(spark, base_dir), "income_statement",
                          list(items), last_date_only)


def statement_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every merged item of each ticker's and statement's latest period."""
    return so.latest_period_items(statement_items_merge(spark, base_dir))


def statement_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-over-year growth of revenue, EBIT and net income."""
    return so.yoy_growth(statement_items_merge(spark, base_dir))


def restatement_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items whose reported value changed between fetches."""
    return so.restatements(read_table(spark, base_dir, "statement_items"))


def balance_sheet_pivot(spark: SparkSession, base_dir: str,
                        items: Sequence[str] = tuple(so.DEFAULT_BALANCE_ITEMS),
                        last_date_only: bool = False) -> DataFrame:
    """Balance sheet, one row per ticker and period, one column per item."""
    return so.pivot_items(statement_items_merge(spark, base_dir), "balance_sheet",
                          list(items), last_date_only)


def cash_flow_pivot(spark: SparkSession, base_dir: str,
                    items: Sequence[str] = tuple(so.DEFAULT_CASH_FLOW_ITEMS),
                    last_date_only: bool = False) -> DataFrame:
    """Cash flow statement, one row per ticker and period, one column per item."""
    return so.pivot_items(statement_items_merge(spark, base_dir), "cash_flow",
                          list(items), last_date_only)


def piotroski_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piotroski score of each company and fiscal year, from its own statements."""
    return so.piotroski(statement_items_merge(spark, base_dir))
