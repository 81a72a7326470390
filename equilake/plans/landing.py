"""One run that brings every clean table up to date with the landed files.

Each table is cut into parts that hold all rows of a key, such as a snapshot date. A run looks
which parts the files landed since the last run fall into, cleans those parts anew from all
landed rows, and replaces them. Other parts aren't touched, and the order and number of
deliveries don't matter. The list of files done is written last, so a run that was stopped is
simply repeated.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.functions.numbers import utc_date
from equilake.operators import company as co
from equilake.operators import crawl as cr
from equilake.operators import fundamentals as fo
from equilake.operators import macro as mo
from equilake.operators import statements as so
from equilake.operators import trades as to
from equilake.session import new_work_path
from equilake.sources.tables import SCHEMAS, among, check_schema, path_exists, read_table, table_path

SERIES_PARTS = 64


@dataclass(frozen=True)
class Cleaning:
    """How a landed table is cleaned: the part of a row, landed or clean, and the split into
    clean and rejected rows. ``key`` spreads a large part over several files."""

    part: Callable[[], Column]
    key: str
    split: Callable[[DataFrame], tuple[DataFrame, DataFrame | None]]


def _macro(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    obs, bad = mo.parse_payloads(landed)
    return mo.latest_observations(obs), bad


def _documents(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    usable, bad = co.parse_info(landed)
    return usable.groupBy("ticker", "fetched_at").agg(F.max("info").alias("info")), bad


CLEANING = {
    "fundamentals": Cleaning(lambda: F.col("snapshot_date"), "ticker", lambda df: (fo.clean_fundamentals(df), None)),
    "raw_pages": Cleaning(lambda: F.col("snapshot_date"), "url", lambda df: (cr.choose_fetches(df)[0], None)),
    "macro_payloads": Cleaning(lambda: F.pmod(F.xxhash64("series_id"), F.lit(SERIES_PARTS)), "series_id", _macro),
    "series_catalogue": Cleaning(lambda: F.col("source"), "series_id", lambda df: (df, None)),
    "statement_items": Cleaning(lambda: F.col("period_end"), "ticker", lambda df: (so.merge_items(df), None)),
    "company_info": Cleaning(lambda: F.trunc(utc_date(F.col("fetched_at")), "month"), "ticker", _documents),
    "ticks": Cleaning(lambda: F.trunc(utc_date(F.col("ts")), "month"), "trade_id", to.split_trades),
    "price_bars": Cleaning(lambda: F.trunc("bar_start", "month"), "symbol", to.split_bars),
}


def _write(rows: DataFrame, cleaning: Cleaning, path: str) -> None:
    rows = rows.withColumn("part", cleaning.part())
    (rows.repartitionByRange("part", cleaning.key).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path))


def _count(spark: SparkSession, path: str) -> int:
    """Rows of a written table; one that never got a row has no files to read."""
    return spark.read.schema("part string").parquet(path).count() if path_exists(spark, path) else 0


def refresh_table(spark: SparkSession, base_dir: str, name: str, root: str) -> tuple[str, int, int, int]:
    """Bring ``root/clean/name`` up to date; returns the table's line of the report.

    Rejected rows are kept in ``root/rejected/name``. The table is refused, and nothing
    written, if any landed file deviates from its schema.
    """
    cleaning = CLEANING[name]
    clean, rejected, done = (f"{root}/{kind}/{name}" for kind in ("clean", "rejected", "files"))
    check_schema(spark, table_path(base_dir, name), SCHEMAS[name])
    landed = read_table(spark, base_dir, name, check=False)
    known = {r["file"] for r in spark.read.parquet(done).collect()} if path_exists(spark, done) else set()
    new = sorted(set(landed.inputFiles()) - known)
    if new:
        fresh = spark.read.schema(SCHEMAS[name]).parquet(*new)
        parts = [r[0] for r in fresh.select(cleaning.part()).distinct().collect()]
        good, bad = cleaning.split(landed.where(among(cleaning.part(), parts)))
        _write(good, cleaning, clean)
        if bad is not None:
            _write(bad, cleaning, rejected)
        spark.createDataFrame([(f,) for f in new], "file string").coalesce(1).write.mode("append").parquet(done)
    return name, landed.count(), _count(spark, rejected), _count(spark, clean)


def landed_data_load_job(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Refresh every clean table below ``root``: what was landed, rejected and kept of each."""
    report = [refresh_table(spark, base_dir, name, root) for name in CLEANING]
    return spark.createDataFrame(report, "table_name string, n_landed bigint, n_rejected bigint, n_clean bigint")


def landed_data_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report of a first load of everything landed."""
    return landed_data_load_job(spark, base_dir, new_work_path(spark, "landed_data_load"))
