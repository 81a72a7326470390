"""Jobs over macro series payloads and the series catalogue."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.functions.numbers import scalar_join, utc_date
from equilake.operators import macro as mo
from equilake.operators.trades import aligned_panel
from equilake.plans.trades import market_price_panel
from equilake.session import materialize
from equilake.sources.tables import read_table, upsert


def observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observation rows of every valid payload (one per payload and date)."""
    return mo.parse_payloads(read_table(spark, base_dir, "macro_payloads"))[0]


def macro_observations_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed observation per series and date, the latest fetch winning."""
    latest = mo.latest_observations(observations(spark, base_dir))
    named = mo.with_names(latest, read_table(spark, base_dir, "series_catalogue"))
    return named.select("series_id", "date", "name", "value", "fetched_at", "versions")


def macro_observations_load_job(spark: SparkSession, base_dir: str, out_path: str,
                                quarantine_path: str) -> DataFrame:
    """Add the landed observations to their table and write the quarantined payload ids.

    The table is partitioned by ``year``. Observations of payloads that were archived
    since stay in it and in its counts. Only years that change are rewritten.
    """
    obs, bad = mo.parse_payloads(read_table(spark, base_dir, "macro_payloads"))
    latest = mo.with_names(mo.latest_observations(obs), read_table(spark, base_dir, "series_catalogue"))
    bad.write.mode("overwrite").parquet(quarantine_path)
    return upsert(latest.withColumn("year", F.year("date")), out_path, "year", mo.newest_observations)


def _as_of(spark: SparkSession, base_dir: str, as_of) -> DataFrame:
    """One-row frame with ``__as_of``: the given date, or the UTC date of the
    latest payload fetch (the data's own "today")."""
    if as_of is None:
        payloads = read_table(spark, base_dir, "macro_payloads")
        return payloads.agg(utc_date(F.max("fetched_at")).alias("__as_of"))
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return spark.createDataFrame([(as_of,)], "__as_of date")


def series_latest(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Latest non-null value of every series on or before ``as_of``."""
    obs = scalar_join(macro_observations_load(spark, base_dir), _as_of(spark, base_dir, as_of))
    return (obs.where(F.col("value").isNotNull() & (F.col("date") <= F.col("__as_of")))
            .groupBy("series_id").agg(F.max_by(F.struct("name", "date", "value"), "date").alias("__l"))
            .select("series_id", "__l.name", "__l.date", "__l.value"))


def _windowed(spark, base_dir, series, look_back_years, as_of):
    catalogue = read_table(spark, base_dir, "series_catalogue")
    selection = mo.select_series(catalogue, series, "macro")
    obs = scalar_join(macro_observations_load(spark, base_dir), _as_of(spark, base_dir, as_of))
    kept = (obs.where(mo.in_window(F.col("date"), F.col("__as_of"), look_back_years))
            .join(selection.select("series_id"), "series_id", "left_semi"))
    return selection, kept


def macro_series_align(spark: SparkSession, base_dir: str, series: Sequence[str] | None = None,
                       look_back_years: int = 2, as_of=None) -> DataFrame:
    """Selected series aligned on the union of their window dates; gaps stay NULL."""
    selection, kept = _windowed(spark, base_dir, series, look_back_years, as_of)
    return aligned_panel(kept.select("series_id", "date", "value"), selection.select("series_id"),
                         "date", "series_id", ["value"]).select("date", "series_id", "value")


def macro_report(spark: SparkSession, base_dir: str, series: Sequence[str] | None = None,
                 look_back_years: int = 2, latest_only: bool = False, as_of=None) -> DataFrame:
    """Per selected series its non-null window observations as a dated list,
    optionally only the latest date any selected series lists."""
    selection, kept = _windowed(spark, base_dir, series, look_back_years, as_of)
    if latest_only:
        last = kept.agg(F.max("date").alias("__last"))
        kept = scalar_join(kept, last).where(F.col("date") == F.col("__last"))
    lists = (kept.where(F.col("value").isNotNull())
             .groupBy("series_id")
             .agg(F.sort_array(F.collect_list(F.struct("date", "value"))).alias("observations")))
    empty = F.array().cast("array<struct<date:date,value:double>>")
    return (selection.join(lists, "series_id", "left")
            .select("name", "series_id", F.lit(look_back_years).cast("int").alias("look_back_years"),
                    F.lit(latest_only).alias("latest_only"),
                    F.coalesce("observations", empty).alias("observations")))


def macro_report_job(spark: SparkSession, base_dir: str, out_path: str, **params) -> None:
    """Write the report as JSON lines, one file a task, echoing series, look-back and latest-only."""
    macro_report(spark, base_dir, **params).write.mode("overwrite").json(out_path)


def macro_revision_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations published more than once, first and last value, revised or not."""
    return mo.revisions(observations(spark, base_dir))


def macro_market_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly market prices beside the macro values that had been published by each week's end.

    A backtest may use these rows: a payload that lands later never changes the macro values of
    weeks that had ended before it was fetched.
    """
    panel = materialize(market_price_panel(spark, base_dir))
    market = panel.select("bar_start", F.lit("market").alias("source"), F.col("symbol").alias("series_id"), "name",
                          F.col("ohlc4").alias("value"), F.when(F.col("ohlc4").isNotNull(), F.col("bar_start")).alias("value_date"))
    series = mo.select_series(read_table(spark, base_dir, "series_catalogue"), None, "macro")
    weeks = panel.select("bar_start", F.date_add("bar_start", 7).alias("day")).distinct()
    chosen = observations(spark, base_dir).join(series.select("series_id"), "series_id", "left_semi")
    known = mo.known_before(chosen, weeks.select("day"))
    # Every default series has a row in every week, so both short lists are crossed on purpose.
    macro = weeks.crossJoin(series).join(known, ["series_id", "day"], "left").select(
        "bar_start", F.lit("macro").alias("source"), "series_id", "name", "value", F.col("date").alias("value_date"))
    return market.unionByName(macro)
