"""Streaming jobs over landed trades, summary pages and macro payloads.

Each ``*_job`` runs until the currently landed data is consumed
(``availableNow``) and can be started again on the same paths after a stop:
Spark's checkpoint records which files were processed, and every sink write
is keyed by batch id or de-duplicated against the table. The named jobs
without ``_job`` run the stream into fresh folders under the shared
checkpoint folder and return the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equilake.functions.asof import join_current
from equilake.functions.numbers import scalar_join, utc_date
from equilake.operators import fundamentals as fo
from equilake.operators import macro as mo
from equilake.operators import summary as su
from equilake.operators import trades as to
from equilake.operators.crawl import has_challenge, summary_pairs
from equilake.functions.urls import page_kind, summary_ticker
from equilake.session import materialize, new_work_path
from equilake.sources.tables import MACRO_PAYLOADS, RAW_PAGES, TICKS, path_exists, read_table, table_path
from equilake.streaming.common import VersionedTable, read_stream, run_to_completion

TRADE_OUT = to.TRADE_COLUMNS + ["trade_date"]


# ---------------------------------------------------------------- trade ingest

def ticks_stream_ingest_job(spark: SparkSession, source: str, table: str, quarantine: str,
                            checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Validate arriving prints, quarantine invalid ones and append new trades
    to a table partitioned by trade_date.

    Redeliveries can arrive at any later point, so each batch is
    de-duplicated within itself and anti-joined against the trade dates it
    touches in the table (partition pruning keeps that read to those dates).
    A replayed batch finds its own rows already present and adds nothing.
    """
    stream = read_stream(spark, source, TICKS, max_files_per_trigger)

    def batch(df: DataFrame, batch_id: int) -> None:
        # Feeds the quarantine and the table: read the batch's files once.
        tagged = df.withColumn("reason", to.trade_problem()).persist()
        (tagged.where(F.col("reason").isNotNull()).write.mode("overwrite")
         .parquet(f"{quarantine}/batch_id={batch_id}"))
        valid = (tagged.where(F.col("reason").isNull()).select(*to.TRADE_COLUMNS)
                 .dropDuplicates(["trade_id"]).withColumn("trade_date", utc_date(F.col("ts"))))
        if path_exists(spark, table):
            dates = valid.select("trade_date").distinct()
            seen = (spark.read.schema(_trade_table_schema()).parquet(table)
                    .join(dates, "trade_date", "left_semi").select("trade_id", "trade_date"))
            valid = valid.join(seen, ["trade_id", "trade_date"], "left_anti")
        # Ranges put few files in each date and split a busy date over several tasks.
        valid.repartitionByRange("trade_date", "trade_id").write.mode("append").partitionBy("trade_date").parquet(table)
        tagged.unpersist()

    run_to_completion(stream, checkpoint, batch)


def _trade_table_schema():
    return T.StructType(TICKS.fields + [T.StructField("trade_date", T.DateType())])


def ticks_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streamed trade ingest over the landed prints; returns the trade table."""
    root = new_work_path(spark, "ticks_stream_ingest")
    ticks_stream_ingest_job(spark, table_path(base_dir, "ticks"), f"{root}/table",
                            f"{root}/quarantine", f"{root}/checkpoint")
    return spark.read.schema(_trade_table_schema()).parquet(f"{root}/table").select(*TRADE_OUT)


# ---------------------------------------------------------------- last price

def _latest_trade(df: DataFrame) -> DataFrame:
    order = F.struct("ts", "trade_id")
    return (df.groupBy("symbol").agg(F.max_by(F.struct("ts", "trade_id", "price"), order).alias("__l"))
            .select("symbol", "__l.ts", "__l.trade_id", "__l.price"))


def last_price_stream_job(spark: SparkSession, source: str, table: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Keep the latest trade per symbol current: each batch's latest trade per
    symbol is folded into the previous version by greatest (ts, trade_id), so
    a late print with an older ts never replaces a newer one."""
    stream = read_stream(spark, source, TICKS, max_files_per_trigger)
    target = VersionedTable(table)

    def batch(df: DataFrame, batch_id: int) -> None:
        valid = df.where(to.trade_problem().isNull())
        target.upsert(_latest_trade(valid), batch_id, _latest_trade)

    run_to_completion(stream, checkpoint, batch)


def last_price_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest traded price per symbol after streaming every landed print."""
    root = new_work_path(spark, "last_price_stream")
    last_price_stream_job(spark, table_path(base_dir, "ticks"), f"{root}/table", f"{root}/checkpoint")
    return VersionedTable(f"{root}/table").latest(spark)


# ---------------------------------------------------------------- daily bars

_PARTIAL_BAR = ["symbol", "bar_date", "open_at", "close_at", "high", "low", "volume", "trades"]


def _partial_bars(trades: DataFrame) -> DataFrame:
    key = F.struct("ts", "trade_id", "price")
    return (trades.withColumn("bar_date", utc_date(F.col("ts")))
            .groupBy("symbol", "bar_date").agg(
                F.min(key).alias("open_at"), F.max(key).alias("close_at"),
                F.max("price").alias("high"), F.min("price").alias("low"),
                F.sum("size").alias("volume"), F.count(F.lit(1)).alias("trades")))


def _combine_bars(df: DataFrame) -> DataFrame:
    return (df.groupBy("symbol", "bar_date").agg(
        F.min("open_at").alias("open_at"), F.max("close_at").alias("close_at"),
        F.max("high").alias("high"), F.min("low").alias("low"),
        F.sum("volume").alias("volume"), F.sum("trades").alias("trades")))


def _bar_columns(df: DataFrame) -> DataFrame:
    return df.select("symbol", "bar_date", F.col("open_at.price").alias("open"), "high", "low",
                     F.col("close_at.price").alias("close"), "volume", F.col("trades").cast("bigint"))


def tick_bars_stream_job(spark: SparkSession, source: str, bars_table: str, open_table: str,
                         late_table: str, seen_table: str, checkpoint: str,
                         allowed_lateness_seconds: int = 86400,
                         max_files_per_trigger: int | None = None) -> None:
    """Daily bars from the trade stream, leaving out trades that arrive later
    than allowed (a property of ts and received_at alone, never of arrival
    order).

    Per micro-batch:

    * late prints go to ``late_table`` (symbol, trade_date, trade_id, ts,
      received_at), so they can be counted per symbol and day;
    * kept prints are de-duplicated against ``seen_table`` (trade ids
      stamped with the batch that first kept them, partitioned by month so only the
      touched months are read); a replayed batch ignores its own stamps, so it
      neither loses nor double-counts trades;
    * open bars are partial aggregates (first/last trade by (ts, trade_id),
      high, low, volume, count) folded into the previous version;
    * a bar is appended to ``bars_table`` once the stream's arrival time has
      passed the end of its day plus the allowed lateness, when no kept trade
      can change it. Should a kept print still arrive for it, the print opens a
      partial bar again and the next append is an amendment; readers combine
      rows per (symbol, bar_date) (see :func:`read_bars`).
    """
    lateness_us = allowed_lateness_seconds * 1_000_000
    stream = read_stream(spark, source, TICKS, max_files_per_trigger)
    state = VersionedTable(open_table)

    def batch(df: DataFrame, batch_id: int) -> None:
        # Used for the late side output, the kept trades and the horizon.
        valid = (df.where(to.trade_problem().isNull()).dropDuplicates(["trade_id"])
                 .withColumn("bar_date", utc_date(F.col("ts"))).persist())
        delay = F.unix_micros("received_at") - F.unix_micros("ts")
        late = valid.where(delay > lateness_us).select(
            "symbol", F.col("bar_date").alias("trade_date"), "trade_id", "ts", "received_at")
        if path_exists(spark, late_table):  # a late trade that is delivered again counts once
            counted = (spark.read.schema("trade_id bigint, batch_id int").parquet(late_table)
                       .where(F.col("batch_id") < batch_id).select("trade_id"))
            late = late.join(counted, "trade_id", "left_anti")
        (late.write.mode("overwrite").parquet(f"{late_table}/batch_id={batch_id}"))
        kept = valid.where(delay <= lateness_us)
        kept = kept.withColumn("bar_month", F.trunc("bar_date", "month"))
        if path_exists(spark, seen_table):
            # Without a schema, a table that holds no trade yet can't be read.
            seen = (spark.read.schema("trade_id bigint, batch_id int, bar_month date").parquet(seen_table)
                    .join(kept.select("bar_month").distinct(), "bar_month", "left_semi")
                    .where(F.col("batch_id") < batch_id).select("trade_id", "bar_month"))
            kept = kept.join(seen, ["trade_id", "bar_month"], "left_anti")
        horizon = valid.agg(F.max("received_at").alias("__h"))
        prev = state.latest(spark, before=batch_id)
        partial = _partial_bars(kept)
        if prev is not None:
            partial = prev.select(*_PARTIAL_BAR).unionByName(partial)
            horizon = horizon.unionByName(prev.select("__h")).agg(F.max("__h").alias("__h"))
        # Written twice below (closed bars and still-open bars): compute once.
        merged = scalar_join(_combine_bars(partial), horizon).persist()
        end_plus = F.unix_micros(F.to_timestamp(F.date_add("bar_date", 1))) + lateness_us
        closed = F.unix_micros("__h") > end_plus
        merged.where(closed).select(*_PARTIAL_BAR).write.mode("overwrite").parquet(
            f"{bars_table}/batch_id={batch_id}")
        state.write(merged.where(~closed), batch_id)
        merged.unpersist()
        (kept.select("trade_id", "bar_month", F.lit(batch_id).alias("batch_id"))
         .repartitionByRange("bar_month", "trade_id").write.mode("append").partitionBy("bar_month").parquet(seen_table))
        valid.unpersist()

    run_to_completion(stream, checkpoint, batch)


def read_bars(spark: SparkSession, bars_table: str, open_table: str) -> DataFrame:
    """Final daily bars: appended bars (with any amendments) and still-open
    bars, combined per (symbol, bar_date)."""
    parts = []
    if path_exists(spark, bars_table):
        parts.append(spark.read.parquet(bars_table).select(*_PARTIAL_BAR))
    still_open = VersionedTable(open_table).latest(spark)
    if still_open is not None:
        parts.append(still_open.select(*_PARTIAL_BAR))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return _bar_columns(_combine_bars(out))


def tick_bars_stream(spark: SparkSession, base_dir: str, allowed_lateness_seconds: int = 86400) -> DataFrame:
    """Daily bars after streaming every landed print."""
    root = new_work_path(spark, "tick_bars_stream")
    tick_bars_stream_job(spark, table_path(base_dir, "ticks"), f"{root}/bars", f"{root}/open",
                         f"{root}/late", f"{root}/seen", f"{root}/checkpoint", allowed_lateness_seconds)
    return read_bars(spark, f"{root}/bars", f"{root}/open").select(
        "symbol", "bar_date", "open", "high", "low", "close", "volume", "trades")


# ---------------------------------------------------------------- fair-value alerts

def fair_values(fund: DataFrame) -> DataFrame:
    """``ticker``, ``snapshot_date`` and ``threshold``: the smaller of Graham number and Lynch
    value where both are above 0, else NULL. Every snapshot stays, as it ends the one before."""
    vals = fo.with_lynch(fo.with_graham(fund))
    both = (F.col("graham_number") > 0) & (F.col("peter_lynch_value") > 0)
    return vals.select(*fo.KEY, F.when(both, F.least("graham_number", "peter_lynch_value")).alias("threshold"))


def _combine_alerts(df: DataFrame) -> DataFrame:
    return df.groupBy("ticker", "snapshot_date").agg(
        F.max("threshold").alias("threshold"), F.sum("n_trades").alias("n_trades"), F.min("first").alias("first"))


def fair_value_alert_stream_job(spark: SparkSession, source: str, values: DataFrame, table: str, seen: str,
                                checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Keep a table of companies that trade below their fair value current as trades arrive.

    ``values`` holds the thresholds of :func:`fair_values`. A trade is judged by the latest
    snapshot on or before its own date, however late it arrives. Per batch, cheap trades that
    no earlier batch has counted are folded into the alerts; their ids go to ``seen``, by
    batch and month. A replayed batch ignores the ids that it wrote itself and replaces both,
    so arrival order, batch limits, repeated deliveries and restarts don't change the table.
    """
    stream = read_stream(spark, source, TICKS, max_files_per_trigger)
    target = VersionedTable(table)

    def batch(df: DataFrame, batch_id: int) -> None:
        trades = (df.where(to.trade_problem().isNull())
                  .select("symbol", "ts", "trade_id", "price", utc_date(F.col("ts")).alias("trade_date")))
        cheap = (join_current(trades, values, {"symbol": "ticker"}, "trade_date", "snapshot_date", "inner")
                 .where(F.col("price") < F.col("threshold")).dropDuplicates(["trade_id"])
                 .withColumn("month", F.trunc("trade_date", "month")))
        if path_exists(spark, seen):
            counted = (spark.read.schema("trade_id bigint, batch_id bigint, month date").parquet(seen)
                       .where(F.col("batch_id") < batch_id).select("trade_id", "month"))
            cheap = cheap.join(counted, ["trade_id", "month"], "left_anti")
        cheap = cheap.persist()  # counted, then remembered
        alerts = cheap.groupBy(F.col("symbol").alias("ticker"), "snapshot_date").agg(
            F.max("threshold").alias("threshold"), F.count(F.lit(1)).alias("n_trades"),
            F.min(F.struct("ts", "trade_id", "price")).alias("first"))
        target.upsert(alerts, batch_id, _combine_alerts)
        (cheap.select("trade_id", "month").write.mode("overwrite").partitionBy("month")
         .parquet(f"{seen}/batch_id={batch_id}"))
        cheap.unpersist()

    run_to_completion(stream, checkpoint, batch)


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    """The alerts so far, one row per ticker and snapshot with a cheap trade."""
    return VersionedTable(table).latest(spark).select(
        "ticker", "snapshot_date", "threshold", "n_trades", F.col("first.ts").alias("first_ts"),
        F.col("first.price").alias("first_price"))


def fair_value_alert_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts after streaming every landed print."""
    root = new_work_path(spark, "fair_value_alert_stream")
    values = materialize(fair_values(fo.clean_fundamentals(read_table(spark, base_dir, "fundamentals"))))
    fair_value_alert_stream_job(spark, table_path(base_dir, "ticks"), values, f"{root}/table", f"{root}/seen",
                                f"{root}/checkpoint")
    return read_alerts(spark, f"{root}/table")


# ---------------------------------------------------------------- summary metrics

_SUMMARY_STATE = ["ticker", "snapshot_date", "fetched_at", "page_id", "n_metrics", "metrics"]


def _latest_summary(df: DataFrame) -> DataFrame:
    order = F.struct("fetched_at", "page_id")
    return (df.groupBy("ticker").agg(F.max_by(F.struct(*_SUMMARY_STATE[1:]), order).alias("__s"))
            .select("ticker", *[f"__s.{c}" for c in _SUMMARY_STATE[1:]]))


def summary_metrics_stream_job(spark: SparkSession, source: str, table: str, checkpoint: str,
                               max_files_per_trigger: int | None = None) -> None:
    """Keep each ticker's latest typed metrics current as summary pages land.

    Per batch only the pages that beat the committed page of their ticker are
    parsed, so committed pages are never parsed again; the winner per ticker
    is by (fetched_at, page_id), so an out-of-order page never replaces a
    later one.
    """
    stream = read_stream(spark, source, RAW_PAGES, max_files_per_trigger)
    target = VersionedTable(table)

    def batch(df: DataFrame, batch_id: int) -> None:
        # Read once: it picks the winners and then supplies their bodies.
        usable = (df.where((page_kind(F.col("url")) == "summary") & (F.col("status") == 200)
                           & ~has_challenge(F.col("html")))
                  .withColumn("ticker", summary_ticker(F.col("url"))).persist())
        order = F.struct("fetched_at", "page_id")
        best = (usable.groupBy("ticker").agg(F.max_by(F.struct("page_id", "fetched_at", "snapshot_date"), order)
                                             .alias("__b"))
                .select("ticker", "__b.page_id", "__b.fetched_at", "__b.snapshot_date"))
        prev = target.latest(spark, before=batch_id)
        if prev is not None:
            held = prev.select("ticker", F.struct("fetched_at", "page_id").alias("__held"))
            best = (best.join(held, "ticker", "left")
                    .where(F.col("__held").isNull() | (F.struct("fetched_at", "page_id") > F.col("__held")))
                    .drop("__held"))
        pages = usable.join(best.select("page_id"), "page_id", "left_semi")
        maps = su.metric_maps(summary_pairs(pages))
        empty = F.create_map().cast(f"map<string,{su.METRIC_VALUE}>")
        fresh = (best.join(maps, "page_id", "left")
                 .select("ticker", "snapshot_date", "fetched_at", "page_id",
                         F.coalesce("n_metrics", F.lit(0)).cast("int").alias("n_metrics"),
                         F.coalesce("metrics", empty).alias("metrics")))
        merged = fresh if prev is None else prev.select(*_SUMMARY_STATE).unionByName(fresh)
        target.write(_latest_summary(merged), batch_id)
        usable.unpersist()

    run_to_completion(stream, checkpoint, batch)


def summary_metrics_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest typed summary metrics per ticker after streaming every landed page."""
    root = new_work_path(spark, "summary_metrics_stream")
    summary_metrics_stream_job(spark, table_path(base_dir, "raw_pages"), f"{root}/table",
                               f"{root}/checkpoint")
    return VersionedTable(f"{root}/table").latest(spark).select(*_SUMMARY_STATE)


# ---------------------------------------------------------------- macro observations

_OBS_STATE = ["series_id", "date", "latest", "versions"]


def _combine_obs(df: DataFrame) -> DataFrame:
    return (df.groupBy("series_id", "date").agg(F.max("latest").alias("latest"),
                                               F.sum("versions").alias("versions")))


def macro_observations_stream_job(spark: SparkSession, source: str, table: str, quarantine: str,
                                  checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Upsert observations as payloads land: per (series_id, date) the payload
    with the latest (fetched_at, payload_id) decides, so an out-of-order
    payload never overrides a later one; ``versions`` adds the distinct
    payloads of each batch (a payload belongs to exactly one batch)."""
    stream = read_stream(spark, source, MACRO_PAYLOADS, max_files_per_trigger)
    target = VersionedTable(table)

    def batch(df: DataFrame, batch_id: int) -> None:
        obs, bad = mo.parse_payloads(df)
        bad.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        part = (obs.groupBy("series_id", "date").agg(
            F.max(F.struct("fetched_at", "payload_id", "value")).alias("latest"),
            F.count_distinct("payload_id").alias("versions")))
        target.upsert(part, batch_id, _combine_obs)

    run_to_completion(stream, checkpoint, batch)


def macro_observations_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observation table after streaming every landed payload, with catalogue names."""
    root = new_work_path(spark, "macro_observations_stream")
    macro_observations_stream_job(spark, table_path(base_dir, "macro_payloads"), f"{root}/table",
                                  f"{root}/quarantine", f"{root}/checkpoint")
    state = VersionedTable(f"{root}/table").latest(spark)
    obs = state.select("series_id", "date", F.col("latest.value").alias("value"),
                       F.col("latest.fetched_at").alias("fetched_at"),
                       F.col("versions").cast("int").alias("versions"))
    named = mo.with_names(obs, read_table(spark, base_dir, "series_catalogue"))
    return named.select("series_id", "date", "name", "value", "fetched_at", "versions")
