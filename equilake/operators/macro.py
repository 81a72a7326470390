"""Macro series: payload flattening, latest-fetch upsert, windows and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equilake.functions.numbers import parse_decimal, scalar_join, utc_date

# Items are read one by one, so an odd one doesn't spoil its payload.
PAYLOAD_SCHEMA = "array<struct<observations: array<string>>>"
ITEM_SCHEMA = "date string, value string"
OBS_KEY = ["series_id", "date"]


def parse_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(observation rows of valid payloads, quarantined payloads).

    A payload is valid when its whole body is a JSON object with an
    ``observations`` array. Each observation keeps its row even when its value
    is '.' or not a decimal number (value NULL); items without a date are skipped.
    """
    # The JSON reader ignores whatever follows a complete value. Between brackets and before
    # a second object, a body is only read as the first of two objects if nothing follows it.
    framed = F.concat(F.lit("["), F.col("body"), F.lit(',{"observations": []}]'))
    found = F.from_json(framed, PAYLOAD_SCHEMA)
    parsed = payloads.withColumn("__obs", F.when(F.size(found) == 2, F.get(found, F.lit(0))["observations"]))
    valid = parsed.where(F.col("__obs").isNotNull())
    bad = (parsed.where(F.col("__obs").isNull())
           .select("payload_id", "series_id", "fetched_at",
                   F.lit("not_an_observation_object").alias("reason")))
    obs = (valid.select("payload_id", "series_id", "fetched_at", F.explode("__obs").alias("item"))
           .withColumn("item", F.from_json("item", ITEM_SCHEMA))
           .select("payload_id", "series_id", "fetched_at",
                   F.try_to_date(F.col("item.date"), "yyyy-MM-dd").alias("date"),
                   parse_decimal(F.col("item.value")).alias("value"))
           .where(F.col("date").isNotNull()))
    return obs, bad


def latest_observations(obs: DataFrame) -> DataFrame:
    """One row per (series_id, date): the latest fetch (then larger
    payload_id) decides value and fetched_at; ``payload_ids`` are the payloads
    listing the date, and ``versions`` counts them."""
    order = F.struct("fetched_at", "payload_id")
    return (obs.groupBy(*OBS_KEY).agg(
        F.max_by(F.struct("value", "fetched_at", "payload_id"), order).alias("__w"),
        F.sort_array(F.collect_set("payload_id")).alias("payload_ids"))
        .select(*OBS_KEY, "__w.*", F.size("payload_ids").alias("versions"), "payload_ids"))


def newest_observations(stored: DataFrame) -> DataFrame:
    """One row per (series_id, date) of loaded observations: the latest fetch decides,
    and ``versions`` counts the distinct payloads of all loads."""
    rest = [c for c in stored.columns if c not in (*OBS_KEY, "versions", "payload_ids")]
    ids = F.sort_array(F.array_distinct(F.flatten(F.collect_list("payload_ids"))))
    return (stored.groupBy(*OBS_KEY)
            .agg(F.max_by(F.struct(*rest), F.struct("fetched_at", "payload_id")).alias("__w"), ids.alias("payload_ids"))
            .select(*OBS_KEY, "__w.*", F.size("payload_ids").alias("versions"), "payload_ids")
            .select(stored.columns))


def with_names(obs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Attach the catalogue display name (NULL when the catalogue lacks the series)."""
    return obs.join(catalogue.select("series_id", "name"), "series_id", "left")


def revisions(obs: DataFrame) -> DataFrame:
    """(series_id, date) listed by at least two payloads: first and last
    published value and whether any two versions differ (NULL differs from
    any number)."""
    order = F.struct("fetched_at", "payload_id")
    return (obs.groupBy(*OBS_KEY).agg(
        F.count_distinct("payload_id").cast("int").alias("versions"),
        F.min_by("value", order).alias("first_value"),
        F.max_by("value", order).alias("last_value"),
        F.count_distinct("value").alias("__nd"),
        F.max(F.col("value").isNull().cast("int")).alias("__has_null"))
        .where(F.col("versions") >= 2)
        .select(*OBS_KEY, "versions", "first_value", "last_value",
                ((F.col("__nd") + F.col("__has_null")) > 1).alias("revised")))


def in_window(date: Column, as_of: Column, look_back_years: int) -> Column:
    """``date`` within [as_of - 365 * years days, as_of], both ends inclusive."""
    return date.between(F.date_sub(as_of, 365 * look_back_years), as_of)


def select_series(catalogue: DataFrame, series: Sequence[str] | None, source: str,
                  defaults_only: bool = True) -> DataFrame:
    """Catalogue rows chosen by id, or the defaults of ``source`` when none are given."""
    if series is None:
        cond = F.col("source") == source
        if defaults_only:
            cond = cond & F.col("is_default")
        return catalogue.where(cond).select("series_id", "name")
    ids = catalogue.sparkSession.createDataFrame([(s,) for s in series], "series_id string")
    return ids.join(catalogue.select("series_id", "name"), "series_id", "left")


def known_before(obs: DataFrame, days: DataFrame) -> DataFrame:
    """The newest value of every series that had been published before each of ``days``.

    ``obs`` holds one row per payload and date; ``days`` has one distinct date column ``day``,
    and a day begins at 00:00 UTC. Returns ``series_id``, ``day``, ``date`` and ``value`` where
    there is a non-null value of an earlier date.

    A published value counts from the day after its fetch until the day after the fetch that
    changed it. Of one series, a date that never lost its value hides all earlier ones as soon
    as it is known. So each value is matched with the few days on which it was the newest, and
    not with every day since. The list of days travels with the rows as one array.
    """
    by_date = Window.partitionBy(*OBS_KEY)
    in_order = by_date.orderBy("fetched_at", "payload_id")
    before, first = F.lag("value").over(in_order), F.row_number().over(in_order) == 1
    changes = (obs.select(*OBS_KEY, "value", "fetched_at", "payload_id",
                          (first | ~F.col("value").eqNullSafe(before)).alias("changed"))
               .where("changed")
               .withColumn("since", F.date_add(utc_date(F.col("fetched_at")), 1))
               .withColumn("until", F.lead("since").over(in_order))
               .withColumn("known", F.greatest(F.min("since").over(by_date), F.date_add("date", 1)))
               .withColumn("lasting", F.count_if(F.col("value").isNull()).over(by_date) == 0))
    later = (Window.partitionBy("series_id").orderBy(-F.unix_date("date"))
             .rangeBetween(Window.unboundedPreceding, -1))
    shown = (changes.withColumn("hidden", F.min(F.when(F.col("lasting"), F.col("known"))).over(later))
             .where(F.col("value").isNotNull())
             .withColumn("since", F.greatest("since", F.date_add("date", 1)))
             .withColumn("until", F.least("until", "hidden")))
    all_days = days.agg(F.collect_set("day").alias("__days"))
    current = F.filter("__days", lambda day: (day >= F.col("since")) & (F.col("until").isNull() | (day < F.col("until"))))
    return (scalar_join(shown, all_days).select("series_id", "date", "value", F.explode(current).alias("day"))
            .groupBy("series_id", "day").agg(F.max_by(F.struct("date", "value"), "date").alias("__v"))
            .select("series_id", "day", "__v.date", "__v.value"))
