"""Conversations from messages that quote each other.

Mail and forum messages carry what they answer as quoted lines. The quotes are parsed
by level, and each quoted passage is hashed after white space and case are evened out.
The same hash among earlier messages' own passages names the message that is answered,
so threads are rebuilt without any header. Their messages come in reply order, without
the quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equilake.functions.ordering import positions
from equilake.llm.common import text_or_empty, write_once
from equilake.llm.components import components

_MARKS = r"^[ \t]*(?:>[ \t]?)+"
# Messages in a row that one task puts in order for one passage, however common it is.
STRETCH = 4096


def passages(messages: DataFrame) -> DataFrame:
    """``message_id``, ``level`` (0: own words, 1: quoted, 2: quoted in a quote, ...) and
    ``passage``, a hash; one row for each line with a letter or digit."""
    lines = messages.select("message_id", F.explode(F.split(text_or_empty(), "\r?\n")).alias("line"))
    marks = F.regexp_extract("line", _MARKS, 0)
    plain = F.lower(F.trim(F.regexp_replace(F.regexp_replace("line", _MARKS, ""), r"\s+", " ")))
    return (lines.select("message_id", (F.length(marks) - F.length(F.replace(marks, F.lit(">"), F.lit(""))))
                         .alias("level"), plain.alias("plain"))
            .filter(F.col("plain").rlike(r"[\p{L}\p{N}]"))
            .select("message_id", "level", F.xxhash64("plain").alias("passage")).distinct())


def answered(messages: DataFrame) -> DataFrame:
    """``message_id`` and ``parent_id``: the message that most first-level quotes come from.

    Of several messages with the same passage the last one before the answer counts. A
    passage's messages are looked through in stretches of ``STRETCH`` ids, and only the
    last id of each stretch is handed on, so a passage in every message is no hot spot.
    """
    lines = write_once(passages(messages).filter("level <= 1"), "passages")
    lines = lines.withColumn("stretch", F.floor(F.col("message_id") / STRETCH))
    own = F.when(F.col("level") == 0, F.col("message_id"))
    before = Window.partitionBy("passage", "stretch").orderBy("message_id").rangeBetween(
        Window.unboundedPreceding, -1)
    near = lines.withColumn("near", F.max(own).over(before)).filter("level = 1")
    ends = lines.groupBy("passage", "stretch").agg(F.max(own).alias("last"))
    earlier = Window.partitionBy("passage").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.withColumn("far", F.max("last").over(earlier)).drop("last")
    votes = (near.join(ends, ["passage", "stretch"])
             .withColumn("parent_id", F.coalesce("near", "far")).filter("parent_id is not null")
             .groupBy("message_id", "parent_id").agg(F.count(F.lit(1)).alias("n")))
    return votes.groupBy("message_id").agg(F.max_by("parent_id", F.struct("n", "parent_id")).alias("parent_id"))


def link_quotes(messages: DataFrame) -> DataFrame:
    """Conversations in reply order: ``conversation_id`` (its first message), ``position``,
    ``message_id``, ``parent_id``, ``role`` and ``text`` without quotes.

    ``messages`` has ``message_id`` (a number that grows with time), ``role`` and ``text``.
    A message that quotes nothing known starts a conversation. Messages without an id are
    left out, as nothing can refer to them; repeated ones keep their place together.
    """
    messages = messages.filter("message_id is not null")
    parents = write_once(answered(messages), "answers")
    groups = components(parents.select(F.col("message_id").alias("a"), F.col("parent_id").alias("b")))
    own = F.filter(F.split(text_or_empty(), "\r?\n"), lambda x: ~x.rlike(_MARKS))
    joined = (messages.select("message_id", "role", F.trim(F.array_join(own, "\n")).alias("text"))
              .join(parents, "message_id", "left").join(groups.withColumnRenamed("node", "message_id"),
                                                        "message_id", "left")
              .withColumn("conversation_id", F.coalesce("component", "message_id")))
    # An answer always has a larger id than what it answers. A conversation may be
    # longer than one task can hold, so its messages are numbered in ranges.
    numbered = positions(joined, ["conversation_id"], [F.col("message_id"), F.col("role"), F.col("text")])
    return numbered.select("conversation_id", (F.col("position") - 1).alias("position"), "message_id", "parent_id",
                           "role", "text")
