"""Licences named or quoted in documents.

Text is cut into sentences, each normalised to its words. Two tables say what they mean,
and callers can pass their own: ``names`` has what licences are called in notices such as
"This project is licensed under the MIT License", and ``rules`` has the sentences that a
licence is known by. A rule holds where its sentences follow each other in their order;
other sentences may stand between. Sentences meet both tables in joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.llm.common import text_or_empty, write_once
from equilake.llm.license_names import NAMES

# Sentences of well-known licences and licence notices, by licence, in their order.
RULES: dict[str, list[list[str]]] = {
    "MIT": [
        ["Released under the MIT License"], ["Licensed under the MIT License"],
        ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
         "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
         "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
         "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
         "subject to the following conditions",
         "The above copyright notice and this permission notice shall be included in all copies or substantial "
         "portions of the Software"],
    ],
    "Apache-2.0": [
        ["Licensed under the Apache License, Version 2.0"],
        ["Licensed under the Apache License, Version 2.0 (the \"License\")",
         "you may not use this file except in compliance with the License",
         "You may obtain a copy of the License at"],
    ],
    "GPL-3.0": [
        ["This work is licensed under the GNU General Public License, version 3"],
        ["This program is free software",
         "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
         "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"],
    ],
    "CC-BY-NC-4.0": [
        ["Licensed under CC BY-NC 4.0"],
        ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    ],
    "BSD-3-Clause": [
        ["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
         "that the following conditions are met",
         "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
         "following disclaimer",
         "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
         "promote products derived from this software without specific prior written permission"],
    ],
}
# A sentence ends at a full stop, colon or the like before white space, or at an empty line.
_RUNNING = r"[.;:!?]+(?=\s|$)|\n\s*\n"
_LINES = r"[.;:!?]*\s*\n|[.;:!?]+(?=\s|$)"
# What stands before a licence's name in a notice, in normalised words.
_NOTICE = (r"\b(?:(?:licen[cs]ed|released|distributed|available|published|provided|covered|governed|redistribute it|"
           r"shared|offered|open source[d]?|is|are|falls?)(?: \w+){0,3}? under|(?:covered|governed)(?: \w+){0,2}? by|"
           r"subject to|spdx license identifier|"
           r"^licen[cs]e)(?: (?:the|a|an|terms|conditions|and|of|either|version))* ")
NAME_WORDS = 16
_ITSELF = "\n"  # no normalised sentence


def _plain(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " "))


def default_names(spark: SparkSession) -> DataFrame:
    """``license`` and ``name``: what well-known licences are called."""
    return spark.createDataFrame([(k, n) for k, names in NAMES.items() for n in (k, *names)], "license string, name string")


def default_rules(spark: SparkSession) -> DataFrame:
    """``license``, ``rule``, ``place`` (from 1) and ``sentence`` of well-known licence texts."""
    return spark.createDataFrame([(k, r, i, s) for k, rules in RULES.items() for r, rule in enumerate(rules)
                                  for i, s in enumerate(rule, 1)],
                                 "license string, rule int, place int, sentence string")


def _meanings(names: DataFrame, rules: DataFrame) -> DataFrame:
    """``plain`` words and the ``means`` they have: rule sentences, and names after "under "."""
    size = rules.groupBy("license", "rule").agg(F.max("place").alias("size"))
    sentences = rules.join(size, ["license", "rule"]).select(
        _plain(F.col("sentence")).alias("plain"), "license", F.col("rule").cast("int").alias("rule"),
        F.col("place").cast("int").alias("place"), F.col("size").cast("int").alias("size"))
    called = names.select(F.concat(F.lit("under "), _plain(F.col("name"))).alias("plain"), "license",
                          F.lit(-1).alias("rule"), F.lit(1).alias("place"), F.lit(1).alias("size"))
    return sentences.union(called).distinct().groupBy("plain").agg(
        F.collect_list(F.struct("license", "rule", "place", "size")).alias("means"))


def find_licenses(docs: DataFrame, names: DataFrame | None = None, rules: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``licenses`` (sorted names) and ``n_sentences`` known of every document.

    Sentences are looked for twice: in running text, where a sentence may go over line
    ends, and line by line, where a notice may follow a line without a full stop. Of the
    names that a notice can be read as, the longest counts. Null and empty texts name no
    licence. Repeated rows give repeated results, an empty table an empty one.
    """
    spark, text = docs.sparkSession, text_or_empty()
    known = _meanings(default_names(spark) if names is None else names,
                      default_rules(spark) if rules is None else rules)
    cut = lambda way, end: F.transform(F.split("text", end), lambda s, i: F.struct(
        F.lit(way).alias("way"), i.alias("at"), s.alias("s")))
    # "License: MIT" and "SPDX-License-Identifier: MIT" stay in one piece.
    text = F.regexp_replace(text, r"(?i)(licen[cs]e(?:-identifier)?):[ \t]+", "$1 ")
    # Numbered before they are cut, so that all pieces of a text have its number. Each text also
    # gets one piece that stands for itself, so that those without a known sentence stay.
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"))
    itself = F.array(F.struct(F.lit(-1).alias("way"), F.lit(0).alias("at"), F.lit("").alias("s")))
    pieces = texts.select("row", "doc_id", F.explode(F.concat(itself, cut(0, _RUNNING), cut(1, _LINES))).alias("piece"))
    pieces = pieces.select("row", "doc_id", "piece.way", "piece.at", F.when(F.col("piece.way") < 0, F.lit(_ITSELF))
                           .otherwise(_plain(F.col("piece.s"))).alias("plain"))
    # Written first: its measured size lets Spark send a short table to all tasks, so that only
    # known sentences are shuffled.
    known = write_once(known.union(spark.createDataFrame([(_ITSELF, [])], known.schema)), "license-sentences")
    # A notice can name several licences, each after its own "under" or after "or" and "and".
    after = F.split(F.regexp_replace("plain", _NOTICE, "\n"), "\n")
    called = F.when(F.col("plain").rlike(_NOTICE), F.flatten(F.transform(
        F.slice(after, 2, F.greatest(F.size(after) - 1, F.lit(0))), lambda s: F.concat(
            F.array(s), F.regexp_extract_all(s, F.lit(r"\b(?:or|and)(?: the)? (?=(.*))"))))))
    starts = F.flatten(F.transform(called, lambda s, i: F.transform(F.sequence(F.lit(1), F.lit(NAME_WORDS)), lambda n: F.struct(
        i.alias("notice"), n.alias("length"), F.concat(F.lit("under "), F.array_join(F.slice(F.split(s, " "), 1, n), " ")).alias("plain")))))
    whole = F.array(F.struct(F.lit(-1).alias("notice"), F.lit(0).alias("length"), F.col("plain").alias("plain")))
    looked_up = pieces.select("row", "doc_id", "way", "at", F.explode(
        F.array_distinct(F.concat(whole, F.coalesce(starts, F.array().cast(
            "array<struct<notice:int,length:int,plain:string>>"))))).alias("part"))
    looked_up = looked_up.select("row", "doc_id", "way", "at", "part.notice", "part.length", "part.plain")
    found = looked_up.join(known, "plain").groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.collect_list(F.when(F.col("way") >= 0, F.struct("way", "at", "notice", "length", "means"))).alias("hits"))
    hits = F.col("hits")
    longest = F.filter(hits, lambda h: ~F.exists(hits, lambda o: (
        (o["way"] == h["way"]) & (o["at"] == h["at"]) & (o["notice"] == h["notice"]) & (o["length"] > h["length"]))))
    # Later places first, so that one sentence never stands for two places of a rule.
    steps = F.sort_array(F.flatten(F.transform(longest, lambda h: F.transform(h["means"], lambda m: F.struct(
        h["way"].alias("way"), h["at"].alias("at"), (-m["place"]).alias("back"), m["license"].alias("license"),
        m["rule"].alias("rule"), m["size"].alias("size"))))))
    found = found.withColumn("steps", steps)
    ends = F.array_distinct(F.transform("steps", lambda s: F.struct(
        s["way"].alias("way"), s["license"].alias("license"), s["rule"].alias("rule"), s["size"].alias("size"))))
    reached = lambda e: F.aggregate("steps", F.lit(0), lambda done, s: F.when(
        (s["way"] == e["way"]) & (s["license"] == e["license"]) & (s["rule"] == e["rule"]) & (s["back"] == -done - 1),
        done + 1).otherwise(done)) == e["size"]
    count = lambda way: F.size(F.array_distinct(F.transform(F.filter(hits, lambda h: h["way"] == way), lambda h: h["at"])))
    return found.select("doc_id", F.array_sort(F.array_distinct(F.transform(
        F.filter(ends, reached), lambda e: e["license"]))).alias("licenses"),
        F.greatest(count(0), count(1)).cast("long").alias("n_sentences"))
