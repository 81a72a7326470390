"""Text quality by weak supervision.

Several simple rules look at a document, and each votes "good" (1), "bad" (-1)
or abstains (0). No rule decides alone. Expectation-maximisation over the counts
of vote patterns estimates how often each rule is right without any labels, and
the votes weighted by those accuracies give the probability that a document is
good.

The statistics are built-in column functions over the whole text; the corpus is
read twice at most and only counts of vote patterns, at most three to
the power of the number of rules, reach the Spark driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equilake.llm.common import WORD_GAP, text_or_empty, words_of, write_once

WINDOW = 8
SYMBOLS = "[#*$%&|<>]"
# Frequent function words of English, French, German and Spanish.
FUNCTION_WORDS = [
    "the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "on", "was", "with", "as", "this", "by",
    "de", "la", "le", "les", "des", "et", "un", "une", "du", "en", "que", "est", "pour", "dans",
    "der", "die", "und", "das", "den", "von", "zu", "mit", "sich", "nicht", "ein", "eine", "ist", "dem",
    "el", "los", "las", "y", "se", "del", "por", "con", "no", "su", "para", "lo",
]
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _joined(hashes: str, step: int) -> Column:
    """Hashes of stretches twice as long: each joined with the one ``step`` further on."""
    return F.transform(hashes, lambda x, i: F.xxhash64(x, F.get(F.col(hashes), i + step)))


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add ``__text_stats``, a struct of the counts the rules look at.

    ``n_repeat_words`` counts the words inside eight-word windows that the text
    holds at least twice. Windows are hashed by doubling (2, 4, then 8 words);
    most texts repeat no four words and stop there, and only texts with a
    repeated window are sorted to find where it lies. A null text counts as empty.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    repeats = lambda name: F.size(F.array_distinct(name)) < F.size(name)
    windows = F.when(F.col("__n") >= WINDOW, F.slice(_joined("__4", 4), 1, F.col("__n") - WINDOW + 1))
    by_hash = F.sort_array(F.transform("__8", lambda k, i: F.struct(k.alias("k"), i.alias("i"))))
    df = (docs.withColumn("__w", words_of(text))
          .withColumn("__lines", lines)
          .withColumn("__n", F.size("__w"))
          .withColumn("__2", _joined("__w", 1))
          .withColumn("__4", _joined("__2", 2))
          .withColumn("__8", F.when(repeats("__4"), windows))
          .withColumn("__s", F.when(repeats("__8"), by_hash)))
    in_order = F.col("__s")
    same = F.filter("__s", lambda x, i: (
        x["k"].eqNullSafe(F.get(in_order, i - 1)["k"])
        | x["k"].eqNullSafe(F.get(in_order, i + 1)["k"])))
    starts = F.sort_array(F.transform(same, lambda x: x["i"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, p: F.struct((a["n"] + p + WINDOW - F.greatest(p, a["end"])).alias("n"),
                              (p + WINDOW).alias("end")),
        lambda a: a["n"])
    stats = F.struct(
        F.col("__n").cast("long").alias("n_words"),
        (F.length(text) - F.regexp_count(text, F.lit(WORD_GAP))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("__lines").cast("long").alias("n_lines"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.size(F.filter("__w", lambda x: x.isin(FUNCTION_WORDS))).cast("long").alias("n_function"),
        (F.octet_length(text) - F.length(text)).cast("long").alias("n_beyond"),
    )
    return (df.withColumn("__text_stats", stats)
            .drop("__w", "__lines", "__n", "__2", "__4", "__8", "__s"))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, F.lit(-1)).when(good, F.lit(1)).otherwise(F.lit(0)).cast("int")


def votes(s: Column) -> dict[str, Column]:
    """The votes of every rule on the statistics ``s``; shares are of words or characters."""
    n, chars = F.greatest(s["n_words"], F.lit(1)), F.greatest(s["word_chars"], F.lit(1))
    symbols, capitals = s["n_symbols"] / chars, s["n_capitals"] / chars
    length, repeats, function = chars / n, s["n_repeat_words"] / n, s["n_function"] / n
    dup_lines = s["n_dup_lines"] / F.greatest(s["n_lines"], F.lit(1))
    # Bytes beyond one for each character: about one a letter in Cyrillic, Greek, Arabic or
    # Hebrew and two in Chinese, but few in the languages of the word list.
    listed = s["n_beyond"] / chars < 0.4
    return {
        "length": _vote(n >= 50, n < 20),
        "word_length": _vote(length.between(3, 10), listed & ((length < 2) | (length > 15))),
        "symbols": _vote(symbols < 0.01, symbols > 0.05),
        "repeated_lines": _vote(dup_lines < 0.1, dup_lines > 0.3),
        "repeated_words": _vote(repeats < 0.05, repeats > 0.2),
        "function_words": _vote((n >= 20) & (function > 0.1), listed & (n >= 20) & (function < 0.05)),
        "capitals": _vote(capitals < 0.1, capitals > 0.3),
    }


@dataclass(frozen=True)
class VoteModel:
    """Share of good documents, and how often good and bad ones get each vote of a rule."""

    prior: float
    good: dict[str, dict[int, float]]
    bad: dict[str, dict[int, float]]

    def accuracy(self, rule: str) -> float:
        """The share of a rule's votes, abstentions aside, that are right."""
        right = self.prior * self.good[rule][1] + (1 - self.prior) * self.bad[rule][-1]
        wrong = self.prior * self.good[rule][-1] + (1 - self.prior) * self.bad[rule][1]
        return right / (right + wrong)

    def weight(self, rule: str, vote: int) -> float:
        """Log-odds that a vote adds. Rules are better than chance by assumption, so
        a vote never counts for its opposite, and abstaining says nothing."""
        odds = math.log(self.good[rule][vote] / self.bad[rule][vote])
        return {-1: min(odds, -1.5), 0: 0.0, 1: max(odds, 0.0)}[vote]

    def probability(self, votes_by_rule: dict[str, Column]) -> Column:
        """The probability that a document with these votes is good."""
        score = F.lit(math.log(self.prior / (1 - self.prior)))
        for rule, vote in votes_by_rule.items():
            score = score + (F.when(vote > 0, self.weight(rule, 1))
                             .when(vote < 0, self.weight(rule, -1))
                             .otherwise(self.weight(rule, 0)))
        return 1 / (1 + F.exp(-score))


def estimate(patterns: list[tuple[tuple[int, ...], int]], rules: list[str],
             rounds: int = 100) -> VoteModel:
    """Fit the model to ``(votes, number of documents)`` by expectation-maximisation.

    Starts from the assumption that defines the two classes: a document with a vote
    against it is probably bad. The pseudo-counts, a twentieth of a percent of all
    documents, keep rare votes from being trusted without limit.
    """
    total = sum(count for _, count in patterns)
    belief = [0.1 if -1 in pattern else 0.95 for pattern, _ in patterns]
    pseudo = 1 + total / 2000
    for _ in range(rounds):
        good = sum(p * count for p, (_, count) in zip(belief, patterns))
        prior = min(max((good + 9 * pseudo) / (total + 10 * pseudo), 0.5), 0.99)
        shares = []
        for weigh, mass in ((lambda p: p, good), (lambda p: 1 - p, total - good)):
            by_rule = {}
            for j, rule in enumerate(rules):
                seen = {vote: pseudo for vote in (-1, 0, 1)}
                for p, (pattern, count) in zip(belief, patterns):
                    seen[pattern[j]] += weigh(p) * count
                by_rule[rule] = {vote: n / (mass + 3 * pseudo) for vote, n in seen.items()}
            shares.append(by_rule)
        model = VoteModel(prior, *shares)
        odds = [math.log(prior / (1 - prior))
                + sum(model.weight(rule, vote) for rule, vote in zip(rules, pattern))
                for pattern, _ in patterns]
        belief = [1 / (1 + math.exp(-x)) for x in odds]
    return model


def fit(stats: DataFrame) -> VoteModel:
    """Estimate the vote model from a table with ``__text_stats``."""
    rules = votes(F.col("__text_stats"))
    rows = stats.groupBy(*[v.alias(k) for k, v in rules.items()]).count().collect()
    return estimate([(tuple(r[:-1]), r[-1]) for r in rows], list(rules))


def _verdict(stats: DataFrame, model: VoteModel, threshold: float) -> DataFrame:
    s = F.col("__text_stats")
    failed = (s["n_words"] < 20) | (100 * s["n_repeat_words"] > 30 * s["n_words"])
    return (stats.withColumn("base_failed", failed)
            .withColumn("p_good", model.probability(votes(s)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= threshold)))


def assess(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row per document: the statistics, ``base_failed``, ``p_good`` and ``kept``.

    Documents of fewer than 20 words, or with over 30 % of their words in repeated
    windows, fail outright. Repeated rows give repeated results; an empty table
    gives an empty one.
    """
    stats = write_once(with_statistics(docs.select("doc_id", "text")).drop("text"), "text-stats")
    out = _verdict(stats, fit(stats), threshold)
    return out.select("doc_id", *[F.col("__text_stats")[c].alias(c) for c in STATISTICS],
                      "base_failed", "p_good", "kept")


def keep_good(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with their columns, that :func:`assess` keeps.

    The second pass works out the statistics again beside the text, which costs
    less than shuffling all texts to join them with their verdicts.
    """
    model = fit(with_statistics(docs.select("text")).drop("text"))
    # A filter doesn't move below a row number, so the statistics are worked out once
    # and not copied into its condition for every use.
    stats = with_statistics(docs).withColumn("__row", F.monotonically_increasing_id())
    return _verdict(stats, model, threshold).filter("kept and __row >= 0").select(*docs.columns)
