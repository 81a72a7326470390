"""Named corpus jobs: each takes a session and the folder of the landed tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.llm import (contamination, exact_copies, licenses, mixing, ngram_model, quality, repeats, search, secrets,
                          simhash, token_files, whitening)
from equilake.llm.common import read_table


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return quality.assess(read_table(spark, base_dir, "documents"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of them."""
    return contamination.find_contamination(read_table(spark, base_dir, "documents"),
                                            read_table(spark, base_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a weighted mix of sources takes from every document."""
    return mixing.mix(read_table(spark, base_dir, "documents"), F.array("source"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document's token ids lie in the written token files."""
    return token_files.token_index(token_files.write_tokens(
        read_table(spark, base_dir, "documents"), default_tokenizer()))


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document, counted by kind and listed by place."""
    found = secrets.find_secrets(read_table(spark, base_dir, "documents"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(secrets.span_list(F.col("known")), 256).alias("base_sha256"),
        secrets.span_list(F.concat("known", "random")).alias("spans"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that every document names or quotes."""
    return licenses.find_licenses(read_table(spark, base_dir, "documents"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model score of every document."""
    return ngram_model.score(read_table(spark, base_dir, "documents"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages that stand earlier in the corpus."""
    return repeats.remove_repeats(read_table(spark, base_dir, "documents"))


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search.search(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def exact_document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_copies.exact_copies(spark, f"{base_dir}/documents.parquet")


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uncorrelated components of unit variance for every embedding."""
    return whitening.whiten(read_table(spark, base_dir, "embeddings"))
