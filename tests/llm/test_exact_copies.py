"""Exact copies in landed documents, with restarts and digests that clash on purpose."""

import hashlib

import pytest
from pyspark.sql import functions as F

from equilake.llm import exact_copies

ROWS = [(1, "a b"), (2, "a b"), (3, "a b "), (4, None), (5, ""), (6, "A b"), (7, "é" * 300_000), (9, "é" * 300_000),
        (8, "é" * 300_000), (10, "single"), (None, "single"), (11, "again"), (11, "again")]


def land(spark, path, rows):
    # The further columns clash with names that the operator uses itself.
    (spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id bigint, text string, digest string, copies int")
     .repartition(2).write.mode("append").parquet(path))


def expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    return sorted(((i, max((k for k in groups[text or ""] if k is not None), default=None), len(groups[text or ""]),
                    hashlib.sha256((text or "").encode()).hexdigest()) for i, text in rows), key=str)


def check(found, rows):
    found = found.collect()
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found), key=str) == expected(rows)
    kept = [r["text_sha256"] for r in found if r["kept"]]
    assert len(kept) == len(set(kept)) == len({text or "" for _, text in rows})
    assert all(r["doc_id"] == r["keep_id"] for r in found if r["kept"])


@pytest.mark.parametrize("digest", [exact_copies.sha256, lambda text: F.substring(exact_copies.sha256(text), 1, 0)])
def test_copies_are_told_by_their_bytes(spark, tmp_path, digest):
    # The second digest is the same for all texts, so only their bytes tell them apart.
    land(spark, str(tmp_path / "docs.parquet"), ROWS)
    check(exact_copies.exact_copies(spark, str(tmp_path / "docs.parquet"), digest=digest), ROWS)


def test_copies_that_land_later_are_recognised(spark, tmp_path):
    path, state = str(tmp_path / "docs.parquet"), str(tmp_path / "state")
    for end in (5, 5, len(ROWS)):  # the second run finds nothing new
        start = 0 if not (tmp_path / "docs.parquet").exists() else 5
        if ROWS[start:end]:
            land(spark, path, ROWS[start:end])
        check(exact_copies.exact_copies(spark, path, state), ROWS[:end])


def test_copies_of_an_empty_table(spark, tmp_path):
    land(spark, str(tmp_path / "docs.parquet"), [])
    assert exact_copies.exact_copies(spark, str(tmp_path / "docs.parquet")).count() == 0
