"""Ranked search against a plain scoring of every document, on texts made up for these tests."""

import math
import random
import re
from collections import Counter

import pytest

from equilake.llm import search

WORDS = "river stone walks über naïve school 42 quiet lamp blue tree the of and".split()


def passage(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, weights=range(1, len(WORDS) + 1), k=n))


# Equal texts tie, one text is long, and some have no terms at all.
TEXTS = [None, "", " ,;\n", "River-STONE", *[passage(i % 40, 3 + i % 50) for i in range(300)], passage(1, 100_000), "x_y İstanbul ÀB"]
ITEMS = [(1, "river stone"), (2, "the The THE of"), (3, None), (4, "unknown words"), (5, passage(7, 60)), (None, "lamp"),
         (6, "x istanbul"), (5, "extra tree"), (5, "extra tree")]


def plain_ranking(documents, items, top):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
    counts = [(i, Counter(words(text))) for i, text in documents]
    n_docs, n_words = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    df = Counter(w for _, c in counts for w in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(words(text))
    found = []
    for item, query in wanted.items():
        scores = []
        for i, c in counts:
            m = 50 + 50 * c.total() * n_docs // max(n_words, 1)
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1)))
                                * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in query if c[w]), i))
        best = sorted(s for s in scores if s[0] < 0 and s[1] is not None)[:top]
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("top, cells, query_bytes", [(50, 1 << 24, 1 << 18), (5, 64, 1 << 18), (7, 1 << 24, 100)])
def test_search_equals_plain_scoring(spark, monkeypatch, top, cells, query_bytes):
    monkeypatch.setattr(search, "CELLS", cells)  # small blocks: ranks carry over between them
    monkeypatch.setattr(search, "QUERY_BYTES", query_bytes)
    # Ids fall, so that ties aren't met in the order they rank in; one document comes twice, one has no id.
    rows = [(1000 - i, text, i) for i, text in enumerate(TEXTS)] + [(1000 - 30, TEXTS[30], 0), (None, "river lamp", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, rank int").repartition(3)
    found = search.search(docs, spark.createDataFrame(ITEMS, "item_id bigint, text string"), top)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == plain_ranking([r[:2] for r in rows], ITEMS, top)


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "river")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "river")], "item_id bigint, text string")
    assert search.search(docs.limit(0), items).count() == 0
    assert search.search(docs, items.limit(0)).count() == 0
