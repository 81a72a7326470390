"""Deliberately corrupted documents and pages, made up for these tests."""

from datetime import date, datetime

import pyarrow as pa
import pytest

from equilake.functions import html as H
from equilake.operators import crawl
from equilake.sources.tables import RAW_PAGES


def test_unreadable_declaration_ends_the_page():
    assert H.summary_pairs(H.parse("<p>x</p><![foo[x]]><p>y</p>")) is not None


@pytest.mark.parametrize("pages, offsets", [("0", 0), ("99999999999", 0), ("3", 3)])
def test_pager_values(spark, pages, offsets):
    url = "https://screener.example.com/screener.ashx?v=111&f=a&o=b"
    body = "".join(f'<a class="screener-pages" href="#">{x}</a>' for x in (pages, "next"))
    rows = spark.createDataFrame([(1, url, 200, datetime(2025, 1, 1), date(2025, 1, 1), body)], RAW_PAGES)
    assert crawl.coverage(rows).count() == offsets


@pytest.mark.parametrize("pages, missing", [("1200000", 1_199_999), ("99999999999", 0)])
def test_landed_pages_of_a_huge_pager_are_listed(spark, pages, missing):
    url = "https://screener.example.com/screener.ashx?v=111&f=a&o=b"
    body = "".join(f'<a class="screener-pages" href="#">{x}</a>' for x in (pages, "next"))
    rows = [(i, url + r, 200, datetime(2025, 1, 1), date(2025, 1, 1), body) for i, r in enumerate(("", "&r=1"))]
    found = crawl.coverage(spark.createDataFrame(rows, RAW_PAGES)).groupBy("landed").count().collect()
    assert dict(map(tuple, found)) == ({True: 1, False: missing} if missing else {True: 1})
