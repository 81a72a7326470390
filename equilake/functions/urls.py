"""URL pieces as JVM-side column expressions (no per-row Python)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PATH = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)"
_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^@/?#]*@)?([^/?#:]*)"
_QUERY = r"^[^?#]*\?([^#]*)"
SUMMARY_PATH = r"^/stock/([^/]+)/summary$"


def url_path(url: Column) -> Column:
    return F.regexp_extract(url, _PATH, 1)


def url_host(url: Column) -> Column:
    """Host name, lower-cased, without user info or port."""
    return F.lower(F.regexp_extract(url, _HOST, 1))


def query_param(url: Column, name: str) -> Column:
    """Decoded value of query parameter ``name``: the first occurrence with a
    non-empty value wins; NULL when absent or empty."""
    query = F.regexp_extract(url, _QUERY, 1)
    pairs = F.split(query, "&")
    def decode(text):
        # A malformed escape leaves the text as it is rather than dropping it.
        return F.coalesce(F.try_url_decode(text), text)

    decoded = F.transform(pairs, lambda p: F.struct(
        decode(F.regexp_extract(p, r"^([^=]*)", 1)).alias("k"),
        decode(F.regexp_extract(p, r"^[^=]*=?(.*)$", 1)).alias("v")))
    hits = F.filter(decoded, lambda kv: (kv["k"] == name) & (kv["v"] != ""))
    return F.try_element_at(hits, F.lit(1))["v"]


def page_kind(url: Column) -> Column:
    """'screener', 'summary' or 'other' from the URL path."""
    path = url_path(url)
    return (F.when(path.endswith("screener.ashx"), F.lit("screener"))
            .when(path.rlike(SUMMARY_PATH), F.lit("summary"))
            .otherwise(F.lit("other")))


def summary_ticker(url: Column) -> Column:
    """Upper-cased ticker of a summary page URL, NULL for other URLs."""
    t = F.regexp_extract(url_path(url), SUMMARY_PATH, 1)
    return F.when(t != "", F.upper(t))
