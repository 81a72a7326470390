"""Name normalisation, vendor value typing and URL decoding expressions."""

from pyspark.sql import functions as F

from equilake.functions.text import field_key, metric_key, vendor_value
from equilake.functions.urls import page_kind, query_param, summary_ticker, url_host
from equilake.operators.crawl import request_index


def _apply(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("s"))).collect()]


def test_field_key(spark):
    got = _apply(spark, ["trailingEps", "Total Revenue", "trailingPE", "Net PPE", "totalRevenue",
                         "52WeekChange", "shortName"], field_key)
    assert got == ["trailing_eps", "total_revenue", "trailingpe", "net_ppe", "total_revenue",
                   "52_week_change", "short_name"]


def test_metric_key(spark):
    assert _apply(spark, ["Price-to-GF-Value", "ROE %", "%", "  Profitability Rank \n"], metric_key) == [
        "price_to_gf_value", "roe", "", "profitability_rank"]


def test_vendor_value(spark):
    vals = ["-$1,234.50", "12%", "5.0", "7/9", "$-5", "-", "", "N/A", "- 5", ",", " 3 "]
    got = [(r.kind, r.num, r.text) for r in _apply(spark, vals, vendor_value)]
    assert got == [("float", -1234.5, None), ("int", 12.0, None), ("float", 5.0, None),
                   ("text", None, "7/9"), ("text", None, "$-5"), ("null", None, None),
                   ("null", None, None), ("text", None, "N/A"), ("text", None, "- 5"),
                   ("text", None, ","), ("int", 3.0, None)]


def test_query_params(spark):
    urls = ["https://s.example.com/screener.ashx?v=111&f=a%2Cb&o=",
            "https://s.example.com/screener.ashx?f=&f=x&v=1&v=2",
            "https://s.example.com/screener.ashx?v=121"]
    assert _apply(spark, urls, lambda c: query_param(c, "f")) == ["a,b", "x", None]
    assert _apply(spark, urls, lambda c: query_param(c, "v")) == ["111", "1", "121"]
    assert _apply(spark, urls, lambda c: query_param(c, "o")) == [None, None, None]


def test_kinds_tickers_hosts(spark):
    urls = ["https://Research.Example.net:8443/stock/abc/summary?src=x",
            "https://s.example.com/screener.ashx?v=1", "https://x.example.org/other"]
    assert _apply(spark, urls, page_kind) == ["summary", "screener", "other"]
    assert _apply(spark, urls, summary_ticker) == ["ABC", None, None]
    assert _apply(spark, urls, url_host) == ["research.example.net", "s.example.com", "x.example.org"]


def test_request_index_validity(spark):
    pages = spark.createDataFrame([
        (1, "https://s.example.com/screener.ashx?v=111&f=a%2Cb&o=&r=21"),
        (2, "https://s.example.com/screener.ashx?v=111&o=price"),
        (3, "https://s.example.com/screener.ashx?v=x1&f=a&r=q"),
        (4, "https://r.example.net/stock/aapl/summary"),
        (5, "https://r.example.net/about")], "page_id bigint, url string")
    got = {r.page_id: r for r in request_index(pages).collect()}
    assert (got[1].view, got[1].filters, got[1].order_by, got[1].page_offset, got[1].valid) == (
        111, "a,b", "-roa", 21, True)
    assert got[2].valid is False and got[2].page_offset == 0
    assert got[3].view is None and got[3].page_offset is None and got[3].valid is False
    assert (got[4].kind, got[4].ticker, got[4].valid) == ("summary", "AAPL", True)
    assert (got[5].kind, got[5].valid) == ("other", False)
