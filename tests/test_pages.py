"""HTML extraction round trips and page-level jobs on pages the tests render."""

import datetime as dt

import pyarrow as pa

from equilake.functions import html as H
from equilake.operators import crawl as cr
from equilake.sources.tables import RAW_PAGES

SNAP = dt.date(2025, 1, 6)
TS = dt.datetime(2025, 1, 6, 1, 0, 0)


def screener_html(headers, rows, pages=None, nested=True):
    """Render a screener page the way the landed pages are laid out."""
    head = "".join(f"<th>{h}</th>" for h in headers)
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
    table = f"<table class='styled'><thead><tr>{head}</tr></thead><tbody>{body}</tbody></table>"
    if nested:
        table = f"<table id='screener-table'><tr><td>{table}</td></tr></table>"
    pager = "".join(f"<a class='screener-pages' href='#'>{p}</a>" for p in (pages or []))
    return f"<html><body><div>{pager}</div>{table}</body></html>"


def test_round_trip_cells_entities_and_long_rows():
    rows = [["1", "<a href='q'>AAA</a>", "1,234", "5%"], ["2", "B&amp;B", "-", "x", "extra"]]
    headers, data = H.screener_table(H.parse(screener_html(["No.", "Ticker", "Volume", "ROA"], rows)))
    assert headers == ["No.", "Ticker", "Volume", "ROA"]
    assert data == [["1", "AAA", "1,234", "5%"], ["2", "B&B", "-", "x", "extra"]]


def test_unclosed_cells_and_single_row():
    page = ("<div id='screener-table'><table><tr><th>Ticker<th>Sector<tr><td>ZZZ<td>Tech"
            "</table></div>")
    assert H.screener_table(H.parse(page)) == (["Ticker", "Sector"], [["ZZZ", "Tech"]])


def test_table_without_ticker_header_is_skipped():
    page = ("<div id='screener-table'><table><tr><td>menu</td></tr></table>"
            "<table><tr><th>Ticker</th></tr><tr><td>Q</td></tr></table></div>")
    assert H.screener_table(H.parse(page)) == (["Ticker"], [["Q"]])
    assert H.screener_table(H.parse("<table><tr><th>Ticker</th></tr></table>")) is None


def test_pager_count():
    assert H.pager_count(H.parse(screener_html(["Ticker"], [], pages=["1", "2", "3", "<b>next</b>"]))) == 3
    assert H.pager_count(H.parse(screener_html(["Ticker"], [], pages=["1"]))) == 1
    assert H.pager_count(H.parse(screener_html(["Ticker"], [], pages=["1", "x", "next"]))) == 1


def test_summary_pairs():
    page = ("<table><tr><td class='semi-bold t-caption'> P/E <span>Ratio</span></td>"
            "<td class='t-right'><span>12.5</span> x</td></tr>"
            "<tr><td class='semi-bold'>Lonely</td></tr>"
            "<tr><td class='semi-bold'>   </td><td>1</td></tr>"
            "<tr><td class='semi-bold'>Cash &amp; Debt</td><span>no</span><td>$1,000</td></tr></table>")
    assert H.summary_pairs(H.parse(page)) == [(1, "P/E Ratio", "12.5 x"), (4, "Cash & Debt", "$1,000")]


def _pages(spark, rows):
    full = [(pid, url, status, TS + dt.timedelta(minutes=pid), SNAP, html)
            for pid, url, status, html in rows]
    return spark.createDataFrame(full, RAW_PAGES)


URL = "https://s.example.com/screener.ashx?v={v}&f=cap_large&o=ticker{r}"


def test_choose_fetches_prefers_latest_ok(spark):
    u = "https://r.example.net/stock/AAA/summary"
    pages = _pages(spark, [(1, u, 200, "<p>ok</p>"), (2, u, 200, "   "), (3, u, 503, None)])
    chosen, others = cr.choose_fetches(pages)
    row = chosen.collect()[0]
    assert (row.page_id, row.state, row.n_fetches) == (1, "ok", 3)
    assert sorted(r.state for r in others.collect()) == ["blocked", "empty"]


def test_coverage_lists_missing_offsets(spark):
    pager = screener_html(["Ticker"], [["AAA"]], pages=["1", "2", "3", "next"])
    pages = _pages(spark, [(1, URL.format(v=111, r=""), 200, pager),
                           (2, URL.format(v=111, r="&r=1"), 200, pager),
                           (3, URL.format(v=111, r="&r=41"), 200, pager)])
    got = sorted((r.page_offset, r.landed) for r in cr.coverage(pages).collect())
    assert got == [(1, True), (21, False), (41, True)]


def test_page_status_reasons(spark):
    # Made-up pages: a refusal and a bot-challenge body.
    pages = _pages(spark, [(1, "u", 200, None), (2, "u", 404, "x"), (3, "u", 200, "Just a moment...")])
    got = {r.page_id: (r.blocked, r.reason) for r in cr.page_status(pages).collect()}
    assert got == {1: (False, None), 2: (True, "status"), 3: (True, "challenge")}


def test_min_rows_skips_single_row_tables():
    page = screener_html(["Ticker"], [["ONLY"]])
    assert H.screener_table(H.parse(page)) == (["Ticker"], [["ONLY"]])
    assert H.screener_table(H.parse(page), min_rows=2) is None


def test_retry_plan_and_result_diff(spark, tmp_path):
    from equilake.plans import crawl as jobs

    pager = screener_html(["Ticker"], [["AAA"]], pages=["1", "2", "next"])
    day2 = SNAP + dt.timedelta(days=28)
    rows = [
        (1, URL.format(v=111, r=""), 200, pager, SNAP),
        (2, URL.format(v=111, r="&r=1"), 200, screener_html(["Ticker"], [["AAA"], ["BBB"]]), SNAP),
        (3, URL.format(v=111, r="&r=1"), 200, screener_html(["Ticker"], [["AAA"], ["CCC"]]), day2),
        (4, "https://r.example.net/stock/ZZZ/summary", 403, None, SNAP),
        (5, "https://r.example.net/stock/YYY/summary", 200, "  ", SNAP)]
    pages = spark.createDataFrame(
        [(pid, url, st, TS + dt.timedelta(minutes=pid), snap, html) for pid, url, st, html, snap in rows],
        RAW_PAGES)
    folder = str(tmp_path)
    pages.write.parquet(f"{folder}/raw_pages.parquet")
    plan = {(r.reason, r.kind, r.page_offset, r.ticker) for r in jobs.crawl_retry_plan(spark, folder).collect()}
    assert plan == {("blocked", "summary", None, "ZZZ"), ("empty", "summary", None, "YYY"),
                    ("missing", "screener", 21, None)}
    diff = {(r.snapshot_date, r.ticker, r.change) for r in jobs.screen_result_diff(spark, folder).collect()}
    assert diff == {(day2, "ccc", "entered"), (day2, "bbb", "exited")}


def test_ranked_screener_keeps_ticker_only_screens(spark, tmp_path):
    from equilake.plans import crawl as jobs

    page = screener_html(["Ticker"], [["AAA"], ["BBB"]])
    pages = spark.createDataFrame([(1, URL.format(v=111, r="&r=1"), 200, TS, SNAP, page)], RAW_PAGES)
    pages.write.parquet(f"{tmp_path}/raw_pages.parquet")
    out = jobs.ranked_screener(spark, str(tmp_path)).orderBy("position").collect()
    assert [(r.ticker, r.roa, r.rank_roa, r.score, r.position) for r in out] == [
        ("aaa", None, None, 0.0, 1), ("bbb", None, None, 0.0, 2)]


def test_html_oddities():
    page = ("<HTML><script>var s = '<td class=\"semi-bold\">fake</td>';</script><!-- <table> -->"
            "<DIV ID='screener-table'><TABLE><TR><TH>Ticker</TH><TH>Note</TH></TR>"
            "<TR><TD>AAA&nbsp;</TD><TD>a<table><tr><td>inner</td></tr></table>b</TD></TR></TABLE></DIV>"
            "<table><tr><TD CLASS='semi-bold'>Real&nbsp;Label</TD><td>1</td></tr></table></HTML>")
    root = H.parse(page)
    assert H.screener_table(root) == (["Ticker", "Note"], [["AAA", "ainnerb"]])
    assert H.summary_pairs(root) == [(1, "Real\xa0Label", "1")]


def test_pages_of_a_large_batch_are_parsed_in_small_parts():
    n = 1000
    html = screener_html(["Ticker", "ROA"], [["AAA", "1"]])
    batch = pa.RecordBatch.from_pydict({"page_id": list(range(n)), "kind": ["screener"] * n, "page_offset": [1] * n, "html": [html] * n})
    for parser, one_page in ((H.page_parser(), 1), (H.screener_cells_extractor(), 2)):
        parts = list(parser(iter([batch])))
        assert max(p.num_rows for p in parts) <= H.PAGES_AT_ONCE * one_page
        assert [i for p in parts for i in p.column(p.schema.names.index("page_id")).to_pylist()] == [
            i for i in range(n) for _ in range(one_page)]
