"""Crawled pages: request keys, fetch states, chosen fetches, coverage, extraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equilake.functions import html as H
from equilake.functions.urls import page_kind, query_param, summary_ticker, url_host
from equilake.session import in_small_batches, materialize

CHALLENGE_MARKERS = ["Just a moment...", "cf-browser-verification"]
SCREEN_VIEW = ["snapshot_date", "view", "filters", "order_by"]


def has_challenge(html: Column) -> Column:
    cond = F.lit(False)
    for m in CHALLENGE_MARKERS:
        cond = cond | F.coalesce(html.contains(m), F.lit(False))
    return cond


def is_blocked(status: Column = None, html: Column = None) -> Column:
    status = F.col("status") if status is None else status
    html = F.col("html") if html is None else html
    return (status != 200) | has_challenge(html)


def request_columns() -> list[Column]:
    """Request keys of a page row as columns: kind, view, filters, order_by,
    page_offset, ticker, valid. Computed on the row itself, so callers add
    them to any projection of the pages without joining on page_id (which
    would shuffle page bodies)."""
    url = F.col("url")
    kind = page_kind(url)
    screener = kind == "screener"
    view = query_param(url, "v").try_cast("int")
    offset_text = query_param(url, "r")
    offset = F.when(offset_text.isNull(), F.lit(0)).otherwise(offset_text.try_cast("int"))
    filters = query_param(url, "f")
    valid_screener = filters.isNotNull() & view.isNotNull() & offset.isNotNull()
    return [
        kind.alias("kind"),
        F.when(screener, view).alias("view"),
        F.when(screener, filters).alias("filters"),
        F.when(screener, F.coalesce(query_param(url, "o"), F.lit("-roa"))).alias("order_by"),
        F.when(screener, offset).alias("page_offset"),
        F.when(kind == "summary", summary_ticker(url)).alias("ticker"),
        F.when(screener, valid_screener).when(kind == "summary", F.lit(True))
        .otherwise(F.lit(False)).alias("valid")]


def request_index(pages: DataFrame) -> DataFrame:
    """Key each page by the request its URL encodes (all JVM-side)."""
    return pages.select("page_id", *request_columns())


def page_status(pages: DataFrame) -> DataFrame:
    """Blocked flag and reason ('status' or 'challenge') per page."""
    status_bad = F.col("status") != 200
    challenge = has_challenge(F.col("html"))
    return pages.select(
        "page_id", "url", "status", (status_bad | challenge).alias("blocked"),
        F.when(status_bad, F.lit("status")).when(challenge, F.lit("challenge")).alias("reason"))


def fetch_state(status: Column, html: Column) -> Column:
    return (F.when(is_blocked(status, html), F.lit("blocked"))
            .when(html.isNull() | ~html.rlike(r"(?U)\S"), F.lit("empty"))
            .otherwise(F.lit("ok")))


def choose_fetches(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one chosen fetch per (url, snapshot_date), fetches not chosen).

    The chosen fetch is the latest 'ok' one by (fetched_at, page_id), else
    the latest of any state.
    """
    tagged = pages.withColumn("state", fetch_state(F.col("status"), F.col("html")))
    pref = F.struct((F.col("state") == "ok").alias("ok"), "fetched_at", "page_id")
    chosen = (tagged.groupBy("url", "snapshot_date").agg(
        F.max_by(F.struct("page_id", "fetched_at", "status", "state"), pref).alias("__c"),
        F.count(F.lit(1)).cast("int").alias("n_fetches"))
        .select("url", "snapshot_date", page_kind(F.col("url")).alias("kind"),
                "__c.page_id", "__c.fetched_at", "__c.status", "__c.state", "n_fetches"))
    others = (tagged.select("page_id", "url", "snapshot_date", "fetched_at", "status", "state")
              .join(chosen.select("page_id"), "page_id", "left_anti"))
    return chosen, others


def screener_pages(pages: DataFrame) -> DataFrame:
    """Status-200 screener pages without a challenge, projected for parsing."""
    return pages.where((F.col("status") == 200) & (page_kind(F.col("url")) == "screener")
                       & ~has_challenge(F.col("html")) & F.col("html").isNotNull())


def screener_cells(pages: DataFrame, min_rows: int = 0) -> DataFrame:
    """(page_id, row_pos, cell_pos, header, raw) of every data cell.

    The table is the first one with a 'Ticker' header at any row count;
    ``min_rows=2`` skips tables with fewer data rows, as some crawlers do."""
    return (in_small_batches(screener_pages(pages).select("page_id", "html"))
            .mapInArrow(H.screener_cells_extractor(min_rows), H.CELL_DDL))


def summary_pages(pages: DataFrame) -> DataFrame:
    return pages.where(page_kind(F.col("url")) == "summary")


def summary_pairs(pages: DataFrame) -> DataFrame:
    """(page_id, cell_pos, label, raw) of every unblocked summary page given."""
    usable = summary_pages(pages).where((F.col("status") == 200) & ~has_challenge(F.col("html"))
                                        & F.col("html").isNotNull())
    return in_small_batches(usable.select("page_id", "html")).mapInArrow(H.extract_summary_pairs, H.PAIR_DDL)


def page_facts(pages: DataFrame) -> DataFrame:
    """What can be told about a page without parsing it: its request, ``state``, whether it is a
    waiting page, and whether its text is ``cut`` before the end. Also keeps ``html``.

    Parsed pages hold these columns already and are returned as they are.
    """
    if "items" in pages.columns:
        return pages
    html = F.col("html")
    return pages.select(
        "page_id", "url", "status", "fetched_at", "snapshot_date", fetch_state(F.col("status"), html).alias("state"),
        F.coalesce(html.contains(CHALLENGE_MARKERS[0]), F.lit(False)).alias("waiting"),
        (~F.coalesce(html.rlike("(?i)</html"), F.lit(False))).alias("cut"), *request_columns(), "html")


def parse_pages(pages: DataFrame, only: Column | None = None, min_rows: int = 0) -> DataFrame:
    """Every page with its ``items`` and ``n_pages`` in place of ``html``.

    Items are a screener page's data cells or a summary page's pairs. Pages are parsed where
    they are scanned and chosen afterwards among these small rows, so page bodies never
    travel. ``only`` (on the columns of :func:`page_facts`) limits what is parsed, not what is
    returned; blocked and empty pages aren't parsed and have NULL items. Pages that were
    parsed before, say from a stored table, are returned as they are.
    """
    if "items" in pages.columns:
        return pages
    needed = (F.col("state") == "ok") & (F.col("kind") != "other")
    if only is not None:
        needed = needed & only
    facts = page_facts(pages).withColumn("html", F.when(needed, F.col("html")))
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in facts.schema.fields if f.name != "html")
    return in_small_batches(facts).mapInArrow(H.page_parser(min_rows), f"{kept}, {H.ITEMS_DDL}")


def page_report(parsed: DataFrame) -> DataFrame:
    """What every parsed page yielded: ``n_items`` (rows of a screen or pairs of a summary), or
    its ``fault``: 'blocked', 'empty', 'unknown' (kind of page), 'cut' (before the end of the
    page) or 'no_data'."""
    rows = F.size(F.array_distinct(F.transform("items", lambda i: i["row_pos"])))
    n = F.coalesce(F.when(F.col("kind") == "screener", rows).otherwise(F.size("items")), F.lit(0)).cast("bigint")
    fault = (F.when(F.col("state") != "ok", F.col("state")).when(F.col("kind") == "other", F.lit("unknown"))
             .when(F.col("cut"), F.lit("cut")).when(n <= 0, F.lit("no_data")))
    return parsed.select("page_id", "url", "snapshot_date", "kind", fault.alias("fault"),
                         F.when(fault.isNull(), n).when(fault == "no_data", F.lit(0)).cast("bigint").alias("n_items"))


def coverage(pages: DataFrame) -> DataFrame:
    """Expected offsets 1, 21, ... per screen view from its latest pager page,
    and whether a page of that view landed at each.

    A pager that names more pages than offsets can number says nothing about what to expect;
    such a view is listed with the offsets that landed.
    """
    first = (F.col("kind") == "screener") & F.col("valid") & (F.col("page_offset") == 0)
    parsed = parse_pages(pages, first).where((F.col("state") != "blocked") & (F.col("kind") == "screener") & F.col("valid"))
    ok = materialize(parsed.select(*SCREEN_VIEW, "page_offset", "fetched_at", "page_id", "n_pages"))
    pager = (ok.where(F.col("page_offset") == 0).groupBy(*SCREEN_VIEW)
             .agg(F.max_by(F.coalesce("n_pages", F.lit(1)), F.struct("fetched_at", "page_id")).alias("n")))
    # In two steps, so that no row holds all pages of a pager that names very many.
    thousand = F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / 1000).cast("int"))).alias("k")
    last = F.least(F.col("k") * 1000 + 999, F.col("n") - 1)
    expected = (pager.where("n > 0").select(*SCREEN_VIEW, "n", thousand)
                .select(*SCREEN_VIEW, F.explode(F.sequence(F.col("k") * 1000, last)).alias("page"))
                .select(*SCREEN_VIEW, (F.col("page") * 20 + 1).alias("page_offset")))
    landed = ok.select(*SCREEN_VIEW, "page_offset").distinct().withColumn("landed", F.lit(True))
    unclear = landed.where("page_offset > 0").join(pager.where("n < 0"), SCREEN_VIEW).select(*SCREEN_VIEW, "page_offset", "landed")
    return (expected.join(landed, SCREEN_VIEW + ["page_offset"], "left")
            .select(*SCREEN_VIEW, "page_offset", F.coalesce("landed", F.lit(False)).alias("landed")).union(unclear))


def blocked_report(pages: DataFrame) -> DataFrame:
    """Fetches, blocked and challenged counts and blocked share per snapshot, kind and host."""
    status_bad = F.col("status") != 200
    challenge = has_challenge(F.col("html"))
    return (pages.select("snapshot_date", page_kind(F.col("url")).alias("kind"),
                         url_host(F.col("url")).alias("host"),
                         (status_bad | challenge).alias("blocked"),
                         F.when(status_bad, F.lit("status")).when(challenge, F.lit("challenge")).alias("reason"))
            .groupBy("snapshot_date", "kind", "host").agg(
                F.count(F.lit(1)).alias("fetches"),
                F.count_if("blocked").alias("blocked"),
                F.count_if(F.col("reason") == "challenge").alias("challenged"))
            .withColumn("blocked_share", F.col("blocked") / F.col("fetches")))
