"""Crawled pages as a stream: each page is parsed once, and tables follow from the parses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.operators import crawl as cr
from equilake.operators import screener as sc
from equilake.operators import summary as su
from equilake.plans.crawl import ranked_screens, typed_screens
from equilake.session import new_work_path
from equilake.sources.tables import RAW_PAGES, table_path
from equilake.streaming.common import VersionedTable, read_stream, run_to_completion

# What each refreshed table holds, worked out from parsed pages.
TABLES = {
    "screens": lambda parsed: typed_screens(sc.merged_cells(parsed), 50),
    "ranked_screens": ranked_screens,
    "summaries": su.stock_summary,
}


def crawl_refresh_job(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> None:
    """Parse the pages that landed in ``source`` since the last run and refresh the tables below ``root``.

    * ``pages`` keeps every page's parse, a folder per batch, and ``faults`` the pages that
      yielded nothing, with the reason.
    * ``screens``, ``ranked_screens`` and ``summaries`` are worked out anew from the stored
      parses for the snapshots that got pages; rows of other snapshots are carried over.

    The stream's checkpoint knows which files were read. A batch that was stopped is done
    again and replaces what it wrote, so a page is neither lost nor repeated.
    """
    tables = {name: VersionedTable(f"{root}/{name}") for name in TABLES}

    def batch(df: DataFrame, batch_id: int) -> None:
        session = df.sparkSession
        cr.parse_pages(df).write.mode("overwrite").parquet(f"{root}/pages/batch_id={batch_id}")
        stored = session.read.parquet(f"{root}/pages").where(F.col("batch_id") <= batch_id)
        new = stored.where(F.col("batch_id") == batch_id)
        (cr.page_report(new).where(F.col("fault").isNotNull()).write.mode("overwrite")
         .parquet(f"{root}/faults/batch_id={batch_id}"))
        dates = new.select("snapshot_date").distinct()
        touched = stored.join(dates, "snapshot_date", "left_semi")
        for name, table in tables.items():
            rows, before = TABLES[name](touched), table.latest(session, before=batch_id)
            if before is not None:
                rows = rows.unionByName(before.join(dates, "snapshot_date", "left_anti"))
            table.write(rows, batch_id)

    run_to_completion(read_stream(spark, source, RAW_PAGES, max_files_per_trigger), f"{root}/checkpoint", batch)


def crawl_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every landed page yielded, or why it failed, after a refresh over all pages."""
    root = new_work_path(spark, "crawl_refresh")
    crawl_refresh_job(spark, table_path(base_dir, "raw_pages"), root)
    return cr.page_report(spark.read.parquet(f"{root}/pages"))
