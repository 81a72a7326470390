"""Connected components of a link table, by repeated min-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilake.llm.common import write_once


def _min_links(edges: DataFrame) -> DataFrame:
    """Link every node, and its neighbours, to the smallest of them.

    ``edges`` hold each link once, from the larger to the smaller node. Each node's
    smallest neighbour is a map-side combined minimum; no task gathers a node's links.
    """
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    to_least = both.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return (to_least.union(least.select("a", F.col("m").alias("b")))
            .filter("a > b").distinct())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every linked node.

    ``links`` has columns ``a`` and ``b``. Every round is written to the shared
    folder; the number of rounds grows with the logarithm of the longest chain.
    """
    edges = write_once(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .filter("a > b").distinct(), "links")
    state = None
    while True:
        summary = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(summary) == state:
            break
        state = tuple(summary)
        edges = write_once(_min_links(edges), "links")
    # Now every node but the smallest of its component has one link, to that smallest.
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
