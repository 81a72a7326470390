"""Row positions within groups without a one-task window per group.

``row_number()`` over a whole group sorts that group in one task. Here rows
are range-partitioned on ``(group, order...)`` (Spark samples the keys, so a
crowded group is split across many tasks), numbered inside each
``(partition, group)`` slice, and shifted by the count of the group's rows in
earlier partitions; those counts form a table of at most one row per
partition and group.

The numbered rows are written once before they are counted. Range bounds come
from a sample, so planning the exchange twice could cut the rows differently for
the numbering and for the counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equilake.session import materialize


def positions(df: DataFrame, by: Sequence[str], order: Sequence[Column],
              name: str = "position", num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row within its ``by`` group in
    ``order``. ``order`` must make rows unique within a group for the numbering
    to be deterministic (end it with a key column)."""
    by = list(by)
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *[F.col(b) for b in by], *order)
              .withColumn("__pid", F.spark_partition_id()))
    local = Window.partitionBy("__pid", *by).orderBy(*order)
    numbered = materialize(ranged.withColumn("__local", F.row_number().over(local)))
    counts = numbered.groupBy("__pid", *by).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(*by).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", *[F.col(b).alias(f"__o_{b}") for b in by],
                            F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"))
    cond = F.col("__pid") == F.col("__o_pid")
    offsets = offsets.withColumnRenamed("__pid", "__o_pid")
    for b in by:
        cond = cond & F.col(b).eqNullSafe(F.col(f"__o_{b}"))
    return (numbered.join(offsets, cond)
            .withColumn(name, (F.col("__offset") + F.col("__local")).cast("int"))
            .drop("__pid", "__o_pid", "__local", "__offset", *[f"__o_{b}" for b in by]))
