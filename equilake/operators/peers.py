"""Nearest neighbours by size within groups, without comparing all pairs.

The nearest rows by size ratio lie next to a row once its group is in order of size. Rows of
equal size are gathered first, of which no more than the first few by name can matter, so a
size that a large part of a group shares is one entry. The ordered entries are cut into
stretches that overlap by as many entries as there are neighbours; each stretch is searched
on its own, so a group of any size is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equilake.functions.ordering import positions

STRETCH = 4096


def nearest_by_size(rows: DataFrame, by: Sequence[str], size: str, name: str, value: str, k: int,
                    stretch: int = STRETCH) -> DataFrame:
    """Add ``peers``: the ``value`` of the ``k`` other rows of the same ``by`` group that are
    nearest in ``size``, nearest first (all, if the group has fewer).

    The distance is the larger size divided by the smaller; ties go to the smaller ``name``,
    which is unique within a group. Sizes are above 0.
    """
    if not 0 < k <= stretch:
        raise ValueError("k must be from 1 to the length of a stretch")
    by = list(by)
    # One more than k of each size, as a row isn't its own neighbour.
    in_name_order = Window.partitionBy(*by, size).orderBy(name)
    first = rows.withColumn("__n", F.row_number().over(in_name_order)).where(F.col("__n") <= k + 1)
    sizes = first.groupBy(*by, size).agg(F.collect_list(F.struct(
        F.col(name).alias("name"), F.col(size).alias("size"), F.col(value).alias("value"))).alias("__same"))
    placed = positions(sizes, by, [F.col(size)], "__at")
    own, rest = F.floor(F.col("__at") / stretch), F.col("__at") % stretch
    copies = F.array_compact(F.array(own, F.when(rest < k, own - 1), F.when(rest >= stretch - k, own + 1)))
    spread = placed.withColumn("__own", own).withColumn("__stretch", F.explode(copies))
    around = Window.partitionBy(*by, "__stretch").orderBy("__at").rowsBetween(-k, k)
    near = (spread.withColumn("__near", F.flatten(F.collect_list("__same").over(around)))
            .where(F.col("__own") == F.col("__stretch")).select(*by, size, "__near"))
    ratio = lambda x: F.greatest(x["size"], F.col(size)) / F.least(x["size"], F.col(size))
    others = F.transform(F.filter("__near", lambda x: x["name"] != F.col(name)),
                         lambda x: F.struct(ratio(x), x["name"], x["value"].alias("value")))
    return (rows.join(near, [*by, size])
            .withColumn("peers", F.transform(F.slice(F.sort_array(others), 1, k), lambda x: x["value"])).drop("__near"))
