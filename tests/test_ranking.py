"""Average ranks: tie averaging, null handling, group scopes, scale form = window form."""

import math

import pytest
from pyspark.sql import functions as F

from equilake.functions.ranking import RankSpec, average_rank, average_ranks


def _ranks(spark, values, ascending, method, by=None):
    rows = [(i, "g" if by is None else by[i], v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id int, grp string, v double")
    out = average_rank(df, [RankSpec("v", "r", ascending)], by=["grp"], method=method)
    return [r["r"] for r in out.orderBy("id").collect()]


@pytest.mark.parametrize("method", ["distributed", "window"])
def test_descending_ties_and_nulls(spark, method):
    assert _ranks(spark, [10.0, 10.0, 5.0, None, 1.0], False, method) == [1.5, 1.5, 3.0, None, 4.0]


@pytest.mark.parametrize("method", ["distributed", "window"])
def test_infinities_sort_beyond_finite(spark, method):
    r = _ranks(spark, [float("inf"), 1.0, float("-inf"), 0.0], False, method)
    assert r == [1.0, 2.0, 4.0, 3.0]


@pytest.mark.parametrize("method", ["distributed", "window"])
def test_nan_and_null_group_get_null_rank(spark, method):
    r = _ranks(spark, [1.0, float("nan"), 2.0], True, method, by=["a", "a", None])
    assert r[0] == 1.0 and r[1] is None and r[2] is None


def test_rank_sum_law_and_methods_agree(spark):
    # Many ties and a crowded value, spread over several groups.
    rows = [(i, f"g{i % 3}", float((i * 7) % 11) if i % 13 else None) for i in range(600)]
    rows += [(1000 + i, "g0", 5.0) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, grp string, v double")
    specs = [RankSpec("v", "r_desc", False), RankSpec("v", "r_asc", True)]
    a = average_rank(df, specs, ["grp"], method="distributed", buckets=4).orderBy("id").collect()
    b = average_rank(df, specs, ["grp"], method="window").orderBy("id").collect()
    assert [(x.r_desc, x.r_asc) for x in a] == [(x.r_desc, x.r_asc) for x in b]
    sums = (average_rank(df, specs, ["grp"]).where(F.col("v").isNotNull())
            .groupBy("grp").agg(F.count("*").alias("n"), F.sum("r_asc").alias("s")).collect())
    for row in sums:
        assert math.isclose(row.s, row.n * (row.n + 1) / 2)


def test_two_scopes_share_one_pipeline(spark):
    df = spark.createDataFrame([("a", "x", 3.0), ("b", "x", 1.0), ("c", "y", 2.0), ("d", None, 4.0)],
                               "t string, s string, v double")
    out = average_ranks(df, [([RankSpec("v", "overall", False)], []),
                             ([RankSpec("v", "in_s", False)], ["s"])]).orderBy("t").collect()
    assert [(r.overall, r.in_s) for r in out] == [(2.0, 1.0), (4.0, 2.0), (3.0, 1.0), (1.0, None)]


def test_result_independent_of_partitioning(spark):
    rows = [(i, "g", float(i % 17)) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, grp string, v double")
    spec = [RankSpec("v", "r", True)]
    a = average_rank(df.repartition(1), spec, ["grp"]).orderBy("id").collect()
    b = average_rank(df.repartition(13), spec, ["grp"]).orderBy("id").collect()
    assert [x.r for x in a] == [x.r for x in b]


def test_distributed_positions_match_row_number(spark):
    from pyspark.sql import Window

    from equilake.functions.ordering import positions
    # One crowded group and a few small ones, with ties broken by the key.
    rows = [(i, "big" if i % 5 else f"g{i % 3}", float(i % 7)) for i in range(700)]
    df = spark.createDataFrame(rows, "id int, grp string, v double")
    order = [F.col("v").desc(), F.col("id")]
    got = positions(df, ["grp"], order, num_partitions=7).select("id", "position")
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("grp").orderBy(*order)))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select("id", "position").collect()))
