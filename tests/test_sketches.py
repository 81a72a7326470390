"""Percentile sketch error, exact quartiles and medians, distinct counts, heavy hitters."""

import numpy as np
from pyspark.sql import functions as F

from equilake.operators import sketches


def _skewed(spark, n=3000):
    # A third of the rows share one value; the rest spread with ties.
    rng = np.random.default_rng(7)
    vals = [5.0 if i % 3 == 0 else float(rng.integers(-50, 50)) for i in range(n)]
    rows = [(i, "a" if i % 4 else "b", v if i % 97 else None) for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "id int, g string, v double")


def test_percentile_sketch_within_bound(spark):
    df = _skewed(spark)
    got = sketches.approx_percentile_rank(df, "v", ["g"], "p").toPandas()
    for g, part in got.groupby("g"):
        v = part.v.dropna().values
        for row in part.itertuples():
            if np.isnan(row.v):
                assert np.isnan(row.p)
                continue
            exact = ((v < row.v).sum() + (v == row.v).sum() / 2) / len(v)
            assert abs(exact - row.p) <= 0.01


def test_quartiles_and_medians_exact(spark):
    df = _skewed(spark).where(F.col("v").isNotNull())
    q = {r.g: r for r in sketches.quartiles(df, "v", ["g"]).collect()}
    m = {r.g: r.median for r in sketches.medians(df, "v", ["g"]).collect()}
    pdf = df.toPandas()
    for g, part in pdf.groupby("g"):
        v = np.sort(part.v.values)
        n = len(v)
        for x, got in ((25, q[g].q25), (50, q[g].q50), (75, q[g].q75)):
            assert got == v[max(1, int(np.floor(n * x / 100 + 0.5))) - 1]
        assert m[g] == np.median(v)
        assert q[g].n == n


def test_distinct_and_heavy_hitters(spark):
    rows = [(i % 5, f"s{i % 40}" if i % 3 else "hot") for i in range(4000)]
    df = spark.createDataFrame(rows, "d int, sym string")
    est = {r.d: r.k for r in sketches.approx_distinct(df, "sym", ["d"], "k").collect()}
    exact = df.groupBy("d").agg(F.countDistinct("sym").alias("k")).collect()
    for r in exact:
        assert abs(est[r.d] - r.k) <= np.ceil(0.02 * r.k)
    heavy = {r.sym: r.share for r in sketches.heavy_hitters(df, "sym", 0.02).collect()}
    assert abs(heavy["hot"] - 1334 / 4000) < 1e-12
    assert all(s >= 0.02 for s in heavy.values())
