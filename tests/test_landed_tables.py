"""Every landed file is checked, and loads touch only what they change."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from equilake.plans import landing, macro, trades
from equilake.sources.tables import SCHEMAS, SchemaMismatch, read_table


def test_one_drifted_file_among_many_is_refused(spark, tmp_path):
    path = str(tmp_path / "series_catalogue.parquet")
    good = spark.createDataFrame([("S", "Series", "macro", True)], SCHEMAS["series_catalogue"])
    for _ in range(5):
        good.write.mode("append").parquet(path)
    assert read_table(spark, str(tmp_path), "series_catalogue").count() == 5
    good.drop("name").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="name: expected string, found nothing"):
        read_table(spark, str(tmp_path), "series_catalogue")


def test_loads_rewrite_only_years_that_change(spark, tmp_path):
    def land(n, payloads):
        base = str(tmp_path / f"landed{n}")
        rows = [(i, "S", dt.datetime(2025, 2, 1 + i), json.dumps({"observations": [{"date": d, "value": v} for d, v in obs]}))
                for i, obs in payloads]
        spark.createDataFrame(rows, SCHEMAS["macro_payloads"]).write.parquet(f"{base}/macro_payloads.parquet")
        spark.createDataFrame([("S", "Series", "macro", True)], SCHEMAS["series_catalogue"]).write.parquet(
            f"{base}/series_catalogue.parquet")
        found = macro.macro_observations_load_job(spark, base, str(tmp_path / "table"), str(tmp_path / "bad"))
        files = {y: sorted(os.listdir(tmp_path / f"table/year={y}")) for y in (2023, 2024, 2025)}
        return {str(r["date"]): (r["value"], r["versions"]) for r in found.collect()}, files

    old, kept, new = ("2023-05-01", "1"), ("2024-05-01", "2"), ("2025-01-01", "3")
    first, files = land(0, [(1, [old, kept, new]), (2, [kept, new])])
    assert first == {"2023-05-01": (1.0, 1), "2024-05-01": (2.0, 2), "2025-01-01": (3.0, 2)}
    # The first payloads were archived; they still count as versions.
    second, later = land(1, [(3, [("2025-01-01", "4")])])
    assert second == first | {"2025-01-01": (4.0, 3)}
    assert later[2023] == files[2023] and later[2024] == files[2024] and later[2025] != files[2025]
    assert land(2, [(3, [("2025-01-01", "4")]), (1, [old])]) == (second, later)


def table_rows(spark, path):
    found = spark.read.parquet(path)
    return sorted(map(str, found.select(sorted(found.columns)).collect()))


def test_deliveries_end_in_the_same_clean_tables(spark, data_root, tmp_path):
    base, landed, root, once = f"{data_root}/sf0.001", str(tmp_path / "landed"), str(tmp_path / "root"), str(tmp_path / "once")
    for part in range(2):
        for name in SCHEMAS:
            rows = read_table(spark, base, name)
            mine = F.pmod(F.xxhash64(*rows.columns), F.lit(2)) == part
            rows.where(mine).coalesce(1).write.mode("append").parquet(f"{landed}/{name}.parquet")
        report = landing.landed_data_load_job(spark, landed, root).collect()
    whole = landing.landed_data_load_job(spark, base, once).collect()
    assert sorted(report) == sorted(whole) and len(whole) == 8
    for name in SCHEMAS:
        assert table_rows(spark, f"{root}/clean/{name}") == table_rows(spark, f"{once}/clean/{name}"), name
    clean = {r["table_name"]: r["n_clean"] for r in whole}
    assert clean["ticks"] == trades.ticks_ingest(spark, base).count()
    assert clean["macro_payloads"] == macro.macro_observations_load(spark, base).count()
    files = {name: sorted(os.listdir(f"{root}/clean/{name}")) for name in SCHEMAS}
    assert sorted(landing.landed_data_load_job(spark, landed, root).collect()) == sorted(report)
    assert files == {name: sorted(os.listdir(f"{root}/clean/{name}")) for name in SCHEMAS}
