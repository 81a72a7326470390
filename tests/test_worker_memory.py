"""Steps over long texts keep little in a Python worker, on texts made up for these tests."""

from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from equilake.operators import crawl
from equilake.session import BATCH_SETTING
from equilake.sources.tables import RAW_PAGES


@pytest.fixture
def own_batches(spark):
    """The session as it is before any step has asked for small batches."""
    before = spark.conf.get(BATCH_SETTING, None)
    spark.conf.unset(BATCH_SETTING)
    yield
    if before is not None:
        spark.conf.set(BATCH_SETTING, before)


def _largest_batch(texts):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.nbytes]})

    return texts.mapInArrow(sizes, "n bigint").agg(F.max("n")).first()[0]


def test_a_given_batch_size_stays(spark, own_batches):
    spark.conf.set(BATCH_SETTING, "1m")
    crawl.parse_pages(spark.createDataFrame([(1, "u", 200, datetime(2025, 1, 1), date(2025, 1, 1), "")], RAW_PAGES))
    assert spark.conf.get(BATCH_SETTING) == "1m"
