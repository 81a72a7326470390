"""Declared schemas of the landed tables and a reader that enforces them.

Reading with a declared schema means a file whose column types drift fails the
scan instead of silently changing downstream types, and Spark never has to
infer anything from the files' footers beyond what it projects.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equilake.session import materialize

_D = T.DoubleType()
_S = T.StringType()
_L = T.LongType()
_TS = T.TimestampType()

FUNDAMENTALS = T.StructType([
    T.StructField("ticker", _S), T.StructField("snapshot_date", T.DateType()),
    T.StructField("company", _S), T.StructField("sector", _S),
    T.StructField("sector_key", _S), T.StructField("industry", _S),
    T.StructField("country", _S),
    *[T.StructField(c, _D) for c in (
        "market_cap", "debt_eq", "eps_growth_5y", "roa", "p_fcf", "current_price",
        "trailing_eps", "book_value", "earnings_growth", "ebit", "enterprise_value",
        "working_capital", "net_tangible_assets")],
])

FUNDAMENTALS_DOUBLES = [f.name for f in FUNDAMENTALS.fields if isinstance(f.dataType, T.DoubleType)]

RAW_PAGES = T.StructType([
    T.StructField("page_id", _L), T.StructField("url", _S), T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", _TS), T.StructField("snapshot_date", T.DateType()),
    T.StructField("html", _S),
])

MACRO_PAYLOADS = T.StructType([
    T.StructField("payload_id", _L), T.StructField("series_id", _S),
    T.StructField("fetched_at", _TS), T.StructField("body", _S),
])

SERIES_CATALOGUE = T.StructType([
    T.StructField("series_id", _S), T.StructField("name", _S),
    T.StructField("source", _S), T.StructField("is_default", T.BooleanType()),
])

STATEMENT_ITEMS = T.StructType([
    T.StructField("ticker", _S), T.StructField("statement", _S),
    T.StructField("period_end", T.DateType()), T.StructField("item", _S),
    T.StructField("value", _D), T.StructField("fetched_at", _TS),
])

COMPANY_INFO = T.StructType([
    T.StructField("ticker", _S), T.StructField("fetched_at", _TS), T.StructField("info", _S),
])

TICKS = T.StructType([
    T.StructField("trade_id", _L), T.StructField("symbol", _S), T.StructField("ts", _TS),
    T.StructField("price", _D), T.StructField("size", _L), T.StructField("venue", _S),
    T.StructField("received_at", _TS),
])

PRICE_BARS = T.StructType([
    T.StructField("symbol", _S), T.StructField("bar_start", T.DateType()),
    T.StructField("open", _D), T.StructField("high", _D), T.StructField("low", _D),
    T.StructField("close", _D), T.StructField("volume", _L),
])

FOOTERS_AT_ONCE = 16

SCHEMAS = {
    "fundamentals": FUNDAMENTALS,
    "raw_pages": RAW_PAGES,
    "macro_payloads": MACRO_PAYLOADS,
    "series_catalogue": SERIES_CATALOGUE,
    "statement_items": STATEMENT_ITEMS,
    "company_info": COMPANY_INFO,
    "ticks": TICKS,
    "price_bars": PRICE_BARS,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of landed table ``name`` below ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


class SchemaMismatch(ValueError):
    """Landed files whose columns do not match the declared schema."""


def check_schema(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Reject a table if any of its files lacks a declared column or holds it with another type.

    Spark reads the footer of one file for each schema, several at a time; no data is read.
    Extra columns are allowed (they are never projected); a missing column would otherwise
    read as all NULL.
    """
    def problems(file: str) -> list[str]:
        found = {f.name: f.dataType for f in spark.read.parquet(file).schema.fields}
        return [f"{file}: {f.name}: expected {f.dataType.simpleString()}, found "
                f"{found[f.name].simpleString() if f.name in found else 'nothing'}"
                for f in declared.fields if found.get(f.name) != f.dataType]

    files = spark.read.schema(declared).parquet(path).inputFiles()
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        wrong = [p for found in pool.map(inheritable_thread_target(spark)(problems), files) for p in found]
    if wrong:
        raise SchemaMismatch("; ".join(wrong))


def read_table(spark: SparkSession, base_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read landed table ``name`` from ``base_dir`` with its declared schema,
    first rejecting files that do not match it (``check=False`` skips that)."""
    path = table_path(base_dir, name)
    if check:
        check_schema(spark, path, SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def among(column: Column, values: list) -> Column:
    """True where ``column`` is one of ``values``, among which may be NULL."""
    return column.isin([v for v in values if v is not None]) | (column.isNull() if None in values else F.lit(False))


def path_exists(spark: SparkSession, path: str) -> bool:
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location)


def upsert(rows: DataFrame, path: str, partition: str, combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Fold ``rows`` into the table at ``path`` and return a reader of it.

    ``combine`` reduces stored and new rows to one per key, which lies in one partition. Only
    partitions that ``rows`` fall into are read, and only those where a row changes are
    written. Rows whose landed files are gone stay in the table, and a second run over the
    same files writes nothing. Spark stages new partitions beside the old ones and swaps them
    in when all are written, so the table can be read while it is being replaced.
    """
    spark = rows.sparkSession
    if path_exists(spark, path):
        rows = materialize(rows)
        parts = lambda df: [r[0] for r in df.select(partition).distinct().collect()]
        stored = spark.read.schema(rows.schema).parquet(path).where(among(F.col(partition), parts(rows)))
        merged = materialize(combine(stored.unionByName(rows)))
        rows = merged.where(among(F.col(partition), parts(merged.subtract(stored.select(merged.columns)))))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))
    return spark.read.schema(rows.schema).parquet(path)
