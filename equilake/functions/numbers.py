"""Numeric column helpers: NaN handling, signed division, UTC dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POS_INF = float("inf")
NEG_INF = float("-inf")

# A decimal number: optional sign, digits with an optional fraction (or a
# leading-dot fraction), optional exponent. Used before any cast so Spark's
# lenient casts ('12d', '0x1p3', 'Infinity') never turn text into numbers.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def nan_to_null(col: Column) -> Column:
    """NaN becomes NULL; every other value, infinities included, is kept."""
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def nans_to_nulls(df: DataFrame, columns) -> DataFrame:
    """Replace NaN by NULL in the given double columns, keeping column order."""
    cols = set(columns)
    return df.select(*[nan_to_null(F.col(c)).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def signed_ratio(num: Column, den: Column, on_zero: str = "inf") -> Column:
    """``num / den`` where a non-zero number over zero is +/-infinity by the
    numerator's sign (``on_zero='null'`` makes it NULL instead) and 0/0 (or any
    NaN result) is NULL."""
    if on_zero not in ("inf", "null"):
        raise ValueError("on_zero must be 'inf' or 'null'")
    q = F.when(den != 0, F.try_divide(num, den))
    over_zero = (F.when(num > 0, F.lit(POS_INF)).when(num < 0, F.lit(NEG_INF))
                 if on_zero == "inf" else F.lit(None).cast("double"))
    q = (F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
         .when(den == 0, over_zero)
         .otherwise(q))
    return nan_to_null(q)


def parse_decimal(text: Column) -> Column:
    """The double value of ``text`` when it is a plain decimal number, else NULL."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def is_finite(col: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(POS_INF))


def scalar_join(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame to every row of ``df``.

    The one-row side is broadcast (its size is one row by construction); the
    join is an equality on a constant key, so no cartesian product is planned.
    """
    key = "__scalar_key"
    return (df.withColumn(key, F.lit(1))
            .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key)
            .drop(key))


def correlation(a: str, b: str) -> Column:
    """Pearson correlation of two columns as an aggregate, NULL where either never changes.

    Spark's own ``corr`` raises for such groups in ANSI mode.
    """
    varied = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    return F.when(varied, F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b)))
