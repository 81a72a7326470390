"""Name normalisation and vendor number typing as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vendor number shape for summary metric values: optional '-', optional '$',
# optional spaces, digits or commas, optional '.' and digits, optional '%'.
VENDOR_NUMBER_PATTERN = r"^-?\$?\s*[0-9,]+(\.[0-9]+)?%?$"


def field_key(name: Column) -> Column:
    """Snake-case a statement line item or info key.

    In order: a space between a word character and an upper-then-lower letter
    pair becomes '_'; '_' goes before every upper-then-lower pair that is not
    at the start and does not follow '_'; every other character outside
    A-Z, a-z, 0-9 becomes '_'; then lower-case. 'Total Revenue' and
    'totalRevenue' give total_revenue, 'trailingPE' gives trailingpe.
    """
    s = F.regexp_replace(name, r"(?<=\w) (?=[A-Z][a-z])", "_")
    s = F.regexp_replace(s, r"(?<=[^_])(?=[A-Z][a-z])", "_")
    s = F.regexp_replace(s, r"[^A-Za-z0-9]", "_")
    return F.lower(s)


def metric_key(label: Column) -> Column:
    """Summary metric key: lower-case, runs outside a-z/0-9 to '_', outer '_' trimmed."""
    s = F.regexp_replace(F.lower(label), r"[^a-z0-9]+", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")


def strip_ws(text: Column) -> Column:
    """Trim all outer white space (tabs and newlines too, unlike ``trim``)."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def vendor_value(raw: Column) -> Column:
    """Type a raw summary value: struct(kind, num, text).

    kind is 'null' for '' or '-', 'int' or 'float' when the value has the
    vendor number shape and the rest (after removing '$', ',' and '%') is a
    decimal number, and 'text' otherwise.
    """
    v = strip_ws(raw)
    rest = strip_ws(F.regexp_replace(v, r"[$,%]", ""))
    is_num_shape = v.rlike(VENDOR_NUMBER_PATTERN)
    parses = rest.rlike(r"^-?[0-9]+(\.[0-9]+)?$")
    kind = (F.when(v.isNull() | (v == "") | (v == "-"), F.lit("null"))
            .when(is_num_shape & parses & rest.contains("."), F.lit("float"))
            .when(is_num_shape & parses, F.lit("int"))
            .otherwise(F.lit("text")))
    num = F.when(kind.isin("int", "float"), rest.try_cast("double"))
    text = F.when(kind == "text", v)
    return F.struct(kind.alias("kind"), num.alias("num"), text.alias("text"))
