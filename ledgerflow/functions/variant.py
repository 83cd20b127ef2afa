"""Helpers over Spark's VARIANT type for loosely typed JSON payloads.

Payload fields are read with ``try_variant_get`` so that a value of the wrong
JSON type never fails a job: it reads as null in the target type, while
``json_kind`` still tells "missing" apart from "JSON null" and from "present
with another type". All of it runs inside the JVM; no Python UDF is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import clean_text

#: Holds any storable amount, and what such amounts add up to, with more decimals than are stored.
EXACT = "decimal(37,10)"
#: Holds amounts below a thousand million with every decimal that a sender's floating-point number can have.
FINE = "decimal(37,28)"


def with_parsed(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Adds ``name``: the VARIANT of JSON ``text``, null if malformed, with a repeated key, or followed by more text.

    The parser ignores what follows the first value. So the text is parsed as
    the first of two elements, and the second, its checksum, must come next.
    """
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(","), mark.cast("string"), F.lit("]")))
    whole = get(F.col("_pair"), "$[1]", "bigint") == mark
    return rows.withColumn("_pair", pair).withColumn(name, F.when(whole, get(F.col("_pair"), "$[0]"))).drop("_pair")


def get(v: Column, path: str, type_: str = "variant") -> Column:
    """Value at a JSON path converted to ``type_``, null if absent or not convertible."""
    return F.try_variant_get(v, path, type_)


def field(obj: Column, name: str) -> Column:
    """A top-level field of a JSON object as VARIANT (SQL null when absent)."""
    return F.try_variant_get(obj, f"$.{name}", "variant")


def json_kind(v: Column) -> Column:
    """JSON type of a value: missing, null, string, boolean, integer, number, object or array.

    Integral decimals (such as 12.0) count as integers, the way JSON numbers
    are compared in JavaScript. Compute it once per field and pass it to the
    helpers below, which take ``(value, kind)`` pairs.
    """
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit("missing"))
        .when(s == "VOID", F.lit("null"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .when(s.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.lit("integer"))
        .when(s.rlike(r"^DECIMAL\(\d+,0\)$"), F.lit("integer"))
        .otherwise(F.lit("number"))
    )


def is_present(k: Column) -> Column:
    """Field present with a non-null JSON value (JavaScript ``v != null``)."""
    return ~k.isin("missing", "null")


def is_falsy(v: Column, k: Column) -> Column:
    """JavaScript falsiness of a JSON value: absent, null, '', 0 or false."""
    return (
        k.isin("missing", "null")
        | ((k == "string") & (get(v, "$", "string") == ""))
        | (k.isin("integer", "number") & (get(v, "$", "double") == 0))
        | ((k == "boolean") & ~get(v, "$", "boolean"))
    )


def as_string(v: Column, k: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(k == "string", get(v, "$", "string"))


def as_text(v: Column, k: Column) -> Column:
    """Any scalar rendered as text (numbers and booleans included), null for absent or null."""
    return F.when(is_present(k), get(v, "$", "string"))


def clean_string(v: Column, k: Column) -> Column:
    """A JSON string trimmed of Unicode white space, blank or non-string as null."""
    return clean_text(as_string(v, k))


def as_decimal(v: Column, precision: int = 19, scale: int = 4) -> Column:
    """A number or numeric string as an exact decimal; null if absent, non-numeric or overflowing."""
    return get(v, "$", f"decimal({precision},{scale})")


def number_only(v: Column) -> Column:
    """The value unless it is a boolean, which would read as 0 or 1."""
    return F.when(F.schema_of_variant(v) != "BOOLEAN", v)


def as_long(v: Column) -> Column:
    """An integral number or numeric string as bigint; null otherwise (fractions included)."""
    return _integral(v, "bigint")


def _integral(v: Column, type_: str) -> Column:
    d = get(v, "$", "decimal(38,6)")
    return F.when(d == F.floor(d), d.try_cast(type_))


def as_int(v: Column) -> Column:
    return _integral(v, "int")


def converts(k: Column, converted: Column) -> Column:
    """True when an absent or null value stays null, or a present one converted."""
    return ~is_present(k) | converted.isNotNull()


def iso_date(text: Column) -> Column:
    """Date of an ISO-8601 date or timestamp string, null if the text is not one."""
    t = F.trim(text)
    ok = t.rlike(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?$")
    return F.when(ok, F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))
