"""Typed access to JSON documents held as Spark VARIANT values.

Fields of incoming records change shape (a parameter can be an object, a bare
string or null; a datetime can be an object or a string).  These helpers look
at the JSON type of a field before reading it, so a field of the wrong type
reads as NULL instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.functions.once import computed_once

# The cast alone would read "12:30" as today and "2025" as New Year.
DATE_AND_TIME = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"


def with_parsed(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Add ``name``: the VARIANT of JSON ``text``, parsed once per row.

    NULL for invalid JSON, duplicate keys, NaN or Infinity. The parser stops after the first
    value and ignores text after it. So the text is parsed as the first element of a list whose second
    is a hash of the text: only if nothing but the value stands before it does that hash come second.
    """
    end = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), end.cast("string"), F.lit("]")))
    both = computed_once(df, {"_pair": pair, "_end": end})
    alone = F.try_variant_get("_pair", "$[1]", "bigint") == F.col("_end")
    return both.withColumn(name, F.when(alone, F.try_variant_get("_pair", "$[0]", "variant"))).drop("_pair", "_end")


def field(doc: Column, path: str) -> Column:
    """The VARIANT at ``path`` ('$.a.b'); SQL NULL when absent, variant null when JSON null."""
    return F.try_variant_get(doc, path, "variant")


def kind(value: Column) -> Column:
    """The JSON type name of a VARIANT: OBJECT<...>, ARRAY<...>, STRING, BIGINT, DECIMAL(p,s), VOID..."""
    return F.schema_of_variant(value)


def is_object(value: Column) -> Column:
    """True when the VARIANT holds a JSON object (an empty one included)."""
    return F.coalesce(kind(value).startswith("OBJECT"), F.lit(False))


def is_null_value(value: Column) -> Column:
    """True when the VARIANT is present and holds JSON null."""
    return F.coalesce(kind(value) == F.lit("VOID"), F.lit(False))


def is_string(value: Column) -> Column:
    return F.coalesce(kind(value) == F.lit("STRING"), F.lit(False))


def is_number(value: Column) -> Column:
    k = kind(value)
    return F.coalesce(
        k.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | k.startswith("DECIMAL"),
        F.lit(False),
    )


def is_integral(value: Column) -> Column:
    k = kind(value)
    return F.coalesce(
        k.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | (k.startswith("DECIMAL") & k.endswith(",0)")),
        F.lit(False),
    )


def as_long(value: Column) -> Column:
    """A JSON integer as bigint; NULL for any other JSON type."""
    return F.when(is_integral(value), F.try_variant_get(value, "$", "bigint"))


def as_double(value: Column) -> Column:
    """A JSON number as double; NULL for any other JSON type."""
    return F.when(is_number(value), F.try_variant_get(value, "$", "double"))


def as_string(value: Column) -> Column:
    """A JSON string's text; NULL for any other JSON type."""
    return F.when(is_string(value), F.try_variant_get(value, "$", "string"))


def as_instant(value: Column) -> Column:
    """A JSON string holding a full date and time, as a timestamp; NULL for anything else."""
    text = as_string(value)
    return F.when(text.rlike(DATE_AND_TIME), text.try_cast("timestamp"))


def scalar_text(value: Column) -> Column:
    """JSON text of a VARIANT; strings give their unquoted text."""
    return F.when(is_string(value), as_string(value)).otherwise(F.to_json(value))


def from_string(text: Column) -> Column:
    """A VARIANT holding the JSON string ``text``."""
    return F.try_variant_get(F.parse_json(F.to_json(F.struct(text.alias("v")))), "$.v", "variant")


def from_long(number: Column) -> Column:
    """A VARIANT holding the JSON integer ``number``."""
    return F.parse_json(number.cast("string"))
