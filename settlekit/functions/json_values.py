"""Column expressions that read typed values out of JSON text without a Python UDF.

JSON is parsed once into Spark's VARIANT type, which keeps each value's JSON type, so
a quoted number, a bare number, a boolean and a nested object can be told apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer written as an optional sign followed by digits, with no white space.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

_INTEGRAL_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_FLOATING_TYPES = ("DOUBLE", "FLOAT")


def parse(text: Column) -> Column:
    """Text to VARIANT; null for null, empty or broken JSON and for repeated keys."""
    return F.try_parse_json(text)


def ends_as_object(text: Column) -> Column:
    """Whether nothing but white space follows the last closing brace. The parsers stop at
    the end of the first value and don't look at what comes after it."""
    return text.rlike(r"\}[ \t\r\n]*\z")


def field(v: Column, name: str) -> Column:
    """The value under a top-level key as a VARIANT; SQL null when absent or when
    ``v`` is not an object, a VARIANT null when the JSON value is null."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def json_type(v: Column) -> Column:
    """Spark's name for the JSON type of a VARIANT: STRING, BIGINT, DECIMAL(p,s),
    DOUBLE, BOOLEAN, OBJECT<...>, ARRAY<...> or VOID (JSON null)."""
    return F.schema_of_variant(v)


def as_text(v: Column) -> Column:
    """Text of a JSON string (without quotes) or number."""
    return F.try_variant_get(v, "$", "string")


def is_number(t: Column) -> Column:
    return t.isin(*_INTEGRAL_TYPES, *_FLOATING_TYPES) | t.startswith("DECIMAL")


def text_or_number(v: Column) -> Column:
    """Text of a JSON string or number; null for any other JSON type or when absent."""
    t = json_type(v)
    return F.when((t == "STRING") | is_number(t), as_text(v))


def variant_text_or_number(v: Column) -> Column:
    """Like :func:`text_or_number` for a VARIANT column (e.g. a ``from_json`` field)."""
    return text_or_number(v)


def decimal_value(v: Column, dtype: str = "decimal(12,4)") -> Column:
    """A JSON number, or a string that trimmed of surrounding white space is a plain
    decimal number, as a DECIMAL; null for anything else."""
    t = json_type(v)
    txt = F.regexp_replace(as_text(v), r"^\s+|\s+\z", "")
    number_ok = is_number(t) & ~t.isin(*_FLOATING_TYPES)
    float_ok = t.isin(*_FLOATING_TYPES)
    string_ok = (t == "STRING") & txt.rlike(DECIMAL_TEXT)
    return F.when(number_ok | string_ok, txt.try_cast(dtype)).when(
        float_ok, F.try_variant_get(v, "$", "double").try_cast(dtype)
    )


def object_keys(text: Column) -> Column:
    """Top-level keys of a JSON object, or null when the text is not a JSON object."""
    return F.json_object_keys(text)
