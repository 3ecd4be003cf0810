"""Strict parsing of JSON objects.

Plain ``from_json`` is lenient: it coerces numbers to strings, ignores trailing content and cannot
distinguish a missing key from a null. Parsing each field as a variant preserves the original type and value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructType,
    TimestampType,
)

from tickpulse.functions.columns import ColumnOrName, let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)

# JSON values guaranteed to be valid for each column type: strings without escapes, and numbers that cannot overflow.
_SIMPLE_VALUE_PATTERNS = {
    StringType(): r'"[^"\\\x00-\x1f]*+"',
    IntegerType(): r"-?(?:0|[1-9]\d{0,8}+)",
    DoubleType(): r"-?(?:0|[1-9]\d{0,17}+)(?:\.\d{1,20}+)?",
}


def is_simple_json_object(text: ColumnOrName, schema: StructType) -> Column:
    """Check whether ``text`` is an object with exactly the schema's keys, in order, and null or simple values.

    This is a fast path: matching text is guaranteed to be valid, and one regex match is much cheaper than
    a strict parse.
    """
    field_patterns = (
        f'"{field.name}": ?(?:{_SIMPLE_VALUE_PATTERNS[field.dataType]}|null)'
        for field in schema
    )
    return F.rlike(text, F.lit(r"\A\{" + ", ?".join(field_patterns) + r"\}\z"))


def parse_object_fields(text: ColumnOrName, keys: Sequence[str]) -> Column:
    """Parse ``text`` into a struct with one variant per key, or null unless it is exactly one JSON object.

    Missing keys are null. To detect trailing content, the text is wrapped in an array and followed by a
    sentinel holding its checksum. The sentinel is the second element only if exactly one value precedes it.
    """
    checksum = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit("["),
        text,
        F.lit(f',{{"{keys[0]}":'),
        checksum.cast("string"),
        F.lit("}]"),
    )
    fields_ddl = ", ".join(f"`{key}`: variant" for key in keys)

    def extract_single_object(elements: Column) -> Column:
        return F.when(
            F.get(elements, 1)[keys[0]].try_cast("long") == checksum, F.get(elements, 0)
        )

    return let(
        F.from_json(wrapped_json, f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS),
        extract_single_object,
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 date-time with an offset or Z into a timestamp; return null for any other text."""
    with_seconds = F.regexp_replace(
        F.translate(text, ",", "."), r"(T\d\d:\d\d)(?!:)", "$1:00"
    )
    timestamp = F.coalesce(
        text.try_cast("timestamp"), with_seconds.try_cast("timestamp")
    )
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), timestamp)


def matches_json_type(value: Column, data_type: DataType) -> Column:
    """Check whether a variant has the JSON type expected for ``data_type``."""
    variant_type = F.schema_of_variant(value)
    match data_type:
        case StringType() | TimestampType():
            return variant_type == "STRING"
        case IntegerType():
            return variant_type == "BIGINT"
        case DoubleType():
            return F.substring_index(variant_type, "(", 1).isin(
                "BIGINT", "DECIMAL", "DOUBLE"
            )
    raise TypeError(f"No JSON kind corresponds to {data_type.simpleString()}.")
