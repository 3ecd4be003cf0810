"""The trade message format: one JSON object per trade, with the columns of ``TRADE_EVENT`` as keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickpulse.functions.clock import MICROS_PER_SECOND
from tickpulse.functions.columns import let
from tickpulse.functions.strict_json import (
    matches_json_type,
    is_simple_json_object,
    parse_iso_timestamp,
    parse_object_fields,
)
from tickpulse.schemas import REJECTED_MESSAGES, TRADE_EVENT

# Payload schema: the trade columns, with the event timestamp serialized as a string.
WIRE_FORMAT = StructType(
    [*TRADE_EVENT.fields[:-1], StructField("event_timestamp", StringType())]
)


def decode_trades(messages_df: DataFrame) -> DataFrame:
    """Parse each payload into typed trade columns, setting ``reason`` and ``field_name`` on invalid messages.

    A message is valid if its payload is a JSON object with every trade column as a key and each value is null
    or matches its column's type. Otherwise ``reason`` is the first of ``not_object``, ``missing_key`` and
    ``bad_value`` that applies, and ``field_name`` is the first offending column. Values are not normalized,
    and extra keys are ignored.
    """
    # The two generators block predicate pushdown, so downstream filters never make Spark re-parse a payload.
    parsed_df = messages_df.select(
        "*", F.inline(F.array(F.from_json("payload", WIRE_FORMAT)))
    )
    typed_df = parsed_df.withColumn(
        "event_timestamp", parse_iso_timestamp(F.col("event_timestamp"))
    )
    passes_fast_check = F.isnotnull("event_timestamp") & is_simple_json_object(
        "payload", WIRE_FORMAT
    )
    validation_error = F.when(
        ~passes_fast_check,
        let(parse_object_fields("payload", TRADE_EVENT.names), _first_validation_error),
    )
    return typed_df.select("*", F.inline(F.array(validation_error)))


def _first_validation_error(sent: Column) -> Column:
    """Validate the raw fields and parsed columns, returning a ``(reason, field_name)`` struct, or null if valid."""

    def build_error(reason: str, field_name: str | None = None) -> Column:
        return F.struct(
            F.lit(reason).alias("reason"), F.lit(field_name).alias("field_name")
        )

    def is_valid(field: StructField) -> Column:
        value = sent[field.name]
        return F.is_variant_null(value) | (
            F.isnotnull(field.name) & matches_json_type(value, field.dataType)
        )

    return F.coalesce(
        F.when(sent.isNull(), build_error("not_object")),
        *(
            F.when(sent[name].isNull(), build_error("missing_key", name))
            for name in TRADE_EVENT.names
        ),
        *(
            F.when(~is_valid(field), build_error("bad_value", field.name))
            for field in TRADE_EVENT
        ),
    )


def select_accepted(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter(F.isnull("reason")).drop("reason", "field_name", "payload")


def select_rejected(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter(F.isnotnull("reason")).select(*REJECTED_MESSAGES.names)


def clear_accepted_payloads(decoded_df: DataFrame) -> DataFrame:
    """Null out valid messages' payloads, which dominate a cached batch's size. Only quarantined rows need theirs."""
    return decoded_df.withColumn(
        "payload", F.when(F.isnotnull("reason"), F.col("payload"))
    )


def encode_trade() -> Column:
    """Serialize a trade row to JSON with all keys in schema order, explicit nulls and a UTC timestamp."""

    def serialize(timestamp_format: str) -> Column:
        options = {
            "ignoreNullFields": "false",
            "timeZone": "UTC",
            "timestampFormat": timestamp_format,
        }
        return F.to_json(F.struct(*TRADE_EVENT.names), options)

    has_fractional_seconds = F.unix_micros("event_timestamp") % MICROS_PER_SECOND != 0
    return F.when(
        has_fractional_seconds, serialize("yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
    ).otherwise(serialize("yyyy-MM-dd'T'HH:mm:ssxxx"))
