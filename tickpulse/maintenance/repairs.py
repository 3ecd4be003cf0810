"""Recovery of trades from messages rejected during ingestion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampType

from tickpulse.functions.strict_json import (
    matches_json_type,
    parse_iso_timestamp,
    parse_object_fields,
)
from tickpulse.schemas import MESSAGE_POSITION, TRADE_EVENT
from tickpulse.sources.messages import decode_trades, select_rejected
from tickpulse.sources.tables import rebalance_for_write, read_table, overwrite_table
from tickpulse.workspace import resolve_job_folder

# A trade missing any of these fields is unusable by downstream models.
REQUIRED_FIELDS = ("trade_id", "ticker", "price", "volume", "event_timestamp")

_DECIMAL_PATTERN = r"\A-?\d+(\.\d+)?([eE][+-]?\d{1,2})?\z"


def _coerce_variant(variant: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``, returning null if the conversion is invalid or ambiguous."""
    text = variant.try_cast("string")
    match data_type:
        case StringType():
            return F.when(matches_json_type(variant, data_type), text)
        case TimestampType():
            return parse_iso_timestamp(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(data_type))


def repaired_trades(rejects: DataFrame) -> DataFrame:
    """Recover trades from quarantined messages, keeping each message's position and rejection reason.

    Quoted numbers are cast to numbers. Other invalid or missing values become null; nothing is imputed.
    Messages that still lack a required field are dropped.
    """
    metadata_columns = [*MESSAGE_POSITION.names, "reason", "field_name"]
    parsed = rejects.select(
        *metadata_columns,
        F.inline(F.array(parse_object_fields("payload", TRADE_EVENT.names))),
    )
    coerced_columns = {
        field.name: _coerce_variant(F.col(field.name), field.dataType)
        for field in TRADE_EVENT
    }
    return parsed.withColumns(coerced_columns).dropna(subset=REQUIRED_FIELDS)


def repair_rejected_messages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the trades recovered from rejected messages to a table that is ready for replay."""
    rejects = select_rejected(
        decode_trades(read_table(spark, data_dir, "trade_messages"))
    )
    return overwrite_table(
        rebalance_for_write(repaired_trades(rejects)),
        resolve_job_folder(spark, folder),
        "repaired_trades",
    )
