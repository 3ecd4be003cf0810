"""Merge and compaction jobs for the raw trades table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.functions.clock import utc_date
from tickpulse.operators.versions import select_first_version, select_last_version
from tickpulse.schemas import MESSAGE_POSITION, RAW_TRADES, TRADE_EVENT
from tickpulse.sources.append_table import AppendOnlyTable
from tickpulse.sources.messages import (
    select_accepted,
    decode_trades,
    select_rejected,
    clear_accepted_payloads,
)
from tickpulse.sources.partitioned_table import PartitionedTable
from tickpulse.sources.tables import (
    rebalance_for_write,
    read_table,
    overwrite_table,
    with_ingested_at,
)
from tickpulse.streaming.ingest import open_quarantine_table
from tickpulse.streaming.working_copy import sync_working_copy
from tickpulse.workspace import cached, resolve_job_folder


def merge_messages(
    messages: DataFrame, trades: AppendOnlyTable, quarantine: AppendOnlyTable
) -> DataFrame:
    """Insert the earliest message for each new trade id, and return the inserted rows.

    Invalid messages and those without a trade id are quarantined. Both writes skip existing rows,
    so the merge is idempotent and safe to retry after a crash.
    """
    reason = F.coalesce("reason", F.when(F.isnull("trade_id"), "no_trade_id"))
    decoded = clear_accepted_payloads(
        decode_trades(messages).withColumn("reason", reason)
    )
    with cached(decoded):
        quarantine.append_missing(select_rejected(decoded), MESSAGE_POSITION.names)
        log_order = ["appended_at", *MESSAGE_POSITION.names]
        deduplicated = select_first_version(
            select_accepted(decoded), "trade_id", log_order, TRADE_EVENT.names
        )
        return trades.append_missing(with_ingested_at(deduplicated), ["trade_id"])


def get_latest_trades(raw_trades: DataFrame) -> DataFrame:
    """Return the last ingested version for each non-null trade id, adding ``copies`` and ``trade_date``."""
    trades_with_id = raw_trades.filter(F.isnotnull("trade_id"))
    latest = select_last_version(
        trades_with_id,
        "trade_id",
        ["ingested_at"],
        RAW_TRADES.names,
        copies=F.count("*"),
    )
    return latest.withColumn("trade_date", utc_date("event_timestamp"))


def merge_topic_into_trades(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge the topic into a copy of the raw trades table by trade id, so that replays add no duplicates."""
    folder = resolve_job_folder(spark, folder)
    trades = sync_working_copy(spark, data_dir, "raw_trades", folder)
    return merge_messages(
        read_table(spark, data_dir, "trade_messages"),
        trades,
        open_quarantine_table(spark, folder),
    )


def compact_raw_trades(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the latest version of each trade, partitioned by date. Rows without an id go to a separate table."""
    folder = resolve_job_folder(spark, folder)
    raw_trades = read_table(spark, data_dir, "raw_trades")
    overwrite_table(
        rebalance_for_write(raw_trades.filter(F.isnull("trade_id"))),
        folder,
        "trades_without_id",
    )
    latest = get_latest_trades(raw_trades)
    table = PartitionedTable(
        spark, f"{folder}/compacted_trades", latest.schema.toDDL(), "trade_date"
    )
    # Rebalance for evenly sized files: it coalesces small date partitions and splits skewed ones.
    table.overwrite(latest.hint("rebalance", "trade_date"))
    return table.read()
