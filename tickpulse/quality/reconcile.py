"""Reconciliation checks between datasets that should be consistent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.functions.arithmetic import sum_where
from tickpulse.functions.clock import HOUR, floor_time
from tickpulse.operators.joins import prefilter_by_keys
from tickpulse.plans.staging import IS_IDENTIFIED, filter_priced_trades
from tickpulse.sources.messages import select_accepted, decode_trades
from tickpulse.sources.tables import read_table
from tickpulse.workspace import checkpoint_to_shared_storage


def find_topic_discrepancies(
    messages_df: DataFrame, raw_trades_df: DataFrame
) -> DataFrame:
    """Return trades from the topic that are missing, altered or duplicated in the raw table.

    ``status`` is the first match among ``pending`` (not stored, but first sent after the last load),
    ``lost`` (not stored), ``altered`` (stored with a price and volume that match no message) and
    ``repeated`` (stored more times than it was sent).
    """
    version_keys = ["trade_id", "price", "volume"]
    sent_df = checkpoint_to_shared_storage(
        select_accepted(decode_trades(messages_df))
        .filter(F.isnotnull("trade_id"))
        .groupBy(*version_keys)
        .agg(
            F.count("*").alias("messages"), F.min("appended_at").alias("first_sent_at")
        )
    )
    keyed_trades_df = raw_trades_df.filter(F.isnotnull("trade_id"))
    stored_df = prefilter_by_keys(keyed_trades_df, sent_df, "trade_id").select(
        *version_keys, F.lit(1).alias("table_rows")
    )
    agg_exprs = [
        *(F.zeroifnull(F.sum(name)).alias(name) for name in ("messages", "table_rows")),
        F.min("first_sent_at").alias("first_sent_at"),
    ]
    trade_counts_df = (
        sent_df.unionByName(stored_df, allowMissingColumns=True)
        .groupBy(*version_keys)
        .agg(*agg_exprs)
        .groupBy("trade_id")
        .agg(*agg_exprs, F.bool_or(F.col("messages") == 0).alias("has_unsent_version"))
        .filter(F.col("messages") > 0)
    )
    is_missing = F.col("table_rows") == 0
    last_load_time = raw_trades_df.agg(F.max("ingested_at")).scalar()
    status = (
        F.when(is_missing & (F.col("first_sent_at") > last_load_time), "pending")
        .when(is_missing, "lost")
        .when(F.col("has_unsent_version"), "altered")
        .when(F.col("table_rows") > F.col("messages"), "repeated")
    )
    return trade_counts_df.select(
        "trade_id", "messages", "table_rows", status.alias("status")
    ).filter(F.isnotnull("status"))


def compute_partition_backlog(
    messages_df: DataFrame, raw_trades_df: DataFrame
) -> DataFrame:
    """Summarize each topic partition: offset range, missing offsets and messages sent after the last load."""
    last_load_time = raw_trades_df.agg(F.max("ingested_at")).scalar()
    is_pending = F.col("is_pending")
    return (
        messages_df.withColumn(
            "is_pending", F.coalesce(F.col("appended_at") > last_load_time, F.lit(True))
        )
        .groupBy("log_partition")
        .agg(
            F.count("*").alias("messages"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
            (F.max("log_offset") - F.min("log_offset") + 1 - F.count("*")).alias(
                "missing_offsets"
            ),
            F.count_if(is_pending).alias("pending_messages"),
            F.min(F.when(is_pending, F.col("log_offset"))).alias(
                "first_pending_offset"
            ),
            F.min(F.when(is_pending, F.col("appended_at"))).alias("pending_since"),
        )
    )


def find_bar_activity_gaps(raw_trades_df: DataFrame) -> DataFrame:
    """Return ticker-hours where bars include trades that hourly activity drops for a missing ID or ticker."""
    in_activity = F.expr(IS_IDENTIFIED)
    return (
        filter_priced_trades(raw_trades_df)
        .groupBy("ticker", floor_time("event_timestamp", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("bar_trades"),
            F.count_if(in_activity).alias("activity_trades"),
            F.sum("volume").alias("bar_volume"),
            sum_where(in_activity, "volume").alias("activity_volume"),
        )
        .filter(F.col("bar_trades") != F.col("activity_trades"))
        .withColumn("volume_gap", F.col("bar_volume") - F.col("activity_volume"))
    )


def reconcile_topic_and_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the topic's trades that were lost, altered, duplicated or not yet consumed."""
    messages_df = read_table(spark, data_dir, "trade_messages")
    return find_topic_discrepancies(
        messages_df, read_table(spark, data_dir, "raw_trades")
    )


def topic_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer lag for each topic partition, without reading payloads."""
    messages_df = read_table(spark, data_dir, "trade_messages")
    return compute_partition_backlog(
        messages_df, read_table(spark, data_dir, "raw_trades")
    )


def reconcile_bars_and_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which price bars and the trade activity mart disagree."""
    return find_bar_activity_gaps(read_table(spark, data_dir, "raw_trades"))
