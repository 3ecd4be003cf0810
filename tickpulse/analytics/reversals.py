"""Detection of traders who buy and sell the same ticker in quick succession."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickpulse.functions.arithmetic import percent
from tickpulse.functions.clock import (
    MINUTE,
    period_number,
    seconds_between,
    shift_time,
    utc_date,
)
from tickpulse.market import ACTIONS
from tickpulse.operators.joins import broadcast_if_small
from tickpulse.plans.inputs import load_trades
from tickpulse.plans.staging import filter_with_ticker_and_time

_ACCOUNT_KEYS = ["trader_id", "ticker"]
_DAY_KEYS = [*_ACCOUNT_KEYS, "trade_date"]
_SLOT_KEYS = [*_DAY_KEYS, "slot"]


def count_reversals(trades: DataFrame, within_seconds: int = MINUTE) -> DataFrame:
    """Count trades that follow an opposite-side trade within ``within_seconds``, per trader, ticker and date.

    Trades are bucketed into time slots of that length and aggregated to each side's first and last timestamp. Only
    the few slots that contain a reversal are joined back to their trades. Groups without reversals are omitted.
    """

    def follows_side(side: str, timestamp_col: str) -> Column:
        follows_in_slot = F.col(f"first_{side}") <= F.col(timestamp_col)
        return follows_in_slot | (
            seconds_between(f"earlier_{side}", timestamp_col) <= within_seconds
        )

    slotted_trades = (
        filter_with_ticker_and_time(trades)
        .filter(F.isnotnull("trader_id") & F.col("action").isin(*ACTIONS))
        .withColumn("slot", period_number("event_timestamp", within_seconds))
    )
    reversal_slots = _compute_slot_times(slotted_trades, within_seconds).filter(
        follows_side("sell", "first_buy") | follows_side("buy", "first_sell")
    )
    follows_sell = follows_side("sell", "event_timestamp")
    follows_buy = follows_side("buy", "event_timestamp")
    return (
        slotted_trades.join(broadcast_if_small(reversal_slots), _SLOT_KEYS)
        .filter(F.when(F.col("action") == "buy", follows_sell).otherwise(follows_buy))
        .groupBy(*_DAY_KEYS, F.col("day_trades").alias("trades"))
        .agg(F.count("*").alias("reversals"), F.sum("volume").alias("reversed_volume"))
        .withColumn("reversal_pct", percent("reversals", "trades"))
    )


def _compute_slot_times(slotted_trades: DataFrame, within_seconds: int) -> DataFrame:
    """Compute each side's first timestamp in each slot and last timestamp before it, plus the daily trade count.

    The window is partitioned by date, so slots just before midnight are replicated into the next date's partition.
    """
    side_timestamps = {
        side: F.when(F.col("action") == side, F.col("event_timestamp"))
        for side in ACTIONS
    }
    date_window = Window.partitionBy(*_ACCOUNT_KEYS, "shown_on")
    preceding_window = date_window.orderBy("trade_date", "slot").rowsBetween(
        Window.unboundedPreceding, -1
    )
    overlap_end_date = utc_date(
        shift_time(F.greatest(*(f"last_{side}" for side in ACTIONS)), within_seconds)
    )
    is_original_row = F.col("shown_on") == F.col("trade_date")
    return (
        slotted_trades.groupBy(*_SLOT_KEYS)
        .agg(
            F.count("*").alias("trades"),
            *(
                F.min(timestamp).alias(f"first_{side}")
                for side, timestamp in side_timestamps.items()
            ),
            *(
                F.max(timestamp).alias(f"last_{side}")
                for side, timestamp in side_timestamps.items()
            ),
        )
        .withColumn("shown_on", F.explode(F.sequence("trade_date", overlap_end_date)))
        .withColumns(
            {
                f"earlier_{side}": F.max(f"last_{side}").over(preceding_window)
                for side in ACTIONS
            }
        )
        .withColumn(
            "day_trades",
            F.sum(F.when(is_original_row, F.col("trades"))).over(date_window),
        )
        .filter(is_original_row)
        .select(
            *_SLOT_KEYS,
            *(
                f"{prefix}_{side}"
                for prefix in ("first", "earlier")
                for side in ACTIONS
            ),
            "day_trades",
        )
    )


def quick_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find traders who buy and sell a ticker within a minute, which inflates its volume and buy pressure."""
    return count_reversals(load_trades(spark, data_dir))
