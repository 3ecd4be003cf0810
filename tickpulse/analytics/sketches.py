"""Approximate aggregates using fixed-size sketches, which shuffle a few kilobytes per group at any row count."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickpulse.plans.inputs import load_trades
from tickpulse.plans.staging import filter_with_ticker_and_time

LATENCY_QUANTILES = {
    "p50_latency_ms": 0.5,
    "p95_latency_ms": 0.95,
    "p99_latency_ms": 0.99,
}

_MERGE_FAN_IN = 1024


def estimate_latency_quantiles(trades: DataFrame, sketch_size: int = 2048) -> DataFrame:
    """Estimate latency quantiles per ticker and date using KLL sketches.

    Each ticker also gets an all-time row with a null date. It is built by merging the daily sketches, so
    each trade is sketched once. The default size gives a rank error of about 0.15%.
    """
    quantiles = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit(list(LATENCY_QUANTILES.values()))
    )
    return (
        filter_with_ticker_and_time(trades)
        .filter(F.isnotnull("execution_latency_ms"))
        .groupBy("ticker", "trade_date")
        .agg(
            F.count("*").alias("trades"),
            F.kll_sketch_agg_bigint("execution_latency_ms", sketch_size).alias(
                "sketch"
            ),
        )
        .groupingSets([["ticker", "trade_date"], ["ticker"]], "ticker", "trade_date")
        .agg(
            F.sum("trades").alias("trades"),
            F.kll_merge_agg_bigint("sketch", sketch_size).alias("sketch"),
        )
        .withColumns(
            {
                name: quantiles[index].cast("int")
                for index, name in enumerate(LATENCY_QUANTILES)
            }
        )
        .drop("sketch")
    )


def distinct_traders(
    trades: DataFrame, window_days: int = 3, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct traders per ticker and date, and over the trailing ``window_days``, using HyperLogLog.

    The trailing count merges the daily sketches, so trades are read once. 14 bits give an error of about 0.8%.
    """

    def estimate_cardinality(sketch: Column) -> Column:
        # Union the sketch with itself: an unmerged sketch's estimate depends on input order, a merged one's does not.
        return F.hll_sketch_estimate(F.hll_union(sketch, sketch))

    daily_sketches = (
        filter_with_ticker_and_time(trades)
        .filter(F.isnotnull("trader_id"))
        .groupBy("ticker", "trade_date")
        # Hash the IDs first because the sketch ignores empty strings.
        .agg(
            F.count("*").alias("trades"),
            F.hll_sketch_agg(F.xxhash64("trader_id"), precision_bits).alias("sketch"),
        )
    )
    trailing_window = (
        Window.partitionBy("ticker")
        .orderBy(F.unix_date("trade_date"))
        .rangeBetween(1 - window_days, 0)
    )
    return daily_sketches.withColumn(
        "trailing", F.hll_union_agg("sketch").over(trailing_window)
    ).select(
        "ticker",
        "trade_date",
        "trades",
        estimate_cardinality(F.col("sketch")).alias("traders_1d"),
        estimate_cardinality(F.col("trailing")).alias(f"traders_{window_days}d"),
    )


def find_heavy_hitters(
    trades: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Return every trader with at least ``min_share`` of all trades, and none below ``min_share - max_error``.

    Each task emits one frequent-items sketch, and these are merged in two stages. The sketch never
    underestimates, and overestimates by at most 3.5 times the trade count divided by the sketch size.
    """
    sketch_size = math.ceil(3.5 / max_error)
    # Upper bound on how many traders can reach min_share, even with the worst-case overestimate.
    max_candidates = math.ceil(1 / (min_share - max_error))
    sketch = F.expr(f"approx_top_k_accumulate(trader_id, {sketch_size})")
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {sketch_size}), {max_candidates})"
    )
    return (
        trades.filter(F.isnotnull("trader_id"))
        .groupBy(F.spark_partition_id() % _MERGE_FAN_IN)
        .agg(F.count("*").alias("trades"), sketch.alias("sketch"))
        # Group by a constant so that empty input returns no rows, unlike a global aggregate.
        .groupBy(F.lit(True))
        .agg(top_k.alias("leaders"), F.sum("trades").alias("total_trades"))
        .select(
            F.inline("leaders").alias("trader_id", "estimated_trades"), "total_trades"
        )
        .filter(F.col("estimated_trades") / F.col("total_trades") >= min_share)
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per ticker and day, and for each ticker's whole history."""
    return estimate_latency_quantiles(load_trades(spark, data_dir))


def approx_distinct_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct traders per ticker, daily and over a trailing three-day window."""
    return distinct_traders(load_trades(spark, data_dir))


def approx_heavy_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the traders that account for at least half a percent of all trades, with estimated trade counts."""
    return find_heavy_hitters(load_trades(spark, data_dir))
