"""Outlier detection for mistyped prices, which pass staging but distort price bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.functions.clock import HOUR, floor_time
from tickpulse.operators.joins import broadcast_if_small
from tickpulse.operators.percentiles import ranked_percentile, with_histogram_ranks
from tickpulse.plans.inputs import load_trades
from tickpulse.plans.staging import filter_with_ticker_and_time


def find_price_outliers(
    trades_df: DataFrame,
    low_ratio: float = 0.9,
    high_ratio: float = 1.1,
    min_trades: int = 5,
) -> DataFrame:
    """Return trades priced outside a band around the exact median for their ticker and hour.

    Hours with fewer than ``min_trades`` trades are skipped. Only hours whose minimum or maximum price falls
    outside the band are joined back to their trades.
    """

    def is_outlier(price_col: str) -> Column:
        return ~F.try_divide(price_col, "median_price").between(low_ratio, high_ratio)

    keys = ["ticker", "hour_start"]
    bucketed_df = filter_with_ticker_and_time(trades_df).withColumn(
        "hour_start", floor_time("event_timestamp", HOUR)
    )
    histogram_df = bucketed_df.groupBy(*keys, "price").agg(
        F.count("*").alias("frequency")
    )
    outlier_hours_df = (
        with_histogram_ranks(histogram_df, keys, "price")
        .filter(F.col("group_values") >= min_trades)
        .groupBy(*keys)
        .agg(
            ranked_percentile("price", 0.5).alias("median_price"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
        )
        .filter(is_outlier("low") | is_outlier("high"))
        .select(*keys, "median_price")
    )
    return (
        bucketed_df.join(broadcast_if_small(outlier_hours_df), keys)
        .filter(is_outlier("price"))
        .select("trade_id", "ticker", "event_timestamp", "price", "median_price")
        .withColumn("price_ratio", F.col("price") / F.col("median_price"))
    )


def outlier_price_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trades priced more than 10% away from their ticker's hourly median."""
    return find_price_outliers(load_trades(spark, data_dir))
