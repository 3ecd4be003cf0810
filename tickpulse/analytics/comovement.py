"""Return correlations between tickers, and groups of correlated tickers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.functions.clock import HOUR, period_number
from tickpulse.operators.bars import with_offset_values
from tickpulse.operators.components import find_connected_components
from tickpulse.operators.correlations import pairwise_correlations
from tickpulse.plans.inputs import load_closes
from tickpulse.workspace import checkpoint_to_shared_storage


def compute_hourly_returns(hourly_closes: DataFrame) -> DataFrame:
    """Compute each hourly bar's ``log_return`` from the previous clock hour, or null if that hour had no trades."""
    closes = with_offset_values(
        hourly_closes, previous=("close", -HOUR), close=("close", 0)
    ).filter(F.isnotnull("close"))
    return closes.select(
        "ticker",
        "bar_timestamp",
        F.log(F.col("close") / F.col("previous")).alias("log_return"),
    )


def compute_return_correlations(
    returns: DataFrame, min_shared_hours: int = 5
) -> DataFrame:
    """Compute the correlation of each ticker pair over the hours in which both have a return."""
    series = returns.filter(F.isnotnull("log_return")).select(
        F.col("ticker").alias("name"),
        period_number("bar_timestamp", HOUR).alias("step"),
        F.col("log_return").alias("value"),
    )
    return pairwise_correlations(series, min_shared_hours).toDF(
        "ticker_a", "ticker_b", "shared_hours", "correlation"
    )


def find_correlated_groups(
    returns: DataFrame, min_correlation: float = 0.7, min_shared_hours: int = 6
) -> DataFrame:
    """Group tickers into connected components of strongly correlated pairs, each labelled by its minimum ticker."""
    correlated_pairs = compute_return_correlations(returns, min_shared_hours).filter(
        F.col("correlation") >= min_correlation
    )
    edges = checkpoint_to_shared_storage(
        correlated_pairs.select("ticker_a", "ticker_b")
    )
    endpoints = edges.select(
        F.explode(F.array("ticker_a", "ticker_b")).alias("ticker"),
        F.lit(1).alias("links"),
    )
    members = (
        endpoints.unionByName(returns.select("ticker", F.lit(0).alias("links")))
        .unionByName(
            find_connected_components(edges).toDF("ticker", "root"),
            allowMissingColumns=True,
        )
        .groupBy("ticker")
        .agg(
            F.coalesce(F.min("root"), "ticker").alias("group_ticker"),
            F.sum("links").alias("links"),
        )
    )
    group_sizes = members.groupBy("group_ticker").agg(F.count("*").alias("group_size"))
    return members.join(group_sizes, "group_ticker").select(
        "ticker", "group_ticker", "group_size", "links"
    )


def _load_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint_to_shared_storage(
        compute_hourly_returns(load_closes(spark, data_dir, HOUR))
    )


def ticker_return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the hourly returns of every pair of tickers."""
    return compute_return_correlations(_load_returns(spark, data_dir))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers with correlated hourly returns, as a data-driven alternative to fixed sector lists."""
    return find_correlated_groups(_load_returns(spark, data_dir))
