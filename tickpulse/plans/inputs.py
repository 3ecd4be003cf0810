"""Load staged inputs for analyses directly from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickpulse.functions.clock import MINUTE
from tickpulse.operators.bars import compute_closing_prices
from tickpulse.plans.staging import (
    clean_news,
    clean_trades,
    filter_with_ticker_and_time,
    price_bars,
    filter_priced_trades,
)
from tickpulse.sources.tables import read_table


def load_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned trades. The event timestamp may be null."""
    return clean_trades(read_table(spark, data_dir, "raw_trades"))


def load_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned news. The ticker and publication timestamp may be null."""
    return clean_news(read_table(spark, data_dir, "scored_news"))


def load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one-minute bars, including those with a null ticker or timestamp."""
    return price_bars(read_table(spark, data_dir, "raw_trades"))


def load_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load priced trades with a non-null ticker and timestamp. The trade ID may be null."""
    return filter_with_ticker_and_time(
        filter_priced_trades(read_table(spark, data_dir, "raw_trades"))
    )


def load_closes(spark: SparkSession, data_dir: str, seconds: int = MINUTE) -> DataFrame:
    """Load the closing price for each ticker and interval with trades."""
    return compute_closing_prices(load_ticks(spark, data_dir), seconds)
