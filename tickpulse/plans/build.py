"""Jobs that build one or all models from a data directory and return the results published to the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickpulse.plans.warehouse import Warehouse, build_report


def build_model(
    spark: SparkSession, data_dir: str, model_name: str, folder: str | None = None
) -> DataFrame:
    return Warehouse.over(spark, data_dir, folder).build([model_name])[model_name]


def build_all_models(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the three staging views and four mart tables, and report each one's row count."""
    return build_report(Warehouse.over(spark, data_dir, folder).build())


def stg_trades(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the staging view of cleaned, typed trades used by downstream trade analyses."""
    return build_model(spark, data_dir, "stg_trades", folder)


def stg_news(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the staging view of headlines with high-confidence scores used by downstream news analyses."""
    return build_model(spark, data_dir, "stg_news", folder)


def stg_prices(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the staging view of one-minute OHLCV bars with VWAP."""
    return build_model(spark, data_dir, "stg_prices", folder)


def mart_trade_activity(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rebuild the hourly table of volume, prices, trader and order mix, buy pressure and latency."""
    return build_model(spark, data_dir, "mart_trade_activity", folder)


def mart_stock_sentiment(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rebuild the table of articles with their ticker's price at publication and one and four hours later."""
    return build_model(spark, data_dir, "mart_stock_sentiment", folder)


def mart_ticker_health(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rebuild the hourly overview per ticker: prices, volume, sentiment and a volume spike signal."""
    return build_model(spark, data_dir, "mart_ticker_health", folder)


def mart_ai_sector_pulse(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rebuild the hourly table that combines AI-sector news with sector and market prices."""
    return build_model(spark, data_dir, "mart_ai_sector_pulse", folder)
