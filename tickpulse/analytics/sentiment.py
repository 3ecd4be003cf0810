"""News sentiment over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.functions.arithmetic import sum_where
from tickpulse.functions.clock import (
    HOUR,
    period_number,
    period_start,
    utc_date,
    utc_hour,
)
from tickpulse.functions.statistics import clamp_to_unit_range
from tickpulse.operators.running import decayed_sums
from tickpulse.plans.inputs import load_news
from tickpulse.plans.marts import (
    PULSE_TICKERS,
    aggregate_ai_news,
    pivot_ai_stock_prices,
    aggregate_ticker_sentiment,
)
from tickpulse.plans.staging import price_bars, filter_priced_trades
from tickpulse.sources.tables import read_table


def compute_decayed_index(news: DataFrame, half_life_hours: float = 6) -> DataFrame:
    """Compute an exponentially decayed net sentiment index from -1 to 1 for each ticker and hour with news.

    Each article is weighted by its confidence score, halved for every ``half_life_hours`` since its publication hour.
    """
    polarity = F.col("sentiment_numeric")
    weights = {
        "total_weight": F.sum("sentiment_score"),
        "positive_weight": sum_where(polarity == 1, "sentiment_score"),
        "negative_weight": sum_where(polarity == -1, "sentiment_score"),
    }
    hourly_weights = (
        news.dropna(subset=["ticker", "published_at"])
        .groupBy("ticker", period_number("published_at", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("articles"),
            *(weight.alias(name) for name, weight in weights.items()),
        )
    )
    net_sentiment = F.try_divide(
        F.col("positive_weight") - F.col("negative_weight"), "total_weight"
    )
    return decayed_sums(
        hourly_weights,
        ["ticker"],
        "hour",
        dict.fromkeys(weights, 0.5 ** (1 / half_life_hours)),
    ).select(
        "ticker",
        period_start("hour", HOUR).alias("hour_start"),
        "articles",
        *weights,
        clamp_to_unit_range(net_sentiment).alias("sentiment_index"),
    )


def hourly_ticker_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sentiment per ticker and hour, including general news and hours without trading."""
    return aggregate_ticker_sentiment(
        load_news(spark, data_dir),
        F.count_distinct("article_id").alias("distinct_articles"),
    )


def hourly_ai_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count AI-sector articles and brand mentions per hour, without reading any trades."""
    return aggregate_ai_news(load_news(spark, data_dir))


def hourly_ai_stock_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the hourly peak closes of the AI-sector and market tickers into one column per ticker.

    Bars are built only for those tickers. Other tickers' trades only determine which hours had trading activity.
    """
    trades = filter_priced_trades(read_table(spark, data_dir, "raw_trades"))
    bars = price_bars(trades.filter(F.col("ticker").isin(*PULSE_TICKERS)))
    event_time = F.col("event_timestamp")
    trading_hours = trades.select(
        utc_date(event_time).alias("price_date"),
        utc_hour(event_time).alias("price_hour"),
    )
    return pivot_ai_stock_prices(
        bars.unionByName(trading_hours, allowMissingColumns=True)
    )


def decayed_sentiment_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running sentiment index per ticker, decaying older news with a six-hour half-life."""
    return compute_decayed_index(load_news(spark, data_dir))
