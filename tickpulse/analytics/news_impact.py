"""Aggregate analyses of the price impact of news, from articles joined to bars.

All articles for a ticker and minute match the same prices, so they are pre-aggregated before any join. Both sides
of every join here are then bounded by tickers times minutes, regardless of news volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.functions.arithmetic import pct_change, percent, sum_where
from tickpulse.functions.clock import (
    HOUR,
    MINUTE,
    floor_time,
    shift_time,
    utc_date,
    utc_hour,
)
from tickpulse.functions.columns import ColumnOrName
from tickpulse.functions.signals import is_directional, is_sentiment_correct
from tickpulse.functions.statistics import (
    correlation,
    slope,
    weighted_mean,
    weighted_stddev,
)
from tickpulse.market import MARKET_TICKER
from tickpulse.operators.bars import BAR_KEY, with_offset_values
from tickpulse.operators.running import (
    RUNNING_MAX,
    with_preceding_aggregates,
    by_day,
    with_rank,
)
from tickpulse.plans.inputs import load_closes, load_news
from tickpulse.plans.marts import (
    HORIZON_HOURS,
    aggregate_ai_news,
    compute_horizon_prices,
    is_major_event,
)
from tickpulse.plans.staging import clean_news
from tickpulse.sources.tables import read_table
from tickpulse.workspace import checkpoint_to_shared_storage

AI_IMPACT_TICKERS = ("NVDA", "MSFT", "AMZN")
ABNORMAL_RETURN_MINUTES = (5, 15, 60, 240)
SWEEP_PERCENTS = (30, 40, 50, 60, 70, 80, 90)


def _aggregate_news_with_prices(
    news: DataFrame, prices: DataFrame, *dimensions: ColumnOrName
) -> DataFrame:
    """Count ``articles`` per ticker, publication minute and dimensions, then left join that minute's prices."""
    published_minute = floor_time("published_at", MINUTE).alias("bar_timestamp")
    article_counts = news.groupBy("ticker", published_minute, *dimensions).agg(
        F.count("*").alias("articles")
    )
    return article_counts.join(prices, list(BAR_KEY), "left")


def _prediction_and_hit_counts(hours: int) -> tuple[Column, Column]:
    """Return aggregates counting directional articles with both prices, and those that predicted the move correctly."""
    later_price_col = f"price_{hours}hr_later"
    is_prediction = (
        is_directional() & F.isnotnull("price_at_news") & F.isnotnull(later_price_col)
    )
    return sum_where(is_prediction, "articles"), sum_where(
        is_sentiment_correct("price_at_news", later_price_col), "articles"
    )


def compute_drops_by_sentiment(
    news: DataFrame, closes: DataFrame, horizon_hours: Sequence[int] = HORIZON_HOURS
) -> DataFrame:
    """Compute the price drop rate and mean change per horizon and sentiment, over articles with both prices."""
    horizon_structs = [
        F.struct(
            F.lit(hours).alias("horizon_hours"),
            F.col(f"price_{hours}hr_later").alias("later"),
        )
        for hours in horizon_hours
    ]
    drop_count = sum_where(F.col("later") < F.col("price_at_news"), "articles")
    return (
        _aggregate_news_with_prices(
            news, compute_horizon_prices(closes, horizon_hours), "sentiment"
        )
        .select("*", F.inline(F.array(*horizon_structs)))
        .dropna(subset=["price_at_news", "later"])
        .withColumn("change", pct_change("price_at_news", "later"))
        .groupBy("horizon_hours", "sentiment")
        .agg(
            F.sum("articles").alias("articles"),
            drop_count.alias("drops"),
            percent(drop_count, F.sum("articles")).alias("drop_pct"),
            weighted_mean("change", "articles").alias("avg_pct_change"),
        )
    )


def compute_sentiment_sensitivity(
    news: DataFrame, closes: DataFrame, min_articles: int = 5
) -> DataFrame:
    """Regress the next hour's price change on sentiment polarity per ticker, and rank by absolute correlation."""
    regression_cols = ("sentiment_numeric", "change", "articles")
    ticker_stats = (
        _aggregate_news_with_prices(
            news, compute_horizon_prices(closes, [1]), "sentiment_numeric"
        )
        .dropna(subset=["price_at_news", "price_1hr_later"])
        .withColumn("change", pct_change("price_at_news", "price_1hr_later"))
        .groupBy("ticker")
        .agg(
            F.sum("articles").alias("articles"),
            correlation(*regression_cols).alias("correlation"),
            slope(*regression_cols).alias("slope"),
        )
        .filter(F.col("articles") >= min_articles)
    )
    ranked = with_rank(
        ticker_stats,
        "sensitivity_rank",
        F.round(F.abs("correlation"), 6),
        block_width=0.01,
    )
    return ranked.withColumn("sensitivity_rank", F.col("sensitivity_rank").cast("int"))


def compute_ai_event_impact(
    news: DataFrame, closes: DataFrame, tickers: Sequence[str] = AI_IMPACT_TICKERS
) -> DataFrame:
    """Compare each ticker's change in hourly peak close after hours with and without a major AI event."""
    hourly_peaks = (
        closes.filter(F.col("ticker").isin(*tickers))
        .groupBy("ticker", floor_time("bar_timestamp", HOUR).alias("bar_timestamp"))
        .agg(F.max("close").alias("peak"))
    )
    peak_change = pct_change("this_hour", "next_hour")
    return (
        with_offset_values(
            hourly_peaks, this_hour=("peak", 0), next_hour=("peak", HOUR)
        )
        .dropna()
        .withColumns(
            {"date": utc_date("bar_timestamp"), "hour": utc_hour("bar_timestamp")}
        )
        .join(aggregate_ai_news(news), ["date", "hour"], "left")
        .groupBy("ticker", is_major_event().alias("major_ai_event"))
        .agg(
            F.count("*").alias("hours"),
            F.avg(peak_change).alias("avg_pct_change"),
            F.avg(F.abs(peak_change)).alias("avg_abs_pct_change"),
        )
    )


def compute_source_hit_rates(
    news: DataFrame, closes: DataFrame, horizon_hours: Sequence[int] = HORIZON_HOURS
) -> DataFrame:
    """Compute how often positive and negative articles predicted the price direction, per news source and horizon."""
    agg_exprs = []
    for hours in horizon_hours:
        prediction_count, hit_count = _prediction_and_hit_counts(hours)
        agg_exprs += [
            prediction_count.alias(f"calls_{hours}hr"),
            hit_count.alias(f"hits_{hours}hr"),
            percent(hit_count, prediction_count).alias(f"hit_pct_{hours}hr"),
        ]
    news_with_prices = _aggregate_news_with_prices(
        news, compute_horizon_prices(closes, horizon_hours), "news_source", "sentiment"
    )
    return news_with_prices.groupBy("news_source").agg(
        F.sum("articles").alias("articles"), *agg_exprs
    )


def sweep_confidence_thresholds(
    scored_news: DataFrame,
    closes: DataFrame,
    threshold_pcts: Sequence[int] = SWEEP_PERCENTS,
) -> DataFrame:
    """For each confidence threshold, count the news rows that staging would keep and compute their one-hour hit rate."""
    thresholds = F.lit(list(threshold_pcts))
    passed_thresholds = F.filter(
        thresholds, lambda threshold: F.col("sentiment_score") >= threshold / 100
    ).alias("passed")
    news = clean_news(scored_news, min(threshold_pcts) / 100)
    # A zero-count placeholder row that passes every threshold ensures they all appear in the output.
    placeholder = news.sparkSession.range(1, numPartitions=1).select(
        thresholds.alias("passed"), F.lit(0).alias("articles")
    )
    prediction_count, hit_count = _prediction_and_hit_counts(1)
    return (
        _aggregate_news_with_prices(
            news, compute_horizon_prices(closes, [1]), "sentiment", passed_thresholds
        )
        .unionByName(placeholder, allowMissingColumns=True)
        .withColumn("threshold_pct", F.explode("passed"))
        .groupBy("threshold_pct")
        .agg(
            F.sum("articles").alias("kept_rows"),
            prediction_count.alias("calls"),
            hit_count.alias("hits"),
            percent(hit_count, prediction_count).alias("hit_pct"),
        )
    )


def with_market_close(
    closes: DataFrame, market_ticker: str = MARKET_TICKER
) -> DataFrame:
    """Add ``market_close``: the market ticker's latest close as of each bar's minute, with no staleness limit."""
    market_quote = F.when(
        F.col("ticker") == market_ticker, F.struct("bar_timestamp", "close")
    )
    minute_quotes = closes.groupBy("bar_timestamp").agg(
        F.max(market_quote).alias("quote")
    )
    forward_filled = with_preceding_aggregates(
        minute_quotes, [], "bar_timestamp", {"quote": RUNNING_MAX}, [by_day]
    )
    market_close = F.coalesce("quote", "quote_before")["close"].alias("market_close")
    return closes.join(
        forward_filled.select("bar_timestamp", market_close), "bar_timestamp"
    )


def compute_abnormal_returns(
    news: DataFrame,
    closes: DataFrame,
    horizon_minutes: Sequence[int] = ABNORMAL_RETURN_MINUTES,
    market_ticker: str = MARKET_TICKER,
) -> DataFrame:
    """Compute the post-news return minus the market return over the same period, per horizon and sentiment."""
    bars = with_market_close(
        checkpoint_to_shared_storage(closes), market_ticker
    ).filter(F.col("ticker") != market_ticker)
    lookups = {
        f"{name}_{minutes}": (name, minutes * MINUTE)
        for name in ("close", "market_close")
        for minutes in (0, *horizon_minutes)
    }

    def build_horizon_struct(minutes: int) -> Column:
        excess_return = pct_change("close_0", f"close_{minutes}") - pct_change(
            "market_close_0", f"market_close_{minutes}"
        )
        return F.struct(
            F.lit(minutes).alias("horizon_minutes"), excess_return.alias("excess")
        )

    return (
        _aggregate_news_with_prices(
            news, with_offset_values(bars, **lookups), "sentiment"
        )
        .select(
            "sentiment",
            "articles",
            F.inline(F.array(*map(build_horizon_struct, horizon_minutes))),
        )
        .filter(F.isnotnull("excess"))
        .groupBy("horizon_minutes", "sentiment")
        .agg(
            F.sum("articles").alias("articles"),
            weighted_mean("excess", "articles").alias("avg_abnormal_pct"),
            weighted_stddev("excess", "articles").alias("stddev_abnormal_pct"),
        )
    )


def compute_lead_lag_correlations(
    news: DataFrame,
    hourly_closes: DataFrame,
    max_lag_hours: int = 4,
    min_pairs: int = 3,
) -> DataFrame:
    """Correlate each ticker's mean hourly polarity with its hourly price change ``lag_hours`` later."""
    hourly_changes = (
        with_offset_values(hourly_closes, previous=("close", -HOUR), close=("close", 0))
        .dropna()
        .withColumn("change", pct_change("previous", "close"))
    )
    return (
        news.groupBy("ticker", floor_time("published_at", HOUR).alias("hour_start"))
        .agg(F.avg("sentiment_numeric").alias("mood"))
        .withColumn(
            "lag_hours",
            F.explode(F.sequence(F.lit(-max_lag_hours), F.lit(max_lag_hours))),
        )
        .withColumn(
            "bar_timestamp", shift_time("hour_start", F.col("lag_hours") * HOUR)
        )
        .join(hourly_changes, list(BAR_KEY))
        .groupBy("ticker", "lag_hours")
        .agg(
            F.count("*").alias("pairs"),
            correlation("mood", "change").alias("correlation"),
        )
        .filter(F.col("pairs") >= min_pairs)
    )


def negative_news_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare price changes by sentiment to check whether negative news precedes price drops."""
    return compute_drops_by_sentiment(
        load_news(spark, data_dir), load_closes(spark, data_dir)
    )


def ticker_sentiment_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers by how strongly their one-hour price change correlates with news sentiment."""
    return compute_sentiment_sensitivity(
        load_news(spark, data_dir), load_closes(spark, data_dir)
    )


def ai_news_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how NVDA, MSFT and AMZN move in the hour after AI-sector news."""
    return compute_ai_event_impact(
        load_news(spark, data_dir), load_closes(spark, data_dir)
    )


def news_source_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each news source's sentiment predicts the price direction."""
    return compute_source_hit_rates(
        load_news(spark, data_dir), load_closes(spark, data_dir)
    )


def confidence_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the trade-off between news volume and hit rate across staging confidence thresholds."""
    return sweep_confidence_thresholds(
        read_table(spark, data_dir, "scored_news"), load_closes(spark, data_dir)
    )


def news_abnormal_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure market-adjusted returns after news, by sentiment and horizon."""
    return compute_abnormal_returns(
        load_news(spark, data_dir), load_closes(spark, data_dir)
    )


def sentiment_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate sentiment with price changes at hourly offsets to check whether it leads or lags them."""
    return compute_lead_lag_correlations(
        load_news(spark, data_dir), load_closes(spark, data_dir, HOUR)
    )
