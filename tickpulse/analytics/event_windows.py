"""Event-window analyses of market activity around individual articles and volume spikes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.functions.arithmetic import pct_change
from tickpulse.functions.clock import HOUR, MINUTE, floor_time, shift_time
from tickpulse.operators.asof import with_last_price, with_totals_before
from tickpulse.plans.inputs import load_bars, load_news, load_ticks, load_trades
from tickpulse.plans.marts import build_hourly_bars
from tickpulse.plans.staging import ARTICLE_KEY, filter_with_ticker_and_time

HORIZON_MINUTES = (5, 15, 60, 240)


def _build_offset_lookups(news: DataFrame, offset_minutes: Sequence[int]) -> DataFrame:
    """Explode news rows with a non-null key into one row per offset, with ``instant`` = publication time + offset."""
    lookups = (
        news.select(*ARTICLE_KEY)
        .dropna()
        .withColumn("minutes", F.explode(F.lit(list(offset_minutes))))
    )
    return lookups.withColumn(
        "instant", shift_time("published_at", F.col("minutes") * MINUTE)
    )


def _value_at_offset(minutes: int, col_name: str) -> Column:
    """Aggregate an article's lookup rows to the value at the given offset, which is the same for rescored duplicates."""
    return F.max(F.when(F.col("minutes") == minutes, F.col(col_name)))


def get_prices_at_horizons(
    news: DataFrame,
    ticks: DataFrame,
    horizon_minutes: Sequence[int] = HORIZON_MINUTES,
    max_age_minutes: int = 30,
) -> DataFrame:
    """Return each article's last traded price at publication and at each horizon, with the change since publication."""

    def build_horizon_struct(minutes: int) -> Column:
        return F.struct(
            F.lit(minutes).alias("horizon_minutes"),
            _value_at_offset(minutes, "price").alias("price"),
            _value_at_offset(minutes, "price_time").alias("price_time"),
            pct_change(
                _value_at_offset(0, "price"), _value_at_offset(minutes, "price")
            ).alias("pct_change"),
        )

    offsets = sorted({0, *horizon_minutes})
    return (
        with_last_price(
            _build_offset_lookups(news, offsets), ticks, max_age_minutes * MINUTE
        )
        .groupBy(*ARTICLE_KEY)
        .agg(F.array(*map(build_horizon_struct, offsets)).alias("horizons"))
        .select(*ARTICLE_KEY, F.inline("horizons"))
    )


def compute_volume_reaction(
    news: DataFrame, trades: DataFrame, window_minutes: int = 15
) -> DataFrame:
    """Compute the ticker's trade count and volume in the windows ending and starting at each article's publication."""
    measures = {
        "trades": F.lit(1),
        "shares": F.col("volume"),
        "algo_shares": F.when(F.col("trader_type") == "algo", F.col("volume")),
    }

    def total_before(measure: str) -> Column:
        return _value_at_offset(0, measure) - _value_at_offset(-window_minutes, measure)

    def total_after(measure: str) -> Column:
        return _value_at_offset(window_minutes, measure) - _value_at_offset(0, measure)

    return (
        with_totals_before(
            _build_offset_lookups(news, [-window_minutes, 0, window_minutes]),
            filter_with_ticker_and_time(trades),
            measures,
        )
        .groupBy(*ARTICLE_KEY)
        .agg(
            total_before("trades").alias("trades_before"),
            total_after("trades").alias("trades_after"),
            total_before("shares").alias("volume_before"),
            total_after("shares").alias("volume_after"),
            total_after("algo_shares").alias("algo_volume_after"),
            F.try_divide(total_after("shares"), total_before("shares")).alias(
                "volume_ratio"
            ),
        )
    )


def attribute_spikes(bars: DataFrame, news: DataFrame) -> DataFrame:
    """Join each volume spike to its ticker's highest-confidence article from the same or previous hour."""
    join_keys = ["ticker", "hour_start"]
    spikes = (
        build_hourly_bars(bars)
        .filter("volume_spike")
        .select(
            "ticker",
            F.col("bar_start").alias("hour_start"),
            F.col("total_volume").alias("hour_volume"),
        )
        .dropna(subset=join_keys)
    )
    published_hour = floor_time("published_at", HOUR)
    sort_key = F.struct(
        (-F.col("sentiment_score")).alias("doubt"), "article_id", "sentiment"
    )
    # Deduplicate by article first, so both the count and the top article can use partial aggregation.
    top_articles = (
        news.withColumn(
            "hour_start",
            F.explode(F.array(published_hour, shift_time(published_hour, HOUR))),
        )
        .groupBy(*join_keys, "article_id")
        .agg(F.min(sort_key).alias("best"))
        .groupBy(*join_keys)
        .agg(F.count("*").alias("articles"), F.min("best").alias("best"))
    )
    return spikes.join(top_articles, join_keys, "left").select(
        *join_keys,
        "hour_volume",
        F.zeroifnull("articles").alias("articles"),
        "best.article_id",
        (-F.col("best.doubt")).alias("sentiment_score"),
        "best.sentiment",
    )


def price_at_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the last traded price at several horizons after each article, even for minutes with no trades."""
    return get_prices_at_horizons(
        load_news(spark, data_dir), load_ticks(spark, data_dir)
    )


def news_volume_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trading in the 15 minutes before and after each article, breaking out algorithmic volume."""
    return compute_volume_reaction(
        load_news(spark, data_dir), load_trades(spark, data_dir)
    )


def spike_news_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each volume spike in ticker health to the highest-confidence article that might explain it."""
    return attribute_spikes(load_bars(spark, data_dir), load_news(spark, data_dir))
