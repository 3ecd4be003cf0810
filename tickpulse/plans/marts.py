"""Transformations that build the four marts from the staging models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickpulse import market
from tickpulse.functions.arithmetic import div0, pct_change, percent
from tickpulse.functions.clock import HOUR, MINUTE, floor_time, utc_date, utc_hour
from tickpulse.functions.signals import action_volume, is_ai_news, is_sentiment_correct
from tickpulse.functions.text import contains_any
from tickpulse.operators.bars import BAR_KEY, with_offset_values, roll_up
from tickpulse.operators.percentiles import ranked_percentile, with_histogram_ranks
from tickpulse.operators.skew import salted_lookup_join

HORIZON_HOURS = (1, 4)
SPIKE_FACTOR = 2.0
PULSE_TICKERS = (*market.AI_TICKERS, market.MARKET_TICKER)


def trade_activity(trades: DataFrame) -> DataFrame:
    """Aggregate volume, prices, trader and order mix, buy pressure and latency per ticker and hour.

    Trades are pre-aggregated by latency value. A single scan then yields both the totals and the
    histogram for the exact 95th percentile, and a skewed ticker-hour is spread across many tasks.
    """
    group_keys = ["ticker", "trade_date", "trade_hour"]
    latency_col = "execution_latency_ms"
    pct_conditions = {
        **{
            f"{trader_type}_pct": F.col("trader_type") == trader_type
            for trader_type in market.TRADER_TYPES
        },
        **{
            f"{order_type}_order_pct": F.col("order_type") == order_type
            for order_type in market.ORDER_TYPES
        },
    }
    per_latency_df = trades.groupBy(*group_keys, latency_col).agg(
        F.count("*").alias("frequency"),
        F.sum("volume").alias("shares"),
        F.max("volume").alias("largest"),
        F.sum("trade_value").alias("value"),
        F.sum("price").alias("price_sum"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
        action_volume("buy").alias("bought"),
        action_volume("sell").alias("sold"),
        *(
            F.count_if(condition).alias(f"{name}_trades")
            for name, condition in pct_conditions.items()
        ),
    )
    trade_count = F.sum("frequency")
    latency_sum = F.sum(F.col(latency_col).cast("double") * F.col("frequency"))
    return (
        with_histogram_ranks(per_latency_df, group_keys, latency_col)
        .groupBy(*group_keys)
        .agg(
            trade_count.alias("total_trades"),
            F.sum("shares").alias("total_volume"),
            (F.sum("shares") / trade_count).alias("avg_trade_size"),
            F.max("largest").alias("max_trade_size"),
            F.sum("value").alias("total_trade_value"),
            (F.sum("price_sum") / trade_count).alias("avg_price"),
            F.min("low").alias("min_price"),
            F.max("high").alias("max_price"),
            (F.max("high") - F.min("low")).alias("price_range"),
            div0(F.sum("value"), F.sum("shares")).alias("vwap"),
            *(
                percent(F.sum(f"{name}_trades"), trade_count).alias(name)
                for name in pct_conditions
            ),
            F.sum("bought").alias("buy_volume"),
            F.sum("sold").alias("sell_volume"),
            div0(F.sum("bought"), F.sum("sold")).alias("buy_sell_ratio"),
            F.try_divide(latency_sum, F.max("group_values")).alias("avg_latency_ms"),
            ranked_percentile(latency_col, 0.95).alias("p95_latency_ms"),
        )
    )


def join_at_publication(
    news: DataFrame, prices: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each article to ``prices`` on ticker and publication minute.

    Breaking news can concentrate any number of articles in one minute, so skewed join keys are salted.
    """
    keyed_news = news.withColumn("bar_timestamp", floor_time("published_at", MINUTE))
    return salted_lookup_join(keyed_news, prices, BAR_KEY, how).drop("bar_timestamp")


def compute_horizon_prices(
    bars: DataFrame, horizon_hours: Sequence[int] = HORIZON_HOURS, **extra_columns: str
) -> DataFrame:
    """Return ``price_at_news`` and ``price_<n>hr_later`` per ticker and minute, using the closes at those exact minutes.

    ``extra_columns`` maps output names to additional columns to take from the current minute's bar.
    """
    return with_offset_values(
        bars,
        price_at_news=("close", 0),
        **{name: (column, 0) for name, column in extra_columns.items()},
        **{
            f"price_{hours}hr_later": ("close", hours * HOUR) for hours in horizon_hours
        },
    )


def stock_sentiment(
    news: DataFrame, bars: DataFrame, horizon_hours: Sequence[int] = HORIZON_HOURS
) -> DataFrame:
    """Compare each article's sentiment with its ticker's price change from publication to each horizon."""
    horizon_columns = {
        f"{hours}hr": f"price_{hours}hr_later" for hours in horizon_hours
    }
    prices = compute_horizon_prices(
        bars, horizon_hours, vwap_at_news="vwap", volume_at_news="total_volume"
    )
    return join_at_publication(news, prices).select(
        "article_id",
        "ticker",
        "headline",
        "news_source",
        "sentiment",
        "sentiment_score",
        "sentiment_numeric",
        "published_at",
        "news_date",
        "news_hour",
        "price_at_news",
        "vwap_at_news",
        "volume_at_news",
        *horizon_columns.values(),
        *(
            pct_change("price_at_news", price_col).alias(f"pct_change_{horizon}")
            for horizon, price_col in horizon_columns.items()
        ),
        *(
            is_sentiment_correct("price_at_news", price_col).alias(
                f"sentiment_correct_{horizon}"
            )
            for horizon, price_col in horizon_columns.items()
        ),
    )


def aggregate_ticker_sentiment(news: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute mean polarity, mean confidence and counts by label for each ticker and hour with news."""
    return news.groupBy("ticker", "news_date", "news_hour").agg(
        F.avg("sentiment_numeric").alias("avg_sentiment"),
        F.avg("sentiment_score").alias("avg_sentiment_score"),
        *(
            F.count_if(F.col("sentiment") == label).alias(f"{label}_count")
            for label in market.SENTIMENTS
        ),
        F.count("*").alias("total_articles"),
        *extra_aggs,
    )


def build_hourly_bars(bars: DataFrame, spike_factor: float = SPIKE_FACTOR) -> DataFrame:
    """Roll up to hourly bars and set ``volume_spike`` where volume exceeds ``spike_factor`` times the baseline.

    The baseline is the ticker's mean hourly volume, with each hour weighted by its number of minutes with trades.
    The window processes one row per hour, regardless of the ticker's trade count.
    """
    ticker_window = Window.partitionBy("ticker")
    volume = F.col("total_volume").cast("double")
    weighted_volume = F.sum(volume * F.col("minute_bars")).over(ticker_window)
    is_spike = (
        volume * F.sum("minute_bars").over(ticker_window)
        > spike_factor * weighted_volume
    )
    return (
        roll_up(bars, [HOUR // MINUTE])
        .drop("width_minutes")
        .withColumn("volume_spike", is_spike)
    )


def ticker_health(
    bars: DataFrame,
    news: DataFrame,
    spike_factor: float = SPIKE_FACTOR,
    ai_tickers: Sequence[str] = market.AI_TICKERS,
) -> DataFrame:
    """Return prices, volume, news sentiment and a volume spike flag for each ticker and hour with trades."""
    join_keys = ["ticker", "price_date", "price_hour"]
    hourly_bars = build_hourly_bars(bars, spike_factor).withColumns(
        {"price_date": utc_date("bar_start"), "price_hour": utc_hour("bar_start")}
    )
    sentiment_df = aggregate_ticker_sentiment(news).withColumnsRenamed(
        {"news_date": "price_date", "news_hour": "price_hour"}
    )
    return hourly_bars.join(sentiment_df, join_keys, "left").select(
        *join_keys,
        *(
            F.col(name).alias(f"hour_{name}")
            for name in ("open", "high", "low", "close")
        ),
        F.col("total_volume").alias("hour_volume"),
        *(name for name in sentiment_df.columns if name not in join_keys),
        "volume_spike",
        F.coalesce(F.col("ticker").isin(*ai_tickers), F.lit(False)).alias(
            "is_ai_stock"
        ),
    )


def aggregate_ai_news(
    news: DataFrame,
    tickers: Sequence[str] = market.AI_TICKERS,
    terms: Sequence[str] = market.AI_TERMS,
    brands: Sequence[str] = market.AI_BRANDS,
) -> DataFrame:
    """Aggregate AI-sector news per hour: article count, mentions per brand, mean polarity and mean confidence."""
    headline = F.lower("headline")
    return (
        news.filter(is_ai_news(tickers, terms))
        .groupBy(F.col("news_date").alias("date"), F.col("news_hour").alias("hour"))
        .agg(
            F.count("*").alias("total_ai_articles"),
            *(
                F.count_if(contains_any(headline, [brand])).alias(f"{brand}_mentions")
                for brand in brands
            ),
            F.avg("sentiment_numeric").alias("avg_ai_sentiment"),
            F.avg("sentiment_score").alias("avg_confidence"),
        )
    )


def pivot_ai_stock_prices(
    bars: DataFrame, tickers: Sequence[str] = PULSE_TICKERS
) -> DataFrame:
    """Pivot to one row per hour with bars and one column per ticker, holding its maximum (not last) minute close."""
    max_closes = [
        F.max(F.when(F.col("ticker") == ticker, F.col("close"))).alias(
            f"{ticker.lower()}_close"
        )
        for ticker in tickers
    ]
    return bars.groupBy(
        F.col("price_date").alias("date"), F.col("price_hour").alias("hour")
    ).agg(*max_closes)


def is_major_event(threshold: int = market.AI_EVENT_THRESHOLD) -> Column:
    return F.zeroifnull("total_ai_articles") > threshold


def ai_sector_pulse(
    news: DataFrame,
    bars: DataFrame,
    tickers: Sequence[str] = market.AI_TICKERS,
    terms: Sequence[str] = market.AI_TERMS,
    threshold: int = market.AI_EVENT_THRESHOLD,
) -> DataFrame:
    """Full outer join hourly AI-sector news with sector and market prices.

    Columns from the unmatched side are null. News and trades with null timestamps each produce a separate row.
    """
    prices = pivot_ai_stock_prices(
        bars, list(dict.fromkeys([*tickers, market.MARKET_TICKER]))
    )
    hourly_df = aggregate_ai_news(news, tickers, terms).join(
        prices, ["date", "hour"], "full"
    )
    return hourly_df.withColumn("major_ai_event", is_major_event(threshold))
