"""Tests for the staging models and marts, using inputs small enough to verify by hand."""

from __future__ import annotations

from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import (
    article,
    assert_same_rows,
    at,
    create_df,
    to_records,
    trade,
    values,
)
from tickpulse.functions.clock import HOUR
from tickpulse.operators.bars import (
    BAR_KEY,
    bar_output_columns,
    merge_bars,
    build_mergeable_bars,
    roll_up,
)
from tickpulse.plans import marts
from tickpulse.plans.staging import (
    clean_news,
    clean_trades,
    price_bars,
    filter_priced_trades,
)
from tickpulse.schemas import RAW_TRADES

BAR_VALUE_COLUMNS = (
    "open",
    "high",
    "low",
    "close",
    "total_volume",
    "vwap",
    "trade_count",
)


def build_clean_trades(spark, *rows):
    return clean_trades(create_df(spark, "raw_trades", rows))


def build_price_bars(spark, *rows):
    return price_bars(create_df(spark, "raw_trades", rows))


def build_clean_news(spark, *rows):
    return clean_news(create_df(spark, "scored_news", rows))


def test_staging_drops_invalid_trades_and_keeps_duplicates(spark):
    valid_trade = trade(
        "10:07:00", ticker=" nvda", action="BUY", bid=11.0, ask=10.5, volume=3
    )
    invalid_cases = [
        {"price": 0.0},
        {"price": None},
        {"volume": -1},
        {"volume": None},
        {"trade_id": None},
        {"ticker": None},
    ]
    staged = build_clean_trades(
        spark,
        valid_trade,
        valid_trade,
        *(trade(**overrides) for overrides in invalid_cases),
    )
    columns = (
        "ticker",
        "action",
        "spread_calculated",
        "trade_date",
        "trade_hour",
        "trade_minute",
        "trade_value",
    )
    assert (
        values(staged, *columns)
        == [(" NVDA", "buy", -0.5, date(2025, 3, 6), 10, 7, 30.0)] * 2
    )


def test_staging_casts_string_columns_to_trade_schema(spark):
    string_rows = [
        {name: str(value) for name, value in trade(price=price).items()}
        for price in (10.0, "unreadable")
    ]
    raw_df = create_df(
        spark, ", ".join(f"{name} string" for name in RAW_TRADES.names), string_rows
    )
    assert_same_rows(clean_trades(raw_df), build_clean_trades(spark, trade()))


def test_staging_keeps_news_at_or_above_confidence_threshold(spark):
    invalid_cases = [
        {"sentiment_score": 0.4999},
        {"sentiment_score": None},
        {"headline": None},
        {"article_id": None},
    ]
    rows = [
        article(sentiment_score=0.5, headline="  \tkept  "),
        *(article(**overrides) for overrides in invalid_cases),
    ]
    assert values(build_clean_news(spark, *rows), "headline") == ["\tkept "]


def test_polarity_matches_raw_label_case_sensitively(spark):
    staged = build_clean_news(
        spark,
        *(
            article(sentiment=label)
            for label in ("positive", "Positive", "negative", None)
        ),
    )
    expected = [(None, 0), ("negative", -1), ("positive", 0), ("positive", 1)]
    assert values(staged, "sentiment", "sentiment_numeric") == expected


def test_bars_aggregate_trades_by_minute(spark):
    ticks = [
        ("10:00:40", 9.0, 1),
        ("10:00:05", 10.0, 1),
        ("10:00:59.999999", 11.0, 6),
        ("10:00:20", 14.0, 2),
    ]
    first_minute_trades = [
        trade(time, price=price, volume=volume) for time, price, volume in ticks
    ]
    bars = build_price_bars(spark, *first_minute_trades, trade("10:01:00"))
    assert values(bars, "bar_timestamp", *BAR_VALUE_COLUMNS) == [
        (at("10:00:00"), 10.0, 14.0, 9.0, 11.0, 10, 11.3, 4),
        (at("10:01:00"), 10.0, 10.0, 10.0, 10.0, 1, 10.0, 1),
    ]


def test_timestamp_ties_are_broken_by_trade_id_nulls_first_then_price(spark):
    tied_trades = [("b", 2.0), ("b", 1.0), ("a", 9.0), (None, 6.0), (None, 5.0)]
    bars = build_price_bars(
        spark,
        *(trade(trade_id=trade_id, price=price) for trade_id, price in tied_trades),
    )
    assert values(bars, "open", "close") == [(5.0, 2.0)]


def test_bars_ignore_ticker_case_and_group_null_keys_separately(spark):
    bars = build_price_bars(
        spark,
        trade(ticker="aapl"),
        trade(ticker="AAPL"),
        trade(ticker=None),
        trade(None, ticker="AAPL"),
    )
    minute = at("10:00:00")
    assert values(bars, *BAR_KEY, "trade_count") == [
        (None, minute, 1),
        ("AAPL", None, 1),
        ("AAPL", minute, 2),
    ]


trade_strategy = st.builds(
    trade,
    st.sampled_from([None, "10:00:00", "10:00:30", "10:01:00", "10:59:59", "11:00:00"]),
    trade_id=st.sampled_from([None, "a", "b"]),
    ticker=st.sampled_from([None, "a", "A"]),
    price=st.integers(-1, 9_999).map(lambda cents: cents / 100),
    volume=st.integers(-1, 2**31 - 1),
)


@given(st.lists(trade_strategy, min_size=8), st.lists(trade_strategy, min_size=8))
def test_merged_and_rolled_up_bars_match_single_pass_aggregation(
    spark, first_batch, second_batch
):
    all_trades = create_df(spark, "raw_trades", first_batch + second_batch)
    bars = price_bars(all_trades)
    rows = to_records(bars)
    assert all(
        bar["low"] <= bar[name] <= bar["high"]
        for bar in rows
        for name in ("open", "close")
    )
    expected_volume = sum(
        row["volume"]
        for row in first_batch + second_batch
        if row["price"] > 0 and row["volume"] > 0
    )
    assert sum(bar["total_volume"] for bar in rows) == expected_volume

    first_bars, second_bars = (
        build_mergeable_bars(
            filter_priced_trades(create_df(spark, "raw_trades", batch))
        )
        for batch in (first_batch, second_batch)
    )
    merged = merge_bars(first_bars.union(second_bars))
    assert_same_rows(
        merged.select(*BAR_KEY, *bar_output_columns()),
        bars.select(*BAR_KEY, *BAR_VALUE_COLUMNS),
    )
    hourly_bars = roll_up(bars, [60]).withColumnRenamed("bar_start", "bar_timestamp")
    assert_same_rows(
        hourly_bars.select(*BAR_KEY, *BAR_VALUE_COLUMNS),
        price_bars(all_trades, HOUR).select(*BAR_KEY, *BAR_VALUE_COLUMNS),
    )


def test_activity_interpolates_p95_latency_and_counts_unknown_trader_types_only_in_total(
    spark,
):
    samples = [(1, "Algo"), (2, "retail"), (10, "whale"), (None, None)]
    activity = marts.trade_activity(
        build_clean_trades(
            spark, *(trade(execution_latency_ms=ms, trader_type=t) for ms, t in samples)
        )
    )
    (row,) = values(
        activity,
        "p95_latency_ms",
        "avg_latency_ms",
        "algo_pct",
        "retail_pct",
        "institutional_pct",
    )
    assert row == pytest.approx((9.2, 13 / 3, 25, 25, 0))


def test_buy_sell_ratio_is_zero_for_buy_only_and_sell_only_hours(spark):
    trades = build_clean_trades(
        spark,
        trade("10:00:00", execution_latency_ms=None),
        trade("11:00:00", action="sell"),
    )
    columns = (
        "trade_hour",
        "buy_volume",
        "sell_volume",
        "buy_sell_ratio",
        "p95_latency_ms",
    )
    assert values(marts.trade_activity(trades), *columns) == [
        (10, 1, 0, 0.0, None),
        (11, 0, 1, 0.0, 100.0),
    ]


def test_sentiment_correct_requires_both_prices_and_matching_direction(spark):
    bars = build_price_bars(
        spark,
        trade("10:00:50"),
        trade("11:00:10", price=11.0),
        trade("14:01:00", price=12.0),
    )
    news = build_clean_news(
        spark,
        *(
            article("10:00:30", sentiment=label)
            for label in ("positive", "neutral", "negative")
        ),
    )
    columns = (
        "sentiment",
        "pct_change_1hr",
        "sentiment_correct_1hr",
        "pct_change_4hr",
        "sentiment_correct_4hr",
    )
    assert values(marts.stock_sentiment(news, bars), *columns) == [
        ("negative", 10.0, False, None, False),
        ("neutral", 10.0, False, None, False),
        ("positive", 10.0, True, None, False),
    ]


def test_articles_with_null_join_keys_match_no_bar(spark):
    bars = build_price_bars(spark, trade(None), trade(ticker=None))
    news = build_clean_news(spark, article(None), article(ticker=None))
    assert values(marts.stock_sentiment(news, bars), "price_at_news") == [None, None]


def test_baseline_volume_weights_hours_by_traded_minutes(spark):
    baseline_trades = [trade(f"10:0{minute}:00", volume=10) for minute in range(10)]
    health = marts.ticker_health(
        build_price_bars(spark, *baseline_trades, trade("11:00:00", volume=300)),
        build_clean_news(spark, article()),
    )
    columns = (
        "price_hour",
        "hour_volume",
        "volume_spike",
        "total_articles",
        "is_ai_stock",
    )
    assert values(health, *columns) == [
        (10, 100, False, 1, True),
        (11, 300, True, None, True),
    ]


def test_sector_pulse_full_outer_joins_hours_without_matching_null_timestamps(spark):
    bars = build_price_bars(
        spark, trade("10:00:00"), trade("10:30:00", price=8.0), trade(None, price=7.0)
    )
    news = build_clean_news(
        spark, *[article("11:00:00")] * 3, *[article("12:00:00")] * 4, article(None)
    )
    assert values(
        marts.ai_sector_pulse(news, bars),
        "hour",
        "total_ai_articles",
        "nvda_close",
        "major_ai_event",
    ) == [
        (None, None, 7.0, False),
        (None, 1, None, False),
        (10, None, 10.0, False),
        (11, 3, None, False),
        (12, 4, None, True),
    ]


def test_sector_terms_match_substrings_and_do_not_require_ticker(spark):
    news = build_clean_news(
        spark,
        *(
            article(ticker=None, headline=text)
            for text in ("He SAID so", "OpenAI", "ChatGPT", "Oil")
        ),
    )
    assert values(
        marts.aggregate_ai_news(news),
        "total_ai_articles",
        "openai_mentions",
        "chatgpt_mentions",
    ) == [(2, 1, 0)]
    assert values(
        marts.aggregate_ai_news(news, terms=["oil"]), "total_ai_articles"
    ) == [1]
