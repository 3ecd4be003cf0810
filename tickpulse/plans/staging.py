"""Staging models: cleaned trades, cleaned news and one-minute price bars.

Catalog views can only be defined in SQL, so each model is declared as SQL expressions. The same
definition can be applied directly to any batch or streaming DataFrame. Dates and hours are in UTC,
derived from epoch seconds so that they do not depend on the reader's session time zone.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpulse.functions.clock import DAY, HOUR, MINUTE
from tickpulse.operators.bars import BAR_GROUPING, TICK_ORDER
from tickpulse.schemas import INPUT_TABLES, RAW_TRADES
from tickpulse.sources.tables import cast_to_schema

MIN_CONFIDENCE = 0.5
IS_PRICED = "price > 0 AND volume > 0"
IS_IDENTIFIED = "trade_id IS NOT NULL AND ticker IS NOT NULL"
ARTICLE_KEY = ("article_id", "ticker", "published_at")


@dataclass(frozen=True)
class StagingView:
    """A filter on one input table, followed by a projection or, if ``group_by`` is set, an aggregation."""

    source: str
    condition: str
    columns: Mapping[str, str]
    description: str
    group_by: tuple[str, ...] = ()

    def over(self, raw_df: DataFrame) -> DataFrame:
        filtered_df = cast_to_schema(raw_df, INPUT_TABLES[self.source]).filter(
            self.condition
        )
        output_columns = {
            name: F.expr(expression).alias(name)
            for name, expression in self.columns.items()
        }
        if not self.group_by:
            return filtered_df.select(*output_columns.values())
        group_keys = [output_columns.pop(name) for name in self.group_by]
        return (
            filtered_df.groupBy(*group_keys)
            .agg(*output_columns.values())
            .select(*self.columns)
        )

    def sql(self, table: str) -> str:
        select_list = ", ".join(
            f"{expression} AS {name}" for name, expression in self.columns.items()
        )
        group_keys = ", ".join(self.columns[name] for name in self.group_by)
        return f"SELECT {select_list} FROM {table} WHERE {self.condition}" + (
            f" GROUP BY {group_keys}" if group_keys else ""
        )


def _passthrough_columns(*names: str) -> dict[str, str]:
    return {name: name for name in names}


def _lowercase_columns(*names: str) -> dict[str, str]:
    return {name: f"lower({name})" for name in names}


def _period_number_sql(timestamp_expr: str, seconds: int) -> str:
    return f"floor(unix_seconds({timestamp_expr}) / {seconds})"


def _calendar_columns(prefix: str, timestamp_expr: str) -> dict[str, str]:
    return {
        f"{prefix}_date": f"date_from_unix_date(int({_period_number_sql(timestamp_expr, DAY)}))",
        f"{prefix}_hour": f"int(pmod({_period_number_sql(timestamp_expr, HOUR)}, 24))",
    }


def trades_view() -> StagingView:
    columns = {
        **_passthrough_columns("trade_id"),
        "ticker": "upper(ticker)",
        **_lowercase_columns("action"),
        **_passthrough_columns("price", "volume", "bid", "ask"),
        "spread_calculated": "ask - bid",
        **_passthrough_columns("trader_id"),
        **_lowercase_columns("trader_type", "order_type"),
        **_passthrough_columns("execution_latency_ms"),
        **_lowercase_columns("session"),
        **_passthrough_columns("event_timestamp", "ingested_at"),
        **_calendar_columns("trade", "event_timestamp"),
        "trade_minute": f"int(pmod({_period_number_sql('event_timestamp', MINUTE)}, 60))",
        "trade_value": "price * volume",
    }
    description = "Trades that have an id, a ticker and a positive price and volume, with labels in one case."
    return StagingView(
        "raw_trades", f"{IS_PRICED} AND {IS_IDENTIFIED}", columns, description
    )


def news_view(min_confidence: float = MIN_CONFIDENCE) -> StagingView:
    columns = {
        **_passthrough_columns("article_id"),
        "ticker": "upper(ticker)",
        "headline": "trim(headline)",
        "news_source": "source",
        **_lowercase_columns("sentiment"),
        **_passthrough_columns("sentiment_score", "published_at", "ingested_at"),
        **_calendar_columns("news", "published_at"),
        # Compares the raw label case-sensitively, so "Positive" is staged as positive but has polarity 0.
        "sentiment_numeric": "int(sentiment <=> 'positive') - int(sentiment <=> 'negative')",
    }
    condition = f"article_id IS NOT NULL AND headline IS NOT NULL AND sentiment_score >= {float(min_confidence)}D"
    description = "Scorings of headlines that the classifier was confident about, with their polarity."
    return StagingView("scored_news", condition, columns, description)


def prices_view(seconds: int = MINUTE) -> StagingView:
    bar_start = f"timestamp_seconds({_period_number_sql('event_timestamp', seconds)} * {seconds})"
    columns = {
        "ticker": "upper(ticker)",
        "bar_timestamp": bar_start,
        **_calendar_columns("price", bar_start),
        "open": f"min({TICK_ORDER}).price",
        "high": "max(price)",
        "low": "min(price)",
        "close": f"max({TICK_ORDER}).price",
        "total_volume": "sum(volume)",
        "vwap": "try_divide(sum(price * volume), sum(volume))",
        "trade_count": "count(*)",
    }
    description = f"Open, high, low, close, volume and VWAP for each ticker and {seconds} seconds with trades."
    return StagingView(
        "raw_trades", IS_PRICED, columns, description, group_by=BAR_GROUPING
    )


def clean_trades(raw_trades: DataFrame) -> DataFrame:
    """Keep trades with an ID, a ticker and a positive price and volume, and normalize case. Does not deduplicate."""
    return trades_view().over(raw_trades)


def clean_news(
    scored_news: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Keep articles with an ID and a headline that meet ``min_confidence``, and add polarity. Does not deduplicate."""
    return news_view(min_confidence).over(scored_news)


def price_bars(raw_trades: DataFrame, seconds: int = MINUTE) -> DataFrame:
    """Aggregate priced trades into one bar per ticker and interval. Null tickers or timestamps form separate bars."""
    return prices_view(seconds).over(raw_trades)


def filter_priced_trades(raw_trades: DataFrame) -> DataFrame:
    """Return the trades used to build bars. Unlike ``clean_trades``, this allows a null ID or ticker."""
    priced_df = cast_to_schema(raw_trades, RAW_TRADES).filter(IS_PRICED)
    return priced_df.withColumns(
        {"ticker": F.upper("ticker"), "action": F.lower("action")}
    )


def filter_with_ticker_and_time(trades: DataFrame) -> DataFrame:
    """Keep trades with a non-null ticker and event timestamp."""
    return trades.filter("ticker IS NOT NULL AND event_timestamp IS NOT NULL")


def distinct_articles(news: DataFrame) -> DataFrame:
    """Return the distinct (article_id, ticker, published_at) keys, dropping any that contain a null."""
    return news.select(*ARTICLE_KEY).dropna().distinct()
