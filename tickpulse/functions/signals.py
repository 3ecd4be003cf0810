"""Market metrics and signals over the columns of staged trades and news."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickpulse.functions.arithmetic import sum_where
from tickpulse.functions.columns import ColumnOrName, as_column
from tickpulse.functions.text import contains_any
from tickpulse.market import AI_TERMS, AI_TICKERS


def traded_value() -> Column:
    """Aggregate function: sum price times volume."""
    return F.sum(F.col("price") * F.col("volume"))


def action_volume(action: str) -> Column:
    """Aggregate function: sum the volume of trades with the given ``action``, or 0 if there are none."""
    return sum_where(F.col("action") == action, "volume")


def net_volume() -> Column:
    """Aggregate function: return buy volume minus sell volume, ignoring other actions."""
    return action_volume("buy") - action_volume("sell")


def is_directional() -> Column:
    """Check whether an article's sentiment is positive or negative."""
    return F.col("sentiment").isin("positive", "negative")


def is_sentiment_correct(start_price: ColumnOrName, end_price: ColumnOrName) -> Column:
    """Check whether the price move matches the sentiment; false for non-directional sentiment or a null price."""
    expected_sign = F.when(F.col("sentiment") == "positive", 1).when(
        F.col("sentiment") == "negative", -1
    )
    return F.coalesce(
        expected_sign == F.signum(as_column(end_price) - as_column(start_price)),
        F.lit(False),
    )


def is_ai_news(
    tickers: Sequence[str] = AI_TICKERS, terms: Sequence[str] = AI_TERMS
) -> Column:
    """Check whether an article belongs to the AI sector. Terms match as substrings, so "ai" matches "said"."""
    return F.col("ticker").isin(*tickers) | contains_any(F.lower("headline"), terms)
