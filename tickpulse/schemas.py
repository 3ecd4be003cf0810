"""Explicit schemas for the input tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


TRADE_EVENT = StructType(
    _fields(
        trade_id=StringType(),
        ticker=StringType(),
        action=StringType(),
        price=DoubleType(),
        volume=IntegerType(),
        bid=DoubleType(),
        ask=DoubleType(),
        spread=DoubleType(),
        trader_id=StringType(),
        trader_type=StringType(),
        order_type=StringType(),
        execution_latency_ms=IntegerType(),
        session=StringType(),
        event_timestamp=TimestampType(),
    )
)

RAW_TRADES = StructType(TRADE_EVENT.fields + _fields(ingested_at=TimestampType()))

MESSAGE_POSITION = StructType(_fields(log_partition=LongType(), log_offset=LongType()))

TRADE_MESSAGES = StructType(
    MESSAGE_POSITION.fields + _fields(appended_at=TimestampType(), payload=StringType())
)

INGESTED_TRADES = StructType(MESSAGE_POSITION.fields + RAW_TRADES.fields)

REJECTED_MESSAGES = StructType(
    MESSAGE_POSITION.fields
    + _fields(reason=StringType(), field_name=StringType(), payload=StringType())
)

LANDED_HEADLINES = StructType(
    _fields(
        raw_id=StringType(),
        extracted_at=TimestampType(),
        title=StringType(),
        source=StringType(),
        publishedat=TimestampType(),
        description=StringType(),
        url=StringType(),
    )
)

SCORED_NEWS = StructType(
    _fields(
        article_id=StringType(),
        ticker=StringType(),
        headline=StringType(),
        source=StringType(),
        published_at=TimestampType(),
        ingested_at=TimestampType(),
        sentiment=StringType(),
        sentiment_score=DoubleType(),
    )
)

TICKER_KEYWORDS = StructType(
    _fields(rule_id=LongType(), ticker=StringType(), keyword=StringType())
)

SENTIMENT_TERMS = StructType(_fields(term=StringType(), weight=IntegerType()))

INPUT_TABLES = {
    "raw_trades": RAW_TRADES,
    "trade_messages": TRADE_MESSAGES,
    "landed_headlines": LANDED_HEADLINES,
    "scored_news": SCORED_NEWS,
    "ticker_keywords": TICKER_KEYWORDS,
    "sentiment_terms": SENTIMENT_TERMS,
}
