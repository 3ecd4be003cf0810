"""Small synthetic tables full of edge cases: nulls, ties, duplicates, boundary values and unusual text."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests.support import article, at, raw_news_row, message, payload, trade

TICKERS = ["NVDA", "NVDA", "nvda", "MSFT", "SPY", "SPY", " SPY", "", "ÄPFEL"]
HEADLINES = [
    "Nvidia beats and beats",
    "  Nvidia beats and beats ",
    "\tMicrosoft misses ",
    "OPENAI AND ANTHROPIC SINK CHATGPT RIVAL",
    "He said every machine is metal",
    "Ｎｖｉｄｉａ İstanbul ΣΑΣ 😀ev beats",
    "ev2 or ev\nsinks s&p",
    "",
    "filler " * 511 + "beats sinks nvidia",
]
SOURCES = [
    '{"name": "Wire"}',
    '{"id": 1, "name": "B\\u00f6rse"}',
    '{"name": 5}',
    '{"Name": "x"}',
    '{"name": "cu',
    "[]",
]
KEYWORDS = [
    (7, "TSLA", "ev"),
    (3, "NVDA", "nvidia"),
    (4, "NVDX", "nvidia"),
    (9, "NVDA", "vid"),
    (1, "SPY", "s&p"),
]
TERMS = [("beats", 100), ("misses", -101), ("sinks", -99_000), ("said", 5)]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate edge-case rows for the input tables, keyed by table name.

    Timestamps cluster on a few minutes around two midnights and a DST transition, so that lookup matches and ties
    are common.
    """
    rng = random.Random(seed)

    def random_timestamp() -> datetime:
        start = at(rng.choice(["08 19:00:00", "08 19:00:00", "11 19:00:00"]))
        minutes = 60 * rng.randrange(14) + rng.choice([0, 0, 0, 0, 1, 5, 15, 30, 59])
        return start + timedelta(
            minutes=minutes, microseconds=rng.choice([0, 0, 1, 59_999_999])
        )

    def random_delay() -> timedelta:
        return timedelta(
            seconds=rng.choice([-3600, 0, 0.5, 2, 2, 60, 300, 660, 3600, 20_000])
        )

    def inject_nulls(row: dict, *non_nullable: str) -> dict:
        return {
            name: None if name not in non_nullable and rng.random() < 0.04 else value
            for name, value in row.items()
        }

    def random_trade() -> dict:
        event_time = random_timestamp()
        row = trade(
            trade_id=rng.choice(["t", "T", "é"]) + str(rng.randrange(150)),
            ticker=rng.choice(TICKERS),
            action=rng.choice(["buy", "sell", "BUY", "hold"]),
            price=rng.choice(
                [
                    0.0,
                    -1.0,
                    900.0,
                    *(rng.randrange(9_500, 10_500) / 100 for _ in range(40)),
                ]
            ),
            volume=rng.choice(
                [0, -5, 2**31 - 1, *(rng.randrange(1, 500) for _ in range(60))]
            ),
            bid=rng.choice([99.0, 101.0, 0.0]),
            ask=rng.choice([101.0, 100.0, 0.0]),
            trader_id=rng.choice(["hot", "hot", "", *"abcdefg"]),
            trader_type=rng.choice(
                ["retail", "Algo", "algo", "institutional", "algo "]
            ),
            order_type=rng.choice(["market", "LIMIT", "stop", "iceberg"]),
            execution_latency_ms=rng.choice([-3, 0, 1, 2, 10, 10, 450, 2**31 - 1]),
            session=rng.choice(["regular", "AFTER_HOURS", "pre_market"]),
            event_timestamp=event_time,
            ingested_at=event_time + random_delay(),
        )
        return inject_nulls(row, "ingested_at")

    def random_article() -> dict:
        published_at = random_timestamp()
        row = article(
            article_id=f"a{rng.randrange(90)}",
            ticker=rng.choice([*TICKERS, "GENERAL"]),
            headline=rng.choice(HEADLINES),
            source=rng.choice(["Wire", "wire", ""]),
            published_at=published_at,
            ingested_at=published_at + random_delay(),
            sentiment=rng.choice(
                ["positive", "negative", "negative", "neutral", "Positive", "mixed"]
            ),
            sentiment_score=rng.choice([0.29, 0.3, 0.4999, 0.5, 0.7, 0.7, 0.9, 1.0]),
        )
        return inject_nulls(row, "ingested_at")

    def random_raw_news_row(index: int) -> dict:
        timestamps = {
            "extracted_at": random_timestamp(),
            "publishedat": at(rng.choice(["10:00:00", "11:00:00"])),
        }
        row = raw_news_row(
            f"a{index}", rng.choice(HEADLINES), source=rng.choice(SOURCES), **timestamps
        )
        return inject_nulls(row, "raw_id", "extracted_at")

    trades = [random_trade() for _ in range(900)]
    news = [random_article() for _ in range(300)]
    published_trades = [
        *trades[:40],
        *trades[:5],
        *(random_trade() | {"trade_id": f"new{i % 15}"} for i in range(25)),
    ]
    malformed_payloads = [
        None,
        "",
        "[]",
        "{}",
        payload()[:-9],
        payload(price="1.5"),
        payload(volume=12.5, ticker=7),
    ]
    payloads = [
        *(payload(**row) for row in published_trades),
        payload(trade_id=None),
        *malformed_payloads,
    ]
    return {
        "raw_trades": trades + trades[:30] + [trades[0]] * 60,
        "scored_news": news + news[:20],
        "landed_headlines": [random_raw_news_row(i) for i in range(60, 180)],
        "trade_messages": [
            message(
                offset,
                text,
                rng.choice(["11 20:00:00", "12 00:00:00", "20 00:00:00"]),
                offset % 3,
            )
            for offset, text in enumerate(payloads)
        ],
        "ticker_keywords": KEYWORDS,
        "sentiment_terms": TERMS,
    }
