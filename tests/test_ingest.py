"""Tests that every topic message is written exactly once, to either the trades table or quarantine."""

from __future__ import annotations

import pytest

from tests.support import crash_in, message, payload, trade, values
from tickpulse.sources.append_table import AppendOnlyTable, CatalogTable
from tickpulse.sources.tables import stream_table
from tickpulse.streaming.batches import await_queries
from tickpulse.streaming.ingest import (
    TradeIngest,
    ingest_trade_stream,
    publish_trade_messages,
    open_quarantine_table,
)

# Synthetic payload, intentionally truncated.
TRUNCATED_PAYLOAD = payload()[:40]


@pytest.mark.parametrize("writes_before_crash", [1, 2])
def test_crash_does_not_lose_or_duplicate_messages(
    spark, data, folder, writes_before_crash
):
    data.add(trade_messages=[message(0, payload()), message(1, TRUNCATED_PAYLOAD)])
    with crash_in(AppendOnlyTable, "append", call=writes_before_crash, after=True):
        ingest_trade_stream(spark, data.path, folder)
    data.add(trade_messages=[message(2, payload()), message(3, None)])
    assert values(ingest_trade_stream(spark, data.path, folder), "log_offset") == [0, 2]
    assert values(
        open_quarantine_table(spark, folder).read(), "log_offset", "payload"
    ) == [(1, TRUNCATED_PAYLOAD), (3, None)]


def test_second_replay_returns_no_duplicate_trades(spark, data, folder):
    publish_trade_messages(
        spark, data.add(raw_trades=[trade(), trade(volume=2)]), folder
    )
    assert values(publish_trade_messages(spark, data.path, folder), "volume") == [1, 2]


@pytest.mark.parametrize("inserted_before_crash", [False, True])
def test_catalog_table_writes_interrupted_batch_exactly_once(
    spark, data, folder, inserted_before_crash
):
    data.add(trade_messages=[message(0, payload()), message(1, payload())])
    ingest = TradeIngest.into(spark, folder, f"table:trades_{inserted_before_crash}")
    with crash_in(CatalogTable, "_insert", after=inserted_before_crash):
        await_queries(
            ingest.start(
                stream_table(spark, data.path, "trade_messages"), every_seconds=None
            )
        )
    await_queries(
        ingest.start(
            stream_table(spark, data.path, "trade_messages"), every_seconds=None
        )
    )
    assert values(ingest.trades.read(), "log_offset") == [0, 1]


def test_batch_size_splits_input_into_loads_with_one_ingestion_time_each(
    spark, data, folder
):
    for offset in (0, 2):
        data.add(
            trade_messages=[message(offset, payload()), message(offset + 1, payload())]
        )
    ingest = TradeIngest.into(spark, folder)
    await_queries(
        ingest.start(
            stream_table(spark, data.path, "trade_messages", files_per_batch=1),
            every_seconds=None,
        )
    )
    assert len(ingest.trades.loads()) == 2
    assert values(ingest.trades.read().groupBy("ingested_at").count(), "count") == [
        2,
        2,
    ]


def test_deduplication_drops_only_retries_across_restart(spark, data, folder):
    ingest = TradeIngest.into(spark, folder)
    for start_offset in (0, 3):
        payloads = [payload(), payload(trade_id=None), TRUNCATED_PAYLOAD]
        data.add(
            trade_messages=[
                message(offset, text)
                for offset, text in enumerate(payloads, start_offset)
            ]
        )
        await_queries(
            ingest.start(
                stream_table(spark, data.path, "trade_messages"),
                every_seconds=None,
                retry_minutes=5,
            )
        )
    assert values(ingest.trades.read(), "log_offset") == [0, 1, 4]
    assert values(ingest.quarantine.read(), "log_offset") == [2, 5]


def test_deduplication_keeps_late_messages_from_lagging_partition(spark, data, folder):
    for offset, time in enumerate(["12:00:00", "12:00:01", "10:00:00"]):
        data.add(trade_messages=[message(offset, payload(time), time)])
    ingest = TradeIngest.into(spark, folder)
    messages = stream_table(spark, data.path, "trade_messages", files_per_batch=1)
    await_queries(ingest.start(messages, every_seconds=None, retry_minutes=5))
    assert values(ingest.trades.read(), "log_offset") == [0, 1, 2]
