"""Test that streaming results are independent of arrival order, batch boundaries and restarts."""

from __future__ import annotations

import random

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    article,
    assert_matches_sql,
    at,
    crash_in,
    fixture_data_dir,
    message,
    payload,
    query_records,
    trade,
    values,
)
from tickpulse.jobs import JOBS
from tickpulse.sources import tables
from tickpulse.sources.partitioned_table import PartitionedTable
from tickpulse.sources.tables import stream_table
from tickpulse.streaming.activity import (
    HourlyFlow,
    stream_hourly_flow,
    stream_trader_sessions,
)
from tickpulse.streaming.alerts import stream_volume_spikes
from tickpulse.streaming.final_bars import FinalBars, TopicBars, stream_topic_bars
from tickpulse.streaming.news_moves import stream_news_price_moves
from tickpulse.streaming.prices import QuoteBoard, SlidingVwap
from tickpulse.streaming.unique_trades import UniqueTrades

LIVE_TABLES = [
    "stream_minute_bars",
    "stream_sliding_vwap",
    "stream_latest_quotes",
    "stream_hourly_flow",
    "stream_trader_sessions",
    "stream_unique_trades",
    "stream_volume_spikes",
    "stream_ai_event_alerts",
    "stream_news_price_moves",
]


@pytest.mark.parametrize("job", LIVE_TABLES)
def test_live_table_matches_full_recompute_after_each_restart(spark, data, folder, job):
    source_tables = {
        name: generate_edge_case_tables()[name]
        for name in ("raw_trades", "scored_news")
    }
    for rows in source_tables.values():
        random.Random(1).shuffle(rows)
    # Keep the last batch small so that it affects only some of the stored date partitions.
    for batch_slice in (slice(0, 150), slice(150, -2), slice(-2, None)):
        data.add(**{name: rows[batch_slice] for name, rows in source_tables.items()})
        assert_matches_sql(JOBS[job](spark, data.path, folder), job, data.path)


def test_batch_replay_after_crash_is_idempotent(spark, data, folder):
    for volume in (1, 10):
        with crash_in(HourlyFlow, "apply", after=True):
            stream_hourly_flow(
                spark, data.add(raw_trades=[trade(volume=volume)]), folder
            )
        flow_df = stream_hourly_flow(spark, data.path, folder)
    assert values(flow_df, "total_trades", "total_volume") == [(2, 11)]


def test_running_query_updates_table_as_data_arrives(spark, data, folder):
    job = QuoteBoard(spark, folder)
    data.add(raw_trades=[trade("07 10:00:00", price=5.0)])
    (query,) = job.start(stream_table(spark, data.path, "raw_trades"), every_seconds=1)
    try:
        query.processAllAvailable()
        assert values(job.read(), "price", "day_high", "day_volume") == [(5.0, 5.0, 1)]
        data.add(
            raw_trades=[
                trade("07 09:00:00", price=8.0),
                trade("06 23:00:00", price=9.0),
            ]
        )
        query.processAllAvailable()
        assert values(job.read(), "price", "day_high", "day_volume") == [(5.0, 8.0, 2)]
    finally:
        query.stop()


def test_late_trade_merges_sessions_across_midnight(spark, data, folder):
    sessions_df = stream_trader_sessions(
        spark, data.add(raw_trades=[trade("06 23:53:00"), trade("07 00:03:00")]), folder
    )
    assert values(sessions_df, "trades") == [1, 1]
    sessions_df = stream_trader_sessions(
        spark, data.add(raw_trades=[trade("06 23:58:00")]), folder
    )
    assert values(sessions_df, "session_start", "session_end", "trades") == [
        (at("06 23:53:00"), at("07 00:03:00"), 3)
    ]


def test_late_trade_retracts_next_day_alert_despite_crash(spark, data, folder):
    baseline_trades = [trade(f"06 {hour}:00:00") for hour in (20, 21, 22)]
    alerts_df = stream_volume_spikes(
        spark,
        data.add(raw_trades=[*baseline_trades, trade("07 01:00:00", volume=3)]),
        folder,
    )
    assert values(alerts_df, "hour_start", "spike_ratio") == [(at("07 01:00:00"), 3.0)]
    with crash_in(PartitionedTable, "replace"):
        stream_volume_spikes(
            spark, data.add(raw_trades=[trade("06 20:30:00", volume=9)]), folder
        )
    assert stream_volume_spikes(spark, data.path, folder).isEmpty()


def test_price_after_midnight_joins_to_previous_day_article(spark, data, folder):
    data.add(scored_news=[article("06 23:30:00")], raw_trades=[trade("06 23:30:10")])
    assert stream_news_price_moves(spark, data.path, folder).isEmpty()
    moves_df = stream_news_price_moves(
        spark, data.add(raw_trades=[trade("07 00:30:59", price=11.0)]), folder
    )
    assert values(moves_df, "pct_change_1hr", "sentiment_correct_1hr") == [(10.0, True)]


def test_unique_trades_deduplicates_across_batches(spark, data, folder):
    job = UniqueTrades(spark, folder)
    data.add(raw_trades=[trade(), trade(trade_id=None)])
    data.add(raw_trades=[trade()])
    assert job.catch_up(data.path, files_per_batch=1).count() == 1
    assert values(job.quarantine.read(), "trade_id") == [None]


def test_final_bars_are_independent_of_batch_boundaries_and_restarts(
    spark, data, folder
):
    trades = sorted(
        generate_edge_case_tables()["raw_trades"], key=lambda row: row["ingested_at"]
    )
    for start in range(0, len(trades), 400):
        data.add(raw_trades=trades[start : start + 200])
        data.add(raw_trades=trades[start + 200 : start + 400])
        bars_df = FinalBars(spark, folder).catch_up(data.path, files_per_batch=1)
        assert assert_matches_sql(bars_df, "stream_final_bars", data.path) > 0


def test_final_bars_lose_no_trades_when_overlapping_backlog_spans_batches(
    spark, data, folder
):
    for file_index in range(3):
        data.add(raw_trades=generate_edge_case_tables()["raw_trades"][file_index::3])
    job = FinalBars(spark, folder)
    with crash_in(FinalBars, "_emit", call=2):
        job.catch_up(data.path, files_per_batch=1)
    assert (
        assert_matches_sql(job.catch_up(data.path), "stream_final_bars", data.path) > 0
    )

    backdated_trade = trade(trade_id="backdated")
    job.catch_up(data.add(raw_trades=[backdated_trade]))
    bar_trade_count = sum(values(job.read().union(job.read_withheld()), "trade_count"))
    assert bar_trade_count + job.read_late_trades().count() == len(
        query_records("FROM ticks", data.path)
    )
    assert "backdated" in values(job.read_late_trades(), "trade_id")


def test_topic_bars_lose_no_trades_with_one_batch_per_partition(
    spark, data, folder, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_BATCH_BYTES", 1)
    messages = pq.read_table(f"{fixture_data_dir('sf0.001')}/trade_messages.parquet")
    for partition in messages["log_partition"].unique():
        data.add(trade_messages=messages.filter(pc.field("log_partition") == partition))
    job = TopicBars(spark, folder)
    assert (
        assert_matches_sql(job.catch_up(data.path), "stream_topic_bars", data.path) > 0
    )

    valid_predicate = "price > 0 AND volume > 0 AND ticker IS NOT NULL AND event_timestamp IS NOT NULL"
    sent_trades = query_records(
        f"SELECT * REPLACE (upper(ticker) AS ticker) FROM sent_trades WHERE {valid_predicate}",
        data.path,
    )
    late_offsets = set(values(job.read_late_trades(), "log_partition", "log_offset"))
    on_time_trades = [
        row
        for row in sent_trades
        if (row["log_partition"], row["log_offset"]) not in late_offsets
    ]
    ticks = {
        (
            row["ticker"],
            row["event_timestamp"],
            row["trade_id"],
            row["price"],
            row["volume"],
        )
        for row in on_time_trades
    }
    assert sum(values(job.read().union(job.read_withheld()), "trade_count")) == len(
        ticks
    )


def test_lagging_partition_holds_back_watermark_of_running_query(spark, data, folder):
    job = TopicBars(spark, folder)
    data.add(
        trade_messages=[
            message(0, payload()),
            message(1, None, "11:00:00"),
            message(0, None, partition=1),
        ]
    )
    (query,) = job.start(
        stream_table(spark, data.path, "trade_messages"), every_seconds=1
    )
    try:
        query.processAllAvailable()
        assert job.read().isEmpty()
        data.add(
            trade_messages=[
                message(1, payload("10:00:30"), "10:01:00", 1),
                message(2, None, "10:11:00", 1),
            ]
        )
        query.processAllAvailable()
        assert values(job.read(), "trade_count") == [2]
    finally:
        query.stop()


def test_final_bars_close_on_ingestion_time_only(spark, data, folder):
    job = FinalBars(spark, folder)
    future_dated_trade = trade("12:00:00", ingested_at=at("10:10:59.999999"))
    assert job.catch_up(
        data.add(raw_trades=[trade("10:00:00"), future_dated_trade])
    ).isEmpty()

    on_time_trade = trade("10:00:01", ingested_at=at("10:10:59.999999"))
    late_trade = trade("10:00:02", ingested_at=at("10:11:00"))
    bars_df = job.catch_up(data.add(raw_trades=[on_time_trade, late_trade]))
    assert values(bars_df, "bar_timestamp", "trade_count") == [(at("10:00:00"), 2)]
    assert values(job.read_late_trades(), "trade_id") == [late_trade["trade_id"]]


def test_topic_bars_deduplicate_retries_and_stay_open_after_future_dated_trade(
    spark, data, folder
):
    first_batch = [message(0, payload("10:00:05")), message(1, payload("31 10:00:00"))]
    assert stream_topic_bars(
        spark, data.add(trade_messages=first_batch), folder
    ).isEmpty()
    times = ["10:00:05", "10:00:06", "10:11:00"]
    second_batch = [
        message(offset, payload(time), time) for offset, time in enumerate(times, 2)
    ]
    bars_df = stream_topic_bars(spark, data.add(trade_messages=second_batch), folder)
    assert values(bars_df, "bar_timestamp", "trade_count") == [(at("10:00:00"), 2)]


def test_sliding_window_duration_must_be_multiple_of_step(spark, folder):
    with pytest.raises(ValueError, match="whole number of steps"):
        SlidingVwap(spark, folder, window_minutes=7, step_minutes=5)
