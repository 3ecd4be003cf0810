"""Tests for the trade message format. All payloads are synthetic, and many are intentionally malformed."""

from __future__ import annotations

import json

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    message,
    payload,
    to_records,
    trade,
    values,
)
from tickpulse.schemas import TRADE_EVENT
from tickpulse.sources.messages import select_accepted, decode_trades, encode_trade
from tickpulse.sources.topic import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)
from tickpulse.streaming.ingest import publish_trades


def decode(spark, *payloads: str | None) -> list[dict]:
    messages = create_df(
        spark,
        "trade_messages",
        [message(offset, text) for offset, text in enumerate(payloads)],
    )
    return sorted(
        to_records(decode_trades(messages)), key=lambda row: row["log_offset"]
    )


def get_rejection_reasons(spark, *payloads: str | None) -> list[tuple]:
    return [(row["reason"], row["field_name"]) for row in decode(spark, *payloads)]


def payload_with_literal(name: str, literal: str) -> str:
    """Return an otherwise valid payload with one field set to a raw JSON literal."""
    return payload(**{name: "@"}).replace('"@"', literal)


def payload_without(*names: str, **overrides) -> str:
    return json.dumps(
        {
            key: value
            for key, value in json.loads(payload(**overrides)).items()
            if key not in names
        }
    )


def test_decoding_ignores_json_formatting_and_extra_keys(spark):
    event = json.loads(payload())
    variants = [
        payload(),
        json.dumps(event, separators=(",", ":")),
        json.dumps(event, indent=1, sort_keys=True),
        json.dumps({"venue": {"price": "n/a", "lit": [True]}, "Price": "x", **event}),
        f" \n{payload()}\r\n",
    ]
    expected = {name: trade()[name] for name in TRADE_EVENT.names} | {"reason": None}
    assert [
        {name: row[name] for name in expected} for row in decode(spark, *variants)
    ] == [expected] * len(variants)


def test_decoding_preserves_edge_case_values(spark):
    edge_values = {"ticker": ' n"v\\dä\n', "price": -1e-7, "volume": -(2**31), "bid": 7}
    edge_values |= {"action": None, "event_timestamp": None}
    (row,) = decode(spark, payload(**edge_values))
    assert {name: row[name] for name in [*edge_values, "reason"]} == edge_values | {
        "reason": None
    }


def test_timestamps_are_parsed_with_microsecond_precision_for_any_utc_offset(spark):
    timestamps = [
        "2025-03-06T10:00:00.000001Z",
        "2025-03-06T06:00:00.000001-04:00",
        "2025-03-06T15:30:00+05:30",
    ]
    rows = decode(
        spark, *(payload(event_timestamp=timestamp) for timestamp in timestamps)
    )
    assert [row["event_timestamp"] for row in rows] == [
        at("10:00:00.000001"),
        at("10:00:00.000001"),
        at("10:00:00"),
    ]


def test_rejects_payloads_that_are_not_a_single_json_object(spark):
    valid = payload()
    non_objects = [None, "", " ", "null", "7", '"text"', "[]", f"[{valid}]"]
    malformed = [
        valid[:-1],
        valid + "x",
        valid + valid,
        f"{valid},{valid}",
        valid + "]",
        valid.replace('"', "'"),
    ]
    non_standard = [
        payload_with_literal("price", "NaN"),
        payload_with_literal("volume", "007"),
        payload_with_literal("ticker", '"a\nb"'),
        valid[:-1] + ",}",
    ]
    payloads = [*non_objects, *malformed, *non_standard]
    assert get_rejection_reasons(spark, *payloads) == [("not_object", None)] * len(
        payloads
    )


def test_reports_first_missing_key_before_any_bad_value(spark):
    payloads = [
        "{}",
        payload_without("session", "bid"),
        payload_without("session", price="1"),
        payload().replace('"ask"', '"Ask"'),
    ]
    assert get_rejection_reasons(spark, *payloads) == [
        ("missing_key", name) for name in ("trade_id", "bid", "session", "ask")
    ]


def test_reports_field_name_on_type_mismatch(spark):
    invalid_literals = {
        "ticker": ["7", "true", "{}", '["NVDA"]'],
        "price": ['"1.5"', '"NaN"', '""', "false"],
        "volume": ["12.5", "12.0", "1e2", '"12"', "2147483648", "1" * 30],
        "event_timestamp": [
            "1741255200",
            '"2025-03-06T10:00:00"',
            '"2025-03-06"',
            '"2025-02-30T10:00:00Z"',
            '"now"',
        ],
    }
    cases = [
        (name, literal)
        for name, literals in invalid_literals.items()
        for literal in literals
    ]
    assert get_rejection_reasons(
        spark, *(payload_with_literal(*case) for case in cases)
    ) == [("bad_value", name) for name, _ in cases]
    assert get_rejection_reasons(spark, payload(volume=1.5, action=1)) == [
        ("bad_value", "action")
    ]


def test_encoding_includes_all_keys_and_omits_zero_fractional_seconds(spark):
    trades = create_df(
        spark,
        "raw_trades",
        [trade("10:00:00.250000"), trade("10:00:01"), trade(None, ticker="a\nb")],
    )
    lines = values(trades.withColumn("payload", encode_trade()), "payload")
    events = [json.loads(line) for line in lines]
    assert [list(event) for event in events] == [TRADE_EVENT.names] * 3
    expected_timestamps = [
        "2025-03-06T10:00:00.250000+00:00",
        "2025-03-06T10:00:01+00:00",
        None,
    ]
    assert [event["event_timestamp"] for event in events] == expected_timestamps
    assert not any("\n" in line for line in lines)


def test_published_trades_round_trip_with_unique_offsets(spark, folder):
    extreme_trades = [
        trade(price=0.1 + 0.2, bid=1e-300, ask=1e300, spread=-0.0, ticker="😀\t\x00")
    ]
    trades = create_df(
        spark, "raw_trades", generate_edge_case_tables()["raw_trades"] + extreme_trades
    )
    topic = FolderTopic(folder)
    publish_trades(trades, topic)
    publish_trades(trades, topic)
    messages = topic.read(spark)
    decoded = select_accepted(decode_trades(messages)).select(*TRADE_EVENT.names)
    assert to_records(decoded) == to_records(
        trades.union(trades).select(*TRADE_EVENT.names)
    )
    assert (
        messages.select("log_partition", "log_offset").distinct().count()
        == messages.count()
    )


def test_open_topic_resolves_kafka_and_folder_addresses():
    assert open_topic("/data/topic") == FolderTopic("/data/topic")
    assert open_topic("kafka://one:9092,two:9092/trades") == KafkaTopic(
        "one:9092,two:9092", "trades"
    )
    with pytest.raises(ValueError, match="host:port/topic"):
        open_topic("kafka://one:9092")


def test_kafka_topic_reads_from_earliest_offset_in_bounded_batches():
    assert KafkaTopic("one:9092", "trades").source_options(batch_size=100) == {
        "kafka.bootstrap.servers": "one:9092",
        "subscribe": "trades",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "100",
        "maxRecordsPerPartition": "100000",
    }


def test_kafka_records_are_converted_to_messages(spark):
    schema = "value binary, partition int, offset bigint, timestamp timestamp"
    kafka_records = create_df(
        spark,
        schema,
        [("é".encode(), 2, 5, at("10:00:00")), (None, 0, 6, at("10:00:00"))],
    )
    expected = create_df(
        spark, "trade_messages", [message(5, "é", partition=2), message(6, None)]
    )
    assert_same_rows(from_kafka_records(kafka_records), expected)
