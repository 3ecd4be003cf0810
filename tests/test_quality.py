"""Test data quality checks: column tests, source freshness and reconciliation."""

from __future__ import annotations

from tests.support import at, create_df, message, payload, trade, values
from tickpulse.quality.column_tests import (
    AcceptedValues,
    NotNull,
    Unique,
    find_failures,
    run_tests,
)
from tickpulse.quality.freshness import (
    SOURCES,
    breach_periods,
    check_source_freshness,
    freshness,
)
from tickpulse.quality.reconcile import find_topic_discrepancies

TRADES_SOURCE = SOURCES[0]


def test_nulls_fail_only_the_not_null_check(spark):
    models = {
        "orders": create_df(
            spark,
            "id string, side string",
            zip(["a", "a", "a", "b", None, None], "bbsxxy"),
        )
    }
    tests_by_model = {
        "orders": [
            NotNull("id"),
            Unique("id"),
            AcceptedValues("side", ("b", "s")),
            NotNull("side"),
        ]
    }
    assert values(
        run_tests(models, tests_by_model),
        "column_name",
        "test",
        "failures",
        "failing_rows",
        "status",
    ) == [
        ("id", "not_null", 2, 2, "fail"),
        ("id", "unique", 1, 3, "fail"),
        ("side", "accepted_values", 2, 3, "fail"),
        ("side", "not_null", 0, 0, "pass"),
    ]
    failures = values(find_failures(models, tests_by_model), "bad_value", "row_count")
    assert failures == [(None, 2), ("a", 3), ("x", 2), ("y", 1)]


def test_age_equal_to_freshness_threshold_is_not_a_breach(spark):
    trades_df = create_df(
        spark, "raw_trades", [trade("10:00:00", price=None), trade("09:00:00")]
    )
    times = ["09:00:00", "10:01:00", "10:01:00.000001", "10:05:00", "10:05:00.000001"]
    statuses = [
        freshness(trades_df, TRADES_SOURCE, at(time)).first().status for time in times
    ]
    assert statuses == ["pass", "pass", "warn", "warn", "error"]


def test_never_loaded_source_has_error_status(spark, data):
    report_df = check_source_freshness(spark, data.path, now=None)
    assert (
        values(report_df, "max_loaded_at", "age_seconds", "status")
        == [(None, None, "error")] * 2
    )


def test_detects_freshness_breaches_within_and_across_dates(spark):
    load_times = [
        "06 23:57:30",
        "06 23:58:30",
        "06 23:59:30.5",
        "09 00:00:00",
        "09 00:00:00",
    ]
    breaches_df = breach_periods(
        create_df(spark, "raw_trades", map(trade, load_times)), TRADES_SOURCE
    )
    assert values(breaches_df, "gap_seconds", "status") == [
        (60.5, "warn"),
        (2 * 86_400 + 29.5, "error"),
    ]


def test_discrepancy_gets_first_matching_status(spark):
    def make_message(trade_id: str, time: str = "10:00:00", **overrides):
        return message(0, payload(trade_id=trade_id, **overrides), time)

    messages = [
        make_message("sound", price=None),
        make_message("pending", "10:00:01"),
        make_message("lost"),
        make_message("altered"),
        make_message("repeated"),
    ]
    stored_trades = [
        trade(trade_id="sound", price=None),
        trade(trade_id="unsent"),
        *(trade(trade_id="altered", volume=volume) for volume in (1, 2)),
        *[trade(trade_id="repeated")] * 2,
    ]
    discrepancies_df = find_topic_discrepancies(
        create_df(spark, "trade_messages", messages),
        create_df(spark, "raw_trades", stored_trades),
    )
    assert values(discrepancies_df, "trade_id", "status") == [
        (name, name) for name in ("altered", "lost", "pending", "repeated")
    ]
