"""Tests for the column expression helpers."""

from __future__ import annotations

import statistics
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import at, create_df, to_records, values
from tickpulse.functions.arithmetic import div0
from tickpulse.functions.clock import (
    HOUR,
    floor_time,
    local_date,
    market_session,
    on_utc_dates,
    shift_time,
    utc_date,
    utc_hour,
)
from tickpulse.functions.statistics import (
    correlation,
    slope,
    weighted_mean,
    weighted_stddev,
)
from tickpulse.functions.text import map_ticker
from tickpulse.news.headlines import extract_outlet_name


def evaluate_expression(spark, schema, rows, expression) -> list:
    """Evaluate the expression on each row and return the results in input order."""
    indexed_df = create_df(
        spark,
        f"number int, {schema}",
        [(index, *row) for index, row in enumerate(rows)],
    )
    return [
        result
        for _, result in values(
            indexed_df.withColumn("result", expression), "number", "result"
        )
    ]


def test_div0_returns_zero_for_zero_divisor_and_propagates_nulls(spark):
    pairs = [(1, 0), (None, 0), (1, None), (3, 2)]
    assert evaluate_expression(spark, "a int, b int", pairs, div0("a", "b")) == [
        0,
        None,
        None,
        1.5,
    ]


def test_calendar_fields_use_utc_including_before_epoch(spark):
    timestamps = [
        (at("23:59:59.999999"),),
        (datetime(1969, 12, 31, 23, 59, 59, 1, UTC),),
        (None,),
    ]
    assert evaluate_expression(spark, "t timestamp", timestamps, utc_date("t")) == [
        date(2025, 3, 6),
        date(1969, 12, 31),
        None,
    ]
    assert evaluate_expression(spark, "t timestamp", timestamps, utc_hour("t")) == [
        23,
        23,
        None,
    ]
    expected_hours = [at("23:00:00"), datetime(1969, 12, 31, 23, tzinfo=UTC), None]
    assert (
        evaluate_expression(spark, "t timestamp", timestamps, floor_time("t", HOUR))
        == expected_hours
    )


def test_date_ranges_are_start_inclusive_and_end_exclusive(spark):
    times = [
        "05 23:59:59.999999",
        "06 00:00:00",
        "07 23:59:59.999999",
        "08 00:00:00",
        "09 12:00:00",
    ]
    date_filter = on_utc_dates("t", [date(2025, 3, day) for day in (9, 6, 7)])
    assert evaluate_expression(
        spark, "t timestamp", [(at(time),) for time in times], date_filter
    ) == [False, True, True, False, True]


def test_shift_time_adds_elapsed_time_across_dst_transition(spark):
    assert evaluate_expression(
        spark, "t timestamp", [(at("09 04:00:00"),)], shift_time("t", 4 * HOUR)
    ) == [at("09 08:00:00")]


def test_market_session_boundaries_are_4am_9am_and_4pm(spark):
    times = [
        (at(time),)
        for time in (
            "03:59:59",
            "04:00:00",
            "08:59:59",
            "09:00:00",
            "15:59:59",
            "16:00:00",
        )
    ]
    sessions = [
        "after_hours",
        "pre_market",
        "pre_market",
        "regular",
        "regular",
        "after_hours",
        None,
    ]
    assert (
        evaluate_expression(
            spark, "t timestamp", [*times, (None,)], market_session("t", "UTC")
        )
        == sessions
    )


def test_market_session_and_local_date_follow_exchange_dst(spark):
    mornings = [(at("08 13:30:00"),), (at("09 13:30:00"),)]
    assert evaluate_expression(spark, "t timestamp", mornings, market_session("t")) == [
        "pre_market",
        "regular",
    ]
    nights = [(at("09 04:30:00"),), (at("10 04:30:00"),)]
    assert evaluate_expression(spark, "t timestamp", nights, local_date("t")) == [
        date(2025, 3, 8),
        date(2025, 3, 10),
    ]


def test_map_ticker_returns_first_ticker_with_keyword_substring_match(spark):
    titles = [
        ("Tesla and Apple",),
        ("every day",),
        ("Federal Reserve",),
        ("MACHINE",),
        ("nothing",),
        ("",),
    ]
    expected = ["AAPL", "TSLA", "SPY", "AAPL", "GENERAL", "GENERAL"]
    assert (
        evaluate_expression(spark, "title string", titles, map_ticker("title"))
        == expected
    )
    custom_mapping = map_ticker("title", {"X": ["A.C"]})
    assert evaluate_expression(
        spark, "title string", [("a.c",), ("abc",)], custom_mapping
    ) == ["X", "GENERAL"]


def test_extract_outlet_name_requires_string_name_in_valid_json_object(spark):
    # Synthetic source values, most of them intentionally invalid.
    invalid = [
        '{"name": 5}',
        '{"name": null}',
        '{"Name": "x"}',
        '{"name": "x", ',
        '[{"name": "x"}]',
        '{"name": "x"} y',
    ]
    sources = [
        (text,)
        for text in [
            '{"id": null, "name": "B\\u00f6rse"}',
            '{"name": ""}',
            *invalid,
            "",
            None,
        ]
    ]
    assert evaluate_expression(
        spark, "source string", sources, extract_outlet_name("source")
    ) == ["Börse", "", *[None] * 8]


def test_weighted_statistics_match_unweighted_statistics_of_repeated_rows(spark):
    rows = [(1.0, 2.5, 3), (-1.0, 0.25, 1), (0.0, -4.0, 2)]
    xs, ys = zip(*((x, y) for x, y, weight in rows for _ in range(weight)), strict=True)
    aggregations = [
        weighted_mean("y", "w"),
        weighted_stddev("y", "w"),
        correlation("x", "y", "w"),
        slope("x", "y", "w"),
    ]
    actual = (
        create_df(spark, "x double, y double, w bigint", rows)
        .agg(*aggregations)
        .first()
    )
    expected_fit = (
        statistics.correlation(xs, ys),
        statistics.linear_regression(xs, ys).slope,
    )
    assert tuple(actual) == pytest.approx(
        (statistics.mean(ys), statistics.stdev(ys), *expected_fit)
    )


def test_constant_column_has_null_correlation_and_zero_stddev(spark):
    df = create_df(
        spark, "x double, y double, w bigint", [(float(x), 0.1, x) for x in range(1, 8)]
    )
    aggregations = {
        "r": correlation("x", "y", "w"),
        "slope": slope("x", "y"),
        "spread": weighted_stddev("y", "w"),
    }
    result_df = df.agg(
        *(expression.alias(name) for name, expression in aggregations.items())
    )
    assert to_records(result_df) == [{"r": None, "slope": None, "spread": 0.0}]
    assert df.filter(F.col("w") == 1).agg(aggregations["spread"]).first()[0] is None
