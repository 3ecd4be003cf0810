"""Test that sketch estimates stay within their error bounds when compared with exact results."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.support import (
    DataFolder,
    fixture_data_dir,
    query_records,
    to_records,
    trade,
    values,
)
from tickpulse.analytics import sketches
from tickpulse.plans.inputs import load_trades


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write a multi-file, single-ticker dataset with far more traders and latencies than any sketch tracks exactly."""
    rng = random.Random(5)
    data = DataFolder(tmp_path_factory.mktemp("crowded"))
    for day in (6, 7, 8, 9):
        trader_ids = (
            ["just in"] * 100
            + ["just out"] * 79
            + [f"t{rng.randrange(60_000)}" for _ in range(19_821)]
        )
        template = trade(f"0{day} 10:00:00")
        latencies = (int(rng.lognormvariate(8, 2)) for _ in trader_ids)
        rows = zip(trader_ids, latencies, strict=True)
        data.add(
            raw_trades=[
                template | {"trader_id": trader_id, "execution_latency_ms": ms}
                for trader_id, ms in rows
            ]
        )
    return data.path


@pytest.fixture(params=["given", "odd", "crowded"])
def data_dir(request) -> str:
    return (
        fixture_data_dir()
        if request.param == "given"
        else request.getfixturevalue(f"{request.param}_dir")
    )


def test_latency_percentiles_are_observed_values_within_one_percent_rank_error(
    spark, data_dir
):
    latencies_by_group = defaultdict(list)
    latency_query = "SELECT ticker, trade_date, execution_latency_ms AS ms FROM timed_trades WHERE ms IS NOT NULL"
    for row in sorted(
        query_records(latency_query, data_dir), key=lambda row: row["ms"]
    ):
        for day in (row["trade_date"], None):
            latencies_by_group[row["ticker"], day].append(row["ms"])

    estimates = to_records(sketches.approx_latency_percentiles(spark, data_dir))
    assert len(estimates) == len(latencies_by_group)
    for row in estimates:
        latencies = latencies_by_group[row["ticker"], row["trade_date"]]
        assert row["trades"] == len(latencies)
        assert row["p50_latency_ms"] <= row["p95_latency_ms"] <= row["p99_latency_ms"]
        for column, quantile in sketches.LATENCY_QUANTILES.items():
            lower_rank = bisect_left(latencies, row[column])
            upper_rank = bisect_right(latencies, row[column])
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.01) * len(latencies)
            assert upper_rank >= (quantile - 0.01) * len(latencies)


def test_distinct_trader_counts_are_within_five_percent(spark, data_dir):
    traders_by_group = defaultdict(list)
    for row in query_records(
        "SELECT ticker, trade_date, trader_id FROM timed_trades WHERE trader_id IS NOT NULL",
        data_dir,
    ):
        traders_by_group[row["ticker"], row["trade_date"]].append(row["trader_id"])

    estimates = to_records(sketches.approx_distinct_traders(spark, data_dir))
    assert len(estimates) == len(traders_by_group)
    for row in estimates:
        daily_traders = [
            traders_by_group.get(
                (row["ticker"], row["trade_date"] - timedelta(lag)), []
            )
            for lag in range(3)
        ]
        assert row["trades"] == len(daily_traders[0])
        assert row["traders_1d"] == pytest.approx(len(set(daily_traders[0])), rel=0.05)
        assert row["traders_3d"] == pytest.approx(
            len(set().union(*daily_traders)), rel=0.05
        )


def test_distinct_counts_are_unaffected_by_duplicates_and_row_order(spark, crowded_dir):
    trades_df = load_trades(spark, crowded_dir)
    columns = ("trade_date", "traders_1d", "traders_3d")
    expected = values(sketches.distinct_traders(trades_df), *columns)
    assert (
        values(
            sketches.distinct_traders(trades_df.union(trades_df).repartition(5)),
            *columns,
        )
        == expected
    )


def test_finds_all_heavy_hitters_with_counts_within_error_bound(spark, data_dir):
    exact_counts = Counter(
        row["id"]
        for row in query_records(
            "SELECT trader_id AS id FROM trades WHERE id IS NOT NULL", data_dir
        )
    )
    total = exact_counts.total()
    heavy_hitters = values(
        sketches.approx_heavy_traders(spark, data_dir),
        "trader_id",
        "estimated_trades",
        "total_trades",
    )
    assert {
        trader_id for trader_id, count in exact_counts.items() if count >= 0.005 * total
    } <= {trader_id for trader_id, _, _ in heavy_hitters}
    for trader_id, estimate, reported_total in heavy_hitters:
        assert exact_counts[trader_id] >= 0.004 * total
        assert abs(estimate - exact_counts[trader_id]) <= 0.001 * total
        assert reported_total == total
