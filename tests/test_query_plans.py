"""Test the physical plan properties that determine how the jobs scale."""

from __future__ import annotations

import re

import pytest

from tests.support import fixture_data_dir, get_query_plan
from tickpulse.jobs import JOBS
from tickpulse.plans.inputs import load_trades
from tickpulse.plans.marts import trade_activity
from tickpulse.plans.staging import filter_priced_trades
from tickpulse.sources.messages import select_accepted, decode_trades
from tickpulse.sources.tables import read_table


def get_job_plan(spark, job: str, mode: str = "simple") -> str:
    return get_query_plan(JOBS[job](spark, fixture_data_dir("sf0.001")), mode)


def get_scanned_columns(formatted_plan: str) -> set[str]:
    schemas = re.findall(r"ReadSchema: (.*)", formatted_plan)
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


def test_bars_prune_columns_push_down_filters_and_shuffle_once_after_partial_aggregation(
    spark,
):
    formatted_plan = get_job_plan(spark, "stg_prices", "formatted")
    assert get_scanned_columns(formatted_plan) == {
        "trade_id",
        "ticker",
        "price",
        "volume",
        "event_timestamp",
    }
    assert "GreaterThan(price,0.0), GreaterThan(volume,0)" in formatted_plan
    _, pre_shuffle_plan = get_job_plan(spark, "stg_prices").split("Exchange")
    assert "partial_sum" in pre_shuffle_plan
    assert "Window" not in formatted_plan


def test_hourly_activity_ranks_preaggregated_latency_counts(spark):
    plan = get_query_plan(trade_activity(load_trades(spark, fixture_data_dir())))
    assert plan.count("FileScan") == 1
    assert "partial_count" in plan.rpartition("Exchange")[2]
    assert "percentile" not in plan


def test_filters_do_not_duplicate_json_parsing(spark):
    decoded_df = decode_trades(read_table(spark, fixture_data_dir(), "trade_messages"))
    assert get_query_plan(filter_priced_trades(select_accepted(decoded_df))).count(
        "from_json"
    ) == get_query_plan(decoded_df).count("from_json")


@pytest.mark.parametrize(
    "job", ["keyword_hit_audit", "collapse_relanded_stories", "unscored_articles"]
)
def test_headline_jobs_prune_description_column(spark, job):
    scanned_columns = get_scanned_columns(get_job_plan(spark, job, "formatted"))
    assert "title" in scanned_columns
    assert "description" not in scanned_columns


def test_sector_ticker_filter_runs_before_sort_aggregate(spark):
    plan = get_job_plan(spark, "hourly_ai_stock_prices")
    assert re.search(
        r"SortAggregate.*partial_max\(struct.*\n.*Sort.*\n.*Project.*\n.*Filter.* IN \(NVDA",
        plan,
    )


def test_top_traders_use_partial_window_group_limit(spark):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial", get_job_plan(spark, "top_traders_per_ticker")
    )


def test_running_vwap_shuffles_trades_once_by_intraday_block(spark):
    exchanges = re.findall(
        r"\) Exchange\nInput.*\nArguments.*",
        get_job_plan(spark, "running_vwap_slippage", "formatted"),
    )
    (trades_exchange,) = (
        exchange for exchange in exchanges if "event_timestamp" in exchange
    )
    assert re.search(
        r"hashpartitioning\(ticker#\d+, trade_date#\d+, block#\d+,", trades_exchange
    )
