"""Compare each job that has a SQL equivalent against that SQL, on fixture, edge-case and empty tables.

Jobs that salt skewed keys are also run on tables where most rows share a single timestamp.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    DataFolder,
    article,
    assert_matches_sql,
    fixture_data_dir,
    get_query_plan,
    trade,
)
from tickpulse.jobs import JOBS
from tickpulse.operators.skew import MIN_ROWS_PER_SALT
from tickpulse.portable_sql import list_jobs_with_sql
from tickpulse.schemas import INPUT_TABLES

SALTING_JOBS = [
    "mart_stock_sentiment",
    "stream_news_price_moves",
    "price_at_horizons",
    "news_volume_reaction",
    "running_vwap_slippage",
]
# These jobs list every model, even when it has no rows.
FIXED_REPORTS = [
    "publish_data_dictionary",
    "rebuild_after_failure",
    "run_on_named_tables",
]
CASES = [
    *((job, tables) for job in list_jobs_with_sql() for tables in ("given", "odd")),
    *((job, "crowded") for job in SALTING_JOBS),
    *((job, "empty") for job in JOBS),
]

# Physical operators that have quadratic cost or evaluate Python row by row.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def generate_skewed_tables() -> dict[str, list]:
    tables = generate_edge_case_tables()
    tables["raw_trades"] += [trade("09 02:00:00")] * (2 * MIN_ROWS_PER_SALT)
    tables["scored_news"] += [
        article("09 01:00:00"),
        article("09 02:00:00"),
        article("09 02:00:00.000001"),
    ]
    tables["scored_news"] += [
        article("11 22:00:00", article_id=str(i)) for i in range(MIN_ROWS_PER_SALT + 1)
    ]
    return tables


def checked_result(spark, job: str, data_dir: str, has_input: bool) -> DataFrame:
    result = JOBS[job](spark, data_dir)
    if job in list_jobs_with_sql():
        assert assert_matches_sql(result, job, data_dir) > 0 or not has_input
    elif job in FIXED_REPORTS:
        assert {row.row_count for row in result.collect()} == {0}
    else:
        assert result.collect() == []
    return result


@pytest.fixture(scope="module")
def checks(spark, request, odd_dir, tmp_path_factory):
    """Run the selected cases in a thread pool, since a single small job leaves most cores idle."""
    datasets = {
        "crowded": generate_skewed_tables(),
        "empty": dict.fromkeys(INPUT_TABLES, ()),
    }
    data_dirs = {
        name: DataFolder(tmp_path_factory.mktemp(name)).add(**tables)
        for name, tables in datasets.items()
    }
    data_dirs |= {"given": fixture_data_dir(), "odd": odd_dir}
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (job, tables): pool.submit(
            checked_result, spark, job, data_dirs[tables], has_input=tables != "empty"
        )
        for job, tables in CASES
        if {"job": job, "tables": tables} in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("job", "tables"), CASES)
def test_job_matches_reference_sql(checks, job, tables):
    plan = get_query_plan(checks[job, tables].result())
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []
