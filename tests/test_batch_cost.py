"""Test that the I/O cost of a small micro-batch does not grow with the amount of historical data."""

from __future__ import annotations

from functools import partial
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from tests.support import DataFolder, article, list_data_files, raw_news_row, trade
from tickpulse.news.scoring import HeadlineScorer, load_default_classifier
from tickpulse.schemas import SCORED_NEWS
from tickpulse.sources.append_table import open_target
from tickpulse.sources.tables import stream_table
from tickpulse.streaming.activity import TraderSessions
from tickpulse.streaming.alerts import AiEventAlerts
from tickpulse.streaming.batches import await_queries
from tickpulse.streaming.final_bars import FinalBars
from tickpulse.streaming.news_moves import NewsPriceMoves
from tickpulse.streaming.unique_trades import UniqueTrades
from tickpulse.workspace import run_in_parallel


def generate_hourly_rows(
    hours: range, rows_per_hour: int, id_prefix: str
) -> dict[str, list]:
    events = [
        (f"{hour:02d}:{10 + n}:00", f"{id_prefix}-{hour}-{n}")
        for hour in hours
        for n in range(rows_per_hour)
    ]
    return {
        "raw_trades": [
            trade(time, trade_id=event_id, trader_id=event_id)
            for time, event_id in events
        ],
        "scored_news": [
            article(time, article_id=event_id) for time, event_id in events
        ],
        "landed_headlines": [
            raw_news_row(f"landed-{event_id}", "Apple") for _, event_id in events
        ],
    }


def catch_up(spark, job: type, data_dir: str, folder: str) -> None:
    if job is HeadlineScorer:
        scorer = job(
            open_target(spark, f"{folder}/news", SCORED_NEWS),
            load_default_classifier(spark, data_dir),
        )
        await_queries(
            scorer.start(
                stream_table(spark, data_dir, "landed_headlines"),
                f"{folder}/checkpoint",
                None,
            )
        )
    else:
        job(spark, folder).run(data_dir, every_seconds=None)


@pytest.mark.parametrize(
    "job",
    [
        UniqueTrades,
        HeadlineScorer,
        TraderSessions,
        NewsPriceMoves,
        AiEventAlerts,
        FinalBars,
    ],
)
def test_single_row_batch_io_does_not_grow_with_history(
    spark, tmp_path, monkeypatch, job
):
    histories = {"short": range(22, 24), "long": range(4, 24)}
    inputs = {name: DataFolder(tmp_path / f"input-{name}") for name in histories}

    def append_and_run_jobs(make_rows) -> None:
        data_dirs = {name: inputs[name].add(**make_rows(name)) for name in histories}
        run_in_parallel(
            spark,
            *(
                partial(catch_up, spark, job, data_dirs[name], f"{tmp_path}/{name}")
                for name in histories
            ),
        )

    append_and_run_jobs(lambda name: generate_hourly_rows(histories[name], 20, "old"))
    existing_files = list_data_files(tmp_path)
    read_files = []
    original_method = DataFrameReader._df

    def record_input_files(reader, java_df):
        read_files.extend(unquote(urlparse(file).path) for file in java_df.inputFiles())
        return original_method(reader, java_df)

    row_counts = {file: pq.read_metadata(file).num_rows for file in existing_files}
    monkeypatch.setattr(DataFrameReader, "_df", record_input_files)
    append_and_run_jobs(lambda _: generate_hourly_rows(range(23, 24), 1, "new"))
    written_files = list_data_files(tmp_path) - existing_files
    row_counts |= {file: pq.read_metadata(file).num_rows for file in written_files}

    short_cost, long_cost = (
        sum(
            row_counts[file]
            for file in [*read_files, *written_files]
            if f"/{name}/" in file
        )
        for name in histories
    )
    # Allow extra I/O for alerts: all alerts for a date (at most one per hour) are read, staged, re-read and published.
    assert 0 < long_cost <= short_cost + 4 * 24 * (job is AiEventAlerts)
