"""CLI tests, run in-process against the shared test SparkSession."""

from __future__ import annotations

import pytest

from tests.support import article, create_df, raw_news_row, trade, values
from tickpulse.cli import build_parser, main
from tickpulse.sources.tables import read_table

pytestmark = pytest.mark.usefixtures("spark")


def run(command_line: str) -> int:
    return main(command_line.split())


def test_pipeline_loads_trades_and_headlines_into_marts(spark, data, tmp_path, capsys):
    input_dir = data.add(
        raw_trades=[trade("10:00:00"), trade("10:30:00", price=12.0)],
        landed_headlines=[
            raw_news_row("one", "Nvidia soars", publishedat=trade()["event_timestamp"])
        ],
        sentiment_terms=[("soars", 300)],
    )
    topic_dir = tmp_path / "topic"
    lake_dir = tmp_path / "lake"
    scoring_args = (
        f"--source {input_dir}/landed_headlines.parquet --target {lake_dir}/scored_news.parquet "
        f"--terms {input_dir}/sentiment_terms.parquet"
    )
    assert (
        run(f"publish --source {input_dir}/raw_trades.parquet --target {topic_dir}")
        == 0
    )
    assert (
        run(
            f"ingest --source {topic_dir} --target {lake_dir}/raw_trades.parquet --folder {tmp_path}/ingest --once"
        )
        == 0
    )
    assert (
        run(f"poll {scoring_args} --folder {tmp_path}/poll --batch-size 1 --once") == 0
    )
    assert run(f"score {scoring_args}") == 0
    assert "Appended 0 articles." in capsys.readouterr().out
    assert (
        run(
            f"build --data {lake_dir} --folder {tmp_path}/warehouse --select mart_ticker_health"
        )
        == 0
    )

    assert read_table(spark, str(lake_dir), "raw_trades").count() == 2
    columns = ("ticker", "hour_open", "hour_close", "positive_count")
    assert values(spark.table("marts.mart_ticker_health"), *columns) == [
        ("NVDA", 10.0, 12.0, 1)
    ]


def test_exit_code_is_nonzero_when_data_tests_fail(data, capsys):
    assert (
        run(f"test --data {data.add(raw_trades=[trade()], scored_news=[article()])}")
        == 0
    )
    assert run(f"test --data {data.add(raw_trades=[trade()])}") == 1
    assert capsys.readouterr().out.count(" fail\n") == 1


def test_exit_code_is_nonzero_when_source_exceeds_freshness_error_threshold(data):
    data.add(raw_trades=[trade("10:00:00")], scored_news=[article("10:00:00")])
    assert run(f"freshness --data {data.path} --now 2025-03-06T10:05:00") == 0
    assert run(f"freshness --data {data.path} --now 2025-03-06T05:05:01-05:00") == 1
    assert run(f"freshness --data {data.path}") == 1


def test_stream_and_run_commands_share_checkpoint(spark, data, folder, tmp_path):
    assert (
        run(
            f"stream hourly-flow --data {data.add(raw_trades=[trade()])} --folder {folder} --once"
        )
        == 0
    )
    data.add(raw_trades=[trade()])
    assert (
        run(
            f"run stream_hourly_flow --data {data.path} --folder {folder} --output {tmp_path}/result"
        )
        == 0
    )
    assert values(spark.read.parquet(f"{tmp_path}/result"), "total_trades") == [2]


def test_parses_default_trigger_intervals_and_conf_overrides():
    def parse_args(command_line: str):
        return build_parser().parse_args(command_line.split())

    assert parse_args("ingest --source in --folder job").every == 10
    assert (
        parse_args("poll --source in --target out --terms terms --folder job").every
        == 60
    )
    assert parse_args("--conf a=b=c test --data in").conf == [("a", "b=c")]


def test_build_test_and_freshness_commands_accept_catalog_tables(spark, folder):
    spark.sql("CREATE SCHEMA named")
    create_df(spark, "raw_trades", [trade()]).write.saveAsTable("named.raw_trades")
    create_df(spark, "raw_trades", [trade(volume=7)]).write.format("orc").saveAsTable(
        "named.other_trades"
    )
    create_df(spark, "scored_news", [article()]).write.saveAsTable("named.scored_news")
    assert run("test --data table:named") == 0
    assert run("freshness --data table:named --now 2025-03-06T10:05:00") == 0

    build_command = f"build --data table:named --folder {folder} --select mart_ticker_health --trades"
    assert run(f"{build_command} table:named.other_trades") == 0
    assert run(f"{build_command} table:named.missing") == 1
    assert values(
        spark.table("marts.mart_ticker_health"), "hour_volume", "total_articles"
    ) == [(7, 1)]
