"""Test inference on the real ONNX Runtime, using a tiny model with known weights."""

from __future__ import annotations

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    DataFolder,
    fixture_data_dir,
    raw_news_row,
    query_records,
    to_records,
    values,
)
from tests.tiny_model import build_model_files
from tickpulse.cli import main
from tickpulse.news.scoring import pretrained_headline_sentiment
from tickpulse.sources.tables import read_table


@pytest.mark.parametrize("tables", ["given", "odd"])
def test_model_predictions_match_reference_sql_for_all_landed_headlines(
    spark, tmp_path, tables
):
    data_dir = (
        fixture_data_dir()
        if tables == "given"
        else DataFolder(tmp_path).add(**generate_edge_case_tables())
    )
    model = build_model_files(
        dict(read_table(spark, data_dir, "sentiment_terms").collect())
    )
    query = "SELECT article_id, headline, sentiment, sentiment_score FROM landings JOIN verdicts USING (headline)"
    # The model runs in single precision, so scores can differ by one in the fourth decimal place.
    expected = [
        pytest.approx(row, abs=1.01e-4) for row in query_records(query, data_dir)
    ]
    assert to_records(pretrained_headline_sentiment(spark, data_dir, model)) == expected


def test_cli_runs_model_from_directory(spark, tmp_path):
    for name, content in build_model_files({"soars": 300}).items():
        (tmp_path / name).write_bytes(content)
    data_dir = DataFolder(tmp_path / "data").add(
        landed_headlines=[raw_news_row("one", "It soars"), raw_news_row("two", "")]
    )
    assert (
        main(
            f"label --data {data_dir} --onnx-model {tmp_path} --output {tmp_path}/labels".split()
        )
        == 0
    )
    assert values(spark.read.parquet(f"{tmp_path}/labels"), "sentiment") == [
        "neutral",
        "positive",
    ]
