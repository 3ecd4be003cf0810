"""Test sentiment classifiers and the jobs that persist their predictions. All headlines are synthetic."""

from __future__ import annotations

import json
import math
import os
import uuid
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.odd_tables import HEADLINES, TERMS
from tests.support import (
    article,
    assert_same_rows,
    at,
    crash_in,
    create_df,
    raw_news_row,
    values,
)
from tickpulse.news.classifiers import (
    BatchModelClassifier,
    LexiconClassifier,
    classify,
    onnx_model,
)
from tickpulse.news.headlines import extract_headlines
from tickpulse.news.scoring import (
    poll_headline_scoring,
    rescore_news_history,
    score_new_headlines,
)
from tickpulse.schemas import LANDED_HEADLINES
from tickpulse.sources.append_table import AppendOnlyTable
from tickpulse.sources.tables import read_files


def create_headlines_df(spark, *texts: str):
    return create_df(spark, "number int, headline string", enumerate(texts))


def always_negative(articles):
    return articles.selectExpr(
        "*", "'negative' AS sentiment", "0.987654D AS sentiment_score"
    )


@pytest.mark.parametrize("file_format", ["json", "orc", "csv"])
def test_reads_headlines_from_non_parquet_formats(spark, tmp_path, file_format):
    raw_df = create_df(
        spark,
        "landed_headlines",
        [raw_news_row("one", 'A "big",\nbold bid', publishedat=at("10:00:00"))],
    )
    path = f"{tmp_path}/headlines.{file_format}"
    raw_df.write.save(path, file_format, header=True, escape='"')
    assert_same_rows(read_files(spark, path, LANDED_HEADLINES), raw_df)


def test_source_column_supports_struct_and_variant_types(spark):
    raw_df = create_df(
        spark,
        "landed_headlines",
        [raw_news_row("one", "Apple"), raw_news_row("two", "Pear", source=None)],
    )
    for source in (
        F.from_json("source", "id string, name string"),
        F.parse_json("source"),
    ):
        assert values(
            extract_headlines(raw_df.withColumn("source", source)), "source"
        ) == [None, "Wire"]


def test_lexicon_classifier_applies_softmax_and_truncates_at_token_limit(spark):
    headlines_df = create_headlines_df(
        spark, "beats", "BEATS-beats", "misses", "sinks", "x " * 512 + "sinks"
    )
    scored_df = classify(
        headlines_df, LexiconClassifier(create_df(spark, "sentiment_terms", TERMS))
    )

    def softmax(polarity: float) -> float:
        return round(
            math.exp(max(abs(polarity), 1))
            / (math.exp(polarity) + math.exp(-polarity) + math.e),
            4,
        )

    assert [
        row[1:] for row in values(scored_df, "number", "sentiment", "sentiment_score")
    ] == [
        ("neutral", softmax(1)),
        ("positive", softmax(2)),
        ("negative", softmax(-1.01)),
        ("negative", 1.0),
        ("neutral", softmax(0)),
    ]


def test_lexicon_scores_are_unchanged_above_inline_limit(spark):
    headlines_df = create_headlines_df(spark, *HEADLINES, *HEADLINES)
    terms_df = create_df(spark, "sentiment_terms", TERMS)
    assert_same_rows(
        LexiconClassifier(terms_df, max_inline_terms=1)(headlines_df),
        LexiconClassifier(terms_df)(headlines_df),
    )


def test_batch_classifier_loads_model_once_per_worker_and_deduplicates_headlines(
    spark, tmp_path
):
    def load_model():
        Path(tmp_path, f"{os.getpid()}.loaded").touch(exist_ok=False)

        def predict(texts):
            Path(tmp_path, f"{uuid.uuid4()}.batch").write_text(json.dumps(texts))
            return ["neutral"] * len(texts), [len(text) / 100 for text in texts]

        return predict

    texts = ["x" * length for length in range(60)]
    scored_df = BatchModelClassifier(load_model, batch_size=4)(
        create_headlines_df(spark, *texts, *texts)
    )
    assert values(scored_df, "headline", "sentiment_score") == sorted(
        [(text, len(text) / 100) for text in texts] * 2
    )
    batches = [json.loads(path.read_text()) for path in tmp_path.glob("*.batch")]
    assert sorted(text for batch in batches for text in batch) == texts
    assert all(len(batch) <= 4 and batch == sorted(batch, key=len) for batch in batches)


def test_onnx_model_truncates_and_pads_inputs_and_uses_config_labels(
    tmp_path, monkeypatch
):
    onnxruntime = pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"[UNK]": 0, "up": 1, "[PAD]": 2}, "[UNK]")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "config.json").write_text(
        json.dumps({"id2label": {0: "Negative", 1: "Positive"}, "pad_token_id": 2})
    )
    (tmp_path / "model.onnx").touch()
    captured_inputs = {}

    def fake_run(_outputs, inputs):
        captured_inputs.update(
            {name: tensor.tolist() for name, tensor in inputs.items()}
        )
        return [np.array([[0, math.log(3)], [1000, 0]])]

    input_specs = [
        SimpleNamespace(name=name) for name in ("input_ids", "attention_mask")
    ]
    monkeypatch.setattr(
        onnxruntime,
        "InferenceSession",
        lambda *_: SimpleNamespace(get_inputs=lambda: input_specs, run=fake_run),
    )
    labels, scores = onnx_model(str(tmp_path), max_tokens=3)()(
        ["up and up and up", "down"]
    )
    assert captured_inputs == {
        "input_ids": [[1, 0, 1], [0, 2, 2]],
        "attention_mask": [[1, 1, 1], [1, 0, 0]],
    }
    assert (labels, list(scores)) == (
        ["positive", "negative"],
        pytest.approx([0.75, 1]),
    )


def test_rerun_scores_only_new_headlines(spark, data, folder):
    data.add(scored_news=[article(article_id="known"), article(article_id=None)])
    data.add(
        landed_headlines=[
            raw_news_row("known", "Apple"),
            raw_news_row("new", "Apple"),
            raw_news_row("untitled", None),
        ]
    )
    columns = ("article_id", "ticker", "source", "sentiment", "sentiment_score")
    first_run_df = score_new_headlines(spark, data.path, folder, always_negative)
    assert values(first_run_df, *columns) == [
        ("new", "AAPL", "Wire", "negative", 0.9877)
    ]
    assert score_new_headlines(spark, data.path, folder, always_negative).isEmpty()
    data.add(landed_headlines=[raw_news_row("newer", "")])
    assert values(
        score_new_headlines(spark, data.path, folder), "article_id", "sentiment"
    ) == [("newer", "neutral")]


def test_polling_scores_each_article_once_despite_crash_and_duplicate_input(
    spark, data, folder
):
    data.add(
        ticker_keywords=[(1, "FRUIT", "apple")],
        landed_headlines=[raw_news_row("one", "Apple")] * 2,
    )
    with crash_in(AppendOnlyTable, "append", call=2, after=True):
        poll_headline_scoring(spark, data.add(scored_news=[article()]), folder)
    data.add(
        landed_headlines=[raw_news_row("one", "Apple"), raw_news_row("two", "Pear")]
    )
    scored_df = poll_headline_scoring(spark, data.path, folder)
    assert values(scored_df, "article_id", "ticker") == [
        ("one", "FRUIT"),
        ("two", "GENERAL"),
    ]


def test_rescoring_preserves_rows_with_null_headline(spark, data, folder):
    data.add(scored_news=[article(), article(headline=None)])
    changes_df = rescore_news_history(spark, data.path, folder, always_negative)
    assert values(changes_df, "old_sentiment", "new_sentiment", "news_rows") == [
        ("positive", "negative", 1)
    ]
    assert values(spark.read.parquet(f"{folder}/rescored_news"), "sentiment") == [
        "negative",
        "positive",
    ]
