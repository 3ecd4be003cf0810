from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    read_fixture_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, fixture_data_dir, get_query_plan
from tickpulse.llm.quality import (
    TrainingSettings,
    keep_good_documents,
    quality_report,
    score_quality,
    train_quality_model,
    load_training_labels,
)
from tickpulse.llm.subwords import BUCKET_BITS, SubwordFeatures

# Synthetic texts: plain text is high quality; text with symbols after each word or a single repeated word is not.
TEXTS = [
    [
        generate_text(n, 60),
        generate_text(n, 60),
        generate_text(n, 60).replace(" ", "$$ "),
        f"{generate_text(n, 1)} " * 60,
    ][n % 4]
    for n in range(240)
]
LABELS = [(n, int(n % 4 < 2)) for n in range(160)]


def labels(spark, rows):
    return with_conflicting_columns(create_df(spark, "doc_id long, quality int", rows))


@pytest.fixture(scope="module")
def model(spark):
    return train_quality_model(
        documents(spark, enumerate(TEXTS)), labels(spark, LABELS)
    )


def test_training_and_scoring_use_same_features():
    features = SubwordFeatures.of(pa.array([*TEXTS[:4], "", " a ", "é 日本 é é"]))
    bucket_values = np.random.default_rng(0).normal(size=1 << BUCKET_BITS)
    bag_means = [
        bucket_values[buckets] @ weights for buckets, weights in features.bags()
    ]
    assert features.means(bucket_values) == pytest.approx(bag_means, abs=1e-5)


def test_classifies_unlabelled_documents_correctly(spark, model):
    unlabelled_df = documents(spark, list(enumerate(TEXTS))[160:])
    filtered_df = keep_good_documents(unlabelled_df, model)
    assert filtered_df.columns == unlabelled_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(160, 240) if n % 4 < 2
    ]
    assert "Exchange" not in get_query_plan(filtered_df)


def test_scores_every_row_on_its_full_text(spark, model):
    good_prefix_text = (
        generate_text("start", 20_000)
        + " "
        + generate_text("rest", 200_000).replace(" ", "$$ ")
    )
    scored_rows = (
        score_quality(documents(spark, [*EDGE_CASE_ROWS, (1, good_prefix_text)]), model)
        .select("doc_id", "score")
        .collect()
    )
    scores = dict(scored_rows)
    assert len(scored_rows) == len(EDGE_CASE_ROWS) + 1
    assert all(0 <= score <= 1 for _, score in scored_rows)
    assert scores[-1] == scores[-2] == scores[-3]
    assert scores[1] < 0.5


def test_model_is_unaffected_by_row_order_duplicates_and_invalid_labels(spark, model):
    rows = list(enumerate(TEXTS))[::-1] * 2 + EDGE_CASE_ROWS
    invalid_labels = [(200, None), (201, 7), (None, 1), (999, 0)]
    retrained_model = train_quality_model(
        documents(spark, rows).repartition(3),
        labels(spark, LABELS * 2 + invalid_labels),
    )
    assert np.array_equal(retrained_model.parameters(), model.parameters())


def test_training_respects_max_examples(spark):
    corpus_df = documents(
        spark, [(n, chr(0x4E00 + n)) for n in range(160)] + EDGE_CASE_ROWS
    )
    edge_case_labels = [(-1, 0), (-2, 1), (-4, 0), (-4, 1)]
    capped_model = train_quality_model(
        corpus_df,
        labels(spark, LABELS),
        TrainingSettings(max_examples=10, averagings=1),
    )
    assert np.count_nonzero(capped_model.vectors.any(axis=1)) == 10 * 5
    assert np.isfinite(
        train_quality_model(corpus_df, labels(spark, edge_case_labels)).parameters()
    ).all()


def test_scores_default_to_one_half_without_labels(spark):
    untrained_model = train_quality_model(documents(spark, []), labels(spark, []))
    assert {
        row.score
        for row in score_quality(
            documents(spark, EDGE_CASE_ROWS), untrained_model
        ).collect()
    } == {0.5}
    assert score_quality(documents(spark, []), untrained_model).collect() == []


def test_held_out_accuracy_on_fixture_documents(spark):
    report = {
        row.doc_id: row for row in quality_report(spark, fixture_data_dir()).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in report.items()
    )
    assert not any(
        report[row.doc_id].held_out
        for row in load_training_labels(spark, fixture_data_dir()).collect()
    )
    labelled_rows = [
        (report[doc_id], quality)
        for doc_id, quality in read_fixture_rows("labels", ("doc_id", "quality"))
    ]
    assert (
        np.mean(
            [row.predicted == quality for row, quality in labelled_rows if row.held_out]
        )
        >= 0.96
    )
