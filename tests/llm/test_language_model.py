from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    read_fixture_rows,
    generate_text,
)
from tests.support import fixture_data_dir
from tickpulse.llm.language_model import (
    count_tokens,
    fit_language_model,
    likelihood_report,
    score_likelihood,
)
from tickpulse.llm.lattice import Lattice, Vocabulary
from tickpulse.workspace import materialize_to_parquet

VOCABULARY = Vocabulary(
    {
        b" ": 3,
        b" ka": 5,
        b"ka": 4,
        b"lo": 4,
        b"a": 2,
        b"alo": 1,
        b"kalomi": 2,
        "hé".encode(): 1,
    }
)
PIECE_IDS = {
    piece: piece_id for piece_id, piece in enumerate(VOCABULARY.pieces.to_pylist())
}


def enumerate_segmentations(encoded: bytes) -> list[list[int]]:
    if not encoded:
        return [[]]
    prefix_ends = [
        end for end in range(1, len(encoded) + 1) if encoded[:end] in PIECE_IDS
    ]
    return [
        [PIECE_IDS[encoded[:end]], *rest]
        for end in prefix_ends
        for rest in enumerate_segmentations(encoded[end:])
    ]


def tokenize_text(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def compute_reference_scores(rows, is_train) -> list[tuple]:
    """Return the id, token count, in-vocabulary count, training token total and base score of each distinct row."""
    counts = Counter(
        token
        for doc_id, text in rows
        if is_train(doc_id)
        for token in tokenize_text(text)
    )
    total, results = counts.total(), []
    for doc_id, text in set(rows):
        train_counts = [counts.get(token, 0) for token in tokenize_text(text)]
        score = sum(
            math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for count in train_counts
        )
        results.append(
            (
                doc_id,
                len(train_counts),
                sum(count > 0 for count in train_counts),
                total,
                pytest.approx(score),
            )
        )
    return sorted(results, key=lambda row: repr(row[:3]))


def test_forward_backward_sums_over_all_segmentations():
    words = ["kalomi", "a", "kakalohé", "", "😀", "aloka"]
    counts = np.array([3, 1, 2, 1, 1, 5])
    lattice = Lattice(pa.array(words), VOCABULARY)
    log_probs = np.log(VOCABULARY.prior)
    likelihoods = []
    expected_counts = np.zeros(len(PIECE_IDS))
    for word, count in zip(words, counts, strict=True):
        paths = enumerate_segmentations(f" {word}".encode())
        path_probs = [VOCABULARY.prior[path].prod() for path in paths]
        likelihoods.append(sum(path_probs))
        for path, prob in zip(paths, path_probs, strict=True):
            np.add.at(expected_counts, path, count * prob / sum(path_probs))
    assert lattice.log_likelihoods(log_probs) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(log_probs, counts) == pytest.approx(expected_counts)


def test_long_word_does_not_underflow():
    log_probs = np.log(VOCABULARY.prior)
    [log_likelihood] = Lattice(pa.array(["z" * 50_000]), VOCABULARY).log_likelihoods(
        log_probs
    )
    assert log_likelihood == pytest.approx(
        log_probs[PIECE_IDS[b" "]] + 50_000 * log_probs[PIECE_IDS[b"z"]]
    )


@pytest.mark.parametrize("broadcast_words", [0, 300, 100_000])
def test_scores_are_independent_of_broadcast_size(spark, broadcast_words):
    rows = [
        *((n, generate_text(n, 80)) for n in range(40)),
        (50, " Kalo\tKA "),
        (51, generate_text("long", 50_000)),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows)
    is_train = F.col("doc_id") % 2 == 0
    scored_rows = score_likelihood(
        docs, is_train, VOCABULARY, 1, broadcast_words
    ).collect()
    expected = compute_reference_scores(
        rows, lambda doc_id: doc_id is not None and doc_id % 2 == 0
    )
    assert (
        sorted((row[:5] for row in scored_rows), key=lambda row: repr(row[:3]))
        == expected
    )

    model = fit_language_model(
        materialize_to_parquet(count_tokens(docs, is_train)), VOCABULARY, 1
    )
    assert np.exp(model.piece_scores).sum() + math.exp(
        model.end_score
    ) == pytest.approx(1)
    scores = {row.doc_id: row.score for row in scored_rows}
    marginal_prob = sum(
        math.exp(model.piece_scores[path].sum() + model.end_score)
        for path in enumerate_segmentations(b" kalo ka")
    )
    assert scores[50] == pytest.approx(math.log10(marginal_prob))
    assert (
        scores[-1]
        == scores[-2]
        == scores[-3]
        == pytest.approx(model.end_score / math.log(10))
    )


def test_training_improves_held_out_likelihood(spark):
    docs = documents(spark, [(n, generate_text(n, 100)) for n in range(50)])
    scored_dfs = [
        score_likelihood(docs, F.col("doc_id") >= 10, VOCABULARY, iterations)
        for iterations in (0, 2)
    ]
    before, after = (
        df.filter("doc_id < 10").agg(F.sum("score")).first()[0] for df in scored_dfs
    )
    assert before < after < 0


def test_handles_empty_training_set_or_corpus(spark):
    [row] = score_likelihood(
        documents(spark, [(1, "ka")]), F.lit(False), VOCABULARY
    ).collect()
    assert row[:5] == (1, 2, 0, 0, 0.0) and row.score < 0
    assert (
        score_likelihood(documents(spark, []), F.lit(True), VOCABULARY).collect() == []
    )


def test_likelihood_report_on_fixture_data(spark):
    def is_train(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 5 != 1

    report = likelihood_report(spark, fixture_data_dir()).collect()
    actual = sorted(
        ((row.doc_id, *row[2:6]) for row in report), key=lambda row: repr(row[:3])
    )
    assert actual == compute_reference_scores(read_fixture_rows(), is_train)
    assert all(
        row.held_out != is_train(row.doc_id) and -math.inf < row.score < 0
        for row in report
    )
