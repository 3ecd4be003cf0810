from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    replace_random_words,
)
from tests.support import get_query_plan
from tickpulse.llm import corpus
from tickpulse.llm.fingerprints import (
    format_fingerprint,
    compute_fingerprints,
    build_idf_lexicon,
    likeness,
)


def extract_terms(text: str | None) -> set[str]:
    return set(re.findall(r"[^\W_]+", (text or "").lower()))


@pytest.mark.parametrize("broadcast_bytes", [0, corpus.BROADCAST_BYTES])
def test_fingerprints_match_iff_terms_in_idf_range_match(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", broadcast_bytes)
    texts = [f"common {generate_text(n % 10, 30)} only{n}" for n in range(30)]
    texts += [
        ", ".join(reversed(texts[0].upper().split() * 2)),
        texts[1] + " " + texts[2],
        "common",
        "alone",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    doc_frequencies = Counter(term for _, text in rows for term in extract_terms(text))
    lexicon_terms = {
        term
        for term, count in doc_frequencies.items()
        if 1 <= math.log(len(rows) / count) <= 3
    }

    docs = documents(spark, rows)
    lexicon = build_idf_lexicon(docs, 1, 3)
    assert lexicon.count() == len(lexicon_terms)
    fingerprints_df = compute_fingerprints(
        docs, lexicon, ["doc_id", "text", "term"]
    ).select("text", format_fingerprint(F.col("fingerprint")))
    assert not re.search("Python|Arrow|Pandas", get_query_plan(fingerprints_df))
    results = fingerprints_df.collect()
    assert len(results) == len(set(rows))
    pairs = {
        (frozenset(extract_terms(text) & lexicon_terms) or text or "", fingerprint)
        for text, fingerprint in results
    }
    assert (
        len(pairs)
        == len({content_key for content_key, _ in pairs})
        == len({fingerprint for _, fingerprint in pairs})
        < 25
    )


@pytest.mark.parametrize("size", [100, 20_000])
def test_similarity_approximates_jaccard_at_any_document_length(spark, size):
    shifts = [0, size // 10, size // 3, size]
    rows = [
        (10 * trial + n, " ".join(f"t{trial}x{k + shift}" for k in range(size)))
        for trial in range(8)
        for n, shift in enumerate(shifts)
    ]
    docs = documents(spark, rows)
    fingerprints_df = compute_fingerprints(docs, build_idf_lexicon(docs, 0, 99))
    fingerprints_df = fingerprints_df.selectExpr(
        "doc_id DIV 10 trial", "doc_id % 10 n", "fingerprint"
    )
    pairs_df = fingerprints_df.join(
        fingerprints_df.where("n = 0").selectExpr("trial", "fingerprint first"), "trial"
    )
    means = dict(
        pairs_df.groupBy("n")
        .agg(F.avg(likeness(F.col("first"), F.col("fingerprint"))))
        .collect()
    )
    assert (means[0], means[3]) == (1, 0)
    assert np.allclose(
        [means[n] for n in range(4)],
        [(size - shift) / (size + shift) for shift in shifts],
        atol=0.1,
    )


def test_near_duplicates_are_similar_when_cluster_is_one_third_of_corpus(spark):
    original = generate_text("copied", 300)
    texts = [
        original,
        f"{original[: len(original) * 2 // 3]} {generate_text('ending', 100)}",
    ]
    texts += [replace_random_words(original, 10, n) for n in range(18)] + [
        generate_text(n, 300) for n in range(40)
    ]
    docs = documents(spark, list(enumerate(texts)))
    fingerprints_df = compute_fingerprints(docs, build_idf_lexicon(docs))
    pairs_df = fingerprints_df.crossJoin(
        fingerprints_df.where("doc_id = 0").selectExpr("fingerprint first")
    )
    similarities = dict(
        pairs_df.select(
            "doc_id", likeness(F.col("first"), F.col("fingerprint"))
        ).collect()
    )
    assert similarities[0] == 1 and 0.35 < similarities[1] < 0.75
    assert all(0.8 < similarities[n] < 1 for n in range(2, 20))
    assert all(similarities[n] < 0.2 for n in range(20, 60))


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert compute_fingerprints(empty_df, build_idf_lexicon(empty_df)).collect() == []
