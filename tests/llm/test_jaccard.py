from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    read_fixture_rows,
    sorted_rows,
    generate_text,
    replace_random_words,
)
from tests.support import fixture_data_dir
from tickpulse.llm import jaccard
from tickpulse.llm.arrays import lengths_to_offsets
from tickpulse.llm.divide_skip import SetIndex, merge_skip
from tickpulse.llm.jaccard import (
    JoinSettings,
    drop_near_duplicates,
    near_duplicate_report,
    cluster_similar_documents,
)


def brute_force_components(rows, shingle_size: int, threshold_pct: int) -> list[tuple]:
    """Return the id, shingle count, component id and link count of each row by comparing all pairs."""
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(w[i : i + shingle_size])
            for i in range(max(len(w) - shingle_size + 1, bool(w)))
        }
        for w in tokenized
    ]
    components = [{i} for i in range(len(rows))]
    link_counts = Counter()
    for left, right in combinations(range(len(rows)), 2):
        min_size, max_size = sorted([len(shingle_sets[left]), len(shingle_sets[right])])
        if min_size and 100 * min_size >= threshold_pct * max_size:
            overlap = len(shingle_sets[left] & shingle_sets[right])
            if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
                link_counts.update([left, right])
                merged = components[left] | components[right]
                for member in merged:
                    components[member] = merged
    component_ids = [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    ]
    return sorted_rows(
        (rows[i][0], len(shingle_sets[i]), component_ids[i], link_counts[i])
        for i in range(len(rows))
    )


@settings(max_examples=200)
@given(
    st.lists(st.sets(st.integers(0, 20).map(lambda n: n * n), min_size=1), max_size=8),
    st.integers(1, 5),
)
def test_merge_skip_finds_values_meeting_min_count(posting_lists, min_count):
    postings = [value for values in posting_lists for value in sorted(values)]
    offsets = lengths_to_offsets([len(v) for v in posting_lists])
    values, counts = merge_skip(
        postings, list(zip(offsets[:-1], offsets[1:], strict=True)), min_count
    )
    assert dict(zip(values, counts, strict=True)) == {
        v: n for v, n in Counter(postings).items() if n >= min_count
    }


@settings(max_examples=200)
@given(
    st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=2, max_size=12),
    st.integers(1, 100),
)
def test_divide_skip_matches_brute_force(sets, threshold_pct):
    arrays = [np.array(sorted(members)) for members in sets]
    index = SetIndex(arrays)
    for query_idx, query in enumerate(sets):
        expected = [
            i
            for i in range(query_idx)
            if 100 * len(query & sets[i]) >= threshold_pct * len(query | sets[i])
        ]
        assert (
            index.similar(arrays[query_idx], threshold_pct, query_idx).tolist()
            == expected
        )


def build_mixed_corpus() -> list[tuple]:
    rng = random.Random(0)
    original = generate_text("original", 200)
    template = generate_text("template", 70)
    texts = [replace_random_words(original, rng.randint(0, 5), n) for n in range(70)]
    texts += [f"{template} {generate_text(n, rng.randint(1, 30))}" for n in range(50)]
    texts += [
        " ".join(generate_text("chain", 300).split()[3 * n :][:80]) for n in range(25)
    ]
    texts += [" ".join(generate_text("prefix", 30).split()[:n]) for n in range(30)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(60)]
    texts += [
        "Two WORDS",
        "two\twords",
        "É one",
        "é one",
        generate_text("long", 60_000),
        generate_text("long", 59_000),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, original)]


@pytest.mark.parametrize(
    ("join", "count_links"),
    [
        (JoinSettings(3, 90), True),
        (JoinSettings(3, 90, block_sets=6), False),
        (JoinSettings(5, 80, block_sets=6), True),
        (JoinSettings(2, 50, block_sets=9, block_shingles=500), False),
    ],
)
def test_components_and_link_counts_match_brute_force(spark, join, count_links):
    rows = build_mixed_corpus()
    columns = ["doc_id", "n_shingles", "component_id"] + ["n_links"] * count_links
    actual = (
        cluster_similar_documents(documents(spark, rows), join, count_links)
        .select(*columns)
        .collect()
    )
    assert sorted_rows(actual) == sorted_rows(
        row[: len(columns)]
        for row in brute_force_components(rows, join.words, join.percent)
    )


def test_probe_count_is_linear_for_large_near_duplicate_cluster(spark, monkeypatch):
    probe_counts = []
    original_search = jaccard._search

    def spy_search(sets, indexed_df, probe_df, threshold_pct, **kwargs):
        probe_counts.append(probe_df.count())
        return original_search(sets, indexed_df, probe_df, threshold_pct, **kwargs)

    monkeypatch.setattr(jaccard, "_search", spy_search)
    rows = [
        (n, replace_random_words(generate_text("original", 300), 1, n))
        for n in range(1200)
    ]
    clusters_df = cluster_similar_documents(
        documents(spark, rows), JoinSettings(block_sets=16)
    )
    assert {row.component_id for row in clusters_df.collect()} == {0}
    assert sum(probe_counts) <= 4 * len(rows)


def test_deduplication_retains_one_row_per_component(spark):
    text = generate_text("original", 200)
    docs = documents(
        spark,
        [
            (5, text),
            (3, replace_random_words(text, 1, 0)),
            (4, text),
            (None, text),
            *EDGE_CASE_ROWS,
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted_rows(deduplicated_df.select("doc_id").collect()) == sorted_rows(
        [(3,), *((doc_id,) for doc_id, _ in set(EDGE_CASE_ROWS))]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_near_duplicate_report_on_fixture_data(spark):
    report = near_duplicate_report(spark, fixture_data_dir()).collect()
    assert sorted_rows(report) == sorted_rows(
        row[:3] for row in brute_force_components(read_fixture_rows(), 3, 90)
    )
