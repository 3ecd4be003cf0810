from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import pairwise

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
from tickpulse.llm.repeats import remove_duplicate_substrings, repeat_removal_report
from tickpulse.llm.suffix_arrays import (
    build_lcp_array,
    find_duplicate_windows,
    build_suffix_array,
)

# A small alphabet produces many duplicates. Zero and high bytes expose null-terminated or signed comparisons.
BYTES = st.lists(st.sampled_from([0, 0, 0, 97, 255]), min_size=1, max_size=120).map(
    bytes
)


def brute_force_repeat_removal(rows, window_size: int) -> list[tuple]:
    """Return the document ID, size in bytes, removed spans and remaining bytes for each row."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[i : i + window_size])
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        removed_mask = np.zeros(len(text), bool)
        for i in range(len(text) - window_size + 1):
            if window_counts[hash(text[i : i + window_size])] > 1:
                removed_mask[i : i + window_size] = True
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results.append(
            (
                doc_id,
                len(text),
                spans,
                np.frombuffer(text, np.uint8)[~removed_mask].tobytes(),
            )
        )
    return sorted_rows(results)


def run_repeat_removal(spark, rows, *args, **kwargs) -> list[tuple]:
    result = remove_duplicate_substrings(
        documents(spark, rows), *args, **kwargs
    ).collect()
    return sorted_rows(
        (row.doc_id, row.n_bytes, [list(span) for span in row.removed], bytes(row.kept))
        for row in result
    )


@settings(max_examples=200)
@given(BYTES, st.integers(1, 40))
def test_suffix_array_is_sorted_and_lcp_array_is_correct(text, depth):
    symbols = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(symbols, depth)
    prefixes = [text[i:].ljust(depth, b"\0")[:depth] for i in suffix_array]
    assert sorted(suffix_array) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        max(n for n in range(depth + 1) if a[:n] == b[:n])
        for a, b in zip(prefixes, prefixes[1:], strict=False)
    ]
    assert build_lcp_array(symbols, suffix_array, depth)[1:].tolist() == expected_lcp


@settings(max_examples=200)
@given(st.lists(BYTES, min_size=1, max_size=8), st.integers(2, 12), st.integers(1, 200))
def test_sharded_duplicate_detection_matches_brute_force(
    passages, window_size, shard_bytes
):
    passages = [passage.ljust(window_size, b"a") for passage in passages]
    text = b"".join(passages)
    lengths = np.array([len(passage) for passage in passages])
    groups = np.zeros(len(passages), int)
    duplicate_mask, distinct_mask = find_duplicate_windows(
        np.frombuffer(text, np.uint8), lengths, groups, window_size, shard_bytes
    )
    starts = [
        i
        for start, end in pairwise([0, *np.cumsum(lengths)])
        for i in range(start, end - window_size + 1)
    ]
    window_counts = Counter(text[i : i + window_size] for i in starts)
    assert np.flatnonzero(duplicate_mask).tolist() == [
        i for i in starts if window_counts[text[i : i + window_size]] > 1
    ]
    assert sorted(
        text[i : i + window_size] for i in np.flatnonzero(distinct_mask)
    ) == sorted(window_counts)


@pytest.mark.parametrize(
    "limits", [{}, {"shard_bytes": 900, "group_bytes": 3000}], ids=["whole", "salted"]
)
def test_removes_exactly_the_duplicate_bytes(spark, limits):
    passage = generate_text("passage", 60)
    line = generate_text("line", 20)
    original = generate_text("original", 300)
    at_threshold, below_threshold = (
        generate_text(seed, 90).encode("ascii", "ignore").decode() for seed in "ab"
    )
    texts = [
        f"{generate_text(n, 40)} {passage if n % 2 else line} {generate_text(-n, 40)}"
        for n in range(1, 60)
    ]
    texts += [replace_random_words(original, 2, n) for n in range(30)]
    texts += [
        f"<{at_threshold[:200]}>",
        f"({at_threshold[:200]})",
        f"<{below_threshold[:199]}>",
        f"({below_threshold[:199]})",
    ]
    texts += [generate_text("copy", 50)] * 5 + ["x" * 200, "y" * 201, "ab" * 3000]
    texts += [f"é{generate_text('cut', 50)}é", f"©{generate_text('cut', 50)}è"]
    texts += [
        below_threshold[200:300],
        below_threshold[300:420],
        below_threshold[200:420],
        f"{generate_text('long', 60_000)} {original[:400]}",
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (0, generate_text("same id", 80)),
        (None, passage),
    ]
    assert run_repeat_removal(spark, rows, **limits) == brute_force_repeat_removal(
        rows, 200
    )


def test_short_windows_on_small_alphabet_match_brute_force(spark):
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices("ab\0é", k=rng.randint(0, 80)))) for n in range(100)
    ]
    assert run_repeat_removal(
        spark, rows, 8, shard_bytes=50, group_bytes=20
    ) == brute_force_repeat_removal(rows, 8)


def test_empty_input_returns_no_rows(spark):
    assert run_repeat_removal(spark, []) == []


def test_report_matches_brute_force_on_fixture_documents(spark):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in brute_force_repeat_removal(
            read_fixture_rows(), 200
        )
    ]
    assert sorted_rows(
        repeat_removal_report(spark, fixture_data_dir()).collect()
    ) == sorted_rows(expected)
