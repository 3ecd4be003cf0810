from __future__ import annotations

import itertools
import random
import struct
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    read_fixture_rows,
    sorted_rows,
    generate_text,
)
from tests.support import create_df, fixture_data_dir
from tickpulse.llm import tokens
from tickpulse.llm.bins import best_fit_decreasing, lower_bound, improve_packing
from tickpulse.llm.corpus import resolve_tokenizer_path
from tickpulse.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_documents,
    pack_pieces,
    packed_corpus,
    compute_optimality_gaps,
)
from tickpulse.llm.tokens import DEFAULT_TOKENIZER, TokenEncoder


def encode_texts(texts, tokenizer_file: str = DEFAULT_TOKENIZER) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [t or "" for t in texts], add_special_tokens=False
        )
    ]


def expected_pieces(rows, max_tokens: int) -> list[tuple]:
    pieces = []
    for (doc_id, _), ids in zip(
        rows, encode_texts(text for _, text in rows), strict=True
    ):
        ids.append(1)
        for piece_index, start in enumerate(range(0, len(ids), max_tokens)):
            piece = ids[start : start + max_tokens]
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece),
                    zlib.crc32(struct.pack(f"<{len(piece)}I", *piece)),
                )
            )
    return sorted_rows(pieces)


def count_sequences(placements, max_tokens: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and at most `max_tokens` long."""
    sequence_lengths = defaultdict(int)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= max_tokens
    return len(sequence_lengths)


def brute_force_min_bins(sizes: list[int], capacity: int) -> int:
    def count_next_fit_bins(ordered_sizes) -> int:
        bins, remaining = 0, 0
        for size in ordered_sizes:
            bins, remaining = (
                (bins, remaining - size)
                if size <= remaining
                else (bins + 1, capacity - size)
            )
        return bins

    return min(map(count_next_fit_bins, itertools.permutations(sizes)))


@settings(max_examples=200)
@given(
    st.lists(st.integers(1, 20), min_size=1, max_size=7), st.sampled_from([20, 21, 30])
)
def test_optimal_bin_count_is_between_lower_bound_and_heuristics(sizes, capacity):
    items = np.array(sizes)
    initial = best_fit_decreasing(items, capacity)
    improved = improve_packing(items, initial, capacity)
    assert (
        max(np.bincount(initial, items).max(), np.bincount(improved, items).max())
        <= capacity
    )
    assert (
        sum(sizes) / capacity
        <= lower_bound(items, capacity)
        <= brute_force_min_bins(sizes, capacity)
    )
    assert (
        brute_force_min_bins(sizes, capacity) <= improved.max() + 1 <= initial.max() + 1
    )


@pytest.mark.parametrize(
    ("sizes", "bound"), [([51] * 10, 10), ([34] * 10, 5), ([85] * 5 + [16] * 4, 6)]
)
def test_lower_bound_is_tighter_than_total_size_bound(sizes, bound):
    assert lower_bound(np.array(sizes), 100) == bound > -(-sum(sizes) // 100)


@pytest.mark.parametrize(
    ("tokenizer_file", "by_words"),
    [(DEFAULT_TOKENIZER, True), ("byte_bpe_50k.json", False)],
)
def test_encoder_matches_tokenizer_even_when_cache_is_full(
    monkeypatch, tokenizer_file, by_words
):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 8000)
    rng = random.Random(0)
    parts = [*"aZΣé́ \n\t\x0b\x1c\x85  '1.😀", "'s", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(300)]
    encoder = TokenEncoder(tokenizer_file)
    assert encoder.by_words == by_words
    encoded = [
        ids
        for i in range(0, 300, 30)
        for ids in encoder.encode(pa.array(texts)[i : i + 30]).to_pylist()
    ]
    assert encoded == encode_texts(texts, tokenizer_file)
    assert encoder.encode(pa.array(["", ""])).to_pylist() == [[], []]


def test_sequences_contain_every_document_whole_or_as_ordered_pieces(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a " * 63),
        (2, "a " * 64),
        (3, generate_text("long", 20_000)),
    ]
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), max_tokens=64, with_ids=True
    )
    placements_df = pack_pieces(pieces_df, max_tokens=64, partition_pieces=300)
    placements = placements_df.collect()
    assert sorted_rows(row[:5] for row in placements) == expected_pieces(rows, 64)

    sequences = {
        row.sequence_id: row.ids
        for row in assemble_sequences(pieces_df, placements_df).collect()
    }
    assert len(sequences) == count_sequences(placements, 64)
    assert sum(map(len, sequences.values())) == sum(row.length for row in placements)
    for row in placements:
        assert (
            zlib.crc32(
                np.array(sequences[row.sequence_id][row.offset :][: row.length], "<u4")
            )
            == row.ids_crc32
        )


def test_exchanging_documents_between_partitions_reduces_sequence_count(spark):
    rng = random.Random(0)
    rows = [(doc_id, 0, 0, rng.randint(300, 500), 0) for doc_id in range(3000)] + [
        (7, 0, 0, 400, 0)
    ] * 1500
    pieces_df = create_df(
        spark, "doc_id long, piece int, start long, length long, ids_crc32 long", rows
    )
    baseline_df, exchanged_df = (
        pack_pieces(pieces_df, partition_pieces=500, exchanges=count)
        for count in (0, 2)
    )
    assert sorted_rows(row[:5] for row in exchanged_df.collect()) == sorted_rows(rows)
    assert (
        max(row["count"] for row in baseline_df.groupBy("partition").count().collect())
        < 1500
    )

    min_sequences = sum(row[3] for row in rows) / 4096
    assert (
        count_sequences(exchanged_df.collect(), 4096)
        < 1.01 * min_sequences
        < count_sequences(baseline_df.collect(), 4096)
    )
    gaps_before, gaps_after = (
        compute_optimality_gaps(df).collect() for df in (baseline_df, exchanged_df)
    )
    assert all(
        row.tokens / 4096 <= row.lower_bound <= row.sequences
        for row in gaps_before + gaps_after
    )
    assert sum(row.gap for row in gaps_after) < sum(row.gap for row in gaps_before)


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(documents(spark, [])).collect() == []


def test_fixture_documents_pack_into_minimum_number_of_sequences(spark):
    placements = packed_corpus(spark, fixture_data_dir()).collect()
    assert sorted_rows(row[:5] for row in placements) == expected_pieces(
        read_fixture_rows(), 4096
    )
    assert count_sequences(placements, 4096) == -(
        -sum(row.length for row in placements) // 4096
    )
