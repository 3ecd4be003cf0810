from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tickpulse.llm.arrays import (
    TokenizedTexts,
    split_batches,
    hash_ngrams,
    concat_bytes,
)

TEXTS = st.lists(st.text("ab é\t\n\x0b\x1c\xa0", max_size=12), min_size=2, max_size=8)


@pytest.mark.parametrize("width", [2, 3, 4, 8])
def test_ngram_hash_collisions_are_rare_for_small_alphabet(width):
    code_points = np.random.default_rng(0).integers(97, 110, 20_000).astype(np.uint32)
    ngrams = np.unique(
        np.lib.stride_tricks.sliding_window_view(code_points, width), axis=0
    )
    assert (
        0.999 * len(ngrams)
        < len(np.unique(hash_ngrams(code_points, width)))
        <= len(ngrams)
    )


@settings(max_examples=200)
@given(TEXTS)
def test_tokenizes_sliced_array_on_ascii_whitespace(texts):
    tokenized = TokenizedTexts.of(pa.array(texts)[1:])
    tokens = tokenized.distinct.cast(pa.binary()).take(tokenized.codes)
    assert pa.ListArray.from_arrays(tokenized.offsets, tokens).to_pylist() == [
        text.encode().split() for text in texts[1:]
    ]


@settings(max_examples=100)
@given(TEXTS, st.integers(1, 20))
def test_split_batches_preserves_texts_and_respects_byte_limit(texts, max_bytes):
    chunks = [
        batch["text"]
        for batch in split_batches([pa.record_batch({"text": texts})], max_bytes)
    ]
    assert [text for chunk in chunks for text in chunk.to_pylist()] == texts
    assert all(
        len(concat_bytes(chunk)) <= max_bytes or len(chunk) == 1 for chunk in chunks
    )
