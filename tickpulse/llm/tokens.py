"""Encode text as token IDs using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickpulse.llm.arrays import (
    TokenizedTexts,
    bounded_slices,
    byte_lengths,
    lengths_to_offsets,
)
from tickpulse.llm.corpus import resolve_tokenizer_path

DEFAULT_TOKENIZER = "word_bpe_49k.json"
MEMORY_BYTES = 32 << 20

# Encode in small chunks because the library allocates over 100 bytes per returned token.
_ENCODE_CHUNK_BYTES = 1 << 16
_WHITESPACE_PROBE = " One,  two's\t3 4\n\n(é)\r\x0b\x0c- - end "


class TokenEncoder:
    """Encodes batches of texts without adding special tokens.

    If the tokenizer discards whitespace and tokenizes each word independently, each distinct word is encoded once
    and cached, up to ``MEMORY_BYTES``. This produces the same IDs many times faster.
    """

    def __init__(self, tokenizer_file: str = DEFAULT_TOKENIZER) -> None:
        self._tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        full_text_ids, *per_word_ids = (
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in [_WHITESPACE_PROBE, *_WHITESPACE_PROBE.split()]
        )
        self.by_words = full_text_ids == list(chain.from_iterable(per_word_ids))
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self.by_words:
            return self._encode_each(texts)
        words = TokenizedTexts.of(texts)
        per_word_ids = self._encode_words(words.distinct).take(words.codes)
        return pa.ListArray.from_arrays(
            per_word_ids.offsets.take(words.offsets), per_word_ids.values
        )

    def _encode_words(self, distinct_words: pa.Array) -> pa.ListArray:
        batch_indices = (
            pc.index_in(self._known_words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(batch_indices) + np.arange(
            len(new_words)
        )
        ids = pa.concat_arrays([self._known_ids, self._encode_each(new_words)])
        if ids.nbytes + self._known_words.nbytes + new_words.nbytes <= MEMORY_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        # Spark allocates one core per task, but by default the library starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        chunks = []
        for row_slice in bounded_slices(byte_lengths(texts), _ENCODE_CHUNK_BYTES):
            strings = texts[row_slice].to_numpy(zero_copy_only=False).tolist()
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64, len(ids)))
            chunks.append(
                pa.ListArray.from_arrays(
                    offsets, np.fromiter(chain.from_iterable(ids), np.int32)
                )
            )
        return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()
