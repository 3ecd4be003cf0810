"""Exact matching of word n-grams that are too short for fuzzy matching to distinguish from chance matches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tickpulse.llm.arrays import (
    bounded_slices,
    code_points,
    lengths_to_offsets,
    owners,
    concat_ranges,
)
from tickpulse.llm.qgrams import NormalizedTexts, select_best_matches

_HASH_BASE = 0x9E3779B97F4A7C15
_CANDIDATE_BATCH_SIZE = 1 << 13


class _WordSpanHasher:
    """Word boundaries of normalized texts, with prefix sums for computing the polynomial hash of any span."""

    def __init__(self, characters: np.ndarray, offsets: np.ndarray) -> None:
        is_word_char = characters != ord(" ")
        continues_word = np.zeros(len(characters) + 1, bool)
        continues_word[1:-1] = is_word_char[:-1] & is_word_char[1:]
        continues_word[offsets] = False
        self.starts = np.flatnonzero(is_word_char & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_char & ~continues_word[1:]) + 1
        self.counts = np.diff(np.searchsorted(self.starts, offsets))
        self.rows = owners(self.counts)
        self._powers = np.cumprod(
            np.broadcast_to(np.uint64(_HASH_BASE), len(characters))
        )
        self._sums = np.zeros(len(characters) + 1, np.uint64)
        np.cumsum(characters * self._powers[::-1], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        scale = np.uint64(pow(_HASH_BASE, -len(self._powers), 1 << 64))
        return (self._sums[ends] - self._sums[starts]) * self._powers[starts] * scale


class PhraseIndex:
    """Hash index of every phrase of ``words`` words in the normalized items that is shorter than ``max_chars``.

    An item shorter than ``min_chars`` that has fewer than ``words`` words is indexed as a single phrase.
    """

    def __init__(
        self, items: pa.Array, words: int, min_chars: int, max_chars: int
    ) -> None:
        self.characters, lengths = code_points(items)
        self.offsets = lengths_to_offsets(lengths)
        hasher = _WordSpanHasher(self.characters, self.offsets)
        ngram_sizes = np.where(
            lengths < min_chars, np.clip(hasher.counts, 1, words), words
        )
        phrase_counts = np.maximum(hasher.counts - ngram_sizes + 1, 0)
        first_words = concat_ranges(
            lengths_to_offsets(hasher.counts)[:-1], phrase_counts
        )
        ngram_sizes = np.repeat(ngram_sizes, phrase_counts)
        phrases = np.stack(
            [
                owners(phrase_counts),
                hasher.starts[first_words],
                hasher.ends[first_words + ngram_sizes - 1],
                ngram_sizes,
            ]
        )
        phrases = phrases[:, phrases[2] - phrases[1] < max_chars]
        hashes = hasher.hashes(phrases[1], phrases[2])
        order = np.argsort(hashes)
        self.items, self.starts, self.ends = phrases[:3, order]
        self.hashes = hashes[order]
        self.widths = np.unique(phrases[3])
        self.shift = 64 - min(22, len(hashes).bit_length() + 6)
        self.used = np.zeros(1 << 64 - self.shift, bool)
        self.used[hashes >> self.shift] = True

    def quotations(self, texts: NormalizedTexts) -> np.ndarray:
        """Return the first occurrence of each phrase in each text, in the format of ``PassageIndex.quotations``."""
        rows, phrase_ids, *match_fields = select_best_matches(
            select_best_matches([batch]) for batch in self._occurrences(texts)
        )
        items = self.items[phrase_ids]
        return np.stack(
            [
                rows,
                items,
                self.starts[phrase_ids] - self.offsets[items],
                np.ones_like(rows),
                *match_fields,
            ]
        )

    def _occurrences(self, texts: NormalizedTexts) -> Iterator[np.ndarray]:
        hasher = _WordSpanHasher(texts.characters, texts.offsets)
        for ngram_size in self.widths:
            ends = hasher.ends[ngram_size - 1 :]
            hashes = hasher.hashes(hasher.starts[: len(ends)], ends)
            first_words = np.flatnonzero(self.used[hashes >> self.shift])
            first_words = first_words[
                hasher.rows[first_words] == hasher.rows[first_words + ngram_size - 1]
            ]
            hit_starts = np.searchsorted(self.hashes, hashes[first_words])
            hit_counts = (
                np.searchsorted(self.hashes, hashes[first_words], "right") - hit_starts
            )
            for batch in bounded_slices(hit_counts, _CANDIDATE_BATCH_SIZE):
                word_idx = np.repeat(first_words[batch], hit_counts[batch])
                phrase_ids = concat_ranges(hit_starts[batch], hit_counts[batch])
                yield self._verified(
                    texts,
                    np.stack(
                        [
                            hasher.rows[word_idx],
                            phrase_ids,
                            hasher.starts[word_idx],
                            ends[word_idx],
                        ]
                    ),
                )

    def _verified(self, texts: NormalizedTexts, candidates: np.ndarray) -> np.ndarray:
        """Verify candidates character by character to rule out hash collisions."""
        _, phrase_ids, starts, ends = candidates
        lengths = self.ends[phrase_ids] - self.starts[phrase_ids]
        expected_chars = self.characters[
            concat_ranges(self.starts[phrase_ids], lengths)
        ]
        is_match = ends - starts == lengths
        is_match[
            owners(lengths)[
                texts.characters.take(concat_ranges(starts, lengths), mode="clip")
                != expected_chars
            ]
        ] = False
        rows, phrase_ids, starts, ends = candidates[:, is_match]
        first_pos, last_pos = (
            texts.original_places(rows, positions - texts.offsets[rows])
            for positions in (starts, ends - 1)
        )
        return np.stack(
            [rows, phrase_ids, first_pos, last_pos + 1, np.zeros_like(rows)]
        )
