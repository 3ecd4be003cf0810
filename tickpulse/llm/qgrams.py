"""Approximate search for every passage of many items by counting q-grams in diagonal bands.

By the q-gram lemma, a passage of m characters shares at least m + 1 - q(k + 1) q-grams with any text that is within
k edits of it, and they lie on k + 1 adjacent diagonals of the alignment matrix. Bands that overlap by k diagonals
therefore miss no match. See Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches
over a given length" (2006).
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tickpulse.llm.arrays import (
    bounded_slices,
    code_points,
    hash_ngrams,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_start_mask,
    count_values,
)

_SPACE = ord(" ")
_SENTINEL_CODE_POINT = sys.maxunicode + 1
_HITS_AT_ONCE = 1 << 19
_BAND_BATCH_SIZE = 1 << 13


def build_normalization_table() -> np.ndarray:
    """Map each Basic Multilingual Plane code point to its lowercase form if alphanumeric, otherwise to a space."""
    return np.array(
        [
            ord(c.lower()[0]) if c.isalnum() else _SPACE
            for c in map(chr, range(1 << 16))
        ],
        np.uint32,
    )


@dataclass(frozen=True)
class NormalizedTexts:
    """Lowercased texts with each run of non-alphanumeric characters collapsed to a single space."""

    characters: np.ndarray
    offsets: np.ndarray
    sources: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, normalization_table: np.ndarray) -> NormalizedTexts:
        original, lengths = code_points(texts)
        normalized = normalization_table.take(original, mode="clip")
        np.copyto(normalized, original, where=original >= len(normalization_table))
        starts = lengths_to_offsets(lengths)
        keep_mask = normalized != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[starts[:-1][lengths > 0]] = True
        source_positions = np.flatnonzero(keep_mask)
        return cls(
            normalized[source_positions],
            np.searchsorted(source_positions, starts),
            source_positions,
        )

    def strings(self) -> list[str]:
        joined = self.characters.astype("<u4").tobytes().decode("utf-32-le")
        return [
            joined[start:end]
            for start, end in zip(self.offsets[:-1], self.offsets[1:], strict=True)
        ]

    def original_places(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions in normalized texts back to the original texts, clamping out-of-range positions."""
        starts = self.offsets[rows]
        ends = self.offsets[rows + 1]
        return (
            self.sources[np.clip(starts + positions, starts, ends - 1)]
            - self.sources[starts]
        )


def select_best_matches(matches: Iterable[np.ndarray]) -> np.ndarray:
    """Keep the match with the fewest edits per (text, passage) pair, breaking ties by earliest position.

    The rows of each array are text, passage, start, exclusive end and edit distance.
    """
    matches = np.concatenate([np.empty((5, 0), np.int64), *matches], axis=1)
    matches = matches[:, np.lexsort(matches[[3, 2, 4, 1, 0]])]
    return matches[:, run_start_mask(matches[0]) | run_start_mask(matches[1])]


class PassageIndex:
    """Hash index of all q-grams in the normalized items. Collisions add candidates but never cause false negatives.

    A passage is any ``passage_chars`` consecutive characters of an item, or the entire item if it is shorter. Passage
    ids are assigned in order of start position, consecutively across all items.
    """

    def __init__(
        self,
        items: pa.Array,
        q: int,
        error_rate: float,
        passage_chars: int = sys.maxsize,
    ) -> None:
        self.characters, item_lengths = code_points(items)
        lengths = np.minimum(item_lengths.astype(np.int64), passage_chars)
        self.q = q
        self.lengths = lengths
        self.longest = int(lengths.max())
        self.offsets = lengths_to_offsets(item_lengths)
        self.first_passages = lengths_to_offsets(item_lengths - lengths + 1)
        # Cap the edit budget so that the q-gram lemma still guarantees at least one shared q-gram.
        self.budgets = np.minimum(
            (lengths * error_rate + 1e-9).astype(np.int64), lengths // q - 1
        )
        self.thresholds = lengths + 1 - q * (self.budgets + 1)
        self.overlap = int(self.budgets.max())
        self.step = 1 << self.overlap.bit_length()
        self.margin = int(item_lengths.max()) + self.step
        # Hits are counted on a single axis, with enough padding between items that no passage spans two of them.
        self.line = lengths_to_offsets(item_lengths + self.longest)

        gram_counts = item_lengths - q + 1
        self.shift = 32 - min(22, int(gram_counts.sum()).bit_length() + 4)
        slots = (
            hash_ngrams(self.characters, q)[
                concat_ranges(self.offsets[:-1], gram_counts)
            ]
            >> self.shift
        )
        order = np.argsort(slots)
        slot_sizes = np.bincount(slots, minlength=1 << 32 - self.shift)
        self.used = slot_sizes > 0
        self.slot_starts = lengths_to_offsets(slot_sizes).astype(np.int32)
        self.gram_items = owners(gram_counts)[order].astype(np.int32)
        self.gram_places = concat_ranges(0, gram_counts)[order].astype(np.int32)

    def search(self, texts: NormalizedTexts) -> np.ndarray:
        """Return the best match per (text, passage) pair, in the format of ``select_best_matches``."""
        return select_best_matches(
            select_best_matches([batch])
            for runs in self._candidate_runs(texts)
            for batch in self._verified(texts, runs)
        )

    def quotations(self, texts: NormalizedTexts) -> np.ndarray:
        """Merge matches of consecutive passages that overlap in the text into quotations.

        The result's rows are text, item, offset in the item, passage count, start, exclusive end and minimum edits.
        """
        rows, passage_ids, starts, ends, edits = self.search(texts)
        items = np.searchsorted(self.first_passages, passage_ids, "right") - 1
        is_run_start = (
            run_start_mask(rows)
            | run_start_mask(items)
            | run_start_mask(passage_ids - np.arange(len(rows)))
        )
        is_run_start[1:] |= (starts[1:] >= ends[:-1]) | (ends[1:] <= starts[:-1])
        run_starts = np.flatnonzero(is_run_start)
        quotation_fields = [
            rows[run_starts],
            items[run_starts],
            passage_ids[run_starts] - self.first_passages[items[run_starts]],
            np.diff(run_starts, append=len(rows)),
        ]
        span_bounds = [
            np.minimum.reduceat(starts, run_starts),
            np.maximum.reduceat(ends, run_starts),
        ]
        return np.stack(
            [*quotation_fields, *span_bounds, np.minimum.reduceat(edits, run_starts)]
        )

    def _candidate_runs(self, texts: NormalizedTexts) -> Iterator[np.ndarray]:
        """Yield batches of candidate runs: text, first diagonal of the band, item, first passage offset and count."""
        slots = hash_ngrams(texts.characters, self.q) >> self.shift
        positions = np.flatnonzero(self.used.take(slots))
        slots = slots[positions]
        slot_starts = self.slot_starts[slots]
        slot_sizes = self.slot_starts[slots + 1] - slot_starts

        # Each text has its own range of band ids, with a margin for diagonals that start before the text.
        band_offsets = lengths_to_offsets(
            (np.diff(texts.offsets) + self.margin) // self.step + 1
        )
        position_shifts = (
            band_offsets[:-1] * self.step + self.margin - texts.offsets[:-1]
        )
        positions += np.repeat(
            position_shifts, np.diff(np.searchsorted(positions, texts.offsets))
        )

        for batch in bounded_slices(slot_sizes, _HITS_AT_ONCE):
            batch = slice(batch.start, batch.stop + self.longest + self.overlap)
            gram_idx = concat_ranges(slot_starts[batch], slot_sizes[batch])
            item_positions = self.gram_places[gram_idx]
            diagonals = np.repeat(positions[batch], slot_sizes[batch]) - item_positions
            hits = (
                diagonals // self.step * self.line[-1]
                + self.line[self.gram_items[gram_idx]]
                + item_positions
            )
            previous_band_hits = (
                hits[diagonals & (self.step - 1) < self.overlap] - self.line[-1]
            )
            bands, *run_fields = self._dense_runs(
                np.sort(np.concatenate([hits, previous_band_hits]))
            )
            rows = np.searchsorted(band_offsets, bands, "right") - 1
            runs = np.stack(
                [
                    rows,
                    (bands - band_offsets[rows]) * self.step - self.margin,
                    *run_fields,
                ]
            )
            yield from (
                runs[:, start : start + _BAND_BATCH_SIZE]
                for start in range(0, len(rows), _BAND_BATCH_SIZE)
            )

    def _dense_runs(self, hits: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return band, item, first offset and count for runs of consecutive passages that meet the hit threshold."""
        last_hits = hits[self.thresholds.min() - 1 :]
        idx = np.flatnonzero(
            last_hits - hits[: len(last_hits)] <= self.longest - self.q
        )
        bands, axis_positions = np.divmod(hits[idx], self.line[-1])
        items = np.searchsorted(self.line, axis_positions, "right") - 1
        origins = bands * self.line[-1] + self.line[items]
        last_hit_idx = idx + self.thresholds[items] - 1

        # Passages starting between min_starts and max_starts contain a hit and enough later ones to meet the threshold.
        min_starts = np.maximum(
            hits.take(last_hit_idx, mode="clip") + self.q - self.lengths[items], origins
        )
        max_starts = np.minimum(
            hits[idx], origins + np.diff(self.first_passages)[items] - 1
        )
        meets_threshold = (last_hit_idx < len(hits)) & (min_starts <= max_starts)
        bands, items, origins, min_starts, max_starts = np.stack(
            [bands, items, origins, min_starts, max_starts]
        )[:, meets_threshold]
        is_run_start = np.ones(len(min_starts), bool)
        is_run_start[1:] = min_starts[1:] > max_starts[:-1] + 1
        idx = np.flatnonzero(is_run_start)
        counts = np.maximum.reduceat(max_starts, idx) - min_starts[idx] + 1

        # Split long runs so that the passages in each run share more than half of their characters.
        max_run_lengths = (self.lengths[items[idx]] + 1) // 2
        split_counts = -(-counts // max_run_lengths)
        run_idx = owners(split_counts)
        idx = idx[run_idx]
        split_offsets = concat_ranges(0, split_counts) * max_run_lengths[run_idx]
        return (
            bands[idx],
            items[idx],
            min_starts[idx] - origins[idx] + split_offsets,
            np.minimum(counts[run_idx] - split_offsets, max_run_lengths[run_idx]),
        )

    def _verified(
        self, texts: NormalizedTexts, runs: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Align each candidate passage, first pruning runs whose common substring already exceeds the edit budget."""
        rows, diagonals, items, first_starts, counts = runs
        last_starts = first_starts + counts - 1
        common_lengths = self.lengths[items] - counts + 1
        *_, edits = self._align(
            texts,
            rows,
            diagonals + last_starts,
            self.offsets[items] + last_starts,
            common_lengths,
        )
        runs = runs[:, edits <= self.budgets[items]]
        for batch in bounded_slices(runs[4], _BAND_BATCH_SIZE):
            rows, diagonals, items = np.repeat(runs[:3, batch], runs[4, batch], axis=1)
            positions = concat_ranges(*runs[3:, batch])
            alignments = self._align(
                texts,
                rows,
                diagonals + positions,
                self.offsets[items] + positions,
                self.lengths[items],
            )
            yield np.stack([rows, self.first_passages[items] + positions, *alignments])[
                :, alignments[2] <= self.budgets[items]
            ]

    def _align(
        self,
        texts: NormalizedTexts,
        rows: np.ndarray,
        diagonals: np.ndarray,
        pattern_starts: np.ndarray,
        lengths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the match start, end and banded edit distance of item substrings, vectorized across candidates.

        Each DP cell encodes edits * band_width + starting diagonal. Distances above the largest edit budget may be
        overestimated.
        """
        band_width = self.step + self.overlap
        max_length = lengths.max()
        positions = (
            texts.offsets[rows]
            + diagonals
            + np.arange(max_length + band_width)[:, None]
        )
        in_bounds = (positions >= texts.offsets[rows]) & (
            positions < texts.offsets[rows + 1]
        )
        text_windows = np.where(
            in_bounds,
            texts.characters.take(positions, mode="clip"),
            _SENTINEL_CODE_POINT,
        )
        cells = np.repeat(
            np.arange(band_width, dtype=np.int32)[:, None], len(rows), axis=1
        )
        final_cells = cells.copy()
        for i, pattern_chars in enumerate(
            self.characters.take(
                pattern_starts + np.arange(max_length)[:, None], mode="clip"
            )
        ):
            next_cells = cells + (
                text_windows[i : i + band_width] != pattern_chars
            ) * np.int32(band_width)
            np.minimum(next_cells[:-1], cells[1:] + band_width, out=next_cells[:-1])
            for gap in (1 << bit for bit in range(self.overlap.bit_length())):
                np.minimum(
                    next_cells[gap:],
                    next_cells[:-gap] + gap * band_width,
                    out=next_cells[gap:],
                )
            cells = next_cells
            finished_idx = np.flatnonzero(lengths == i + 1)
            final_cells[:, finished_idx] = cells[:, finished_idx]
        edits, start_diagonals = np.divmod(final_cells.min(axis=0), band_width)
        starts = texts.original_places(rows, diagonals + start_diagonals)
        return (
            starts,
            texts.original_places(
                rows, diagonals + final_cells.argmin(axis=0) + lengths - 1
            )
            + 1,
            edits,
        )
