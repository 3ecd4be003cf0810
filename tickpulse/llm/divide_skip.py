"""T-occurrence search: find the sets in a block that appear in at least T of a query's posting lists.

Implements DivideSkip from Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string
searches" (2008). The L longest lists are set aside and the short lists are merged with a heap to find candidates that
occur at least T - L times. Only those candidates are looked up in the long lists by binary search.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Sequence

import numpy as np

from tickpulse.llm.arrays import owners, run_start_mask

# The paper's cost of a binary search relative to a heap operation. Determines how many lists are treated as long.
_PROBE_COST = 0.0085
_STRIDE = 64
_PROBE_BATCH_SIZE = 1 << 14


def merge_skip(
    postings: Sequence[int], ranges: Sequence[tuple[int, int]], min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values that occur in at least ``min_count`` sorted, non-empty ranges of postings, and their counts.

    No value below the ``min_count``-th smallest list head can qualify, so earlier lists skip to it by binary search.
    A full stride of values is then counted at once, which avoids one heap operation per value on dense lists.
    """
    heap = [(postings[start], start, end) for start, end in ranges]
    heapq.heapify(heap)
    results = [np.empty((2, 0), np.int64)]
    while len(heap) >= min_count:
        popped = [heapq.heappop(heap) for _ in range(min_count)]
        lower_bound = popped[-1][0]
        while heap and heap[0][0] < lower_bound + _STRIDE:
            popped.append(heapq.heappop(heap))
        stride_values = []
        for _, start, end in popped:
            stop = bisect_left(postings, lower_bound + _STRIDE, start, end)
            stride_values += postings[
                bisect_left(postings, lower_bound, start, stop) : stop
            ]
            if stop < end:
                heapq.heappush(heap, (postings[stop], stop, end))
        counts = np.bincount(np.array(stride_values) - lower_bound)
        match_offsets = np.flatnonzero(counts >= min_count)
        results.append(np.stack([match_offsets + lower_bound, counts[match_offsets]]))
    values, counts = np.concatenate(results, axis=1)
    return values, counts


class SetIndex:
    """Inverted index over a block of non-empty sets, each an array of distinct integers."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self.sizes = np.array([len(tokens) for tokens in sets])
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        is_run_start = run_start_mask(tokens[order])
        set_ids = owners(self.sizes)[order]
        self._tokens = tokens[order][is_run_start]
        self._postings = set_ids.tolist()
        # Pack all posting lists into one sorted array so that a single call can probe many of them.
        self._entries = (np.cumsum(is_run_start) - 1) * len(sets) + set_ids

    def similar(
        self, query: np.ndarray, threshold_pct: int, num_sets: int
    ) -> np.ndarray:
        """Return the indices among the first ``num_sets`` sets with Jaccard similarity to the query >= ``threshold_pct``."""
        sizes = self.sizes[:num_sets]
        required_overlaps = -(
            -threshold_pct * (sizes + len(query)) // (100 + threshold_pct)
        )
        feasible = required_overlaps <= np.minimum(sizes, len(query))
        if not feasible.any():
            return np.empty(0, np.int64)
        min_overlap = int(required_overlaps[feasible].min())

        token_indices = np.searchsorted(self._tokens, query)
        base_keys = token_indices[
            self._tokens.take(token_indices, mode="clip") == query
        ] * len(self.sizes)
        starts, ends = np.searchsorted(self._entries, [base_keys, base_keys + num_sets])
        longest_first = np.argsort(starts - ends, kind="stable")[
            : np.count_nonzero(ends - starts)
        ]
        if len(longest_first) < min_overlap:
            return np.empty(0, np.int64)

        n_long = min(
            min_overlap - 1,
            int(min_overlap / (_PROBE_COST * math.log2((ends - starts).max()) + 1)),
        )
        short_indices = longest_first[n_long:]
        long_keys = base_keys[longest_first[:n_long][::-1]]
        short_ranges = list(
            zip(
                starts[short_indices].tolist(),
                ends[short_indices].tolist(),
                strict=True,
            )
        )
        candidates, counts = merge_skip(
            self._postings, short_ranges, min_overlap - n_long
        )
        while True:
            can_qualify = counts + len(long_keys) >= required_overlaps[candidates]
            candidates = candidates[can_qualify]
            counts = counts[can_qualify]
            if np.all(counts >= required_overlaps[candidates]):
                return candidates
            batch_keys, long_keys = np.split(
                long_keys, [1 + _PROBE_BATCH_SIZE // len(candidates)]
            )
            probes = batch_keys[:, None] + candidates
            counts += (
                self._entries.take(np.searchsorted(self._entries, probes), mode="clip")
                == probes
            ).sum(axis=0)
