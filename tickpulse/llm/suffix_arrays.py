"""Per-shard suffix arrays, longest common prefix (LCP) arrays, and merging of sorted shards."""

from __future__ import annotations

import numpy as np

from tickpulse.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)

# A sort key packs two ranks and a position into 63 bits.
MAX_SHARD_BYTES = (1 << 21) - 1


def _pack_eight_bytes(text: np.ndarray, padding: int, dtype: str) -> np.ndarray:
    """Return the eight bytes starting at each position as one integer, zero-padded past the end of the text."""
    padded = np.concatenate([text, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(text) + padding, dtype, padded, strides=(1,))


def _singleton_mask(run_starts: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to a mask of runs of length one."""
    return run_starts & np.append(run_starts[1:], True)


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted on at least their first ``depth`` bytes.

    Uses prefix doubling from Larsson and Sadakane, "Faster suffix sorting" (2007). Suffixes that share an h-byte
    prefix form a group. Sorting each group by the rank of the suffix h bytes ahead doubles h, and singleton groups
    are skipped in later passes.
    """
    if len(text) > MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds at most {MAX_SHARD_BYTES} bytes.")
    bits = len(text).bit_length()
    prefix_length = (63 - bits) // 8
    slots = np.arange(len(text))
    suffix_array = np.empty_like(slots)
    ranks = np.zeros(len(text) + depth, np.int32)
    keys = (_pack_eight_bytes(text, 0, ">u8") >> 64 - 8 * prefix_length).astype(
        np.int64
    ) << bits | slots
    while True:
        keys.sort()
        suffix_array[slots] = suffixes = keys & (1 << bits) - 1
        if prefix_length >= depth or not len(slots):
            return suffix_array
        run_starts = run_start_mask(keys >> bits)
        ranks[suffixes] = groups = np.maximum.accumulate(slots * run_starts) + 1
        tied = np.flatnonzero(~_singleton_mask(run_starts))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = (
            groups[tied] << bits | ranks[prefix_length:][suffixes]
        ) << bits | suffixes
        prefix_length *= 2


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, max_length: int
) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``suffix_array``, capped at ``max_length`` bytes.

    As in Kasai et al., "Linear-time longest-common-prefix computation in suffix arrays" (2001), suffixes are
    visited in text order, where the LCP minus one carries over to the next suffix. This version vectorizes the
    carry over whole runs and compares bytes only at the end of each run. The text is treated as zero-padded.
    """
    predecessors = np.full(len(text), len(text))
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    carries_over = (predecessors[1:] == predecessors[:-1] + 1) & (
        text[:-1] == text.take(predecessors[:-1], mode="clip")
    )
    run_ends = np.flatnonzero(np.append(~carries_over, True))

    words = _pack_eight_bytes(text, max_length + 1, "<u8")
    match_ends = run_ends.copy()
    pending = np.arange(len(run_ends))
    left = run_ends
    right = predecessors[run_ends]
    for offset in range(0, max_length, 8):
        diff_bits = words[offset:][left] ^ words[offset:][right]
        match_ends[pending] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        equal = np.flatnonzero(diff_bits == 0)
        pending = pending[equal]
        left = left[equal]
        right = right[equal]
    return np.minimum(
        np.repeat(match_ends, np.diff(run_ends, prepend=-1))[suffix_array]
        - suffix_array,
        max_length,
    )


def search_sorted_windows(
    windows: np.ndarray, sorted_run: np.ndarray, probes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search a sorted run of windows for each probe, returning insertion points and an exact-match mask."""
    targets = windows[probes]
    positions = np.zeros(len(probes), np.int64)
    for bit in reversed(range(len(sorted_run).bit_length())):
        next_positions = np.minimum(positions + (1 << bit), len(sorted_run))
        positions = np.where(
            windows[sorted_run[next_positions - 1]] < targets, next_positions, positions
        )
    return positions, windows[sorted_run.take(positions, mode="clip")] == targets


def find_duplicate_windows(
    text: np.ndarray,
    lengths: np.ndarray,
    groups: np.ndarray,
    width: int,
    shard_bytes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find duplicate ``width``-byte windows within passages that are concatenated in ``text`` and sorted by group.

    Returns two masks over the text: the starts of windows that are duplicated within their group, and one start
    per distinct window. Passages are split into shards whose suffix arrays fit in the CPU cache. When a group
    crosses a shard boundary, the shard's sorted windows are merged into those of the earlier shards.
    """
    offsets = lengths_to_offsets(lengths)
    windows = np.ndarray(len(text) - width + 1, f"S{width}", text, strides=(1,))
    duplicate_mask, distinct_mask = np.zeros((2, len(text)), bool)
    merged_run = np.empty(0, np.int64)
    for shard in bounded_slices(lengths, shard_bytes):
        start = offsets[shard.start]
        end = offsets[shard.stop]
        suffix_array = build_suffix_array(text[start:end], width)
        window_ids = np.cumsum(
            build_lcp_array(text[start:end], suffix_array, width) < width
        )
        is_full_window = np.zeros(end - start, bool)
        is_full_window[
            concat_ranges(offsets[shard] - start, lengths[shard] - width + 1)
        ] = True
        valid_indices = np.flatnonzero(is_full_window[suffix_array])
        window_starts = suffix_array[valid_indices] + start
        is_first = run_start_mask(window_ids[valid_indices])
        sorted_run = window_starts[is_first]
        duplicate_mask[window_starts[~_singleton_mask(is_first)]] = True
        distinct_mask[sorted_run] = True

        if shard.start and groups[shard.start - 1] == groups[shard.start]:
            probes = sorted_run[
                sorted_run
                < offsets[np.searchsorted(groups, groups[shard.start], "right")]
            ]
            positions, found = search_sorted_windows(windows, merged_run, probes)
            duplicate_mask[probes[found]] = duplicate_mask[
                merged_run[positions[found]]
            ] = True
            distinct_mask[probes[found]] = False
            merged_run = np.insert(merged_run, positions[~found], probes[~found])
        last_group_start = offsets[np.searchsorted(groups, groups[shard.stop - 1])]
        if last_group_start >= start:
            merged_run = sorted_run[sorted_run >= last_group_start]
    return duplicate_mask, distinct_mask
