"""Bin packing within a partition, with a lower bound on the bin count to measure the optimality gap."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort

import numpy as np

_ROUNDING_STEPS = np.arange(1, 33)[:, None]


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin, placing items largest first in the fullest bin that fits. Ties are broken by index."""
    bins = np.empty(len(sizes), np.int64)
    open_bins = []
    num_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        pos = bisect_left(open_bins, (size, 0))
        free_space, bin_id = (
            open_bins.pop(pos) if pos < len(open_bins) else (capacity, num_bins)
        )
        bins[item], num_bins = bin_id, max(num_bins, bin_id + 1)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bins


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins in any packing.

    A dual feasible function transforms sizes so that items that fit in one bin still fit. The transformed total
    divided by the capacity is therefore a lower bound. Two families are evaluated, from Fekete and Schepers,
    "New classes of fast lower bounds for bin packing problems" (2001).
    """
    size_range = np.arange(capacity + 1)
    counts = np.bincount(sizes, minlength=capacity + 1)

    # For each threshold, round items below it down to zero, and items above capacity - threshold up to a full bin.
    half_capacity = capacity // 2
    adjustments = np.cumsum(
        size_range[:half_capacity]
        * (counts[::-1][:half_capacity] - counts[:half_capacity])
    )
    threshold_bound = -(-(size_range @ counts + adjustments.max(initial=0)) // capacity)

    # For each k, round sizes down to multiples of 1/(k + 1) of a bin and count each unit as 1/k.
    # Exact multiples keep their original size.
    quotients, remainders = np.divmod(size_range * (_ROUNDING_STEPS + 1), capacity)
    totals = (
        np.where(remainders == 0, size_range * _ROUNDING_STEPS, quotients * capacity)
        @ counts
    )
    rounding_bounds = -(-totals // (_ROUNDING_STEPS[:, 0] * capacity))
    return int(max(threshold_bound, rounding_bounds.max()))


def exchange_items(sizes: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Fill each bin in turn by moving items in from later bins, or swapping them with its smaller items.

    Free space accumulates in the last bins. The result is a valid packing with no more bins than the input.
    """
    item_sizes, bins = sizes.tolist(), bins.tolist()
    bin_items = [[] for _ in range(max(bins, default=-1) + 1)]
    for item, bin_id in enumerate(bins):
        bin_items[bin_id].append(item)
    candidates = sorted(
        (item_sizes[item], bin_id, item) for item, bin_id in enumerate(bins)
    )

    for target_bin, target_items in enumerate(bin_items):
        for item in target_items:
            del candidates[
                bisect_left(candidates, (item_sizes[item], target_bin, item))
            ]
        free_space = capacity - sum(item_sizes[item] for item in target_items)
        while free_space and target_items:
            best_gain, best_swap = 0, None
            for outgoing_size, outgoing in {
                0: None,
                **{item_sizes[item]: item for item in target_items},
            }.items():
                pos = (
                    bisect_right(
                        candidates, (outgoing_size + free_space, len(bin_items))
                    )
                    - 1
                )
                if pos >= 0 and candidates[pos][0] - outgoing_size > best_gain:
                    best_gain = candidates[pos][0] - outgoing_size
                    best_swap = (pos, outgoing)
            if best_swap is None:
                break
            (_, source_bin, incoming), outgoing = (
                candidates.pop(best_swap[0]),
                best_swap[1],
            )
            bin_items[source_bin].remove(incoming)
            target_items.append(incoming)
            bins[incoming], free_space = target_bin, free_space - best_gain
            if outgoing is not None:
                target_items.remove(outgoing)
                bin_items[source_bin].append(outgoing)
                bins[outgoing] = source_bin
                insort(candidates, (item_sizes[outgoing], source_bin, outgoing))
    return np.array(bins, np.int64)


def improve_packing(sizes: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Improve a packing by exchanging items, then rerunning best-fit decreasing on the bins that are not full.

    The exchange runs from the last bin, which holds the smallest items, to the first, and then in reverse. The
    result numbers bins from 0 and never uses more bins than the input.
    """
    exchanged = bins
    for _ in range(2):
        exchanged = _renumber_bins(
            exchange_items(sizes, _renumber_bins(-exchanged), capacity)
        )
    in_partial_bin = np.bincount(exchanged, sizes)[exchanged] < capacity
    repacked = exchanged.copy()
    repacked[in_partial_bin] = len(sizes) + best_fit_decreasing(
        sizes[in_partial_bin], capacity
    )
    return min(_renumber_bins(repacked), exchanged, key=np.max)


def _renumber_bins(bins: np.ndarray) -> np.ndarray:
    return np.unique(bins, return_inverse=True)[1]
