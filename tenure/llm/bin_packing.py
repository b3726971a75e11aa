"""Bin packing on a histogram of lengths, so the cost is independent of the number of items.

Items of equal length are interchangeable, as are bins with the same contents. Each step therefore
processes in bulk all the items or bins that the item-by-item algorithm would handle identically.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from operator import attrgetter

import numpy as np


@dataclass(frozen=True)
class BinGroup:
    """`count` identical bins, each with remaining capacity `room` and (length, quantity) pairs as `contents`."""

    count: int
    room: int
    contents: tuple[tuple[int, int], ...] = ()


def pack_histogram(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Pack items into a near-minimal number of bins. `histogram` maps length (1 to `capacity`) to item count."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        counts[length] = count
    fixed_bins, remaining_counts = fix_dominant_bins(counts)
    return fixed_bins + best_fit_decreasing(remaining_counts)


def fix_dominant_bins(counts: np.ndarray) -> tuple[list[BinGroup], np.ndarray]:
    """Apply the Martello-Toth (1990) reduction. Return bins of some optimal packing and the remaining counts.

    `counts[length]` is the number of items, and the last index is the capacity. Bin A dominates
    bin B if B's items can be partitioned into subsets that each fit in place of one item of A. A bin
    that dominates all bins containing its first item can be fixed without losing optimality. It
    stays dominant as items are removed, so all its copies are fixed at once. This may in turn make
    other bins dominant.
    """
    capacity, counts, fixed_bins = len(counts) - 1, counts.copy(), []
    while True:
        prev_num_fixed = len(fixed_bins)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[length]
                and (partners := _find_dominant_partners(length, counts)) is not None
            ):
                contents = Counter([length, *partners])
                num_bins = min(
                    int(counts[item]) // per_bin for item, per_bin in contents.items()
                )
                for item, per_bin in contents.items():
                    counts[item] -= per_bin * num_bins
                fixed_bins.append(
                    BinGroup(
                        num_bins,
                        capacity - length - sum(partners),
                        tuple(contents.items()),
                    )
                )
        if len(fixed_bins) == prev_num_fixed:
            return fixed_bins, counts


def best_fit_decreasing(counts: np.ndarray) -> list[BinGroup]:
    """Put each item, longest first, into the fullest bin that has room for it."""
    capacity = len(counts) - 1
    sorted_bins = []
    room_key = attrgetter("room")
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            index = bisect_left(sorted_bins, length, key=room_key)
            is_new = index == len(sorted_bins)
            best_fit = (
                BinGroup(remaining, capacity) if is_new else sorted_bins.pop(index)
            )
            # Adding an item makes a bin fuller, so it stays the best fit until it runs out of room.
            per_bin = min(best_fit.room // length, remaining)
            num_filled = min(best_fit.count, remaining // per_bin)
            remaining -= num_filled * per_bin
            insort(
                sorted_bins,
                BinGroup(
                    num_filled,
                    best_fit.room - per_bin * length,
                    (*best_fit.contents, (length, per_bin)),
                ),
                key=room_key,
            )
            if num_filled < best_fit.count and not is_new:
                insort(
                    sorted_bins,
                    BinGroup(
                        best_fit.count - num_filled, best_fit.room, best_fit.contents
                    ),
                    key=room_key,
                )
    return sorted_bins


def _find_dominant_partners(length: int, counts: np.ndarray) -> tuple[int, ...] | None:
    """Return up to two item lengths that provably form a dominant bin with an item of `length`, or None."""
    room = len(counts) - 1 - length
    available = counts[: room + 1] - (np.arange(room + 1) == length)
    # The dominance checks need at most three items of each length.
    candidates = np.repeat(np.arange(room + 1), np.minimum(available, 3))
    if not len(candidates):
        return ()
    longest = int(candidates[-1])
    if longest == room or len(candidates) == 1 or candidates[:2].sum() > room:
        return (longest,)
    if len(candidates) > 2 and candidates[:3].sum() <= room:
        return None

    # At most two candidates fit together. Pair each with the longest preceding one that still fits.
    pair_idx = (
        np.minimum(
            np.searchsorted(candidates, room - candidates, side="right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    if (candidates + candidates[pair_idx])[pair_idx >= 0].max() <= longest:
        return (longest,)
    if pair_idx[-1] >= 0 and candidates[pair_idx[-1]] == candidates[pair_idx.max()]:
        return longest, int(candidates[pair_idx[-1]])
    return None
