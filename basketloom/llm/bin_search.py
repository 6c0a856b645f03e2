"""Bin packing for a bounded group of items: best-fit decreasing, followed by a swap-based local search.

Moving load from one bin to another that is at least as full increases the sum of squared loads. The search applies
such moves until none remain, which fills most bins to capacity and eliminates the least loaded ones.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement

# A bin is a list of item sizes; items of equal size are interchangeable.
Bin = list[int]
Items = tuple[int, ...]


def pack(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items and return each bin as a list of indices into `sizes`. Sizes must be between 1 and `capacity`."""
    indices_by_size = defaultdict(list)
    for idx, size in reversed(list(enumerate(sizes))):
        indices_by_size[size].append(idx)
    return [
        [indices_by_size[size].pop() for size in bin_]
        for bin_ in improve_packing(best_fit_decreasing(sizes, capacity), capacity)
    ]


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin with enough free space."""
    bins_by_free_space: list[list[Bin]] = [[] for _ in range(capacity + 1)]
    # Bit r is set while some bin has exactly r free space. Bit `capacity` stays set, as a new bin can always be opened.
    free_space_mask = 1 << capacity
    for size in sorted(sizes, reverse=True):
        fit_mask = free_space_mask >> size
        free_space = size + (fit_mask & -fit_mask).bit_length() - 1
        bin_ = bins_by_free_space[free_space].pop() if free_space < capacity else []
        if free_space < capacity and not bins_by_free_space[free_space]:
            free_space_mask ^= 1 << free_space
        bin_.append(size)
        bins_by_free_space[free_space - size].append(bin_)
        free_space_mask |= 1 << free_space - size
    return [bin_ for bins in bins_by_free_space for bin_ in bins]


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Run swap passes over the underfull bins until no swap helps or their total free space is below `capacity`."""
    while True:
        underfull = [bin_ for bin_ in bins if 0 < sum(bin_) < capacity]
        if sum(
            capacity - sum(bin_) for bin_ in underfull
        ) < capacity or not _run_swap_pass(underfull, capacity):
            return [bin_ for bin_ in bins if bin_]


class _SwapCandidates:
    """Index of the single items or item pairs available for swapping, keyed by total size."""

    def __init__(self, count: int):
        self._count = count
        self._givers: dict[int, dict[int, Items]] = defaultdict(dict)
        self._totals = 0

    def add(self, bin_idx: int, bin_: Bin) -> None:
        for total, items in _combinations_by_total(bin_, self._count).items():
            self._givers[total][bin_idx] = items
            self._totals |= 1 << total

    def withdraw(self, bin_idx: int, bin_: Bin) -> None:
        for total in _combinations_by_total(bin_, self._count):
            del self._givers[total][bin_idx]
            if not self._givers[total]:
                self._totals ^= 1 << total

    def best_gain(self, outgoing_size: int, free_space: int) -> int:
        """Return how much the largest candidate that fits exceeds `outgoing_size`, or 0 if none does."""
        return (self._totals >> outgoing_size + 1 & (1 << free_space) - 1).bit_length()

    def latest(self, total: int) -> tuple[int, Items]:
        """Return the last (bin index, items) added for `total`, from the least loaded bin or the most recent donor."""
        return next(reversed(self._givers[total].items()))


def _run_swap_pass(bins: list[Bin], capacity: int) -> bool:
    """Fill each bin, fullest first, by swapping with the remaining bins. Return whether any item moved."""
    singles = _SwapCandidates(1)
    pairs = _SwapCandidates(2)
    heap = sorted((-sum(bin_), bin_idx) for bin_idx, bin_ in enumerate(bins))
    for _, bin_idx in heap:
        for candidates in (singles, pairs):
            candidates.add(bin_idx, bins[bin_idx])

    moved, visited = False, set()
    while heap:
        neg_load, bin_idx = heapq.heappop(heap)
        target_bin = bins[bin_idx]
        if bin_idx in visited or sum(target_bin) != -neg_load:
            continue
        visited.add(bin_idx)
        for candidates in (singles, pairs):
            candidates.withdraw(bin_idx, target_bin)
        while swap := _find_best_swap(target_bin, capacity, singles, pairs):
            outgoing, donor_idx, incoming = swap
            for candidates in (singles, pairs):
                candidates.withdraw(donor_idx, bins[donor_idx])
            _swap_items(target_bin, outgoing, incoming)
            _swap_items(bins[donor_idx], incoming, outgoing)
            for candidates in (singles, pairs):
                candidates.add(donor_idx, bins[donor_idx])
            heapq.heappush(heap, (-sum(bins[donor_idx]), donor_idx))
            moved = True
    return moved


def _find_best_swap(
    target_bin: Bin, capacity: int, singles: _SwapCandidates, pairs: _SwapCandidates
) -> tuple[Items, int, Items] | None:
    """Return (outgoing items, donor bin index, incoming items) for the swap that adds the most load, if any."""
    free_space = capacity - sum(target_bin)
    best_gain = 0
    best_swap = None
    # Try a plain move, then 1-for-1, 2-for-1 and 1-for-2 swaps.
    for count, candidates in ((0, singles), (1, singles), (2, singles), (1, pairs)):
        if best_gain == free_space:
            break
        for total, outgoing in _combinations_by_total(target_bin, count).items():
            if (gain := candidates.best_gain(total, free_space)) > best_gain:
                best_gain = gain
                best_swap = (outgoing, *candidates.latest(total + gain))
    return best_swap


def _combinations_by_total(bin_: Bin, count: int) -> dict[int, Items]:
    """Map each achievable total size to one combination of `count` items (at most two) from the bin."""
    if count < 2:
        return {size: (size,) for size in bin_} if count else {0: ()}
    pairs = combinations_with_replacement(set(bin_), 2)
    return {a + b: (a, b) for a, b in pairs if a != b or bin_.count(a) > 1}


def _swap_items(bin_: Bin, outgoing: Items, incoming: Items) -> None:
    for size in outgoing:
        bin_.remove(size)
    bin_.extend(incoming)
