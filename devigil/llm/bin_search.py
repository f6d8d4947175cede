"""Bin packing for a bounded group of items: best fit, then local search by moves and swaps (Fleszar and Hindi, 2002)."""

from __future__ import annotations

from collections import defaultdict
from heapq import heappop, heappush
from itertools import combinations

import numpy as np


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Place each item, largest first, in the fullest bin that fits it. Return the bins as lists of item indices."""
    bins: list[list[int]] = []
    bins_by_slack = defaultdict(list)
    slack_mask = 0
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        if fit_mask := slack_mask >> sizes[item]:
            slack = sizes[item] + (fit_mask & -fit_mask).bit_length() - 1
            items = bins_by_slack[slack].pop()
            if not bins_by_slack[slack]:
                slack_mask ^= 1 << slack
        else:
            slack, items = capacity, []
            bins.append(items)
        items.append(item)
        bins_by_slack[slack - sizes[item]].append(items)
        slack_mask |= 1 << slack - sizes[item]
    return bins


def improve_by_swaps(
    bins: list[list[int]], sizes: list[int], capacity: int
) -> list[list[int]]:
    """Move or swap one or two items at a time between underfull bins while the sum of squared fills increases.

    This shifts free space from nearly full bins to nearly empty ones, which are dropped once empty. The result
    is a local optimum: no such move or swap between any two bins increases the sum of squared fills.
    """
    swap_index = _SwapIndex(bins, sizes, capacity)
    while sum(swap_index.trade(bin_id) for bin_id in swap_index.underfull_bins()):
        pass
    return [items for items in swap_index.bins if items]


class _SwapIndex:
    """Index of the items and item pairs in underfull bins by total size, to find swaps without scanning all bins."""

    def __init__(self, bins: list[list[int]], sizes: list[int], capacity: int):
        self.bins = [list(items) for items in bins]
        self._sizes, self._capacity = sizes, capacity
        self._fills = [sum(sizes[item] for item in items) for items in bins]
        # Heap entries are (fill, bin, version, items). Entries with an outdated bin version are deleted lazily.
        self._versions = [0] * len(bins)
        self._offers: list[list[tuple]] = [[] for _ in range(capacity + 1)]
        self._least_left = np.full(capacity + 1, capacity)
        for bin_id in self.underfull_bins():
            self._offer(bin_id)

    def underfull_bins(self) -> list[int]:
        """Return the ids of partially filled bins, fullest first."""
        bin_ids = [
            bin_id
            for bin_id, fill in enumerate(self._fills)
            if 0 < fill < self._capacity
        ]
        return sorted(bin_ids, key=self._fills.__getitem__, reverse=True)

    def trade(self, target: int) -> bool:
        """Apply swaps that increase the fill of the target bin, and return whether any were applied."""
        initial_fill = self._fills[target]
        while 0 < self._fills[target] < self._capacity and (
            swap := self._best_exchange(target)
        ):
            gain, outgoing, source, incoming = swap
            for bin_id, delta, removed, added in (
                (target, gain, outgoing, incoming),
                (source, -gain, incoming, outgoing),
            ):
                self.bins[bin_id] = [
                    item for item in self.bins[bin_id] if item not in removed
                ] + list(added)
                self._fills[bin_id] += delta
                self._offer(bin_id)
        return self._fills[target] != initial_fill

    def _best_exchange(self, target: int) -> tuple | None:
        """Return the improving swap that adds the most to the target bin, or None.

        A swap increases the sum of squared fills iff the source holds less than the target, excluding swapped items.
        """
        fill, best, gain = self._fills[target], None, 0
        for size, outgoing in {0: (), **self._lots(target)}.items():
            min_size = size + gain + 1
            max_size = size + self._capacity - fill
            for in_size in (
                min_size
                + np.flatnonzero(
                    self._least_left[min_size : max_size + 1] < fill - size
                )
            )[::-1]:
                entry = self._emptiest_offer(in_size, target)
                if entry and entry[0] - in_size < fill - size:
                    gain = int(in_size) - size
                    best = gain, outgoing, entry[1], entry[3]
                    break
        return best

    def _emptiest_offer(self, size: int, target: int) -> tuple | None:
        heap, target_entry = self._offers[size], None
        while heap and (
            heap[0][2] != self._versions[heap[0][1]] or heap[0][1] == target
        ):
            entry = heappop(heap)
            if entry[2] == self._versions[entry[1]]:
                target_entry = entry
        best_entry = heap[0] if heap else None
        if target_entry:
            heappush(heap, target_entry)
        self._least_left[size] = heap[0][0] - size if heap else self._capacity
        return best_entry

    def _offer(self, bin_id: int) -> None:
        self._versions[bin_id] += 1
        fill = self._fills[bin_id]
        if fill < self._capacity:
            for size, items in self._lots(bin_id).items():
                heappush(
                    self._offers[size], (fill, bin_id, self._versions[bin_id], items)
                )
                self._least_left[size] = min(self._least_left[size], fill - size)

    def _lots(self, bin_id: int) -> dict[int, tuple[int, ...]]:
        """Map each total size to one item or item pair in the bin. Two items per size suffice to form all totals."""
        items_by_size = defaultdict(list)
        for item in self.bins[bin_id]:
            items_by_size[self._sizes[item]].append(item)
        candidates = [item for items in items_by_size.values() for item in items[:2]]
        pairs = {
            self._sizes[a] + self._sizes[b]: (a, b)
            for a, b in combinations(candidates, 2)
        }
        return pairs | {size: (items[0],) for size, items in items_by_size.items()}
