"""T-occurrence search over the inverted lists of one block of sets (Li, Lu and Lu, ICDE 2008)."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction
from heapq import heapify, heappop, heappush
from math import log2

import numpy as np

from devigil.llm.arrays import lengths_to_offsets

# Cost of a binary search probe relative to a heap operation, taken from the paper.
_PROBE_COST = 0.0085


def merge_skip(lists: list[list[int]], threshold: int) -> Iterator[tuple[int, int]]:
    """Yield (value, list count) for each value that occurs in at least `threshold` of the sorted lists.

    If the smallest value is too rare, no value below the `threshold`-th list head can be frequent enough either, so
    the lists with smaller heads skip ahead to it.
    """
    heap = [(values[0], list_id, 0) for list_id, values in enumerate(lists) if values]
    heapify(heap)
    while len(heap) >= threshold:
        min_value, popped = heap[0][0], []
        while heap and heap[0][0] == min_value:
            popped.append(heappop(heap))
        if len(popped) >= threshold:
            yield min_value, len(popped)
            target = min_value + 1
        else:
            popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
            target = heap[0][0]
        for _, list_id, pos in popped:
            pos = bisect_left(lists[list_id], target, pos)
            if pos < len(lists[list_id]):
                heappush(heap, (lists[list_id][pos], list_id, pos))


class InvertedIndex:
    """Maps each element to the sorted ids of the sets containing it. Set i is `elements[offsets[i]:offsets[i + 1]]`."""

    def __init__(self, elements: np.ndarray, offsets: np.ndarray):
        self.sizes = np.diff(offsets)
        set_ids = np.repeat(np.arange(len(self.sizes)), self.sizes)
        _, self._list_of, self._lengths = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        self._offsets = offsets
        self._starts = lengths_to_offsets(self._lengths)
        self._postings = np.sort(self._list_of * len(self.sizes) + set_ids)
        self._members = self._postings % len(self.sizes)
        self.shared = np.bincount(
            set_ids[self._lengths[self._list_of] > 1], minlength=len(self.sizes)
        )

    def divide_skip(
        self, query: int, min_overlap: np.ndarray, eligible: np.ndarray
    ) -> Iterator[int]:
        """Yield each eligible set i that shares at least `min_overlap[i]` elements with set `query`.

        The longest posting lists are excluded from the merge. Only candidates that occur in enough of the short
        lists are looked up in the long ones, by binary search.
        """
        list_ids = self._list_of[self._offsets[query] : self._offsets[query + 1]]
        list_ids = list_ids[self._lengths[list_ids] > 1]
        list_ids = list_ids[np.argsort(self._lengths[list_ids], kind="stable")]
        threshold = int(min_overlap[eligible].min())
        n_long = int(threshold / (_PROBE_COST * log2(self._lengths[list_ids[-1]]) + 1))
        short_ids, long_ids = np.split(list_ids, [len(list_ids) - n_long])
        postings = (
            self._members[start:end]
            for start, end in zip(self._starts[short_ids], self._starts[short_ids + 1])
        )
        for candidate, count in merge_skip(
            [ids[eligible[ids]].tolist() for ids in postings], threshold - n_long
        ):
            if eligible[candidate]:
                probes = long_ids * len(self.sizes) + candidate
                found = self._postings.take(
                    self._postings.searchsorted(probes), mode="clip"
                )
                if count + np.count_nonzero(found == probes) >= min_overlap[candidate]:
                    yield candidate


def cluster_similar_sets(
    index: InvertedIndex, similarity: Fraction, queries: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the minimum set id in each set's connected component. `queries` and `targets` are boolean masks.

    A query links to a target if their Jaccard similarity is at least `similarity`. Sets that are already connected
    are not compared, and queries with the fewest unique elements run first, so a cluster of near-duplicates costs
    about one search.
    """
    roots = np.arange(len(index.sizes))
    pending = targets.copy()
    overlap_ratio = similarity / (1 + similarity)
    query_order = np.argsort(index.sizes - index.shared, kind="stable")
    for query in query_order[queries[query_order]]:
        pending[query] = False
        min_overlap = -(
            -(index.sizes + index.sizes[query])
            * overlap_ratio.numerator
            // overlap_ratio.denominator
        )
        eligible = (
            pending
            & (roots != roots[query])
            & (min_overlap <= np.minimum(index.shared, index.shared[query]))
        )
        if eligible.any():
            for neighbor in index.divide_skip(query, min_overlap, eligible):
                merged = (roots == roots[query]) | (roots == roots[neighbor])
                roots[merged] = min(roots[query], roots[neighbor])
                eligible[merged] = False
    return roots
