"""Cover trees over unit vectors (Beygelzimer, Kakade and Langford, ICML 2006), with dual-tree traversal.

A tree is stored as an ordering of its points and a level per point. The nodes at a level start at the points of that
or a lower level, and extend to the next such point. A node's first point is therefore also its center at all deeper
levels. The covering radius halves at each level, and siblings are farther apart than their radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from devigil.llm.arrays import concat_ranges

# Distances derived from cosines have an error of about 1e-8. Pairs within this margin are compared point by point.
_MARGIN = 1e-6
_MAX_LEVEL = 22
_MATMUL_BLOCK_ROWS = 256

# Comparing this many points in a batch with their siblings is cheaper than visiting a separate node.
_LEAF_SIZE = 16


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def compute_tree_order(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the point indices and their levels, both in tree order. Level k has a covering radius of 2 / 2**k."""
    order, levels = [], []
    stack = [(np.arange(len(points)), 0, 0)]
    while stack:
        members, center_level, level = stack.pop()
        if len(members) == 1 or level == _MAX_LEVEL:
            order += members.tolist()
            levels += [center_level] + [level + 1] * (len(members) - 1)
        else:
            self_child, *other_children = _build_greedy_cover(
                points[members], radius=0.5**level
            )
            stack += [
                (members[child], level + 1, level + 1)
                for child in reversed(other_children)
            ]
            stack.append((members[self_child], center_level, level + 1))
    return np.array(order), np.array(levels)


def _build_greedy_cover(points: np.ndarray, radius: float) -> list[np.ndarray]:
    """Greedily partition points into balls of `radius`. Centers are listed first and are more than `radius` apart."""
    balls, uncovered = [], np.ones(len(points), bool)
    while uncovered.any():
        remaining = np.flatnonzero(uncovered)
        # Evaluate candidate centers in batches that grow with the number of centers found so far.
        candidates = remaining[: min(len(balls) + 1, _MATMUL_BLOCK_ROWS)]
        for center, in_radius in zip(
            candidates, points[candidates] @ points[remaining].T >= 1 - radius**2 / 2
        ):
            if uncovered[center]:
                uncovered[center] = False
                neighbors = remaining[in_radius]
                balls.append(
                    np.concatenate([[center], neighbors[uncovered[neighbors]]])
                )
                uncovered[neighbors] = False
    return balls


class CoverTree:
    """Array-backed cover tree. Node i covers `points[starts[i]:ends[i]]`, all within `radii[i]` of the first point.

    Node 0 is the root. Small balls get no node of their own: their points become leaves of the parent node.
    """

    def __init__(self, points: np.ndarray, levels: np.ndarray):
        self.points = points
        starts = np.array([0])
        ends = np.array([len(points)])
        n_nodes = 1
        rows = []
        for level in [*np.unique(levels[1:]), _MAX_LEVEL + 2]:
            sizes = ends - starts
            cosines = np.einsum(
                "ij,ij->i",
                points[concat_ranges(starts, sizes)],
                points[np.repeat(starts, sizes)],
            )
            radii = (
                cosine_to_distance(
                    np.minimum.reduceat(cosines, np.cumsum(sizes) - sizes)
                )
                if len(sizes)
                else np.zeros(0)
            )
            ball_sizes = np.diff(np.flatnonzero(levels <= level), append=len(points))
            bounds = np.append(
                np.flatnonzero(
                    (levels <= level) | np.repeat(ball_sizes <= _LEAF_SIZE, ball_sizes)
                ),
                len(points),
            )
            n_children = np.where(
                sizes > 1, bounds.searchsorted(ends) - bounds.searchsorted(starts), 0
            )
            rows.append(
                (
                    starts,
                    ends,
                    radii * (sizes > 1),
                    n_nodes + np.cumsum(n_children) - n_children,
                    n_children,
                )
            )
            children = concat_ranges(bounds.searchsorted(starts), n_children)
            starts = bounds[children]
            ends = bounds[children + 1]
            n_nodes = n_nodes + len(children)
        self.starts, self.ends, self.radii, self._first_child, self._n_children = map(
            np.concatenate, zip(*rows)
        )
        self.is_leaf = self._n_children == 0

    def children(self, node: int) -> np.ndarray:
        return self._first_child[node] + np.arange(self._n_children[node])

    def centers(self, nodes: np.ndarray) -> np.ndarray:
        return self.points[self.starts[nodes]]


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of node pairs in which every left-right point pair has a cosine similarity of at least `threshold`.

    Each matching point pair belongs to exactly one node pair. Center distance and covering radii bound the distances
    within a node pair, which is pruned if no points can match and emitted if all must match. Otherwise the node with
    the larger radius is expanded, and its children are compared with its remaining candidates in one matrix product.
    """
    max_distance = cosine_to_distance(threshold)
    stack = [(np.array([0]), np.array([0]))]
    while stack:
        for left_nodes, right_nodes in _iter_pair_blocks(left, right, *stack.pop()):
            if left.is_leaf[left_nodes[0]] and right.is_leaf[right_nodes[0]]:
                rows, columns = _find_similar_point_pairs(
                    left.centers(left_nodes), right.centers(right_nodes), threshold
                )
                yield left_nodes[rows], right_nodes[columns]
                continue
            distances = cosine_to_distance(
                left.centers(left_nodes) @ right.centers(right_nodes).T
            )
            radius_sums = (
                left.radii[left_nodes, None] + right.radii[right_nodes] + _MARGIN
            )
            rows, columns = np.nonzero(distances - radius_sums <= max_distance)
            all_match = (
                distances[rows, columns] + radius_sums[rows, columns] <= max_distance
            )
            yield left_nodes[rows[all_match]], right_nodes[columns[all_match]]
            pending_left, pending_right = (
                left_nodes[rows[~all_match]],
                right_nodes[columns[~all_match]],
            )
            expand_left = ~left.is_leaf[pending_left] & (
                left.radii[pending_left] >= right.radii[pending_right]
            )
            stack += [
                (left.children(node), others)
                for node, others in _group_by_node(
                    pending_left[expand_left], pending_right[expand_left]
                )
            ]
            stack += [
                (others, right.children(node))
                for node, others in _group_by_node(
                    pending_right[~expand_left], pending_left[~expand_left]
                )
            ]


def _find_similar_point_pairs(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs whose cosine similarity is at least `threshold` in double precision.

    A single-precision prefilter discards points that miss the threshold by more than the rounding error.
    """
    tolerance = (left.shape[1] + 2) * float(np.finfo(np.float32).eps)
    is_candidate = (
        left.astype(np.float32) @ right.astype(np.float32).T >= threshold - tolerance
    )
    rows = np.flatnonzero(is_candidate.any(axis=1))
    columns = np.flatnonzero(is_candidate.any(axis=0))
    match_rows, match_columns = np.nonzero(left[rows] @ right[columns].T >= threshold)
    return rows[match_rows], columns[match_columns]


def _iter_pair_blocks(
    left: CoverTree, right: CoverTree, left_nodes: np.ndarray, right_nodes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all node pairs in blocks of bounded size. Each side holds either only leaves or only internal nodes."""
    for columns in (
        right_nodes[right.is_leaf[right_nodes]],
        right_nodes[~right.is_leaf[right_nodes]],
    ):
        for rows in (
            left_nodes[left.is_leaf[left_nodes]],
            left_nodes[~left.is_leaf[left_nodes]],
        ):
            for start in range(0, len(rows) if len(columns) else 0, _MATMUL_BLOCK_ROWS):
                yield rows[start : start + _MATMUL_BLOCK_ROWS], columns


def _group_by_node(
    nodes: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    if len(nodes):
        order = np.argsort(nodes, kind="stable")
        group_starts = np.flatnonzero(np.diff(nodes[order], prepend=-1))
        yield from zip(
            nodes[order[group_starts]], np.split(candidates[order], group_starts[1:])
        )
