import math
from itertools import combinations

import numpy as np
import pytest

from devigil.llm.cover_tree import (
    CoverTree,
    compute_tree_order,
    cosine_to_distance,
    find_similar_node_pairs,
)
from devigil.llm.embedding_dedup import cluster_embeddings
from tests.llm.corpora import make_df, groups_of, min_id, assert_rows_equal

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(n_points, n_dims, seed):
    """Generate unit vectors in clusters ranging from very tight to very loose."""
    rng = np.random.default_rng(seed)
    cluster_ids = rng.integers(12, size=n_points)
    points = rng.normal(size=(12, n_dims))[cluster_ids]
    points += (
        rng.normal(size=points.shape)
        * np.array([0, 1e-9, 0.01, 0.2, 0.35, 3] * 2)[cluster_ids, None]
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def build_cover_tree(points):
    order, levels = compute_tree_order(points)
    return CoverTree(points[order], levels), levels


def test_each_level_satisfies_covering_and_separation_invariants():
    tree, levels = build_cover_tree(make_clustered_vectors(300, 4, 0))
    for level in range(12):
        centers = np.flatnonzero(levels <= level)
        assigned_centers = centers[
            centers.searchsorted(np.arange(300), side="right") - 1
        ]
        assert (
            cosine_to_distance(
                (tree.points * tree.points[assigned_centers]).sum(axis=1)
            ).max()
            <= 2 / 2**level + 1e-7
        )
        for siblings in np.split(centers, np.flatnonzero(levels[centers] < level)):
            distances = cosine_to_distance(
                tree.points[siblings] @ tree.points[siblings].T
            )[np.triu_indices(len(siblings), 1)]
            assert (distances > 2 / 2**level - 1e-7).all()


@pytest.mark.parametrize(
    ("width", "threshold"), [(2, 0.99), (8, 0.9), (64, 0.9), (8, -0.5)]
)
def test_traversal_reports_each_similar_pair_once(width, threshold):
    points = make_clustered_vectors(700, width, width)
    (left, _), (right, _) = build_cover_tree(points[:400]), build_cover_tree(
        points[400:]
    )
    match_counts = np.zeros((400, 300), int)
    n_node_pairs = 0
    for batch in find_similar_node_pairs(left, right, threshold):
        for left_node, right_node in zip(*batch):
            match_counts[
                left.starts[left_node] : left.ends[left_node],
                right.starts[right_node] : right.ends[right_node],
            ] += 1
            n_node_pairs += 1
    assert (match_counts == (left.points @ right.points.T >= threshold)).all()
    assert n_node_pairs < match_counts.sum() / 2


@pytest.mark.parametrize(("excess", "n_links"), [(1e-12, 200), (-1e-12, 0)])
def test_pairs_near_threshold_are_compared_in_double_precision(excess, n_links):
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(400, 400)))[0]
    similarity = 0.9 + excess
    (left, _), (right, _) = build_cover_tree(basis[:200]), build_cover_tree(
        similarity * basis[:200] + math.sqrt(1 - similarity**2) * basis[200:]
    )
    assert (
        sum(
            len(left_nodes)
            for left_nodes, _ in find_similar_node_pairs(left, right, 0.9)
        )
        == n_links
    )


def cosine_similarity(left, right):
    if not all(
        vec and all(x is not None and math.isfinite(x) for x in vec) and any(vec)
        for vec in (left, right)
    ):
        return -1
    left, right = (np.array(vec) / np.abs(vec).max() for vec in (left, right))
    return (
        left @ right / np.sqrt((left @ left) * (right @ right))
        if len(left) == len(right)
        else -1
    )


@pytest.mark.parametrize("block_size", [4_096, 25])
def test_clusters_match_brute_force(spark, block_size):
    vectors = (
        make_clustered_vectors(260, 5, 1)
        * np.random.default_rng(2).choice([1, 1, 7], (260, 1))
    ).tolist()
    invalid = [None, [], [0.0] * 5, [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    vectors += [
        *invalid,
        *invalid,
        [1.0, 0.1],
        [1e300, 2e299],
        [1e-310, 0.0],
        [1.0, 0.1, 0.0],
        [1.0] * 9,
        [2.0] * 9,
    ]
    rows = [
        *enumerate(vectors),
        (3, vectors[3]),
        (4, [-1.0, 5.0]),
        (None, vectors[0]),
        (None, [5.0]),
        (None, None),
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if cosine_similarity(rows[a][1], rows[b][1]) >= 0.9
    ]
    min_ids = [
        min_id(rows[i][0] for i in group) for group in groups_of(len(rows), edges)
    ]
    degrees = np.bincount(np.ravel(edges), minlength=len(rows)).tolist()
    expected = [
        (vec_id, degrees[i], min_ids[i], vec_id == min_ids[i])
        for i, (vec_id, _) in enumerate(rows)
    ]
    assert_rows_equal(
        cluster_embeddings(make_df(spark, rows, EMBEDDING_SCHEMA), 0.9, block_size),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(make_df(spark, [], EMBEDDING_SCHEMA)).collect() == []
