"""Exact clustering of vectors by a cosine similarity threshold, using dual-tree traversal of cover trees.

Distinct vectors are assigned to the cell of their nearest pivot, and large cells are hash-partitioned into blocks.
Each block gets a cover tree and is compared with the blocks of its own cell and of any cell whose boundary is close
enough. Pruning depends on the data: for unclustered, high-dimensional vectors, all block pairs must be compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    forall,
    inline,
    md5,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from devigil.llm.arrays import union_components, lengths_to_offsets, concat_ranges
from devigil.llm.components import find_connected_components
from devigil.llm.cover_tree import (
    CoverTree,
    compute_tree_order,
    cosine_to_distance,
    find_similar_node_pairs,
)
from devigil.llm.frames import join_lookup, materialize_lookup
from devigil.operators.joins import salted_join
from devigil.storage.scratch import materialize

VECTORS_PER_BLOCK = 4_096
MAX_PIVOTS = 1_024


def cluster_embeddings(
    embeddings: DataFrame, threshold: float = 0.9, block_size: int = VECTORS_PER_BLOCK
) -> DataFrame:
    """Cluster `embeddings` (`vec_id`, `embedding`) by linking rows whose cosine similarity is at least `threshold`.

    Returns one row per input row: `vec_id`, `n_links` (the number of other directly linked rows), `component_id` (the
    minimum id in its connected component) and `kept` (whether that is its own id). Similarities use double precision.
    Every vector is indexed; only the pivots, at most `MAX_PIVOTS`, are sampled, and neither they nor `block_size`
    affect the result.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links. Vectors of different
    dimensions are never linked. Rows with a null or duplicate id are counted like any other, and those with a null id
    are kept only if every id in their component is null.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine lies between -1 and 1.")
    vector = col("embedding").cast("array<double>")
    key = when(_is_finite_nonzero(vector), unhex(md5(col("embedding").cast("string"))))
    keyed = embeddings.select(col("vec_id").cast("long"), "embedding", key.alias("key"))
    distinct_vectors = materialize(
        keyed.where("key IS NOT NULL")
        .groupBy("key", "embedding")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    matches = materialize(
        _build_block_pairs(distinct_vectors, threshold, block_size)
        .groupBy("width", "host_cell", "host_block", "guest_cell", "guest_block")
        .applyInArrow(
            lambda table: _search_block_pair(table, threshold),
            "node long, n_links long, root long",
        )
    )
    components = find_connected_components(
        matches.select(col("node").alias("a"), col("root").alias("b"))
    )
    counts = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = materialize(
        distinct_vectors.drop("embedding")
        .join(counts, "node", "left")
        .join(components, "node", "left")
    )
    linked_nodes = nodes.dropna(subset="component")
    min_ids = linked_nodes.groupBy("component").agg(F.min("first_id").alias("least"))
    summary = join_lookup(nodes, min_ids, ["component"], ["node"], "left").select(
        "key",
        (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
        coalesce("least", "first_id").alias("least"),
    )
    component_id = coalesce("least", "vec_id")
    return salted_join(keyed, summary, ["key"], "left", ["vec_id"]).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    return forall(vector, lambda x: F.abs(x) < float("inf")) & exists(
        vector, lambda x: x != 0
    )


def _build_block_pairs(
    distinct_vectors: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Return the tree-indexed points of each candidate block pair, with `host` <= `guest` in (cell, block) order."""
    n_pivots = min(MAX_PIVOTS, ceil(1.25 * distinct_vectors.count() / block_size))
    pivots = _to_normalized_matrix(
        distinct_vectors.orderBy("key")
        .limit(n_pivots)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    points = distinct_vectors.select(
        "node", "copies", "embedding", size("embedding").alias("width")
    )
    fields = points.schema.toDDL()
    with_cells = materialize(
        points.mapInArrow(partial(_assign_cells, pivots), f"{fields}, cell long")
    )
    n_blocks = F.ceil(count("*") / block_size).alias("n_blocks")
    cells = materialize_lookup(
        with_cells.groupBy("width", "cell").agg(n_blocks).coalesce(1)
    )
    with_blocks = with_cells.join(cells, ["width", "cell"]).withColumn(
        "block", pmod(xxhash64("node"), "n_blocks")
    )
    indexed = materialize(
        with_blocks.select(*with_cells.columns, "block")
        .groupBy("width", "cell", "block")
        .applyInArrow(
            lambda block: _build_block_tree(block, pivots, threshold),
            f"{fields}, cell long, block long, rank long, level long, near_cells array<long>",
        )
    )

    left_blocks = indexed.selectExpr(
        "width",
        "cell AS host_cell",
        "block AS host_block",
        "explode(near_cells) AS cell",
    )
    first_right_block = when(
        col("cell") == col("host_cell"), col("host_block")
    ).otherwise(0)
    block_pairs = left_blocks.join(cells, ["width", "cell"]).select(
        "width",
        "host_cell",
        "host_block",
        col("cell").alias("guest_cell"),
        explode(sequence(first_right_block, col("n_blocks") - 1)).alias("guest_block"),
    )
    sides = [
        expr(f"struct({side}_cell AS cell, {side}_block AS block)")
        for side in ("host", "guest")
    ]
    pairs_by_block = materialize_lookup(
        block_pairs.select("*", inline(array_distinct(array(*sides))))
    )
    return indexed.drop("near_cells").join(pairs_by_block, ["width", "cell", "block"])


def _to_normalized_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Return the L2-normalized vectors as matrix rows, padded or truncated to `width` after normalization."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(initial=1), width or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    # Scale by a power of two first so the squares don't overflow or underflow. This adds no rounding error.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :width]


def _assign_cells(
    pivots: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        similarities = (
            _to_normalized_matrix(batch["embedding"], pivots.shape[1]) @ pivots.T
        )
        yield batch.append_column("cell", pa.array(similarities.argmax(axis=1)))


def _build_block_tree(
    block: pa.Table, pivots: np.ndarray, threshold: float
) -> pa.Table:
    """Sort a block into tree order. Its first row lists the cells (its own or higher) that may contain matches."""
    block = block.sort_by("node")
    vectors = block["embedding"].combine_chunks()
    cell = block["cell"][0].as_py()
    order, levels = compute_tree_order(_to_normalized_matrix(vectors))
    # A match in another cell must lie beyond the hyperplane that bisects the two pivots.
    normals = pivots[cell] - pivots[cell:]
    margins = (_to_normalized_matrix(vectors, pivots.shape[1]) @ normals.T).min(axis=0)
    near_cells = cell + np.flatnonzero(
        margins
        <= cosine_to_distance(threshold) * np.linalg.norm(normals, axis=1) + 1e-6
    )
    return (
        block.take(order)
        .append_column("rank", pa.array(np.arange(len(order))))
        .append_column("level", pa.array(levels))
        .append_column(
            "near_cells",
            pa.array([near_cells, *[None] * (len(order) - 1)], pa.list_(pa.int64())),
        )
    )


def _search_block_pair(table: pa.Table, threshold: float) -> pa.Table:
    """Return the link count and local component root of each linked point in a single block or a block pair."""
    table = table.sort_by([(name, "ascending") for name in ("cell", "block", "rank")])
    points = _to_normalized_matrix(table["embedding"].combine_chunks())
    levels = table["level"].to_numpy()
    offset = np.flatnonzero(table["rank"].to_numpy() == 0)[-1]
    right = CoverTree(points[offset:], levels[offset:])
    left = CoverTree(points[:offset], levels[:offset]) if offset else right
    row_offsets = lengths_to_offsets(table["copies"].to_numpy())

    # A node match links whole ranges of points, so accumulate the counts in a difference array.
    deltas = np.zeros(len(points) + 1, np.int64)
    roots = np.arange(len(points))
    self_matched = np.zeros(len(points), bool)
    for left_nodes, right_nodes in find_similar_node_pairs(left, right, threshold):
        if len(left_nodes):
            sides = (left.starts[left_nodes], left.ends[left_nodes]), (
                right.starts[right_nodes] + offset,
                right.ends[right_nodes] + offset,
            )
            # A self-join already yields each pair in both directions.
            for (starts, ends), (other_starts, other_ends) in (
                [sides, sides[::-1]] if offset else [sides]
            ):
                np.add.at(
                    deltas, starts, row_offsets[other_ends] - row_offsets[other_starts]
                )
                np.subtract.at(
                    deltas, ends, row_offsets[other_ends] - row_offsets[other_starts]
                )
                starts, ends = np.unique([starts, ends], axis=1)
                roots = union_components(
                    roots,
                    np.repeat(starts, ends - starts),
                    concat_ranges(starts, ends - starts),
                )
            roots = union_components(roots, sides[0][0], sides[1][0])
            # Points in the overlap of the two nodes were counted as their own matches.
            start = np.maximum(sides[0][0], sides[1][0])
            end = np.minimum(sides[0][1], sides[1][1])
            self_matched[concat_ranges(start, np.maximum(end - start, 0))] = True
    n_links = np.cumsum(deltas)[:-1] - np.diff(row_offsets) * self_matched
    return pa.table(
        {"node": table["node"], "n_links": n_links, "root": table["node"].take(roots)}
    ).filter(n_links > 0)
