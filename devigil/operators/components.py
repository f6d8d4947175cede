"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from devigil.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges between numeric IDs `a` and `b`, label each connected `node` with its `component` (a member's ID).

    Each iteration contracts every node into an adjacent leader and keeps only the edges between leaders. The
    graph shrinks by a constant factor each time, so even a long chain needs few iterations, and no component has
    to fit in a single task. Each iteration is materialized to shared storage to truncate the query plan.
    """
    leader_maps = []
    edges = materialize(_normalize_edges(edges))
    while not edges.isEmpty():
        leaders = materialize(_select_leaders(edges, seed=len(leader_maps)))
        leader_maps.append(leaders)
        edges = materialize(
            _normalize_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", leaders), "b", leaders)
            )
        )
    components = leader_maps.pop() if leader_maps else edges.toDF("node", "leader")
    for leaders in reversed(leader_maps):
        components = _relabel_nodes(leaders, "leader", components)
    return components.select("node", col("leader").alias("component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the node with the lowest seeded hash among itself and its neighbors."""
    endpoints = explode(array("a", "b"))
    candidates = edges.withColumn("node", endpoints).withColumn("candidate", endpoints)
    return candidates.groupBy("node").agg(
        min_by("candidate", xxhash64("candidate", lit(seed))).alias("leader")
    )


def _relabel_nodes(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, if it has one."""
    leader_lookup = leaders.select(
        col("node").alias(column), col("leader").alias("_next")
    )
    return (
        df.join(leader_lookup, column, "left")
        .withColumn(column, coalesce("_next", column))
        .drop("_next")
    )
