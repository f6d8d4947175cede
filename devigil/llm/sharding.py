"""Partition documents into shards of roughly equal byte size while keeping the edge cut small.

Linked documents are assigned by balanced label propagation (Ugander and Backstrom, WSDM 2013). Unlinked documents
can go in any shard, so they are assigned afterwards to balance the shard sizes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    floor,
    inline,
    lit,
    log2,
    max_by,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from devigil.llm.frames import join_lookup, text_key, select_texts
from devigil.operators.joins import salted_join
from devigil.storage.scratch import materialize

# The flows between all pairs of shards are collected to the driver, so the shard count must stay small.
MAX_SHARDS = 1_024

_BUCKETS = 4_096


def build_exact_duplicate_edges(documents: DataFrame) -> DataFrame:
    """Return edges (`a`, `b`) from each document to the smallest id with the same text.

    Each duplicate group forms a star rather than a clique. Null text is treated as empty.
    """
    keys = materialize(
        select_texts(documents).select("doc_id", text_key().alias("text_key"))
    )
    duplicate_groups = (
        keys.groupBy("text_key")
        .agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last"))
        .where("b < last")
    )
    return (
        join_lookup(keys, duplicate_groups, ["text_key"], ["doc_id"])
        .select(col("doc_id").alias("a"), "b")
        .where("a != b")
    )


def assign_shards(
    documents: DataFrame,
    links: DataFrame,
    n_shards: int,
    slack: float = 0.01,
    max_passes: int = 10,
) -> DataFrame:
    """Assign each input row to a shard.

    Returns `doc_id`, `text_key`, `text_crc32`, `size`, `shard` and `slot` (contiguous from 0 within each shard).

    `size` is the text's UTF-8 byte length plus 1. `links` holds pairs of ids, `a` and `b`. Linked documents start in
    random shards and are reassigned for at most `max_passes` iterations. A shard accepts them up to 1 + `slack` times
    the mean shard size, give or take a few documents due to uneven swaps. A group that exceeds this capacity is split.

    Null text is treated as empty. Linked rows that share an id move together. Self-loops and links to null or unknown
    ids are ignored, and duplicate links count once. The result does not depend on row order.
    """
    if not 0 < n_shards <= MAX_SHARDS:
        raise ValueError(f"There must be 1 to {MAX_SHARDS} shards.")
    size = octet_length("text").cast("long") + 1
    metadata_cols = (
        "doc_id",
        text_key().alias("text_key"),
        crc32("text").alias("text_crc32"),
        size.alias("size"),
    )
    endpoints = links.select(col("a").cast("long"), col("b").cast("long")).where(
        "a != b"
    )
    symmetric_pairs = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    edges = materialize(
        endpoints.select(inline(symmetric_pairs)).toDF("doc_id", "neighbor").distinct()
    )
    degrees = edges.groupBy("doc_id").agg(count("*").alias("degree"))
    doc_metadata = materialize(
        select_texts(documents).select(*metadata_cols).join(degrees, "doc_id", "left")
    )
    total_size, mean_size = doc_metadata.agg(
        zeroifnull(F.sum("size")), zeroifnull(avg("size"))
    ).first()

    nodes = (
        doc_metadata.where("degree > 0")
        .groupBy("doc_id", "degree")
        .agg(F.sum("size").alias("size"))
    )
    nodes = materialize(
        _add_cumulative_weight(nodes, [], xxhash64("doc_id"), col("size"))
    )
    nodes = _fill_lightest_shards(nodes, np.zeros(n_shards))
    for seed in range(max_passes):
        updated_nodes = _propagate_shard_labels(
            nodes, edges, n_shards, (1 + slack) * total_size / n_shards, seed
        )
        if updated_nodes is None:
            break
        nodes = updated_nodes

    # Assign large documents first, so that small ones can even out the remaining imbalance.
    row_hash = xxhash64("doc_id", "text_key")
    unlinked = doc_metadata.where("degree IS NULL").withColumn(
        "large", col("size") > mean_size
    )
    unlinked = materialize(
        _add_cumulative_weight(unlinked, ["large"], row_hash, col("size"))
    )
    loads = _compute_shard_loads(nodes, n_shards)
    large_docs = _fill_lightest_shards(unlinked.where("large"), loads)
    small_docs = _fill_lightest_shards(
        unlinked.where("NOT large"), loads + _compute_shard_loads(large_docs, n_shards)
    )
    linked = doc_metadata.join(nodes.select("doc_id", "shard"), "doc_id")
    assignment = materialize(
        linked.unionByName(large_docs.unionByName(small_docs).drop("large")).drop(
            "degree"
        )
    )
    return _add_cumulative_weight(
        assignment, ["shard"], xxhash64(row_hash), lit(1)
    ).withColumnRenamed("ahead", "slot")


def write_shards(documents: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write `doc_id`, `slot` and `text` (null as empty) to a new Parquet folder, partitioned by `shard` in slot order."""
    texts = (
        select_texts(documents).select(text_key().alias("text_key"), "text").distinct()
    )
    rows = salted_join(assignment, texts, ["text_key"], "inner", ["slot"]).select(
        "shard", "slot", "doc_id", "text"
    )
    sorted_rows = (
        materialize(rows)
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )
    sorted_rows.write.partitionBy("shard").parquet(path)


def _propagate_shard_labels(
    nodes: DataFrame, edges: DataFrame, n_shards: int, capacity: float, seed: int
) -> DataFrame | None:
    """Move each node to the shard with most of its neighbors, subject to quotas. Return None if no node can move.

    If two neighbors are both candidates to move, the one with the higher degree is deferred. This ensures that every
    move reduces the edge cut by its gain, and prevents neighbors from simply swapping shards.
    """
    neighbors = _join_neighbor_values(edges, nodes, col("shard").alias("target"))
    neighbor_counts = (
        neighbors.groupBy("doc_id", "target").count().join(nodes, "doc_id")
    )
    n_local_neighbors = F.sum(
        when(col("target") == col("shard"), col("count")).otherwise(0)
    )
    candidates = neighbor_counts.groupBy("doc_id", "shard", "size", "degree").agg(
        max_by(
            "target", struct("count", xxhash64("doc_id", "target", lit(seed)))
        ).alias("target"),
        (F.max("count") - n_local_neighbors).alias("gain"),
    )
    priority = struct("degree", xxhash64("doc_id", lit(seed)).alias("draw"))
    candidates = materialize(
        candidates.where("gain > 0").withColumn("standing", priority)
    )
    if candidates.isEmpty():
        return None
    neighbor_priorities = _join_neighbor_values(
        edges, candidates, col("standing").alias("rival")
    )
    min_neighbor_priorities = neighbor_priorities.groupBy("doc_id").agg(
        F.min("rival").alias("rival")
    )
    eligible = materialize(
        candidates.join(min_neighbor_priorities, "doc_id", "left").where(
            "rival IS NULL OR standing < rival"
        )
    )

    flows = np.zeros((n_shards, n_shards))
    for source, target, size in (
        eligible.groupBy("shard", "target").sum("size").coalesce(1).collect()
    ):
        flows[source, target] = size
    quotas = _compute_transfer_quotas(
        flows, capacity - _compute_shard_loads(nodes, n_shards)
    )
    sources, targets = np.nonzero(quotas)
    quota_table = pa.table(
        {
            "shard": sources.astype("i4"),
            "target": targets.astype("i4"),
            "quota": quotas[quotas != 0],
        }
    )
    ranked = _add_cumulative_weight(
        eligible,
        ["shard", "target"],
        col("standing.draw"),
        col("size"),
        -floor(log2("gain")),
    )
    with_quotas = ranked.join(
        broadcast(nodes.sparkSession.createDataFrame(quota_table)), ["shard", "target"]
    )
    moves = with_quotas.where("ahead + size <= quota").select("doc_id", "target")
    with_targets = materialize(nodes.join(moves, "doc_id", "left"))
    if with_targets.where("target IS NOT NULL").isEmpty():
        return None
    return with_targets.withColumn("shard", coalesce("target", "shard")).drop("target")


def _join_neighbor_values(
    edges: DataFrame, nodes: DataFrame, value: Column
) -> DataFrame:
    """Inner-join each edge to its neighbor node's value. Salting spreads a high-degree node's edges across tasks."""
    return salted_join(
        edges,
        nodes.select(col("doc_id").alias("neighbor"), value),
        ["neighbor"],
        "inner",
        ["doc_id"],
    )


def _compute_transfer_quotas(
    flows: np.ndarray, free_capacity: np.ndarray
) -> np.ndarray:
    """Return the byte quota per shard pair: the flow offset by the reverse flow, plus a share of the free capacity.

    A shard that is over capacity has its inbound quota reduced by the excess.
    """
    exchanged = np.minimum(flows, flows.T)
    surplus = flows - exchanged
    withheld_fraction = np.clip(
        -free_capacity / np.maximum(exchanged.sum(axis=0), 1), 0, 1
    )
    return exchanged * (1 - withheld_fraction) + surplus * np.clip(
        free_capacity / np.maximum(surplus.sum(axis=0), 1), 0, 1
    )


def _compute_shard_loads(df: DataFrame, n_shards: int) -> np.ndarray:
    loads = dict(df.groupBy("shard").sum("size").coalesce(1).collect())
    return np.array([loads.get(shard, 0) for shard in range(n_shards)], float)


def _add_cumulative_weight(
    df: DataFrame,
    partition_cols: list[str],
    row_hash: Column,
    weight: Column,
    rank: Column | int = 0,
) -> DataFrame:
    """Add `ahead`, the exclusive prefix sum of `weight` per partition, ordered by `rank` and then randomly by `row_hash`.

    Rows are pre-aggregated in hash buckets, so no task needs more of a partition than its bucket totals and one bucket.
    """
    bucket_cols = [*partition_cols, "_rank", "_bucket"]
    df = df.withColumns({"_rank": lit(rank), "_bucket": pmod(row_hash, lit(_BUCKETS))})
    bucket_totals = df.groupBy(*bucket_cols).agg(F.sum(weight).alias("_weight"))
    bucket_offset = F.sum("_weight").over(
        Window.partitionBy(*partition_cols).orderBy("_rank", "_bucket")
    ) - col("_weight")
    bucket_window = (
        Window.partitionBy(*bucket_cols)
        .orderBy(row_hash)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = df.join(
        bucket_totals.select(*bucket_cols, bucket_offset.alias("ahead")), bucket_cols
    )
    return with_offsets.withColumn(
        "ahead", col("ahead") + F.sum(weight).over(bucket_window) - weight
    ).drop("_rank", "_bucket")


def _fill_lightest_shards(df: DataFrame, loads: np.ndarray) -> DataFrame:
    """Split rows by cumulative size into one range per shard, water-filling the least-loaded shards to equal load."""
    total_size = df.agg(F.sum("size")).first()[0] or 0
    target_load = (
        (total_size + np.cumsum(np.sort(loads))) / np.arange(1, len(loads) + 1)
    ).min()
    boundaries = np.cumsum(np.maximum(target_load - loads, 0)).tolist()
    row_midpoint = col("ahead") + col("size") / 2

    def bisect_shards(low: int, high: int) -> Column:
        if low == high:
            return lit(low)
        mid = (low + high) // 2
        return when(row_midpoint < boundaries[mid], bisect_shards(low, mid)).otherwise(
            bisect_shards(mid + 1, high)
        )

    return df.withColumn("shard", bisect_shards(0, len(loads) - 1)).drop("ahead")
