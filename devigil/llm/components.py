"""Connected components of a similarity graph, computed by contracting bounded groups of edges within tasks."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from devigil.llm.arrays import union_components, mix64
from devigil.llm.tasks import map_groups
from devigil.storage.scratch import materialize

EDGES_PER_TASK = 500_000


def find_connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given edges between ids `a` and `b`, return each connected `node` and its `component`, a representative node id.

    Each iteration hash-partitions the edges, so no component or high-degree node has to fit in one task. Each task
    contracts its local components to one root each. If a node gets several roots, the next iteration connects them.
    """
    mappings = []
    edges = materialize(edges.where("a != b").select("a", "b"))
    while n_edges := edges.count():
        seed = len(mappings)
        group = pmod(xxhash64("a", "b", lit(seed)), lit(ceil(n_edges / links_per_task)))
        grouped = edges.withColumn("group", group).groupBy("group")
        roots = materialize(
            map_groups(
                grouped,
                lambda table: _contract_edges(seed, table),
                "node long, root long",
            )
        )
        mappings.append(
            materialize(roots.groupBy("node").agg(F.min("root").alias("component")))
        )
        unmerged = roots.join(mappings[-1], "node").where("root != component")
        edges = materialize(
            unmerged.select(
                col("component").alias("a"), col("root").alias("b")
            ).distinct()
        )
    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        joined = mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _contract_edges(seed: int, edges: pa.Table) -> pa.Table:
    """Return each node's root within these edges. Roots are randomized per iteration to shorten chains quickly."""
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    hashes = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed))
    _, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    return pa.table(
        {
            "node": nodes,
            "root": nodes[
                union_components(np.arange(len(nodes)), *np.split(inverse, 2))
            ],
        }
    )
