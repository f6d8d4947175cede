"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles (T-occurrence search).

Texts are split on ASCII whitespace, and A-Z are lowercased. Each text is represented by the set of its 64-bit shingle
hashes; a text shorter than the shingle size yields a single shingle of all its words. A null, empty or blank text
has an empty set and matches nothing, not even its own duplicates.

Posting lists are split into short and long lists at two levels. Across the cluster, only the short lists are used to
assign texts to candidate cells. Within a cell, DivideSkip merges the short lists and probes the long ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from devigil.llm.arrays import (
    get_string_buffers,
    to_binary_array,
    hash_strings,
    split_lowercase_words,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    slice_batches,
    sorted_distinct,
)
from devigil.llm.components import find_connected_components
from devigil.llm.divide_skip import InvertedIndex, cluster_similar_sets
from devigil.llm.frames import (
    join_lookup,
    materialize_lookup,
    text_key,
    select_texts,
    row_as_struct,
)
from devigil.llm.tasks import map_batches, map_groups
from devigil.operators.joins import prepare_lookup, salted_join
from devigil.storage.scratch import materialize, materialize_with_cleanup

SHINGLES_PER_BLOCK = 1_000_000

# Fixed per-text overhead, in shingles, used when sizing blocks. It also caps the number of texts per block.
_TEXT_WEIGHT = 1_000


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match texts whose shingles of `shingle_words` words have a Jaccard similarity of at least `threshold`."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be above 0 and at most 1."
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words, text_indices = split_lowercase_words(texts)
        word_hashes = hash_strings(words)
        n_words = np.bincount(text_indices, minlength=len(texts))
        n_shingles = np.maximum(
            n_words - self.shingle_words + 1, np.minimum(n_words, 1)
        )
        starts = concat_ranges(lengths_to_offsets(n_words)[:-1], n_shingles)
        text_lengths = np.repeat(n_words, n_shingles)
        shingles = np.zeros(len(starts), np.uint64)
        for offset in range(self.shingle_words):
            shingles = mix64(
                shingles
                + word_hashes.take(starts + offset, mode="clip")
                * (offset < text_lengths)
            )
        return [
            sorted_distinct(hashes)
            for hashes in np.split(shingles.view(np.int64), np.cumsum(n_shingles)[:-1])
        ]

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap required for a match, which is also the minimum size of a matching set."""
        return -(-sizes * self.ratio.numerator // self.ratio.denominator)

    def common_in_head(self, sizes: np.ndarray) -> np.ndarray:
        """Return how many shared shingles a set's prefix must contain. Higher values allow skipping more lists."""
        return np.minimum(4 + sizes // 12, self.least_overlap(sizes))

    def head_size(self, sizes: np.ndarray) -> np.ndarray:
        """Return the prefix length of a sorted set: the most shingles a match can lack, plus `common_in_head`."""
        return sizes - self.least_overlap(sizes) + self.common_in_head(sizes)

    def skippable_lists(self, sizes: np.ndarray) -> np.ndarray:
        """Return how many posting lists can be skipped: the prefix overlap with the smallest match, minus one."""
        return self.common_in_head(self.least_overlap(sizes)) - 1


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_size: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the minimum id in its connected component) for each row.

    Rows with a null or duplicate id are matched normally; `component_id` is null only if every id in the group is null.
    `block_size` limits the number of shingles per task and does not affect the result.
    """
    clusters = materialize_with_cleanup(
        lambda: _cluster_distinct_texts(documents, similarity, block_size)
    )
    document_keys = materialize(
        select_texts(documents).select("doc_id", text_key().alias("text_key"))
    )
    joined = salted_join(document_keys, clusters, ["text_key"], "inner", ["doc_id"])
    component_id = when(col("size") > 0, col("keeper.first_id")).otherwise(
        col("doc_id")
    )
    return joined.select(
        "doc_id", col("size").alias("n_shingles"), component_id.alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each group, plus all rows without words. Rows are unchanged."""

    def find_duplicate_texts() -> DataFrame:
        clusters = _cluster_distinct_texts(documents, similarity, SHINGLES_PER_BLOCK)
        return clusters.where(
            "size > 0 AND (copies > 1 OR text_key != keeper.text_key)"
        ).select("text_key", "keeper")

    rows = documents.select(row_as_struct(), text_key().alias("text_key"))
    rows = join_lookup(
        rows,
        find_duplicate_texts,
        ["text_key"],
        ["row.doc_id"],
        "left",
        payload_bytes=64,
    )
    canonical_rows = rows.where(
        "text_key = keeper.text_key AND row.doc_id <=> keeper.first_id"
    ).dropDuplicates(["text_key"])
    return rows.where("keeper IS NULL").unionByName(canonical_rows).select("row.*")


def _cluster_distinct_texts(
    documents: DataFrame, similarity: JaccardSimilarity, block_size: int
) -> DataFrame:
    """Return `text_key`, shingle set `size`, `copies` and `keeper` (its cluster's canonical key) per distinct text."""
    texts = select_texts(documents).withColumn("text_key", text_key())
    profile_schema = (
        "doc_id long, text_key binary, size long, skippable long, head array<long>"
    )
    distinct_texts = materialize(
        map_batches(
            texts, partial(_compute_shingle_profiles, similarity), profile_schema
        )
        .groupBy("text_key", "size", "skippable", "head")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    members = _assign_candidate_cells(distinct_texts, similarity)
    candidate_keys = distinct_texts.join(members, "node", "left_semi").select(
        "text_key", "node"
    )
    candidate_texts = (
        join_lookup(texts, candidate_keys, ["text_key"], ["doc_id"])
        .select("node", "text")
        .distinct()
    )
    shingle_sets = materialize(
        map_batches(
            candidate_texts,
            partial(_compute_shingle_sets, similarity),
            "node long, shingles binary",
        )
    )
    components = find_connected_components(
        _find_similarity_edges(members, shingle_sets, similarity, block_size)
    )

    sort_key = struct(isnull("first_id").alias("unnamed"), "first_id", "text_key")
    linked_nodes = materialize(
        distinct_texts.join(components, "node").select(
            "node", "component", sort_key.alias("keeper")
        )
    )
    canonical_keys = linked_nodes.groupBy("component").agg(
        F.min("keeper").alias("keeper")
    )
    assignments = join_lookup(
        linked_nodes.drop("keeper"),
        canonical_keys,
        ["component"],
        ["node"],
        payload_bytes=64,
    )
    clustered_texts = distinct_texts.join(assignments, "node", "left")
    return clustered_texts.select(
        "text_key", "size", "copies", coalesce("keeper", sort_key).alias("keeper")
    )


def _assign_candidate_cells(
    distinct_texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Assign texts (`node`, `size`) to cells so that every matching pair shares a `cell`. Most texts need no cell.

    Each text skips the longest posting lists in its prefix. Matching prefixes share more shingles than either text
    skips, so neither skips their rarest shared shingle. Texts of similar size on a short list are assigned to the cell
    of their minimum node, so a cluster of near duplicates occupies few cells regardless of how many lists it shares.
    """
    postings = distinct_texts.select(
        "node", "size", "skippable", explode("head").alias("shingle")
    )
    list_lengths = prepare_lookup(
        postings.groupBy("shingle").count().where("count > 1")
    )
    length_rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "shingle")
    )
    short_postings = (
        postings.join(list_lengths, "shingle")
        .withColumn("rank", length_rank)
        .where("rank > skippable")
    )

    # Bands are slightly wider than the maximum size ratio of a match, so matches fall in the same or adjacent bands.
    band = floor(F.log("size") / log(1.001 / similarity.threshold))
    banded = materialize(
        short_postings.select(
            "node", "size", "shingle", explode(array(band, band + 1)).alias("band")
        )
    )
    buckets = banded.groupBy("shingle", "band").agg(
        F.min("node").alias("cell"), count("*").alias("n_texts")
    )
    candidates = banded.join(
        prepare_lookup(buckets.where("n_texts > 1")), ["shingle", "band"]
    )
    return materialize(candidates.select("cell", "node", "size").distinct())


def _find_similarity_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    similarity: JaccardSimilarity,
    block_size: int,
) -> DataFrame:
    """Return edges (`a`, `b`) that yield the same connected components as all matching pairs within the cells.

    Large cells are split into blocks, with the cell's minimum node replicated to each one. Nodes connected to it are
    thus connected across blocks, so only the remaining nodes need to be queried against the other blocks.
    """

    def search_tiles(tiles: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        tile_sets = tiles.select(
            "cell", "block", "batch", "node", "asks", "answers"
        ).join(shingle_sets, "node")
        output_schema = "cell long, node long, size long, root long"
        return map_groups(
            tile_sets.groupBy("cell", "block", "batch"),
            partial(_search_block_pair, similarity.ratio),
            output_schema,
        )

    def count_blocks(texts: DataFrame, output_col: str) -> DataFrame:
        required_blocks = ceil(F.sum(col("size") + _TEXT_WEIGHT) / block_size)
        return texts.groupBy("cell").agg(
            least(required_blocks, count("*")).alias(output_col)
        )

    def assign_bucket(count_col: str) -> Column:
        return pmod(xxhash64("node"), col(count_col))

    def list_buckets(count_col: str) -> Column:
        return sequence(lit(0), col(count_col) - 1)

    def build_role_flags(is_query: bool, is_target: bool) -> dict[str, Column]:
        return {"asks": lit(is_query), "answers": lit(is_target)}

    large_cells = materialize_lookup(
        count_blocks(members, "n_blocks").where("n_blocks > 1")
    )
    members = members.join(large_cells, "cell", "left").fillna(1, ["n_blocks"])
    blocks = when(col("node") == col("cell"), list_buckets("n_blocks")).otherwise(
        array(assign_bucket("n_blocks"))
    )
    block_members = members.withColumn("block", explode(blocks)).withColumns(
        {"batch": lit(0), **build_role_flags(True, True)}
    )
    edges = search_tiles(block_members, shingle_sets)
    if not large_cells.isEmpty():
        edges = materialize(edges)
        unresolved_nodes = edges.where("root != cell").join(large_cells, "cell")
        batch_counts = materialize_lookup(count_blocks(unresolved_nodes, "n_batches"))
        queries = unresolved_nodes.join(batch_counts, "cell").withColumns(
            {"batch": assign_bucket("n_batches"), **build_role_flags(True, False)}
        )
        queries = queries.withColumn(
            "block",
            explode(array_remove(list_buckets("n_blocks"), assign_bucket("n_blocks"))),
        )
        targets = members.join(batch_counts, "cell").withColumns(
            {"block": assign_bucket("n_blocks"), **build_role_flags(False, True)}
        )
        targets = targets.withColumn("batch", explode(list_buckets("n_batches")))
        required_sets = shingle_sets.join(
            materialize_lookup(members.join(batch_counts, "cell").select("node")),
            "node",
            "left_semi",
        )
        edges = edges.unionByName(
            search_tiles(queries.drop("root").unionByName(targets), required_sets)
        )
    return edges.select(col("node").alias("a"), col("root").alias("b"))


def _compute_shingle_profiles(
    similarity: JaccardSimilarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingle_sets = similarity.sets(batch["text"])
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        prefix_sizes = similarity.head_size(sizes)
        prefixes = np.concatenate(
            [
                shingles[:prefix_size]
                for shingles, prefix_size in zip(shingle_sets, prefix_sizes)
            ]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_key": batch["text_key"],
                "size": sizes,
                "skippable": similarity.skippable_lists(sizes),
                "head": pa.ListArray.from_arrays(
                    lengths_to_offsets(prefix_sizes), prefixes
                ),
            }
        )


def _compute_shingle_sets(
    similarity: JaccardSimilarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingle_sets = similarity.sets(batch["text"])
        shingles = to_binary_array(
            np.concatenate(shingle_sets),
            lengths_to_offsets([len(hashes) for hashes in shingle_sets]),
        )
        yield pa.record_batch({"node": batch["node"], "shingles": shingles})


def _search_block_pair(threshold: Fraction, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("node")
    data, offsets = get_string_buffers(tile["shingles"].combine_chunks())
    index = InvertedIndex(data.view(np.int64), offsets // 8)
    roots = cluster_similar_sets(
        index, threshold, tile["asks"].to_numpy(), tile["answers"].to_numpy()
    )
    return pa.table(
        {
            "cell": tile["cell"],
            "node": tile["node"],
            "size": index.sizes,
            "root": tile["node"].take(roots),
        }
    )
