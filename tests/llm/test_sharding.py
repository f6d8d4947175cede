import random
import zlib
from collections import Counter, defaultdict

from devigil.llm.sharding import (
    assign_shards,
    build_exact_duplicate_edges,
    write_shards,
)
from tests.llm.corpora import make_df, make_edge_case_rows, make_text, assert_rows_equal

EDGE_SCHEMA = "a long, b long"


def get_relative_shard_sizes(assignments):
    """Return each shard's size divided by the mean size, asserting that its slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in assignments:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    mean_size = sum(row.size for row in assignments) / len(shards)
    return [
        sum(row.size for row in shards[shard]) / mean_size
        for shard in range(len(shards))
    ]


def test_colocates_duplicates_and_writes_balanced_shards(spark, tmp_path):
    rng = random.Random(0)
    texts = [make_text(rng, rng.randint(1, 300)) for _ in range(1_500)]
    rows = [*enumerate(texts + rng.choices(texts[:60], k=200)), *make_edge_case_rows()]
    documents = make_df(spark, rows)
    assignments_df = assign_shards(documents, build_exact_duplicate_edges(documents), 4)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_rows_equal(
        assignments_df.select("doc_id", "size", "text_crc32"),
        [(doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded],
    )
    assignments = assignments_df.collect()
    assert len(get_relative_shard_sizes(assignments)) == 4 and all(
        0.99 < load < 1.01 for load in get_relative_shard_sizes(assignments)
    )
    text_shard_pairs = {
        (bytes(row.text_key), row.shard)
        for row in assignments
        if row.doc_id is not None and row.doc_id < 10_000
    }
    assert len(text_shard_pairs) == len(set(texts))

    write_shards(documents, assignments_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows_equal(
        written_df.select("doc_id", "text"),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert_rows_equal(
        written_df.select("doc_id", "shard", "slot"),
        [(row.doc_id, row.shard, row.slot) for row in assignments],
    )


def test_oversized_duplicate_group_fills_one_shard_and_overflows(spark):
    rows = [
        (doc_id, "copy" if doc_id % 3 == 0 else f"{doc_id:04}")
        for doc_id in range(1_200)
    ]
    documents = make_df(spark, rows)
    assignments = assign_shards(
        documents, build_exact_duplicate_edges(documents), 6
    ).collect()
    assert all(0.98 < load < 1.02 for load in get_relative_shard_sizes(assignments))
    assert (
        max(Counter(row.shard for row in assignments if row.doc_id % 3 == 0).values())
        >= 200
    )


def test_full_shards_swap_documents_to_reduce_edge_cut(spark):
    rng = random.Random(1)
    edges = [
        (node, node // 10 * 10 + rng.randrange(10))
        for node in range(800)
        for _ in range(3)
    ]
    dirty_edges = [(1, None), (None, None), (2, 9_999), edges[0]]
    documents = make_df(spark, [(doc_id, f"{doc_id:04}") for doc_id in range(800)])
    assignments = assign_shards(
        documents,
        spark.createDataFrame(edges + dirty_edges, EDGE_SCHEMA),
        4,
        max_passes=4,
    ).collect()
    shard_by_doc_id = {row.doc_id: row.shard for row in assignments}
    assert (
        len(assignments) == 800 and max(get_relative_shard_sizes(assignments)) <= 1.01
    )
    assert sum(shard_by_doc_id[a] != shard_by_doc_id[b] for a, b in edges) < 0.25 * len(
        edges
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_shards(
            make_df(spark, []), spark.createDataFrame([], EDGE_SCHEMA), 16
        ).collect()
        == []
    )
