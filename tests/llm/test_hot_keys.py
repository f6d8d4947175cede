import random

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from devigil.llm import frames
from devigil.llm.decontamination import drop_contaminated
from devigil.llm.embedding_dedup import cluster_embeddings
from devigil.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from devigil.llm.line_dedup import drop_duplicate_lines
from devigil.llm.sharding import build_exact_duplicate_edges
from tests.llm.corpora import make_df, make_text, assert_rows_equal
from tests.support import settings

DUPLICATE_TEXT = make_text(random.Random(0), 200)


@pytest.fixture(autouse=True)
def without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def rows():
    """Return skewed rows: every third text is an exact duplicate, and document 600 is a near duplicate."""
    rng = random.Random(1)
    texts = [
        make_text(rng, 30) if doc_id % 3 else DUPLICATE_TEXT for doc_id in range(600)
    ]
    return list(enumerate([*texts, f"{DUPLICATE_TEXT}s", None]))


def filter_original_rows(rows):
    return [(doc_id, text) for doc_id, text in rows if doc_id % 3 or doc_id == 0]


@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_join_spreads_hot_key_across_partitions(spark, hot_key):
    join_key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id"))
    lookup_df = spark.range(30_000).selectExpr("id AS key", "-id AS value")
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        joined_df = frames.join_lookup(
            spark.range(30_000).withColumn("key", join_key),
            lookup_df,
            ["key"],
            ["id"],
            "left",
        )
        partition_sizes = [
            size
            for _, size in joined_df.where("value <=> -key")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 2 * 30_000 / 32


def test_line_dedup_keeps_one_copy_of_hot_line(spark, rows):
    assert_rows_equal(
        drop_duplicate_lines(make_df(spark, rows)).select("doc_id", "text"),
        filter_original_rows(rows),
    )


def test_near_dedup_keeps_one_copy_of_hot_text(spark, rows):
    assert_rows_equal(
        drop_near_duplicates(make_df(spark, rows)).select("doc_id", "text"),
        filter_original_rows(rows),
    )


def test_all_copies_of_hot_text_share_a_component(spark, rows):
    groups_df = find_near_duplicate_groups(make_df(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert_rows_equal(
        groups_df, [(doc_id, doc_id if doc_id % 3 else 0) for doc_id, _ in rows]
    )


def test_drops_all_copies_of_contaminated_hot_text(spark, rows):
    benchmark_df = make_df(
        spark, [(0, " ".join(DUPLICATE_TEXT.split()[:10]))], "item_id long, text string"
    )
    clean_df = drop_contaminated(make_df(spark, rows), benchmark_df).select(
        "doc_id", "text"
    )
    assert_rows_equal(clean_df, filter_original_rows(rows)[1:])


def test_exact_duplicate_edges_form_a_star_graph(spark, rows):
    assert_rows_equal(
        build_exact_duplicate_edges(make_df(spark, rows)),
        [(doc_id, 0) for doc_id in range(3, 600, 3)],
    )


def test_clusters_hot_vector_among_many_singletons(spark):
    basis = [[float(j == i) for j in range(200)] for i in range(200)]
    vectors = [*basis, *[basis[0]] * 200, [2 * x for x in basis[0]]]
    clusters_df = cluster_embeddings(
        make_df(spark, list(enumerate(vectors)), "vec_id long, embedding array<double>")
    )
    assert_rows_equal(
        clusters_df,
        [(n, 0, n, True) if 0 < n < 200 else (n, 201, 0, n == 0) for n in range(401)],
    )
