import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations, groupby, pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc

from devigil.operators import ranking, series
from devigil.operators.compare import diff_rows, compare_set_membership
from devigil.operators.components import connected_components
from devigil.operators.joins import join_as_of
from devigil.operators.near_matches import find_one_edit_edges
from devigil.operators.versions import build_versions_from_log
from tests.support import to_multiset, make_df, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def compute_expected_components(edges):
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return {
        frozenset(members) for members in component_by_node.values() if len(members) > 1
    }


def test_connected_components_handles_long_chain_hub_and_random_edges(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(range(300)),
        *[(1000, spoke) for spoke in range(1001, 1200)],
        (-1, -1),
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    nodes_by_component = defaultdict(list)
    with settings(spark, NO_COALESCE_CONF):
        for node, component in connected_components(
            make_df(spark, "a bigint, b bigint", *edges)
        ).collect():
            nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, compute_expected_components(edges))
    )


def test_connected_components_is_empty_without_edges(spark):
    assert connected_components(make_df(spark, "a bigint, b bigint")).count() == 0


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


@pytest.mark.parametrize(
    "head, tail", [("", ""), ("x" * 60, ""), ("", "y" * 60), ("x" * 125, "yz" * 50)]
)
def test_one_edit_edges_yield_same_components_as_brute_force(spark, head, tail):
    words = [
        "".join(letters)
        for length in range(7)
        for letters in product("abc", repeat=length)
    ]
    texts = [
        head + word + tail
        for word in random.Random(2).sample(words[1:], 90) + words[:1]
    ]
    edges = find_one_edit_edges(
        make_df(spark, "id int, text string", *enumerate(texts)), "id", "text"
    ).collect()
    brute_force_edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if is_one_edit_apart(texts[a], texts[b])
    ]
    assert all(is_one_edit_apart(texts[a], texts[b]) for a, b in edges)
    assert compute_expected_components(edges) == compute_expected_components(
        brute_force_edges
    )


def test_as_of_join_matches_latest_state_at_or_before_timestamp(spark):
    df = make_df(
        spark,
        "key int, moment int",
        (1, 4),
        (1, 5),
        (1, 9),
        (1, None),
        (2, 9),
        (None, 9),
    )
    states_df = make_df(
        spark,
        "key int, since int, state string",
        (1, 5, "a"),
        (1, 5, "a"),
        (1, 8, None),
        (None, 1, "z"),
    )
    unmatched_rows = [
        (*row, None, None) for row in ((1, 4), (1, None), (2, 9), (None, 9))
    ]
    joined_df = join_as_of(df, states_df, ["key"], "moment", "since")
    assert to_multiset(joined_df) == to_multiset(
        [(1, 5, 5, "a"), (1, 9, 8, None), *unmatched_rows]
    )


def test_compares_tables_as_sets_and_multisets(spark):
    left_df = make_df(spark, "n int", (1,), (None,), (None,))
    right_df = make_df(spark, "n int", (None,), (2,))
    assert to_multiset(compare_set_membership(left_df, right_df)) == to_multiset(
        [(1, "only_first"), (None, "both"), (2, "only_last")]
    )
    assert to_multiset(diff_rows(left_df, right_df)) == to_multiset(
        [(1, "actual", 1), (None, "actual", 1), (2, "expected", 1)]
    )


def test_rows_are_numbered_without_gaps_across_partitions(spark):
    with settings(spark, NO_COALESCE_CONF):
        numbered_df, row_count = ranking.number_rows(
            spark.range(500), [desc("id")], "number"
        )
    assert row_count == 500 and to_multiset(numbered_df) == to_multiset(
        [(500 - number, number) for number in range(1, 501)]
    )


def test_equal_counts_share_a_rank(spark):
    ranked_df = ranking.rank_by_count(
        make_df(spark, "n int", (7,), (7,), (3,), (1,)), "n", "rank"
    )
    assert to_multiset(ranked_df) == to_multiset([(7, 1), (7, 1), (3, 3), (1, 4)])


def test_concat_first_n_values_preserves_sort_order(spark):
    df = spark.range(20).selectExpr("id % 2 AS parity", "id")
    concatenated_df = ranking.concat_first_n_values(
        df, ["parity"], "id", [desc("id")], 3, "largest", "|"
    )
    assert to_multiset(concatenated_df) == to_multiset(
        [(0, "18|16|14"), (1, "19|17|15")]
    )


def test_clustering_sorts_across_files_and_splits_hot_key(spark, tmp_path):
    df = spark.range(4000).selectExpr("if(id % 4 = 0, id % 97, 50) AS key", "id")
    with settings(spark, NO_COALESCE_CONF):
        ranking.cluster(df, ["key"]).write.parquet(str(tmp_path / "out"))
    keys_per_file = [
        pq.read_table(path)["key"].to_pylist()
        for path in sorted(tmp_path.glob("out/*.parquet"))
    ]
    keys = [key for file_keys in keys_per_file for key in file_keys]
    assert keys == sorted(keys) and len(keys) == 4000
    assert max(map(len, keys_per_file)) < 1500


def test_versions_span_hour_boundaries(spark):
    rng = random.Random(6)
    log = [
        (
            key,
            datetime(2025, 1, 1) + timedelta(minutes=minute),
            rng.choice(["a", "a", "a", "b", None]),
        )
        for key in range(40)
        for minute in sorted(rng.sample(range(400), key + 1))
    ]
    state_changes = [
        next(group) for _, group in groupby(log, key=lambda row: (row[0], row[2]))
    ]
    expected = []
    for _, key_changes in groupby(state_changes, key=lambda row: row[0]):
        keys, starts, states = zip(*key_changes)
        expected += zip(keys, starts, states, [None, *zip(states)], [*starts[1:], None])
    log_df = make_df(spark, "key int, seen timestamp_ntz, state string", *log)
    assert to_multiset(
        build_versions_from_log(log_df, ["key"], "seen", ["state"]).collect()
    ) == to_multiset(expected)


def test_explode_series_is_contiguous_across_blocks(spark):
    df = make_df(spark, "bound bigint", (7,), (3,), (0,), (None,))
    exploded_df = series.explode_series(df, col("bound"), "number", block_size=3)
    assert to_multiset(exploded_df) == to_multiset(
        [(bound, number) for bound in (7, 3) for number in range(1, bound + 1)]
    )


def test_date_spine_excludes_end_date(spark):
    months_df = series.build_date_spine(
        spark, "month", date(2024, 1, 31), date(2024, 4, 1)
    )
    assert to_multiset(months_df) == to_multiset(
        [(date(2024, 1, 31),), (date(2024, 2, 29),), (date(2024, 3, 31),)]
    )
    assert (
        series.build_date_spine(
            spark, "day", date(2024, 1, 2), date(2024, 1, 1)
        ).count()
        == 0
    )
