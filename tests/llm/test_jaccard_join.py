import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from devigil.llm.arrays import lengths_to_offsets
from devigil.llm.components import find_connected_components
from devigil.llm.divide_skip import InvertedIndex, merge_skip, cluster_similar_sets
from devigil.llm.jaccard_join import (
    JaccardSimilarity,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    WORDS,
    make_df,
    groups_of,
    min_id,
    make_edge_case_rows,
    make_text,
    assert_rows_equal,
)

SETS = st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=1, max_size=12)


def shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def find_similar_pairs(sets, threshold):
    pairs = combinations(enumerate(sets), 2)
    return [
        (a, b)
        for (a, left), (b, right) in pairs
        if left and len(left & right) >= threshold * len(left | right)
    ]


@settings(database=None)
@given(SETS, st.integers(1, 6))
def test_merge_skip_matches_brute_force_counts(sets, threshold):
    counts = Counter(value for values in sets for value in values)
    frequent = sorted(item for item in counts.items() if item[1] >= threshold)
    assert list(merge_skip([sorted(values) for values in sets], threshold)) == frequent


@settings(database=None, deadline=None)
@given(
    SETS,
    st.sampled_from([Fraction(1, 3), Fraction(4, 5), Fraction(9, 10), Fraction(1)]),
)
def test_block_clustering_matches_all_pairs_comparison(sets, threshold):
    index = InvertedIndex(
        np.concatenate([sorted(values) for values in sets]),
        lengths_to_offsets([len(values) for values in sets]),
    )
    all_sets_mask = np.ones(len(sets), bool)
    expected = [
        min(group)
        for group in groups_of(len(sets), find_similar_pairs(sets, threshold))
    ]
    assert (
        cluster_similar_sets(index, threshold, all_sets_mask, all_sets_mask).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "width, threshold, block_size",
    [(3, "0.9", 1_000_000), (5, "0.8", 6_000), (1, "0.5", 9_000)],
)
def test_near_duplicate_groups_match_brute_force(spark, width, threshold, block_size):
    rng = random.Random(width)
    shared_prefix = make_text(rng, 60)
    texts = [make_text(rng, rng.choice([1, 2, 4, 12, 40, 150])) for _ in range(40)]
    texts += [
        f"{shared_prefix} {make_text(rng, rng.randint(0, 15))}" for _ in range(40)
    ]
    for _ in range(220):
        words = rng.choice(texts[-30:] + texts[:40]).split()
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = [
                rng.choice([words[pos].upper(), *WORDS[:3]])
            ]
        texts.append(rng.choice(" \n\t").join(words))
    rng.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows()]
    shingle_sets = [shingles(text, width) for _, text in rows]
    groups = groups_of(len(rows), find_similar_pairs(shingle_sets, Fraction(threshold)))
    ids = [doc_id for doc_id, _ in rows]
    expected = zip(
        ids,
        map(len, shingle_sets),
        [min_id(ids[pos] for pos in group) for group in groups],
    )
    assert_rows_equal(
        find_near_duplicate_groups(
            make_df(spark, rows), JaccardSimilarity(width, float(threshold)), block_size
        ),
        expected,
    )


def test_keeps_one_row_per_group_with_inclusive_threshold(spark):
    def join_words(start, end):
        return " ".join(WORDS[start:end])

    expected = [
        (1, join_words(0, 10)),
        (3, join_words(20, 30)),
        (4, join_words(20, 28)),
        (5, None),
        (6, None),
        (7, ""),
        (None, join_words(40, 50)),
    ]
    docs_df = make_df(
        spark,
        [
            *expected,
            (2, join_words(0, 9)),
            expected[1],
            (None, join_words(0, 10)),
            expected[-1],
        ],
    )
    result_df = drop_near_duplicates(docs_df, JaccardSimilarity(1, 0.9))
    assert result_df.dtypes == docs_df.dtypes
    assert_rows_equal(result_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_df(spark, [])).collect() == []


def test_finds_chain_and_star_components_across_tasks(spark):
    edges = [
        *pairwise(range(150)),
        *((200, leaf) for leaf in range(201, 330)),
        (400, 400),
        (401, 402),
        (402, 401),
    ]
    rows = find_connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=100
    ).collect()
    components = {
        frozenset(row.node for row in rows if row.component == component_id)
        for _, component_id in rows
    }
    assert len(rows) == 282
    assert components == {
        frozenset(range(150)),
        frozenset(range(200, 330)),
        frozenset({401, 402}),
    }
