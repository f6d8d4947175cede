import random
import re

import pytest

from devigil.llm import frames
from devigil.llm.decontamination import measure_contamination, drop_contaminated
from devigil.llm.positional_index import PositionalIndex
from tests.llm.corpora import make_df, make_edge_case_rows, make_text, assert_rows_equal

BENCHMARK_SCHEMA = "item_id long, text string"


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def compute_expected_contamination(text, items, ngram_size):
    doc_words = words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        size = min(ngram_size, len(words(item_text)))
        ngrams = {
            tuple(words(item_text)[i : i + size])
            for i in range(len(words(item_text)) - size + 1)
        }
        for start in range(len(doc_words) if size else 0):
            if tuple(doc_words[start : start + size]) in ngrams:
                matched_positions |= set(range(start, start + size))
                matched_item_ids.add(item_id)
    return len(doc_words), len(matched_positions), sorted(matched_item_ids - {None})


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, 0])
def test_contamination_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    items = [
        (item_id, make_text(rng, rng.choice([3, 9, 10, 11, 30])))
        for item_id in range(20)
    ]
    items += [
        items[0],
        (20, items[1][1]),
        (21, None),
        (22, "?!"),
        (23, "X"),
        (24, "no " * 12),
        (None, "nameless item"),
    ]
    texts = ["no " * 200, "NAMELESS_item", "É x"]
    for _ in range(150):
        excerpt = (rng.choice(items)[1] or "").split()[rng.choice([0, 0, 1, 8]) :][
            : rng.choice([9, 10, 40])
        ]
        excerpt = rng.choice([" ", ", ", "\n_"]).join(
            rng.choice([word, word, word.title()]) for word in excerpt
        )
        texts.append(
            f"{make_text(rng, rng.randint(0, 140))} {excerpt} {make_text(rng, rng.randint(0, 2))} {excerpt[:40]}"
        )
    rows = [*enumerate(texts), *make_edge_case_rows()]
    report_df = measure_contamination(
        make_df(spark, rows), make_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert_rows_equal(
        report_df.drop("near_item_ids"),
        [
            (doc_id, *compute_expected_contamination(text, items, 10))
            for doc_id, text in rows
        ],
    )


def test_proximity_search_matches_terms_within_slop(spark):
    filler = "a b c " * 20 + "x "
    texts = ["rare a b c", "rare a x b c", "rare b a c", "rare a b x x c", "rare x b c"]
    index = PositionalIndex.build(
        make_df(spark, [(doc_id, filler + text) for doc_id, text in enumerate(texts)])
    )
    phrases_df = make_df(
        spark,
        [(7, ["rare", "a", "b", "c"]), (8, ["a", "unseen"])],
        "phrase long, terms array<string>",
    )
    matches_df = index.search(phrases_df, slop=1).join(index.documents(), "document")
    expected = [(0, 7, 61, True), (1, 7, 61, False), (2, 7, 61, False)]
    assert_rows_equal(matches_df.select("doc_id", "phrase", "start", "exact"), expected)


def test_drops_only_contaminated_rows(spark):
    clean_rows = [(1, "what is six"), (2, None), (None, "")]
    docs_df = make_df(
        spark,
        [
            *clean_rows,
            (1, "So: What is six times seven?"),
            (None, "what is six times seven"),
        ],
    )
    result_df = drop_contaminated(
        docs_df, make_df(spark, [(0, "What is six times seven")], BENCHMARK_SCHEMA)
    )
    assert result_df.dtypes == docs_df.dtypes
    assert_rows_equal(result_df.select("doc_id", "text"), clean_rows)


def test_empty_tables(spark):
    assert (
        measure_contamination(
            make_df(spark, []), make_df(spark, [(0, "a")], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert_rows_equal(
        measure_contamination(
            make_df(spark, [(1, "a b")]), make_df(spark, [], BENCHMARK_SCHEMA)
        ),
        [(1, 2, 0, [], [])],
    )
