import os
import random
from collections import Counter
from math import log, log10

import numpy as np
import pyarrow as pa
import pytest

from devigil.llm.lattice import Lattice, PieceTrie, read_vocabulary
from devigil.llm.lm_scoring import fit_language_model, score_texts
from tests.llm.corpora import make_df, make_edge_case_rows, make_text
from tests.support import settings

END = b""


def get_vocabulary_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def enumerate_segmentations(word, pieces):
    if not word:
        return [[]]
    prefix_matches = [
        (piece_id, word[len(piece) :])
        for piece_id, piece in enumerate(pieces)
        if word.startswith(piece)
    ]
    return [
        [piece_id, *suffix_ids]
        for piece_id, suffix in prefix_matches
        for suffix_ids in enumerate_segmentations(suffix, pieces)
    ]


def log_marginal(word, log_probs):
    forward = [0.0]
    for end in range(1, len(word) + 1):
        path_scores = [
            forward[start] + log_probs.get(word[start:end], -np.inf)
            for start in range(max(0, end - 48), end)
        ]
        forward.append(np.logaddexp.reduce(path_scores))
    return forward[-1]


def tokens(text):
    return [*(text or "").encode().lower().split(), END]


def test_forward_backward_sums_over_all_segmentations():
    pieces = [
        b" ",
        b"a",
        b"b",
        b" a",
        b"ab",
        b"ba",
        b"aba",
        b" abab",
        "é".encode(),
        b"\xc3",
        b"\xa9",
        b"b a",
    ]
    log_probs = np.log(np.random.default_rng(0).dirichlet(np.ones(len(pieces))))
    words = ["a", "abab", "b", "ababababa", "aéb"]
    counts = np.array([1, 2, 3, 4, 5])
    log_marginals = []
    expected_counts = np.zeros(len(pieces))
    for word, count in zip(words, counts):
        segmentations = enumerate_segmentations(f" {word}".encode(), pieces)
        probs = np.exp(
            [log_probs[segmentation].sum() for segmentation in segmentations]
        )
        log_marginals.append(np.log(probs.sum()))
        for segmentation, prob in zip(segmentations, probs):
            np.add.at(expected_counts, segmentation, count * prob / probs.sum())
    lattice = Lattice(PieceTrie.of(pieces), pa.array(words))
    assert lattice.log_marginals(log_probs) == pytest.approx(log_marginals)
    assert lattice.expected_uses(log_probs, counts) == pytest.approx(expected_counts)


@pytest.mark.parametrize("frequent_words", [0, 40, 300_000])
def test_scores_match_brute_force(spark, frequent_words):
    rng = random.Random(0)
    train_rows = [
        *((doc_id, make_text(rng, 60).title()) for doc_id in range(50)),
        *make_edge_case_rows(),
    ]
    rows = [
        *train_rows,
        *((doc_id, make_text(rng, 60) + " unseen") for doc_id in range(50, 70)),
    ]
    model = fit_language_model(make_df(spark, train_rows), get_vocabulary_path())
    scored_rows = score_texts(make_df(spark, rows), model, frequent_words).collect()

    counts = Counter(token for _, text in train_rows for token in tokens(text))
    log_probs = dict(
        zip(read_vocabulary(get_vocabulary_path())[0], model.log_probabilities)
    )
    words = {token for _, text in rows for token in tokens(text)} - {END}
    lattice_scores = {
        word: log_marginal(b" " + word, log_probs) / log(10)
        + log10(1 - model.end_probability)
        for word in words
    }
    lattice_scores[END] = log10(model.end_probability)
    expected_rows = [
        (
            doc_id,
            len(doc_tokens := tokens(text)),
            sum(token in counts for token in doc_tokens),
            sum(log10(counts[token] + 1) for token in doc_tokens)
            - len(doc_tokens) * log10(counts.total() + len(counts) + 1),
            sum(lattice_scores[token] for token in doc_tokens),
        )
        for doc_id, text in rows
    ]
    assert model.n_tokens == counts.total() and np.exp(
        model.log_probabilities
    ).sum() == pytest.approx(1)
    sorted_tables = (
        sorted(table, key=lambda row: repr(tuple(row[:2])))
        for table in (scored_rows, expected_rows)
    )
    for actual, expected in zip(*sorted_tables, strict=True):
        assert actual[:3] == expected[:3] and actual[3:] == pytest.approx(
            expected[3:], rel=1e-9
        )


def test_counts_long_word_in_every_document_without_broadcast(spark):
    docs_df = make_df(spark, [(doc_id, "=" * 80) for doc_id in range(300)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scored_rows = score_texts(
            docs_df, fit_language_model(docs_df, get_vocabulary_path(), 0)
        ).collect()
    assert [row[1:4] for row in scored_rows] == [
        (2, 2, pytest.approx(2 * log10(301 / 603)))
    ] * 300


def test_adapted_model_scores_held_out_text_above_baseline_and_noise(spark):
    rng = random.Random(1)
    train_df = make_df(spark, [(doc_id, make_text(rng, 300)) for doc_id in range(100)])
    text = make_text(rng, 300)
    held_out_df = make_df(spark, [(0, text), (1, "".join(rng.sample(text, len(text))))])
    models = (
        fit_language_model(train_df, get_vocabulary_path(), steps) for steps in (0, 1)
    )
    baseline, adapted = (
        dict(score_texts(held_out_df, model).select("doc_id", "score").collect())
        for model in models
    )
    assert adapted[0] > max(baseline[0], adapted[1])


def test_empty_tables(spark):
    model = fit_language_model(make_df(spark, []), get_vocabulary_path())
    assert score_texts(make_df(spark, []), model).collect() == []
    row = score_texts(make_df(spark, [(1, "two words")]), model).first()
    assert row[:4] == (1, 3, 0, 0.0) and -100 < row.score < 0
