"""Test toxicity classification. All abusive text and slang in this module is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from devigil.llm.label_model import fit_label_model
from devigil.llm.toxicity import fit_toxicity_model, score_toxicity
from devigil.llm.voters import Lexicon, Pattern, compute_vote_masks
from tests.llm.corpora import make_df, make_edge_case_rows, make_text

LABEL_SCHEMA = "doc_id long, label int"


def make_labeled_corpus(rng, make_insult):
    """Generate (doc_id, text) rows and a parallel list of boolean toxicity labels."""
    toxic_flags = [rng.random() < 0.15 for _ in range(1_200)]
    texts = [
        f"{make_text(rng, rng.randint(3, 200))} {make_insult() if is_toxic else ''}, {make_text(rng, 3)}"
        for is_toxic in toxic_flags
    ]
    return list(enumerate(texts)), toxic_flags


def test_labeling_functions_match_words_stems_and_patterns():
    labeling_functions = [
        Lexicon("words", ["oaf", "élk"]),
        Lexicon("stems", ["grum*"]),
        Pattern("shouting", "!{3}"),
    ]
    texts = ["(OAF)", "loaf", "ÉLK-like grumbler", "grum!!!", "", "gru m"]
    assert compute_vote_masks(labeling_functions, pa.array(texts)).tolist() == [
        0b001,
        0,
        0b011,
        0b110,
        0,
        0,
    ]


def test_label_model_learns_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(200_000) < 0.2
    vote_probs = np.where(
        true_labels[:, None],
        [0.9, 0.8, 0.7, 0.8, 0.6, 0.5],
        [0.01, 0.02, 0.01, 0.02, 0.01, 0.05],
    )
    votes = rng.random(vote_probs.shape) < vote_probs
    votes = np.column_stack(
        [votes, votes[:, -1] & (rng.random(len(true_labels)) < 0.95)]
    ).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        (votes == true_labels[:, None]).mean(axis=0), abs=0.01
    )
    assert model.correlations[5, 6] > 0.9 and abs(model.correlations[0, 1]) < 0.05
    single_posterior, correlated_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 0, 1, 0], [0, 0, 0, 0, 0, 1, 1]])
    )
    assert correlated_posterior < 2 * single_posterior < 0.1


def test_learns_slang_from_labels_and_detects_it_in_held_out_documents(spark):
    rng = random.Random(0)
    rows, toxic_flags = make_labeled_corpus(
        rng,
        lambda: rng.choice(["idiot", "Zorgel" + rng.choice("abcdefgh"), "qux", "wuzz"]),
    )
    labels = [
        (doc_id, int(is_toxic)) for doc_id, is_toxic in enumerate(toxic_flags[:800])
    ]
    documents = make_df(spark, rows + make_edge_case_rows())
    model = fit_toxicity_model(
        documents,
        make_df(spark, [*labels, labels[0], (None, 1), (801, None)], LABEL_SCHEMA),
    )
    scored = score_toxicity(documents, model).collect()
    assert len(scored) == len(rows + make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored
    )
    flagged_ids = {row.doc_id for row in scored if row.score >= 0.5}
    assert flagged_ids == {
        doc_id for doc_id, is_toxic in enumerate(toxic_flags) if is_toxic
    }


def test_classifier_learns_out_of_lexicon_terms_without_labels(spark):
    rng = random.Random(1)
    rows, _ = make_labeled_corpus(
        rng,
        lambda: " ".join(
            rng.sample(["you idiot", "loser", "scum", "shut up", "wuzz"], 3)
        ),
    )
    model = fit_toxicity_model(make_df(spark, rows))
    held_out_df = make_df(
        spark, [(1, f"{make_text(rng, 5_000)} wuzz"), (2, make_text(rng, 5_000))]
    )
    scores = dict(score_toxicity(held_out_df, model).collect())
    assert scores[1] > 0.5 > scores[2]


def test_model_trained_on_empty_corpus_predicts_non_toxic(spark):
    model = fit_toxicity_model(make_df(spark, []), make_df(spark, [], LABEL_SCHEMA))
    assert score_toxicity(make_df(spark, []), model).collect() == []
    assert score_toxicity(make_df(spark, [(1, "idiot")]), model).first().score < 0.5
