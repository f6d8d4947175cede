import random

import numpy as np
import pyarrow as pa
import pytest

from devigil.llm.attention import fit_attention
from devigil.llm.passages import extract_passage_features
from devigil.llm.quality import drop_low_quality, fit_quality_model, score_quality
from devigil.llm.training import (
    SampleLimits,
    hash_texts,
    sample_training_texts,
    join_labels,
)
from tests.llm.corpora import make_df, make_edge_case_rows, make_text, assert_rows_equal

LABEL_SCHEMA = "doc_id long, label int"


def document(rng, corrupt_index):
    """Generate ten passages of text, replacing the one at `corrupt_index` (if any) with synthetic noise."""
    noise = make_text(rng, 48).replace(" ", rng.choice(["### ", "!! "]))
    return "\n".join(
        noise if index == corrupt_index else make_text(rng, 48) for index in range(10)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(9, 4))
    sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 0.5])
    network = fit_attention(features, sizes, labels, steps=20)

    def compute_loss():
        scores = network.apply(features, sizes).scores
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for name, gradient in network.gradients(features, sizes, labels).items():
        delta = rng.normal(size=gradient.shape) * 1e-7
        base_loss = compute_loss()
        network.weights[name] += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3, abs=1e-14
        )
        network.weights[name] -= delta


def test_passage_features_are_independent_of_batching():
    texts = [text or "" for _, text in make_edge_case_rows()] + [
        "a b",
        "b a b",
        "b b b",
        "a b a b",
    ]
    batch_features, sizes = extract_passage_features(pa.array(texts))
    assert np.array_equal(
        batch_features,
        np.vstack([extract_passage_features(pa.array([text]))[0] for text in texts]),
    )
    assert sizes.min() == 1 and sizes.sum() == len(batch_features)


def test_attention_locates_corrupt_passage_in_held_out_documents(spark):
    rng = random.Random(0)
    corrupt_indices = [rng.choice([None, rng.randrange(10)]) for _ in range(400)]
    rows = [
        *(
            (doc_id, document(rng, index))
            for doc_id, index in enumerate(corrupt_indices)
        ),
        *make_edge_case_rows(),
    ]
    labels = [
        (doc_id, int(index is None))
        for doc_id, index in enumerate(corrupt_indices[:300])
    ]
    documents = make_df(spark, rows)
    edge_case_labels = [labels[0], (None, 1), (301, None), (10_000, 0)]
    model = fit_quality_model(
        documents, make_df(spark, labels + edge_case_labels, LABEL_SCHEMA)
    )

    scored = score_quality(documents, model).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    for row in (row for row in scored if row.doc_id in range(300, 400)):
        assert (row.score >= 0.3) == (corrupt_indices[row.doc_id] is None)
        assert corrupt_indices[row.doc_id] in (None, np.argmax(row.attention))
    filtered_df = drop_low_quality(documents, model)
    assert filtered_df.dtypes == documents.dtypes
    assert_rows_equal(
        filtered_df.select("doc_id"),
        [[row.doc_id] for row in scored if row.score >= 0.3],
    )


def test_sampling_respects_limits_and_deduplicates_texts(spark):
    documents = make_df(
        spark, [(doc_id, f"{doc_id % 500:010}") for doc_id in range(1_000)]
    )
    labels = make_df(
        spark, [(doc_id, int(doc_id < 500)) for doc_id in range(1_000)], LABEL_SCHEMA
    )
    targets = join_labels(hash_texts(documents), labels)
    for limits, n_texts in (
        (SampleLimits(texts=30), 30),
        (SampleLimits(bytes=205), 20),
        (SampleLimits(), 500),
    ):
        assert [
            row.label
            for row in sample_training_texts(documents, targets, limits).collect()
        ] == [0.5] * n_texts


def test_score_defaults_to_half_without_labels(spark):
    model = fit_quality_model(make_df(spark, []), make_df(spark, [], LABEL_SCHEMA))
    assert score_quality(make_df(spark, []), model).collect() == []
    assert_rows_equal(
        score_quality(make_df(spark, [(1, "a b"), (2, None)]), model).drop("attention"),
        [(1, 0.5), (2, 0.5)],
    )
