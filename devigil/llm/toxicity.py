"""A toxicity classifier trained by weak supervision (Ratner et al., NeurIPS 2016).

Lexicon and regex voters (labelling functions) vote on every document. A label model weights them by their agreement
across the corpus, and a linear classifier on words and stems is trained on its posterior labels, so it generalizes to
terms that no voter covers. Optional manual labels add lexicons induced from the corpus and anchor the label model.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, desc

from devigil.llm.arrays import lengths_to_offsets, sigmoid, slice_batches
from devigil.llm.frames import select_texts
from devigil.llm.label_model import LabelModel, fit_label_model
from devigil.llm.tasks import map_batches
from devigil.llm.training import (
    Adam,
    SampleLimits,
    hash_texts,
    sample_training_texts,
    join_labels,
)
from devigil.llm.voters import VOTERS, Lexicon, Voter, compute_vote_masks, extract_terms
from devigil.storage.scratch import materialize

FEATURES = 20_000

# Distinct vote masks are collected to the driver, and there can be up to 2**MAX_VOTERS of them.
MAX_VOTERS = 20

_FOLDS = 3
_MIN_PRECISION = 0.9
_STEPS = 400
_L1_PENALTY = 0.3

# The negative prior log-odds that a term is abusive (about 1 in e**8), and the weight of a term that certainly is.
_DOUBT = 8.0
_ABUSIVE_WEIGHT = 8.0


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression on the presence of `terms`, with the `voters` and `label_model` used to train it."""

    terms: list[str]
    weights: np.ndarray
    bias: float
    voters: Sequence[Voter]
    label_model: LabelModel


@dataclass(frozen=True)
class _TrainingExamples:
    """Labels and a sparse document-term matrix: document `owners[i]` contains `terms[held[i]]`."""

    terms: list[str]
    labels: np.ndarray
    owners: np.ndarray
    held: np.ndarray

    def per_term(self, values: np.ndarray) -> np.ndarray:
        """For each term, sum the per-document `values` over the documents that contain it."""
        return np.bincount(self.held, values[self.owners], len(self.terms)).astype(
            float
        )

    def credence(self, train_mask: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each term is abusive, given the documents in `train_mask`."""
        base_rate = (self.labels.sum() + 1) / (len(self.labels) + 2)
        pos_llr, neg_llr = np.log(
            [_MIN_PRECISION / base_rate, (1 - _MIN_PRECISION) / (1 - base_rate)]
        )
        return sigmoid(
            self.per_term(
                train_mask * (self.labels * pos_llr + (1 - self.labels) * neg_llr)
            )
            - _DOUBT
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = VOTERS,
    limits: SampleLimits = SampleLimits(),
    n_features: int = FEATURES,
) -> ToxicityModel:
    """Fit a toxicity model on a corpus, optionally with `labels` (`doc_id`, `label`; 1 is toxic) for a subset.

    Votes are computed for all documents. Lexicons are induced from a sample of the labelled documents, and the
    classifier is fitted on a sample of the whole corpus, each within `limits` and with at most `n_features` terms.
    Null labels and null ids count as unlabelled, and conflicting labels are averaged. An empty corpus produces a
    model that classifies nothing as toxic.
    """
    spark = documents.sparkSession
    if labels is None:
        labels = spark.createDataFrame([], "doc_id long, label int")
    else:
        labelled_df = sample_training_texts(
            documents, join_labels(hash_texts(documents), labels), limits
        )
        voters = [
            *voters,
            *_induce_lexicons(_build_training_examples(labelled_df, n_features)),
        ]
    if not 0 < len(voters) <= MAX_VOTERS:
        raise ValueError(
            f"The label model takes 1 to {MAX_VOTERS} voters, the induced ones included."
        )

    votes_schema = "doc_id long, text_hash long, size int, votes long"
    votes_df = materialize(
        join_labels(
            map_batches(
                hash_texts(documents), partial(_add_votes, voters), votes_schema
            ),
            labels,
        )
    )
    vote_counts = (
        votes_df.groupBy("votes", F.round("label").alias("label")).count().toArrow()
    )
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("label", "ascending")])
    masks = vote_counts["votes"].to_numpy()
    votes = masks[:, None] >> np.arange(len(voters)) & 1
    label_model = fit_label_model(
        votes, vote_counts["count"].to_numpy(), vote_counts["label"].to_numpy()
    )

    masks, first_idx = np.unique(masks, return_index=True)
    posteriors = spark.createDataFrame(
        pa.table({"votes": masks, "posterior": label_model.posterior(votes[first_idx])})
    )
    targets = votes_df.join(broadcast(posteriors), "votes").withColumn(
        "label", coalesce("label", "posterior")
    )
    examples = _build_training_examples(
        sample_training_texts(documents, targets, limits), n_features
    )
    return ToxicityModel(examples.terms, *_fit_logistic(examples), voters, label_model)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a `score` from 0 to 1 for each input row, based only on that row's full text.

    Each term counts once regardless of text length, so a long document does not dilute a single insult. A null or
    empty text scores the same as one with no model terms. Rows with a null or duplicate id are scored normally.
    """
    return map_batches(
        select_texts(documents),
        partial(_score_batches, model),
        "doc_id long, score double",
    )


def _build_training_examples(
    sample_df: DataFrame, n_features: int
) -> _TrainingExamples:
    """Vectorize a sample using the most frequent terms that occur mostly in toxic documents."""
    sample_df = materialize(sample_df)
    counts_df = (
        map_batches(sample_df, _count_terms, "term string, texts long, toxic double")
        .groupBy("term")
        .sum()
    )
    candidates_df = counts_df.toDF("term", "texts", "toxic").where(
        "texts > 1 AND toxic >= 0.5 * (texts + 1)"
    )
    terms = [
        row.term
        for row in candidates_df.orderBy(desc("texts"), "term")
        .limit(n_features)
        .collect()
    ]
    encoded = map_batches(
        sample_df,
        partial(_encode_terms, terms),
        "text_hash long, label double, held array<long>",
    ).toArrow()
    encoded = encoded.sort_by("text_hash")
    labels = encoded["label"].to_numpy()
    term_ids = encoded["held"].combine_chunks()
    return _TrainingExamples(
        terms,
        labels,
        pc.list_parent_indices(term_ids).to_numpy(),
        term_ids.flatten().to_numpy(),
    )


def _induce_lexicons(examples: _TrainingExamples) -> list[Lexicon]:
    """Build lexicons by posterior threshold and greedy cover, holding out each fold to decorrelate their errors."""
    lexicons = []
    for fold in range(_FOLDS):
        train_mask = np.arange(len(examples.labels)) % _FOLDS != fold
        likely_terms = [
            term
            for term, prob in zip(examples.terms, examples.credence(train_mask))
            if prob > 0.5
        ]
        covering_terms = _select_covering_terms(examples, train_mask)
        lexicons += [
            Lexicon(f"credible_{fold}", likely_terms),
            Lexicon(f"covering_{fold}", covering_terms),
        ]
    return lexicons


def _select_covering_terms(
    examples: _TrainingExamples, train_mask: np.ndarray
) -> list[str]:
    """Greedily select high-precision terms that cover more toxic documents, skipping terms that merely co-occur."""
    uncovered = examples.labels * train_mask
    is_precise = examples.per_term(uncovered) >= _MIN_PRECISION * examples.per_term(
        train_mask
    )
    selected_terms = []
    while (gains := examples.per_term(uncovered) * is_precise).max(initial=0) >= 2:
        selected_terms.append(examples.terms[gains.argmax()])
        uncovered[examples.owners[examples.held == gains.argmax()]] = 0
    return selected_terms


def _fit_logistic(examples: _TrainingExamples) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by projected gradient descent on the soft labels.

    An L1 penalty shrinks each weight towards a prior proportional to the probability that its term is abusive.
    Shrinking towards zero would leave a term seen only alongside other insults with no effect when it occurs alone.
    """
    prior_weights = _ABUSIVE_WEIGHT * examples.credence(np.ones(len(examples.labels)))
    weights = prior_weights.copy()
    bias = np.array([-3.0])
    optimiser = Adam({"weights": weights, "bias": bias})
    for step in range(_STEPS):
        logits = (
            np.bincount(examples.owners, weights[examples.held], len(examples.labels))
            + bias
        )
        errors = sigmoid(logits) - examples.labels
        l1_gradient = _L1_PENALTY * np.sign(weights - prior_weights)
        gradients = {
            "weights": examples.per_term(errors) + l1_gradient,
            "bias": errors.sum(keepdims=True),
        }
        optimiser.step(gradients, 0.3 * (1 - step / _STEPS))
        np.maximum(weights, 0, out=weights)
    return weights, bias.item()


def _add_votes(
    voters: Sequence[Voter], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        yield batch.drop_columns("text").append_column(
            "votes", pa.array(compute_vote_masks(voters, batch["text"]))
        )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        terms, text_indices, term_ids = extract_terms(batch["text"])
        label_sums = np.bincount(
            term_ids, batch["label"].to_numpy()[text_indices], len(terms)
        ).astype(float)
        yield pa.record_batch(
            {
                "term": terms,
                "texts": np.bincount(term_ids, minlength=len(terms)),
                "toxic": label_sums,
            }
        )


def _encode_terms(
    terms: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        _, text_indices, term_ids = extract_terms(batch["text"], terms)
        ids_per_text = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(text_indices, minlength=batch.num_rows)),
            term_ids,
        )
        yield batch.select(["text_hash", "label"]).append_column("held", ids_per_text)


def _score_batches(
    model: ToxicityModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        _, text_indices, term_ids = extract_terms(batch["text"], model.terms)
        logits = (
            np.bincount(text_indices, model.weights[term_ids], batch.num_rows)
            + model.bias
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "score": sigmoid(logits)})
