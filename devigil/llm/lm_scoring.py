"""Score texts by their marginal likelihood over all subword segmentations (Kudo, ACL 2018).

Texts are split on ASCII whitespace, A-Z are lowercased, and an end token is appended. Pieces never cross word
boundaries, so a text's lattice is the concatenation of its word lattices and each distinct word is scored only once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from devigil.llm.arrays import split_lowercase_words, lengths_to_offsets, slice_batches
from devigil.llm.frames import select_texts
from devigil.llm.lattice import Lattice, PieceTrie, read_vocabulary
from devigil.llm.tasks import map_batches
from devigil.operators.joins import salted_join
from devigil.storage.scratch import materialize

FREQUENT_WORDS = 300_000

_FREQUENT_WORD_BYTES = 64
_COUNTING_BYTES = 16 * 2**20
_LATTICE_BYTES = 2**17

# Weight of the original vocabulary scores as a prior, expressed as a number of training pieces.
_VOCABULARY_WEIGHT = 10_000


@dataclass(frozen=True)
class LanguageModel:
    """A unigram model: natural log-probabilities per piece and materialized training `word_counts` (`word`, `count`)."""

    trie: PieceTrie
    log_probabilities: np.ndarray
    word_counts: DataFrame
    n_texts: int
    n_words: int
    n_distinct_words: int

    @property
    def n_tokens(self) -> int:
        return self.n_words + self.n_texts

    @property
    def end_probability(self) -> float:
        """The probability that the next token is the end token."""
        return (self.n_texts + 1) / (self.n_tokens + 2)


def fit_language_model(
    training_docs: DataFrame, vocabulary_file: str, adaptation_steps: int = 1
) -> LanguageModel:
    """Count the words in the training documents and adapt the scores of a SentencePiece vocabulary to them.

    Each EM step sets a piece's probability to its expected relative frequency over all segmentations, smoothed with
    its original score. The pieces are fixed, and zero steps leave their scores unchanged. Duplicate rows all count.
    """
    pieces, prior_log_probabilities = read_vocabulary(vocabulary_file)
    trie = PieceTrie.of(pieces)
    partial_counts = map_batches(
        select_texts(training_docs).select("text"),
        _count_words,
        "word string, count long",
    )
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_words, n_distinct_words = word_counts.agg(F.sum("count"), count("*")).first()

    log_probabilities = prior_log_probabilities
    for _ in range(adaptation_steps):
        piece_counts = map_batches(
            word_counts,
            partial(_compute_expected_piece_counts, trie, log_probabilities),
            "piece long, uses double",
        )
        piece_counts = (
            piece_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        )
        smoothed_counts = _VOCABULARY_WEIGHT * np.exp(prior_log_probabilities)
        smoothed_counts[piece_counts["piece"].to_numpy()] += piece_counts[
            "uses"
        ].to_numpy()
        log_probabilities = np.log(smoothed_counts / smoothed_counts.sum())
    return LanguageModel(
        trie,
        log_probabilities,
        word_counts,
        training_docs.count(),
        n_words or 0,
        n_distinct_words,
    )


def score_texts(
    documents: DataFrame,
    model: LanguageModel,
    max_broadcast_words: int = FREQUENT_WORDS,
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` and `score` for each input row.

    `score` is the log10 marginal probability of the text. `base_score` is a baseline: the sum over tokens of
    log10((c + 1) / (N + V + 1)), where c is the token's count among N training tokens and V is the vocabulary size.

    Up to `max_broadcast_words` word counts are broadcast to keep hot keys out of the join that looks up the rest; the
    limit does not affect the result. Hot keys too long to broadcast are salted in that join. A null or empty text is
    scored as just the end token. Rows with a null or duplicate id are scored normally.
    """
    frequent_words = documents.sparkSession.sparkContext.broadcast(
        _get_frequent_words(model, max_broadcast_words)
    )
    schema = "doc_id long, n_words long, n_known long, log_counts double, log_marginal double, rare array<string>"
    partial_scores = map_batches(
        select_texts(documents),
        partial(
            _compute_partial_scores, model.trie, model.log_probabilities, frequent_words
        ),
        schema,
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )
    rare_words = partial_scores.select("row", explode("rare").alias("word"))
    long_words = rare_words.where(octet_length("word") > _FREQUENT_WORD_BYTES)
    rare_word_stats = (
        salted_join(
            rare_words,
            model.word_counts,
            ["word"],
            "inner",
            ["row"],
            counted_in=long_words,
        )
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"),
            F.sum(F.log10(col("count") + 1)).alias("rare_log_counts"),
        )
    )
    n_tokens = col("n_words") + 1
    end_token_seen = min(model.n_texts, 1)
    log_normalizer = log10(model.n_tokens + model.n_distinct_words + end_token_seen + 1)
    log_counts = (
        col("log_counts") + zeroifnull("rare_log_counts") + log10(model.n_texts + 1)
    )
    length_log_probability = col("n_words") * log10(1 - model.end_probability) + log10(
        model.end_probability
    )
    return partial_scores.join(rare_word_stats, "row", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (col("n_known") + zeroifnull("n_rare") + end_token_seen).alias("n_known"),
        (log_counts - n_tokens * log_normalizer).alias("base_score"),
        (col("log_marginal") / log(10) + length_log_probability).alias("score"),
    )


def _get_frequent_words(model: LanguageModel, limit: int) -> pa.Table:
    """Return up to `limit` of the most frequent short words, with their `count` and `log_marginal`."""
    short_words = model.word_counts.where(octet_length("word") <= _FREQUENT_WORD_BYTES)
    # Safe to collect: counts that sum to N have at most sqrt(2N) distinct values.
    histogram = (
        short_words.groupBy("count")
        .agg(count("*").alias("n_words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    exceeds_limit = np.cumsum(histogram["n_words"].to_numpy()) > limit
    frequent_words = short_words.where(
        col("count") > int(histogram["count"].to_numpy()[exceeds_limit].max(initial=0))
    )
    add_marginals = partial(_add_log_marginals, model.trie, model.log_probabilities)
    scored_words = map_batches(
        frequent_words, add_marginals, "word string, count long, log_marginal double"
    )
    return scored_words.toArrow().combine_chunks()


def _compute_log_marginals(
    trie: PieceTrie, log_probabilities: np.ndarray, words: pa.Array
) -> np.ndarray:
    chunks = slice_batches([pa.record_batch({"word": words})], "word", _LATTICE_BYTES)
    return np.concatenate(
        [
            [],
            *(
                Lattice(trie, chunk["word"]).log_marginals(log_probabilities)
                for chunk in chunks
            ),
        ]
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, size=_COUNTING_BYTES):
        counts = pc.value_counts(
            pa.chunked_array(
                [
                    split_lowercase_words(chunk["text"])[0]
                    for chunk in slice_batches([batch])
                ]
            )
        )
        yield pa.record_batch(
            {"word": counts.field("values"), "count": counts.field("counts")}
        )


def _compute_expected_piece_counts(
    trie: PieceTrie, log_probabilities: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    piece_counts = np.zeros(len(log_probabilities))
    for batch in slice_batches(batches, "word", _LATTICE_BYTES):
        piece_counts += Lattice(trie, batch["word"]).expected_uses(
            log_probabilities, batch["count"].to_numpy()
        )
    yield pa.record_batch(
        {"piece": np.flatnonzero(piece_counts), "uses": piece_counts[piece_counts > 0]}
    )


def _add_log_marginals(
    trie: PieceTrie, log_probabilities: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "log_marginal",
            pa.array(_compute_log_marginals(trie, log_probabilities, batch["word"])),
        )


def _compute_partial_scores(
    trie: PieceTrie,
    log_probabilities: np.ndarray,
    frequent: Broadcast,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each text's full lattice score, partial sums over its frequent words, and a list of its remaining words."""
    # Append a sentinel entry (index -1) for words missing from the broadcast table.
    log_counts = np.append(np.log10(frequent.value["count"].to_numpy() + 1), 0)
    cached_log_marginals = np.append(frequent.value["log_marginal"].to_numpy(), 0)
    for batch in slice_batches(batches, size=_COUNTING_BYTES // 2):
        words, text_indices = split_lowercase_words(batch["text"])
        encoded = words.dictionary_encode()
        lookup_indices = (
            pc.index_in(encoded.dictionary, frequent.value["word"])
            .fill_null(-1)
            .to_numpy()
        )
        log_marginals = cached_log_marginals[lookup_indices]
        log_marginals[lookup_indices < 0] = _compute_log_marginals(
            trie, log_probabilities, encoded.dictionary.filter(lookup_indices < 0)
        )
        word_indices = encoded.indices.to_numpy()
        is_rare = lookup_indices[word_indices] < 0
        n_words, n_rare = (
            np.bincount(indices, minlength=batch.num_rows)
            for indices in (text_indices, text_indices[is_rare])
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": n_words,
                "n_known": n_words - n_rare,
                "log_counts": np.bincount(
                    text_indices,
                    log_counts[lookup_indices][word_indices],
                    batch.num_rows,
                ).astype(float),
                "log_marginal": np.bincount(
                    text_indices, log_marginals[word_indices], batch.num_rows
                ).astype(float),
                "rare": pa.ListArray.from_arrays(
                    lengths_to_offsets(n_rare), words.filter(is_rare)
                ),
            }
        )
