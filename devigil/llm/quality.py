"""A quality classifier with attention over all passages of a text, trained on document-level labels."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from devigil.llm.arrays import (
    get_string_buffers,
    to_binary_array,
    lengths_to_offsets,
    slice_batches,
)
from devigil.llm.attention import AttentionNetwork, fit_attention
from devigil.llm.frames import text_or_empty, select_texts
from devigil.llm.passages import N_FEATURES, extract_passage_features
from devigil.llm.tasks import map_batches, limit_arrow_batch_size, release_memory
from devigil.llm.training import (
    SampleLimits,
    hash_texts,
    sample_training_texts,
    join_labels,
)

MIN_QUALITY_SCORE = 0.3


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> AttentionNetwork:
    """Fit the quality model on a sample of the labelled documents, capped by `limits`.

    `labels` has the columns `doc_id` and `label`, where 1 means good quality. Null labels and null ids are ignored,
    and conflicting labels are averaged. If no document is labelled, the model scores every text 0.5.
    """
    sample = sample_training_texts(
        documents, join_labels(hash_texts(documents), labels), limits
    )
    bags = (
        map_batches(
            sample, _build_feature_bags, "text_hash long, label double, features binary"
        )
        .toArrow()
        .sort_by("text_hash")
    )
    data, offsets = get_string_buffers(bags["features"].combine_chunks())
    features = data.view(np.float32).reshape(-1, N_FEATURES)
    return fit_attention(
        features, np.diff(offsets) // (4 * N_FEATURES), bags["label"].to_numpy()
    )


def score_quality(documents: DataFrame, model: AttentionNetwork) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1 and the per-passage `attention` weights for each input row.

    The score depends only on the row's full text. A null or empty text is scored as one empty passage.
    Rows with a null or duplicate id are scored like any other.
    """
    schema = "doc_id long, score double, attention array<float>"
    return map_batches(select_texts(documents), partial(_score_batches, model), schema)


def drop_low_quality(
    documents: DataFrame, model: AttentionNetwork, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Keep the rows whose `score_quality` score is at least `min_score`, leaving their columns unchanged."""
    limit_arrow_batch_size(documents.sparkSession)
    return documents.where(_score(text_or_empty(), model) >= min_score)


def _score(text: Column, model: AttentionNetwork) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        chunks = slice_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        model.apply(*extract_passage_features(chunk["text"])).scores
                        for chunk in chunks
                    ),
                ]
            )
        )

    def score_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(score_batch, batches)
        release_memory()

    return arrow_udf(score_partition, "double")(text)


def _build_feature_bags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        features, n_passages = extract_passage_features(batch["text"])
        serialized_features = to_binary_array(
            features.ravel(), lengths_to_offsets(n_passages) * N_FEATURES
        )
        yield batch.select(["text_hash", "label"]).append_column(
            "features", serialized_features
        )


def _score_batches(
    model: AttentionNetwork, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        features, n_passages = extract_passage_features(batch["text"])
        result = model.apply(features, n_passages)
        attention = pa.ListArray.from_arrays(
            lengths_to_offsets(n_passages), result.attention.astype(np.float32)
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "score": result.scores, "attention": attention}
        )
