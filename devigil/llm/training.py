"""Size-limited sampling and the Adam optimiser for training classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, octet_length, xxhash64

from devigil.llm.frames import select_texts
from devigil.operators.frames import create_literal_df
from devigil.storage.scratch import materialize


@dataclass(frozen=True)
class SampleLimits:
    """The maximum number of distinct texts and total bytes in a training sample."""

    texts: int = 20_000
    bytes: int = 96 * 2**20


def join_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join `label` on `doc_id`: the mean of the id's valid (0 or 1) labels, or null if it has none."""
    valid_labels = labels.select("doc_id", col("label").cast("double")).where(
        col("label").isin(0, 1)
    )
    return df.join(
        valid_labels.groupBy("doc_id").agg(avg("label").alias("label")),
        "doc_id",
        "left",
    )


def hash_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, and add the `text_hash` and `size` in bytes used for sampling."""
    return select_texts(documents).withColumns(
        {"text_hash": xxhash64("text"), "size": octet_length("text")}
    )


def sample_training_texts(
    documents: DataFrame, targets: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Return (`text_hash`, `text`, `label`) for the `targets` (`text_hash`, `size`, `label`) with the lowest hashes.

    Texts are deduplicated, with their labels averaged, and are never truncated. Sampling runs without the text
    column, so only the selected texts are shuffled.
    """
    labelled_df = targets.dropna(subset="label")
    distinct_df = materialize(
        labelled_df.groupBy("text_hash", "size").agg(avg("label").alias("label"))
    )
    # Hashes are uniform, so this pre-filter keeps enough rows while most tasks have none to return.
    fraction = min(1.0, (2 * limits.texts + 100) / max(distinct_df.count(), 1))
    candidates_df = (
        distinct_df.where(col("text_hash") / 2.0**64 + 0.5 <= fraction)
        .orderBy("text_hash")
        .limit(limits.texts)
    )
    labels_by_hash, remaining_bytes = {}, limits.bytes
    for text_hash, size, label in candidates_df.collect():
        if size <= remaining_bytes:
            labels_by_hash[text_hash], remaining_bytes = label, remaining_bytes - size
    selected_df = broadcast(
        create_literal_df(
            documents.sparkSession,
            labels_by_hash.items(),
            "text_hash long, label double",
        )
    )
    return (
        hash_texts(documents)
        .join(selected_df, "text_hash")
        .select("text_hash", "text", "label")
        .distinct()
    )


class Adam:
    """The Adam optimiser (Kingma and Ba). Updates the given arrays in place."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self._weights = weights
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }
        self._steps = 0

    def step(self, gradients: dict[str, np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            scale = np.sqrt(self._squares[name] / (1 - 0.99**self._steps)) + 1e-8
            self._weights[name] -= (
                learning_rate * self._means[name] / (1 - 0.9**self._steps) / scale
            )
