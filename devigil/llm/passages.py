"""Split texts into passages and extract language-agnostic features for each passage."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from devigil.llm.arrays import (
    get_string_buffers,
    flatten_non_empty,
    lengths_to_offsets,
    concat_ranges,
    sorted_distinct,
)

PASSAGE_WORDS = 48

# Each punctuation mark has its own class. Class 0 holds the control characters.
_BYTE_CLASSES = [
    *(
        symbols.encode()
        for symbols in (ascii_lowercase, ascii_uppercase, digits, *punctuation)
    ),
    bytes(range(0x80, 0xC0)),
    bytes(range(0xC0, 0x100)),
]
_BYTE_TO_CLASS = np.uint8(
    [
        sum(n for n, members in enumerate(_BYTE_CLASSES, 1) if byte in members)
        for byte in range(256)
    ]
)
_N_CLASSES = len(_BYTE_CLASSES) + 1
_LONG_WORD_LENGTH = 16
N_FEATURES = _N_CLASSES + _LONG_WORD_LENGTH + 5


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Each text is split evenly into passages of at most `PASSAGE_WORDS` words; a text without words yields one empty
    passage. The features are the relative frequencies of byte classes, word lengths, line starts, repeated words and
    repeated bigrams, plus the passage length. A square-root transform amplifies rare features such as stray punctuation.
    """
    lines, line_to_text = flatten_non_empty(pc.split_pattern(texts, "\n"))
    words, word_to_line = flatten_non_empty(pc.ascii_split_whitespace(lines))
    word_to_text = line_to_text[word_to_line]
    n_words = np.bincount(word_to_text, minlength=len(texts))
    n_passages = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    word_to_passage = (
        lengths_to_offsets(n_passages)[word_to_text]
        + concat_ranges(0, n_words) * n_passages[word_to_text] // n_words[word_to_text]
    )
    total_passages = n_passages.sum()

    def compute_frequencies(
        passage_ids: np.ndarray, bins: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            passage_ids * n_bins + bins, minlength=total_passages * n_bins
        ).reshape(total_passages, n_bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    def count_duplicates(values: np.ndarray) -> np.ndarray:
        distinct_to_passage = sorted_distinct(word_to_passage << 32 | values) >> 32
        return passage_lengths - np.bincount(
            distinct_to_passage, minlength=total_passages
        )

    data, offsets = get_string_buffers(words)
    word_sizes = np.diff(offsets)
    passage_lengths = np.bincount(word_to_passage, minlength=total_passages)
    word_ids = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    prev_word_ids = np.where(
        np.diff(word_to_passage, prepend=-1) > 0, -1, np.roll(word_ids, 1)
    )
    bigram_ids = (
        pa.array(word_ids << 32 | prev_word_ids + 1)
        .dictionary_encode()
        .indices.to_numpy()
    )
    word_counts = [
        np.bincount(
            word_to_passage[np.diff(word_to_line, prepend=-1) > 0],
            minlength=total_passages,
        ),
        np.bincount(
            word_to_passage[word_ids == prev_word_ids], minlength=total_passages
        ),
        count_duplicates(word_ids),
        count_duplicates(bigram_ids),
    ]
    features = [
        compute_frequencies(
            np.repeat(word_to_passage, word_sizes), _BYTE_TO_CLASS[data], _N_CLASSES
        ),
        compute_frequencies(
            word_to_passage,
            np.minimum(word_sizes, _LONG_WORD_LENGTH) - 1,
            _LONG_WORD_LENGTH,
        ),
        np.column_stack(word_counts) / np.maximum(passage_lengths, 1)[:, None],
        passage_lengths[:, None] / PASSAGE_WORDS,
    ]
    return np.sqrt(np.hstack(features)).astype(np.float32), n_passages
