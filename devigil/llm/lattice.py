"""Compute word probabilities under a unigram subword model, marginalized over all segmentations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from devigil.llm.arrays import get_string_buffers, lengths_to_offsets, concat_ranges

# Rank offset in the Zipf-Mandelbrot law, which flattens the distribution over the top ranks.
_RANK_SHIFT = 10


def read_vocabulary(model_file: str) -> tuple[list[bytes], np.ndarray]:
    """Load SentencePiece pieces as bytes, with a space marking word starts, and their natural log-probabilities.

    Unigram scores are used directly. BPE scores are ranks, which are converted to probabilities using Zipf's law.
    Every single byte is added as a fallback with the minimum probability, so that any word can be segmented.
    """
    model = SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    regular_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in regular_ids])
    if (scores == np.round(scores)).all():
        scores = -np.log(np.argsort(np.argsort(-scores, kind="stable")) + _RANK_SHIFT)
    piece_scores = {bytes([byte]): scores.min() for byte in range(256)}
    piece_scores |= {
        model.id_to_piece(piece_id).replace("▁", " ").encode(): score
        for piece_id, score in zip(regular_ids, scores)
    }
    scores = np.array(list(piece_scores.values()))
    return list(piece_scores), scores - np.logaddexp.reduce(scores)


@dataclass(frozen=True)
class PieceTrie:
    """A byte trie rooted at node 0. `steps[i]` encodes the transition to node i + 1 as 256 * parent + byte."""

    steps: np.ndarray
    piece_at: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> PieceTrie:
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        prefixes = {
            piece[:length] for piece in pieces for length in range(len(piece) + 1)
        }
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node for node, prefix in enumerate(sorted_prefixes)}
        transitions = [
            256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in sorted_prefixes[1:]
        ]
        return cls(
            np.array(transitions),
            np.array(
                [piece_ids.get(prefix, -1) for prefix in sorted_prefixes], np.int32
            ),
        )


class Lattice:
    """A segmentation lattice for a batch of words, where each piece occurrence is an edge between byte boundaries.

    Words are prefixed with a space. The forward and backward passes are vectorized across words, one byte per step.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, offsets = get_string_buffers(pc.binary_replace_slice(words, 0, 0, " "))
        lengths = np.diff(offsets)
        word_indices = np.repeat(np.arange(len(lengths)), lengths)
        positions = concat_ranges(0, lengths)
        starts, ends, piece_ids = _find_piece_occurrences(
            trie, data, lengths[word_indices] - positions
        )
        edge_order = np.argsort(
            positions[starts].astype(np.min_scalar_type(lengths.max())), kind="stable"
        )
        self._steps = [
            slice(*bounds)
            for bounds in pairwise(
                lengths_to_offsets(np.bincount(positions[starts])).tolist()
            )
        ]
        self._words = word_indices[starts[edge_order]]
        self._pieces = piece_ids[edge_order]
        # A word of n bytes has n + 1 lattice nodes.
        self._sources, self._targets = (
            starts[edge_order] + self._words,
            ends[edge_order] + self._words,
        )
        self._firsts = offsets[:-1] + np.arange(len(lengths))
        self._lasts = self._firsts + lengths

    def log_marginals(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the log-probability of each word, marginalized over its segmentations."""
        return self._forward(log_probabilities[self._pieces])[self._lasts]

    def expected_uses(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighted by `word_counts`, using the forward-backward algorithm."""
        weights = log_probabilities[self._pieces]
        forward = self._forward(weights)
        backward = self._sweep(
            weights, self._lasts, self._targets, self._sources, self._steps[::-1]
        )
        posteriors = np.exp(
            forward[self._sources]
            + weights
            + backward[self._targets]
            - forward[self._lasts][self._words]
        )
        return np.bincount(
            self._pieces, posteriors * word_counts[self._words], len(log_probabilities)
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        return self._sweep(
            weights, self._firsts, self._sources, self._targets, self._steps
        )

    def _sweep(
        self,
        weights: np.ndarray,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: list[slice],
    ) -> np.ndarray:
        log_scores = np.full(self._lasts[-1] + 1, -np.inf)
        log_scores[start_nodes] = 0
        for step in steps:
            np.logaddexp.at(
                log_scores, targets[step], log_scores[sources[step]] + weights[step]
            )
        return log_scores


def _find_piece_occurrences(
    trie: PieceTrie, data: np.ndarray, max_lengths: np.ndarray
) -> list[np.ndarray]:
    """Return the starts, ends and ids of all pieces in `data`. A match at offset i is at most `max_lengths[i]` bytes."""
    matches, length = [], 0
    starts = np.arange(len(data))
    nodes = np.zeros(len(data), np.int64)
    while len(starts):
        transitions = 256 * nodes + data[starts + length]
        length += 1
        indices = trie.steps.searchsorted(transitions)
        in_trie = trie.steps.take(indices, mode="clip") == transitions
        starts = starts[in_trie]
        nodes = indices[in_trie] + 1
        piece_ids = trie.piece_at[nodes]
        match_starts = starts[piece_ids >= 0]
        matches.append((match_starts, match_starts + length, piece_ids[piece_ids >= 0]))
        can_extend = max_lengths[starts] > length
        starts = starts[can_extend]
        nodes = nodes[can_extend]
    return [np.concatenate(column) for column in zip(*matches)]
