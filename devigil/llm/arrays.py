"""Vectorised steps on the Arrow batches of one task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 * 2**20


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into about `size` bytes of a column, which bounds the arrays made from them."""
    for batch in batches:
        if batch.num_rows:
            ends = np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
            cuts = np.flatnonzero(np.diff(ends // size)) + 1
            for start, end in pairwise([0, *cuts.tolist(), batch.num_rows]):
                yield batch.slice(start, end - start)


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings in a row, and the n + 1 offsets that delimit them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of an array between consecutive offsets, each as one binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says, all in one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_non_empty(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The non-empty strings of all lists in order, and for each the number of its list."""
    items = lists.flatten()
    filled = pc.greater(pc.binary_length(items), 0)
    return items.filter(filled), pc.list_parent_indices(lists).filter(filled).to_numpy()


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words between ASCII white space with A-Z lower-cased, and for each the number of its text."""
    return flatten_non_empty(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string. Every distinct one is hashed once."""
    encoded = strings.cast(pa.binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit values. The shifts and factors are those of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Given the smallest member of each element's set, the same after uniting the sets of each left and right."""
    roots = roots.copy()
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((above := roots[roots]) != roots).any():
            roots = above
    return roots
