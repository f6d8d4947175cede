"""Bin-pack tokenized documents into training sequences, splitting only those that exceed the sequence length."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from devigil.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from devigil.llm.bin_search import best_fit_decreasing, improve_by_swaps
from devigil.llm.frames import select_texts
from devigil.llm.tasks import map_batches, map_groups, release_memory
from devigil.llm.token_ids import WordwiseTokenizer, validate_wordwise_tokenizer
from devigil.storage.scratch import materialize

PIECES_PER_GROUP = 50_000

# Tokenization uses roughly 30x the text size in memory, in addition to the vocabulary.
_TOKENIZE_BATCH_BYTES = 2**20

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_PLACEMENT_SCHEMA = (
    "piece_id long, length long, sequence_id long, offset long, fill long"
)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Tokenize the documents and pack all their tokens into sequences of at most `capacity` tokens.

    Documents are encoded with the byte-level BPE in `tokenizer_file` and end with `end_id`. Oversized ones are split
    into pieces of `capacity` tokens; the first may be shorter. Returns one row per piece: `doc_id`, zero-based `piece`,
    `start` in the document, `length`, `token_ids` (32-bit little-endian), `sequence_id` and `offset` in the sequence.

    Short pieces are hash-partitioned into groups of about `pieces_per_group`, without their tokens. Each group is packed
    with best-fit decreasing and improved by swaps. Underfull sequences are then repartitioned to swap across groups.

    A null or empty text yields only the end id. Rows with a null or duplicate id are packed as separate documents.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    validate_wordwise_tokenizer(definition)
    tokenized = map_batches(
        select_texts(documents),
        partial(_pieces, definition, capacity, end_id),
        _PIECE_SCHEMA,
    )
    pieces = materialize(
        tokenized.withColumn("piece_id", monotonically_increasing_id())
    )

    def pack_groups(df: DataFrame, partition_key: str) -> DataFrame:
        group_id = pmod(
            xxhash64(partition_key, lit(partition_key)),
            lit(max(1, ceil(df.count() / pieces_per_group))),
        )
        return map_groups(
            df.withColumn("group", group_id).groupBy("group"),
            lambda group: _pack_group(group, capacity),
            _PLACEMENT_SCHEMA,
        )

    short_pieces = pieces.where(col("length") < capacity)
    initial_placements = materialize(
        pack_groups(short_pieces.select("piece_id", "length"), "piece_id")
    )
    is_underfull = col("fill") < capacity
    placements = initial_placements.where(~is_underfull).unionByName(
        pack_groups(initial_placements.where(is_underfull), "sequence_id")
    )
    packed_pieces = short_pieces.join(
        placements.select("piece_id", "sequence_id", "offset"), "piece_id"
    )
    full_piece_columns = {"sequence_id": col("piece_id"), "offset": lit(0).cast("long")}
    return packed_pieces.unionByName(
        pieces.where(col("length") == capacity).withColumns(full_piece_columns)
    ).drop("piece_id")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output to one row per sequence: `token_ids` and per-piece `offsets` and `doc_ids`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate(
                "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            col("parts.offset").alias("offsets"),
            col("parts.doc_id").alias("doc_ids"),
        )
    )


def _pieces(
    definition: str, capacity: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = WordwiseTokenizer(definition)
    for batch in slice_batches(batches, size=_TOKENIZE_BATCH_BYTES):
        release_memory()
        token_ids, offsets = tokenizer.encode(batch["text"])
        n_tokens = np.diff(offsets) + 1
        n_pieces = -(-n_tokens // capacity)
        doc_indices = np.repeat(np.arange(batch.num_rows), n_pieces)
        piece_indices = concat_ranges(0, n_pieces)
        ends = (
            n_tokens[doc_indices]
            - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
        )
        lengths = np.minimum(ends, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "token_ids": to_binary_array(
                    np.insert(token_ids, offsets[1:], end_id),
                    lengths_to_offsets(lengths),
                ),
            }
        )


def _pack_group(pieces: pa.Table, capacity: int) -> pa.Table:
    """Pack a group, starting from its existing sequences if any. Each sequence uses its first piece's id."""
    pieces = pieces.sort_by("piece_id")
    sizes = pieces["length"].to_pylist()
    if "sequence_id" in pieces.column_names:
        sequences: dict[int, list[int]] = {}
        for item, sequence_id in enumerate(pieces["sequence_id"].to_pylist()):
            sequences.setdefault(sequence_id, []).append(item)
        bins = list(sequences.values())
    else:
        bins = best_fit_decreasing(sizes, capacity)
    bins = improve_by_swaps(bins, sizes, capacity)

    packed_pieces = pieces.select(["piece_id", "length"]).take(
        [item for items in bins for item in items]
    )
    pieces_per_bin = np.array([len(items) for items in bins])
    bin_offsets = lengths_to_offsets(pieces_per_bin)
    token_offsets = lengths_to_offsets(packed_pieces["length"].to_numpy())
    first_piece_indices = np.repeat(bin_offsets[:-1], pieces_per_bin)
    return pa.table(
        {
            "piece_id": packed_pieces["piece_id"],
            "length": packed_pieces["length"],
            "sequence_id": packed_pieces["piece_id"].take(first_piece_indices),
            "offset": token_offsets[:-1] - token_offsets[first_piece_indices],
            "fill": np.repeat(np.diff(token_offsets[bin_offsets]), pieces_per_bin),
        }
    )
