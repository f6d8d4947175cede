"""Spark expressions for bounded edit distance and its candidate filters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_get,
    call_function,
    concat,
    floor,
    get,
    least,
    lit,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from devigil.functions.lambdas import let

MAX_EDITS = 30


def build_index_keys(text: Column, length: Column, max_edits: int) -> Column:
    """Return keys for `max_edits` + 1 evenly sized segments of a text. `max_edits` edits leave at least one intact."""
    return array(
        *[
            _segment_key(text, length, max_edits, segment, 0)
            for segment in range(max_edits + 1)
        ]
    )


def build_probe_keys(text: Column, length: Column, max_edits: int) -> Column:
    """Return keys that match an indexed segment of every text of equal or shorter length within `max_edits`.

    The text's own index keys come first. For each length, only substrings near a segment's position need probing:
    some intact segment has no more edits than segments on either side of it (Li, Deng, Wang and Feng, VLDB 2011).
    """
    shifted_keys = [
        _segment_key(text, length - length_diff, max_edits, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment and (length_diff or shift)
    ]
    index_keys = build_index_keys(text, length, max_edits)
    return concat(index_keys, array(*shifted_keys)) if shifted_keys else index_keys


def _segment_key(
    text: Column, length: Column, max_edits: int, segment: int, shift: int
) -> Column:
    """Return the key for `segment` of a string of `length`, reading its characters from `text` offset by `shift`."""
    start, end = [
        floor(length.cast("long") * i / (max_edits + 1)).cast("int")
        for i in (segment, segment + 1)
    ]
    return xxhash64(
        length, lit(segment), substring(text, start + shift + 1, end - start)
    )


def bigram_parity_signature(text: Column) -> Column:
    """Return a 64-bit signature in which each character bigram flips one bit, so one edit flips at most four."""

    def build_signature(chars: Column) -> Column:
        bits = transform(chars, lambda char, i: F.hash(char, get(chars, i + 1)))
        one = lit(1).cast("long")
        return aggregate(
            bits,
            one - 1,
            lambda acc, bit: acc.bitwiseXOR(call_function("shiftleft", one, bit)),
        )

    return let(split(text, ""), build_signature)


def passes_parity_filter(
    left_signature: Column, right_signature: Column, max_edits: int
) -> Column:
    return bit_count(left_signature.bitwiseXOR(right_signature)) <= 4 * max_edits


def banded_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance between two non-empty texts, capped at `max_edits` + 1.

    Only 2 * `max_edits` + 1 diagonals of the DP matrix are needed. Each column of that band is encoded as two bit
    vectors, marking vertical deltas of +1 and -1, and a few word operations compute the next column
    (Myers 1999, with the diagonal band of Hyyrö 2003). The distance is tracked along the diagonal that ends in
    the last cell. It never decreases there, so updates stop once it exceeds `max_edits`.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(
            f"The band must fit into a machine word, which allows 0 to {MAX_EDITS} edits."
        )
    width = 2 * max_edits + 1
    band_mask = _long_literal(2**width - 1)
    padding_mask = _long_literal(2**max_edits - 1)

    def make_state(vert_pos: Column, vert_neg: Column, distance: Column) -> Column:
        return struct(
            vert_pos.alias("rises"),
            vert_neg.alias("falls"),
            distance.cast("int").alias("distance"),
        )

    def bitwise_nor(a: Column, b: Column) -> Column:
        return a.bitwiseOR(b).bitwiseXOR(band_mask)

    def compute_distance(rows: Column, columns: Column) -> Column:
        length_diff = size(rows) - size(columns)

        def compute_diag_zero(state: Column, match_mask: Column) -> Column:
            carry = (match_mask.bitwiseAND(state["rises"]) + state["rises"]).bitwiseXOR(
                state["rises"]
            )
            return (
                carry.bitwiseOR(match_mask)
                .bitwiseOR(state["falls"])
                .bitwiseAND(band_mask)
            )

        def advance_state(state: Column, diag_zero: Column) -> Column:
            horiz_pos = state["falls"].bitwiseOR(bitwise_nor(diag_zero, state["rises"]))
            horiz_neg = diag_zero.bitwiseAND(state["rises"])
            shifted = shiftright(diag_zero, 1)
            distance = (
                state["distance"] + 1 - bit_get(diag_zero, length_diff + max_edits)
            )
            return make_state(
                horiz_neg.bitwiseOR(bitwise_nor(shifted, horiz_pos)),
                shifted.bitwiseAND(horiz_pos),
                distance,
            )

        def process_column(state: Column, i: Column) -> Column:
            match_mask = sum(
                when(
                    get(rows, i + bit - max_edits) == columns[i], _long_literal(2**bit)
                ).otherwise(0)
                for bit in range(width)
            )
            diag_zero = let(match_mask, lambda bits: compute_diag_zero(state, bits))
            next_state = let(diag_zero, lambda bits: advance_state(state, bits))
            return when(state["distance"] > max_edits, state).otherwise(next_state)

        initial_state = make_state(
            band_mask.bitwiseXOR(padding_mask), padding_mask, F.abs(length_diff)
        )
        return aggregate(
            sequence(lit(0), size(columns) - 1), initial_state, process_column
        )["distance"]

    distance = let(
        split(left, ""),
        lambda rows: let(
            split(right, ""), lambda columns: compute_distance(rows, columns)
        ),
    )
    return least(distance, lit(max_edits + 1))


def _long_literal(value: int) -> Column:
    return lit(value).cast("long")
