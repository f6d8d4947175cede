"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, md5, struct, unhex

from devigil.operators.joins import salted_join
from devigil.storage.scratch import materialize, materialize_with_cleanup

BROADCAST_BYTES = 64 * 2**20
_HASHED_ROW_BYTES = 96

Lookup = DataFrame | Callable[[], DataFrame]


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def text_key() -> Column:
    """Return a 128-bit digest of `text`, used as the join key because ids may be null or duplicated."""
    return unhex(md5(text_or_empty()))


def row_as_struct() -> Column:
    """Pack all columns into a `row` struct so that temporary column names cannot collide with the caller's."""
    return struct("*").alias("row")


def materialize_lookup(lookup: Lookup, payload_bytes: Column | int = 0) -> DataFrame:
    """Materialize a lookup table, adding a broadcast hint only if its estimated size is at most `BROADCAST_BYTES`.

    `payload_bytes` is the size of a row's strings and arrays. Larger tables use a shuffle join. If `lookup` is a
    callable, any intermediate tables it materializes are removed afterwards.
    """
    lookup_df, is_small = _materialize_and_check_size(lookup, payload_bytes)
    return broadcast(lookup_df) if is_small else lookup_df


def join_lookup(
    df: DataFrame,
    lookup: Lookup,
    keys: list[str],
    spread_by: list[str],
    how: str = "inner",
    payload_bytes: Column | int = 0,
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table, materialized as in `materialize_lookup`.

    If the lookup is too large to broadcast, hot keys are salted by the `spread_by` columns to spread them across tasks.
    """
    lookup_df, is_small = _materialize_and_check_size(lookup, payload_bytes)
    return (
        df.join(broadcast(lookup_df), keys, how)
        if is_small
        else salted_join(df, lookup_df, keys, how, spread_by)
    )


def _materialize_and_check_size(
    lookup: Lookup, payload_bytes: Column | int
) -> tuple[DataFrame, bool]:
    """Return the materialized lookup table and whether it is small enough to broadcast."""
    lookup_df = (
        materialize_with_cleanup(lookup) if callable(lookup) else materialize(lookup)
    )
    estimated_bytes = (
        lookup_df.agg(F.sum(lit(_HASHED_ROW_BYTES) + payload_bytes)).first()[0] or 0
    )
    return lookup_df, estimated_bytes <= BROADCAST_BYTES
