"""Joins that handle skewed keys.

No broadcast hints are used; Spark broadcasts a small side automatically. `salted_join` salts hot keys explicitly.
The other helpers rely on AQE skew handling, which only applies if no other operator depends on the join's shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    equal_null,
    explode,
    expr,
    isnull,
    lead,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from devigil.functions.logic import all_of, to_predicate
from devigil.operators.frames import get_hashable_columns

# Any key ranked beyond this limit accounts for less than 0.5% of the rows.
_MAX_HOT_KEYS = 200

# Salts are hash-partitioned, so an even distribution requires several per partition.
_SALTS_PER_PARTITION = 8


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Rebalance a DataFrame grouped by the join key so that the join does not reuse its partitioning."""
    return df.hint("rebalance")


def matching(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` that match `lookup` on `keys`, using a null-safe semi join.

    A null-safe join shuffles on its own derived keys, so the result can safely be grouped by the same columns.
    """
    lookup_keys = lookup.select(
        *[col(name).alias(f"_wanted_{name}") for name in keys]
    ).distinct()
    return df.join(
        lookup_keys,
        all_of(equal_null(name, f"_wanted_{name}") for name in keys),
        "left_semi",
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    condition: Column | None = None,
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join on `keys`, salting hot keys to avoid skew.

    Left rows with hot keys, including null, are distributed across partitions by a hash of `spread_by`, and the few
    matching right rows are replicated for every salt. Key frequencies come from `left`, or from `counted_in` if that
    is cheaper to scan. They affect only the partitioning, never the result. If `right` is small enough to broadcast,
    `left` is not shuffled and the count is skipped.
    """
    if _is_broadcastable(right):
        return _join_on_keys(left, right, keys, how, condition)
    n_salts = _SALTS_PER_PARTITION * int(
        left.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_hash = xxhash64(
        *[col(name).try_cast(left.schema[name].dataType) for name in keys]
    )
    key_counts = (
        (left if counted_in is None else counted_in)
        .groupBy(key_hash.alias("key"))
        .count()
    )
    hot_keys = [
        row.key
        for row in key_counts.where(col("count") > 4 * n_salts)
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS)
    ]
    is_hot = (
        expr(f"_key IN ({', '.join(f'{value}L' for value in hot_keys)})")
        if hot_keys
        else lit(False)
    )
    row_salt = when(is_hot, pmod(F.hash(*spread_by), lit(n_salts))).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))

    replicated_right = (
        right.withColumn("_key", key_hash).withColumn("_salt", all_salts).drop("_key")
    )
    salted_left = (
        left.withColumn("_key", key_hash).withColumn("_salt", row_salt).drop("_key")
    )
    return _join_on_keys(
        salted_left, replicated_right, [*keys, "_salt"], how, condition
    ).drop("_salt")


def join_as_of(
    df: DataFrame,
    snapshots: DataFrame,
    keys: Sequence[str],
    moment: str,
    since: str,
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Join each row to the latest snapshot for its key whose `since` is at or before the row's `moment`.

    Unmatched rows get nulls, and snapshots are deduplicated. Each snapshot is assigned a validity interval, which
    makes this a `salted_join` with at most one match per row and avoids a window over `df`.
    Intended for periodic extracts with few snapshots per key.
    """
    valid_to = lead(since).over(Window.partitionBy(*keys).orderBy(since))
    intervals = (
        snapshots.dropna(subset=[*keys, since])
        .distinct()
        .withColumn("_until", valid_to)
    )
    in_interval = (col(since) <= col(moment)) & (
        isnull("_until") | (col(moment) < col("_until"))
    )
    return salted_join(
        df, intervals, keys, "left", get_hashable_columns(df), in_interval, counted_in
    ).drop("_until")


def _is_broadcastable(df: DataFrame) -> bool:
    """Whether the size that `explain("cost")` shows is within `spark.sql.autoBroadcastJoinThreshold`."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    key_aliases = {name: f"_partner_{name}" for name in keys}
    keys_match = all_of(col(name) == col(alias) for name, alias in key_aliases.items())
    return left.join(
        right.withColumnsRenamed(key_aliases), keys_match & to_predicate(condition), how
    ).drop(*key_aliases.values())
