"""Skew-safe operators for top-N selection, deduplication, ranking and sorting."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    monotonically_increasing_id,
    rand,
    shiftright,
    struct,
    when,
    xxhash64,
)

from devigil.functions.logic import is_false_or_null
from devigil.functions.patterns import literal_at_index
from devigil.operators.frames import get_hashable_columns
from devigil.storage.scratch import materialize

SortOrder = Sequence[Column | str]

# `monotonically_increasing_id` stores the row position within a partition in its lowest 33 bits.
_POSITION_BITS = 33

# At a few kilobytes per row, sorting a partition of this size takes a few hundred megabytes.
ROWS_PER_RANGE = 150_000

# A key is hot at about 1,000 rows or more. Any key outside the top 200 holds less than 0.5% of the rows.
_SAMPLED_SHARE = 0.01
_HOT_IN_SAMPLE = 10
_HOT_KEYS = 200


def get_top_n_per_group(
    df: DataFrame, groups: Sequence[str], order_by: SortOrder, n: int, rank_column: str
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1.

    Spark applies the limit in every map task before the shuffle (for `n` up to `windowGroupLimitThreshold`,
    1,000 by default), so even a heavily skewed group shuffles only `n` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
    return df.withColumn(rank_column, rank).where(col(rank_column) <= n)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `order_by` values. Nulls rank lowest."""
    return get_top_n_per_group(
        df, keys, [desc(name) for name in order_by], 1, "_recency"
    ).drop("_recency")


def get_latest_per_key_by_range(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, range-partitioned by the key. Intended for wide rows.

    `get_latest_per_key` sorts each task's entire input, which decompresses to many times its file size. This variant
    sorts only after repartitioning into ranges of about `ROWS_PER_RANGE` rows. Only hot keys are deduplicated
    beforehand; the sample that detects them affects partitioning, never the result.
    """
    hot_keys, row_count = _find_hot_keys(df, key)
    num_partitions = 1 + row_count // ROWS_PER_RANGE
    if num_partitions > 1 and hot_keys:
        is_hot = col(key).isin(hot_keys)
        df = df.where(is_false_or_null(is_hot)).unionByName(
            get_latest_per_key(df.where(is_hot), [key], order_by)
        )
    partitioned_df = df.repartitionByRange(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), key
    )
    return get_latest_per_key(partitioned_df, [key], order_by)


def _find_hot_keys(df: DataFrame, key: str) -> tuple[list, int]:
    """Return the hot keys found by sampling and the total row count, using a single scan."""
    sampled_df = df.select(when(rand(seed=0) < _SAMPLED_SHARE, col(key)).alias("key"))
    # Two rollup rows have a null key: the grand total, which sorts first, and the count of unsampled rows.
    counts = sampled_df.rollup("key").count().orderBy(desc("count")).take(_HOT_KEYS + 2)
    hot_keys = [
        value
        for value, count in counts
        if value is not None and count >= _HOT_IN_SAMPLE
    ]
    return hot_keys, counts[0]["count"] if counts else 0


def preview(
    df: DataFrame, order_by: SortOrder, n: int, number_column: str = "row_no"
) -> DataFrame:
    """Return the first `n` rows in the given order, numbered from 1. Each task keeps only its local top `n`."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(number_column, F.row_number().over(Window.orderBy(*order_by)))
    )


def number_rows(
    df: DataFrame, order_by: SortOrder, number_column: str
) -> tuple[DataFrame, int]:
    """Assign global row numbers from 1 in the given order, and return the result with its row count.

    The data is range-partitioned and sorted, so a row's number is its position in its partition plus the row
    count of all preceding partitions. The partitions are materialized first because Spark samples the range
    boundaries, which could otherwise differ between counting and numbering.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", _POSITION_BITS).cast("int")
    partition_sizes = dict(partitioned_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(i, 0)
            for i in range(max(partition_sizes, default=0) + 1)
        ),
    ]
    position = col("_place").bitwiseAND(2**_POSITION_BITS - 1)
    row_number = literal_at_index(offsets, partition_id, "bigint") + position + 1
    return (
        partitioned_df.withColumn(number_column, row_number).drop("_place"),
        offsets[-1],
    )


def rank_by_count(df: DataFrame, count_column: str, rank_column: str) -> DataFrame:
    """Rank rows by a count in descending order; ties share a rank.

    Only the distinct counts are sorted, and counts that sum to N have at most sqrt(2N) distinct values.
    """
    preceding_window = Window.orderBy(desc(count_column)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = (coalesce(F.sum("count").over(preceding_window), lit(0)) + 1).cast("int")
    ranks_df = (
        df.groupBy(count_column).count().select(count_column, rank.alias(rank_column))
    )
    return df.join(ranks_df, count_column).select(*df.columns, rank_column)


def concat_first_n_values(
    df: DataFrame,
    groups: Sequence[str],
    value_column: str,
    order_by: SortOrder,
    n: int,
    output_column: str,
    delimiter: str = ",",
) -> DataFrame:
    """Concatenate the first `n` values of each group in order. Groups are limited to `n` rows before aggregation."""
    top_n_df = get_top_n_per_group(df, groups, order_by, n, "_place")
    sorted_values = array_sort(collect_list(struct("_place", value_column)))[
        value_column
    ]
    return top_n_df.groupBy(*groups).agg(
        array_join(sorted_values.cast("array<string>"), delimiter).alias(output_column)
    )


def cluster(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cluster rows so that each output file holds one sorted key range, enabling data skipping.

    A row hash is appended to the partitioning keys so that a hot key can span multiple files.
    """
    if not keys:
        return df
    return df.repartitionByRange(
        *keys, xxhash64(*get_hashable_columns(df))
    ).sortWithinPartitions(*keys)
