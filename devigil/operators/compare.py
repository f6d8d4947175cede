"""Table comparisons, each computed with a single aggregation instead of one join per direction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from devigil.functions.logic import equals


def compare_set_membership(first: DataFrame, last: DataFrame) -> DataFrame:
    """Label each distinct row of either table with its `membership`: `only_first`, `only_last` or `both`.

    The labels correspond to the two set differences and the intersection. The comparison is null-safe.
    """
    membership = (
        when(col("_right") == 0, "only_first")
        .when(col("_left") == 0, "only_last")
        .otherwise("both")
    )
    return _count_occurrences(first, last).select(
        *first.columns, membership.alias("membership")
    )


def diff_rows(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Return rows whose counts differ between the tables, with the side that has more and the difference."""
    count_diff = col("_left") - col("_right")
    side = when(count_diff > 0, "actual").otherwise("expected")
    mismatches = _count_occurrences(actual, expected).where(count_diff != 0)
    return mismatches.select(
        *actual.columns,
        side.alias("actual_or_expected"),
        F.abs(count_diff).alias("n_extra"),
    )


def count_field_changes(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """For rows matched by key, count the values per column that a merge would leave equal, fill, nullify or change."""

    def build_change_counts(name: str):
        old = col(f"stored.{name}")
        new = col(f"incoming.{name}")
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("n_pairs"),
            count_if(equals(old, new)).alias("n_equal"),
            count_if(equals(old, new, null_safe=True)).alias("n_equal_null_safe"),
            count_if(old.isNull() & new.isNotNull()).alias("n_filled"),
            count_if(old.isNotNull() & new.isNull()).alias("n_erased"),
            count_if(old != new).alias("n_changed"),
        )

    joined = existing.alias("stored").join(incoming.alias("incoming"), list(keys))
    return joined.agg(
        array(*map(build_change_counts, columns)).alias("tallies")
    ).select(inline("tallies"))


def _count_occurrences(left: DataFrame, right: DataFrame) -> DataFrame:
    combined = left.withColumn("_is_left", lit(True)).unionByName(
        right.withColumn("_is_left", lit(False))
    )
    is_left = col("_is_left")
    return combined.groupBy(*left.columns).agg(
        count_if(is_left).alias("_left"), count_if(~is_left).alias("_right")
    )
