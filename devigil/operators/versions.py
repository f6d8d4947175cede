"""Derive SCD Type 2 validity intervals from a state log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    hour,
    isnotnull,
    lag,
    lead,
    struct,
    unix_date,
    when,
)


def build_versions_from_log(
    log_df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Convert a log with at most one row per key and timestamp into versions with `valid_from` and `valid_to`.

    A row starts a version if it is the first for its key or differs from the previous row in a tracked column.
    `previous` holds the tracked columns of the previous version.

    A key may have any number of rows, so they are first compared within hourly buckets to limit skew. Only the
    first and last version of each bucket are then compared across buckets.
    """
    state = struct(*tracked_columns)
    valid_from = col("valid_from")
    valid_to = col("valid_to")
    is_version_start = ~state.eqNullSafe(col("previous"))
    window = Window.partitionBy(*keys, "_hour").orderBy(valid_from)
    hourly_df = (
        log_df.withColumnRenamed(time_column, "valid_from")
        .withColumn("_hour", unix_date(valid_from.cast("date")) * 24 + hour(valid_from))
        .withColumn("previous", lag(state).over(window))
        .where(is_version_start)
        .withColumn("valid_to", lead(valid_from).over(window))
    )
    # A bucket's first row may just continue the previous version, which then ends at the next version start.
    next_version_start = when(is_version_start, valid_from).otherwise(valid_to)
    return (
        hourly_df.withColumn(
            "_hour", when(isnotnull("previous") & valid_to.isNotNull(), col("_hour"))
        )
        .withColumn("previous", coalesce("previous", lag(state).over(window)))
        .where(next_version_start.isNotNull())
        .withColumn(
            "valid_to", coalesce(valid_to, lead(next_version_start).over(window))
        )
        .where(is_version_start)
        .drop("_hour")
    )
