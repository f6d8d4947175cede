"""Source freshness checks: the time since a source last received data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from devigil.functions.dates import literal, seconds_between


def freshness(
    df: DataFrame,
    timestamp_column: str,
    checked_at: datetime,
    group_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Return the latest value of `timestamp_column` and its age at `checked_at`, overall or per group.

    To check a folder by file modification time, pass `read_folder(...)` and `landed_at`; no files are opened.
    """
    latest_df = df.groupBy(*group_by).agg(
        F.max(timestamp_column).alias("max_loaded_at")
    )
    now = literal(checked_at)
    return latest_df.withColumns(
        {
            "snapshotted_at": now,
            "age_seconds": seconds_between(col("max_loaded_at"), now),
        }
    )


def with_freshness_status(
    freshness_df: DataFrame, warn_after: timedelta, error_after: timedelta
) -> DataFrame:
    """Add a `status` of `pass`, `warn` or `error`. A source without any data is an error."""
    age = col("age_seconds")
    status = when(age.isNull() | (age > error_after.total_seconds()), "error")
    return freshness_df.withColumn(
        "status",
        status.when(age > warn_after.total_seconds(), "warn").otherwise("pass"),
    )
