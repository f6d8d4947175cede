"""Group totals and shares, computed by aggregation because a window would send each group through a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from devigil.operators.joins import prepare_lookup


def with_total(
    df: DataFrame,
    value_column: str,
    total_column: str,
    groups: Sequence[str] = (),
    among: DataFrame | None = None,
) -> DataFrame:
    """Add the group total of `value_column`, or the grand total if `groups` is empty. Group keys must be non-null.

    If `df` is a subset of the rows to sum, pass the full dataset as `among`.
    """
    totals_df = (
        (df if among is None else among)
        .groupBy(*groups)
        .agg(F.sum(value_column).alias(total_column))
    )
    if not groups:
        return df.withColumn(total_column, totals_df.scalar())
    return df.join(prepare_lookup(totals_df), list(groups)).select(
        *df.columns, total_column
    )


def with_share(
    df: DataFrame,
    value_column: str,
    groups: Sequence[str] = (),
    among: DataFrame | None = None,
) -> DataFrame:
    """Add a `share` column: `value_column` as a fraction of the total computed by `with_total`."""
    return with_total(df, value_column, "share", groups, among).withColumn(
        "share", try_divide(value_column, "share")
    )
