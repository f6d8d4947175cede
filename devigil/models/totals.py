"""Incremental summaries of the raw table and the narrow projections used to refresh them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from devigil.models.reports import (
    DEATH,
    INJURY,
    RECENCY_COLUMNS,
    REPORT_KEY,
    coalesce_unknown,
    product_code,
    with_file_row,
)
from devigil.operators.summaries import IncrementalSummary

PRODUCT_TOTALS = IncrementalSummary(
    "product_totals",
    keys=[REPORT_KEY],
    latest_by=RECENCY_COLUMNS,
    groups=["product_code", "event_type"],
    count_column="n_events",
    maxima={"last_loaded_at": "loaded_at"},
)

# Reports without a listing also form a group, since an amendment can remove a report's listing.
LISTING_TOTALS = IncrementalSummary(
    "listing_totals",
    keys=[REPORT_KEY],
    latest_by=RECENCY_COLUMNS,
    groups=["listing_id"],
    count_column="n_events",
    sums={
        "n_deaths": f"bigint(event_type = '{DEATH}')",
        "n_injuries": f"bigint(event_type = '{INJURY}')",
    },
    maxima={"last_loaded_at": "loaded_at"},
)


def build_product_totals_input(raw: DataFrame) -> DataFrame:
    """Build the input rows for `PRODUCT_TOTALS`."""
    return _drop_null_keys(raw).select(
        REPORT_KEY,
        *RECENCY_COLUMNS,
        product_code(),
        coalesce_unknown("event_type").alias("event_type"),
    )


def build_listing_totals_input(raw: DataFrame) -> DataFrame:
    """Build the input rows for `LISTING_TOTALS`."""
    return _drop_null_keys(raw).select(
        REPORT_KEY, *RECENCY_COLUMNS, "listing_id", "event_type"
    )


def _drop_null_keys(raw: DataFrame) -> DataFrame:
    return with_file_row(raw).where(isnotnull(REPORT_KEY))
