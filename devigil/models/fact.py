"""The fact table: one row per report, with foreign keys to the four dimensions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from devigil.functions.dates import to_date_key
from devigil.models.dimensions import (
    DIM_DATES,
    DIM_DEVICES,
    DIMENSIONS,
    DIM_EVENT_TYPES,
    DIM_MANUFACTURERS,
    Calendar,
    Dimension,
)
from devigil.models.reports import RECENCY_COLUMNS, with_file_row
from devigil.models.staging import normalize_events
from devigil.operators.incremental import KeepLatest
from devigil.operators.joins import prepare_lookup, salted_join
from devigil.operators.ranking import get_latest_per_key
from devigil.storage.scratch import materialize

FACT_TABLE = "fct_adverse_events"
FACT_COLUMNS = (
    "event_key",
    *[dimension.key for dimension in DIMENSIONS],
    "patient_problems",
    "product_problems",
    "loaded_at",
)

# Each fact row stores its lineage columns, so an older version can never overwrite a newer one.
FACT_UPSERT_STRATEGY = KeepLatest(["event_key"], RECENCY_COLUMNS)

# Dashboards filter by date, so clustering on the date key enables file skipping.
FACT_CLUSTER_COLUMNS = (DIM_DATES.key,)


def fact_rows(
    staged: DataFrame,
    calendar: Calendar,
    lookups: Mapping[Dimension, DataFrame] | None = None,
) -> DataFrame:
    """Build a fact row for each staged row with an event key; `FACT_UPSERT_STRATEGY` keeps the latest per report.

    A dimension built from the same staged rows contains all their natural keys, so its foreign key is computed
    without a join. A previously stored dimension may be missing some: pass it in `lookups`, and unmatched rows
    get a null foreign key.
    """
    day = col("date_received")
    keys = {
        dimension.key: dimension.hashed_key()
        for dimension in (DIM_DEVICES, DIM_MANUFACTURERS, DIM_EVENT_TYPES)
    }
    keys[DIM_DATES.key] = when(calendar.covers(day), to_date_key(day))
    fact_df = (
        normalize_events(staged)
        .where(isnotnull("event_key"))
        .withColumns({**keys, "full_date": day})
    )
    fact_df = with_file_row(fact_df)
    if lookups:
        join_keys = dict.fromkeys(
            name for dimension in lookups for name in dimension.members
        )
        latest_df = get_latest_per_key(
            fact_df.select(*FACT_COLUMNS, *RECENCY_COLUMNS[1:], *join_keys),
            ["event_key"],
            RECENCY_COLUMNS,
        )
        fact_df = latest_df = materialize(latest_df)
        for dimension, dimension_df in lookups.items():
            lookup_df = dimension_df.select(dimension.key, *dimension.members)
            fact_df = salted_join(
                fact_df.drop(dimension.key),
                lookup_df,
                dimension.members,
                "left",
                ["event_key"],
                None,
                latest_df,
            )
    return fact_df.select(*FACT_COLUMNS, *RECENCY_COLUMNS[1:])


def join_dimensions(
    fact_df: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Denormalize the fact table for dashboards by joining all four dimensions.

    Devices whose natural key columns concatenate to the same string share a surrogate key. To avoid duplicating
    events, the join also matches on manufacturer and keeps one device per key and manufacturer.
    """
    device_keys = [DIM_DEVICES.key, "manufacturer_name"]
    return (
        fact_df.join(
            dimensions[DIM_DATES].withColumnRenamed("full_date", "date_received"),
            DIM_DATES.key,
            "left",
        )
        .join(dimensions[DIM_EVENT_TYPES], DIM_EVENT_TYPES.key, "left")
        .join(dimensions[DIM_MANUFACTURERS], DIM_MANUFACTURERS.key, "left")
        .join(
            prepare_lookup(
                get_latest_per_key(dimensions[DIM_DEVICES], device_keys, ["brand_name"])
            ),
            device_keys,
            "left",
        )
    )
