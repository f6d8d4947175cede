"""Queries that run each streaming job until all available input is processed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from devigil.models.fact import FACT_TABLE
from devigil.models.totals import LISTING_TOTALS, build_listing_totals_input
from devigil.plans.load import RAW_TABLE
from devigil.queries.inputs import RUN_DATE, InputTables
from devigil.storage.warehouse import Warehouse
from devigil.streaming.landing import stream_to_fact
from devigil.streaming.totals import WEEKLY_LOADS, stream_summary, stream_weekly_loads


def stream_files_to_fact(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Stream the landed files into the fact table and return it."""
    inputs = InputTables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    stream_to_fact(
        inputs.stream("landed_files"), warehouse, inputs.name_rules(), run_date
    ).awaitTermination()
    return warehouse.read(FACT_TABLE).select(
        "event_key", "date_key", "device_key", "event_type_key", "loaded_at"
    )


def stream_weekly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count loaded report versions from a stream, per week of receipt and event type."""
    warehouse = Warehouse.scratch(spark)
    stream_weekly_loads(
        InputTables(spark, folder).stream(RAW_TABLE), warehouse
    ).awaitTermination()
    return warehouse.read(WEEKLY_LOADS)


def stream_refresh_listing_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh event, death and injury counts per listing from a stream. Amendments supersede earlier versions."""
    warehouse = Warehouse.scratch(spark)
    stream_summary(
        build_listing_totals_input(InputTables(spark, folder).stream(RAW_TABLE)),
        warehouse,
        LISTING_TOTALS,
    ).awaitTermination()
    return warehouse.read(LISTING_TOTALS.name).dropna(subset="listing_id")
