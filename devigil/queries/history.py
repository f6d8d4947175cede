"""SCD Type 2 history of the device registry, built from the full extracts in `device_listings`."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from devigil.analytics.report_details import join_listings_as_of_receipt
from devigil.functions.dates import literal
from devigil.operators.compare import compare_set_membership
from devigil.operators.snapshots import Snapshot
from devigil.queries.inputs import RUN_TIME, InputTables
from devigil.storage.table import Table
from devigil.storage.warehouse import Warehouse

KEY = ["listing_id"]
RUN_TIME_COLUMN = "extracted_at"
VERSION_COLUMNS = ["listing_id", "valid_from", "valid_to"]
NAME_COLUMNS = ["manufacturer_name", "brand_name"]
CLASS_AND_STATUS_COLUMNS = ["device_class", "listing_status"]
TIMESTAMP_SNAPSHOT = Snapshot(KEY, updated_at="updated_at")


def snapshot_first_build(
    spark: SparkSession, folder: str, open_marker: datetime = datetime(2199, 12, 31)
) -> DataFrame:
    """Build the initial snapshot from the earliest extract, using `open_marker` as the sentinel `valid_to`."""
    listings_df = _read_listings(spark, folder)
    table = _create_history_table(spark)
    first_run = listings_df.agg(F.min(RUN_TIME_COLUMN)).first()[0] or RUN_TIME
    replace(TIMESTAMP_SNAPSHOT, open_marker=open_marker).run(
        table, _get_extract(listings_df, first_run), first_run
    )
    return table.read().select(
        *KEY,
        *NAME_COLUMNS,
        *CLASS_AND_STATUS_COLUMNS,
        "scd_id",
        "version_updated_at",
        "valid_from",
        "valid_to",
    )


def snapshot_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Build the history, adding a version whenever a listing's `updated_at` timestamp advances."""
    history_df = _build_history(_read_listings(spark, folder), TIMESTAMP_SNAPSHOT)
    return history_df.select(
        *VERSION_COLUMNS, "manufacturer_name", *CLASS_AND_STATUS_COLUMNS, "scd_id"
    )


def snapshot_check_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Build the history, adding a version whenever a listing's class or status changes."""
    history_df = _build_history(
        _read_listings(spark, folder),
        Snapshot(KEY, check_columns=CLASS_AND_STATUS_COLUMNS),
    )
    return history_df.select(
        *VERSION_COLUMNS, "brand_name", *CLASS_AND_STATUS_COLUMNS, "scd_id"
    )


def snapshot_invalidate_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Build the class and status history, closing the current version when a listing is hard-deleted."""
    snapshot = Snapshot(
        KEY, check_columns=CLASS_AND_STATUS_COLUMNS, hard_deletes="invalidate"
    )
    return _build_history(_read_listings(spark, folder), snapshot).select(
        *VERSION_COLUMNS, *CLASS_AND_STATUS_COLUMNS
    )


def snapshot_deletion_records(spark: SparkSession, folder: str) -> DataFrame:
    """Build the class and status history, recording each hard delete as a new version flagged `is_deleted`."""
    snapshot = Snapshot(
        KEY, check_columns=CLASS_AND_STATUS_COLUMNS, hard_deletes="new_record"
    )
    return _build_history(_read_listings(spark, folder), snapshot).select(
        *VERSION_COLUMNS, *CLASS_AND_STATUS_COLUMNS, "is_deleted"
    )


def snapshot_new_column(
    spark: SparkSession, folder: str, column_added_at: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Build the history of all columns, evolving the schema at the first extract that includes `trace_code`."""
    listings_df = _read_listings(spark, folder).drop("updated_at")
    table = _create_history_table(spark)
    snapshot = Snapshot(KEY, check_columns="all")
    has_trace_code = col(RUN_TIME_COLUMN) >= literal(column_added_at)
    snapshot.catch_up(
        table, listings_df.where(~has_trace_code).drop("trace_code"), RUN_TIME_COLUMN
    )
    snapshot.catch_up(table, listings_df.where(has_trace_code), RUN_TIME_COLUMN)
    history_df = table.read().unionByName(
        snapshot.empty_history(listings_df.drop(RUN_TIME_COLUMN)),
        allowMissingColumns=True,
    )
    return history_df.select(
        *VERSION_COLUMNS,
        *NAME_COLUMNS,
        "product_code",
        *CLASS_AND_STATUS_COLUMNS,
        "trace_code",
    )


def snapshot_change_set(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inserts, updates and deletes in the latest extract relative to a snapshot of the previous one."""
    timestamps_df = _read_listings(spark, folder).select(
        *KEY, RUN_TIME_COLUMN, "updated_at"
    )
    run_times = [
        run_at
        for (run_at,) in timestamps_df.select(RUN_TIME_COLUMN)
        .distinct()
        .orderBy(desc(RUN_TIME_COLUMN))
        .take(2)
    ]
    latest_run, previous_run, *_ = *run_times, datetime.min, datetime.min
    history_df = TIMESTAMP_SNAPSHOT.first_build(
        _get_extract(timestamps_df, previous_run), previous_run
    )
    return replace(TIMESTAMP_SNAPSHOT, hard_deletes="invalidate").changes(
        history_df, _get_extract(timestamps_df, latest_run), latest_run
    )


def listing_set_operations(spark: SparkSession, folder: str) -> DataFrame:
    """Classify devices by whether they appear only in the first extract, only in the last, or in both."""
    devices_df = _read_listings(spark, folder).select(
        RUN_TIME_COLUMN, *NAME_COLUMNS, "product_code", "device_class"
    )
    first_run, last_run = devices_df.agg(
        F.min(RUN_TIME_COLUMN), F.max(RUN_TIME_COLUMN)
    ).first()
    return compare_set_membership(
        _get_extract(devices_df, first_run), _get_extract(devices_df, last_run)
    )


def reports_as_listed(spark: SparkSession, folder: str) -> DataFrame:
    """Join each report to its listing's class and status as of the time the report was received."""
    return join_listings_as_of_receipt(
        InputTables(spark, folder).raw(), _read_listings(spark, folder)
    )


def _read_listings(spark: SparkSession, folder: str) -> DataFrame:
    return InputTables(spark, folder).read("device_listings")


def _get_extract(listings_df: DataFrame, run_at: datetime) -> DataFrame:
    return listings_df.where(col(RUN_TIME_COLUMN) == literal(run_at)).drop(
        RUN_TIME_COLUMN
    )


def _create_history_table(spark: SparkSession) -> Table:
    return Warehouse.scratch(spark).table("listing_history")


def _build_history(extracts_df: DataFrame, snapshot: Snapshot) -> DataFrame:
    table = _create_history_table(extracts_df.sparkSession)
    snapshot.catch_up(table, extracts_df, RUN_TIME_COLUMN)
    return table.read()
