"""Apply `event_changes` to the stored `event_register` using each incremental strategy."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from devigil.functions.dates import literal
from devigil.models.totals import PRODUCT_TOTALS, build_product_totals_input
from devigil.operators.compare import count_field_changes
from devigil.operators.incremental import (
    Append,
    DeleteInsert,
    InsertOverwrite,
    Merge,
    IncrementalStrategy,
    replace_days,
    filter_since_high_water_mark,
    write_incremental,
)
from devigil.operators.ranking import get_latest_per_key
from devigil.operators.schema_drift import SchemaDriftError, build_drift_report
from devigil.queries.inputs import CUTOFF, InputTables
from devigil.storage.table import Table
from devigil.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

REGISTER = "event_register"
CHANGES = "event_changes"
KEY = ["event_key"]
ARRIVAL_ORDER_COLUMNS = ["loaded_at", "change_id"]

# `change_id` is added to the register to record which change last wrote each row.
OUTPUT_COLUMNS = [
    "event_key",
    "date_received",
    "product_code",
    "event_type",
    "loaded_at",
    "change_id",
]


def merge_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the register after upserting the latest change for each key."""
    return _apply_changes_to_register(spark, folder, Merge(KEY, ARRIVAL_ORDER_COLUMNS))


def merge_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the register after merging on event key and product code. Null keys never match."""
    return _apply_changes_to_register(
        spark, folder, Merge([*KEY, "product_code"], ARRIVAL_ORDER_COLUMNS)
    )


def merge_null_safe_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the register after merging on event key and product code with null-safe equality."""
    return _apply_changes_to_register(
        spark,
        folder,
        Merge([*KEY, "product_code"], ARRIVAL_ORDER_COLUMNS, null_safe=True),
    )


def merge_selected_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the register after a merge that excludes `date_received` and `product_code` from updates."""
    return _apply_changes_to_register(
        spark,
        folder,
        Merge(
            KEY,
            ARRIVAL_ORDER_COLUMNS,
            exclude_columns=["date_received", "product_code"],
        ),
    )


def merge_with_predicate(
    spark: SparkSession, folder: str, since: date = date(2025, 7, 1)
) -> DataFrame:
    """Return the register after a merge that only matches rows received on or after `since`."""
    return _apply_changes_to_register(
        spark,
        folder,
        Merge(KEY, ARRIVAL_ORDER_COLUMNS, predicate=col("date_received") >= since),
    )


def delete_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the register after deleting all rows for the changed keys and inserting all changes."""
    return _apply_changes_to_register(spark, folder, DeleteInsert(KEY))


def insert_overwrite_range(
    spark: SparkSession, folder: str, since: date = date(2025, 9, 1)
) -> DataFrame:
    """Return the register after overwriting the rows received on or after `since` with all changes."""
    return _apply_changes_to_register(
        spark, folder, InsertOverwrite(col("date_received") >= since)
    )


def incremental_append(spark: SparkSession, folder: str) -> DataFrame:
    """Return the register after appending the changes at or after its high-water mark."""
    register, changes = _load_register_and_changes(spark, folder)
    new_rows = filter_since_high_water_mark(
        changes.select(*OUTPUT_COLUMNS), register.read(), "loaded_at"
    )
    write_incremental(register, new_rows, Append(), "append_new_columns")
    return register.read().select(*OUTPUT_COLUMNS)


def microbatch_replace(
    spark: SparkSession,
    folder: str,
    start: date = date(2025, 9, 1),
    end: date = date(2025, 11, 1),
) -> DataFrame:
    """Return the register after overwriting each day in a date range with that day's changes."""
    register, changes = _load_register_and_changes(spark, folder)
    replace_days(
        register,
        changes.select(*OUTPUT_COLUMNS),
        "date_received",
        start,
        end,
        on_schema_change="append_new_columns",
    )
    return register.read().select(*OUTPUT_COLUMNS)


def compare_fields_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per column, the register values that a merge would leave unchanged, fill, set to null or update."""
    inputs = InputTables(spark, folder)
    compare_columns = ["date_received", "product_code", "event_type", "device_count"]
    return count_field_changes(
        inputs.read(REGISTER),
        _get_latest_changes(inputs.read(CHANGES)),
        KEY,
        compare_columns,
    )


def schema_drift_append_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the register after a merge that adds new source columns and keeps target-only columns."""
    return merge_with_schema_drift(
        *_load_register_and_changes(spark, folder), "append_new_columns"
    )


def schema_drift_sync_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the register after a merge that syncs its columns and types to the source schema."""
    return merge_with_schema_drift(
        *_load_register_and_changes(spark, folder), "sync_all_columns"
    )


def schema_drift_fail(spark: SparkSession, folder: str) -> DataFrame:
    """Attempt a merge that fails on schema drift, and return the drift report."""
    register, changes = _load_register_and_changes(spark, folder)
    drift_report = build_drift_report(register.read(), changes.drop("change_id"))
    try:
        merge_with_schema_drift(register, changes, "fail")
    except SchemaDriftError as error:
        log.warning("The merge into %s was refused. %s", REGISTER, error)
    return drift_report


def merge_with_schema_drift(
    register: Table, changes: DataFrame, on_schema_change: str
) -> DataFrame:
    """Merge the latest change for each key, with all its data columns, and return the updated register."""
    write_incremental(
        register,
        _get_latest_changes(changes),
        Merge(KEY, ["loaded_at"]),
        on_schema_change,
    )
    return register.read()


def refresh_totals_incrementally(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Count events per product code and type as of `cutoff`, and after an incremental refresh from later loads."""
    inputs = InputTables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    PRODUCT_TOTALS.full_refresh(
        warehouse, build_product_totals_input(inputs.raw(before=cutoff))
    )
    before = warehouse.read(PRODUCT_TOTALS.name).select(
        *PRODUCT_TOTALS.groups, col("n_events").alias("n_before")
    )
    PRODUCT_TOTALS.refresh(
        warehouse,
        build_product_totals_input(
            inputs.raw().where(col("loaded_at") >= literal(cutoff))
        ),
    )
    after = warehouse.read(PRODUCT_TOTALS.name).withColumnRenamed("n_events", "n_after")
    return before.join(after, list(PRODUCT_TOTALS.groups), "full").fillna(0)


def _load_register_and_changes(
    spark: SparkSession, folder: str
) -> tuple[Table, DataFrame]:
    inputs = InputTables(spark, folder)
    return inputs.warehouse(REGISTER).table(REGISTER), inputs.read(CHANGES)


def _apply_changes_to_register(
    spark: SparkSession, folder: str, strategy: IncrementalStrategy
) -> DataFrame:
    register, changes = _load_register_and_changes(spark, folder)
    write_incremental(
        register, changes.select(*OUTPUT_COLUMNS), strategy, "append_new_columns"
    )
    return register.read().select(*OUTPUT_COLUMNS)


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    return get_latest_per_key(
        changes.where(isnotnull(*KEY)), KEY, ARRIVAL_ORDER_COLUMNS
    ).drop("change_id")
