"""Load landed report files into the raw table, and manually maintained code lists into their own tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, nullcontext
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    when,
)
from pyspark.sql.types import StructType

from devigil.functions.dates import literal
from devigil.models.reports import REPORT_KEY
from devigil.operators.incremental import DeleteInsert, write_incremental
from devigil.sources.code_lists import parse_csv
from devigil.sources.deliveries import (
    DELIVERY_KEY,
    get_latest_deliveries,
    get_valid_reports,
    unpacked_files,
)
from devigil.sources.folders import list_folder, list_with_sizes
from devigil.sources.json_arrays import read_json_arrays_balanced, read_json_arrays
from devigil.sources.schemas import DOCUMENT_COLUMN, REPORT_SCHEMA
from devigil.storage.scratch import materialized
from devigil.storage.table import FILE_COLUMN
from devigil.storage.warehouse import Warehouse

RAW_TABLE = "raw_reports"
LOAD_LOG_TABLE = "load_log"


def open_raw_inventory(
    warehouse: Warehouse,
) -> AbstractContextManager[DataFrame | None]:
    """Open an inventory mapping each `source_file` to its raw table data files and latest `loaded_at`.

    The context manager yields None if the table does not exist. The inventory lets `get_next_load_time` and the
    subsequent load share one scan. It is valid until the next write to the raw table.
    """
    raw_table = warehouse.table(RAW_TABLE)
    if not raw_table.exists():
        return nullcontext()
    grouped_by_file = raw_table.read(locate=True).groupBy("source_file", FILE_COLUMN)
    return materialized(grouped_by_file.agg(F.max("loaded_at").alias("loaded_at")))


def load_deliveries(
    warehouse: Warehouse,
    deliveries_df: DataFrame,
    loaded_at: datetime,
    inventory_df: DataFrame | None = None,
) -> None:
    """Sync the raw table with the latest delivery of each file, setting `loaded_at` on the new rows.

    Existing rows for all delivered files are replaced in a single commit, so reloading creates no duplicates.
    An empty array only deletes rows. A file that is not a valid JSON array is rejected entirely and its existing
    rows are kept. One row per file is then appended to `load_log`, including the `rejection` reason, if any.
    """
    loaded_at_column = literal(loaded_at).alias("loaded_at")
    latest_df = get_latest_deliveries(deliveries_df)
    # Materializing the file list separately gives it a known size, so a small list avoids shuffling the raw rows.
    with unpacked_files(latest_df, whole=True) as (unpacked_df, files_df):
        reports_df = get_valid_reports(unpacked_df).select(
            *REPORT_SCHEMA.names,
            loaded_at_column,
            "source_file",
            "file_row",
            DOCUMENT_COLUMN,
        )
        replace_files(
            warehouse, reports_df, files_df.where(isnull("rejection")), inventory_df
        )
        warehouse.table(LOAD_LOG_TABLE).append(files_df.select("*", loaded_at_column))


def get_rejected_files(warehouse: Warehouse, loaded_at: datetime) -> DataFrame:
    """Return the load log entries for files rejected by the given load."""
    return warehouse.read(LOAD_LOG_TABLE).where(
        (col("loaded_at") == literal(loaded_at)) & isnotnull("rejection")
    )


def replace_files(
    warehouse: Warehouse,
    reports_df: DataFrame,
    files_df: DataFrame | None = None,
    inventory_df: DataFrame | None = None,
) -> None:
    """Delete the raw rows for the source files in `files_df` (default: those in `reports_df`) and insert `reports_df`.

    If an inventory from `open_raw_inventory` is given, it is used to locate existing rows instead of a table scan.
    """
    source_files_df = (reports_df if files_df is None else files_df).select(
        "source_file"
    )
    affected_files_df = (
        None
        if inventory_df is None
        else inventory_df.join(source_files_df, "source_file", "left_semi")
    )
    strategy = DeleteInsert(
        ["source_file"],
        replaced=files_df,
        spread_by=[REPORT_KEY],
        stored_in=affected_files_df,
    )
    write_incremental(
        warehouse.table(RAW_TABLE), reports_df, strategy, "append_new_columns"
    )


def filter_pending_deliveries(
    warehouse: Warehouse, deliveries_df: DataFrame, log_name: str = LOAD_LOG_TABLE
) -> DataFrame:
    """Return the deliveries that are newer than every logged delivery of the same file."""
    log_table = warehouse.table(log_name)
    if not log_table.exists():
        return deliveries_df
    logged_df = log_table.read().select(*DELIVERY_KEY).toDF("logged_file", "logged_at")
    return deliveries_df.join(
        logged_df,
        expr("source_file = logged_file AND landed_at <= logged_at"),
        "left_anti",
    )


def read_pending_deliveries(warehouse: Warehouse, landing_folder: str) -> DataFrame:
    """Read the landing files that have not been loaded yet as deliveries, without opening any other files."""
    files_df = list_with_sizes(warehouse.spark, landing_folder, "*.json")
    return read_json_arrays_balanced(
        filter_pending_deliveries(warehouse, files_df), landing_folder
    )


def iter_pending_batches(
    warehouse: Warehouse, landing_folder: str, log_name: str, batch_size: int
) -> Iterator[DataFrame]:
    """Yield unlogged files, oldest first, up to `batch_size` at a time. Log each batch before requesting the next."""
    n_files = batch_size
    while n_files == batch_size:
        pending_df = filter_pending_deliveries(
            warehouse, list_folder(warehouse.spark, landing_folder, "*.json"), log_name
        )
        with materialized(
            pending_df.orderBy("landed_at").limit(batch_size)
        ) as files_df:
            if n_files := files_df.count():
                yield read_json_arrays(files_df, landing_folder)


def get_next_load_time(
    warehouse: Warehouse, now: datetime, inventory_df: DataFrame | None = None
) -> datetime:
    """Return `now`, advanced past the raw table's latest `loaded_at` if needed. Load times must strictly increase."""
    raw_table = warehouse.table(RAW_TABLE)
    if not raw_table.exists():
        return now
    loads_df = raw_table.read() if inventory_df is None else inventory_df
    max_loaded_at = (
        loads_df.where(col("loaded_at") >= literal(now))
        .agg(F.max("loaded_at"))
        .first()[0]
    )
    return now if max_loaded_at is None else max_loaded_at + timedelta(microseconds=1)


def summarize_load_changes(
    before_df: DataFrame, after_df: DataFrame, log_df: DataFrame
) -> DataFrame:
    """Summarize a load's changes to the raw table per file: the `action`, row counts and distinct report count."""
    before_counts_df = before_df.groupBy("source_file").agg(
        count("*").alias("rows_before")
    )
    after_counts_df = after_df.groupBy("source_file").agg(
        count("*").alias("rows_after"),
        count_distinct("mdr_report_key").alias("reports_after"),
    )
    action = (
        when(isnull("landed_at"), "untouched")
        .when(isnotnull("rejection"), "rejected")
        .when(isnotnull("rows_before"), "replaced")
        .otherwise("added")
    )
    files_df = before_counts_df.join(after_counts_df, "source_file", "full").join(
        log_df, "source_file", "full"
    )
    return files_df.select(
        "source_file",
        action.alias("action"),
        "rows_before",
        "rows_after",
        "reports_after",
    ).fillna(0)


def load_code_list(
    warehouse: Warehouse, name: str, files_df: DataFrame, schema: StructType
) -> None:
    """Overwrite the table `name` with the valid CSV records, and `<name>_rejected` with the invalid ones."""
    if warehouse.is_view(name):
        raise ValueError(
            f"{name} is a view; a code list can only be loaded into a table."
        )
    records_df = parse_csv(files_df, schema)
    rejected_df = records_df.where(isnotnull("rejection")).select(
        "file_name", "record_number", "record", "rejection"
    )
    warehouse.store(f"{name}_rejected", rejected_df)
    warehouse.store(
        name, records_df.where(isnull("rejection")).select("file_name", *schema.names)
    )
