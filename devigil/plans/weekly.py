"""The scheduled weekly job: load new landing files, update all models, and run data quality checks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import DataFrame

from devigil.plans.build import Model, build
from devigil.plans.extract import (
    MONITORED_PRODUCTS,
    ProductFolders,
    extract_weeks,
    get_last_full_week_start,
)
from devigil.plans.load import (
    load_deliveries,
    get_next_load_time,
    filter_pending_deliveries,
    open_raw_inventory,
    read_pending_deliveries,
)
from devigil.plans.star import STAR_CHECKS
from devigil.quality.checks import Check, run_checks
from devigil.storage.files import FileStore
from devigil.storage.warehouse import Warehouse


@dataclass(frozen=True)
class WeeklyRunResult:
    """The load timestamp and data quality check results of a weekly run."""

    loaded_at: datetime
    check_results: DataFrame


def run_week(
    warehouse: Warehouse,
    deliveries_df: DataFrame,
    models: Sequence[Model],
    run_date: date,
    checks: Sequence[Check] = STAR_CHECKS,
) -> WeeklyRunResult:
    """Load new deliveries, build the models and run the checks, logging each failed check.

    With `define_all_models`, this rebuilds the dimensions, merges new loads into the fact table and rebuilds the marts.

    An interrupted run is safe to retry. Each step commits atomically and derives its pending work from the stored
    tables: the load skips logged deliveries, and the merge resumes at the fact table's high-water mark. A withdrawn
    report is deleted from the raw table, but remains in the fact table until `repair_fact` or a full refresh.
    """
    with open_raw_inventory(warehouse) as inventory_df:
        loaded_at = get_next_load_time(
            warehouse, datetime.combine(run_date, time()), inventory_df
        )
        load_deliveries(
            warehouse,
            filter_pending_deliveries(warehouse, deliveries_df),
            loaded_at,
            inventory_df,
        )
    build(warehouse, models)
    return WeeklyRunResult(loaded_at, run_checks(warehouse, checks))


def run_from_source(
    warehouse: Warehouse,
    source_df: DataFrame,
    landing_folder: str,
    models: Sequence[Model],
    run_date: date,
    products: ProductFolders = MONITORED_PRODUCTS,
) -> WeeklyRunResult:
    """Extract the last full week before the run date to the landing folder, then call `run_week` on all pending files.

    A rerun replaces the week's files and their raw rows, so it creates no duplicates.
    """
    week_start = get_last_full_week_start(run_date)
    FileStore(warehouse.spark, landing_folder).make_folder(landing_folder)
    extract_weeks(source_df, landing_folder, week_start, week_start, products)
    return run_week(
        warehouse, read_pending_deliveries(warehouse, landing_folder), models, run_date
    )
