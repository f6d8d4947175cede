"""Update the fact table as files land, instead of once a week."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from devigil.functions.dates import utc_now
from devigil.models.dimensions import Calendar
from devigil.models.fact import (
    FACT_TABLE,
    FACT_CLUSTER_COLUMNS,
    FACT_UPSERT_STRATEGY,
    fact_rows,
)
from devigil.models.names import NameRules
from devigil.models.staging import stage_raw_reports
from devigil.operators.incremental import DeleteInsert, write_incremental
from devigil.plans.load import iter_pending_batches
from devigil.sources.deliveries import (
    DELIVERY_KEY,
    get_rejected_deliveries,
    get_valid_reports,
    parse_deliveries,
    unpacked_files,
)
from devigil.sources.schemas import CODED_REPORT_SCHEMA
from devigil.storage.scratch import materialized
from devigil.storage.warehouse import Warehouse
from devigil.streaming.sinks import start_stream

SKIPPED_FILES = "skipped_files"
FOLLOWED_FILES = "followed_files"
FILES_PER_BATCH = 10_000


def stream_to_fact(
    deliveries_df: DataFrame,
    warehouse: Warehouse,
    names: NameRules,
    run_date: date | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert reports from a delivery stream into the fact table, and record invalid deliveries in `skipped_files`.

    Each report takes its delivery's timestamp and replaces only older versions, so the result is independent of
    arrival order, batching and duplicate deliveries. The calendar ends at `run_date`, which defaults to
    the day on which each batch runs.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with materialized(batch_df) as parsed_df:
            _upsert(parsed_df, warehouse, names, run_date)

    return start_stream(
        parse_deliveries(deliveries_df, CODED_REPORT_SCHEMA),
        warehouse,
        FACT_TABLE,
        upsert_batch,
        interval,
    )


def stream_landing_folder(
    landing_folder: str,
    warehouse: Warehouse,
    names: NameRules,
    run_date: date | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Like `stream_to_fact`, but poll a landing folder in which files may be redelivered under the same name.

    Spark's file source processes each path only once, so a rate source triggers the polling instead. Each trigger
    compares the folder with `followed_files` by path and modification time. A delivery is recorded there once its
    reports are in the fact table.
    """

    def process_pending_files(_trigger_df: DataFrame, _batch_id: int) -> None:
        for deliveries_df in iter_pending_batches(
            warehouse, landing_folder, FOLLOWED_FILES, files_per_batch
        ):
            with unpacked_files(deliveries_df, CODED_REPORT_SCHEMA) as (
                parsed_df,
                files_df,
            ):
                _upsert(parsed_df, warehouse, names, run_date)
                warehouse.table(FOLLOWED_FILES).append(files_df)

    rate_df = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return start_stream(
        rate_df, warehouse, FOLLOWED_FILES, process_pending_files, interval
    )


def _upsert(
    parsed_df: DataFrame, warehouse: Warehouse, names: NameRules, run_date: date | None
) -> None:
    staged_df = stage_raw_reports(
        get_valid_reports(parsed_df).withColumnRenamed("landed_at", "loaded_at"), names
    )
    fact_df = fact_rows(staged_df, Calendar(run_date or utc_now().date()))
    write_incremental(
        warehouse.table(FACT_TABLE),
        fact_df,
        FACT_UPSERT_STRATEGY,
        cluster_by=FACT_CLUSTER_COLUMNS,
    )
    write_incremental(
        warehouse.table(SKIPPED_FILES),
        get_rejected_deliveries(parsed_df),
        DeleteInsert(DELIVERY_KEY),
    )
