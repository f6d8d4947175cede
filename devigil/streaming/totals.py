"""Aggregate tables maintained incrementally from a stream of the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from devigil.functions.dates import literal, reporting_week_start
from devigil.models.reports import REPORT_KEY, coalesce_unknown, parse_date_received
from devigil.operators.compare import compare_set_membership
from devigil.operators.summaries import IncrementalSummary
from devigil.storage.scratch import materialized
from devigil.storage.warehouse import Warehouse
from devigil.streaming.sinks import start_stream

WEEKLY_LOADS = "weekly_loads"


def stream_weekly_loads(
    raw_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain `weekly_loads`, the count of distinct report versions loaded per week received and event type.

    Reports arrive months late and some are dated decades ahead, so a future-dated report would advance a watermark
    and cause late reports to be dropped. The stream is therefore stateless and has no watermark. Versions already
    counted are stored in `weekly_loads_counted`, and each batch reads only those in its own `loaded_at` range.
    """
    week_start = reporting_week_start(parse_date_received()).alias("week_start")
    versions_df = raw_df.select(
        REPORT_KEY,
        "loaded_at",
        "source_file",
        week_start,
        coalesce_unknown("event_type").alias("event_type"),
    )
    totals_table = warehouse.table(WEEKLY_LOADS)
    counted_table = warehouse.table(f"{WEEKLY_LOADS}_counted")

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        progress = {"last_batch": batch_id}
        if counted_table.version().properties != progress:
            new_versions_df = (
                _filter_new_versions(batch_df, counted_table.read())
                if counted_table.exists()
                else batch_df.distinct()
            )
            counted_table.append(
                new_versions_df.withColumn("batch_id", lit(batch_id).cast("bigint")),
                progress,
            )
        if totals_table.version().properties != progress:
            group_columns = [
                "week_start",
                date_add("week_start", 6).alias("week_end"),
                "event_type",
            ]
            increments_df = (
                counted_table.read()
                .where(col("batch_id") == batch_id)
                .select(*group_columns, lit(1).alias("n_loads"))
            )
            combined_df = (
                increments_df.unionByName(totals_table.read())
                if totals_table.exists()
                else increments_df
            )
            totals_table.replace(
                combined_df.groupBy(*group_columns).agg(
                    F.sum("n_loads").alias("n_loads")
                ),
                progress,
            )

    return start_stream(
        versions_df.dropna(subset="week_start"),
        warehouse,
        WEEKLY_LOADS,
        update_counts,
        interval,
    )


def stream_summary(
    stream_df: DataFrame,
    warehouse: Warehouse,
    summary: IncrementalSummary,
    interval: str | None = None,
) -> StreamingQuery:
    """Refresh a stored summary from its input stream, so that it lags by at most about `interval`."""

    def refresh_summary(batch_df: DataFrame, _batch_id: int) -> None:
        with materialized(batch_df) as new_rows_df:
            summary.refresh(warehouse, new_rows_df)

    return start_stream(stream_df, warehouse, summary.name, refresh_summary, interval)


def _filter_new_versions(versions_df: DataFrame, counted_df: DataFrame) -> DataFrame:
    min_loaded_at, max_loaded_at = versions_df.agg(
        F.min("loaded_at"), F.max("loaded_at")
    ).first()
    in_batch_range = col("loaded_at").between(
        literal(min_loaded_at), literal(max_loaded_at)
    ) | isnull("loaded_at")
    membership_df = compare_set_membership(
        versions_df, counted_df.where(in_batch_range).select(*versions_df.columns)
    )
    return membership_df.where("membership = 'only_first'").drop("membership")
