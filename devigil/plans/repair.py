"""Reconcile the fact table with the raw table after reloaded files have withdrawn reports."""

from __future__ import annotations

from devigil.models.dimensions import Calendar
from devigil.models.fact import FACT_TABLE, FACT_CLUSTER_COLUMNS, fact_rows
from devigil.models.names import NameRules
from devigil.models.reports import RECENCY_COLUMNS, REPORT_KEY, current, with_file_row
from devigil.models.staging import stage_raw_reports
from devigil.operators.compare import diff_rows
from devigil.operators.incremental import DeleteInsert, write_incremental
from devigil.plans.load import RAW_TABLE
from devigil.storage.scratch import materialized
from devigil.storage.warehouse import Warehouse


def repair_fact(
    warehouse: Warehouse, name_rules: NameRules, calendar: Calendar
) -> None:
    """Make the fact table match a full refresh, in a single commit that rewrites only the affected files.

    A merge only inserts and updates. This also deletes reports that are no longer in any source file, and restores
    an older version if only the newer one was withdrawn. The tables are compared on the key and load metadata only,
    and just the reports that differ are restaged. The repair is idempotent.
    """
    raw_df = with_file_row(warehouse.read(RAW_TABLE))
    existing_df = (
        warehouse.read(FACT_TABLE)
        .withColumnRenamed("event_key", REPORT_KEY)
        .select(REPORT_KEY, *RECENCY_COLUMNS)
    )
    changed_keys_df = (
        diff_rows(existing_df, current(raw_df.select(*existing_df.columns)))
        .select(REPORT_KEY)
        .distinct()
    )
    with materialized(changed_keys_df) as keys_df:
        if keys_df.isEmpty():
            return
        affected_reports_df = current(
            stage_raw_reports(raw_df, name_rules).join(keys_df, REPORT_KEY, "left_semi")
        )
        with materialized(fact_rows(affected_reports_df, calendar)) as updates_df:
            strategy = DeleteInsert(["event_key"], replaced=keys_df.toDF("event_key"))
            write_incremental(
                warehouse.table(FACT_TABLE),
                updates_df,
                strategy,
                cluster_by=FACT_CLUSTER_COLUMNS,
            )
