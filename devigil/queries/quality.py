"""Data quality checks and audits of the loaded data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from devigil.analytics import loads
from devigil.models.dimensions import Calendar
from devigil.models.reports import DEATH, INJURY, MALFUNCTION, REPORT_KEY
from devigil.operators.frames import union_all
from devigil.plans.build import build
from devigil.plans.load import RAW_TABLE
from devigil.plans.star import STAR_CHECKS, define_star_models
from devigil.quality.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Relationships,
    Unique,
    run_checks,
)
from devigil.quality.freshness import freshness
from devigil.queries.inputs import RUN_DATE, RUN_TIME, InputTables
from devigil.threads import run_concurrently

CHANGES_TABLE = "event_changes"
KNOWN_EVENT_TYPES = (DEATH, INJURY, MALFUNCTION, "Other")


def quality_suite(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the star schema and run its 38 data quality checks."""
    inputs = InputTables(spark, folder)
    warehouse = inputs.warehouse(RAW_TABLE)
    build(warehouse, define_star_models(inputs.name_rules(), Calendar(run_date)))
    results = run_checks(warehouse, STAR_CHECKS)
    return results.select(
        "model",
        "column_name",
        "test",
        "failures",
        (col("status") == "pass").alias("passed"),
    )


def missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the raw rows with a null listing ID, received date or event type."""
    checks = [
        NotNull(RAW_TABLE, column, store_failures="table")
        for column in ("listing_id", "date_received", "event_type")
    ]
    failures = _failures(
        InputTables(spark, folder), checks, REPORT_KEY, "source_file", "loaded_at"
    )
    return failures.drop("table_name")


def repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the duplicate keys in the raw table and in the incoming changes."""
    checks = [Unique(RAW_TABLE, REPORT_KEY), Unique(CHANGES_TABLE, "event_key")]
    return _failures(
        InputTables(spark, folder),
        checks,
        "string(unique_field) AS unique_field",
        "n_records",
    ).drop("column_name")


def unaccepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw `event_type` and `health_professional` values that fail their accepted-values checks."""
    checks = [
        AcceptedValues(RAW_TABLE, "event_type", KNOWN_EVENT_TYPES),
        AcceptedValues(RAW_TABLE, "health_professional", ["Y", "N"]),
    ]
    return _failures(
        InputTables(spark, folder), checks, "value_field", "n_records"
    ).drop("table_name")


def unlisted_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw rows whose `listing_id` has no match in any `device_listings` extract."""
    check = Relationships(RAW_TABLE, "listing_id", "device_listings", "listing_id")
    return check.failures(
        InputTables(spark, folder).warehouse(RAW_TABLE, check.parent)
    ).select("from_field", REPORT_KEY)


def graded_change_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the incoming changes and store the failures. A check warns on any failure and errors above 100."""
    check_options = {"error_if": "> 100", "store_failures": "table"}
    checks = [
        NotNull(CHANGES_TABLE, "event_key", alias="key_present", **check_options),
        NotNull(
            CHANGES_TABLE,
            "product_code",
            alias="recent_code_present",
            where="date_received >= '2025-09-01'",
            **check_options,
        ),
        Unique(
            CHANGES_TABLE,
            "event_key",
            alias="key_unique",
            measure="sum(n_records)",
            **check_options,
        ),
        AcceptedValues(
            CHANGES_TABLE,
            "event_type",
            KNOWN_EVENT_TYPES,
            alias="type_accepted",
            limit=5,
            **check_options,
        ),
    ]
    results = run_checks(InputTables(spark, folder).warehouse(CHANGES_TABLE), checks)
    return results.select(
        "test_name", "failures", "should_warn", "should_error", "status"
    )


def compare_actual_expected(spark: SparkSession, folder: str) -> DataFrame:
    """Return mismatches between the raw table and the latest delivery of each loaded file."""
    inputs = InputTables(spark, folder)
    return loads.find_delivery_mismatches(inputs.raw(), inputs.read("landed_files"))


def source_freshness(
    spark: SparkSession, folder: str, checked_at: datetime = RUN_TIME
) -> DataFrame:
    """Return the time since each product folder last received data, for the raw table and the landing area."""
    inputs = InputTables(spark, folder)
    return union_all(
        freshness(
            inputs.read(table),
            column,
            checked_at,
            [lit(table).alias("source_name"), loads.extract_source_folder()],
        )
        for table, column in ((RAW_TABLE, "loaded_at"), ("landed_files", "landed_at"))
    )


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each file's raw row count against its duplicate, superseded and current rows."""
    return loads.reconcile_row_counts(InputTables(spark, folder).raw())


def parse_source_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the folder, product code and week from each loaded file's name."""
    return loads.extract_file_lineage(InputTables(spark, folder).raw())


def approx_distinct_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct counts of loaded reports and listings, per month and overall."""
    return loads.estimate_distinct_counts(InputTables(spark, folder).raw())


def approx_load_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate quantiles of the days from receipt to load, per product code."""
    return loads.compute_load_delay_quantiles(InputTables(spark, folder).events())


def _failures(
    inputs: InputTables, checks: Sequence[Check], *select_exprs: str
) -> DataFrame:
    """Union the failures of all checks, selecting the table name, column name and the given SQL expressions."""
    warehouse = inputs.warehouse(*{check.model for check in checks})

    def get_labeled_failures(check: Check) -> DataFrame:
        label_columns = lit(check.model).alias("table_name"), lit(check.column).alias(
            "column_name"
        )
        return check.failures(warehouse).select(
            *label_columns, *map(expr, select_exprs)
        )

    return union_all(run_concurrently(inputs.spark, get_labeled_failures, checks))
