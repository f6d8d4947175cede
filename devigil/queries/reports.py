"""Report-level queries and safety signal detection."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from devigil.analytics import report_details, signals
from devigil.analytics.triage import triage_reports
from devigil.models.dimensions import Calendar
from devigil.queries.inputs import CUTOFF, RUN_DATE, InputTables


def preview_latest_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most recently loaded reports."""
    return report_details.latest_reports(InputTables(spark, folder).raw())


def report_date_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Compute follow-up dates, period bounds and load delays for each report."""
    return report_details.compute_follow_up_dates(InputTables(spark, folder).events())


def safe_cast_report_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Cast each report's string fields to their target types and count the failed casts."""
    return report_details.cast_report_fields(InputTables(spark, folder).raw())


def combine_problem_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Combine each report's problems into a single list."""
    return report_details.build_problem_lists(InputTables(spark, folder).raw())


def manufacturer_rollup_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return each manufacturer's product codes, latest reports and a flag for any reported death."""
    inputs = InputTables(spark, folder)
    return report_details.summarize_manufacturers(inputs.raw(), inputs.name_rules())


def report_severity_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each report's event type history, flagging severity upgrades."""
    return signals.build_severity_history(InputTables(spark, folder).raw())


def emerging_risk_weeks(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the weeks in which a brand's report count spikes relative to the previous eight weeks."""
    return signals.detect_emerging_risks(
        InputTables(spark, folder).named_events(), Calendar(run_date)
    )


def problem_disproportionality(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product problems reported at least twice as often for a brand as for other brands."""
    return signals.find_disproportionate_problems(
        InputTables(spark, folder).named_events()
    )


def predict_event_type(
    spark: SparkSession, folder: str, trained_before: datetime = CUTOFF
) -> DataFrame:
    """Predict the most likely event type for recent reports and for reports without a valid type."""
    return triage_reports(InputTables(spark, folder).raw(), trained_before)
