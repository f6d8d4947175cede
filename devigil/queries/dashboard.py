"""Queries for each page of the surveillance dashboard.

The `device_class` and `generic_name` parameters are the dashboard's filters. Pass None to leave a filter unset.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from devigil.analytics import dashboard, filtered_charts, problem_charts
from devigil.models.dimensions import Calendar, build_devices_from_raw
from devigil.models.staging import get_current_events
from devigil.plans.build import build
from devigil.plans.load import RAW_TABLE
from devigil.plans.star import define_star_models, read_event_counts
from devigil.queries.inputs import MONITORED_SINCE, RUN_DATE, InputTables


def overview_kpis(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the overview KPIs: events, manufacturers, devices, deaths, injuries and malfunctions."""
    return dashboard.overview(
        InputTables(spark, folder).named_events(), Calendar(run_date)
    )


def monthly_event_trend(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    device_class: str | None = None,
    generic_name: str | None = None,
) -> DataFrame:
    """Count events per month and event type, with a month-over-month comparison."""
    return dashboard.monthly_trend(
        _get_filtered_events(InputTables(spark, folder), device_class, generic_name),
        Calendar(run_date),
    )


def daily_counts_on_spine(
    spark: SparkSession,
    folder: str,
    start_date: date = MONITORED_SINCE,
    end_date: date = RUN_DATE,
) -> DataFrame:
    """Count events per day and product code, zero-filling days without events."""
    return dashboard.count_daily_events(
        InputTables(spark, folder).events(), start_date, end_date
    )


def severity_breakdown(
    spark: SparkSession,
    folder: str,
    device_class: str | None = None,
    generic_name: str | None = None,
) -> DataFrame:
    """Compute the count and share of events for each event type."""
    return dashboard.compute_severity_breakdown(
        _get_filtered_events(InputTables(spark, folder), device_class, generic_name)
    )


def brand_severity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count deaths, injuries and malfunctions per brand, with the share of serious events."""
    return dashboard.compute_severity_profile(
        InputTables(spark, folder).named_events(), "brand_name"
    )


def quarterly_severity_by_class(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute severity per device class and quarter from the stored star schema, as a BI tool would."""
    inputs = InputTables(spark, folder)
    warehouse = inputs.warehouse(RAW_TABLE)
    build(warehouse, define_star_models(inputs.name_rules(), Calendar(run_date)))
    counts_df = read_event_counts(warehouse)
    return dashboard.compute_severity_profile(
        counts_df, "device_class", "year", "quarter_name", weight=counts_df["count"]
    )


def top_brands_by_track(
    spark: SparkSession,
    folder: str,
    device_class: str | None = None,
    generic_name: str | None = None,
) -> DataFrame:
    """Return the top ten brands by deaths and the top ten by injuries."""
    return dashboard.top_brands(
        _get_filtered_events(
            InputTables(spark, folder), device_class, generic_name, named=True
        )
    )


def manufacturer_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare manufacturers by events per severity, brands and rank."""
    return dashboard.compare_manufacturers(InputTables(spark, folder).named_events())


def device_slicer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the overview KPIs for every combination of the device class and generic name filters."""
    return dashboard.compute_totals_by_filter(
        *_get_events_and_devices(InputTables(spark, folder))
    )


def class_drilldown_problems(
    spark: SparkSession, folder: str, device_class: str = "3"
) -> DataFrame:
    """Return the five most reported product problems per generic name and track. Defaults to high-risk devices."""
    return problem_charts.get_top_problems_for_class(
        *_get_events_and_devices(InputTables(spark, folder)), device_class
    )


def problem_frequency(
    spark: SparkSession,
    folder: str,
    device_class: str | None = None,
    generic_name: str | None = None,
) -> DataFrame:
    """Count how often each patient and product problem is reported in death and injury events."""
    return problem_charts.compute_problem_frequency(
        _get_filtered_events(InputTables(spark, folder), device_class, generic_name)
    )


def root_cause_distribution(
    spark: SparkSession,
    folder: str,
    device_class: str | None = None,
    generic_name: str | None = None,
) -> DataFrame:
    """Count events per root cause and track."""
    inputs = InputTables(spark, folder)
    return problem_charts.root_cause_distribution(
        _get_filtered_events(inputs, device_class, generic_name), inputs.problem_rules()
    )


def root_cause_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most recent events per root cause and track."""
    inputs = InputTables(spark, folder)
    return problem_charts.get_root_cause_examples(
        inputs.events(), inputs.problem_rules()
    )


def failure_mode_by_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate device failure modes against patient outcomes."""
    inputs = InputTables(spark, folder)
    return problem_charts.count_failure_modes_by_outcome(
        inputs.events(), inputs.problem_rules()
    )


def dashboard_charts_by_filter(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the severity, trend, brand, problem and root cause charts for every combination of the two filters."""
    inputs = InputTables(spark, folder)
    return filtered_charts.build_charts_by_filter(
        *_get_events_and_devices(inputs), inputs.problem_rules(), Calendar(run_date)
    )


def _get_filtered_events(
    inputs: InputTables,
    device_class: str | None,
    generic_name: str | None,
    named: bool = False,
) -> DataFrame:
    if device_class is None and generic_name is None:
        return inputs.named_events() if named else inputs.events()
    return filtered_charts.filter_events(
        *_get_events_and_devices(inputs), device_class, generic_name
    )


def _get_events_and_devices(inputs: InputTables) -> tuple[DataFrame, DataFrame]:
    raw_df = inputs.raw()
    name_rules = inputs.name_rules()
    return get_current_events(raw_df, name_rules), build_devices_from_raw(
        raw_df, name_rules
    )
