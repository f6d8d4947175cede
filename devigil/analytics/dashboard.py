"""Queries for the dashboard's overview pages.

Each function takes `events` with one row per report, from either `get_current_events` on the raw table or
`read_events` on the star schema. Events are always aggregated before time windows are applied, so each window
partition has at most one row per calendar day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    month,
    when,
    year,
)

from devigil.models.dimensions import DIM_DEVICES, Calendar
from devigil.models.problems import filter_serious_events
from devigil.models.reports import DEATH, INJURY, MALFUNCTION, severity_rank
from devigil.operators.ranking import rank_by_count, get_top_n_per_group
from devigil.operators.series import fill_missing_days
from devigil.operators.shares import with_share
from devigil.storage.scratch import materialize

_EVENT_TYPE_BY_COUNT_COLUMN = {
    "n_deaths": DEATH,
    "n_injuries": INJURY,
    "n_malfunctions": MALFUNCTION,
}
_SEVERITY_COLUMNS = (*_EVENT_TYPE_BY_COUNT_COLUMN, "n_other")


def overview(events: DataFrame, calendar: Calendar) -> DataFrame:
    """Return one row with event, manufacturer, device and severity counts, and the first and last received dates."""
    date_received = when(calendar.covers(col("date_received")), col("date_received"))
    device_stats = events.groupBy(*DIM_DEVICES.members).agg(
        *_severity_count_columns(),
        F.min(date_received).alias("first_date"),
        F.max(date_received).alias("last_date"),
    )
    return device_stats.agg(
        _sum_or_zero("n_events").alias("total_events"),
        count_distinct("manufacturer_name").alias("n_manufacturers"),
        count("*").alias("n_devices"),
        *[_sum_or_zero(name).alias(name) for name in _SEVERITY_COLUMNS],
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def monthly_trend(events: DataFrame, calendar: Calendar) -> DataFrame:
    """Count events by month and event type, and add the previous calendar month's count."""
    date_received = col("date_received")
    monthly_counts = (
        events.where(calendar.covers(date_received))
        .groupBy(
            year(date_received).alias("year"),
            month(date_received).alias("month"),
            "event_type",
        )
        .agg(count("*").alias("n_events"))
    )
    prev_month_window = (
        Window.partitionBy("event_type")
        .orderBy(expr("year * 12 + month"))
        .rangeBetween(-1, -1)
    )
    return monthly_counts.withColumn(
        "n_previous_month", coalesce(F.sum("n_events").over(prev_month_window), lit(0))
    )


def count_daily_events(events: DataFrame, start: date, end: date) -> DataFrame:
    """Count events per product code for every day in [`start`, `end`), with a rolling seven-day sum."""
    date_received = col("date_received")
    in_range = (date_received >= start) & (date_received < end)
    # Out-of-range events are not counted, but their product codes still appear in the output.
    counts = events.groupBy(
        "product_code",
        when(in_range, date_received).otherwise(lit(start)).alias("date_day"),
    ).agg(count_if(in_range).alias("n_events"))
    rolling_window = (
        Window.partitionBy("product_code").orderBy("date_day").rowsBetween(-6, 0)
    )
    daily_counts = fill_missing_days(counts, ["product_code"], "date_day", start, end)
    return daily_counts.withColumn(
        "n_last_7_days", F.sum("n_events").over(rolling_window)
    )


def compute_severity_breakdown(events: DataFrame) -> DataFrame:
    """Return the event count, severity rank and share of all events for each event type."""
    counts = events.groupBy("event_type").agg(count("*").alias("n_events"))
    return with_share(
        counts.select("event_type", severity_rank(), "n_events"), "n_events"
    )


def top_brands(events: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` brands by deaths and by injuries, with each brand's share of all events of that type."""
    counts = (
        filter_serious_events(events)
        .groupBy("event_type", "brand_name")
        .agg(count("*").alias("n_events"))
    )
    top_n = get_top_n_per_group(
        counts, ["event_type"], [desc("n_events"), "brand_name"], n, "brand_rank"
    )
    chart_data = top_n.select("event_type", "brand_rank", "brand_name", "n_events")
    return with_share(chart_data, "n_events", ["event_type"], among=counts)


def compute_severity_profile(
    events: DataFrame, *group_columns: str, weight: Column | int = 1
) -> DataFrame:
    """Return event counts by severity and the share of deaths and injuries, grouped by `group_columns`.

    Each input row counts as `weight` events.
    """
    return (
        events.groupBy(*group_columns)
        .agg(*_severity_count_columns(weight))
        .withColumn("serious_share", _serious_event_ratio())
    )


def compare_manufacturers(events: DataFrame) -> DataFrame:
    """Return each manufacturer's severity profile, brand count and rank by event count."""
    profiles = events.groupBy("manufacturer_name").agg(
        *_severity_count_columns(), count_distinct("brand_name").alias("n_brands")
    )
    return rank_by_count(materialize(profiles), "n_events", "volume_rank").select(
        "manufacturer_name",
        "n_events",
        *_SEVERITY_COLUMNS,
        _serious_event_ratio().alias("serious_share"),
        "n_brands",
        "volume_rank",
    )


def compute_totals_by_filter(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute overview totals for every combination of device class and generic name; null means unfiltered.

    Class and name come from the device dimension. Events are aggregated by device before the join, so the
    join and the cube process one row per device regardless of skew.
    """
    join_keys = list(DIM_DEVICES.members)
    device_counts = (
        events.groupBy(*join_keys)
        .agg(*_severity_count_columns())
        .join(devices, join_keys)
    )
    return device_counts.cube("device_class", "generic_name").agg(
        *[F.sum(name).alias(name) for name in ("n_events", "n_deaths", "n_injuries")],
        count("*").alias("n_devices"),
        count_distinct("manufacturer_name").alias("n_manufacturers"),
    )


def _severity_count_columns(weight: Column | int = 1) -> list[Column]:
    event_type = col("event_type")
    conditions = {
        "n_events": lit(True),
        **{
            name: event_type == target_type
            for name, target_type in _EVENT_TYPE_BY_COUNT_COLUMN.items()
        },
        "n_other": ~event_type.isin(*_EVENT_TYPE_BY_COUNT_COLUMN.values()),
    }
    return [
        F.sum(when(condition, weight).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]


def _serious_event_ratio() -> Column:
    return (col("n_deaths") + col("n_injuries")) / col("n_events")


def _sum_or_zero(column: str) -> Column:
    return coalesce(F.sum(column), lit(0))
