"""The four dimension tables. Surrogate keys are derived from natural keys, so they are stable across builds."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_format,
    dayofmonth,
    dayofweek,
    lit,
    month,
    quarter,
    weekofyear,
    year,
)

from devigil.functions.dates import to_date_key
from devigil.functions.text import hashed_key
from devigil.models.names import NameRules
from devigil.models.reports import UNKNOWN, coalesce_unknown, severity_rank
from devigil.models.staging import flatten
from devigil.operators.series import build_date_spine


@dataclass(frozen=True)
class Dimension:
    """A dimension table with its surrogate key column (`key`) and natural key columns (`members`)."""

    name: str
    key: str
    members: tuple[str, ...]

    def hashed_key(self) -> Column:
        return hashed_key(*map(col, self.members)).alias(self.key)


DIM_DATES = Dimension("dim_dates", "date_key", ("full_date",))
DIM_DEVICES = Dimension(
    "dim_devices", "device_key", ("manufacturer_name", "brand_name", "product_code")
)
DIM_MANUFACTURERS = Dimension(
    "dim_manufacturers", "manufacturer_key", ("manufacturer_name",)
)
DIM_EVENT_TYPES = Dimension("dim_event_types", "event_type_key", ("event_type",))
DIMENSIONS = (DIM_DATES, DIM_DEVICES, DIM_MANUFACTURERS, DIM_EVENT_TYPES)

DEVICE_ATTRIBUTES = ("device_name", "generic_name", "device_class")


@dataclass(frozen=True)
class Calendar:
    """The star schema's date range: `first_day` through `run_date`, optionally capped at `max_days` days."""

    run_date: date
    first_day: date = date(2020, 1, 1)
    max_days: int | None = None

    @property
    def last_day(self) -> date:
        if self.max_days is None:
            return self.run_date
        return min(self.run_date, self.first_day + timedelta(days=self.max_days - 1))

    def covers(self, day: Column) -> Column:
        return day.between(self.first_day, self.last_day)


def build_date_dimension(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Return one row per day. Weekdays start at 0 for Sunday, weeks are ISO weeks and names are in English."""
    day = col("date_day")
    return build_date_spine(
        spark, "day", calendar.first_day, calendar.last_day + timedelta(days=1)
    ).select(
        to_date_key(day).alias("date_key"),
        day.alias("full_date"),
        year(day).alias("year"),
        month(day).alias("month"),
        dayofmonth(day).alias("day"),
        quarter(day).alias("quarter"),
        (dayofweek(day) - 1).alias("day_of_week"),
        weekofyear(day).alias("week_of_year"),
        date_format(day, "EEEE").alias("day_name"),
        date_format(day, "MMMM").alias("month_name"),
        concat(lit("Q"), quarter(day)).alias("quarter_name"),
    )


def device_rows(staged: DataFrame) -> DataFrame:
    """Return one row per manufacturer, brand and product code, keeping the maximum value of each attribute."""
    # max() on strings requires a sort, so deduplicate with a hash aggregation first to reduce its input.
    return _deduplicate_devices(
        _select_distinct_members(staged, *DIM_DEVICES.members, *DEVICE_ATTRIBUTES)
    )


def build_devices_from_raw(raw_df: DataFrame, name_rules: NameRules) -> DataFrame:
    """Build `device_rows` directly from raw reports, applying the name rules to distinct values only."""
    raw_devices_df = flatten(raw_df).select(
        "raw_manufacturer_name", "raw_brand_name", "product_code", *DEVICE_ATTRIBUTES
    )
    return _deduplicate_devices(
        name_rules.with_names(raw_devices_df.distinct()).fillna(
            UNKNOWN, "manufacturer_name"
        )
    )


def standardize_distinct_names(raw_df: DataFrame, name_rules: NameRules) -> DataFrame:
    """Return the staged columns needed to build the dimensions, applying the name rules to distinct values only."""
    raw_name_columns = "raw_manufacturer_name", "raw_brand_name"
    distinct_df = (
        flatten(raw_df)
        .select(*raw_name_columns, "product_code", *DEVICE_ATTRIBUTES, "event_type")
        .distinct()
    )
    return name_rules.with_names(distinct_df).drop(*raw_name_columns)


def manufacturer_rows(staged: DataFrame) -> DataFrame:
    """Return one row per standardized manufacturer name, deduplicated by exact match."""
    return _select_distinct_members(staged, *DIM_MANUFACTURERS.members).select(
        DIM_MANUFACTURERS.hashed_key(), "*"
    )


def event_type_rows(staged: DataFrame) -> DataFrame:
    """Return one row per event type as reported, with its severity rank."""
    return _select_distinct_members(staged, *DIM_EVENT_TYPES.members).select(
        DIM_EVENT_TYPES.hashed_key(), "*", severity_rank()
    )


def _deduplicate_devices(df: DataFrame) -> DataFrame:
    devices_df = df.groupBy(*DIM_DEVICES.members).agg(
        *[F.max(name).alias(name) for name in DEVICE_ATTRIBUTES]
    )
    return devices_df.select(DIM_DEVICES.hashed_key(), "*")


def _select_distinct_members(staged: DataFrame, *columns: str) -> DataFrame:
    # Fill nulls before deduplicating, or a null and a literal 'Unknown' would produce two rows with the same key.
    return staged.select(
        *[coalesce_unknown(name).alias(name) for name in columns]
    ).distinct()
