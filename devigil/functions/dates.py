"""Date arithmetic with data warehouse semantics. Results are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    datediff,
    dayofmonth,
    expr,
    floor,
    greatest,
    length,
    lit,
    make_ym_interval,
    month,
    next_day,
    replace,
    rpad,
    timestamp_add,
    trunc,
    unix_micros,
    year,
)

_MONTHS_PER_PART = {"month": 1, "quarter": 3, "year": 12}
_DAYS_PER_PART = {"day": 1, "week": 7}
_SECONDS_PER_PART = {"second": 1, "minute": 60, "hour": 3600}
DATE_PARTS = (*_SECONDS_PER_PART, *_DAYS_PER_PART, *_MONTHS_PER_PART)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all stored timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def literal(value: object) -> Column:
    """Create a literal column. Unlike `F.lit`, apply no local calendar conversion to dates and naive datetimes."""
    if isinstance(value, date) and getattr(value, "tzinfo", None) is None:
        return expr(
            f"{'TIMESTAMP_NTZ' if isinstance(value, datetime) else 'DATE'} '{value.isoformat()}'"
        )
    return lit(value)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to a TIMESTAMP_NTZ in UTC."""
    return timestamp_add(
        "microsecond", unix_micros(timestamp), literal(datetime(1970, 1, 1))
    )


def to_date_key(day: Column) -> Column:
    """Convert a date to a YYYYMMDD integer key."""
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def format_compact_date(day: Column) -> Column:
    """Format a date as a YYYYMMDD string."""
    return replace(day.cast("string"), lit("-"))


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp like `2024-01-01 02:00:00.000000`, always with six fractional digits."""
    text = timestamp.cast("timestamp_ntz").cast("string")
    return rpad(rpad(text, greatest(length(text), lit(20)), "."), 26, "0")


def reporting_week_start(day: Column) -> Column:
    """Return the Sunday on or before a date. Reporting weeks run from Sunday to Saturday."""
    return next_day(date_sub(day, 7), "Sunday")


def sunday_on_or_before(day: date) -> date:
    """Return the Sunday on or before a Python date, as `reporting_week_start` does for a column."""
    return day - timedelta(days=day.isoweekday() % 7)


def add_periods(date_part: str, count: Column | int, timestamp: Column) -> Column:
    """Add whole periods, clamping to month end if needed. Dates keep their type for periods of a day or longer."""
    _validate_date_part(date_part)
    count = lit(count)
    if date_part in _MONTHS_PER_PART:
        return timestamp + make_ym_interval(
            months=(count * _MONTHS_PER_PART[date_part]).cast("int")
        )
    if date_part in _DAYS_PER_PART:
        return timestamp + (count * _DAYS_PER_PART[date_part]).cast("interval day")
    return timestamp_add(date_part, count, timestamp.cast("timestamp_ntz"))


def period_start(date_part: str, timestamp: Column) -> Column:
    """Truncate to the period start: a date for a day or longer, otherwise a timestamp. Weeks start on Monday."""
    _validate_date_part(date_part)
    day = timestamp.cast("date")
    if date_part in _SECONDS_PER_PART:
        midnight = day.cast("timestamp_ntz")
        return timestamp_add(
            date_part,
            floor(seconds_between(midnight, timestamp) / _SECONDS_PER_PART[date_part]),
            midnight,
        )
    return day if date_part == "day" else trunc(day, date_part)


def period_end(date_part: str, timestamp: Column) -> Column:
    """Return the last day of the week, month, quarter or year."""
    return date_sub(add_periods(date_part, 1, period_start(date_part, timestamp)), 1)


def count_period_boundaries(date_part: str, start: Column, end: Column) -> Column:
    """Count the period boundaries between `start` and `end`: January 31 to February 1 counts as one month."""
    start_period = period_start(date_part, start)
    end_period = period_start(date_part, end)
    if date_part in _SECONDS_PER_PART:
        return (
            seconds_between(start_period, end_period) / _SECONDS_PER_PART[date_part]
        ).cast("bigint")
    if date_part in _DAYS_PER_PART:
        return (datediff(end_period, start_period) / _DAYS_PER_PART[date_part]).cast(
            "int"
        )
    months = (
        (year(end_period) - year(start_period)) * 12
        + month(end_period)
        - month(start_period)
    )
    return (months / _MONTHS_PER_PART[date_part]).cast("int")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional seconds, negative if `end` is before `start`."""
    return (
        (end.cast("timestamp_ntz") - start.cast("timestamp_ntz"))
        .cast("decimal(24,6)")
        .cast("double")
    )


def _validate_date_part(date_part: str) -> None:
    if date_part not in DATE_PARTS:
        raise ValueError(
            f"Unknown date part {date_part!r}; use one of {', '.join(DATE_PARTS)}."
        )
