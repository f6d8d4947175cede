"""Strict casts from strings that return null for invalid input instead of coercing it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, substring, when
from pyspark.sql.types import BooleanType, DataType, DateType, DecimalType, IntegralType


def compact_date(text: Column) -> Column:
    """Parse exactly eight digits as a YYYYMMDD date, returning null if invalid."""
    iso_date = concat_ws(
        "-", substring(text, 1, 4), substring(text, 5, 2), substring(text, 7, 2)
    )
    return when(text.rlike(r"\A(?!0000)\d{8}\z"), iso_date.try_cast("date"))


def safe_cast(text: Column, data_type: DataType, padded: bool = True) -> Column:
    """Cast a string to `data_type`, returning null if malformed. `padded` allows whitespace around numbers.

    This is stricter than `try_cast`, which accepts 'y' as true and '2024' as a date, and silently drops
    extra decimal places.
    """
    pattern = _get_type_pattern(data_type, r"\s*" if padded else "")
    value = text.try_cast(data_type)
    return when(text.rlike(rf"\A(?:{pattern})\z"), value) if pattern else value


def _get_type_pattern(data_type: DataType, padding: str) -> str | None:
    if isinstance(data_type, IntegralType):
        return rf"{padding}[+-]?\d+{padding}"
    if isinstance(data_type, DecimalType):
        return rf"{padding}[+-]?(?=\.?\d)\d*(?:\.\d{{0,{data_type.scale}}})?{padding}"
    if isinstance(data_type, BooleanType):
        return "(?i)true|false"
    if isinstance(data_type, DateType):
        return r"(?!0000)\d{4}-\d\d-\d\d"
    return None
