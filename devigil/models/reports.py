"""Field extraction and version deduplication for raw reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
)

from devigil.functions.casts import compact_date
from devigil.functions.sql_functions import SqlFunction
from devigil.operators.ranking import get_latest_per_key_by_range, get_latest_per_key

REPORT_KEY = "mdr_report_key"
UNKNOWN = "Unknown"
DEATH = "Death"
INJURY = "Injury"
MALFUNCTION = "Malfunction"
SERIOUS_EVENT_TYPES = (DEATH, INJURY)

# The latest version is determined by load time, then file name, then row position in the file (if recorded).
RECENCY_COLUMNS = ("loaded_at", "source_file", "file_row")

SEVERITY_RANK = SqlFunction(
    name="severity_rank",
    arguments={"event_type": "string"},
    returns="int",
    body="""
        CASE
            WHEN event_type ILIKE '%death%' THEN 1
            WHEN event_type ILIKE '%injury%' THEN 2
            WHEN event_type ILIKE '%malfunction%' THEN 3
            ELSE 4
        END
    """,
)


def get_recency_columns(rows: DataFrame) -> list[str]:
    """Return the `RECENCY_COLUMNS` present in the DataFrame."""
    return [name for name in RECENCY_COLUMNS if name in rows.columns]


def with_file_row(rows: DataFrame) -> DataFrame:
    """Add a null `file_row` column if the rows were loaded without one."""
    return (
        rows
        if "file_row" in rows.columns
        else rows.withColumn("file_row", lit(None).cast("int"))
    )


def current(rows: DataFrame, *fields: Column | str) -> DataFrame:
    """Return the latest version of each report, with all columns or only the key, recency columns and `fields`.

    Pass any required nested fields in `fields` so that they are projected before the shuffle and the rest
    are pruned from the scan. Rows with a null key are dropped.
    """
    return get_latest_per_key(
        _versions(rows, *fields), [REPORT_KEY], get_recency_columns(rows)
    )


def current_in_ranges(rows: DataFrame, *fields: Column | str) -> DataFrame:
    """Like `current`, but for fields as large as a full report. Each partition holds one bounded key range."""
    return get_latest_per_key_by_range(
        _versions(rows, *fields), REPORT_KEY, get_recency_columns(rows)
    )


def _versions(rows: DataFrame, *fields: Column | str) -> DataFrame:
    keyed = rows.where(isnotnull(REPORT_KEY))
    return (
        keyed.select(REPORT_KEY, *fields, *get_recency_columns(rows))
        if fields
        else keyed
    )


def get_first_device_field(field: str) -> Column:
    """Return a field of the first device, which the report is filed under, or null if there are no devices."""
    return expr(f"get(device, 0).{field}")


def device_count() -> Column:
    """Return the number of devices in the report as `n_devices`."""
    return coalesce(array_size("device"), lit(0)).alias("n_devices")


def get_first_patient_problems() -> Column:
    """Return the first patient's problem list, or null if the report has no patients."""
    return expr("get(patient, 0).patient_problems")


def product_code() -> Column:
    """Return the first device's product code as `product_code`."""
    return coalesce_unknown(get_first_device_field("device_report_product_code")).alias(
        "product_code"
    )


def get_all_product_codes() -> Column:
    """Return the distinct product codes of all the report's devices. Searches match any of them, not just the first."""
    return array_distinct("device.device_report_product_code")


def parse_date_received() -> Column:
    """Parse `date_received` as a date, returning null for invalid dates."""
    return compact_date(col("date_received")).alias("date_received")


def severity_rank() -> Column:
    """Rank `event_type` by keyword: 1 for deaths, 2 for injuries, 3 for malfunctions and 4 otherwise."""
    return expr(SEVERITY_RANK.body).alias("severity_rank")


def coalesce_unknown(column: Column | str) -> Column:
    return coalesce(column, lit(UNKNOWN))
