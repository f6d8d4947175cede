"""Flatten nested raw reports into typed staging rows (one per version) and events (one per report)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    json_object_keys,
    sort_array,
)

from devigil.functions.json_text import get_json_string, get_json_string_array
from devigil.functions.text import join_items
from devigil.models.names import NameRules
from devigil.models.reports import (
    REPORT_KEY,
    current,
    get_first_device_field,
    get_first_patient_problems,
    coalesce_unknown,
    product_code,
    parse_date_received,
    get_recency_columns,
    with_file_row,
)
from devigil.sources.schemas import DOCUMENT_COLUMN

STAGED_FIELDS = (
    REPORT_KEY,
    "date_received",
    "brand_name",
    "device_operator",
    "product_code",
    "generic_name",
    "device_class",
    "device_name",
    "manufacturer_name",
    "event_type",
    "health_professional",
    "patient_problems",
    "product_problems",
)


def flatten(raw: DataFrame) -> DataFrame:
    """Flatten each row's first device and first patient, without standardizing brand or manufacturer names."""
    return raw.select(
        REPORT_KEY,
        parse_date_received(),
        get_first_device_field("brand_name").alias("raw_brand_name"),
        get_first_device_field("manufacturer_d_name").alias("raw_manufacturer_name"),
        product_code(),
        *[
            coalesce_unknown(get_first_device_field(name)).alias(name)
            for name in ("device_operator", "generic_name")
        ],
        *[
            coalesce_unknown(get_first_device_field(f"openfda.{name}")).alias(name)
            for name in ("device_class", "device_name")
        ],
        "event_type",
        "health_professional",
        join_items(get_first_patient_problems()).alias("patient_problems"),
        join_items(col("product_problems")).alias("product_problems"),
        *get_recency_columns(raw),
    )


def stage_raw_reports(raw: DataFrame, name_rules: NameRules) -> DataFrame:
    """Return one flattened row per raw row, with standardized names and the recency columns last."""
    return name_rules.with_names(flatten(raw)).select(
        *STAGED_FIELDS, *get_recency_columns(raw)
    )


def stage_from_documents(
    raw: DataFrame, string_paths: Mapping[str, str], array_paths: Mapping[str, str]
) -> DataFrame:
    """Stage fields missing from the load-time schema by extracting them from the raw table's JSON documents.

    `string_paths` and `array_paths` map new columns to dotted paths. A string column is null unless the path holds a
    JSON string. Arrays are joined like the problem lists, with non-string items treated as empty. `field_names` lists
    each document's top-level keys.
    """
    document = col(DOCUMENT_COLUMN)
    return with_file_row(raw).select(
        "source_file",
        "file_row",
        REPORT_KEY,
        *[
            get_json_string(document, path.split(".")).alias(name)
            for name, path in string_paths.items()
        ],
        *[
            join_items(get_json_string_array(document, path.split("."))).alias(name)
            for name, path in array_paths.items()
        ],
        array_join(sort_array(array_distinct(json_object_keys(document))), ",").alias(
            "field_names"
        ),
    )


def get_current_events(
    raw: DataFrame, name_rules: NameRules | None = None
) -> DataFrame:
    """Return one flattened row per report (the dashboard grain), standardizing names if `name_rules` is given."""
    reports = current(flatten(raw))
    return normalize_events(name_rules.with_names(reports) if name_rules else reports)


def normalize_events(reports: DataFrame) -> DataFrame:
    """Conform to the star schema: rename the key to `event_key` and fill a null type or manufacturer with 'Unknown'."""
    defaults = {
        name: coalesce_unknown(name)
        for name in ("event_type", "manufacturer_name")
        if name in reports.columns
    }
    return reports.withColumns(defaults).withColumnRenamed(REPORT_KEY, "event_key")
