"""Report-level views for case handlers: due dates, typed fields, problem lists and device listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_size,
    bool_or,
    col,
    collect_list,
    collect_set,
    desc,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import IntegerType, LongType

from devigil.functions.casts import compact_date, safe_cast
from devigil.functions.dates import (
    add_periods,
    count_period_boundaries,
    period_end,
    period_start,
)
from devigil.functions.lists import chained
from devigil.models.names import NameRules
from devigil.models.reports import (
    DEATH,
    REPORT_KEY,
    current,
    get_first_device_field,
    coalesce_unknown,
    parse_date_received,
)
from devigil.models.staging import flatten
from devigil.operators.joins import join_as_of
from devigil.operators.ranking import preview, get_top_n_per_group


def latest_reports(raw: DataFrame, n: int = 100) -> DataFrame:
    """Return the `n` most recently loaded reports with their raw field values."""
    reports = current(
        raw,
        "event_type",
        "date_received",
        get_first_device_field("brand_name").alias("raw_brand_name"),
    )
    latest = preview(reports, [desc("loaded_at"), desc(REPORT_KEY)], n)
    return latest.select(
        "row_no",
        REPORT_KEY,
        "loaded_at",
        "event_type",
        "date_received",
        "raw_brand_name",
    )


def compute_follow_up_dates(events: DataFrame) -> DataFrame:
    """Compute each event's follow-up dates, reporting period boundaries and load delay."""
    date_received = col("date_received")
    return events.select(
        "event_key",
        add_periods("day", 30, date_received).alias("plus_30_days"),
        add_periods("month", 1, date_received).alias("plus_1_month"),
        period_start("week", date_received).alias("week_start"),
        period_start("month", date_received).alias("month_start"),
        period_end("quarter", date_received).alias("quarter_end"),
        period_start("year", date_received).alias("year_start"),
        *[
            count_period_boundaries(date_part, date_received, col("loaded_at")).alias(
                f"{date_part}s_to_load"
            )
            for date_part in ("day", "week", "month")
        ],
    )


def cast_report_fields(raw: DataFrame) -> DataFrame:
    """Cast each report's number, device class and received date; `n_unfit` counts the failed casts."""
    reports = current(
        raw,
        get_first_device_field("openfda.device_class").alias("device_class"),
        "date_received",
        "health_professional",
    )
    report_number, device_class, date_received = map(
        col, (REPORT_KEY, "device_class", "date_received")
    )
    casts = {
        "report_number": (report_number, safe_cast(report_number, LongType())),
        "device_class": (device_class, safe_cast(device_class, IntegerType())),
        "date_received": (date_received, compact_date(date_received)),
    }
    return reports.select(
        REPORT_KEY,
        *[cast_value.alias(name) for name, (_, cast_value) in casts.items()],
        sum(
            (raw_value.isNotNull() & cast_value.isNull()).cast("int")
            for raw_value, cast_value in casts.values()
        ).alias("n_unfit"),
        (col("health_professional") == "Y").cast("string").alias("by_professional"),
    )


def build_problem_lists(raw: DataFrame) -> DataFrame:
    """Concatenate each report's patient and product problems into `problems`; `tags` also appends the event type."""
    problems = chained(
        array(chained(col("patient.patient_problems")), "product_problems")
    )
    return current(raw, "event_type", problems.alias("problems")).select(
        col(REPORT_KEY).alias("event_key"),
        "problems",
        array_append("problems", coalesce_unknown("event_type")).alias("tags"),
        array_size("problems").alias("n_problems"),
    )


def join_listings_as_of_receipt(raw: DataFrame, listings: DataFrame) -> DataFrame:
    """Join each report to its listing's class and status from the latest extract before the received date."""
    reports = current(
        raw,
        "listing_id",
        parse_date_received().cast("timestamp_ntz").alias("received_at"),
    )
    snapshots = listings.select(
        "listing_id", "extracted_at", "device_class", "listing_status"
    )
    joined = join_as_of(
        reports,
        snapshots,
        ["listing_id"],
        moment="received_at",
        since="extracted_at",
        counted_in=raw,
    )
    return joined.select(col(REPORT_KEY).alias("event_key"), *snapshots.columns)


def summarize_manufacturers(
    raw: DataFrame, name_rules: NameRules, n_latest: int = 5
) -> DataFrame:
    """Return one row per manufacturer with its product codes, latest reports and a flag for any reported death."""
    reports = name_rules.with_names(current(flatten(raw))).withColumns(
        {
            "manufacturer_name": coalesce_unknown("manufacturer_name"),
            "is_death": col("event_type") == DEATH,
        }
    )
    # Only the latest `n_latest` rows per product code and outcome are needed, which bounds the collected lists.
    newest_first = [desc("loaded_at"), REPORT_KEY]
    recent_reports = get_top_n_per_group(
        reports,
        ["manufacturer_name", "product_code", "is_death"],
        newest_first,
        n_latest,
        "_place",
    )
    sort_key = lit("1970-01-01").cast("timestamp_ntz") - col("loaded_at")
    latest_keys = F.slice(
        sort_array(collect_list(struct(sort_key, REPORT_KEY))), 1, n_latest
    )[REPORT_KEY]
    return recent_reports.groupBy("manufacturer_name").agg(
        array_join(sort_array(collect_set("product_code")), ",").alias("product_codes"),
        array_join(latest_keys, ",").alias("latest_reports"),
        bool_or("is_death").alias("any_death"),
        F.min("product_code").alias("example_code"),
    )
