"""Parse the response log of the paginated search API to determine search outcomes and find missing pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode_outer,
    substring,
    when,
)
from pyspark.sql.types import ArrayType, LongType

from devigil.functions.casts import safe_cast
from devigil.functions.json_text import is_json, parse_json_object
from devigil.operators.ranking import get_latest_per_key
from devigil.operators.series import explode_series
from devigil.sources.schemas import TEXT, record
from devigil.storage.scratch import materialize

ENVELOPE_SCHEMA = record(
    meta=record(results=record(limit=TEXT, total=TEXT)),
    results=ArrayType(record(mdr_report_key=TEXT)),
)
ATTEMPT_KEY = ["request_id", "attempt"]
SEARCH_PARAM_COLUMNS = ["product_code", "start_date", "end_date"]

_OK, _NOTHING_FOUND = 200, 404


def get_search_outcomes(pages_df: DataFrame) -> DataFrame:
    """Return one row per request with the outcome of its latest attempt.

    The outcome is `skipped` if the search had no results, `failed` if the first page is missing or any page is
    invalid, and `landed` otherwise. A landed search `is_complete` if its record count reaches the reported total.
    """
    records_df = (
        _parse_pages(pages_df)
        .distinct()
        .select("*", posexplode_outer("report_keys").alias("place", "report_key"))
    )
    attempts_df = records_df.groupBy(*ATTEMPT_KEY).agg(
        *[
            _get_first_page_value(name).alias(name)
            for name in (*SEARCH_PARAM_COLUMNS, "http_status", "total")
        ],
        bool_and("is_good").alias("all_good"),
        count("place").alias("n_records"),
        count_distinct("report_key").alias("n_reports"),
    )
    outcome = (
        when((col("http_status") == _NOTHING_FOUND) | (col("total") == 0), "skipped")
        .when(isnull("total") | ~col("all_good"), "failed")
        .otherwise("landed")
    )
    is_landed = outcome == "landed"
    return get_latest_per_key(attempts_df, ["request_id"], ["attempt"]).select(
        *ATTEMPT_KEY,
        *SEARCH_PARAM_COLUMNS,
        outcome.alias("outcome"),
        "total",
        *[
            when(is_landed, col(name)).otherwise(0).alias(name)
            for name in ("n_records", "n_reports")
        ],
        (is_landed & (col("n_records") >= col("total"))).alias("is_complete"),
    )


def extract_page_records(pages_df: DataFrame, attempts_df: DataFrame) -> DataFrame:
    """Return the given attempts' deduplicated pages with records as JSON `elements`, preserving unknown fields."""
    results = parse_json_object(col("body"), record(results=TEXT))["results"]
    matched_df = pages_df.select(
        *ATTEMPT_KEY, "page_skip", results.alias("results")
    ).join(attempts_df, ATTEMPT_KEY)
    deduped_df = get_latest_per_key(
        matched_df, ["request_id", "page_skip"], ["attempt"]
    )
    return deduped_df.withColumn(
        "elements", substring("results", 2, length("results") - 2)
    ).drop("results")


def find_missing_pages(pages_df: DataFrame) -> DataFrame:
    """Return the pages missing from each search's latest attempt, based on its first page's pagination metadata.

    The `reason` is `absent` if there was no response, `empty` if it had no records, and `bad` otherwise.
    """
    parsed_df = materialize(
        _parse_pages(pages_df)
        .withColumn("n_records", array_size("report_keys"))
        .drop("report_keys")
    )
    attempts_df = parsed_df.groupBy(*ATTEMPT_KEY).agg(
        *[_get_first_page_value(name).alias(name) for name in ("total", "page_size")]
    )
    latest_df = get_latest_per_key(attempts_df, ["request_id"], ["attempt"]).where(
        "total > 0 AND page_size > 0"
    )
    expected_df = explode_series(
        latest_df, expr("(total - 1) div nullif(page_size, 0) + 1"), "page_number"
    ).select(
        *ATTEMPT_KEY,
        "page_number",
        ((col("page_number") - 1) * col("page_size")).alias("page_skip"),
    )
    received_df = parsed_df.select(
        *ATTEMPT_KEY, col("page_skip").cast("bigint"), "is_good", "n_records"
    ).distinct()
    reason = (
        when(isnull("is_good"), "absent")
        .when(~col("is_good"), "bad")
        .when(col("n_records") == 0, "empty")
    )
    joined_df = expected_df.join(received_df, [*ATTEMPT_KEY, "page_skip"], "left")
    return joined_df.select(
        "request_id", "page_number", "page_skip", reason.alias("reason")
    ).dropna(subset="reason")


def _parse_pages(pages_df: DataFrame) -> DataFrame:
    """Parse page metadata and drop the body. `is_good` marks a successful response with a list of results."""
    is_valid = isnotnull("envelope.results")
    page_size, total = (
        safe_cast(col("envelope.meta.results")[name], LongType())
        for name in ("limit", "total")
    )
    body = col("body")
    envelope = when(
        (col("http_status") == _OK) & is_json(body),
        parse_json_object(body, ENVELOPE_SCHEMA),
    )
    return pages_df.withColumn("envelope", envelope).select(
        *ATTEMPT_KEY,
        *SEARCH_PARAM_COLUMNS,
        "page_skip",
        "http_status",
        is_valid.alias("is_good"),
        when(is_valid, coalesce(total, lit(0))).alias("total"),
        page_size.alias("page_size"),
        col("envelope.results.mdr_report_key").alias("report_keys"),
    )


def _get_first_page_value(column: str) -> Column:
    return F.max(when(col("page_skip") == 0, col(column)))
