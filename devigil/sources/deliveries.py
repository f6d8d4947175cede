"""Parse deliveries: rows of `source_file`, `landed_at` and a `body` expected to be a JSON array of reports.

A large file may be split into chunks, one per row, each with its own JSON array and a row offset in `rows_before`.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    posexplode_outer,
    when,
)
from pyspark.sql.types import StructType

from devigil.functions.json_text import array_elements, parse_json_object
from devigil.operators.ranking import get_latest_per_key
from devigil.sources.schemas import DOCUMENT_COLUMN, REPORT_SCHEMA
from devigil.storage.files import get_compression_codec
from devigil.storage.scratch import materialized

DELIVERY_KEY = ["source_file", "landed_at"]
ROW_OFFSET_COLUMN = "rows_before"
_VALIDATION_COLUMNS = ["rejection", "n_reports"]
_MALFORMED_JSON_REASON = "malformed JSON"


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery of each file, whether or not it is valid.

    Chunked input is read from a folder, which only holds the latest version, so its bodies need no shuffle.
    """
    return (
        deliveries
        if _get_row_offset_columns(deliveries)
        else get_latest_per_key(deliveries, ["source_file"], ["landed_at"])
    )


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries by key, without comparing bodies."""
    return get_latest_per_key(deliveries, DELIVERY_KEY, ["landed_at"])


def parse_deliveries(
    deliveries: DataFrame, report: StructType = REPORT_SCHEMA, whole: bool = False
) -> DataFrame:
    """Explode each body into one row per element, with a 1-based `file_row` and the fields of the `report` schema.

    Elements are parsed independently, so none affects another. With `whole`, each keeps its raw JSON as `document`.

    A delivery with no elements yields one row with a null `file_row`. If its body is not a valid JSON array,
    `rejection` gives the reason. Split the result with `get_valid_reports` and `get_delivery_outcomes`.
    """
    return _parse_elements(_explode_elements(deliveries), report, whole)


@contextmanager
def unpacked_files(
    deliveries: DataFrame, report: StructType = REPORT_SCHEMA, whole: bool = False
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the results of `parse_deliveries` and `get_delivery_outcomes`, materialized until the context exits.

    A chunked file is accepted or rejected as a unit. With `whole`, only the raw documents are materialized,
    since they already contain the fields, which are then parsed on read.
    """
    elements = (
        _explode_elements(deliveries) if whole else parse_deliveries(deliveries, report)
    )
    with materialized(
        elements, get_compression_codec(deliveries.sparkSession)
    ) as rows, _validate_by_file(rows) as (validated_rows, outcomes):
        yield (
            _parse_elements(validated_rows, report, whole) if whole else validated_rows
        ), outcomes


def _explode_elements(deliveries: DataFrame) -> DataFrame:
    rejection_reason = (
        when(col("body").rlike(r"\A\s*\["), _MALFORMED_JSON_REASON)
        .when(col("body").rlike(r"\S"), "not a JSON array")
        .otherwise("empty file")
    )
    files = deliveries.withColumn("reports", array_elements(col("body"))).withColumns(
        {
            "rejection": when(isnull("reports"), rejection_reason),
            "n_reports": array_size("reports"),
        }
    )
    # The outer explode also keeps Spark from inferring a filter that would parse every body a second time.
    offset_columns = _get_row_offset_columns(deliveries)
    elements = files.select(
        *DELIVERY_KEY,
        *offset_columns,
        *_VALIDATION_COLUMNS,
        posexplode_outer("reports").alias("place", DOCUMENT_COLUMN),
    )
    file_row = sum(map(col, offset_columns), col("place") + 1).cast("int")
    return elements.select(
        *DELIVERY_KEY,
        *offset_columns,
        *_VALIDATION_COLUMNS,
        file_row.alias("file_row"),
        DOCUMENT_COLUMN,
    )


def _parse_elements(elements: DataFrame, report: StructType, whole: bool) -> DataFrame:
    parsed = elements.withColumn(
        "report", parse_json_object(col(DOCUMENT_COLUMN), report)
    )
    return parsed.select(
        *elements.drop(DOCUMENT_COLUMN).columns,
        "report.*",
        *([DOCUMENT_COLUMN] if whole else []),
    )


@contextmanager
def _validate_by_file(rows: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    if not _get_row_offset_columns(rows):
        with materialized(get_delivery_outcomes(rows)) as outcomes:
            yield rows, outcomes
        return
    chunk_outcomes = get_delivery_outcomes(
        rows.withColumn("file_row", col("file_row") - col(ROW_OFFSET_COLUMN))
    )
    is_chunk_start = isnull("file_row") | (
        col("file_row") == col(ROW_OFFSET_COLUMN) + 1
    )
    extra_comma_rejection = when(
        (count("*") > 1) & (F.min("n_reports") == 0), _MALFORMED_JSON_REASON
    )
    rejection = coalesce(F.max("rejection"), extra_comma_rejection)
    n_reports = when(rejection.isNull(), F.sum("n_reports").cast("int"))
    outcomes = (
        chunk_outcomes.groupBy(*DELIVERY_KEY)
        .agg(rejection, n_reports)
        .toDF(*DELIVERY_KEY, *_VALIDATION_COLUMNS)
    )
    with materialized(outcomes) as outcomes:
        is_accepted = isnull("rejection")
        rows_with_outcomes = rows.drop(*_VALIDATION_COLUMNS).join(
            outcomes, DELIVERY_KEY
        )
        output_rows = rows_with_outcomes.where(
            is_accepted | is_chunk_start & (col(ROW_OFFSET_COLUMN) == 0)
        )
        yield output_rows.withColumn(
            "file_row", when(is_accepted, col("file_row"))
        ).drop(ROW_OFFSET_COLUMN), outcomes


def get_valid_reports(parsed_rows: DataFrame) -> DataFrame:
    """Return the reports from valid deliveries."""
    return parsed_rows.where(isnotnull("file_row")).drop(*_VALIDATION_COLUMNS)


def get_delivery_outcomes(parsed_rows: DataFrame) -> DataFrame:
    """Return one row per delivery, with either its `rejection` or its `n_reports`."""
    return parsed_rows.where(isnull("file_row") | (col("file_row") == 1)).select(
        *DELIVERY_KEY, *_VALIDATION_COLUMNS
    )


def get_rejected_deliveries(parsed_rows: DataFrame) -> DataFrame:
    """Return one row per invalid delivery, with its `rejection` reason."""
    # Aggregate first to block filter pushdown to the scan, which would parse every body again.
    return (
        get_delivery_outcomes(parsed_rows)
        .groupBy(*DELIVERY_KEY)
        .agg(F.max("rejection").alias("rejection"))
        .dropna()
    )


def _get_row_offset_columns(rows: DataFrame) -> list[str]:
    return [ROW_OFFSET_COLUMN] if ROW_OFFSET_COLUMN in rows.columns else []
