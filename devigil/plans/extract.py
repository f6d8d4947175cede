"""Extract reports into one landing file per monitored product and week, or directly into the raw table."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    date_add,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    to_json,
    when,
)

from devigil.functions.casts import compact_date
from devigil.functions.dates import (
    format_compact_date,
    sunday_on_or_before,
    literal,
    reporting_week_start,
)
from devigil.models.reports import REPORT_KEY
from devigil.models.search import search
from devigil.operators.frames import create_literal_df
from devigil.operators.series import explode_date_spine
from devigil.plans.load import replace_files
from devigil.sources.folders import list_folder
from devigil.sources.json_arrays import write_json_arrays
from devigil.sources.schemas import DOCUMENT_COLUMN, REPORT_SCHEMA
from devigil.sources.search_pages import (
    ATTEMPT_KEY,
    SEARCH_PARAM_COLUMNS,
    extract_page_records,
    get_search_outcomes,
)
from devigil.storage.files import FileStore
from devigil.storage.scratch import materialize, materialized
from devigil.storage.warehouse import Warehouse

ProductFolders = Mapping[str, str]

# Maps each monitored product code to its folder in the landing area.
MONITORED_PRODUCTS: ProductFolders = {"DYE": "heart-valves", "MUD": "pulse-oximeters"}
OTHER_DEVICES_FOLDER = "other-devices"

_WEEKLY_FILE_COLUMNS = ["file_path", "product_code", "week_start"]


def extract_weeks(
    source_df: DataFrame,
    landing_folder: str,
    start: date | None = None,
    end: date | None = None,
    products: ProductFolders = MONITORED_PRODUCTS,
) -> DataFrame:
    """Write the current reports as one JSON array file per product and week, and return a summary of each file.

    `start` and `end` filter weeks by their start date (Sunday); by default, all weeks with reports are written.
    No file is created for an empty week, but a file from an earlier run is emptied, which withdraws its reports.
    """
    hits_df = _get_weekly_hits(
        source_df, products, start, end, _get_report_json(source_df)
    )
    fragments_df = hits_df.select(
        *_WEEKLY_FILE_COLUMNS,
        col(REPORT_KEY).alias("position"),
        col("content").alias("elements"),
    )
    if FileStore(source_df.sparkSession, landing_folder).exists(landing_folder):
        existing_files_df = _filter_weekly_files(
            list_folder(source_df.sparkSession, landing_folder, "*.json"),
            products,
            start,
            end,
        )
        fragments_df = fragments_df.unionByName(
            materialize(existing_files_df), allowMissingColumns=True
        )
    files_df = write_json_arrays(fragments_df, landing_folder, in_ranges=True)
    return files_df.selectExpr(
        *_WEEKLY_FILE_COLUMNS,
        "n_pieces AS n_reports",
        "first_position AS first_key",
        "last_position AS last_key",
    )


def get_last_full_week_start(run_date: date) -> date:
    """Return the start date (Sunday) of the last week that ended before the run date."""
    return sunday_on_or_before(run_date) - timedelta(weeks=1)


def land_searches(
    pages_df: DataFrame,
    landing_folder: str,
    products: ProductFolders = MONITORED_PRODUCTS,
) -> DataFrame:
    """Write each successful search's records to a landing file in page order, and return every search's outcome.

    Files are named after the search parameters and request ID: `folder/CODE_start_end_request.json`.
    """
    path = when(
        col("outcome") == "landed",
        _build_file_path(products, *map(col, (*SEARCH_PARAM_COLUMNS, "request_id"))),
    )
    outcomes_df = materialize(
        get_search_outcomes(pages_df)
        .withColumn("file_path", path)
        .drop(*SEARCH_PARAM_COLUMNS)
    )
    successful_df = outcomes_df.select(*ATTEMPT_KEY, "file_path").dropna()
    with materialized(
        extract_page_records(pages_df, successful_df).withColumnRenamed(
            "page_skip", "position"
        )
    ) as fragments_df:
        write_json_arrays(fragments_df, landing_folder)
    return outcomes_df


def backfill(
    warehouse: Warehouse,
    source_df: DataFrame,
    start: date,
    end: date,
    loaded_at: datetime,
    products: ProductFolders = MONITORED_PRODUCTS,
) -> DataFrame:
    """Extract and load every week whose Sunday is between `start` and `end` inclusive; return each week's outcome.

    Each week replaces only the raw rows from its own file, so a single pass over the source is equivalent to one
    run per week, and is idempotent and order-independent. Empty weeks are marked `skipped` and change nothing.
    """
    # Defer serializing the declared fields to JSON so that the redundant copy is not shuffled or materialized.
    content = struct(
        *REPORT_SCHEMA.names,
        *([DOCUMENT_COLUMN] if DOCUMENT_COLUMN in source_df.columns else []),
    )
    with materialized(
        _get_weekly_hits(source_df, products, start, end, content)
    ) as hits_df:
        metadata_columns = literal(loaded_at).alias("loaded_at"), col(
            "file_path"
        ).alias("source_file")
        reports_df = hits_df.select("content.*", "file_path")
        replace_files(
            warehouse,
            reports_df.select(
                *REPORT_SCHEMA.names,
                *metadata_columns,
                _get_report_json(reports_df).alias(DOCUMENT_COLUMN),
            ),
        )
        load_counts_df = materialize(
            hits_df.groupBy(*_WEEKLY_FILE_COLUMNS).agg(count("*").alias("n_reports"))
        )

    codes_df = create_literal_df(
        warehouse.spark, [(code,) for code in products], "product_code string"
    )
    weeks_df = explode_date_spine(
        codes_df,
        "week",
        _sunday_on_or_after(start),
        sunday_on_or_before(end) + timedelta(weeks=1),
        "week_start",
    )
    weekly_counts_df = weeks_df.join(
        load_counts_df, ["product_code", "week_start"], "left"
    ).fillna({"n_reports": 0})
    return weekly_counts_df.select(
        "product_code",
        "week_start",
        when(col("n_reports") > 0, "loaded").otherwise("skipped").alias("outcome"),
        "n_reports",
        F.sum("n_reports")
        .over(Window.partitionBy("product_code").orderBy("week_start"))
        .alias("reports_so_far"),
    )


def _get_weekly_hits(
    source_df: DataFrame,
    products: ProductFolders,
    start: date | None,
    end: date | None,
    content: Column,
) -> DataFrame:
    first_day = start and _sunday_on_or_after(start)
    last_day = end and sunday_on_or_before(end) + timedelta(days=6)
    hits_df = search(source_df, list(products), first_day, last_day, content)
    path = _build_week_path(products, col("product_code"), col("week_start"))
    return hits_df.withColumn(
        "week_start", reporting_week_start(col("date_received"))
    ).withColumn("file_path", path)


def _get_report_json(source_df: DataFrame) -> Column:
    """Return the report's full JSON document if available, otherwise its declared fields serialized as JSON."""
    fallback_json = to_json(struct(*REPORT_SCHEMA.names))
    return (
        coalesce(DOCUMENT_COLUMN, fallback_json)
        if DOCUMENT_COLUMN in source_df.columns
        else fallback_json
    )


def _filter_weekly_files(
    files_df: DataFrame, products: ProductFolders, start: date | None, end: date | None
) -> DataFrame:
    """Return the `file_path` of each listed file that an extract of these products and weeks would overwrite."""
    code, first_day = (
        regexp_extract("source_file", r"([^/]+)_(\d{8})_\d{8}\.json\z", group)
        for group in (1, 2)
    )
    week_start = reporting_week_start(compact_date(first_day))
    is_in_range = week_start.between(
        literal(start or date.min), literal(end or date.max)
    )
    is_weekly_file = code.isin(*products) & (
        col("source_file") == _build_week_path(products, code, week_start)
    )
    return files_df.where(is_weekly_file & is_in_range).select(
        col("source_file").alias("file_path")
    )


def _build_week_path(
    products: ProductFolders, code: Column, week_start: Column
) -> Column:
    return _build_file_path(
        products,
        code,
        format_compact_date(week_start),
        format_compact_date(date_add(week_start, 6)),
    )


def _build_file_path(
    products: ProductFolders, code: Column, *name_parts: Column
) -> Column:
    folder = create_map(*[lit(text) for entry in products.items() for text in entry])[
        code
    ]
    # The name parts come from the data, so sanitize them to prevent path traversal and hidden files.
    file_stem = regexp_replace(concat_ws("_", code, *name_parts), r"\A_|[^\w-]", "-")
    return concat(
        coalesce(folder, lit(OTHER_DEVICES_FOLDER)), lit("/"), file_stem, lit(".json")
    )


def _sunday_on_or_after(day: date) -> date:
    return sunday_on_or_before(day + timedelta(days=6))
