"""Report ingestion: search, extraction, landing, loading and the downstream weekly run."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    isnull,
    sort_array,
    struct,
    when,
)

from devigil.analytics.loads import compute_backfill_workload, withdrawals
from devigil.functions.dates import literal
from devigil.models.dimensions import Calendar
from devigil.models.fact import FACT_TABLE
from devigil.models.reports import REPORT_KEY, device_count
from devigil.models.search import paginate_hits, search
from devigil.models.staging import flatten, stage_from_documents
from devigil.plans.build import build
from devigil.plans.extract import (
    backfill,
    extract_weeks,
    land_searches,
    get_last_full_week_start,
)
from devigil.plans.load import (
    LOAD_LOG_TABLE,
    RAW_TABLE,
    load_code_list,
    load_deliveries,
    summarize_load_changes,
    get_next_load_time,
    read_pending_deliveries,
)
from devigil.plans.repair import repair_fact
from devigil.plans.star import (
    define_all_models,
    define_fact_model,
    define_staging_model,
)
from devigil.plans.weekly import run_from_source, run_week
from devigil.queries.inputs import MONITORED_SINCE, RUN_DATE, RUN_TIME, InputTables
from devigil.sources.code_lists import PRODUCT_CODES_SCHEMA
from devigil.sources.deliveries import (
    deduplicate_deliveries,
    get_rejected_deliveries,
    get_valid_reports,
    parse_deliveries,
)
from devigil.sources.schemas import CODED_REPORT_SCHEMA
from devigil.sources.search_pages import find_missing_pages
from devigil.storage.scratch import create_scratch_folder
from devigil.storage.warehouse import Warehouse


def weekly_run(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Initialize the fact table from the raw table, run the weekly job on the landed files, and return the facts."""
    inputs = InputTables(spark, folder)
    warehouse = inputs.warehouse(RAW_TABLE)
    name_rules = inputs.name_rules()
    calendar = Calendar(run_date)
    build(
        warehouse,
        [define_staging_model(name_rules), define_fact_model(calendar, refers_to=())],
    )
    models = define_all_models(name_rules, inputs.problem_rules(), calendar)
    run = run_week(warehouse, inputs.read("landed_files"), models, run_date)
    from_this_run = (col("loaded_at") >= literal(run.loaded_at)).alias("from_this_run")
    return warehouse.read(FACT_TABLE).select(
        "event_key",
        "date_key",
        "manufacturer_key",
        "event_type_key",
        "product_problems",
        from_this_run,
    )


def scheduled_run_from_source(
    spark: SparkSession, folder: str, run_date: date = date(2025, 10, 22)
) -> DataFrame:
    """Backfill a new warehouse with all earlier weeks, process the last full week, and return the facts."""
    inputs = InputTables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    landing_path = create_scratch_folder(spark).path
    name_rules = inputs.name_rules()
    calendar = Calendar(run_date)
    week_start = get_last_full_week_start(run_date)
    extract_weeks(
        inputs.raw(), landing_path, MONITORED_SINCE, week_start - timedelta(weeks=1)
    )
    load_deliveries(
        warehouse,
        read_pending_deliveries(warehouse, landing_path),
        datetime.combine(week_start, time()),
    )
    build(
        warehouse,
        [define_staging_model(name_rules), define_fact_model(calendar, refers_to=())],
    )

    models = define_all_models(name_rules, inputs.problem_rules(), calendar)
    run = run_from_source(warehouse, inputs.raw(), landing_path, models, run_date)
    source_files = array_join(sort_array(collect_set("source_file")), ",").alias(
        "source_files"
    )
    source_files_df = (
        warehouse.read(RAW_TABLE)
        .groupBy(col(REPORT_KEY).alias("event_key"))
        .agg(source_files)
    )
    from_this_run = (col("loaded_at") >= literal(run.loaded_at)).alias("from_this_run")
    fact_df = warehouse.read(FACT_TABLE).join(source_files_df, "event_key")
    return fact_df.select(
        "event_key", "date_key", "event_type_key", "source_files", from_this_run
    )


def repair_fact_after_reload(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the fact table, load the landed files, repair the table, and return the action taken for each report."""
    inputs = InputTables(spark, folder)
    warehouse = inputs.warehouse(RAW_TABLE)
    name_rules = inputs.name_rules()
    calendar = Calendar(run_date)
    build(
        warehouse,
        [define_staging_model(name_rules), define_fact_model(calendar, refers_to=())],
    )
    lineage = struct("loaded_at", "source_file")
    before_df = warehouse.read(FACT_TABLE).select("event_key", lineage.alias("before"))
    loaded_at = get_next_load_time(warehouse, datetime.combine(run_date, time()))
    load_deliveries(warehouse, inputs.read("landed_files"), loaded_at)
    repair_fact(warehouse, name_rules, calendar)

    action = (
        when(isnull("after"), "deleted")
        .when(isnull("before"), "inserted")
        .when(col("loaded_at") == literal(loaded_at), "updated")
        .when(col("after") != col("before"), "reverted")
        .otherwise("kept")
    )
    comparison_df = (
        warehouse.read(FACT_TABLE)
        .withColumn("after", lineage)
        .join(before_df, "event_key", "full")
    )
    return comparison_df.select(
        "event_key",
        action.alias("action"),
        "source_file",
        "event_type_key",
        "manufacturer_key",
    )


def restage_new_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed files, then stage the undeclared `intake` field using only the raw table."""
    warehouse = Warehouse.scratch(spark)
    load_deliveries(
        warehouse, InputTables(spark, folder).read("landed_files"), RUN_TIME
    )
    string_fields = {"intake_channel": "intake.channel"}
    array_fields = {"intake_flags": "intake.flags"}
    return stage_from_documents(warehouse.read(RAW_TABLE), string_fields, array_fields)


def search_reports_paged(
    spark: SparkSession,
    folder: str,
    product_code: str = "DYE",
    start_date: date = MONITORED_SINCE,
    end_date: date = RUN_DATE,
) -> DataFrame:
    """Return all reports for a product code and date range, paginated at 1,000 per page."""
    return paginate_hits(
        search(
            InputTables(spark, folder).raw(), [product_code], start_date, end_date
        ).drop("product_code")
    )


def extract_weekly_files(spark: SparkSession, folder: str) -> DataFrame:
    """Land one JSON file per monitored product and week, and list the files."""
    return extract_weeks(
        InputTables(spark, folder).raw(), f"{create_scratch_folder(spark).path}/landing"
    )


def assemble_search_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Land one JSON file per successful logged search, and return the outcome of every search."""
    pages_df = InputTables(spark, folder).read("api_pages")
    return land_searches(pages_df, f"{create_scratch_folder(spark).path}/landing").drop(
        "file_path"
    )


def missing_page_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the expected pages that each logged search did not fetch."""
    return find_missing_pages(InputTables(spark, folder).read("api_pages"))


def load_landed_files(
    spark: SparkSession, folder: str, loaded_at: datetime = RUN_TIME
) -> DataFrame:
    """Load the landed files into an empty raw table, and return summary columns for each row."""
    warehouse = Warehouse.scratch(spark)
    load_deliveries(
        warehouse, InputTables(spark, folder).read("landed_files"), loaded_at
    )
    return warehouse.read(RAW_TABLE).select(
        "source_file",
        "file_row",
        "loaded_at",
        REPORT_KEY,
        "date_received",
        "event_type",
        device_count(),
    )


def reload_source_files(
    spark: SparkSession, folder: str, loaded_at: datetime = RUN_TIME
) -> DataFrame:
    """Load the landed files into the existing raw table, and summarize the row changes per file."""
    inputs = InputTables(spark, folder)
    warehouse = inputs.warehouse(RAW_TABLE)
    before_df = warehouse.read(RAW_TABLE)
    load_deliveries(warehouse, inputs.read("landed_files"), loaded_at)
    return summarize_load_changes(
        before_df, warehouse.read(RAW_TABLE), warehouse.read(LOAD_LOG_TABLE)
    )


def rejected_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deliveries that cannot be loaded, each with its rejection reason."""
    return get_rejected_deliveries(
        parse_deliveries(
            InputTables(spark, folder).read("landed_files"), CODED_REPORT_SCHEMA
        )
    )


def withdrawn_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reports that the landed files remove and that appear in no other file."""
    inputs = InputTables(spark, folder)
    return withdrawals(inputs.raw(), inputs.read("landed_files"))


def stage_json_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Parse and flatten the reports of every valid delivery directly from JSON."""
    reports_df = get_valid_reports(
        parse_deliveries(
            deduplicate_deliveries(InputTables(spark, folder).read("landed_files")),
            CODED_REPORT_SCHEMA,
        )
    )
    return flatten(reports_df.withColumnRenamed("landed_at", "loaded_at")).select(
        "source_file",
        col("loaded_at").alias("landed_at"),
        "file_row",
        REPORT_KEY,
        "date_received",
        "raw_brand_name",
        "product_code",
        "device_class",
        "patient_problems",
    )


def backfill_weeks(
    spark: SparkSession,
    folder: str,
    start_date: date = MONITORED_SINCE,
    end_date: date = RUN_DATE,
) -> DataFrame:
    """Extract and load every week in a date range into a new raw table, and return each week's outcome."""
    return backfill(
        Warehouse.scratch(spark),
        InputTables(spark, folder).raw(),
        start_date,
        end_date,
        RUN_TIME,
    )


def expand_backfill_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each backfill request into days, with the reports that each would reprocess."""
    inputs = InputTables(spark, folder)
    return compute_backfill_workload(inputs.read("backfill_requests"), inputs.raw())


def load_code_list_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the product code lists into a typed table, and return it."""
    warehouse = Warehouse.scratch(spark)
    load_code_list(
        warehouse,
        "product_codes",
        InputTables(spark, folder).read("code_list_files"),
        PRODUCT_CODES_SCHEMA,
    )
    return warehouse.read("product_codes")
