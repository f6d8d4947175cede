"""Queries that build the star schema (staging, dimensions and fact table) and user-defined models."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, isnull, length, lit, when

from devigil.functions.patterns import literal_at_index
from devigil.models import dimensions
from devigil.models.dimensions import (
    DIM_DATES,
    DIM_DEVICES,
    DIMENSIONS,
    DIM_EVENT_TYPES,
    DIM_MANUFACTURERS,
    Calendar,
)
from devigil.models.fact import FACT_TABLE, FACT_COLUMNS
from devigil.models.reports import (
    REPORT_KEY,
    SEVERITY_RANK,
    current,
    device_count,
    product_code,
    parse_date_received,
)
from devigil.models.staging import STAGED_FIELDS, get_current_events, stage_raw_reports
from devigil.operators.incremental import KeepLatest, filter_since_high_water_mark
from devigil.plans.build import ModelContext, Model, build, count_model_rows
from devigil.plans.load import RAW_TABLE
from devigil.plans.project import Project
from devigil.plans.star import (
    STAGING_VIEW,
    define_all_models,
    define_fact_model,
    define_staging_model,
    define_star_models,
)
from devigil.quality.checks import with_failed_checks
from devigil.queries.inputs import CUTOFF, RUN_DATE, InputTables
from devigil.storage.warehouse import Warehouse

CALENDAR_DAYS = 2_500
EXAMPLE_PROJECT = Path(__file__).with_name("report_watch")

REPORT_SUMMARY_CONTRACT = {
    "event_key": "string",
    "date_received": "date",
    "event_type": "string",
    "n_devices": "int",
    "loaded_at": "timestamp_ntz",
}


def stage_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Define the staging view, and return its 14 data columns for every raw row."""
    inputs = InputTables(spark, folder)
    return (
        _build_warehouse(inputs, define_staging_model(inputs.name_rules()))
        .read(STAGING_VIEW)
        .select(*STAGED_FIELDS, "loaded_at")
    )


def dim_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Write the date dimension up to the latest load date."""
    (max_loaded_at,) = InputTables(spark, folder).raw().agg(F.max("loaded_at")).first()
    calendar = Calendar(
        max_loaded_at.date() if max_loaded_at else date.min, max_days=CALENDAR_DAYS
    )
    return Warehouse.scratch(spark).store(
        DIM_DATES.name, dimensions.build_date_dimension(spark, calendar)
    )


def dim_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Write the device dimension."""
    inputs = InputTables(spark, folder)
    return Warehouse.scratch(spark).store(
        DIM_DEVICES.name,
        dimensions.build_devices_from_raw(inputs.raw(), inputs.name_rules()),
    )


def dim_manufacturers(spark: SparkSession, folder: str) -> DataFrame:
    """Write the manufacturer dimension."""
    inputs = InputTables(spark, folder)
    staged = stage_raw_reports(inputs.raw(), inputs.name_rules())
    return Warehouse.scratch(spark).store(
        DIM_MANUFACTURERS.name, dimensions.manufacturer_rows(staged)
    )


def dim_event_types(spark: SparkSession, folder: str) -> DataFrame:
    """Write the event type dimension."""
    return Warehouse.scratch(spark).store(
        DIM_EVENT_TYPES.name,
        dimensions.event_type_rows(InputTables(spark, folder).raw()),
    )


def fact_full_refresh(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the dimension and fact tables from all raw rows, and return the fact table."""
    inputs = InputTables(spark, folder)
    return (
        _build_warehouse(
            inputs, *define_star_models(inputs.name_rules(), Calendar(run_date))
        )
        .read(FACT_TABLE)
        .select(*FACT_COLUMNS)
    )


def fact_incremental_merge(
    spark: SparkSession,
    folder: str,
    cutoff: datetime = CUTOFF,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Build the fact table as of `cutoff`, merge in later loads, and label each row with its merge action."""
    inputs = InputTables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    models = [
        define_staging_model(inputs.name_rules()),
        define_fact_model(Calendar(run_date), refers_to=()),
    ]
    build(warehouse, models, sources={RAW_TABLE: inputs.raw(before=cutoff)})
    initial_fact = warehouse.read(FACT_TABLE)
    build(warehouse, models, sources={RAW_TABLE: inputs.raw()})

    in_batch = col("loaded_at") >= initial_fact.agg(F.max("loaded_at")).scalar()
    action = (
        when(isnull("was_stored"), "inserted")
        .when(in_batch, "updated")
        .otherwise("kept")
    )
    merged = warehouse.read(FACT_TABLE).join(
        initial_fact.select("event_key", lit(True).alias("was_stored")),
        "event_key",
        "left",
    )
    return merged.select(
        "event_key",
        "date_key",
        "device_key",
        "event_type_key",
        "loaded_at",
        action.alias("merge_action"),
    )


def fact_selected_rebuild(
    spark: SparkSession,
    folder: str,
    cutoff: datetime = CUTOFF,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Rebuild only the fact table, against dimensions as of `cutoff`. Late-arriving members get null foreign keys."""
    inputs = InputTables(spark, folder)
    warehouse = inputs.warehouse(RAW_TABLE)
    name_rules = inputs.name_rules()
    cutoff_models = define_star_models(
        name_rules, Calendar(cutoff.date() - timedelta(days=1))
    )
    build(
        warehouse,
        cutoff_models,
        select=["dim_*"],
        sources={RAW_TABLE: inputs.raw(before=cutoff)},
    )
    build(
        warehouse,
        define_star_models(name_rules, Calendar(run_date)),
        select=[FACT_TABLE],
        full_refresh=True,
    )
    return warehouse.read(FACT_TABLE).select(
        "event_key", *[dimension.key for dimension in DIMENSIONS]
    )


def transform_all_models(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run a full refresh of all 18 models, and return their row counts."""
    inputs = InputTables(spark, folder)
    models = define_all_models(
        inputs.name_rules(), inputs.problem_rules(), Calendar(run_date)
    )
    return count_model_rows(
        _build_warehouse(inputs, *models), [model.name for model in models]
    )


def enforce_model_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Write a summary of each report, enforcing a schema contract on column names and types."""

    def build_report_summary(context: ModelContext) -> DataFrame:
        reports = current(
            context.read(RAW_TABLE), device_count(), "event_type", parse_date_received()
        )
        return reports.selectExpr(
            "loaded_at",
            "n_devices",
            "event_type",
            "date_received",
            f"{REPORT_KEY} AS event_key",
        )

    model = Model(
        "report_summary",
        build_report_summary,
        [RAW_TABLE],
        contract=REPORT_SUMMARY_CONTRACT,
    )
    return _build_warehouse(InputTables(spark, folder), model).read(model.name)


def clustered_table_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the narratives clustered by product code and date, and return the text length of each."""

    def build_narratives(context: ModelContext) -> DataFrame:
        reports = current(
            context.read(RAW_TABLE),
            product_code(),
            parse_date_received(),
            "event_type",
            "event_text",
        )
        return reports.withColumnRenamed(REPORT_KEY, "event_key").drop(
            "loaded_at", "source_file"
        )

    model = Model(
        "narratives",
        build_narratives,
        [RAW_TABLE],
        cluster_by=["product_code", "date_received"],
    )
    narratives = _build_warehouse(InputTables(spark, folder), model).read(model.name)
    return narratives.withColumn("text_length", length("event_text")).drop("event_text")


def scalar_sql_function(spark: SparkSession, folder: str) -> DataFrame:
    """Count events per product code and severity in SQL, calling the registered function `severity_rank`."""
    SEVERITY_RANK.register(spark)
    return spark.sql(
        """
        WITH ranked AS (SELECT product_code, severity_rank(event_type) AS severity_rank FROM {reports})
        SELECT product_code, severity_rank, count(*) AS n_events FROM ranked GROUP BY product_code, severity_rank
        """,
        reports=current(InputTables(spark, folder).raw(), product_code(), "event_type"),
    )


def user_code_model(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Build the user-defined `assessment_deadlines` model as of `cutoff`, then refresh it incrementally."""
    inputs = InputTables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    event_types = Model(
        DIM_EVENT_TYPES.name,
        lambda context: dimensions.event_type_rows(context.read(RAW_TABLE)),
        [RAW_TABLE],
    )
    deadlines = Model(
        "assessment_deadlines",
        assessment_deadlines,
        reads=[RAW_TABLE, DIM_EVENT_TYPES.name],
        materialized="incremental",
        strategy=KeepLatest(["event_key"], latest_by=["loaded_at"]),
        settings={"days_by_severity": [5, 15, 30, 45]},
    )
    for raw in (inputs.raw(before=cutoff), inputs.raw()):
        build(warehouse, [event_types, deadlines], sources={RAW_TABLE: raw})
    return warehouse.read(deadlines.name)


def run_user_project(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Run the example project as of `cutoff` and again on all loads; return its table with each row's failed checks."""
    inputs = InputTables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    for run_number, raw in enumerate(
        [inputs.raw(before=cutoff), inputs.raw()], start=1
    ):
        project = Project.read(EXAMPLE_PROJECT, {"run": run_number})
        project.run(
            warehouse,
            {RAW_TABLE: raw, "device_listings": inputs.read("device_listings")},
        )
    return with_failed_checks(warehouse, "report_watch", "event_key", project.checks)


def assessment_deadlines(context: ModelContext) -> DataFrame:
    """Compute each event's assessment due date from its received date. More severe events are due sooner."""
    raw = context.read(RAW_TABLE)
    if context.is_incremental:
        raw = filter_since_high_water_mark(raw, context.this, "loaded_at")
    days_allowed = literal_at_index(
        context.settings["days_by_severity"], col("severity_rank") - 1, "int"
    )
    ranked_events = get_current_events(raw).join(
        context.read(DIM_EVENT_TYPES.name), "event_type"
    )
    return ranked_events.select(
        "event_key",
        "severity_rank",
        date_add("date_received", days_allowed).alias("due_on"),
        "loaded_at",
    )


def _build_warehouse(inputs: InputTables, *models: Model) -> Warehouse:
    warehouse = Warehouse.scratch(inputs.spark)
    build(warehouse, models, full_refresh=True, sources={RAW_TABLE: inputs.raw()})
    return warehouse
