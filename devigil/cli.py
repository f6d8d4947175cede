"""Command-line interface with one command per scheduled job. Every command is safe to rerun after an interruption."""

from __future__ import annotations

import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from devigil.analytics.loads import extract_source_folder
from devigil.functions.dates import utc_now
from devigil.models.categories import ProblemRules
from devigil.models.default_rules import (
    get_default_name_rules,
    get_default_problem_rules,
)
from devigil.models.dimensions import Calendar
from devigil.models.names import NameRules
from devigil.models.staging import stage_from_documents
from devigil.operators.incremental import replace_days
from devigil.operators.snapshots import Snapshot
from devigil.plans.build import Model, build
from devigil.plans.extract import (
    MONITORED_PRODUCTS,
    backfill,
    extract_weeks,
    land_searches,
    get_last_full_week_start,
)
from devigil.plans.load import (
    RAW_TABLE,
    load_code_list,
    load_deliveries,
    get_next_load_time,
    get_rejected_files,
    read_pending_deliveries,
)
from devigil.plans.project import Project
from devigil.plans.repair import repair_fact
from devigil.plans.star import STAR_CHECKS, define_all_models
from devigil.plans.weekly import run_from_source, run_week
from devigil.quality.checks import has_errors, run_checks
from devigil.quality.freshness import freshness, with_freshness_status
from devigil.session import build_session
from devigil.sources.code_lists import infer_csv_schema, read_csv_files
from devigil.storage.warehouse import Warehouse
from devigil.streaming.landing import FILES_PER_BATCH, stream_landing_folder

# Commands that run data quality checks return their results with a `status` column.
Command = Callable[[SparkSession, Namespace], DataFrame | None]

MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return the exit code: 1 if any check has error status, otherwise 0."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    results_df = options.command(spark or build_session(), options)
    if results_df is None:
        return 0
    _show(results_df.orderBy(results_df["status"] == "pass"))
    return int(has_errors(results_df))


def _weekly_run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load new files from the landing folder, refresh all models and run data quality checks."""
    warehouse = Warehouse(spark, options.warehouse)
    run = run_week(
        warehouse,
        read_pending_deliveries(warehouse, options.landing),
        _load_models(spark, options),
        options.run_date,
    )
    _show(get_rejected_files(warehouse, run.loaded_at))
    return run.check_results


def _scheduled_run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Extract and load the last full week before the run date, refresh all models and run data quality checks."""
    warehouse = Warehouse(spark, options.warehouse)
    source_df = spark.read.parquet(options.source)
    models = _load_models(spark, options)
    products = dict(options.products)
    run = run_from_source(
        warehouse, source_df, options.landing, models, options.run_date, products
    )
    _show(get_rejected_files(warehouse, run.loaded_at))
    return run.check_results


def _extract(spark: SparkSession, options: Namespace) -> None:
    """Land one JSON file per monitored product and week. Defaults to the last full week before the run date."""
    source_df = spark.read.parquet(options.source)
    week_start = get_last_full_week_start(options.run_date)
    _show(
        extract_weeks(
            source_df,
            options.landing,
            options.start or week_start,
            options.end or week_start,
            dict(options.products),
        )
    )


def _land_searches(spark: SparkSession, options: Namespace) -> None:
    """Land one JSON file per successful logged search."""
    outcomes_df = land_searches(
        spark.read.parquet(options.source), options.landing, dict(options.products)
    )
    _show(outcomes_df.groupBy("outcome", "is_complete").count())


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load new files from the landing folder into the raw table and show any rejected files."""
    warehouse = Warehouse(spark, options.warehouse)
    loaded_at = get_next_load_time(warehouse, utc_now())
    load_deliveries(
        warehouse, read_pending_deliveries(warehouse, options.landing), loaded_at
    )
    _show(get_rejected_files(warehouse, loaded_at))


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Extract and load every week whose starting Sunday falls between start and end, inclusive."""
    warehouse = Warehouse(spark, options.warehouse)
    source_df = spark.read.parquet(options.source)
    loaded_at = get_next_load_time(warehouse, utc_now())
    _show(
        backfill(
            warehouse,
            source_df,
            options.start,
            options.end,
            loaded_at,
            dict(options.products),
        )
    )


def _build(spark: SparkSession, options: Namespace) -> None:
    """Build the selected models, or all models by default."""
    build(
        Warehouse(spark, options.warehouse),
        _load_models(spark, options),
        options.select,
        options.full_refresh,
    )


def _project(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build the SQL models in a project folder and run its tests."""
    sources = {name: spark.read.parquet(path) for name, path in options.sources}
    project = Project.read(options.project, dict(options.set))
    return project.run(
        Warehouse(spark, options.warehouse),
        sources,
        options.select,
        options.full_refresh,
    )


def _repair(spark: SparkSession, options: Namespace) -> None:
    """Remove withdrawn reports from the fact table, falling back to any remaining versions."""
    repair_fact(
        Warehouse(spark, options.warehouse),
        _load_name_rules(spark, options),
        Calendar(options.run_date),
    )


def _restage(spark: SparkSession, options: Namespace) -> None:
    """Extract fields missing from the load-time schema from the raw documents and save them as a table."""
    warehouse = Warehouse(spark, options.warehouse)
    warehouse.store(
        options.table,
        stage_from_documents(
            warehouse.read(RAW_TABLE), dict(options.texts), dict(options.lists)
        ),
    )


def _test(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run the declared data quality checks on the stored star schema."""
    checks = [
        replace(check, store_failures="table" if options.store_failures else None)
        for check in STAR_CHECKS
    ]
    return run_checks(Warehouse(spark, options.warehouse), checks)


def _freshness(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report the time since each product folder was last loaded."""
    freshness_df = freshness(
        Warehouse(spark, options.warehouse).read(RAW_TABLE),
        "loaded_at",
        utc_now(),
        [extract_source_folder()],
    )
    return with_freshness_status(
        freshness_df,
        timedelta(days=options.warn_days),
        timedelta(days=options.error_days),
    )


def _load_code_list(spark: SparkSession, options: Namespace) -> None:
    """Overwrite a table with the CSV files in a folder and show any rejected records."""
    warehouse = Warehouse(spark, options.warehouse)
    schema = infer_csv_schema(
        spark,
        options.source,
        {name: DataType.fromDDL(ddl) for name, ddl in options.types},
    )
    load_code_list(
        warehouse, options.table, read_csv_files(spark, options.source), schema
    )
    _show(warehouse.read(f"{options.table}_rejected"))


def _snapshot(spark: SparkSession, options: Namespace) -> None:
    """Apply unprocessed extracts to a snapshot history table."""
    check_columns = "all" if options.check == ["all"] else options.check
    snapshot = Snapshot(
        options.key, options.updated_at, check_columns, options.hard_deletes
    )
    history_table = Warehouse(spark, options.warehouse).table(options.table)
    snapshot.catch_up(
        history_table, spark.read.parquet(options.source), options.time_column
    )


def _reprocess(spark: SparkSession, options: Namespace) -> None:
    """Overwrite a table's rows in the date range [start, end) with the source rows for that range."""
    table = Warehouse(spark, options.warehouse).table(options.table)
    source_df = spark.read.parquet(options.source)
    replace_days(
        table,
        source_df,
        options.time_column,
        options.start,
        options.end,
        options.days_per_commit,
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Stream from the landing folder and upsert each new or changed file into the fact table."""
    warehouse = Warehouse(spark, options.warehouse)
    name_rules = _load_name_rules(spark, options)
    trigger_options = {
        "interval": options.interval,
        "files_per_batch": options.files_per_batch,
    }
    stream_landing_folder(
        options.landing, warehouse, name_rules, **trigger_options
    ).awaitTermination()


def _preview(spark: SparkSession, options: Namespace) -> None:
    """Preview rows from a stored table."""
    _show(Warehouse(spark, options.warehouse).read(options.table))


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a folder of Parquet tables."""
    query = pkgutil.resolve_name(f"devigil.queries.{options.name}")
    param_types = {
        name: (*get_args(hint), hint)[0] for name, hint in get_type_hints(query).items()
    }
    parsers = {
        name: getattr(param_type, "fromisoformat", param_type)
        for name, param_type in param_types.items()
    }
    result_df = query(
        spark,
        options.source,
        **{name: parsers.get(name, str)(text) for name, text in options.set},
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        _show(result_df)


def _load_models(spark: SparkSession, options: Namespace) -> list[Model]:
    custom_models = [
        Model.from_sql(path.stem, path.read_text()) for path in options.models
    ]
    return (
        define_all_models(
            _load_name_rules(spark, options),
            _load_problem_rules(spark, options),
            Calendar(options.run_date),
        )
        + custom_models
    )


def _load_name_rules(spark: SparkSession, options: Namespace) -> NameRules:
    path = options.name_rules
    return (
        NameRules.from_table(spark.read.parquet(path))
        if path
        else get_default_name_rules()
    )


def _load_problem_rules(spark: SparkSession, options: Namespace) -> ProblemRules:
    path = options.problem_rules
    return (
        ProblemRules.from_table(spark.read.parquet(path))
        if path
        else get_default_problem_rules()
    )


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=60)


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_DATE_ARGUMENT = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "warehouse": {"required": True, "help": "folder of the stored tables"},
    "landing": {"required": True, "help": "folder of the landed JSON files"},
    "source": {"required": True, "help": "path of the input"},
    "table": {"required": True, "help": "name of a stored table"},
    "start": {"required": True, **_DATE_ARGUMENT},
    "end": {"required": True, **_DATE_ARGUMENT},
    "run-date": {
        "default": utc_now().date(),
        "help": "last day of the calendar; default: today",
        **_DATE_ARGUMENT,
    },
    "name-rules": {"help": "Parquet table of name rules; default: the built-in ones"},
    "problem-rules": {
        "help": "Parquet table of category rules; default: the built-in ones"
    },
    "products": {
        "nargs": "+",
        "type": _pair,
        "default": MONITORED_PRODUCTS,
        "metavar": "CODE=FOLDER",
    },
    "models": {
        "nargs": "+",
        "type": Path,
        "default": (),
        "metavar": "NAME.sql",
        "help": "further SQL models",
    },
    "project": {
        "required": True,
        "type": Path,
        "help": "folder of SQL models and their project.toml",
    },
    "sources": {
        "nargs": "+",
        "type": _pair,
        "default": (),
        "metavar": "NAME=PATH",
        "help": "outside Parquet tables",
    },
    "texts": {
        "nargs": "+",
        "type": _pair,
        "default": (),
        "metavar": "COLUMN=PATH",
        "help": "strings, by dotted path",
    },
    "lists": {
        "nargs": "+",
        "type": _pair,
        "default": (),
        "metavar": "COLUMN=PATH",
        "help": "arrays, by dotted path",
    },
    "files-per-batch": {"type": int, "default": FILES_PER_BATCH},
    "select": {
        "nargs": "+",
        "default": (),
        "help": "models, such as dim_* or fct_adverse_events+",
    },
    "full-refresh": {
        "action": "store_true",
        "help": "rebuild incremental models from all rows",
    },
    "store-failures": {
        "action": "store_true",
        "help": "keep each test's failures as a table",
    },
    "warn-days": {"type": float, "default": 8, "help": "age that warns; default: 8"},
    "error-days": {
        "type": float,
        "default": 15,
        "help": "age that is an error; default: 15",
    },
    "types": {
        "nargs": "+",
        "type": _pair,
        "default": (),
        "metavar": "COLUMN=TYPE",
        "help": "default: inferred",
    },
    "time-column": {"required": True, "help": "column that dates the source's rows"},
    "key": {"required": True, "nargs": "+", "help": "columns that identify a row"},
    "updated-at": {"help": "column with the source's change stamp"},
    "check": {"nargs": "+", "help": "columns whose change opens a version, or: all"},
    "hard-deletes": {
        "choices": ["ignore", "invalidate", "new_record"],
        "default": "ignore",
    },
    "days-per-commit": {"type": int, "help": "default: all days at once"},
    "interval": {"help": "such as '5 minutes'; default: stop when no file is left"},
    "name": {
        "required": True,
        "help": "module and function, such as dashboard.overview_kpis",
    },
    "set": {
        "nargs": "+",
        "type": _pair,
        "default": (),
        "metavar": "NAME=VALUE",
        "help": "arguments or variables",
    },
    "output": {"help": "new folder for the result as Parquet; default: show it"},
}

# Maps each command to its options. A trailing question mark makes a required option optional.
_COMMANDS: dict[Command, str] = {
    _weekly_run: "warehouse landing run-date name-rules problem-rules models",
    _scheduled_run: "warehouse source landing run-date products name-rules problem-rules models",
    _extract: "source landing start? end? run-date products",
    _land_searches: "source landing products",
    _load: "warehouse landing",
    _backfill: "warehouse source start end products",
    _build: "warehouse select full-refresh run-date name-rules problem-rules models",
    _project: "warehouse project sources set select full-refresh",
    _repair: "warehouse run-date name-rules",
    _restage: "warehouse table texts lists",
    _test: "warehouse store-failures",
    _freshness: "warehouse warn-days error-days",
    _load_code_list: "warehouse table source types",
    _snapshot: "warehouse table source time-column key updated-at check hard-deletes",
    _reprocess: "warehouse table source time-column start end days-per-commit",
    _stream: "warehouse landing interval files-per-batch name-rules",
    _preview: "warehouse table",
    _query: "name source set output",
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("devigil", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, option_names in _COMMANDS.items():
        command_name = command.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            command_name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in option_names.split():
            flag = option.rstrip("?")
            overrides = {"required": False} if option.endswith("?") else {}
            subparser.add_argument(f"--{flag}", **_OPTIONS[flag] | overrides)
    return parser
