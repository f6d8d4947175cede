"""Problem marts for the death and injury tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from devigil.models.categories import (
    DEATH_PATIENT,
    DEATH_PRODUCT,
    INJURY_PATIENT,
    INJURY_PRODUCT,
    Track,
)
from devigil.models.problems import (
    TRACK_COLUMNS,
    categorize_terms,
    explode_problem_terms,
    filter_serious_events,
)
from devigil.plans.build import build
from devigil.plans.star import define_mart_models, read_marts, write_marts
from devigil.queries.inputs import InputTables
from devigil.storage.warehouse import Warehouse


def explode_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Write a table of exploded problem terms for each track, and return all four combined."""
    warehouse = Warehouse.scratch(spark)
    write_marts(
        warehouse, _get_serious_event_terms(InputTables(spark, folder)), "exploded"
    )
    return read_marts(warehouse, "exploded")


def categorize_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Write a table of categorized terms for each track, and return all four combined."""
    inputs = InputTables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    write_marts(
        warehouse,
        categorize_terms(_get_serious_event_terms(inputs), inputs.problem_rules()),
        "category",
    )
    return read_marts(warehouse, "category").drop("priority")


def death_patient_root_cause(spark: SparkSession, folder: str) -> DataFrame:
    """Return the primary clinical outcome for each death event."""
    return _build_root_cause_mart(InputTables(spark, folder), DEATH_PATIENT)


def death_product_root_cause(spark: SparkSession, folder: str) -> DataFrame:
    """Return the primary device failure mode for each death event."""
    return _build_root_cause_mart(InputTables(spark, folder), DEATH_PRODUCT)


def injury_patient_root_cause(spark: SparkSession, folder: str) -> DataFrame:
    """Return the primary clinical outcome for each injury event."""
    return _build_root_cause_mart(InputTables(spark, folder), INJURY_PATIENT)


def injury_product_root_cause(spark: SparkSession, folder: str) -> DataFrame:
    """Return the primary device failure mode for each injury event."""
    return _build_root_cause_mart(InputTables(spark, folder), INJURY_PRODUCT)


def _get_serious_event_terms(inputs: InputTables) -> DataFrame:
    return explode_problem_terms(filter_serious_events(inputs.events())).select(
        *TRACK_COLUMNS, "event_key", "problem"
    )


def _build_root_cause_mart(inputs: InputTables, track: Track) -> DataFrame:
    """Build the track's exploded, category and root cause tables, and return the root cause table."""
    warehouse = Warehouse.scratch(inputs.spark)
    build(
        warehouse,
        define_mart_models(track, inputs.problem_rules(), "events"),
        sources={"events": inputs.events()},
    )
    return warehouse.read(track.mart("root_cause"))
