"""The eighteen models that build the star schema and problem marts from the raw table, and their quality checks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, md5

from devigil.models import dimensions, problems
from devigil.models.categories import TRACKS, ProblemRules, Track
from devigil.models.dimensions import (
    DIM_DATES,
    DIM_DEVICES,
    DIMENSIONS,
    DIM_EVENT_TYPES,
    DIM_MANUFACTURERS,
    Calendar,
    Dimension,
)
from devigil.models.fact import (
    FACT_TABLE,
    FACT_CLUSTER_COLUMNS,
    FACT_UPSERT_STRATEGY,
    join_dimensions,
    fact_rows,
)
from devigil.models.names import NameRules
from devigil.models.reports import SERIOUS_EVENT_TYPES
from devigil.models.staging import stage_raw_reports
from devigil.operators.frames import union_all
from devigil.plans.build import ModelContext, Model
from devigil.plans.load import RAW_TABLE
from devigil.quality.checks import AcceptedValues, Check, NotNull, Relationships, Unique
from devigil.storage.scratch import materialize
from devigil.storage.warehouse import Warehouse

STAGING_VIEW = "stg_adverse_events"

_REQUIRED_COLUMNS = {
    DIM_DATES.name: (
        "date_key",
        "full_date",
        "year",
        "month",
        "day",
        "quarter",
        "day_of_week",
        "week_of_year",
        "day_name",
        "month_name",
        "quarter_name",
    ),
    DIM_DEVICES.name: (
        DIM_DEVICES.key,
        *DIM_DEVICES.members,
        *dimensions.DEVICE_ATTRIBUTES,
    ),
    DIM_MANUFACTURERS.name: (DIM_MANUFACTURERS.key, "manufacturer_name"),
    DIM_EVENT_TYPES.name: (DIM_EVENT_TYPES.key, "event_type", "severity_rank"),
    FACT_TABLE: ("event_key", "date_key", "loaded_at"),
}

STAR_CHECKS: Sequence[Check] = (
    *[
        NotNull(model, column)
        for model, columns in _REQUIRED_COLUMNS.items()
        for column in columns
    ],
    *[Unique(dimension.name, dimension.key) for dimension in DIMENSIONS],
    Unique(DIM_MANUFACTURERS.name, "manufacturer_name"),
    Unique(FACT_TABLE, "event_key"),
    AcceptedValues(DIM_DATES.name, "quarter_name", ["Q1", "Q2", "Q3", "Q4"]),
    AcceptedValues(DIM_EVENT_TYPES.name, "severity_rank", [1, 2, 3, 4]),
    *[
        Relationships(FACT_TABLE, dimension.key, dimension.name, dimension.key)
        for dimension in DIMENSIONS
    ],
)


def define_all_models(
    name_rules: NameRules, rules: ProblemRules, calendar: Calendar
) -> list[Model]:
    """Define the star schema models and the twelve problem marts."""
    exploded_models = [
        Model(track.mart("exploded"), partial(_explode_fact_terms, track), [FACT_TABLE])
        for track in TRACKS
    ]
    category_models = [
        model for track in TRACKS for model in _define_category_models(track, rules)
    ]
    return define_star_models(name_rules, calendar) + exploded_models + category_models


def define_star_models(name_rules: NameRules, calendar: Calendar) -> list[Model]:
    """Define the staging view, the four dimensions and the fact table.

    The raw table is scanned twice: once for the fact table, and once for the distinct names that feed the dimensions.
    """

    def define_dimension_model(
        dimension: Dimension, transform: Callable[[DataFrame], DataFrame]
    ) -> Model:
        def define(context: ModelContext) -> DataFrame:
            raw_df = context.read(RAW_TABLE)
            return transform(
                context.shared(
                    "spellings",
                    lambda: materialize(
                        dimensions.standardize_distinct_names(raw_df, name_rules)
                    ),
                )
            )

        # Declare the staging view as a dependency so that selectors treat the dimensions as downstream of it.
        return Model(
            dimension.name, define, [RAW_TABLE], reads_if_stored=[STAGING_VIEW]
        )

    return [
        define_staging_model(name_rules),
        Model(
            DIM_DATES.name,
            lambda context: dimensions.build_date_dimension(context.spark, calendar),
        ),
        define_dimension_model(DIM_DEVICES, dimensions.device_rows),
        define_dimension_model(DIM_MANUFACTURERS, dimensions.manufacturer_rows),
        define_dimension_model(DIM_EVENT_TYPES, dimensions.event_type_rows),
        define_fact_model(calendar),
    ]


def define_staging_model(name_rules: NameRules) -> Model:
    """Define the staging model as a view, so each consumer scans only the raw columns it uses."""
    return Model(
        STAGING_VIEW,
        lambda context: stage_raw_reports(context.read(RAW_TABLE), name_rules),
        [RAW_TABLE],
        "view",
    )


def define_fact_model(
    calendar: Calendar, refers_to: Sequence[Dimension] = DIMENSIONS
) -> Model:
    """Define the fact model, upserted from its high-water mark. Foreign keys to `refers_to` are valid or null."""

    def get_incremental_rows(context: ModelContext) -> DataFrame:
        existing_dimensions = [
            dimension
            for dimension in refers_to
            if dimension.name not in context.rebuilt
        ]
        lookups = {
            dimension: context.read(dimension.name) for dimension in existing_dimensions
        }
        to_fact_rows = partial(fact_rows, calendar=calendar, lookups=lookups)
        return context.changes_from_high_water_mark(
            context.read(STAGING_VIEW), "loaded_at", to_fact_rows
        )

    dimension_names = [dimension.name for dimension in refers_to]
    return Model(
        FACT_TABLE,
        get_incremental_rows,
        [STAGING_VIEW],
        "incremental",
        FACT_UPSERT_STRATEGY,
        cluster_by=FACT_CLUSTER_COLUMNS,
        reads_if_stored=dimension_names,
    )


def define_mart_models(
    track: Track, rules: ProblemRules, events_table: str = FACT_TABLE
) -> list[Model]:
    """Define one track's three marts: exploded terms, term categories, and each event's root cause."""
    exploded_model = Model(
        track.mart("exploded"),
        lambda context: problems.explode_track_terms(context.read(events_table), track),
        [events_table],
    )
    return [exploded_model, *_define_category_models(track, rules)]


def _define_category_models(track: Track, rules: ProblemRules) -> list[Model]:
    exploded_table, category_table, root_cause_table = map(
        track.mart, ("exploded", "category", "root_cause")
    )
    return [
        Model(
            category_table,
            lambda context: problems.categorize_track_terms(
                context.read(exploded_table), rules, track
            ),
            [exploded_table],
        ),
        Model(
            root_cause_table,
            lambda context: problems.get_track_root_causes(
                context.read(category_table), rules, track
            ),
            [category_table],
        ),
    ]


def _explode_fact_terms(track: Track, context: ModelContext) -> DataFrame:
    """Explode a track's problem terms from the fact table.

    One shared scan materializes the serious events, partitioned by type. Each track reads only its own problem list.
    """

    def materialize_serious_events() -> DataFrame:
        is_serious = col(DIM_EVENT_TYPES.key).isin(
            [md5(lit(event_type)) for event_type in SERIOUS_EVENT_TYPES]
        )
        serious_events_df = (
            context.read(FACT_TABLE)
            .where(is_serious)
            .select("event_key", *problems.PROBLEM_LIST_COLUMNS, DIM_EVENT_TYPES.key)
        )
        return materialize(serious_events_df, partition_by=[DIM_EVENT_TYPES.key])

    return problems.explode_track_terms(
        context.shared("serious_events", materialize_serious_events), track
    )


def write_marts(warehouse: Warehouse, df: DataFrame, stage_name: str) -> None:
    """Write every track's mart for the given stage in a single pass, splitting `df` by `event_type` and `side`."""
    tables = {
        track.mart(stage_name): {"event_type": track.event_type, "side": track.side}
        for track in TRACKS
    }
    warehouse.store_each(df, problems.TRACK_COLUMNS, tables)


def read_marts(warehouse: Warehouse, stage_name: str) -> DataFrame:
    """Union every track's mart for the given stage, adding `event_type` and `side` columns."""
    return union_all(
        warehouse.read(track.mart(stage_name)).select(
            lit(track.event_type).alias("event_type"),
            lit(track.side).alias("side"),
            "*",
        )
        for track in TRACKS
    )


def read_events(warehouse: Warehouse) -> DataFrame:
    """Read the fact table joined to its dimensions. This is the events input for `devigil.analytics`."""
    return _join_stored_dimensions(warehouse, warehouse.read(FACT_TABLE))


def read_event_counts(warehouse: Warehouse) -> DataFrame:
    """Like `read_events`, but pre-aggregate to a `count` per combination of the four dimension keys before joining."""
    return _join_stored_dimensions(
        warehouse,
        warehouse.read(FACT_TABLE)
        .groupBy(*[dimension.key for dimension in DIMENSIONS])
        .count(),
    )


def _join_stored_dimensions(warehouse: Warehouse, fact_df: DataFrame) -> DataFrame:
    return join_dimensions(
        fact_df, {dimension: warehouse.read(dimension.name) for dimension in DIMENSIONS}
    )
