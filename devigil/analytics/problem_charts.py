"""Product and patient problem charts for the dashboard's death and injury pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
)

from devigil.functions.text import split_items
from devigil.models.categories import ProblemRules
from devigil.models.dimensions import DIM_DEVICES
from devigil.models.problems import (
    TRACK_COLUMNS,
    explode_problem_terms,
    get_root_causes_by_side,
    get_all_root_causes,
    filter_serious_events,
)
from devigil.operators.joins import prepare_lookup
from devigil.operators.ranking import concat_first_n_values, get_top_n_per_group
from devigil.operators.shares import with_total
from devigil.storage.scratch import materialize


def compute_problem_frequency(events: DataFrame) -> DataFrame:
    """Return the mention count, event count and share of the event type's total for each track and term."""
    terms = explode_problem_terms(filter_serious_events(events), keep_termless=True)
    event_mentions = terms.groupBy("event_key", *TRACK_COLUMNS, "problem").agg(
        count("*").alias("n_mentions"),
        coalesce(F.min("place"), lit(0)).alias("first_place"),
    )
    # Each event has exactly one row at position 0 per track, so these rows give event totals without a second scan.
    counts = event_mentions.groupBy(*TRACK_COLUMNS, "problem").agg(
        F.sum("n_mentions").alias("n_mentions"),
        count("*").alias("n_events"),
        count_if(col("first_place") == 0).alias("n_first"),
    )
    counts_with_totals = with_total(
        materialize(counts), "n_first", "n_all", TRACK_COLUMNS
    ).where(isnotnull("problem"))
    return counts_with_totals.select(
        *TRACK_COLUMNS,
        "problem",
        "n_mentions",
        "n_events",
        expr("n_events / n_all").alias("share"),
    )


def root_cause_distribution(events: DataFrame, rules: ProblemRules) -> DataFrame:
    """Count events by track and root cause, with their share of the track's events that have a root cause."""
    counts = (
        get_all_root_causes(events, rules)
        .groupBy(*TRACK_COLUMNS, "problem_category")
        .agg(count("*").alias("n_events"))
    )
    return counts.withColumn(
        "share",
        col("n_events") / F.sum("n_events").over(Window.partitionBy(*TRACK_COLUMNS)),
    )


def get_root_cause_examples(
    events: DataFrame, rules: ProblemRules, n: int = 5
) -> DataFrame:
    """Return the keys of the `n` most recently received events per track and root cause, for drill-through."""
    root_causes = get_all_root_causes(events, rules, carried=["date_received"])
    newest_first = [desc("date_received"), "event_key"]
    return concat_first_n_values(
        root_causes,
        [*TRACK_COLUMNS, "problem_category"],
        "event_key",
        newest_first,
        n,
        "latest_events",
    )


def count_failure_modes_by_outcome(events: DataFrame, rules: ProblemRules) -> DataFrame:
    """Count events by event type, product root cause and patient root cause; a side with no terms is null."""
    grouped = get_root_causes_by_side(events, rules).groupBy(
        "event_type", "product_category", "patient_category"
    )
    return grouped.agg(count("*").alias("n_events"))


def get_top_problems_for_class(
    events: DataFrame, devices: DataFrame, device_class: str, n: int = 5
) -> DataFrame:
    """Return a device class's top `n` product problems by event count, per generic name and event type."""
    join_keys = list(DIM_DEVICES.members)
    group_columns = ["generic_name", "event_type"]
    terms = explode(array_distinct(split_items(col("product_problems"))))
    device_counts = (
        filter_serious_events(events)
        .withColumn("problem", terms)
        .groupBy(*join_keys, "event_type", "problem")
        .count()
    )
    matching_devices = devices.where(col("device_class") == device_class).select(
        *join_keys, "generic_name"
    )
    joined = device_counts.join(prepare_lookup(matching_devices), join_keys)
    counts = joined.groupBy(*group_columns, "problem").agg(
        F.sum("count").alias("n_events")
    )
    top_n = get_top_n_per_group(
        counts, group_columns, [desc("n_events"), "problem"], n, "problem_rank"
    )
    return top_n.select(*group_columns, "problem_rank", "problem", "n_events")
