"""Explode event problem lists into terms, categorize them and select one root cause per side.

Lists are stored as comma-separated strings and split again here. As a result, an item containing a comma
becomes multiple terms, and a null item or an empty list produces one empty term.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    md5,
    posexplode,
    posexplode_outer,
    split,
    stack,
    trim,
    when,
)

from devigil.functions.text import split_items
from devigil.models.categories import SIDES, TRACKS, ProblemRules, Track
from devigil.models.reports import SERIOUS_EVENT_TYPES

TRACK_COLUMNS = ["event_type", "side"]
PROBLEM_LIST_COLUMNS = [f"{side}_problems" for side in SIDES]


def filter_serious_events(events: DataFrame) -> DataFrame:
    """Filter to death and injury events."""
    return events.where(col("event_type").isin(*SERIOUS_EVENT_TYPES))


def unpivot_problem_sides(events: DataFrame) -> DataFrame:
    """Unpivot each event into two rows, one per `side`, with that side's `problems`."""
    list_columns = {side: f"{side}_problems" for side in SIDES}
    stack_args = [
        column
        for side, name in list_columns.items()
        for column in (lit(side), col(name))
    ]
    return events.select(
        "*", stack(lit(len(SIDES)), *stack_args).alias("side", "problems")
    ).drop(*list_columns.values())


def explode_problem_terms(
    events: DataFrame,
    keep_termless: bool = False,
    per_side: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per event, side and term (`problem`), including duplicates, with its zero-based index (`place`).

    With `keep_termless`, a side with no terms is kept as one row with a null term and index. Partitioning is
    preserved, so events that were just deduplicated can be regrouped by key without a shuffle. `per_side` avoids
    that aggregation entirely: its columns are computed once per side from the `terms` array.
    """
    sides = unpivot_problem_sides(events)
    if per_side:
        sides = (
            sides.withColumn("terms", split_items(col("problems")))
            .withColumns(dict(per_side))
            .drop("terms")
        )
    explode_fn = posexplode_outer if keep_termless else posexplode
    exploded = sides.select(
        "*", explode_fn(split("problems", ",")).alias("place", "problem")
    )
    return exploded.withColumn("problem", trim("problem")).drop("problems")


def explode_track_terms(events: DataFrame, track: Track) -> DataFrame:
    """Explode one track's terms from events or fact rows. For fact rows, the event type filter is pushed down."""
    if "event_type_key" in events.columns:
        type_filter = col("event_type_key") == md5(lit(track.event_type))
    else:
        type_filter = col("event_type") == track.event_type
    term = explode(split(f"{track.side}_problems", ",")).alias("problem")
    return (
        events.where(type_filter)
        .select("event_key", term)
        .withColumn("problem", trim("problem"))
    )


def categorize_terms(
    terms: DataFrame, rules: ProblemRules, tracks: Sequence[Track] = TRACKS
) -> DataFrame:
    """Add each term's `problem_category` and `priority`."""
    rank = col("_rank")
    category_columns = {
        "problem_category": rules.category(rank),
        "priority": rules.priority(rank),
    }
    return (
        terms.withColumn("_rank", rules.rank(tracks))
        .withColumns(category_columns)
        .drop("_rank")
    )


def categorize_track_terms(
    terms: DataFrame, rules: ProblemRules, track: Track
) -> DataFrame:
    """Apply `categorize_terms` to a single track's terms, which lack the track columns."""
    return categorize_terms(_with_track_columns(terms, track), rules, [track]).drop(
        *TRACK_COLUMNS
    )


def get_track_root_causes(
    terms: DataFrame, rules: ProblemRules, track: Track
) -> DataFrame:
    """Return each event's category with the lowest priority value in one track, breaking ties by name."""
    ranked = _with_track_columns(terms, track).withColumn("rank", rules.rank([track]))
    return ranked.groupBy("event_key").agg(
        rules.category(F.min("rank")).alias("problem_category")
    )


def _with_track_columns(terms: DataFrame, track: Track) -> DataFrame:
    return terms.withColumns(
        {"event_type": lit(track.event_type), "side": lit(track.side)}
    )


def get_all_root_causes(
    events: DataFrame, rules: ProblemRules, carried: Sequence[str] = ()
) -> DataFrame:
    """Compute root causes for all tracks in a single pass, retaining each event's `carried` columns."""
    ranked = explode_problem_terms(filter_serious_events(events)).withColumn(
        "rank", rules.rank()
    )
    return ranked.groupBy("event_key", *TRACK_COLUMNS, *carried).agg(
        rules.category(F.min("rank")).alias("problem_category")
    )


def get_root_causes_by_side(events: DataFrame, rules: ProblemRules) -> DataFrame:
    """Return `patient_category` and `product_category` for each death and injury, null for a side with no terms."""
    ranked = explode_problem_terms(
        filter_serious_events(events), keep_termless=True
    ).withColumn("rank", rules.rank())
    min_rank_by_side = {
        side: F.min(when(col("side") == side, col("rank"))) for side in SIDES
    }
    root_causes = [
        rules.category(rank).alias(f"{side}_category")
        for side, rank in min_rank_by_side.items()
    ]
    return ranked.groupBy("event_key", "event_type").agg(*root_causes)
