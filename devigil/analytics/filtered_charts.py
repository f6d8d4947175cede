"""Dashboard charts filtered by device class and generic name, both looked up in the device dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    stack,
    when,
    year,
)

from devigil.functions.logic import all_of
from devigil.functions.text import join_items, split_items
from devigil.models.categories import SIDES, ProblemRules
from devigil.models.dimensions import DIM_DEVICES, Calendar
from devigil.models.problems import PROBLEM_LIST_COLUMNS, explode_problem_terms
from devigil.models.reports import SERIOUS_EVENT_TYPES
from devigil.operators.joins import salted_join
from devigil.storage.scratch import materialize

FILTER_COLUMNS = ["device_class", "generic_name"]
_CHART_POINT_COLUMNS = ["chart", "event_type", "label"]


def filter_events(
    events: DataFrame,
    devices: DataFrame,
    device_class: str | None,
    generic_name: str | None,
) -> DataFrame:
    """Filter events by device class and generic name for use in any chart. Pass None to skip a filter."""
    filters = zip(FILTER_COLUMNS, (device_class, generic_name))
    matching_devices = devices.where(
        all_of(col(name) == value for name, value in filters if value is not None)
    )
    return salted_join(
        materialize(events),
        matching_devices,
        DIM_DEVICES.members,
        "left_semi",
        spread_by=["event_key"],
    )


def build_charts_by_filter(
    events: DataFrame, devices: DataFrame, rules: ProblemRules, calendar: Calendar
) -> DataFrame:
    """Compute `n_events` by `chart`, `event_type` and `label` for every filter combination; null means unfiltered.

    The charts are `severity` and `trend` (by YYYYMM) and, for deaths and injuries, `brand`, `patient_problem`,
    `product_problem`, `patient_cause` and `product_cause`. All are computed in one pass over the events, which are
    aggregated by device before the dimension join and the four grouping sets. Distinct terms and root causes are
    computed within each event's row, so no task has to buffer exploded terms and regroup them by event.
    """
    join_keys = list(DIM_DEVICES.members)
    is_serious = col("event_type").isin(*SERIOUS_EVENT_TYPES)
    date_received = col("date_received")
    side = col("side")
    problem_lists = {
        name: when(is_serious, join_items(array_distinct(split_items(col(name)))))
        for name in PROBLEM_LIST_COLUMNS
    }
    month = when(
        calendar.covers(date_received),
        year(date_received) * 100 + F.month(date_received),
    ).cast("string")
    root_cause = rules.category(array_min(rules.rank(each_of="terms")))
    # Partition by device so each task only holds counts for its own devices. Rebalancing on a hash instead of the join
    # keys keeps the join from depending on this shuffle, which lets adaptive query execution split skewed partitions.
    rebalanced = events.withColumns(
        {**problem_lists, "month": month, "_device": F.hash(*join_keys)}
    ).hint("rebalance", "_device")
    terms = explode_problem_terms(
        rebalanced, keep_termless=True, per_side={"cause": root_cause}
    )

    # Emit the root cause on each side's first row, and the month (even if null) on each event's first row.
    is_first_in_side = coalesce("place", lit(0)) == 0
    points = _explode_chart_points(
        (isnotnull("problem"), concat(side, lit("_problem")), col("problem")),
        (
            is_first_in_side & isnotnull("cause"),
            concat(side, lit("_cause")),
            col("cause"),
        ),
        (is_first_in_side & (side == SIDES[0]), "trend", col("month")),
    )
    device_points = terms.select(*join_keys, "event_type", points).dropna(
        subset="chart"
    )
    counts = (
        device_points.groupBy(*join_keys, *_CHART_POINT_COLUMNS)
        .count()
        .join(devices, join_keys)
    )

    # The trend rows count each event exactly once, so the severity and brand charts can be summed from them.
    is_trend = col("chart") == "trend"
    all_points = _explode_chart_points(
        (lit(True), col("chart"), col("label")),
        (is_trend, "severity", lit("")),
        (is_trend & is_serious, "brand", col("brand_name")),
    )
    chart_counts = counts.select(
        *FILTER_COLUMNS, "event_type", "count", all_points
    ).dropna(subset=["chart", "label"])
    grouping_sets = [
        [*active_filters, *_CHART_POINT_COLUMNS]
        for active_filters in (
            FILTER_COLUMNS,
            FILTER_COLUMNS[:1],
            FILTER_COLUMNS[1:],
            [],
        )
    ]
    return chart_counts.groupingSets(
        grouping_sets, *FILTER_COLUMNS, *_CHART_POINT_COLUMNS
    ).agg(F.sum("count").alias("n_events"))


def _explode_chart_points(*points: tuple[Column, Column | str, Column]) -> Column:
    """Emit one `chart`, `label` row per (condition, chart, label); `chart` is null unless the condition is true."""
    stack_args = [
        expr
        for condition, chart, label in points
        for expr in (when(condition, chart), label)
    ]
    return stack(lit(len(points)), *stack_args).alias("chart", "label")
