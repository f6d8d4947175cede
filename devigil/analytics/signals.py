"""Safety signal detection: brands with anomalous reporting relative to their own history or to all other brands."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    posexplode,
    try_divide,
    unix_date,
    when,
)

from devigil.functions.dates import reporting_week_start
from devigil.functions.text import split_items
from devigil.models.dimensions import Calendar
from devigil.models.reports import (
    REPORT_KEY,
    SERIOUS_EVENT_TYPES,
    UNKNOWN,
    get_recency_columns,
    severity_rank,
)
from devigil.operators.ranking import get_latest_per_key
from devigil.operators.shares import with_total
from devigil.operators.versions import build_versions_from_log
from devigil.storage.scratch import materialize


def detect_emerging_risks(
    events: DataFrame,
    calendar: Calendar,
    baseline_weeks: int = 8,
    min_events: int = 5,
    factor: float = 3,
) -> DataFrame:
    """Find weeks in which a known brand's event count reaches both `min_events` and `factor` times its baseline.

    `baseline` is the mean count over the preceding `baseline_weeks` calendar weeks, including weeks with no events.
    """
    date_received = col("date_received")
    weekly_counts = (
        events.where(calendar.covers(date_received))
        .groupBy("brand_name", reporting_week_start(date_received).alias("week_start"))
        .agg(
            count("*").alias("n_events"),
            count_if(col("event_type").isin(*SERIOUS_EVENT_TYPES)).alias("n_serious"),
        )
    )
    # Each window partition has at most one row per calendar week, regardless of the brand's event volume.
    baseline_window = (
        Window.partitionBy("brand_name")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * baseline_weeks, -1)
    )
    baseline = (
        coalesce(F.sum("n_events").over(baseline_window), lit(0)) / baseline_weeks
    )
    # A predicate on the brand alone would be pushed down to the reports and evaluate the name rules twice.
    known_brand_count = when(col("brand_name") != UNKNOWN, col("n_events"))
    threshold = greatest(lit(min_events), col("baseline") * factor)
    return weekly_counts.withColumn("baseline", baseline).where(
        known_brand_count >= threshold
    )


def find_disproportionate_problems(
    events: DataFrame, min_events: int = 3, min_ratio: int = 2
) -> DataFrame:
    """Find product problems reported disproportionately often for one brand compared with all other brands.

    `reporting_ratio` is the proportional reporting ratio (PRR), or null if no other brand has the problem. Only
    events with at least one product problem are counted.
    """
    terms = array_remove(array_distinct(split_items(col("product_problems"))), "")
    mentions = events.select("brand_name", posexplode(terms).alias("place", "problem"))
    # Each event has exactly one term at position 0, so all marginal totals can be derived from this table.
    contingency_table = materialize(
        mentions.groupBy("brand_name", "problem").agg(
            count("*").alias("n_events"), count_if(col("place") == 0).alias("n_first")
        )
    )
    candidates = contingency_table.where(col("n_events") >= min_events)
    candidates = with_total(
        candidates, "n_first", "n_brand", ["brand_name"], among=contingency_table
    )
    candidates = with_total(
        candidates, "n_events", "n_problem", ["problem"], among=contingency_table
    )
    prr_inputs = with_total(
        candidates, "n_first", "n_all", among=contingency_table
    ).selectExpr(
        "brand_name",
        "problem",
        "n_events",
        "n_brand",
        "n_problem - n_events AS n_other_events",
        "n_all - n_brand AS n_other",
    )
    # Cross-multiply the integer counts so floating-point error cannot exclude a ratio exactly at the threshold.
    observed = col("n_events").cast("decimal(19)") * col("n_other")
    expected = col("n_other_events").cast("decimal(19)") * col("n_brand")
    ratio = try_divide(observed.cast("double"), expected.cast("double"))
    return prr_inputs.where(observed >= expected * min_ratio).withColumn(
        "reporting_ratio", ratio
    )


def build_severity_history(raw: DataFrame) -> DataFrame:
    """Build each report's event type history across amendments; `is_upgrade` flags an increase in severity."""
    recency_columns = get_recency_columns(raw)
    latest_per_load = get_latest_per_key(
        raw.select(REPORT_KEY, "event_type", *recency_columns),
        [REPORT_KEY, "loaded_at"],
        recency_columns,
    )
    severity_log = latest_per_load.select(
        col(REPORT_KEY).alias("event_key"), "loaded_at", "event_type", severity_rank()
    )
    tracked_columns = ["event_type", "severity_rank"]
    is_upgrade = coalesce(
        col("severity_rank") < col("previous.severity_rank"), lit(False)
    )
    versions = build_versions_from_log(
        severity_log, ["event_key"], "loaded_at", tracked_columns
    )
    return versions.select(
        "event_key",
        "valid_from",
        "valid_to",
        *tracked_columns,
        is_upgrade.alias("is_upgrade"),
    )
