"""Load audits: row reconciliation, file lineage and load latency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    datediff,
    every,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    instr,
    isnotnull,
    isnull,
    length,
    lit,
    md5,
    percentile_approx,
    replace,
    right,
    struct,
    substring,
    trunc,
    when,
)

from devigil.functions.text import piece
from devigil.models.reports import (
    REPORT_KEY,
    get_all_product_codes,
    current,
    parse_date_received,
    get_recency_columns,
)
from devigil.operators.compare import diff_rows
from devigil.operators.joins import prepare_lookup, salted_join
from devigil.operators.series import explode_date_range
from devigil.sources.deliveries import (
    get_delivery_outcomes,
    get_latest_deliveries,
    get_valid_reports,
    parse_deliveries,
)
from devigil.sources.schemas import TEXT, record
from devigil.storage.scratch import materialize

# 2**14 registers give an 8 kB HyperLogLog sketch with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def extract_source_folder() -> Column:
    """Return the first path segment of `source_file` as the column `folder`."""
    return piece(col("source_file"), "/", 1).alias("folder")


def reconcile_row_counts(raw: DataFrame) -> DataFrame:
    """Break down each file's row count into duplicates, superseded versions and current reports."""
    versions = raw.groupBy("source_file", REPORT_KEY, "loaded_at").agg(
        count("*").alias("n_rows")
    )
    current_reports = current(
        raw, parse_date_received().isNull().alias("is_undated")
    ).select("source_file", "is_undated")
    combined = versions.drop(REPORT_KEY).unionByName(
        current_reports, allowMissingColumns=True
    )
    n_rows = F.sum("n_rows")
    n_versions = count("n_rows")
    n_current = count("is_undated")
    return combined.groupBy("source_file").agg(
        n_rows.alias("n_rows"),
        (n_rows - n_versions).alias("n_repeats"),
        (n_versions - n_current).alias("n_superseded"),
        n_current.alias("n_current"),
        count_if("is_undated").alias("n_undated"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def find_delivery_mismatches(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Find row count mismatches, by report and event type, between each file's raw rows and its latest delivery.

    Files that were never loaded, or whose latest delivery is invalid, are skipped.
    """
    comparison_schema = record(mdr_report_key=TEXT, event_type=TEXT)
    parsed = materialize(
        parse_deliveries(get_latest_deliveries(deliveries), comparison_schema)
    )
    loaded_files = raw.select("source_file").distinct()
    valid_files = materialize(
        get_delivery_outcomes(parsed)
        .where(isnull("rejection"))
        .join(loaded_files, "source_file", "left_semi")
    )
    actual, expected = (
        _join_on_source_file(df, valid_files, "left_semi")
        for df in (raw, get_valid_reports(parsed))
    )
    return diff_rows(
        *[
            df.select("source_file", *comparison_schema.names)
            for df in (actual, expected)
        ]
    )


def withdrawals(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Find current reports that would have no raw rows left after loading `deliveries`.

    Merges never delete rows, so these reports remain in the fact table until a repair or full refresh.
    """
    parsed = materialize(
        parse_deliveries(get_latest_deliveries(deliveries), record(mdr_report_key=TEXT))
    )
    reloaded_files = get_delivery_outcomes(parsed).where(isnull("rejection"))
    versions = _join_on_source_file(
        raw,
        reloaded_files.select("source_file", lit(True).alias("is_replaced")),
        "left",
    )
    version_struct = struct(*get_recency_columns(raw), "event_type")
    flagged_versions = versions.select(
        REPORT_KEY, when(col("is_replaced"), version_struct).alias("lost")
    )
    reports = flagged_versions.unionByName(
        parsed.select(REPORT_KEY), allowMissingColumns=True
    ).dropna(subset=REPORT_KEY)
    is_withdrawn = every(isnotnull("lost")).alias("is_gone")
    withdrawn = (
        reports.groupBy(REPORT_KEY)
        .agg(F.max("lost").alias("last"), is_withdrawn)
        .where("is_gone")
    )
    return withdrawn.select(
        REPORT_KEY, "last.source_file", "last.loaded_at", "last.event_type"
    )


def _join_on_source_file(df: DataFrame, files: DataFrame, how: str) -> DataFrame:
    return salted_join(df, files, ["source_file"], how, spread_by=[REPORT_KEY])


def extract_file_lineage(raw: DataFrame) -> DataFrame:
    """Parse the folder, queried product code and week from each loaded file's path."""
    path = col("source_file")
    file_name = piece(path, "/", -1)
    product_code, start, end = (
        piece(file_name, "_", position) for position in (1, 2, 3)
    )
    files = raw.select(path).distinct()
    return files.select(
        path,
        extract_source_folder(),
        file_name.alias("file_name"),
        product_code.alias("product_code"),
        start.alias("start_text"),
        end.alias("end_text"),
        right(path, lit(5)).alias("suffix"),
        length(path).alias("name_length"),
        instr(path, "/").alias("slash_position"),
        concat(
            replace(extract_source_folder(), lit("-"), lit(" ")),
            lit(": "),
            product_code,
        ).alias("label"),
        md5(path).alias("file_hash"),
    )


def compute_backfill_workload(requests: DataFrame, raw: DataFrame) -> DataFrame:
    """Count the reports that each backfill request would reprocess, per day.

    A request with an invalid `date_range` produces a single row with `is_valid` set to false.
    """
    reports = current(
        raw,
        parse_date_received().alias("partition_day"),
        get_all_product_codes().alias("codes"),
    )
    counts = (
        reports.withColumn("product_code", explode("codes"))
        .groupBy("product_code", "partition_day")
        .count()
    )
    request_days = explode_date_range(requests, "date_range", "partition_day")
    is_valid = isnotnull("partition_day")
    return request_days.join(
        prepare_lookup(counts), ["product_code", "partition_day"], "left"
    ).select(
        "backfill_id",
        "partition_day",
        is_valid.alias("is_valid"),
        when(is_valid, coalesce("count", lit(0))).alias("n_reports"),
    )


def estimate_distinct_counts(raw: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct report and listing counts, per load month and overall (`all`).

    HyperLogLog sketches are built once per month, then merged for the overall estimates.
    """
    column_by_metric = {"approx_reports": REPORT_KEY, "approx_listings": "listing_id"}
    monthly_sketches = raw.groupBy(
        trunc(col("loaded_at").cast("date"), "month").alias("month")
    ).agg(
        count("*").alias("n_rows"),
        *[
            hll_sketch_agg(column, _HLL_LG_CONFIG_K).alias(name)
            for name, column in column_by_metric.items()
        ],
    )
    estimates = monthly_sketches.rollup("month").agg(
        F.sum("n_rows").alias("n_rows"),
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in column_by_metric
        ],
    )
    period = coalesce(substring(col("month").cast("string"), 1, 7), lit("all"))
    return estimates.select(period.alias("period"), "n_rows", *column_by_metric)


def compute_load_delay_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 delay in days from an event's receipt to its latest load, per product code."""
    percentiles = (50, 90, 99)
    delays = events.select(
        "product_code",
        datediff(col("loaded_at").cast("date"), "date_received").alias("days"),
    )
    quantiles = percentile_approx(
        "days", [percentile / 100 for percentile in percentiles], accuracy=1_000
    )
    delay_stats = delays.groupBy("product_code").agg(
        count("days").alias("n_events"),
        *[
            quantiles[index].alias(f"p{percentile}_days")
            for index, percentile in enumerate(percentiles)
        ],
    )
    return delay_stats.where("n_events > 0")
