"""Generate number series and date spines, fill date gaps and expand date ranges."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    explode,
    explode_outer,
    lag,
    lead,
    least,
    lit,
    sequence,
    size,
    transform,
    try_element_at,
    unix_date,
    when,
)

from devigil.functions.casts import compact_date
from devigil.functions.dates import add_periods, count_period_boundaries, literal
from devigil.functions.text import split_items
from devigil.operators.frames import create_single_row_df

BLOCK_SIZE = 100_000


def explode_series(
    df: DataFrame, upper_bound: Column, output_column: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Repeat each row for every integer from 1 through `upper_bound`; a bound below 1 drops the row.

    The series is split into blocks and rebalanced first, so that a very large series is spread across many tasks.
    """
    block_start = explode(sequence(lit(1).cast("bigint"), upper_bound, lit(block_size)))
    blocks_df = (
        df.where(upper_bound >= 1).withColumn("_first", block_start).hint("rebalance")
    )
    block_end = least(col("_first") + (block_size - 1), upper_bound)
    return blocks_df.withColumn(
        output_column, explode(sequence("_first", block_end))
    ).drop("_first")


def explode_date_spine(
    df: DataFrame, date_part: str, start: date, end: date, output_column: str
) -> DataFrame:
    """Repeat each row for every period from `start` up to but excluding the period of `end`."""
    num_periods = count_period_boundaries(date_part, literal(start), literal(end))
    offsets = when(num_periods > 0, sequence(lit(0), num_periods - 1))
    exploded_df = df.withColumn(output_column, explode(offsets))
    return exploded_df.withColumn(
        output_column, add_periods(date_part, col(output_column), literal(start))
    )


def build_date_spine(
    spark: SparkSession, date_part: str, start: date, end: date
) -> DataFrame:
    """Build a date spine in the column `date_<date_part>`, from `start` up to but excluding `end`."""
    return explode_date_spine(
        create_single_row_df(spark), date_part, start, end, f"date_{date_part}"
    )


def fill_missing_days(
    counts_df: DataFrame, groups: Sequence[str], day_column: str, start: date, end: date
) -> DataFrame:
    """Zero-fill each group's missing days from `start` up to but excluding `end`.

    `counts_df` must have at most one row per group and day of that period. Each row is exploded over the days up
    to the group's next row, so the input is scanned once and no date spine join is needed.
    """
    day = unix_date(day_column)
    window = Window.partitionBy(*groups).orderBy(day_column)
    first_day = when(lag(day).over(window).isNull(), unix_date(lit(start))).otherwise(
        day
    )
    last_day = coalesce(lead(day).over(window), unix_date(lit(end))) - 1
    ranges_df = counts_df.withColumns({"_first": first_day, "_last": last_day}).where(
        "_first <= _last"
    )
    days_df = ranges_df.withColumn("_day", explode(sequence("_first", "_last")))
    measures = [name for name in counts_df.columns if name not in (*groups, day_column)]
    return days_df.select(
        *groups,
        date_from_unix_date("_day").alias(day_column),
        *[
            when(col("_day") == day, col(name)).otherwise(0).alias(name)
            for name in measures
        ],
    )


def explode_date_range(
    df: DataFrame, range_column: str, output_column: str
) -> DataFrame:
    """Repeat each row for every day of its inclusive date range, given as `start` or `start,end` in YYYYMMDD format.

    A malformed or reversed range produces a single row with a null date.
    """
    bounds = col("_ends")
    start = try_element_at(bounds, lit(1))
    end = try_element_at(bounds, lit(-1))
    days = when(
        (size(bounds) <= 2) & (start <= end), sequence(unix_date(start), unix_date(end))
    )
    return (
        df.withColumn("_ends", transform(split_items(col(range_column)), compact_date))
        .withColumn(output_column, explode_outer(days))
        .withColumn(output_column, date_from_unix_date(output_column))
        .drop("_ends")
    )
