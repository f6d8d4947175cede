"""Search reports with the source system's semantics: by any device's product code and by date received."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, array_size, col, explode, lit, when

from devigil.functions.dates import literal
from devigil.models.reports import (
    REPORT_KEY,
    get_all_product_codes,
    current,
    current_in_ranges,
    parse_date_received,
)
from devigil.operators.ranking import number_rows

MAX_PAGE_SIZE = 1_000
HIT_SORT_COLUMNS = ("date_received", REPORT_KEY)


def search(
    raw: DataFrame,
    product_codes: Sequence[str],
    start_date: date | None = None,
    end_date: date | None = None,
    content: Column | None = None,
) -> DataFrame:
    """Return one row per current report and matching `product_code`, with a valid `date_received` in the date range.

    `content` is returned as a column of that name. An amendment can stop a report from matching, so deduplication
    runs over all versions first, but content is shuffled only for those that match. With `content`, each output
    partition holds one bounded range of report keys.
    """
    if start_date:
        raw = _prune_earlier_loads(raw, start_date, end_date or date.max)
    date_received = parse_date_received()
    in_period = date_received.between(
        literal(start_date or date.min), literal(end_date or date.max)
    )
    matched_codes = when(
        in_period, array_intersect(get_all_product_codes(), lit(list(product_codes)))
    )
    fields = (
        []
        if content is None
        else [when(array_size("found_by") > 0, content).alias("content")]
    )
    deduplicate = current_in_ranges if fields else current
    reports = deduplicate(
        raw.withColumn("found_by", matched_codes), date_received, "found_by", *fields
    )
    hits = reports.withColumn("product_code", explode("found_by"))
    return hits.select(
        REPORT_KEY, "date_received", "product_code", *(["content"] if fields else [])
    )


def paginate_hits(hits: DataFrame, page_size: int = MAX_PAGE_SIZE) -> DataFrame:
    """Add `hit_number` (ordered by date received), the page offset `page_skip` and the `total` hit count."""
    _validate_page_size(page_size)
    numbered, total = number_rows(hits, HIT_SORT_COLUMNS, "hit_number")
    offset = col("hit_number") - 1
    return numbered.withColumns(
        {"page_skip": offset - offset % page_size, "total": lit(total).cast("bigint")}
    )


def get_page(hits: DataFrame, skip: int = 0, limit: int = MAX_PAGE_SIZE) -> DataFrame:
    """Return up to `limit` hits starting at offset `skip`. The cost does not grow with the offset."""
    _validate_page_size(limit)
    return (
        paginate_hits(hits)
        .where(col("hit_number").between(skip + 1, skip + limit))
        .drop("page_skip")
    )


def _prune_earlier_loads(raw: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Skip scanning rows loaded before any report in the date range, as they can neither match nor amend a match."""
    in_period = col("date_received").between(
        *[day.isoformat().replace("-", "") for day in (start_date, end_date)]
    )
    (min_loaded_at,) = raw.where(in_period).agg(F.min("loaded_at")).first()
    return raw.where(col("loaded_at") >= literal(min_loaded_at))


def _validate_page_size(size: int) -> None:
    if not 1 <= size <= MAX_PAGE_SIZE:
        raise ValueError(f"A page holds from 1 to {MAX_PAGE_SIZE} hits.")
