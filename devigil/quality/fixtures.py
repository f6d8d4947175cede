"""Helpers for unit testing models: build small input fixtures and compare the output with expected rows."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import parse_json
from pyspark.sql.types import StructType

from devigil.operators.compare import diff_rows
from devigil.operators.frames import create_literal_df

Rows = Sequence[Mapping[str, Any]]


def create_fixture_df(spark: SparkSession, schema: StructType, rows: Rows) -> DataFrame:
    """Create a DataFrame from partial rows. Omitted columns and values that cannot be cast become null."""
    unknown_columns = {name for row in rows for name in row} - set(schema.names)
    if unknown_columns:
        raise ValueError(
            f"There are no columns {sorted(unknown_columns)}; choose from {schema.names}."
        )
    json_df = create_literal_df(
        spark, [(json.dumps(row, default=str),) for row in rows], "document string"
    )
    return json_df.select(
        parse_json("document").try_cast(schema.toNullable()).alias("row")
    ).select("row.*")


def find_mismatches(actual_df: DataFrame, expected_rows: Rows) -> DataFrame:
    """Diff `actual_df` against the expected rows on the columns they specify. The result is empty if they match."""
    columns = (
        list(dict.fromkeys(name for row in expected_rows for name in row))
        or actual_df.columns
    )
    expected_df = create_fixture_df(
        actual_df.sparkSession, actual_df.schema, expected_rows
    )
    return diff_rows(actual_df.select(*columns), expected_df.select(*columns))
