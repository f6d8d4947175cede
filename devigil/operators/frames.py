"""Helpers for creating, combining and conforming DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_single_row_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(0, 1, numPartitions=1).select()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return conform_to_schema(create_single_row_df(spark), schema).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame of settings or results, using Arrow so that reading it needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Add, drop, cast and reorder columns to match `schema`. Names are case-insensitive; added columns are null."""
    if df.schema.toNullable() == schema.toNullable():
        return df
    column_lookup = {name.lower(): name for name in df.columns}
    values = [
        col(column_lookup[name.lower()]) if name.lower() in column_lookup else lit(None)
        for name in schema.names
    ]
    return df.select(
        *[
            value.cast(field.dataType).alias(field.name)
            for value, field in zip(values, schema.toNullable())
        ]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def get_hashable_columns(df: DataFrame) -> list[str]:
    return [
        name
        for name, sql_type in df.dtypes
        if "map<" not in sql_type and "variant" not in sql_type
    ]
