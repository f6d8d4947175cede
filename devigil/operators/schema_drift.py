"""Schema drift detection and schema evolution between a target table and an incoming batch."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import DataType, DecimalType, StructField, StructType

log = logging.getLogger(__name__)

SCHEMA_CHANGE_POLICIES = ("ignore", "append_new_columns", "sync_all_columns", "fail")

# Within each sequence, a type can be widened losslessly to any later type.
_WIDENING_ORDERS = (
    ("tinyint", "smallint", "int", "bigint"),
    ("tinyint", "smallint", "int", "double"),
    ("float", "double"),
)
_MAX_DECIMAL_PRECISION = 38


@dataclass(frozen=True)
class ColumnDifference:
    """A column that differs between target and batch. The type is None on the side where the column is missing."""

    column_name: str
    target_type: str | None
    batch_type: str | None

    @property
    def difference(self) -> str:
        if self.target_type is None:
            return "added"
        return "removed" if self.batch_type is None else "retyped"

    def __str__(self) -> str:
        return f"{self.column_name} {self.difference} ({self.target_type or 'absent'} -> {self.batch_type or 'absent'})"


class SchemaDriftError(ValueError):
    """Raised before any write when a batch is rejected for its schema `differences` from the target table."""

    def __init__(self, differences: Sequence[ColumnDifference]):
        super().__init__(
            f"The batch doesn't fit the table: {', '.join(map(str, differences))}."
        )
        self.differences = differences


def diff_schemas(target: StructType, batch: StructType) -> list[ColumnDifference]:
    """Return the columns that differ, ignoring column order, name case and nullability."""
    target_types, batch_types = (
        {field.name.lower(): field.dataType.simpleString() for field in schema}
        for schema in (target, batch)
    )
    names = {name.lower(): name for name in (*batch.names, *target.names)}
    return [
        ColumnDifference(name, target_types.get(key), batch_types.get(key))
        for key, name in sorted(names.items())
        if target_types.get(key) != batch_types.get(key)
    ]


def widen_type(stored: DataType, incoming: DataType) -> DataType:
    """Return a numeric type wide enough for both types, falling back to the stored type."""
    if isinstance(stored, DecimalType) and isinstance(incoming, DecimalType):
        scale = max(stored.scale, incoming.scale)
        precision = scale + max(
            stored.precision - stored.scale, incoming.precision - incoming.scale
        )
        return (
            DecimalType(precision, scale)
            if precision <= _MAX_DECIMAL_PRECISION
            else stored
        )
    old_type = stored.simpleString()
    new_type = incoming.simpleString()
    can_widen = any(
        old_type in order and new_type in order[order.index(old_type) :]
        for order in _WIDENING_ORDERS
    )
    return incoming if can_widen else stored


def evolve_schema(target: StructType, batch: StructType, policy: str) -> StructType:
    """Return the target schema evolved for the batch according to `policy`.

    - `ignore`: keep the target columns, require all of them in the batch, and widen numeric types as needed.
    - `append_new_columns`: also add the batch's new columns; missing columns are allowed.
    - `sync_all_columns`: adopt the batch's columns and types.
    - `fail`: reject any difference.

    An unknown policy falls back to `ignore`.
    """
    if policy not in SCHEMA_CHANGE_POLICIES:
        log.warning("Unknown schema change policy %r; using 'ignore'.", policy)
        policy = "ignore"
    differences = diff_schemas(target, batch)
    missing_columns = [
        column for column in differences if column.difference == "removed"
    ]
    violations = {"fail": differences, "ignore": missing_columns}.get(policy)
    if violations:
        raise SchemaDriftError(violations)

    batch_fields = {field.name.lower(): field for field in batch}
    fields = []
    for field in target:
        batch_field = batch_fields.pop(field.name.lower(), None)
        if policy != "sync_all_columns":
            fields.append(
                StructField(
                    field.name,
                    widen_type(field.dataType, (batch_field or field).dataType),
                )
            )
        elif batch_field:
            fields.append(StructField(field.name, batch_field.dataType))
    added_fields = [] if policy == "ignore" else list(batch_fields.values())
    return StructType(fields + added_fields).toNullable()


def is_backward_compatible(stored: StructType, evolved: StructType) -> bool:
    """Return whether files written as `stored` can be read as `evolved`, i.e. columns were only added or widened."""
    return all(
        field.name in evolved.names
        and widen_type(field.dataType, evolved[field.name].dataType)
        == evolved[field.name].dataType
        for field in stored
    )


def build_drift_report(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Return one row per drifted column, with its non-null count in the target and in the batch."""
    differences = diff_schemas(target.schema, batch.schema)

    def count_non_nulls(df: DataFrame, side: str) -> DataFrame:
        entries = [
            struct(
                *map(
                    lit,
                    (
                        column.column_name,
                        column.difference,
                        column.target_type,
                        column.batch_type,
                    ),
                ),
                count(
                    column.column_name if getattr(column, f"{side}_type") else lit(None)
                ),
            )
            for column in differences
        ]
        entry_ddl = f"column_name:string, difference:string, target_type:string, batch_type:string, {side}_values:bigint"
        return df.agg(
            array(*entries).cast(f"array<struct<{entry_ddl}>>").alias("entries")
        ).select(inline("entries"))

    batch_counts_df = count_non_nulls(batch, "batch").select(
        "column_name", "batch_values"
    )
    return count_non_nulls(target, "target").join(batch_counts_df, "column_name")
