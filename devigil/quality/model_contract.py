"""Model contracts: validate a model's schema against its declared columns before writing."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from devigil.operators.schema_drift import diff_schemas

log = logging.getLogger(__name__)


class ContractError(ValueError):
    """Raised when a model's schema doesn't match its contract, or the contract is incomplete."""


def enforce_contract(df: DataFrame, contract: Mapping[str, str | None]) -> DataFrame:
    """Validate that `df` has exactly the contract's column names and SQL types, and select them in contract order."""
    untyped_columns = [
        name for name, sql_type in contract.items() if not (sql_type or "").strip()
    ]
    if untyped_columns:
        raise ContractError(f"The declared columns {untyped_columns} have no type.")
    for name, sql_type in contract.items():
        if sql_type.strip().lower() in ("decimal", "numeric"):
            log.warning(
                "%s is declared without precision and scale, which means ten digits and no fraction.",
                name,
            )
    columns = [name.lower() for name in df.columns]
    expected_schema = StructType.fromDDL(
        ", ".join(f"`{name}` {sql_type}" for name, sql_type in contract.items())
    )
    violations = [
        f"{name} occurs more than once"
        for name in sorted(set(columns))
        if columns.count(name) > 1
    ] + [
        f"{diff.column_name} is {diff.batch_type or 'absent'} but should be {diff.target_type or 'absent'}"
        for diff in diff_schemas(expected_schema, df.schema)
    ]
    if violations:
        raise ContractError(f"The model breaks its contract: {'; '.join(violations)}.")
    return df.select(*[col(name).alias(name) for name in contract])
