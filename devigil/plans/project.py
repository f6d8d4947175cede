"""Load user-defined models and tests from a project folder.

Each `NAME.sql` file is a Spark SQL model that references its inputs in braces and may use variables as `:name`.
An optional `project.toml` holds the configuration:

    [models.NAME]   materialized, unique_key, high_water_mark, on_schema_change, cluster_by, contract
    [tests.NAME]    kind (not_null, unique, accepted_values, relationships), model, column, and that check's options
"""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from devigil.operators.incremental import Append, Merge
from devigil.plans.build import ModelContext, Model, build
from devigil.quality.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Relationships,
    Unique,
    run_checks,
)
from devigil.storage.warehouse import Warehouse

_CHECK_CLASSES = {
    check.kind: check for check in (NotNull, Unique, AcceptedValues, Relationships)
}


@dataclass(frozen=True)
class Project:
    models: Sequence[Model]
    checks: Sequence[Check]

    @classmethod
    def read(cls, folder: Path, variables: Mapping[str, Any] | None = None) -> Project:
        """Load a project folder. Raise ValueError if a configured model has no SQL file or a test kind is unknown."""
        config_path = folder / "project.toml"
        config = tomllib.loads(config_path.read_text()) if config_path.exists() else {}
        sql_by_model = {
            path.stem: path.read_text() for path in sorted(folder.glob("*.sql"))
        }
        model_configs = config.get("models", {})
        if missing := sorted(set(model_configs) - set(sql_by_model)):
            raise ValueError(f"{folder} has no SQL file for the models {missing}.")
        models = [
            _create_model(name, sql, variables or {}, **model_configs.get(name, {}))
            for name, sql in sql_by_model.items()
        ]
        return cls(
            models,
            [
                _create_check(name, **test_config)
                for name, test_config in config.get("tests", {}).items()
            ],
        )

    def run(
        self,
        warehouse: Warehouse,
        sources: Mapping[str, DataFrame] | None = None,
        select: Sequence[str] = (),
        full_refresh: bool = False,
    ) -> DataFrame:
        """Build the models, then run all tests and return their results. Failing tests do not remove any rows.

        Models and tests can read both warehouse tables and the external `sources`.
        """
        for name, source_df in (sources or {}).items():
            warehouse.create_view(name, source_df)
        build(warehouse, self.models, select, full_refresh)
        return run_checks(warehouse, self.checks)


def _create_model(
    name: str,
    sql: str,
    variables: Mapping[str, Any],
    unique_key: Sequence[str] | str = (),
    high_water_mark: str | None = None,
    **options,
) -> Model:
    merge_keys = [unique_key] if isinstance(unique_key, str) else unique_key
    base_model = Model.from_sql(
        name,
        sql,
        strategy=Merge(merge_keys) if merge_keys else Append(),
        settings=variables,
        **options,
    )

    def get_incremental_rows(context: ModelContext) -> DataFrame:
        return context.from_high_water_mark(base_model.define(context), high_water_mark)

    return (
        replace(base_model, define=get_incremental_rows)
        if high_water_mark
        else base_model
    )


def _create_check(name: str, kind: str, **options) -> Check:
    if kind not in _CHECK_CLASSES:
        raise ValueError(
            f"The test {name} is of the kind {kind!r}, which is none of {sorted(_CHECK_CLASSES)}."
        )
    return _CHECK_CLASSES[kind](alias=name, **options)
