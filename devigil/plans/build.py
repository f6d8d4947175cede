"""Model definitions (functions that return a DataFrame) and a runner that builds them in dependency order."""

from __future__ import annotations

import logging
import string
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, field
from fnmatch import fnmatchcase
from graphlib import TopologicalSorter
from typing import TYPE_CHECKING, Any, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from devigil.operators.frames import union_all
from devigil.operators.incremental import (
    Append,
    IncrementalStrategy,
    high_water_mark,
    is_at_or_after_mark,
    write_incremental,
)
from devigil.quality.model_contract import enforce_contract
from devigil.storage.table import FILE_COLUMN, Transform
from devigil.storage.warehouse import Warehouse
from devigil.threads import SparkThreadPool

if TYPE_CHECKING:
    import pandas as pd

log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class Model:
    """A named transformation and its materialization settings.

    `reads` lists the sources and models that `define` reads through its context. A `view` is evaluated only when
    queried, and a `table` is fully rebuilt. An `incremental` model returns only new rows once its table exists.
    Both table types are written using `strategy` and sorted by `cluster_by`, provided that the schema satisfies
    `contract`, a mapping of column names to SQL types. `reads_if_stored` lists models that are read only when they
    are not part of the same build, so they never block this model.
    """

    name: str
    define: Callable[[ModelContext], DataFrame | pd.DataFrame]
    reads: Sequence[str] = ()
    materialized: Literal["view", "table", "incremental"] = "table"
    strategy: IncrementalStrategy = Append()
    on_schema_change: str = "ignore"
    cluster_by: Sequence[str] = ()
    contract: Mapping[str, str | None] | None = None
    settings: Mapping[str, Any] = field(default_factory=dict)
    reads_if_stored: Sequence[str] = ()

    @property
    def upstream(self) -> list[str]:
        return [*self.reads, *self.reads_if_stored]

    def __post_init__(self):
        if self.materialized not in ("view", "table", "incremental"):
            raise ValueError(
                f"{self.name} cannot be materialized as {self.materialized!r}."
            )

    @classmethod
    def from_sql(cls, name: str, sql: str, **options) -> Model:
        """Create a model from Spark SQL that references its inputs in braces: `SELECT * FROM {dim_dates}`.

        The model's `settings` are available as named parameters (`:name`).
        """
        refs = sorted({ref for _, ref, _, _ in string.Formatter().parse(sql) if ref})

        def define(context: ModelContext) -> DataFrame:
            return context.spark.sql(
                sql, dict(context.settings), **{ref: context.read(ref) for ref in refs}
            )

        return cls(name, define, refs, **options)


@dataclass(frozen=True)
class ModelContext:
    """A model's build context. `rebuilt` lists the models in this build; `notes` are saved as table properties."""

    warehouse: Warehouse
    model: Model
    sources: Mapping[str, DataFrame] = field(default_factory=dict)
    is_incremental: bool = False
    rebuilt: Collection[str] = ()
    _shared: dict[str, Future] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    @property
    def settings(self) -> Mapping[str, Any]:
        return self.model.settings

    @property
    def this(self) -> DataFrame:
        """The current contents of the model's target table."""
        return self.warehouse.read(self.model.name)

    def read(self, name: str) -> DataFrame:
        """Read a source table or model that is declared as a dependency."""
        if name not in (
            self.model.reads if name in self.rebuilt else self.model.upstream
        ):
            raise ValueError(
                f"{self.model.name} must list {name} under `reads`, or it could be built too early."
            )
        return self.sources[name] if name in self.sources else self.warehouse.read(name)

    def from_high_water_mark(
        self, df: DataFrame, column: str, mark_source_df: DataFrame | None = None
    ) -> DataFrame:
        """Return rows at or after the target table's maximum `column` value, or all rows on a non-incremental build.

        The high-water mark is saved as a table property so that the next build reads only the files loaded since.
        Pass `mark_source_df` to compute it from a DataFrame that has the same maximum and is cheaper to scan.
        """
        if not self.is_incremental:
            return df
        table = self.warehouse.table(self.model.name)
        property_key = _high_water_mark_property(column)
        existing_df = table.read() if mark_source_df is None else mark_source_df
        self.notes[property_key] = high_water_mark(
            existing_df, column, table.version().properties.get(property_key)
        )
        return df.where(
            is_at_or_after_mark(existing_df.schema[column], self.notes[property_key])
        )

    def changes_from_high_water_mark(
        self, source_df: DataFrame, column: str, transform: Transform
    ) -> DataFrame:
        """Apply `transform` to source rows at or after the high-water mark, dropping rows already stored unchanged.

        The batch at the mark is reprocessed in case it has new rows or now produces different values. The scan that
        computes the mark also finds the files containing only that batch. Comparing against those files is cheaper
        than rewriting them.
        """
        if not self.is_incremental:
            return transform(source_df)
        table = self.warehouse.table(self.model.name)
        existing_df = table.read(locate=True)
        previous_mark = table.version().properties.get(
            _high_water_mark_property(column)
        )
        recent_df = existing_df.where(
            is_at_or_after_mark(existing_df.schema[column], previous_mark)
        ).dropna(subset=column)
        file_stats_df = recent_df.groupBy(FILE_COLUMN).agg(
            F.min(column).alias("_least"), F.max(column).alias(column)
        )
        # Safe to collect: at one row per file, this is smaller than the file listing Spark keeps for any table scan.
        local_stats_df = self.spark.createDataFrame(
            file_stats_df.toArrow(), file_stats_df.schema
        )
        updates_df = transform(
            self.from_high_water_mark(
                source_df,
                column,
                None if local_stats_df.isEmpty() else local_stats_df.coalesce(1),
            )
        )

        files_at_mark_df = local_stats_df.where(
            is_at_or_after_mark(
                local_stats_df.schema[column],
                self.notes[_high_water_mark_property(column)],
            )
        )
        files = [
            file
            for (file,) in files_at_mark_df.where(col("_least") == col(column))
            .select(FILE_COLUMN)
            .collect()
        ]
        return (
            self.model.strategy.without_repeats(table.read_files(files), updates_df)
            if files
            else updates_df
        )

    def shared(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return an intermediate result shared across models. The first caller computes it for the whole build."""
        future = Future()
        if self._shared.setdefault(name, future) is future:
            try:
                future.set_result(compute())
            except BaseException as error:
                future.set_exception(error)
        return self._shared[name].result()


def build(
    warehouse: Warehouse,
    models: Sequence[Model],
    select: Sequence[str] = (),
    full_refresh: bool = False,
    sources: Mapping[str, DataFrame] | None = None,
) -> list[str]:
    """Build the selected models (all by default) and return their names in dependency order.

    A selector is a name or a glob pattern; a leading `+` includes upstream models and a trailing `+` includes
    downstream models. Independent models run concurrently. If a model fails, its dependents are skipped,
    the remaining models finish, and the error is raised. `sources` provides inputs from outside
    the warehouse.
    """
    sorted_models = _sort_topologically(models)
    selected = _resolve_selectors(sorted_models, select or ["*"])
    # Views are session-scoped and free to create, so also define any that the selected models depend on.
    required = _expand_upstream(
        sorted_models,
        selected,
        among={model.name for model in sorted_models if model.materialized == "view"},
    )

    def run_model(upstream_futures: Sequence[Future], model: Model) -> None:
        for future in upstream_futures:
            future.result()
        is_incremental = (
            model.materialized == "incremental"
            and not full_refresh
            and warehouse.table(model.name).exists()
        )
        _materialize_model(
            ModelContext(
                warehouse,
                model,
                sources or {},
                is_incremental,
                selected,
                shared_results,
            )
        )

    futures: dict[str, Future] = {}
    shared_results: dict[str, Future] = {}
    with SparkThreadPool(warehouse.spark) as pool:
        for model in sorted_models:
            if model.name in required:
                futures[model.name] = pool.submit(
                    run_model,
                    [futures[name] for name in model.reads if name in futures],
                    model,
                )
    for future in futures.values():
        future.result()
    return [name for name in futures if name in selected]


def count_model_rows(warehouse: Warehouse, model_names: Sequence[str]) -> DataFrame:
    """Return each model's row count, with columns `model` and `n_rows`."""
    count_dfs = [
        warehouse.read(name).agg(lit(name).alias("model"), count("*").alias("n_rows"))
        for name in model_names
    ]
    return union_all(count_dfs)


def _materialize_model(context: ModelContext) -> None:
    warehouse = context.warehouse
    model = context.model
    df = model.define(context)
    if not isinstance(df, DataFrame):
        df = warehouse.spark.createDataFrame(df)
    if model.contract is not None:
        df = enforce_contract(df, model.contract)
    if model.materialized == "view":
        warehouse.create_view(model.name, df)
        return
    write_incremental(
        warehouse.table(model.name),
        df,
        model.strategy,
        model.on_schema_change,
        properties=context.notes,
        full_refresh=not context.is_incremental,
        cluster_by=model.cluster_by,
    )
    warehouse.drop_view(model.name)
    log.info("%s %s.", "Updated" if context.is_incremental else "Built", model.name)


def _high_water_mark_property(column: str) -> str:
    return f"high_water_mark.{column}"


def _sort_topologically(models: Sequence[Model]) -> list[Model]:
    models_by_name = {model.name: model for model in models}
    if len(models_by_name) < len(models):
        raise ValueError("Several models have the same name.")
    sorted_names = TopologicalSorter(
        {model.name: model.upstream for model in models}
    ).static_order()
    return [models_by_name[name] for name in sorted_names if name in models_by_name]


def _resolve_selectors(
    sorted_models: Sequence[Model], selectors: Sequence[str]
) -> set[str]:
    model_names = {model.name for model in sorted_models}
    selected = set()
    for selector in selectors:
        matches = {
            name for name in model_names if fnmatchcase(name, selector.strip("+"))
        }
        if not matches:
            raise ValueError(f"No model matches {selector!r}.")
        selected |= (
            _expand_upstream(sorted_models, matches, among=model_names)
            if selector.startswith("+")
            else matches
        )
        selected |= (
            _expand_downstream(sorted_models, matches)
            if selector.endswith("+")
            else matches
        )
    return selected


def _expand_upstream(
    sorted_models: Sequence[Model], model_names: set[str], among: set[str]
) -> set[str]:
    expanded = set(model_names)
    for model in reversed(sorted_models):
        if model.name in expanded:
            expanded |= among.intersection(model.upstream)
    return expanded


def _expand_downstream(
    sorted_models: Sequence[Model], model_names: set[str]
) -> set[str]:
    expanded = set(model_names)
    for model in sorted_models:
        if expanded.intersection(model.upstream):
            expanded.add(model.name)
    return expanded
