"""Declarative data quality checks. Each check defines its failing rows, and running it counts them."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import KW_ONLY, dataclass
from typing import ClassVar, Literal, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    sort_array,
    stack,
    when,
)

from devigil.functions.logic import Condition, any_of, to_predicate
from devigil.operators.frames import get_hashable_columns, create_literal_df, union_all
from devigil.operators.joins import salted_join
from devigil.storage.scratch import materialize
from devigil.storage.warehouse import Warehouse
from devigil.threads import run_concurrently

log = logging.getLogger(__name__)

CHECK_RESULTS_TABLE = "check_results"
_COUNT_ROWS = "count(*)"


@dataclass(frozen=True, eq=False)
class Check(ABC):
    """A data quality check on one column of a table or view.

    Only rows matching `where` are checked, and at most `limit` failures are counted. `measure` is the SQL
    aggregate computed over the failures, and `warn_if` and `error_if` are the thresholds applied to it.
    `store_failures` persists the failures as `<name>_failures`, overwriting those of the previous run.
    """

    kind: ClassVar[str]

    model: str
    column: str
    _: KW_ONLY
    alias: str | None = None
    where: Condition | None = None
    limit: int | None = None
    measure: str = _COUNT_ROWS
    warn_if: str = "!= 0"
    error_if: str = "!= 0"
    store_failures: Literal["table", "view"] | None = None

    def __post_init__(self):
        if self.store_failures not in (None, "table", "view"):
            raise ValueError(
                f"Failures are stored as a 'table' or a 'view', not as {self.store_failures!r}."
            )

    @property
    def name(self) -> str:
        return self.alias or f"{self.kind}_{self.model}_{self.column}"

    @property
    def failures_name(self) -> str:
        return f"{self.name}_failures"

    def failures(self, warehouse: Warehouse) -> DataFrame:
        """Return the failures, storing them first if `store_failures` is set."""
        failures_df = self._find(self._tested(warehouse), warehouse)
        if self.limit is not None:
            failures_df = failures_df.limit(self.limit)
        if self.store_failures is None:
            return failures_df
        store_fn = (
            warehouse.store if self.store_failures == "table" else warehouse.create_view
        )
        return store_fn(self.failures_name, failures_df)

    def failing_rows(self, warehouse: Warehouse) -> DataFrame:
        """Return all rows that fail the check, ignoring `limit`."""
        return self._find(self._tested(warehouse), warehouse)

    def measured(self, warehouse: Warehouse) -> DataFrame:
        """Return a single row with `measure` computed over the failures."""
        return self.failures(warehouse).selectExpr(self.measure)

    def only_counts(self) -> bool:
        """Return whether the check needs only the failure count, not the individual failures."""
        return (self.limit, self.measure, self.store_failures) == (
            None,
            _COUNT_ROWS,
            None,
        )

    def _tested(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.read(self.model).where(to_predicate(self.where))

    @abstractmethod
    def _find(self, df: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Return the failures among the checked rows in `df`."""


class NotNull(Check):
    """Fails for each row where the column is null."""

    kind = "not_null"

    def _find(self, df: DataFrame, warehouse: Warehouse) -> DataFrame:
        return df.where(isnull(self.column))


class Unique(Check):
    """Fails for each duplicated value, reported as `unique_field` with its row count `n_records`. Nulls pass."""

    kind = "unique"

    def failing_rows(self, warehouse: Warehouse) -> DataFrame:
        return _filter_by_values(
            self._tested(warehouse),
            self.column,
            super().failing_rows(warehouse).select("unique_field"),
        )

    def _find(self, df: DataFrame, warehouse: Warehouse) -> DataFrame:
        return _count_values(df, self.column, "unique_field").where("n_records > 1")


@dataclass(frozen=True, eq=False)
class AcceptedValues(Check):
    """Fails for each value not in `values`, reported as `value_field` with its row count `n_records`. Nulls pass."""

    kind = "accepted_values"

    values: Sequence

    def failing_rows(self, warehouse: Warehouse) -> DataFrame:
        return self._tested(warehouse).where(self._unaccepted())

    def _find(self, df: DataFrame, warehouse: Warehouse) -> DataFrame:
        return _count_values(df.where(self._unaccepted()), self.column, "value_field")

    def _unaccepted(self) -> Column:
        return ~col(self.column).isin(*self.values)


@dataclass(frozen=True, eq=False)
class Relationships(Check):
    """Fails for each row whose foreign key, reported as `from_field`, is missing from the parent. Nulls pass."""

    kind = "relationships"

    parent: str
    parent_column: str

    def measured(self, warehouse: Warehouse) -> DataFrame:
        if not self.only_counts():
            return super().measured(warehouse)
        key_counts_df = _count_values(
            self._tested(warehouse), self.column, "from_field"
        )
        return self.orphans_among(key_counts_df, warehouse).agg(F.sum("n_records"))

    def orphans_among(self, keys_df: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Given rows with distinct `from_field` keys, return those with no match in the parent table."""
        parent_keys_df = (
            warehouse.read(self.parent)
            .select(col(self.parent_column).alias("from_field"))
            .distinct()
        )
        return keys_df.join(parent_keys_df, "from_field", "left_anti")

    def _find(self, df: DataFrame, warehouse: Warehouse) -> DataFrame:
        orphans_df = self.orphans_among(
            _count_values(df, self.column, "from_field"), warehouse
        ).select("from_field")
        return _filter_by_values(df, self.column, orphans_df).select(
            col(self.column).alias("from_field"), "*"
        )


@dataclass(frozen=True, eq=False)
class CustomCheck(Check):
    """Fails for each row returned by `query`, which receives the checked rows and the warehouse."""

    kind = "custom"

    query: Callable[[DataFrame, Warehouse], DataFrame]

    def _find(self, df: DataFrame, warehouse: Warehouse) -> DataFrame:
        return self.query(df, warehouse)


class _CheckResult(NamedTuple):
    failures: int | None
    should_warn: bool
    should_error: bool

    @property
    def status(self) -> str:
        return "error" if self.should_error else "warn" if self.should_warn else "pass"


def run_checks(warehouse: Warehouse, checks: Sequence[Check]) -> DataFrame:
    """Run all checks and write one row per check, with its `failures` and `status`, to `check_results`.

    Checks that don't pass are logged and don't stop the others. A check that cannot be evaluated is an error with
    null failures. A table's count-only not-null checks share one scan with its relationship checks or, if it has
    none, with its unique checks.
    """
    if len({check.name for check in checks}) < len(checks):
        raise ValueError("Several checks have the same name; give them an alias.")
    scan_groups = defaultdict(list)
    child_models = {check.model for check in checks if isinstance(check, Relationships)}
    for check in checks:
        # A unique column produces one count per row. Aggregate it separately from foreign keys to limit task memory.
        shared_check_type = Relationships if check.model in child_models else Unique
        shares_scan = (
            isinstance(check, (NotNull, shared_check_type)) and check.only_counts()
        )
        scan_groups[check.model if shares_scan else check].append(check)
    results = {}
    for group_results in run_concurrently(
        warehouse.spark,
        lambda group: _evaluate_checks(warehouse, group),
        scan_groups.values(),
    ):
        results.update(group_results)
    for check, result in results.items():
        if result.status != "pass":
            level = logging.ERROR if result.should_error else logging.WARNING
            log.log(level, "Test %s found %s failures.", check.name, result.failures)
    results_df = create_literal_df(
        warehouse.spark,
        [
            (c.name, c.model, c.column, c.kind, *results[c], results[c].status)
            for c in checks
        ],
        "test_name string, model string, column_name string, test string, "
        "failures bigint, should_warn boolean, should_error boolean, status string",
    )
    return warehouse.store(CHECK_RESULTS_TABLE, results_df.coalesce(1))


def with_failed_checks(
    warehouse: Warehouse, model: str, key_column: str, checks: Sequence[Check]
) -> DataFrame:
    """Add `failed_tests`, the sorted names of the failed checks, to each model row identified by `key_column`."""
    failure_dfs = [
        check.failing_rows(warehouse).select(
            key_column, lit(check.name).alias("failed_tests")
        )
        for check in checks
        if check.model == model
    ]
    check_names = array_join(sort_array(collect_set("failed_tests")), ",").alias(
        "failed_tests"
    )
    failed_checks_df = union_all(failure_dfs).groupBy(key_column).agg(check_names)
    return (
        warehouse.read(model)
        .join(failed_checks_df, key_column, "left")
        .fillna("", "failed_tests")
    )


def has_errors(results_df: DataFrame) -> bool:
    """Return whether any result has status `error`. Errors fail a run; warnings don't."""
    return not results_df.where(col("status") == "error").isEmpty()


def _evaluate_checks(
    warehouse: Warehouse, checks: Sequence[Check]
) -> dict[Check, _CheckResult]:
    try:
        measures_df = (
            checks[0].measured(warehouse)
            if len(checks) == 1
            else _measure_in_single_scan(warehouse, checks)
        )
        measure_columns = [f"measure_{index}" for index in range(len(checks))]
        (row,) = (
            measures_df.toDF(*measure_columns)
            .select(*map(_evaluate_thresholds, checks, measure_columns))
            .collect()
        )
        return dict(zip(checks, map(_CheckResult._make, row)))
    except (PySparkException, Py4JJavaError, FileNotFoundError):
        if len(checks) > 1:
            return {
                check: _evaluate_checks(warehouse, [check])[check] for check in checks
            }
        log.exception("Could not evaluate %s.", checks[0].name)
        return {checks[0]: _CheckResult(None, should_warn=True, should_error=True)}


def _measure_in_single_scan(warehouse: Warehouse, checks: Sequence[Check]) -> DataFrame:
    """Return one row with the measures of a table's not-null, unique and relationship checks, using a single scan."""

    def build_check_column(check: Check) -> Column:
        value = (
            when(isnull(check.column), True)
            if isinstance(check, NotNull)
            else col(check.column)
        )
        return when(to_predicate(check.where), value).alias(
            f"tested_{checks.index(check)}"
        )

    def matches_check(check: Check) -> Column:
        return col("place") == checks.index(check)

    def matches_check_type(check_type: type[Check]) -> Column:
        return any_of(
            matches_check(check) for check in checks if isinstance(check, check_type)
        )

    df = warehouse.read(checks[0].model).select(*map(build_check_column, checks))
    if all(isinstance(check, NotNull) for check in checks):
        return df.agg(*map(count_if, df.columns))
    counts_df, value_columns = _count_values_per_column(df)
    candidates_df = counts_df.where(~matches_check_type(Unique) | (col("count") > 1))
    if any(isinstance(check, Relationships) for check in checks):
        candidates_df = materialize(candidates_df, partition_by=["place"])

    failure_dfs = [candidates_df.where(~matches_check_type(Relationships))]
    for check, value_column in zip(checks, value_columns):
        if isinstance(check, Relationships):
            keys_df = candidates_df.where(matches_check(check)).withColumnRenamed(
                value_column, "from_field"
            )
            failure_dfs.append(check.orphans_among(keys_df, warehouse))
    all_failures_df = union_all(
        failure_df.select("place", "count") for failure_df in failure_dfs
    )
    failure_count = when(matches_check_type(Unique), 1).otherwise(col("count"))
    return all_failures_df.agg(
        *[F.sum(when(matches_check(check), failure_count)) for check in checks]
    )


def _count_values_per_column(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Count the occurrences of each non-null value in each column.

    Returns the counts, where `place` is the input column's index, and the name of the result column holding each
    input column's values. Columns of the same type share a result column, so the rows being grouped stay narrow
    regardless of the number of input columns.
    """
    data_types = [field.dataType for field in df.schema]
    value_columns = [f"value_{data_types.index(data_type)}" for data_type in data_types]
    shared_columns = sorted(set(value_columns))
    stack_args = []
    for index, (source_column, target_column) in enumerate(
        zip(df.columns, value_columns)
    ):
        stack_args += [
            lit(index),
            *[
                col(source_column) if column == target_column else lit(None)
                for column in shared_columns
            ],
        ]
    unpivoted_df = df.select(
        stack(lit(len(data_types)), *stack_args).alias("place", *shared_columns)
    ).dropna("all", subset=shared_columns)
    return unpivoted_df.groupBy(*unpivoted_df.columns).count(), value_columns


def _filter_by_values(df: DataFrame, column: str, values_df: DataFrame) -> DataFrame:
    """Semi-join `df` to `values_df` on `column`, salting by the first other hashable column, which is usually a key."""
    salt_columns = [name for name in get_hashable_columns(df) if name != column][
        :1
    ] or [column]
    return salted_join(
        df, materialize(values_df.toDF(column)), [column], "left_semi", salt_columns
    )


def _evaluate_thresholds(check: Check, measure: str) -> Column:
    value_sql = f"coalesce({measure}, 0)"
    return expr(
        f"struct(bigint({value_sql}), {value_sql} {check.warn_if}, {value_sql} {check.error_if})"
    )


def _count_values(df: DataFrame, column: str, alias: str) -> DataFrame:
    return (
        df.where(isnotnull(column))
        .groupBy(col(column).alias(alias))
        .agg(count("*").alias("n_records"))
    )
