"""Incremental strategies for applying a batch to a table.

Each strategy is a pure function of two DataFrames, `apply(target, batch)`. `write_incremental` runs one
against a stored table, rewriting only the affected files in a single commit.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    equal_null,
    every,
    first,
    isnotnull,
    isnull,
    lit,
    raise_error,
    some,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructField, StructType

from devigil.functions.dates import literal
from devigil.functions.logic import (
    Condition,
    all_of,
    equals,
    is_false_or_null,
    to_predicate,
)
from devigil.operators.frames import conform_to_schema, get_hashable_columns
from devigil.operators.joins import prepare_lookup, matching, salted_join
from devigil.operators.ranking import cluster, get_latest_per_key
from devigil.operators.schema_drift import evolve_schema, is_backward_compatible
from devigil.storage.scratch import materialized
from devigil.storage.table import (
    FILE_COLUMN,
    EMPTY_VERSION,
    Properties,
    Table,
    file_path_hash,
    get_files_by_hash,
)


class IncrementalStrategy(ABC):
    """Base class for applying a batch to a table. Shared columns must match in type; batch-only columns are ignored."""

    @abstractmethod
    def touched(self, target: DataFrame, batch: DataFrame) -> DataFrame:
        """Return the target rows that the batch may update or delete."""

    @abstractmethod
    def apply(self, target: DataFrame, batch: DataFrame) -> DataFrame:
        """Apply the batch to `target`, which may be any subset of the table that includes the touched rows."""

    def apply_in_order(
        self, target: DataFrame, batch: DataFrame, cluster_by: Sequence[str]
    ) -> DataFrame:
        """Run `apply` on a clustered table. Only the batch is range-partitioned; existing rows are sorted locally."""
        return self.apply(target, cluster(batch, cluster_by)).sortWithinPartitions(
            *cluster_by
        )

    def without_repeats(self, existing: DataFrame, batch: DataFrame) -> DataFrame:
        """Optionally drop batch rows that are no-ops against `existing`, which may be any subset of the target."""
        return batch

    @contextmanager
    def settled(
        self, target: DataFrame, batch: DataFrame
    ) -> Iterator[tuple[IncrementalStrategy, DataFrame]]:
        """Yield a strategy and batch that are equivalent for this target and may be cheaper to apply.

        The target must be a stored table read with its FILE_COLUMN.
        """
        yield self, batch


class Append(IncrementalStrategy):
    """Insert all batch rows without matching against the target."""

    def touched(self, target: DataFrame, batch: DataFrame) -> DataFrame:
        return target.limit(0)

    def apply(self, target: DataFrame, batch: DataFrame) -> DataFrame:
        return _append_batch(target, batch)


@dataclass(frozen=True, eq=False)
class Merge(IncrementalStrategy):
    """Upsert the batch: update target rows that match by key and insert unmatched batch rows.

    Keys containing a null never match unless `null_safe` is set. Only target rows that satisfy `predicate` can
    match. A match updates all of the batch's columns, only `update_columns`, or all except `exclude_columns`.

    Duplicate keys in the batch are resolved by keeping the row with the highest `latest_by` values. Without
    `latest_by`, duplicates fail the write.
    """

    keys: Sequence[str]
    latest_by: Sequence[str] = ()
    update_columns: Sequence[str] | None = None
    exclude_columns: Sequence[str] | None = None
    predicate: Condition | None = None
    null_safe: bool = False

    def __post_init__(self):
        if not self.keys:
            raise ValueError(
                "A merge needs a key; to insert without matching, use Append."
            )
        if self.update_columns is not None and self.exclude_columns is not None:
            raise ValueError(
                "Name the columns to update or those to exclude, not both."
            )

    def touched(self, target: DataFrame, batch: DataFrame) -> DataFrame:
        batch_keys = _incoming(batch.select(*self.keys).distinct())
        return target.where(to_predicate(self.predicate)).join(
            batch_keys, self._same_key(), "left_semi"
        )

    def apply(self, target: DataFrame, batch: DataFrame) -> DataFrame:
        # Rows that cannot match bypass the join, which would otherwise shuffle all null keys to one task.
        has_key = (
            lit(True) if self.null_safe else all_of(isnotnull(key) for key in self.keys)
        )
        can_match = has_key & to_predicate(self.predicate)
        existing = target.where(can_match).withColumn("_in_target", lit(True))
        incoming = _incoming(self._one_per_key(batch.where(has_key))).withColumn(
            "_in_batch", lit(True)
        )

        is_insert = isnull("_in_target")
        in_batch = isnotnull("_in_batch")
        updated_columns = self._updated_columns(batch.columns)
        assignments = {
            name: when(
                in_batch if name in updated_columns else is_insert,
                col(_incoming_column_name(name)),
            ).otherwise(col(name))
            for name in _get_shared_columns(target, batch)
        }
        merged = (
            existing.join(incoming, self._same_key(), "full")
            .withColumns(assignments)
            .select(*target.columns)
        )
        return _append_batch(
            merged.unionByName(
                target.where(~has_key | is_false_or_null(self.predicate))
            ),
            batch.where(~has_key),
        )

    def apply_in_order(
        self, target: DataFrame, batch: DataFrame, cluster_by: Sequence[str]
    ) -> DataFrame:
        return cluster(self.apply(target, batch), cluster_by)

    def _same_key(self) -> Column:
        return all_of(
            equals(col(key), col(_incoming_column_name(key)), self.null_safe)
            for key in self.keys
        )

    def _one_per_key(self, batch: DataFrame) -> DataFrame:
        if self.latest_by:
            return get_latest_per_key(batch, self.keys, self.latest_by)
        first_values = [
            first(name).alias(name) for name in batch.columns if name not in self.keys
        ]
        message = concat(
            lit("The batch has several rows for the key "), to_json(struct(*self.keys))
        )
        aggregated = batch.groupBy(*self.keys).agg(
            count("*").alias("_rows"), *first_values
        )
        return aggregated.where(
            when(col("_rows") > 1, raise_error(message)).otherwise(True)
        ).drop("_rows")

    def _updated_columns(self, columns: Sequence[str]) -> set[str]:
        configured = {
            name.lower() for name in self.update_columns or self.exclude_columns or ()
        }
        unknown = configured - {name.lower() for name in columns}
        if unknown:
            raise ValueError(f"The batch has no columns {sorted(unknown)}.")
        if self.update_columns is not None:
            return {name for name in columns if name.lower() in configured}
        return {name for name in columns if name.lower() not in configured}


@dataclass(frozen=True)
class KeepLatest(IncrementalStrategy):
    """Keep the existing or incoming row with the highest `latest_by` values per key. Ties go to the incoming row.

    Unlike with `Merge`, batches may arrive out of order. Entire rows are replaced.
    """

    keys: Sequence[str]
    latest_by: Sequence[str]

    def touched(self, target: DataFrame, batch: DataFrame) -> DataFrame:
        return matching(target, batch, self.keys)

    def apply(self, target: DataFrame, batch: DataFrame) -> DataFrame:
        candidates = _append_batch(
            target.withColumn("_incoming", lit(False)),
            batch.withColumn("_incoming", lit(True)),
        )
        return get_latest_per_key(
            candidates, self.keys, [*self.latest_by, "_incoming"]
        ).drop("_incoming")

    def without_repeats(self, existing: DataFrame, batch: DataFrame) -> DataFrame:
        """Drop keys whose latest incoming row is identical to the existing row."""
        if (
            existing.dtypes != batch.dtypes
            or get_hashable_columns(batch) != batch.columns
        ):
            return batch
        row_struct = struct(*batch.columns)
        existing_by_key = existing.select(*self.keys, row_struct.alias("_stored"))
        joined = get_latest_per_key(batch, self.keys, self.latest_by).join(
            existing_by_key, list(self.keys), "left"
        )
        return joined.where(is_false_or_null(row_struct == col("_stored"))).select(
            *batch.columns
        )

    @contextmanager
    def settled(
        self, target: DataFrame, batch: DataFrame
    ) -> Iterator[tuple[IncrementalStrategy, DataFrame]]:
        """Resolve conflicts on key and recency columns alone, yielding a `DeleteInsert` of the superseded keys.

        The same scan of the target identifies the files that contain those keys.
        """
        comparison_columns = [*self.keys, *self.latest_by]
        keys_match = all_of(
            equal_null(key, _incoming_column_name(key)) for key in self.keys
        )
        is_superseded = struct(
            *[col(_incoming_column_name(name)).alias(name) for name in self.latest_by]
        ) >= struct(*self.latest_by)
        with materialized(
            get_latest_per_key(batch, self.keys, self.latest_by)
        ) as latest:
            existing = target.select(
                *comparison_columns, file_path_hash().alias("_file")
            )
            conflicts = existing.join(
                _incoming(latest.select(*comparison_columns)), keys_match
            ).withColumn("_lost", is_superseded)
            by_key_and_by_file = conflicts.groupingSets(
                [self.keys, ["_file"]], *self.keys, "_file"
            )
            outcomes = by_key_and_by_file.agg(
                every("_lost").alias("_displaced"), some("_lost").alias("_touched")
            )
            with materialized(outcomes) as outcomes:
                key_outcomes = outcomes.where(isnull("_file"))
                superseded_keys, retained_keys = (
                    key_outcomes.where(f"_displaced = {value}")
                    for value in (True, False)
                )
                touched_files = get_files_by_hash(
                    target,
                    outcomes.where("_touched AND _file IS NOT NULL").select("_file"),
                )
                upserts = latest.join(_incoming(retained_keys), keys_match, "left_anti")
                yield DeleteInsert(
                    self.keys,
                    replaced=superseded_keys,
                    null_safe=True,
                    stored_in=touched_files,
                ), upserts


@dataclass(frozen=True, eq=False)
class DeleteInsert(IncrementalStrategy):
    """Delete target rows that satisfy `predicate` and match a batch key, then insert the entire batch.

    `replaced` overrides the keys to delete, for when some have no replacement rows. Keys containing a null delete
    nothing unless `null_safe` is set. If the target may be skewed by key, set `spread_by` to columns that vary within
    a key, which are used to salt the join. If an earlier scan has found all files with rows to delete, pass their
    FILE_COLUMN as `stored_in` to avoid rescanning the table.
    """

    keys: Sequence[str]
    predicate: Condition | None = None
    replaced: DataFrame | None = None
    null_safe: bool = False
    spread_by: Sequence[str] = ()
    stored_in: DataFrame | None = None

    def __post_init__(self):
        if not self.keys:
            raise ValueError(
                "Delete and insert needs a key; to insert without deleting, use Append."
            )
        if self.null_safe and self.spread_by:
            raise ValueError("Keys that match by their nulls cannot be spread.")

    def touched(self, target: DataFrame, batch: DataFrame) -> DataFrame:
        if self.stored_in is not None and FILE_COLUMN in target.columns:
            return self.stored_in
        if self.spread_by and FILE_COLUMN in target.columns:
            # One row per key and file is enough to find the files, and deduplicating removes the skew.
            key_files = (
                target.where(to_predicate(self.predicate))
                .select(*self.keys, FILE_COLUMN)
                .distinct()
            )
            return key_files.join(self._keys(batch), list(self.keys), "left_semi")
        return self._join_keys(target, batch, "left_semi")

    def apply(self, target: DataFrame, batch: DataFrame) -> DataFrame:
        return _append_batch(self._join_keys(target, batch, "left_anti"), batch)

    def _keys(self, batch: DataFrame) -> DataFrame:
        return (
            (batch if self.replaced is None else self.replaced)
            .select(*self.keys)
            .distinct()
        )

    def _join_keys(self, target: DataFrame, batch: DataFrame, how: str) -> DataFrame:
        if self.spread_by:
            return salted_join(
                target,
                self._keys(batch),
                self.keys,
                how,
                self.spread_by,
                to_predicate(self.predicate),
            )
        keys_match = all_of(
            equals(col(key), col(_incoming_column_name(key)), self.null_safe)
            for key in self.keys
        )
        return target.join(
            prepare_lookup(_incoming(self._keys(batch))),
            keys_match & to_predicate(self.predicate),
            how,
        )


@dataclass(frozen=True, eq=False)
class InsertOverwrite(IncrementalStrategy):
    """Delete target rows that satisfy `predicate` (all rows by default), then insert the entire batch.

    If `columns` is set, only those columns are taken from the batch and the rest are null.
    """

    predicate: Condition | None = None
    columns: Sequence[str] | None = None

    def touched(self, target: DataFrame, batch: DataFrame) -> DataFrame:
        return target.where(to_predicate(self.predicate))

    def apply(self, target: DataFrame, batch: DataFrame) -> DataFrame:
        return _append_batch(
            target.where(is_false_or_null(self.predicate)),
            batch.select(*self.columns or batch.columns),
        )


@dataclass(frozen=True)
class ReplacePeriod(IncrementalStrategy):
    """Replace target rows whose `event_time` is in `[start, end)` with the batch rows in that range."""

    event_time: str
    start: date
    end: date

    def touched(self, target: DataFrame, batch: DataFrame) -> DataFrame:
        return target.where(self._inside())

    def apply(self, target: DataFrame, batch: DataFrame) -> DataFrame:
        return _append_batch(
            target.where(is_false_or_null(self._inside())), batch.where(self._inside())
        )

    def _inside(self) -> Column:
        event_time = col(self.event_time)
        return (event_time >= literal(self.start)) & (event_time < literal(self.end))


def write_incremental(
    table: Table,
    batch: DataFrame,
    strategy: IncrementalStrategy,
    on_schema_change: str = "ignore",
    properties: Properties | None = None,
    full_refresh: bool = False,
    cluster_by: Sequence[str] = (),
) -> None:
    """Apply a batch to a stored table, committing its rows, schema and `properties` atomically.

    The first write and a full refresh start from an empty table with the batch's schema. Clustering by
    columns in which each batch spans a narrow range, such as a date, limits the files that later batches rewrite.
    """
    version = table.version()
    if full_refresh or version is EMPTY_VERSION:
        table.replace(
            cluster(strategy.apply(batch.limit(0), batch), cluster_by), properties
        )
        return
    schema = evolve_schema(version.schema, batch.schema, on_schema_change)
    target_fields = {field.name.lower(): field for field in schema}
    batch = conform_to_schema(
        batch,
        StructType(
            [target_fields.get(field.name.lower(), field) for field in batch.schema]
        ),
    )
    if not is_backward_compatible(version.schema, schema):
        table.replace(
            cluster(
                strategy.apply(conform_to_schema(table.read(), schema), batch),
                cluster_by,
            ),
            properties,
        )
    elif isinstance(strategy, Append):
        table.append(cluster(conform_to_schema(batch, schema), cluster_by), properties)
    else:
        existing = table.read(locate=True)
        target = conform_to_schema(
            existing, StructType([*schema, existing.schema[FILE_COLUMN]])
        )
        with strategy.settled(target, batch) as (strategy, batch):
            apply_batch = (
                partial(strategy.apply_in_order, cluster_by=cluster_by)
                if cluster_by
                else strategy.apply
            )
            table.rewrite(
                partial(strategy.touched, batch=batch),
                partial(apply_batch, batch=batch),
                schema,
                properties,
            )


def replace_days(
    table: Table,
    source: DataFrame,
    event_time: str,
    start: date,
    end: date,
    days_per_commit: int | None = None,
    on_schema_change: str = "ignore",
) -> None:
    """Backfill the days in `[start, end)`, overwriting each with the source rows for that day.

    Days are independent, so by default they are all replaced in one pass. `days_per_commit` limits the work
    lost if the run is interrupted. A day is never split across commits, and reprocessing it is idempotent.
    """
    if end < start or (days_per_commit is not None and days_per_commit < 1):
        raise ValueError(
            "Give a start that isn't after the end, and at least one day per commit."
        )
    step = timedelta(days=days_per_commit) if days_per_commit else end - start
    while start < end:
        write_incremental(
            table,
            source,
            ReplacePeriod(event_time, start, min(start + step, end)),
            on_schema_change,
        )
        start += step


def filter_since_high_water_mark(
    source: DataFrame, target: DataFrame, column: str
) -> DataFrame:
    """Return source rows at or after the target's maximum `column` value, or all rows if the target is empty.

    The high-water mark is collected first so that it is pushed down as a literal and the scan skips old files.
    """
    return source.where(
        is_at_or_after_mark(target.schema[column], high_water_mark(target, column))
    )


def high_water_mark(
    df: DataFrame, column: str, previous_mark: str | None = None
) -> str | None:
    """Return the maximum value of `column` as a string, or None if there is none.

    `previous_mark` lets the scan skip files that contain only older values. If no row is at or after it, this
    falls back to a full scan, so it never affects the result.
    """
    recent = df.where(is_at_or_after_mark(df.schema[column], previous_mark))
    mark = recent.agg(F.max(column).cast("string")).first()[0]
    return (
        high_water_mark(df, column)
        if mark is None and previous_mark is not None
        else mark
    )


def is_at_or_after_mark(field: StructField, mark: str | None) -> Column:
    """Build a predicate for rows at or after a high-water mark. All rows match if `mark` is None."""
    return (
        lit(True)
        if mark is None
        else col(field.name) >= lit(mark).try_cast(field.dataType)
    )


def _incoming_column_name(name: str) -> str:
    return f"_new_{name}"


def _incoming(batch: DataFrame) -> DataFrame:
    return batch.toDF(*map(_incoming_column_name, batch.columns))


def _get_shared_columns(target: DataFrame, batch: DataFrame) -> list[str]:
    return [name for name in batch.columns if name in target.columns]


def _append_batch(target: DataFrame, batch: DataFrame) -> DataFrame:
    return target.unionByName(
        batch.select(*_get_shared_columns(target, batch)), allowMissingColumns=True
    )
