"""Slowly changing dimension (SCD Type 2) history: one row per version of each key, built from full extracts.

Each run compares one extract with the open versions. Multiple pending extracts are ordered after each key's
open version and compared in a single pass, with the same result as applying them sequentially. Closed
versions end up in separate files, which later runs don't rewrite.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_and,
    coalesce,
    col,
    concat,
    count_if,
    equal_null,
    explode,
    get,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from devigil.functions.dates import literal, format_timestamp
from devigil.functions.logic import any_of, is_false_or_null
from devigil.functions.text import hashed_key
from devigil.operators.frames import conform_to_schema, create_empty_df
from devigil.operators.schema_drift import evolve_schema
from devigil.storage.table import EMPTY_VERSION, Table

# Limits both the run times collected to the driver and the rows per key in a window partition.
RUNS_PER_PASS = 100

_LAST_RUN_PROPERTY = "last_run"


@dataclass(frozen=True)
class HistoryColumns:
    """Names of the SCD metadata columns that a history table adds to the source columns."""

    scd_id: str = "scd_id"
    updated_at: str = "version_updated_at"
    valid_from: str = "valid_from"
    valid_to: str = "valid_to"
    is_deleted: str = "is_deleted"


@dataclass(frozen=True)
class Snapshot:
    """Configuration and logic for maintaining the SCD Type 2 history of a source.

    A key gets a new version when one of `check_columns` (a list, or "all") changes or, if none are set, when
    its `updated_at` timestamp advances. Versions are valid from that timestamp if configured, otherwise from
    the run time, so set both options only if the source advances its timestamp on every change.

    When a key is deleted from the source, `hard_deletes` controls whether to `ignore` the delete, `invalidate`
    the open version, or add a tombstone as a `new_record`. Open versions have `valid_to` set to `open_marker`,
    or null by default.
    """

    keys: Sequence[str]
    updated_at: str | None = None
    check_columns: Sequence[str] | Literal["all"] | None = None
    hard_deletes: Literal["ignore", "invalidate", "new_record"] = "ignore"
    open_marker: datetime | None = None
    names: HistoryColumns = HistoryColumns()

    def __post_init__(self):
        if not self.keys or not (self.updated_at or self.check_columns):
            raise ValueError(
                "A snapshot needs a key, and a change stamp or columns to check."
            )
        if isinstance(self.check_columns, str) and self.check_columns != "all":
            raise ValueError("check_columns is a list of names, or 'all'.")
        if self.hard_deletes not in ("ignore", "invalidate", "new_record"):
            raise ValueError(f"Unknown hard_deletes setting {self.hard_deletes!r}.")

    def run(self, table: Table, extract_df: DataFrame, run_at: datetime) -> None:
        """Apply one full extract to the history table. This is a no-op unless `run_at` is after the last run."""
        if run_at > _get_last_run_time(table):
            self._commit(table, extract_df.withColumn("_run", lit(1)), [run_at])

    def catch_up(
        self,
        table: Table,
        extracts_df: DataFrame,
        run_column: str,
        runs_per_pass: int = RUNS_PER_PASS,
    ) -> None:
        """Apply all unprocessed extracts in chronological order. `run_column` holds each extract's run time."""
        run_at = col(run_column).cast("timestamp_ntz")
        while True:
            pending_df = (
                extracts_df.where(run_at > literal(_get_last_run_time(table)))
                .select(run_at.alias("run_at"))
                .distinct()
            )
            run_times = [
                row.run_at for row in pending_df.orderBy("run_at").take(runs_per_pass)
            ]
            if run_times:
                batch_df = extracts_df.where(
                    run_at.between(literal(run_times[0]), literal(run_times[-1]))
                )
                numbered_df = batch_df.withColumn(
                    "_run",
                    array_position(_build_run_times_array(run_times), run_at).cast(
                        "int"
                    ),
                )
                self._commit(table, numbered_df.drop(run_column), run_times)
            elif not table.exists():
                table.replace(self.empty_history(extracts_df.drop(run_column)))
            if len(run_times) < runs_per_pass:
                return

    def first_build(self, extract_df: DataFrame, run_at: datetime) -> DataFrame:
        """Build the initial history from an extract, with one open version per key."""
        return self.apply(self.empty_history(extract_df), extract_df, run_at)

    def empty_history(self, extract_df: DataFrame) -> DataFrame:
        """Return an empty DataFrame with the history schema for this extract."""
        return create_empty_df(
            extract_df.sparkSession, self._history_schema(extract_df.schema)
        )

    def apply(
        self, history_df: DataFrame, extract_df: DataFrame, run_at: datetime
    ) -> DataFrame:
        """Return the history after applying one extract."""
        return self._advance(
            history_df, history_df, extract_df.withColumn("_run", lit(1)), [run_at]
        )

    def changes(
        self, history_df: DataFrame, extract_df: DataFrame, run_at: datetime
    ) -> DataFrame:
        """Preview an extract's changes: `insert` for each new version, `update` or `delete` for each one it closes."""
        numbered_df = extract_df.withColumn("_run", lit(1))
        versions_df = self._versions(
            history_df, history_df.where(self.is_open()), numbered_df, [run_at]
        )
        is_new = col("_run") > 0
        change_type = (
            when(is_new, "insert")
            .when(isnull("_gone_at"), "update")
            .otherwise("delete")
        )
        effective_at = when(is_new, col(self.names.valid_from)).otherwise(
            col(self.names.valid_to)
        )
        return versions_df.where(is_new | ~self.is_open()).select(
            *self.keys,
            change_type.alias("change_type"),
            effective_at.alias("effective_at"),
            self.names.scd_id,
        )

    def is_open(self) -> Column:
        """Return a predicate for open versions. A null `valid_to` counts as open even when `open_marker` is set."""
        valid_to = col(self.names.valid_to)
        return (
            valid_to.isNull() | (valid_to == literal(self.open_marker))
            if self.open_marker
            else valid_to.isNull()
        )

    def _commit(
        self, table: Table, extracts_df: DataFrame, run_times: Sequence[datetime]
    ) -> None:
        properties = {_LAST_RUN_PROPERTY: run_times[-1].isoformat()}
        if table.version() is EMPTY_VERSION:
            empty_df = self.empty_history(extracts_df)
            table.replace(
                self._advance(empty_df, empty_df, extracts_df, run_times), properties
            )
            return
        history_df = table.read()
        table.rewrite(
            touched=lambda df: df.where(self.is_open()),
            change=lambda df: self._advance(history_df, df, extracts_df, run_times),
            schema=self._schema_after(history_df, extracts_df),
            properties=properties,
        )

    def _advance(
        self,
        history_df: DataFrame,
        subset_df: DataFrame,
        extracts_df: DataFrame,
        run_times: Sequence[datetime],
    ) -> DataFrame:
        """Return the rows that replace `subset_df`, a subset of the history that must include all open versions."""
        schema = self._schema_after(history_df, extracts_df)
        versions_df = self._versions(
            history_df, subset_df.where(self.is_open()), extracts_df, run_times
        )
        return conform_to_schema(
            subset_df.where(is_false_or_null(self.is_open())), schema
        ).unionByName(conform_to_schema(versions_df, schema))

    def _versions(
        self,
        history_df: DataFrame,
        open_df: DataFrame,
        extracts_df: DataFrame,
        run_times: Sequence[datetime],
    ) -> DataFrame:
        """Return the previously open versions (`_run` is 0) and their successors (`_run` is the 1-based run number)."""
        names = self.names
        valid_from = (
            col(self.updated_at).cast("timestamp_ntz")
            if self.updated_at
            else _get_run_time(run_times, col("_run"))
        )
        incoming_df = extracts_df.distinct().withColumn(names.valid_from, valid_from)
        stored_df = self._with_past_absences(open_df, history_df).withColumn(
            "_run", lit(0)
        )
        timeline_df = stored_df.unionByName(
            incoming_df.withColumn(names.is_deleted, lit(False)),
            allowMissingColumns=True,
        )
        timeline_df = self._mark_absences(
            timeline_df.fillna({names.is_deleted: False}), run_times
        )
        timeline_df = self._mark_openings(
            timeline_df, extracts_df.columns, history_df.columns
        )
        return self._finish(self._close_versions(timeline_df))

    def _with_past_absences(
        self, open_df: DataFrame, history_df: DataFrame
    ) -> DataFrame:
        """Add placeholder rows for invalidated keys.

        This prevents a key that reappears with its old timestamp from being backdated to before its deletion.
        """
        if not (self.updated_at and self.hard_deletes == "invalidate"):
            return open_df
        key_status_df = history_df.groupBy(*self.keys).agg(
            F.max(self.names.valid_to).alias(self.names.valid_from),
            bool_and(~self.is_open()).alias(self.names.is_deleted),
        )
        return open_df.unionByName(
            key_status_df.where(col(self.names.is_deleted)), allowMissingColumns=True
        )

    def _mark_absences(
        self, timeline_df: DataFrame, run_times: Sequence[datetime]
    ) -> DataFrame:
        """Flag new or reinserted keys with `_arrives`, and set `_gone_at` where a key is missing from the next run."""
        window = self._in_run_order()
        run_number = col("_run")
        is_deleted = col(self.names.is_deleted)
        previous_run = lag(run_number).over(window)
        error_message = concat(
            lit("One extract has different rows for the key "),
            to_json(struct(*self.keys)),
        )
        is_first = when(
            previous_run == run_number, raise_error(error_message)
        ).otherwise(previous_run.isNull())
        if self.hard_deletes == "ignore":
            return timeline_df.withColumns(
                {"_arrives": is_first, "_gone_at": lit(None).cast("timestamp_ntz")}
            )

        valid_from = col(self.names.valid_from)
        deleted_at = coalesce(
            lag(when(is_deleted, valid_from)).over(window),
            when(
                previous_run < run_number - 1,
                _get_run_time(run_times, previous_run + 1),
            ),
        )
        missing_in_next_run = ~is_deleted & ~lead(run_number).over(window).eqNullSafe(
            run_number + 1
        )
        return timeline_df.withColumns(
            {
                "_arrives": is_first | deleted_at.isNotNull(),
                "_gone_at": when(
                    missing_in_next_run, _get_run_time(run_times, run_number + 1)
                ),
                self.names.valid_from: when(
                    valid_from <= deleted_at, _get_run_time(run_times, run_number)
                ).otherwise(valid_from),
            }
        )

    def _mark_openings(
        self,
        timeline_df: DataFrame,
        source_columns: Sequence[str],
        stored_columns: Sequence[str],
    ) -> DataFrame:
        """Flag rows that start a version with `_opens`."""
        window = self._in_run_order()
        if self.check_columns:
            non_key_columns = [
                name for name in source_columns if name not in (*self.keys, "_run")
            ]
            tracked_columns = (
                non_key_columns if self.check_columns == "all" else self.check_columns
            )
            has_changed = any_of(
                ~equal_null(name, lag(name).over(window)) for name in tracked_columns
            )
            if {name.lower() for name in tracked_columns} - {
                name.lower() for name in stored_columns
            }:
                has_changed |= col("_run") == 1
        else:
            # The open version has the latest timestamp since the key was last inserted.
            timeline_df = timeline_df.withColumn(
                "_stay", count_if("_arrives").over(window)
            )
            preceding_window = self._in_run_order("_stay").rowsBetween(
                Window.unboundedPreceding, -1
            )
            valid_from = col(self.names.valid_from)
            max_valid_from = F.max(self.names.valid_from).over(preceding_window)
            has_changed = coalesce(valid_from > max_valid_from, valid_from.isNotNull())
        return timeline_df.withColumn("_opens", col("_arrives") | has_changed)

    def _close_versions(self, timeline_df: DataFrame) -> DataFrame:
        """Keep the rows that start a version, adding the deletion time (if any) and the next version's start time.

        The first filter leaves at most one other row between two version starts: the last row before a deletion.
        """
        window = self._in_run_order()
        is_version_start = col("_opens")
        valid_from = when(is_version_start, col(self.names.valid_from))
        end_columns = {
            "_gone_at": coalesce(
                "_gone_at", lead(when(~is_version_start, col("_gone_at"))).over(window)
            ),
            "_next_from": coalesce(
                lead(valid_from).over(window), lead(valid_from, 2).over(window)
            ),
        }
        return (
            timeline_df.where(is_version_start | isnotnull("_gone_at"))
            .withColumns(end_columns)
            .where(is_version_start)
        )

    def _finish(self, versions_df: DataFrame) -> DataFrame:
        """Populate the SCD metadata columns and, in `new_record` mode, add a tombstone after each deleted version."""
        names = self.names
        surrogate_key = hashed_key(
            *map(col, self.keys), format_timestamp(col(names.valid_from)), separator="|"
        )
        versions_df = versions_df.withColumn(
            names.scd_id, coalesce(names.scd_id, surrogate_key)
        )
        if self.hard_deletes == "new_record":
            versions_df = self._with_deletion_records(versions_df)
        else:
            versions_df = versions_df.where(
                ~col(names.is_deleted) | isnotnull(names.updated_at)
            )
        valid_to = coalesce("_gone_at", "_next_from", literal(self.open_marker))
        return versions_df.withColumns(
            {names.updated_at: col(names.valid_from), names.valid_to: valid_to}
        )

    def _with_deletion_records(self, versions_df: DataFrame) -> DataFrame:
        names, deleted_at = self.names, col("_gone_at")
        tombstone_flags = when(deleted_at.isNull(), lit([False])).otherwise(
            lit([False, True])
        )
        tombstone_values = {
            names.scd_id: hashed_key(
                col(names.scd_id), format_timestamp(deleted_at), separator="|"
            ),
            names.valid_from: deleted_at,
            names.is_deleted: lit(True),
            "_gone_at": lit(None),
            "_run": col("_run") + 1,
        }
        return versions_df.withColumn(
            "_deletion", explode(tombstone_flags)
        ).withColumns(
            {
                name: when(col("_deletion"), value).otherwise(col(name))
                for name, value in tombstone_values.items()
            }
        )

    def _in_run_order(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy("_run")

    def _history_schema(self, source_schema: StructType) -> StructType:
        names = self.names
        collisions = set(astuple(names)) & set(source_schema.names)
        if collisions:
            raise ValueError(
                f"The source already has the columns {sorted(collisions)}; rename the history columns."
            )
        schema = StructType([field for field in source_schema if field.name != "_run"])
        metadata_ddl = f"`{names.scd_id}` string, " + ", ".join(
            f"`{name}` timestamp_ntz"
            for name in (names.updated_at, names.valid_from, names.valid_to)
        )
        if self.hard_deletes == "new_record":
            metadata_ddl += f", `{names.is_deleted}` boolean"
        return StructType([*schema, *StructType.fromDDL(metadata_ddl)]).toNullable()

    def _schema_after(
        self, history_df: DataFrame, extracts_df: DataFrame
    ) -> StructType:
        return evolve_schema(
            history_df.schema,
            self._history_schema(extracts_df.schema),
            "append_new_columns",
        )


def _get_last_run_time(table: Table) -> datetime:
    return datetime.fromisoformat(
        table.version().properties.get(_LAST_RUN_PROPERTY, datetime.min.isoformat())
    )


def _build_run_times_array(run_times: Sequence[datetime]) -> Column:
    return lit([run_at.isoformat() for run_at in run_times]).cast(
        "array<timestamp_ntz>"
    )


def _get_run_time(run_times: Sequence[datetime], run_number: Column) -> Column:
    return get(_build_run_times_array(run_times), run_number - 1)
