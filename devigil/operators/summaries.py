"""Incrementally maintained summary tables whose refresh cost scales with the changes, including updates."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from devigil.functions.logic import any_of
from devigil.operators.joins import matching
from devigil.operators.ranking import get_latest_per_key
from devigil.storage.scratch import materialized
from devigil.storage.table import Table
from devigil.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_LEDGER_COUNTS_PROPERTY = "tally"


@dataclass(frozen=True)
class IncrementalSummary:
    """Counts, sums and maxima per group, computed over the latest row per key as ordered by `latest_by`.

    `sums` and `maxima` map an output column to a SQL expression over the input. A companion `<name>_ledger` table
    records a row with sign 1 when it becomes active, and again with sign -1 (a retraction) when an update
    supersedes it. Duplicate and stale rows produce no entries. The ledger is compacted once cancelled pairs exceed
    a quarter of its entries, which keeps its size proportional to the number of active rows.

    If the groups or measures differ from those of the stored summary, `on_definition_change` controls whether to
    `apply` them by recomputing from the ledger, `continue` with the stored definition, or `fail`.
    """

    name: str
    keys: Sequence[str]
    latest_by: Sequence[str]
    groups: Sequence[str]
    count_column: str = "n_rows"
    sums: Mapping[str, str] = field(default_factory=dict)
    maxima: Mapping[str, str] = field(default_factory=dict)
    on_definition_change: Literal["apply", "continue", "fail"] = "apply"

    def __post_init__(self):
        if self.on_definition_change not in ("apply", "continue", "fail"):
            raise ValueError(
                f"Unknown on_definition_change setting {self.on_definition_change!r}."
            )

    def full_refresh(self, warehouse: Warehouse, df: DataFrame) -> None:
        """Rebuild the ledger and the summary from `df`, the complete input."""
        ledger = self._ledger(warehouse)
        _reset_ledger(ledger, get_latest_per_key(df, self.keys, self.latest_by))
        warehouse.table(self.name).replace(
            self._summarize(ledger.read()), self._notes(ledger)
        )

    def refresh(self, warehouse: Warehouse, batch_df: DataFrame) -> None:
        """Merge a new batch into the summary, creating the summary if needed.

        The ledger is scanned once to find superseded rows, and again only if one of them held a maximum.
        """
        ledger = self._ledger(warehouse)
        summary_table = warehouse.table(self.name)
        if not ledger.exists():
            self.full_refresh(warehouse, batch_df)
            return
        stored_properties = summary_table.version().properties
        summary = self._in_force(stored_properties.get("definition"))
        # The ledger is committed first, so a summary that lags behind it means the last refresh was interrupted.
        if stored_properties != summary._notes(ledger):
            summary_table.replace(
                summary._summarize(self._standing(ledger.read())),
                summary._notes(ledger),
            )
        with ExitStack() as stack:
            entries_df = stack.enter_context(
                materialized(self._entries(ledger.read(), batch_df))
            )
            batch_counts = _count_ledger_entries(entries_df)
            if not batch_counts["entries"]:
                return
            previous_counts = ledger.version().properties.get(
                _LEDGER_COUNTS_PROPERTY
            ) or _count_ledger_entries(ledger.read())
            total_counts = {
                name: previous_counts[name] + batch_counts[name]
                for name in batch_counts
            }
            ledger.append(
                _with_refresh_number(entries_df, ledger),
                {_LEDGER_COUNTS_PROPERTY: total_counts},
            )

            def apply_entries(stored_df: DataFrame) -> DataFrame:
                updated_df = stack.enter_context(
                    materialized(summary._adjusted(stored_df, entries_df))
                )
                return summary._with_exact_maxima(updated_df, ledger.read())

            summary_table.rewrite(
                lambda df: matching(df, entries_df, summary.groups),
                apply_entries,
                None,
                summary._notes(ledger),
            )
        if 2 * total_counts["withdrawals"] > total_counts["entries"] / 4:
            _reset_ledger(ledger, self._standing(ledger.read()))
            summary_table.note(summary._notes(ledger))

    def _ledger(self, warehouse: Warehouse) -> Table:
        return warehouse.table(f"{self.name}_ledger")

    def _definition(self) -> dict:
        measures = {
            "count_column": self.count_column,
            "sums": dict(self.sums),
            "maxima": dict(self.maxima),
        }
        return {"groups": list(self.groups), **measures}

    def _notes(self, ledger: Table) -> dict:
        return {
            "definition": self._definition(),
            "ledger_version": ledger.version().number,
        }

    def _in_force(self, stored_definition: dict | None) -> IncrementalSummary:
        if (
            stored_definition in (None, self._definition())
            or self.on_definition_change == "apply"
        ):
            return self
        if self.on_definition_change == "fail":
            raise ValueError(
                f"{self.name} was stored with other groups or measures: {stored_definition}."
            )
        log.warning(
            "%s keeps its stored groups and measures: %s.", self.name, stored_definition
        )
        return IncrementalSummary(
            self.name, self.keys, self.latest_by, **stored_definition
        )

    def _entries(self, ledger_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Build a batch's ledger entries: sign 1 for new or updated rows, and -1 for the rows they supersede."""
        columns = _get_input_columns(ledger_df)
        existing_df = matching(ledger_df, batch_df, self.keys).select(
            *columns, lit(True).alias("_entered")
        )
        candidates_df = existing_df.unionByName(
            batch_df.select(*columns, lit(False).alias("_entered"))
        )
        sortable_row = struct(
            struct(*self.latest_by).alias("recency"), struct(*columns).alias("row")
        )
        latest_df = candidates_df.groupBy(*self.keys).agg(
            F.max(when(col("_entered"), sortable_row)).alias("old"),
            F.max(when(~col("_entered"), sortable_row)).alias("new"),
        )
        upserts_df = latest_df.where("old IS NULL OR new.recency > old.recency")
        signed_df = upserts_df.selectExpr(
            "stack(2, 1, new.row, -1, old.row) AS (_sign, entry)"
        )
        return signed_df.where("entry IS NOT NULL").select("entry.*", "_sign")

    def _standing(self, entries_df: DataFrame) -> DataFrame:
        """Return the active ledger rows, i.e. those that have not been retracted."""
        return (
            entries_df.groupBy(*_get_input_columns(entries_df))
            .agg(F.sum("_sign").alias("_sign"))
            .where("_sign > 0")
        )

    def _summarize(self, active_df: DataFrame) -> DataFrame:
        return self._contributions(active_df).groupBy(*self.groups).agg(*self._totals())

    def _contributions(self, entries_df: DataFrame) -> DataFrame:
        """Convert each ledger entry to a partial aggregate."""
        sign = col("_sign").cast("bigint")
        return entries_df.select(
            *self.groups,
            sign.alias(self.count_column),
            *[
                expr(f"coalesce(if(_sign > 0, ({sql}), -({sql})), 0)").alias(name)
                for name, sql in self.sums.items()
            ],
            *[
                when(sign > 0, expr(sql)).alias(name)
                for name, sql in self.maxima.items()
            ],
            *[
                when(sign < 0, expr(sql)).alias(_retracted_column_name(name))
                for name, sql in self.maxima.items()
            ],
        )

    def _totals(self) -> list[Column]:
        sums = [F.sum(name).alias(name) for name in (self.count_column, *self.sums)]
        return sums + [F.max(name).alias(name) for name in self.maxima]

    def _adjusted(self, totals_df: DataFrame, entries_df: DataFrame) -> DataFrame:
        """Apply ledger entries to the totals. `_doubtful` flags groups whose maximum may have been retracted."""
        partials_df = totals_df.unionByName(
            self._contributions(entries_df), allowMissingColumns=True
        )
        needs_recompute = any_of(
            F.max(_retracted_column_name(name)) >= F.max(name) for name in self.maxima
        ).eqNullSafe(True)
        updated_df = partials_df.groupBy(*self.groups).agg(
            *self._totals(), needs_recompute.alias("_doubtful")
        )
        return updated_df.where(col(self.count_column) > 0)

    def _with_exact_maxima(
        self, updated_df: DataFrame, ledger_df: DataFrame
    ) -> DataFrame:
        """Recompute only the `_doubtful` groups from the ledger, since a maximum cannot be retracted incrementally."""
        valid_df = updated_df.where("NOT _doubtful").drop("_doubtful")
        stale_df = updated_df.where("_doubtful")
        if stale_df.isEmpty():
            return valid_df
        return valid_df.unionByName(
            self._summarize(self._standing(matching(ledger_df, stale_df, self.groups)))
        )


def _reset_ledger(ledger: Table, df: DataFrame) -> None:
    """Overwrite the ledger with `df`. The next refresh recomputes the entry counts, and later ones increment them."""
    ledger.replace(
        _with_refresh_number(df.withColumn("_sign", lit(1)), ledger),
        {_LEDGER_COUNTS_PROPERTY: None},
    )


def _count_ledger_entries(entries_df: DataFrame) -> dict[str, int]:
    return (
        entries_df.selectExpr(
            "count(*) AS entries", "count_if(_sign < 0) AS withdrawals"
        )
        .first()
        .asDict()
    )


def _with_refresh_number(entries_df: DataFrame, ledger: Table) -> DataFrame:
    return entries_df.withColumn("_refresh", lit(ledger.version().number + 1))


def _get_input_columns(ledger_df: DataFrame) -> list[str]:
    return [name for name in ledger_df.columns if name not in ("_sign", "_refresh")]


def _retracted_column_name(name: str) -> str:
    return f"_withdrawn_{name}"
