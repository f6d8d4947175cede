"""Wildcard matching for rules: `%` matches any string and all other characters match literally.

Conditions are built as SQL strings so that a hundred rules take one Spark call instead of several hundred.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, get


def build_like_sql(column: str, pattern: str, lowered: bool = False) -> str:
    """Build a LIKE predicate that matches the entire column value. If `lowered` is set, lowercase the pattern.

    Spark optimizes common patterns into equality, prefix or substring checks, avoiding a regular expression.
    """
    escaped = _to_sql_literal(re.sub(r"[\\_]", r"\\\g<0>", pattern))
    return (
        f"`{column}` LIKE lower({escaped})" if lowered else f"`{column}` LIKE {escaped}"
    )


def first_that_holds(
    cases: Iterable[tuple[str, str | int | None]], otherwise: str
) -> Column:
    """Return the first matching case's value, or the SQL expression `otherwise`. Evaluation short-circuits."""
    return expr(_build_case_sql(cases, otherwise))


def first_for_each(
    items: str, item: str, cases: Iterable[tuple[str, str | int | None]], otherwise: str
) -> Column:
    """Apply `first_that_holds` to each element of the array column `items`. `item` names the element in conditions."""
    return expr(
        f"transform(`{items}`, `{item}` -> {_build_case_sql(cases, otherwise)})"
    )


def all_that_hold(cases: Iterable[tuple[str, int]]) -> Column:
    """Return an array of the integer values of all matching cases, in order."""
    elements_sql = ", ".join(
        f"if({condition}, {_to_sql_literal(value)}, NULL)" for condition, value in cases
    )
    return expr(f"array_compact(CAST(array({elements_sql}) AS array<bigint>))")


def literal_at_index(
    values: Sequence[str | int | None], index: Column, value_type: str = "string"
) -> Column:
    """Return the literal at the zero-based `index`, or null if the index is null."""
    return get(
        expr(
            f"CAST(array({', '.join(map(_to_sql_literal, values))}) AS array<{value_type}>)"
        ),
        index,
    )


def _build_case_sql(
    cases: Iterable[tuple[str, str | int | None]], otherwise: str
) -> str:
    branches = " ".join(
        f"WHEN {condition} THEN {_to_sql_literal(value)}" for condition, value in cases
    )
    return f"CASE {branches} ELSE {otherwise} END" if branches else otherwise


def _to_sql_literal(value: str | int | None) -> str:
    if not isinstance(value, str):
        return "NULL" if value is None else f"{value:d}"
    # Also escape dollar signs, because Spark applies ${...} variable substitution to SQL strings.
    return "'{}'".format(
        re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", value)
    )
