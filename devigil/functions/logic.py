"""Multi-column predicates with explicit SQL null semantics."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

Condition = Column | str


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def to_predicate(condition: Condition | None) -> Column:
    """Convert a column or SQL string to a predicate. `None` matches every row."""
    if condition is None:
        return lit(True)
    return expr(condition) if isinstance(condition, str) else condition


def is_false_or_null(condition: Condition | None) -> Column:
    """Return true where the condition is false or null, matching exactly the rows a filter on it would drop."""
    return ~coalesce(to_predicate(condition), lit(False))


def equals(left: Column, right: Column, null_safe: bool = False) -> Column:
    """Compare two columns for equality. Nulls never match unless `null_safe` is set, in which case null equals null."""
    return left.eqNullSafe(right) if null_safe else left == right
