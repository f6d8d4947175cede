"""Array expressions that treat null arrays as empty."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, flatten


def chained(lists: Column) -> Column:
    """Flatten an array of arrays, preserving order. Unlike `flatten`, skip null arrays instead of returning null."""
    return coalesce(flatten(array_compact(lists)), array())
