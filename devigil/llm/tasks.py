"""Run Arrow functions on executors with a small memory footprint.

There are two sources of memory overhead outside Spark's managed heap. First, a batch sent to Python is held three
times: as Arrow vectors, as serialized bytes, and in the worker. Second, workers are reused across tasks and their
allocators retain freed memory, so each worker would otherwise stay at its peak usage through all later stages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20

# Smaller groups free too little memory to justify the system calls.
_LARGE_GROUP_BYTES = 2**20

BatchFunction = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def map_batches(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Run `mapInArrow` on size-limited batches, releasing unused worker memory after each task."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run `applyInArrow`, releasing unused worker memory after each large group."""

    def process_group(group: pa.Table) -> pa.Table:
        result = func(group)
        if group.get_total_buffer_size() >= _LARGE_GROUP_BYTES:
            release_memory()
        return result

    return groups.applyInArrow(process_group, schema)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES`, unless the session already sets a limit. Rows are never split.

    Spark reads the limit at execution time, so it has to stay set.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def release_memory() -> None:
    """Release unused pages to the OS from Arrow's allocator and the C allocator used by NumPy and the tokenizers."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
