"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from devigil.storage.files import TemporaryFolder

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """A new folder under `spark.checkpoint.dir`. Only a local session may leave that setting out."""
    sc = spark.sparkContext
    scratch_root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        scratch_root = f"file:{tempfile.gettempdir()}"
    return TemporaryFolder(spark, scratch_root)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute `rows` once and return a Parquet scan that stays valid until the application exits.

    Besides truncating lineage, this improves joins against a derived table. Its actual size is known, so
    Spark broadcasts it only if it is small. Otherwise it gets its own shuffle, which adaptive query
    execution (AQE) needs in order to split a skewed key on the other side of the join.
    """
    folder = create_scratch_folder(rows.sparkSession)
    if cleanup := _cleanup_stack.get():
        cleanup.callback(folder.remove)
    return _write_and_scan(rows, folder, partition_by)


def materialize_with_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `compute`, then delete any intermediate results that it materialized."""
    with ExitStack() as cleanup:
        token = _cleanup_stack.set(cleanup)
        try:
            result_df = compute()
        finally:
            _cleanup_stack.reset(token)
        return materialize(result_df)


@contextmanager
def materialized(rows: DataFrame, codec: str | None = None) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when the context exits. Intended for long-running jobs."""
    folder = create_scratch_folder(rows.sparkSession)
    try:
        yield _write_and_scan(rows, folder, codec=codec)
    finally:
        folder.remove()


def _write_and_scan(
    rows: DataFrame,
    folder: TemporaryFolder,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
) -> DataFrame:
    path = f"{folder.path}/rows"
    rows.write.parquet(path, partitionBy=list(partition_by) or None, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
