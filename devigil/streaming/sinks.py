"""Starting a stream that changes stored tables batch by batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from devigil.storage.warehouse import Warehouse


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call `apply_batch` on each micro-batch, every `interval` (e.g. "5 minutes") or until available data is consumed.

    Progress is checkpointed under `name` in the warehouse, and a restarted stream resumes from that checkpoint.
    An interrupted batch may be replayed, so `apply_batch` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(apply_batch)
        .trigger(**trigger)
        .option("checkpointLocation", warehouse.checkpoint_location(name))
        .start()
    )
