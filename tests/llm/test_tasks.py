import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, repeat

from devigil.llm.tasks import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    map_batches,
    map_groups,
)

ROW_BYTES = 100_000


@pytest.mark.parametrize("own_limit", [None, 2**20])
def test_map_batches_respects_byte_limit_and_preserves_row_count(spark, own_limit):
    def count_batch_rows(batches):
        for batch in batches:
            yield pa.record_batch({"n_rows": [batch.num_rows]})

    session = spark.newSession()
    if own_limit:
        session.conf.set(BATCH_BYTES_CONFIG_KEY, own_limit)
    df = session.range(0, 200, numPartitions=1).selectExpr(
        f"repeat(string(id % 10), {ROW_BYTES}) AS text"
    )
    counts = [
        n_rows
        for (n_rows,) in map_batches(df, count_batch_rows, "n_rows long").collect()
    ]
    assert sum(counts) == 200 and max(counts) == pytest.approx(
        (own_limit or BATCH_BYTES) / ROW_BYTES, abs=1
    )


def test_map_groups_passes_entire_group_when_row_exceeds_batch_limit(spark):
    def count_group_bytes(group):
        return pa.table({"bytes": [sum(map(len, group["text"].to_pylist()))]})

    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONFIG_KEY, ROW_BYTES // 2)
    df = session.range(30).select(
        lit(0).alias("key"), repeat(lit("x"), ROW_BYTES).alias("text")
    )
    assert map_groups(df.groupBy("key"), count_group_bytes, "bytes long").collect() == [
        (30 * ROW_BYTES,)
    ]
