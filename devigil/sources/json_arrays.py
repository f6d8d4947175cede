"""Read and write named files that each contain one JSON array of any size, directly on the executors.

A large file is processed by many tasks. Only one task handles all of its bytes: to merge serialized fragments on
write, and to split the file at element boundaries on read.

The task functions are closures serialized with the job, so executors do not need this package installed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
)

from devigil.sources.deliveries import (
    DELIVERY_KEY,
    ROW_OFFSET_COLUMN,
    get_latest_deliveries,
)
from devigil.storage.files import FileStore
from devigil.storage.scratch import materialize, materialized, create_scratch_folder

ArrowMapFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

PART_BYTES = 16 * 2**20

_SEPARATOR = ",\n"
_COPY_BUFFER_BYTES = 8 * 2**20


def write_json_arrays(
    chunks_df: DataFrame, folder: str, in_ranges: bool = False
) -> DataFrame:
    """Write one JSON array per `file_path` under `folder`, overwriting any existing file with that name.

    Each chunk has zero or more JSON `elements`, without the enclosing brackets, and a `position` that orders it within
    its file. The input is scanned twice: to sample range boundaries and to partition the rows. Set `in_ranges` if it
    is already range-partitioned (no two partitions overlap in a file's positions) to scan it once without a shuffle.
    Each file is written to a hidden path and then renamed, so readers never see a partial file and task retries are
    idempotent.

    Returns each file's `n_pieces` (the number of chunks with a non-null position), `first_position` and
    `last_position`. Any other input columns must be constant within a file and are included in the result.
    """
    spark = chunks_df.sparkSession
    scratch = create_scratch_folder(spark)
    sort_columns = ["file_path", "position"]
    text = when(col("elements") != "", concat(lit(_SEPARATOR), "elements")).otherwise(
        ""
    )
    text_df = chunks_df.withColumn("text", text).drop("elements")
    sorted_df = (
        text_df if in_ranges else text_df.repartitionByRange(*sort_columns)
    ).sortWithinPartitions(*sort_columns)
    metadata_ddl = (
        text_df.drop("text").withColumn("last_position", col("position")).schema.toDDL()
    )
    writer = _make_fragment_writer(scratch.arrow_uri(scratch.path))
    written_df = sorted_df.mapInArrow(
        writer,
        f"{metadata_ddl}, n_pieces bigint, stored_in string, start bigint, end bigint",
    )
    sorted_fragments = sort_array(
        collect_list(struct("position", "stored_in", "start", "end"))
    ).alias("fragments")
    merger = _make_fragment_merger(
        scratch.arrow_uri(scratch.path), FileStore(spark, folder).arrow_uri(folder)
    )
    try:
        with materialized(written_df) as fragments_df:
            # The fragment lists are tiny, so without an explicit partition count AQE would coalesce them into one task.
            by_file = fragments_df.repartition(
                spark.sparkContext.defaultParallelism, "file_path"
            ).groupBy("file_path")
            by_file.agg(sorted_fragments).mapInArrow(
                merger, "file_path string"
            ).write.format("noop").mode("append").save()
            non_empty_groups = fragments_df.where(col("n_pieces") > 0).groupBy(
                *text_df.drop("position", "text").columns
            )
            position_bounds = F.min("position").alias("first_position"), F.max(
                "last_position"
            ).alias("last_position")
            return materialize(
                non_empty_groups.agg(
                    F.sum("n_pieces").alias("n_pieces"), *position_bounds
                )
            )
    finally:
        scratch.remove()


def read_json_arrays(
    files_df: DataFrame, folder: str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Read the listed files (`source_file`, `landed_at`) as deliveries, split into arrays of about `part_bytes`.

    Each part has a `body` and a row offset, `rows_before`. A file is a valid array if all of its parts are valid and,
    when there are several, none is empty. Duplicate listings of a file are read once, as its latest delivery.
    """
    spark = files_df.sparkSession
    latest_df = get_latest_deliveries(
        files_df.select(*DELIVERY_KEY).repartition(
            spark.sparkContext.defaultParallelism, "source_file"
        )
    )
    reader = _make_part_reader(FileStore(spark, folder).arrow_uri(folder), part_bytes)
    parts_df = latest_df.mapInArrow(
        reader, f"{latest_df.schema.toDDL()}, body binary, {ROW_OFFSET_COLUMN} bigint"
    )
    return parts_df.withColumn("body", col("body").cast("string"))


def read_json_arrays_balanced(
    files_df: DataFrame, folder: str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Like `read_json_arrays`, but repartition the parts of files whose `n_bytes` exceed one task's share."""
    # Materialize the listing so that it cannot change between the two reads and include a file in both.
    files_df = materialize(files_df)
    total_bytes, max_file_bytes = files_df.agg(
        F.sum("n_bytes"), F.max("n_bytes")
    ).first()
    bytes_per_task = max(
        part_bytes,
        (total_bytes or 0) // files_df.sparkSession.sparkContext.defaultParallelism,
    )
    small_file_parts_df = read_json_arrays(
        files_df.where(col("n_bytes") <= bytes_per_task), folder, part_bytes
    )
    if (max_file_bytes or 0) <= bytes_per_task:
        return small_file_parts_df
    large_file_parts_df = read_json_arrays(
        files_df.where(col("n_bytes") > bytes_per_task), folder, part_bytes
    )
    return small_file_parts_df.unionByName(
        large_file_parts_df.repartition("source_file", ROW_OFFSET_COLUMN)
    )


def _make_part_reader(folder_uri: str, part_bytes: int) -> ArrowMapFunction:
    def find_top_level_commas(text: bytes) -> np.ndarray:
        data = np.frombuffer(
            text.replace(b"\\\\", b"  ").replace(b'\\"', b"  "), np.uint8
        )
        offsets = np.flatnonzero(np.isin(np.arange(256), list(b'",[]{}'))[data])
        offsets = offsets[np.cumsum(data[offsets] == ord('"')) % 2 == 0]
        depth = np.cumsum(np.isin(data[offsets], list(b"[{"))) - np.cumsum(
            np.isin(data[offsets], list(b"]}"))
        )
        return offsets[(data[offsets] == ord(",")) & (depth == 1)]

    def iter_parts(stream: pa.NativeFile) -> Iterator[tuple[bytes, int]]:
        buffer, row_offset = stream.read(part_bytes), 0
        while block := stream.read(max(part_bytes, len(buffer) // 2)):
            commas = find_top_level_commas(buffer)
            if len(commas):
                yield buffer[: commas[-1]] + b"]", row_offset
                buffer = b"[" + buffer[commas[-1] + 1 :]
                row_offset = row_offset + len(commas)
            buffer += block
        yield buffer, row_offset

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source_fs, root = fs.FileSystem.from_uri(folder_uri)
        for batch in batches:
            for row_index, file_name in enumerate(batch["source_file"].to_pylist()):
                with source_fs.open_input_stream(f"{root}/{file_name}") as stream:
                    for body, row_offset in iter_parts(stream):
                        part = batch.slice(row_index, 1).append_column(
                            "body", pa.array([body], pa.binary())
                        )
                        yield part.append_column(
                            ROW_OFFSET_COLUMN, pa.array([row_offset])
                        )

    return read_parts


def _make_fragment_writer(scratch_uri: str) -> ArrowMapFunction:
    def write_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scratch_fs, root = fs.FileSystem.from_uri(scratch_uri)
        path = f"{root}/{uuid.uuid4().hex}"
        with scratch_fs.open_output_stream(path) as stream:
            for batch in filter(len, batches):
                texts = batch["text"]
                run_keys = batch["file_path"], batch["position"].is_valid()
                boundaries = np.array(
                    [
                        0,
                        *np.union1d(
                            *[
                                pc.run_end_encode(key).run_ends.to_numpy()
                                for key in run_keys
                            ]
                        ),
                    ]
                )
                offsets = (
                    stream.tell()
                    + np.append(0, pc.binary_length(texts).to_numpy()).cumsum()[
                        boundaries
                    ]
                )
                text_list = pa.ListArray.from_arrays([0, len(texts)], texts)
                stream.write(
                    pc.binary_join(text_list, pa.scalar("", texts.type))[0].as_buffer()
                )
                fragments = batch.drop_columns("text").take(boundaries[:-1])
                chunk_counts = pc.if_else(
                    fragments["position"].is_valid(), np.diff(boundaries), 0
                )
                stats = {
                    "last_position": batch["position"].take(boundaries[1:] - 1),
                    "n_pieces": chunk_counts,
                }
                locations = {
                    "stored_in": [path] * len(fragments),
                    "start": offsets[:-1],
                    "end": offsets[1:],
                }
                yield pa.record_batch(
                    {
                        **dict(zip(fragments.column_names, fragments.columns)),
                        **stats,
                        **locations,
                    }
                )

    return write_fragments


def _make_fragment_merger(scratch_uri: str, folder_uri: str) -> ArrowMapFunction:
    def merge_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scratch_fs, _ = fs.FileSystem.from_uri(scratch_uri)
        target_fs, root = fs.FileSystem.from_uri(folder_uri)

        def iter_blocks(fragments: list[dict]) -> Iterator[bytes]:
            for fragment in fragments:
                with scratch_fs.open_input_file(fragment["stored_in"]) as source:
                    for start in range(
                        fragment["start"], fragment["end"], _COPY_BUFFER_BYTES
                    ):
                        yield source.read_at(
                            min(fragment["end"] - start, _COPY_BUFFER_BYTES), start
                        )

        for batch in batches:
            for file in batch.to_pylist():
                path = f"{root}/{file['file_path']}"
                parent = path.rpartition("/")[0]
                temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
                target_fs.create_dir(parent)
                with target_fs.open_output_stream(temp_path) as stream:
                    stream.write(b"[")
                    for block_index, block in enumerate(iter_blocks(file["fragments"])):
                        stream.write(block if block_index else block[len(_SEPARATOR) :])
                    stream.write(b"]")
                target_fs.move(temp_path, path)
            yield batch.select(["file_path"])

    return merge_fragments
