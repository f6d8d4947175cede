"""Read folders of files as DataFrames of `source_file` (the relative path), `landed_at` and `body`.

Files and folders whose names start with a dot or an underscore are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from fnmatch import fnmatchcase

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr, timestamp_millis
from pyspark.sql.types import StructType

from devigil.functions.dates import to_utc_ntz
from devigil.storage.files import FileStore

BYTES_PER_BATCH = 64 * 2**30


def list_folder(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """List files whose names match the glob pattern, without reading them. Unlike Spark's scan, includes empty files."""
    return list_with_sizes(spark, folder, pattern).drop("n_bytes")


def list_with_sizes(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """List files like `list_folder`, adding each file's size as `n_bytes`."""
    uri = FileStore(spark, folder).arrow_uri(folder)

    def walk(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        folders = [root]
        while folders:
            entries = filesystem.get_file_info(fs.FileSelector(folders.pop()))
            visible = [
                entry for entry in entries if not entry.base_name.startswith((".", "_"))
            ]
            folders += [
                entry.path for entry in visible if entry.type == fs.FileType.Directory
            ]
            if files := [
                entry
                for entry in visible
                if entry.is_file and fnmatchcase(entry.base_name, pattern)
            ]:
                relative_paths = [
                    file.path.removeprefix(root).lstrip("/") for file in files
                ]
                mtimes_ms = [file.mtime_ns // 10**6 for file in files]
                sizes = [file.size for file in files]
                yield pa.record_batch(
                    {
                        "source_file": relative_paths,
                        "millis": mtimes_ms,
                        "n_bytes": sizes,
                    }
                )

    file_metadata = spark.range(0, 1, numPartitions=1).mapInArrow(
        walk, "source_file string, millis bigint, n_bytes bigint"
    )
    return file_metadata.select(
        "source_file",
        to_utc_ntz(timestamp_millis("millis")).alias("landed_at"),
        "n_bytes",
    )


def read_folder(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read each non-empty file whose name matches the glob pattern as one row. For small, manually maintained files."""
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(folder)
    )
    root = FileStore(spark, folder).absolute(folder).rstrip("/")
    return files.select(
        substr("path", lit(len(root) + 2)).alias("source_file"),
        to_utc_ntz(col("modificationTime")).alias("landed_at"),
        col("content").cast("string").alias("body"),
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files under a path in size-limited micro-batches, regardless of file age."""
    options = {"maxBytesPerTrigger": bytes_per_batch, "maxFileAge": "1000000d"}
    return spark.readStream.schema(schema).options(**options).parquet(path)
