"""A versioned Parquet table with atomic commits.

Plain Parquet has no transactions: an interrupted overwrite leaves neither the old nor the new rows.
Here every write goes to a new folder and is committed by publishing a small numbered manifest that lists
the table's Parquet paths. Files are never modified in place or deleted.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import StructType

from devigil.operators.frames import create_empty_df, create_literal_df, union_all
from devigil.storage.files import FileStore, get_compression_codec

Transform = Callable[[DataFrame], DataFrame]
Properties = Mapping[str, Any]

FILE_COLUMN = "_stored_in"


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed after this one read the table. The write is safe to retry."""


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. `properties` holds job-defined metadata, committed atomically with the data.

    `partitioned` lists the adopted folders that use Hive-style partitioning.
    """

    number: int
    schema: StructType
    paths: Sequence[str]
    properties: Properties
    partitioned: Sequence[str] = ()


EMPTY_VERSION = TableVersion(0, StructType(), (), {})


class Table:
    """A table stored under `location`, designed for one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._files = FileStore(spark, location)
        self.location = self._files.absolute(location)
        # Store paths inside the warehouse relative to its root so that the warehouse can be moved or copied.
        self._root = f"{_get_parent_folder(self.location)}/"

    def version(self) -> TableVersion:
        manifest_path = self._files.last_match(f"{self.location}/versions/*.json")
        if manifest_path is None:
            return EMPTY_VERSION
        manifest = json.loads(self._files.read_text(manifest_path))
        paths, partitioned = (
            [
                path if ":/" in path else self._root + path
                for path in manifest.get(key, ())
            ]
            for key in ("paths", "partitioned")
        )
        schema = StructType.fromJson(manifest["schema"])
        return TableVersion(
            manifest["number"], schema, paths, manifest["properties"], partitioned
        )

    def exists(self) -> bool:
        return self.version() is not EMPTY_VERSION

    def read(self, locate: bool = False) -> DataFrame:
        """Read the current snapshot, which later writes do not affect. `locate` adds each row's FILE_COLUMN."""
        return self._scan(self._existing_version(), locate)

    def read_files(self, files: Sequence[str]) -> DataFrame:
        """Read a subset of the table's files, identified by their FILE_COLUMN values."""
        return self._scan(
            replace(self._existing_version(), paths=sorted(map(_uri_to_path, files)))
        )

    def adopt(self, paths: Sequence[str], schema: StructType | None = None) -> None:
        """Point the table at existing Parquet files or folders, partitioned or not, without copying or changing them."""
        paths = [FileStore(self.spark, path).absolute(path) for path in paths]
        partitioned = [
            path
            for path in paths
            if FileStore(self.spark, path).last_match(f"{path}/*=*")
        ]
        base = replace(self.version(), partitioned=partitioned)
        self._commit(base, schema or self.spark.read.parquet(paths[0]).schema, paths)

    def note(self, properties: Properties) -> None:
        """Update table properties in a metadata-only commit."""
        base = self._existing_version()
        self._commit(base, base.schema, base.paths, properties)

    def replace(self, df: DataFrame, properties: Properties | None = None) -> None:
        """Overwrite the table with `df`, creating the table if needed."""
        self._commit(self.version(), df.schema, [self._write(df)], properties)

    def append(self, df: DataFrame, properties: Properties | None = None) -> None:
        """Append `df`, creating the table if needed. Columns may be added or widened, but not omitted."""
        base = self.version()
        _require_columns(base.schema, df.schema)
        self._commit(base, df.schema, [*base.paths, self._write(df)], properties)

    def rewrite(
        self,
        touched: Transform,
        change: Transform,
        schema: StructType | None = None,
        properties: Properties | None = None,
    ) -> None:
        """Rewrite only the files that contain affected rows (copy-on-write).

        `touched` filters the table to the rows that may change, keeping FILE_COLUMN. `change` receives
        all rows in those files and returns their replacement, including any new rows. `schema` may add
        columns or widen numeric types; unaffected files remain readable without being rewritten.
        """
        base = self._existing_version()
        schema = schema or base.schema
        _require_columns(base.schema, schema)
        base = replace(base, schema=schema)
        affected_files = self._files_of(base) if len(base.paths) == 1 else set()
        if len(affected_files) != 1:
            affected_files_df = (
                touched(self._scan(base, locate=True)).select(FILE_COLUMN).distinct()
            )
            affected_files = {
                _uri_to_path(uri) for (uri,) in affected_files_df.collect()
            }
        # Limit the file listing to paths that contain affected files.
        affected_paths = sorted(
            set(base.paths)
            & {path for file in affected_files for path in _get_path_prefixes(file)}
        )
        files = self._files_of(replace(base, paths=affected_paths))
        updated_df = change(
            self._scan(
                replace(
                    base,
                    paths=_collapse_to_folders(affected_files, files, affected_paths),
                )
            )
        )
        unchanged_paths = [
            *sorted(set(base.paths) - set(affected_paths)),
            *_collapse_to_folders(files - affected_files, files, affected_paths),
        ]
        self._commit(
            base,
            schema,
            [*unchanged_paths, self._write(updated_df.select(*schema.names))],
            properties,
        )

    def _existing_version(self) -> TableVersion:
        version = self.version()
        if version is EMPTY_VERSION:
            raise FileNotFoundError(f"No table has been written at {self.location}.")
        return version

    def _files_of(self, version: TableVersion) -> set[str]:
        return {_uri_to_path(uri) for uri in self._scan(version).inputFiles()}

    def _scan(self, version: TableVersion, locate: bool = False) -> DataFrame:
        """Read a version, scanning each partitioned folder separately because Spark allows one `basePath` per scan."""
        paths_by_root = defaultdict(list)
        for path in version.paths:
            paths_by_root[
                next(
                    (
                        root
                        for root in version.partitioned
                        if root in _get_path_prefixes(path)
                    ),
                    None,
                )
            ].append(path)
        metadata_columns = (
            [col("_metadata.file_path").alias(FILE_COLUMN)] if locate else []
        )
        scans = []
        for root, paths in paths_by_root.items():
            df = (
                self.spark.read.schema(version.schema)
                .options(**{"basePath": root} if root else {})
                .parquet(*paths)
            )
            scans.append(
                df.select(*version.schema.names, *metadata_columns)
                if root or locate
                else df
            )
        if scans:
            return union_all(scans)
        empty_df = create_empty_df(self.spark, version.schema)
        return empty_df.withColumn(FILE_COLUMN, lit("")) if locate else empty_df

    def _write(self, df: DataFrame) -> str:
        folder = f"{self.location}/data/{uuid.uuid4().hex}"
        df.write.parquet(folder, compression=get_compression_codec(self.spark))
        return folder

    def _commit(
        self,
        base: TableVersion,
        schema: StructType,
        paths: Sequence[str],
        properties: Properties | None = None,
    ) -> None:
        manifest = {
            "number": base.number + 1,
            "schema": schema.toNullable().jsonValue(),
            "paths": [path.removeprefix(self._root) for path in paths],
            "partitioned": [path.removeprefix(self._root) for path in base.partitioned],
            "properties": {**base.properties, **(properties or {})},
        }
        try:
            self._files.publish_text(
                f"{self.location}/versions/{base.number + 1:012}.json",
                json.dumps(manifest),
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.location} changed while it was being written."
            ) from error


def file_path_hash() -> Column:
    """Hash FILE_COLUMN to reduce shuffle size. A file's path hashes the same from a scan as from `inputFiles`."""
    return xxhash64(F.replace(FILE_COLUMN, lit(":///"), lit(":/")))


def get_files_by_hash(df: DataFrame, hashes_df: DataFrame) -> DataFrame:
    """Return FILE_COLUMN for the input files of `df` whose `file_path_hash` is in `hashes_df`, without reading them."""
    files_df = create_literal_df(
        df.sparkSession, [(file,) for file in df.inputFiles()], f"{FILE_COLUMN} string"
    )
    return files_df.join(
        hashes_df.toDF("_number"), file_path_hash() == col("_number"), "left_semi"
    )


def _require_columns(existing_schema: StructType, new_schema: StructType) -> None:
    missing = [name for name in existing_schema.names if name not in new_schema.names]
    if missing:
        raise ValueError(
            f"The rows lack the stored columns {missing}; only replace() can drop a column."
        )


def _uri_to_path(uri: str) -> str:
    return unquote(uri).replace(":///", ":/", 1)


def _collapse_to_folders(
    selected_files: set[str], all_files: set[str], paths: Sequence[str]
) -> list[str]:
    """Replace file paths with their folder when all of its files are selected, since listing folders is much faster."""
    complete_folders = set(paths) - {
        _get_parent_folder(file) for file in all_files - selected_files
    }
    return sorted(
        {
            (
                _get_parent_folder(file)
                if _get_parent_folder(file) in complete_folders
                else file
            )
            for file in selected_files
        }
    )


def _get_path_prefixes(path: str) -> list[str]:
    return list(accumulate(path.split("/"), "{}/{}".format))


def _get_parent_folder(path: str) -> str:
    return path.rpartition("/")[0]
