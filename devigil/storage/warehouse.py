"""A folder of named tables, together with the views defined in this session."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from devigil.storage.files import FileStore
from devigil.storage.scratch import create_scratch_folder
from devigil.storage.table import Table


class Warehouse:
    """A collection of tables under `root`, with one folder per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._views: dict[str, DataFrame] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse on shared storage that is deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark).path)

    def table(self, name: str) -> Table:
        if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
            raise ValueError(
                f"{name!r} is no table name: start with a letter, then use letters, digits and _."
            )
        return Table(self.spark, f"{self.root}/{name}")

    def read(self, name: str) -> DataFrame:
        return self._views[name] if name in self._views else self.table(name).read()

    def is_view(self, name: str) -> bool:
        """Return whether `name` is a view in this warehouse or in the session catalog."""
        catalog = self.spark.catalog
        return name in self._views or (
            catalog.tableExists(name)
            and catalog.getTable(name).tableType in ("VIEW", "TEMPORARY")
        )

    def create_view(self, name: str, df: DataFrame) -> DataFrame:
        """Register `df` as a temporary view in this warehouse and in Spark SQL, without evaluating it."""
        df.createOrReplaceTempView(name)
        self._views[name] = df
        return df

    def drop_view(self, name: str) -> None:
        """Drop a warehouse view, if it exists, so that it no longer shadows a table with the same name."""
        if self._views.pop(name, None) is not None:
            self.spark.catalog.dropTempView(name)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Save `df` as a table, replacing any table or view with that name, and read it back."""
        table = self.table(name)
        table.replace(df)
        self.drop_view(name)
        return table.read()

    def store_each(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        tables: Mapping[str, Mapping[str, str]],
    ) -> None:
        """Write several tables in one pass. `tables` maps each to its partition values, which must not need escaping."""
        folder = f"{self.root}/_shared/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(folder)
        file_store = FileStore(self.spark, folder)
        schema = df.drop(*partition_by).schema
        for name, partition_values in tables.items():
            partition_path = "/".join(
                [
                    folder,
                    *[
                        f"{column}={partition_values[column]}"
                        for column in partition_by
                    ],
                ]
            )
            self.table(name).adopt(
                [partition_path] if file_store.exists(partition_path) else [], schema
            )

    def checkpoint_location(self, stream_name: str) -> str:
        """Return a stream's checkpoint path, located in the warehouse so that it stays with the stream's tables."""
        return f"{self.root}/_streams/{stream_name}"
