"""Input table readers and default dates for the queries."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from devigil.functions.dates import literal
from devigil.models.categories import ProblemRules
from devigil.models.names import NameRules
from devigil.models.staging import get_current_events
from devigil.sources.folders import read_parquet_stream
from devigil.sources.schemas import TABLE_SCHEMAS
from devigil.storage.warehouse import Warehouse

MONITORED_SINCE = date(2024, 1, 1)
RUN_DATE = date(2025, 12, 5)
RUN_TIME = datetime(2025, 12, 5)

# Incremental queries build the initial table from loads before this timestamp, then process the later loads.
CUTOFF = datetime(2025, 7, 1)


@dataclass(frozen=True)
class InputTables:
    """Reader for an input folder in which each table is a Parquet file or directory named `<table>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        reader = (
            self.spark.read.schema(TABLE_SCHEMAS[table])
            if table in TABLE_SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self.path(table))

    def stream(self, table: str) -> DataFrame:
        # A streaming source path must be a directory or a glob. This glob also matches single-file tables.
        return read_parquet_stream(
            self.spark, self.path(f"{{{table}}}"), TABLE_SCHEMAS[table]
        )

    def warehouse(self, *tables: str) -> Warehouse:
        """Create a scratch warehouse and register the given tables without copying or modifying their files."""
        warehouse = Warehouse.scratch(self.spark)
        for table in tables:
            warehouse.table(table).adopt([self.path(table)], TABLE_SCHEMAS.get(table))
        return warehouse

    def raw(self, before: datetime | None = None) -> DataFrame:
        """Read the raw table, optionally filtered to rows loaded before the given timestamp."""
        raw_df = self.read("raw_reports")
        return raw_df.where(col("loaded_at") < literal(before)) if before else raw_df

    def events(self) -> DataFrame:
        return get_current_events(self.raw())

    def named_events(self) -> DataFrame:
        return get_current_events(self.raw(), self.name_rules())

    def name_rules(self) -> NameRules:
        return NameRules.from_table(self.read("name_rules"))

    def problem_rules(self) -> ProblemRules:
        return ProblemRules.from_table(self.read("problem_rules"))
