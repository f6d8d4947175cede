"""Scalar SQL UDFs. Spark inlines them, so they add no call overhead."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SqlFunction:
    """A UDF for use in SQL models. `arguments` maps argument names to SQL types, in positional order."""

    name: str
    arguments: Mapping[str, str]
    returns: str
    body: str
    kind: str = "scalar"
    language: str = "sql"

    def register(self, spark: SparkSession) -> None:
        """Register the UDF as a temporary function in this session, replacing any existing definition."""
        if (self.kind.lower(), self.language.lower()) != ("scalar", "sql"):
            raise ValueError(
                f"{self.name}: only scalar SQL functions exist, not {self.kind} {self.language} ones."
            )
        for name in (self.name, *self.arguments):
            if not name.isidentifier():
                raise ValueError(f"{name!r} cannot name a function or an argument.")
        signature = ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.arguments.items()
        )
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION `{self.name}`({signature}) RETURNS {self.returns} RETURN {self.body}"
        )
