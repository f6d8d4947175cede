"""Helpers for building test inputs and comparing results. All test reports, names and narratives are synthetic."""

import inspect
import json
import pkgutil
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

import devigil.queries
from devigil.operators.frames import create_literal_df
from devigil.sources.schemas import TABLE_SCHEMAS


def make_timestamp(day, month=1, year=2025):
    return datetime(year, month, day)


def make_df(spark, schema, *rows):
    return create_literal_df(spark, rows, schema)


def to_multiset(rows):
    """Convert a DataFrame, Arrow table or tuple list to a row multiset, rounding floats to 11 significant digits."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*[column.to_pylist() for column in rows.columns])
    return Counter(map(_normalize_value, rows))


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.items())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.11g}") if isinstance(value, float) else value


def evaluate_expression(spark, sql_type, values, expression):
    """Apply a column expression to the given values and return the results in input order."""
    df = make_df(spark, f"value {sql_type}", *[(value,) for value in values])
    return [result for (result,) in df.select(expression(df["value"])).collect()]


def device(brand="ACME VALVE", manufacturer="ACME", code="DYE", **overrides):
    return {
        "brand_name": brand,
        "manufacturer_d_name": manufacturer,
        "device_report_product_code": code,
        **overrides,
    }


def report(key, event_type="Injury", received="20250106", **overrides):
    return {
        "mdr_report_key": key,
        "event_type": event_type,
        "date_received": received,
        "device": [device()],
        **overrides,
    }


def make_raw_df(spark, *reports):
    rows = [
        {"loaded_at": make_timestamp(12), "source_file": "valves/first.json", **record}
        for record in reports
    ]
    schema = TABLE_SCHEMAS["raw_reports"]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def make_deliveries_df(spark, *files):
    """Build a DataFrame from (name, landed_at, body) tuples, serializing non-string bodies as JSON."""
    rows = [
        (name, landed_at, body if isinstance(body, str) else json.dumps(body))
        for name, landed_at, body in files
    ]
    return make_df(
        spark, "source_file string, landed_at timestamp_ntz, body string", *rows
    )


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def run_duckdb_sql(folder, sql):
    """Run SQL in DuckDB against the Parquet tables in `folder` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def discover_queries():
    """Return the public `devigil.queries` functions whose first parameters are `spark` and `folder`, keyed by name."""
    queries_by_name = {}
    for module in pkgutil.iter_modules(devigil.queries.__path__, "devigil.queries."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            if not name.startswith("_") and list(
                inspect.signature(function).parameters
            )[:2] == ["spark", "folder"]:
                queries_by_name[name] = function
    return queries_by_name
