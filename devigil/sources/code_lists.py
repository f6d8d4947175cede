"""Read manually maintained CSV code lists with an explicit schema, so typos are reported rather than coerced."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    col,
    from_csv,
    lit,
    posexplode,
    regexp_extract_all,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    StructType,
)

from devigil.functions.casts import safe_cast
from devigil.sources.folders import read_folder
from devigil.sources.schemas import TEXT, record

PRODUCT_CODES_SCHEMA = record(
    product_code=TEXT,
    device_name=TEXT,
    device_class=IntegerType(),
    is_implant=BooleanType(),
    listed_on=DateType(),
    review_fee=DecimalType(10, 2),
)

# A field may start with a quoted section, in which commas and line breaks are literal. The quantifiers
# are possessive because Java would otherwise use a stack frame for every repetition.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"


def read_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's CSV files as rows of `file_name` and `body`."""
    return read_folder(spark, folder, "*.csv").select(
        col("source_file").alias("file_name"), "body"
    )


def infer_csv_schema(
    spark: SparkSession,
    folder: str,
    type_overrides: Mapping[str, DataType] | None = None,
) -> StructType:
    """Infer the schema of a folder's CSV files from their header and values, then apply `type_overrides`."""
    options = {
        "header": True,
        "inferSchema": True,
        "multiLine": True,
        "escape": '"',
        "pathGlobFilter": "*.csv",
    }
    inferred_types = {
        field.name: field.dataType
        for field in spark.read.options(**options).csv(folder).schema
    }
    unknown_columns = set(type_overrides or ()) - set(inferred_types)
    if unknown_columns:
        raise ValueError(f"The files have no columns {sorted(unknown_columns)}.")
    return record(**{**inferred_types, **(type_overrides or {})})


def parse_csv(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse each record after the header into a row with its `record_number`, raw `record` text and typed fields.

    Fields are matched by position, whitespace is not trimmed and empty fields become null. `rejection` is null for
    valid records; otherwise it reports a wrong field count or names the first field that fails to cast.
    """
    lines = array_remove(regexp_extract_all("body", lit(_RECORD_PATTERN)), "")
    records = files.select(
        "file_name", posexplode(lines).alias("record_number", "record")
    )
    string_schema = record(
        **dict.fromkeys([*schema.names, "_flaw"], TEXT)
    ).simpleString()
    parsed_record = from_csv(
        "record", string_schema, {"escape": '"', "columnNameOfCorruptRecord": "_flaw"}
    )

    raw_values = col("texts")
    typed_values = {
        field.name: safe_cast(raw_values[field.name], field.dataType, padded=False)
        for field in schema
    }
    rejection = when(raw_values["_flaw"].isNotNull(), f"not {len(schema)} fields")
    for name, value in typed_values.items():
        cast_failed = raw_values[name].isNotNull() & value.isNull()
        rejection = rejection.when(
            cast_failed, f"{name} is no {schema[name].dataType.simpleString()}"
        )
    return (
        records.where("record_number > 0")
        .withColumn("texts", parsed_record)
        .select(
            *records.columns,
            rejection.alias("rejection"),
            *[value.alias(name) for name, value in typed_values.items()],
        )
    )
