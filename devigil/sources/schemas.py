"""Input schemas. Declaring them avoids a schema inference pass and makes unexpected input fail early."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def record(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


DEVICE_SCHEMA = record(
    brand_name=TEXT,
    manufacturer_d_name=TEXT,
    device_operator=TEXT,
    device_report_product_code=TEXT,
    generic_name=TEXT,
    openfda=record(device_class=TEXT, device_name=TEXT),
)

REPORT_SCHEMA = record(
    mdr_report_key=TEXT,
    listing_id=LongType(),
    date_received=TEXT,
    event_type=TEXT,
    health_professional=TEXT,
    device=ArrayType(DEVICE_SCHEMA),
    patient=ArrayType(record(patient_problems=ArrayType(TEXT))),
    product_problems=ArrayType(TEXT),
    event_text=TEXT,
)

# Raw table column that holds a report's full JSON, including fields not yet declared in the schema.
DOCUMENT_COLUMN = "document"

# The narrative accounts for most of a report's size, and skipping it is faster than parsing it.
CODED_REPORT_SCHEMA = StructType(
    [field for field in REPORT_SCHEMA if field.name != "event_text"]
)

TABLE_SCHEMAS = {
    "raw_reports": StructType(
        [*REPORT_SCHEMA, *record(loaded_at=TIMESTAMP_NTZ, source_file=TEXT)]
    ),
    "landed_files": record(source_file=TEXT, landed_at=TIMESTAMP_NTZ, body=TEXT),
    "api_pages": record(
        request_id=LongType(),
        attempt=IntegerType(),
        page_skip=IntegerType(),
        product_code=TEXT,
        start_date=TEXT,
        end_date=TEXT,
        http_status=IntegerType(),
        body=TEXT,
    ),
    "backfill_requests": record(
        backfill_id=LongType(), product_code=TEXT, date_range=TEXT
    ),
    "name_rules": record(
        rule_id=LongType(),
        applies_to=TEXT,
        pattern=TEXT,
        ignore_case=BooleanType(),
        standard_name=TEXT,
    ),
    "problem_rules": record(
        rule_id=LongType(),
        side=TEXT,
        event_type=TEXT,
        pattern=TEXT,
        category=TEXT,
        priority=IntegerType(),
    ),
    "code_list_files": record(file_name=TEXT, body=TEXT),
}
