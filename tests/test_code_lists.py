import csv
import io
import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.types import IntegerType

from devigil.plans.load import load_code_list
from devigil.queries.ingestion import load_code_list_csv
from devigil.queries.inputs import InputTables
from devigil.sources.code_lists import PRODUCT_CODES_SCHEMA, parse_csv
from devigil.sources.schemas import TEXT, record
from tests.support import to_multiset, make_df, run_duckdb_sql

CODE_LIST_SCHEMA = record(code=TEXT, name=TEXT, size=IntegerType())


def make_csv_file_df(spark, body):
    return make_df(spark, "file_name string, body string", ("list.csv", body))


def test_parses_quoted_and_multiline_fields_and_rejects_malformed_records(
    spark, warehouse
):
    # The malformed records are synthetic test data.
    body = '\n"co\nde",name,size\r\na,"x, ""y""\r\nz",1\r\n\r\n b ,3" long,\nc,"",2\nc,"",2\n'
    body += "d,short\ne,f,1,more\ng,h,II"
    load_code_list(warehouse, "codes", make_csv_file_df(spark, body), CODE_LIST_SCHEMA)
    accepted = [
        ("a", 'x, "y"\r\nz', 1),
        (" b ", '3" long', None),
        ("c", None, 2),
        ("c", None, 2),
    ]
    rejected = [
        (5, "d,short", "not 3 fields"),
        (6, "e,f,1,more", "not 3 fields"),
        (7, "g,h,II", "size is no int"),
    ]
    assert to_multiset(warehouse.read("codes").drop("file_name")) == to_multiset(
        accepted
    )
    assert to_multiset(
        warehouse.read("codes_rejected").drop("file_name")
    ) == to_multiset(rejected)


def test_rejects_whitespace_padded_numbers(spark):
    body = "header\na,b, 1,,,\na,b,1,,,1.5 \na,b,1,,,1.5"
    rejections_df = parse_csv(
        make_csv_file_df(spark, body), PRODUCT_CODES_SCHEMA
    ).select("rejection")
    assert to_multiset(rejections_df) == to_multiset(
        [("device_class is no int",), ("review_fee is no decimal(10,2)",), (None,)]
    )


def test_reload_overwrites_table_without_truncating_long_field(spark, warehouse):
    load_code_list(
        warehouse,
        "codes",
        make_csv_file_df(spark, "header\nold,old,1"),
        CODE_LIST_SCHEMA,
    )
    load_code_list(
        warehouse,
        "codes",
        make_csv_file_df(spark, 'header\na,"{}",1'.format('"",\n' * 50_000)),
        CODE_LIST_SCHEMA,
    )
    assert to_multiset(warehouse.read("codes").select("name")) == to_multiset(
        [('",\n' * 50_000,)]
    )


def test_rejects_view_as_load_target(spark, warehouse):
    warehouse.create_view("viewed_codes", spark.range(1))
    with pytest.raises(ValueError, match="is a view"):
        load_code_list(
            warehouse,
            "viewed_codes",
            make_csv_file_df(spark, "header"),
            CODE_LIST_SCHEMA,
        )


def typed_by_hand(fields):
    parsers = [
        str,
        str,
        int,
        lambda text: bool(["false", "true"].index(text.lower())),
        date.fromisoformat,
        lambda text: Decimal(re.fullmatch(r"\d+(\.\d\d?)?", text)[0]),
    ]
    try:
        return [
            parse(text) if text else None
            for parse, text in zip(parsers, fields, strict=True)
        ]
    except (TypeError, ValueError):
        return None


def test_product_code_parsing_matches_csv_module(spark, sample_tables):
    accepted, rejected = [], []
    for file_name, body in to_multiset(
        run_duckdb_sql(sample_tables, "SELECT file_name, body FROM code_list_files")
    ):
        _, *records = filter(None, csv.reader(io.StringIO(body, newline="")))
        for record_number, values in enumerate(map(typed_by_hand, records), start=1):
            if values:
                accepted.append((file_name, *values))
            else:
                rejected.append((file_name, record_number))
    assert to_multiset(load_code_list_csv(spark, sample_tables)) == to_multiset(
        accepted
    )
    records = parse_csv(
        InputTables(spark, sample_tables).read("code_list_files"), PRODUCT_CODES_SCHEMA
    )
    assert to_multiset(
        records.dropna(subset="rejection").select("file_name", "record_number")
    ) == to_multiset(rejected)
