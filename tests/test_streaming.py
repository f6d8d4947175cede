"""Test streams with incremental, out-of-order and duplicate input, and with batch replay after a restart."""

import json
import os
import shutil
import time
from pathlib import Path

import pytest

from devigil.models.default_rules import get_default_name_rules
from devigil.models.fact import FACT_TABLE
from devigil.models.totals import LISTING_TOTALS, build_listing_totals_input
from devigil.plans.extract import extract_weeks
from devigil.queries.inputs import RUN_DATE, InputTables
from devigil.queries.statements import load_statement
from devigil.sources.folders import read_parquet_stream
from devigil.sources.schemas import TABLE_SCHEMAS
from devigil.streaming.landing import (
    FOLLOWED_FILES,
    SKIPPED_FILES,
    stream_landing_folder,
    stream_to_fact,
)
from devigil.streaming.totals import WEEKLY_LOADS, stream_summary, stream_weekly_loads
from tests.support import (
    make_timestamp,
    to_multiset,
    make_raw_df,
    report,
    run_duckdb_sql,
)


@pytest.fixture
def feed(spark, warehouse, awkward_tables, tmp_path):
    def run_with_restart(table_name, start_query):
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        for run_index, parts in enumerate(([2], [0, 2, 1])):
            for part in parts:
                copied_path = shutil.copy(
                    f"{awkward_tables}/{table_name}.parquet/part-{part}.parquet",
                    input_dir / f"{run_index}{part}",
                )
                # Backdate files arriving after the restart so they are a month older than any already processed.
                os.utime(copied_path, (time.time() - run_index * 30 * 86_400,) * 2)
            max_batch_bytes = 2.5 * os.path.getsize(copied_path)
            start_query(
                read_parquet_stream(
                    spark,
                    str(input_dir),
                    TABLE_SCHEMAS[table_name],
                    int(max_batch_bytes),
                )
            ).awaitTermination()
            # Delete the first batch's commit file to simulate the stream stopping mid-batch.
            for commit_file in Path(warehouse.root).glob("_streams/*/commits/*0*"):
                commit_file.unlink()

    return run_with_restart


def assert_matches_reference_sql(df, tables_dir, statement_name):
    expected = run_duckdb_sql(tables_dir, load_statement(statement_name))
    assert to_multiset(df.select(*expected.column_names)) == to_multiset(expected)


def test_stream_to_fact_matches_reference_sql(spark, warehouse, awkward_tables, feed):
    name_rules = InputTables(spark, awkward_tables).name_rules()
    feed("landed_files", lambda df: stream_to_fact(df, warehouse, name_rules, RUN_DATE))
    assert_matches_reference_sql(
        warehouse.read(FACT_TABLE), awkward_tables, "stream_files_to_fact"
    )
    assert_matches_reference_sql(
        warehouse.read(SKIPPED_FILES), awkward_tables, "rejected_deliveries"
    )


def test_weekly_loads_match_reference_sql(warehouse, awkward_tables, feed):
    feed("raw_reports", lambda df: stream_weekly_loads(df, warehouse))
    assert_matches_reference_sql(
        warehouse.read(WEEKLY_LOADS), awkward_tables, "stream_weekly_counts"
    )


def test_listing_totals_match_reference_sql(warehouse, awkward_tables, feed):
    feed(
        "raw_reports",
        lambda df: stream_summary(
            build_listing_totals_input(df), warehouse, LISTING_TOTALS
        ),
    )
    totals_df = warehouse.read(LISTING_TOTALS.name).dropna(subset="listing_id")
    assert_matches_reference_sql(
        totals_df, awkward_tables, "stream_refresh_listing_totals"
    )


def test_running_stream_ingests_new_files_from_landing_dir(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    (landing_dir / "valves").mkdir(parents=True)
    query = stream_landing_folder(
        str(landing_dir),
        warehouse,
        get_default_name_rules(),
        interval="100 milliseconds",
    )
    deadline = time.monotonic() + 300
    try:
        for expected_version, (name, received_date) in enumerate(
            [("a", "20250106"), ("b", "20250107")], start=1
        ):
            (landing_dir / "draft").write_text(
                json.dumps([report("1", received=received_date)])
            )
            (landing_dir / "draft").rename(landing_dir / "valves" / f"{name}.json")
            while warehouse.table(FOLLOWED_FILES).version().number < expected_version:
                assert not query.awaitTermination(1) and time.monotonic() < deadline
    finally:
        query.stop()
    assert to_multiset(
        warehouse.read(FACT_TABLE).select("date_key", "source_file")
    ) == to_multiset([(20250107, "valves/b.json")])


def test_redelivered_old_and_empty_files_are_processed_after_restart(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"

    def extract_and_stream(*reports):
        extract_weeks(make_raw_df(spark, *reports), str(landing_dir))
        stream_landing_folder(
            str(landing_dir), warehouse, get_default_name_rules(), files_per_batch=2
        ).awaitTermination()

    extract_and_stream(report("1"))
    for name, body, mtime in (
        ("old.json", json.dumps([report("3")]), 100),
        ("empty.json", "", 200),
    ):
        (landing_dir / name).write_text(body)
        os.utime(landing_dir / name, (mtime, mtime))
    extract_and_stream(
        report("1"),
        report("1", received="20250107", loaded_at=make_timestamp(19)),
        report("2"),
    )
    fact_df = warehouse.read(FACT_TABLE).select("event_key", "date_key")
    assert to_multiset(fact_df) == to_multiset(
        [("1", 20250107), ("2", 20250106), ("3", 20250106)]
    )
    assert to_multiset(warehouse.read(SKIPPED_FILES).drop("landed_at")) == to_multiset(
        [("empty.json", "empty file")]
    )
