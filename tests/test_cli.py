from datetime import date

import pytest

from devigil.cli import main
from devigil.models.fact import FACT_TABLE
from tests.support import (
    make_timestamp,
    to_multiset,
    device,
    make_df,
    make_raw_df,
    report,
)


@pytest.fixture
def run(spark):
    def run_command(name, /, *flags, **options):
        option_args = [
            arg
            for option, value in options.items()
            for arg in (f"--{option.replace('_', '-')}", str(value))
        ]
        return main([name, *option_args, *flags], spark)

    return run_command


@pytest.fixture
def saved(tmp_path):
    def write_parquet(df):
        df.write.parquet(str(tmp_path / "source"))
        return tmp_path / "source"

    return write_parquet


def test_end_to_end_pipeline_builds_and_validates_star_schema(
    spark, warehouse, tmp_path, run, saved, capsys
):
    source = saved(
        make_raw_df(
            spark,
            report("1"),
            report("2", "Death"),
            report("3", device=[device(code="XYZ")]),
        )
    )
    root = warehouse.root
    landing = tmp_path / "landing"
    date_range = {"start": "2025-01-01", "end": "2025-01-31"}
    assert run("extract", source=source, landing=landing, **date_range) == 0
    assert (
        run("weekly-run", warehouse=root, landing=landing, run_date="2025-02-02") == 0
    )
    assert run("freshness", warehouse=root) == 1
    assert (
        run(
            "backfill",
            warehouse=root,
            source=source,
            products="XYZ=pumps",
            **date_range,
        )
        == 0
    )
    (tmp_path / "tally.sql").write_text(
        "SELECT count(*) AS n_events FROM {fct_adverse_events}"
    )
    assert (
        run(
            "build",
            "--full-refresh",
            warehouse=root,
            select=f"{FACT_TABLE}+",
            models=tmp_path / "tally.sql",
        )
        == 0
    )
    assert to_multiset(warehouse.read("tally")) == to_multiset([(3,)])
    assert run("test", "--store-failures", warehouse=root) == 0
    assert warehouse.read(f"unique_{FACT_TABLE}_event_key_failures").isEmpty()
    capsys.readouterr()
    assert run("preview", warehouse=root, table="dim_devices") == 0
    assert "Acme Valve" in capsys.readouterr().out


def test_scheduled_run_derives_week_from_run_date_and_supports_repair_and_restage(
    spark, warehouse, tmp_path, run, saved
):
    source = saved(
        make_raw_df(
            spark,
            *[report(day, received=f"202501{day}") for day in ("04", "05", "11", "12")],
        )
    )
    root = warehouse.root
    landing = tmp_path / "landing"
    assert (
        run(
            "scheduled-run",
            warehouse=root,
            source=source,
            landing=landing,
            run_date="2025-01-18",
        )
        == 0
    )
    assert to_multiset(warehouse.read(FACT_TABLE).select("event_key")) == to_multiset(
        [("05",), ("11",)]
    )
    (landing / "heart-valves/DYE_20250105_20250111.json").write_text(
        '[{"mdr_report_key": "05", "via": {"desk": "x"}}]'
    )
    run("load", warehouse=root, landing=landing)
    run("repair", warehouse=root)
    run("restage", warehouse=root, table="desks", texts="desk=via.desk")
    assert to_multiset(warehouse.read(FACT_TABLE).select("event_key")) == to_multiset(
        [("05",)]
    )
    assert to_multiset(
        warehouse.read("desks").select("desk", "field_names")
    ) == to_multiset([("x", "mdr_report_key,via")])


def test_project_merges_incremental_model_and_reports_test_failures(
    spark, warehouse, tmp_path, run, saved
):
    (tmp_path / "own").mkdir()
    (tmp_path / "own" / "scores.sql").write_text(
        "SELECT id, :mark AS mark FROM {numbers} WHERE id >= int(:mark)"
    )
    (tmp_path / "own" / "project.toml").write_text(
        'models.scores = {materialized = "incremental", unique_key = "id"}\n'
        'tests.first_mark = {kind = "accepted_values", model = "scores", column = "mark", values = ["0"]}'
    )
    options = {
        "warehouse": warehouse.root,
        "project": tmp_path / "own",
        "sources": f"numbers={saved(spark.range(2))}",
    }
    assert [run("project", set=f"mark={mark}", **options) for mark in (0, 1)] == [0, 1]
    assert to_multiset(warehouse.read("scores")) == to_multiset([(0, "0"), (1, "1")])
    run("project", "--full-refresh", set="mark=1", **options)
    assert to_multiset(warehouse.read("scores")) == to_multiset([(1, "1")])


def test_logged_searches_can_be_loaded_or_streamed(
    warehouse, tmp_path, run, sample_tables
):
    landing = tmp_path / "landing"
    assert (
        run(
            "land-searches",
            source=f"{sample_tables}/api_pages.parquet",
            landing=landing,
        )
        == 0
    )
    for command in ("load", "stream"):
        assert run(command, warehouse=warehouse.root, landing=landing) == 0
    loaded_keys_df = warehouse.read("raw_reports").select("mdr_report_key").distinct()
    assert (
        to_multiset(warehouse.read(FACT_TABLE).select("event_key"))
        == to_multiset(loaded_keys_df)
        != to_multiset([])
    )
    assert run("test", warehouse=warehouse.root) == 1


def test_code_list_types_are_inferred_unless_declared(warehouse, tmp_path, run):
    (tmp_path / "lists").mkdir()
    (tmp_path / "lists" / "codes.csv").write_text("code,size,since\n007,3,2025-01-02\n")
    run(
        "load-code-list",
        warehouse=warehouse.root,
        table="codes",
        source=tmp_path / "lists",
        types="code=string",
    )
    assert to_multiset(warehouse.read("codes")) == to_multiset(
        [("codes.csv", "007", 3, date(2025, 1, 2))]
    )


def test_snapshot_and_reprocess(spark, warehouse, run, saved):
    source = saved(
        make_df(
            spark,
            "id int, state string, seen timestamp_ntz",
            (1, "a", make_timestamp(1)),
            (1, "b", make_timestamp(2)),
        )
    )
    common_options = {
        "warehouse": warehouse.root,
        "source": source,
        "time_column": "seen",
    }
    run("snapshot", table="history", key="id", check="all", **common_options)
    run(
        "reprocess",
        table="days",
        start="2025-01-02",
        end="2025-01-03",
        **common_options,
    )
    assert to_multiset(
        warehouse.read("history").select("state", "valid_to")
    ) == to_multiset([("a", make_timestamp(2)), ("b", None)])
    assert to_multiset(warehouse.read("days")) == to_multiset(
        [(1, "b", make_timestamp(2))]
    )


def test_query_accepts_parameters_and_writes_output(
    spark, tmp_path, run, sample_tables
):
    output = tmp_path / "result"
    run(
        "query",
        name="dashboard.overview_kpis",
        source=sample_tables,
        set="run_date=2024-12-31",
        output=output,
    )
    assert spark.read.parquet(str(output)).first().last_date.year == 2024
