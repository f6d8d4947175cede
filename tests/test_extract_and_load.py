import json
import os
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from devigil.models.default_rules import (
    get_default_name_rules,
    get_default_problem_rules,
)
from devigil.models.dimensions import Calendar
from devigil.models.fact import FACT_TABLE
from devigil.models.search import get_page, search
from devigil.plans.build import build
from devigil.plans.extract import backfill, extract_weeks, land_searches
from devigil.plans.load import (
    LOAD_LOG_TABLE,
    RAW_TABLE,
    load_deliveries,
    get_rejected_files,
    read_pending_deliveries,
)
from devigil.plans.repair import repair_fact
from devigil.plans.star import (
    define_all_models,
    define_fact_model,
    define_staging_model,
)
from devigil.plans.weekly import run_week
from devigil.quality.checks import has_errors
from devigil.quality.freshness import freshness
from devigil.queries.inputs import InputTables
from devigil.sources.folders import list_folder
from devigil.sources.json_arrays import read_json_arrays
from devigil.sources.schemas import TABLE_SCHEMAS
from devigil.storage.files import FileStore
from devigil.storage.warehouse import Warehouse
from tests.support import (
    make_timestamp,
    to_multiset,
    make_deliveries_df,
    device,
    make_df,
    make_raw_df,
    report,
    settings,
)

WEEK_FILE = "heart-valves/DYE_20250105_20250111.json"


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing area"


def read_landed_keys(landing):
    files = {
        str(path.relative_to(landing)): path
        for path in landing.rglob("*")
        if path.is_file()
    }
    return {
        name: [record["mdr_report_key"] for record in json.loads(path.read_text())]
        for name, path in files.items()
    }


def read_raw_keys(warehouse):
    return to_multiset(
        warehouse.read(RAW_TABLE).select("source_file", "mdr_report_key")
    )


def test_search_matches_only_current_versions_and_supports_pagination(spark):
    reclassified_report = report(
        "1", device=[device(code="MUD")], loaded_at=make_timestamp(19)
    )
    results_df = search(
        make_raw_df(
            spark, *[report(key) for key in ("1", "2", "30", "4")], reclassified_report
        ),
        ["DYE"],
    )
    assert to_multiset(
        get_page(results_df, skip=1, limit=5).select("mdr_report_key", "total")
    ) == to_multiset([("30", 3), ("4", 3)])
    with pytest.raises(ValueError, match="1000"):
        get_page(results_df, limit=1001)


def test_extract_writes_one_array_per_product_and_week_and_overwrites_on_rerun(
    spark, landing
):
    multi_product_report = report(
        "2", received="20250111", device=[device(code="MUD"), device(), device()]
    )
    extract_weeks(
        make_raw_df(
            spark, report("1"), multi_product_report, report("3", received="20250132")
        ),
        str(landing),
    )
    assert read_landed_keys(landing) == {
        WEEK_FILE: ["1", "2"],
        "pulse-oximeters/MUD_20250105_20250111.json": ["2"],
    }
    extract_weeks(make_raw_df(spark, report("4")), str(landing))
    assert read_landed_keys(landing)[WEEK_FILE] == ["4"]


def test_large_week_or_search_is_written_as_single_array(spark, landing):
    keys = sorted(map(str, range(60_000)))
    week_df = make_raw_df(spark, report("0")).withColumn(
        "mdr_report_key", expr("explode(sequence(0, 59999))")
    )
    results = [
        [{"mdr_report_key": key} for key in keys[skip : skip + 1_000]]
        for skip in range(0, 60_000, 1_000)
    ]
    bodies = [
        json.dumps({"meta": {"results": {"total": 60_000}}, "results": page_results})
        for page_results in results
    ]
    pages = [
        (7, 1, 1_000 * index, "DYE", "1", "2", 200, body)
        for index, body in enumerate(bodies)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        files_df = extract_weeks(week_df.to(TABLE_SCHEMAS[RAW_TABLE]), str(landing))
        searches_df = land_searches(
            make_df(spark, TABLE_SCHEMAS["api_pages"].toDDL(), *pages), str(landing)
        )
    assert read_landed_keys(landing) == {
        WEEK_FILE: keys,
        "heart-valves/DYE_1_2_7.json": keys,
    }
    assert files_df.first().n_reports == searches_df.first().n_records == 60_000


def test_extract_clears_stale_reports_when_amendment_empties_week(spark, landing):
    next_week_file = "heart-valves/DYE_20250112_20250118.json"
    out_of_range_file = "heart-valves/DYE_20250202_20250208.json"
    extract_weeks(
        make_raw_df(spark, report("1"), report("2", received="20250203")), str(landing)
    )
    extract_weeks(
        make_raw_df(spark, report("1", received="20250113")),
        str(landing),
        date(2025, 1, 1),
        date(2025, 1, 31),
    )
    assert read_landed_keys(landing) == {
        WEEK_FILE: [],
        next_week_file: ["1"],
        out_of_range_file: ["2"],
    }


def test_backfill_matches_extract_and_load(spark, warehouse, landing, awkward_tables):
    source_df = InputTables(spark, awkward_tables).raw()
    date_range = (date(2024, 1, 1), date(2025, 12, 5))
    extract_weeks(source_df, str(landing), *date_range)
    load_deliveries(
        warehouse, read_pending_deliveries(warehouse, str(landing)), make_timestamp(20)
    )
    backfill_warehouse = Warehouse.scratch(spark)
    backfill(backfill_warehouse, source_df, *date_range, make_timestamp(20))
    raw_dfs = backfill_warehouse.read(RAW_TABLE), warehouse.read(RAW_TABLE).drop(
        "file_row"
    )
    backfilled, loaded = (
        to_multiset([(*row[:-1], json.loads(row.document)) for row in df.collect()])
        for df in raw_dfs
    )
    assert backfilled == loaded != to_multiset([])


def test_out_of_order_weekly_backfills_match_single_backfill(spark, warehouse):
    source_df = make_raw_df(
        spark,
        report("1"),
        report("2", received="20250125"),
        report("3", received="20250126"),
    )
    empty_week_file = "heart-valves/DYE_20250112_20250118.json"
    warehouse.store(
        RAW_TABLE,
        make_raw_df(
            spark,
            report("8", source_file=WEEK_FILE),
            report("9", source_file=empty_week_file),
        ),
    )
    expected = to_multiset(
        [
            (WEEK_FILE, "1"),
            (empty_week_file, "9"),
            ("heart-valves/DYE_20250119_20250125.json", "2"),
        ]
    )
    for day in (19, 5, 12, 19):
        backfill(
            warehouse,
            source_df,
            date(2025, 1, day),
            date(2025, 1, day),
            make_timestamp(30),
        )
    assert read_raw_keys(warehouse) == expected
    backfill(
        warehouse, source_df, date(2025, 1, 1), date(2025, 1, 25), make_timestamp(30)
    )
    assert read_raw_keys(warehouse) == expected


def test_land_searches_preserves_page_order_and_prevents_path_traversal(spark, landing):
    def make_page(request_id, attempt, skip, keys, code="DYE", status=200):
        results = [{"mdr_report_key": key, "unlisted": {"note": "é\n"}} for key in keys]
        body = json.dumps(
            {"meta": {"results": {"total": 12, "limit": 2}}, "results": results}
        )
        return request_id, attempt, skip, code, "20250105", "20250111", status, body

    retried_pages = [
        make_page(1, 1, 0, "xx"),
        make_page(1, 2, 10, "a"),
        make_page(1, 2, 2, "mm"),
        make_page(1, 2, 4, ""),
        make_page(1, 2, 0, "z"),
    ]
    failed_search_pages = [
        make_page(2, 1, 0, "b"),
        make_page(2, 1, 2, "c", status=500),
        make_page(3, 1, 0, "", status=404),
    ]
    # The path traversal product code is synthetic test data.
    pages = [
        *retried_pages,
        *retried_pages,
        *failed_search_pages,
        make_page(4, 1, 0, "d", "../"),
    ]
    land_searches(
        make_df(spark, TABLE_SCHEMAS["api_pages"].toDDL(), *pages), str(landing)
    )
    first_search_file = "heart-valves/DYE_20250105_20250111_1.json"
    assert read_landed_keys(landing) == {
        first_search_file: list("zmma"),
        "other-devices/---_20250105_20250111_4.json": ["d"],
    }
    assert json.loads((landing / first_search_file).read_text())[0]["unlisted"] == {
        "note": "é\n"
    }


def test_reload_replaces_rows_per_file_unless_file_is_malformed(spark, warehouse):
    load_deliveries(
        warehouse,
        make_deliveries_df(
            spark, *[(name, make_timestamp(1), [report("1")]) for name in "abcd"]
        ),
        make_timestamp(2),
    )
    # The truncated body is synthetic test data.
    redeliveries_df = make_deliveries_df(
        spark,
        ("a", make_timestamp(3), [report("2"), report("2")]),
        ("b", make_timestamp(3), []),
        ("c", make_timestamp(3), '[{"mdr'),
    )
    for _ in range(2):
        load_deliveries(warehouse, redeliveries_df, make_timestamp(4))
        assert read_raw_keys(warehouse) == to_multiset(
            [("a", "2"), ("a", "2"), ("c", "1"), ("d", "1")]
        )
    assert set(to_multiset(get_rejected_files(warehouse, make_timestamp(4)))) == {
        ("c", make_timestamp(3), "malformed JSON", None, make_timestamp(4))
    }
    assert {("a", 2), ("b", 0)} < set(
        to_multiset(warehouse.read(LOAD_LOG_TABLE).select("source_file", "n_reports"))
    )


def test_load_rejects_file_with_trailing_text_and_preserves_existing_rows(
    spark, warehouse
):
    # The malformed bodies are synthetic test data.
    bodies = [
        '[{"mdr_report_key": "2"}],"meta":{}',
        '[],"ended":true} junk',
        '[],"x":1',
        "[],[]",
        "[]] junk",
    ]
    load_deliveries(
        warehouse,
        make_deliveries_df(
            spark, *[(body, make_timestamp(1), [report("1")]) for body in bodies]
        ),
        make_timestamp(2),
    )
    load_deliveries(
        warehouse,
        make_deliveries_df(
            spark, *[(body, make_timestamp(3), body) for body in bodies]
        ),
        make_timestamp(4),
    )
    assert read_raw_keys(warehouse) == to_multiset([(body, "1") for body in bodies])
    assert get_rejected_files(warehouse, make_timestamp(4)).count() == len(bodies)


def test_array_elements_are_parsed_independently_regardless_of_file_size(
    spark, warehouse, landing
):
    digits = "1234567890" * 4
    edge_case_records = [
        '{"mdr_report_key": "1", "device": "n/a"}',
        '{"mdr_report_key": "2", "x": 1, "x": 2}',
    ]
    edge_case_records += [f'{{"mdr_report_key": {digits}}}']
    large_records = [
        json.dumps(report("3", event_text="x" * length))
        for length in [21_000_000] + [30_000] * 4_300
    ]
    landing.mkdir()
    (landing / "large.json").write_text(
        f"[{','.join(edge_case_records + large_records)}]"
    )
    load_deliveries(
        warehouse, read_pending_deliveries(warehouse, str(landing)), make_timestamp(1)
    )
    summary_df = (
        warehouse.read(RAW_TABLE)
        .groupBy("mdr_report_key")
        .agg(count("*"), F.sum(F.length("event_text")))
    )
    assert to_multiset(summary_df) == to_multiset(
        [("1", 1, None), ("2", 1, None), (digits, 1, None), ("3", 4_301, 150_000_000)]
    )


def test_chunked_load_matches_whole_file_load(spark, warehouse, landing):
    reports = [
        report(str(key), event_text='é ,"]}, \\' * key, other=[[1, 2], {}])
        for key in range(12)
    ]
    valid_body = json.dumps([*reports, "a,b", 7, None], indent=1, ensure_ascii=False)
    # The malformed bodies are synthetic test data.
    malformed_bodies = [
        valid_body[:-9],
        valid_body + valid_body,
        f"{valid_body}, 1",
        valid_body[1:],
    ]
    malformed_bodies += [
        f"{valid_body[:-1]},{' ' * 99}]",
        f"[,{' ' * 99}{valid_body[1:]}",
    ]
    files = [
        (f"{index}.json", make_timestamp(1), body)
        for index, body in enumerate([valid_body, "[]", "", *malformed_bodies])
    ]
    landing.mkdir()
    for name, _, body in files:
        (landing / name).write_text(body, encoding="utf-8")
    chunks_df = read_json_arrays(
        list_folder(spark, str(landing), "*.json"), str(landing), part_bytes=13
    )
    whole_file_warehouse = Warehouse.scratch(spark)
    load_deliveries(warehouse, chunks_df, make_timestamp(2))
    load_deliveries(
        whole_file_warehouse, make_deliveries_df(spark, *files), make_timestamp(2)
    )
    assert (
        chunks_df.count() > 5 * len(files) and warehouse.read(RAW_TABLE).count() == 15
    )
    for table in (RAW_TABLE, LOAD_LOG_TABLE):
        assert to_multiset(warehouse.read(table).drop("landed_at")) == to_multiset(
            whole_file_warehouse.read(table).drop("landed_at")
        )


def test_only_new_and_modified_files_are_pending(spark, warehouse, landing):
    def write_landing_file(name, mtime):
        (landing / name).write_text("[]")
        os.utime(landing / name, (mtime, mtime))

    landing.mkdir()
    write_landing_file("kept.json", 500)
    write_landing_file("changed.json", 500)
    load_deliveries(
        warehouse, read_pending_deliveries(warehouse, str(landing)), make_timestamp(1)
    )
    assert read_pending_deliveries(warehouse, str(landing)).count() == 0
    write_landing_file("changed.json", 600)
    write_landing_file("late é.json", 100)
    assert to_multiset(
        read_pending_deliveries(warehouse, str(landing)).select("source_file")
    ) == to_multiset([("changed.json",), ("late é.json",)])
    files_df = list_folder(spark, str(landing), "*.json")
    assert (
        freshness(files_df, "landed_at", make_timestamp(2, year=1970))
        .first()
        .age_seconds
        == 86_400 - 600
    )


def run_weekly_pipeline(warehouse, deliveries_df, day):
    run_date = date(2025, 1, day)
    models = define_all_models(
        get_default_name_rules(), get_default_problem_rules(), Calendar(run_date)
    )
    return run_week(warehouse, deliveries_df, models, run_date)


def test_weekly_run_recovers_from_interruption_at_any_commit(
    spark, warehouse, monkeypatch
):
    first_delivery = ("first.json", make_timestamp(11), [report("1"), report("2")])
    second_delivery = (
        "second.json",
        make_timestamp(18),
        [
            report("2", "Death", product_problems=["Degraded"]),
            report("3"),
            report(None),
        ],
    )
    assert not has_errors(
        run_weekly_pipeline(
            warehouse, make_deliveries_df(spark, first_delivery), 12
        ).check_results
    )

    original_publish = FileStore.publish_text
    for table in (RAW_TABLE, LOAD_LOG_TABLE, FACT_TABLE):

        def interrupt_table_commit(file_store, path, text, table=table):
            if f"/{table}/" in path:
                raise InterruptedError
            original_publish(file_store, path, text)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(FileStore, "publish_text", interrupt_table_commit)
            run_weekly_pipeline(
                warehouse,
                make_deliveries_df(spark, first_delivery, second_delivery),
                19,
            )

    assert not has_errors(
        run_weekly_pipeline(
            warehouse, make_deliveries_df(spark, first_delivery, second_delivery), 19
        ).check_results
    )
    assert warehouse.read(RAW_TABLE).count() == 5
    lineage_df = warehouse.read(FACT_TABLE).select("event_key", "source_file")
    assert to_multiset(lineage_df) == to_multiset(
        [("1", "first.json"), ("2", "second.json"), ("3", "second.json")]
    )
    assert to_multiset(
        warehouse.read("death_product_problems_root_cause")
    ) == to_multiset([("2", "Critical Structural Failure")])


def test_repair_fact_matches_full_refresh_and_is_idempotent(spark, warehouse):
    name_rules = get_default_name_rules()
    calendar = Calendar(date(2025, 2, 1))
    models = [
        define_staging_model(name_rules),
        define_fact_model(calendar, refers_to=()),
    ]
    amendment_metadata = {"source_file": "b", "loaded_at": make_timestamp(19)}
    reports = (
        report("1"),
        report("2"),
        report("2", "Death", **amendment_metadata),
        report("3", **amendment_metadata),
    )
    warehouse.store(RAW_TABLE, make_raw_df(spark, *reports))
    build(warehouse, models)
    load_deliveries(
        warehouse,
        make_deliveries_df(spark, ("b", make_timestamp(20), [report("4")])),
        make_timestamp(21),
    )
    repair_fact(warehouse, name_rules, calendar)
    repaired_df = warehouse.read(FACT_TABLE)
    version = warehouse.table(FACT_TABLE).version()
    assert to_multiset(repaired_df.select("event_key", "loaded_at")) == to_multiset(
        [
            ("1", make_timestamp(12)),
            ("2", make_timestamp(12)),
            ("4", make_timestamp(21)),
        ]
    )
    repair_fact(warehouse, name_rules, calendar)
    assert warehouse.table(FACT_TABLE).version() == version
    build(warehouse, models, full_refresh=True)
    assert to_multiset(warehouse.read(FACT_TABLE)) == to_multiset(repaired_df)


def test_weekly_run_reports_failed_checks_and_is_idempotent(spark, warehouse, caplog):
    deliveries_df = make_deliveries_df(
        spark, ("undated.json", make_timestamp(11), [report("1", received="soon")])
    )
    failed_checks_df = run_weekly_pipeline(
        warehouse, deliveries_df, 12
    ).check_results.where("status = 'error'")
    assert to_multiset(
        failed_checks_df.select("model", "column_name", "failures")
    ) == to_multiset([(FACT_TABLE, "date_key", 1)])
    assert f"not_null_{FACT_TABLE}_date_key found 1 failures" in caplog.text
    first_run_df = warehouse.read(FACT_TABLE)
    run_weekly_pipeline(warehouse, deliveries_df, 12)
    assert to_multiset(warehouse.read(FACT_TABLE)) == to_multiset(first_run_df)


def test_incremental_build_upserts_late_and_changed_rows_at_high_water_mark(
    spark, warehouse
):
    def build_fact_as_of(day, *reports):
        models = [
            define_staging_model(get_default_name_rules()),
            define_fact_model(Calendar(date(2025, 1, day)), refers_to=()),
        ]
        build(warehouse, models, sources={RAW_TABLE: make_raw_df(spark, *reports)})
        return to_multiset(
            warehouse.read(FACT_TABLE).select(
                "event_key", "date_key", "patient_problems", "product_problems"
            )
        )

    unchanged_reports = (
        report("twice"),
        report("twice"),
        report("early", received="20250115"),
        report(None),
    )
    assert build_fact_as_of(12) == to_multiset([])
    assert build_fact_as_of(
        12, *unchanged_reports, report("moved", product_problems=["Leak"])
    ) == to_multiset(
        [
            ("twice", 20250106, None, None),
            ("early", None, None, None),
            ("moved", 20250106, None, "Leak"),
        ]
    )
    assert build_fact_as_of(
        19,
        *unchanged_reports,
        report("moved", patient=[{"patient_problems": ["Leak"]}]),
        report("late"),
    ) == to_multiset(
        [
            ("twice", 20250106, None, None),
            ("early", 20250115, None, None),
            ("moved", 20250106, "Leak", None),
            ("late", 20250106, None, None),
        ]
    )
