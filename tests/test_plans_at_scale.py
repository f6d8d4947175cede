"""Tests for the physical plan properties that determine how jobs scale on large and skewed tables."""

import json
import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    spark_partition_id,
    transform,
)

from devigil.analytics import dashboard, filtered_charts, problem_charts
from devigil.analytics.suggestions import suggest_categories
from devigil.models.dimensions import Calendar, build_devices_from_raw
from devigil.models.fact import FACT_TABLE, fact_rows
from devigil.models.search import search
from devigil.models.staging import get_current_events, stage_raw_reports
from devigil.operators import ranking
from devigil.operators.incremental import (
    DeleteInsert,
    KeepLatest,
    filter_since_high_water_mark,
    write_incremental,
)
from devigil.operators.joins import join_as_of, matching, salted_join
from devigil.operators.shares import with_total
from devigil.operators.summaries import IncrementalSummary
from devigil.plans.build import Model, build
from devigil.plans.extract import backfill, extract_weeks
from devigil.plans.load import (
    LOAD_LOG_TABLE,
    RAW_TABLE,
    load_deliveries,
    get_next_load_time,
    read_pending_deliveries,
)
from devigil.plans.star import (
    STAR_CHECKS,
    define_all_models,
    define_fact_model,
    define_staging_model,
)
from devigil.plans.weekly import run_week
from devigil.quality.checks import Relationships, run_checks
from devigil.queries.inputs import CUTOFF, MONITORED_SINCE, RUN_DATE, InputTables
from devigil.sources.deliveries import (
    get_rejected_deliveries,
    get_valid_reports,
    parse_deliveries,
)
from devigil.sources.folders import list_with_sizes
from devigil.sources.json_arrays import read_json_arrays_balanced
from devigil.sources.search_pages import get_search_outcomes
from devigil.storage.table import Table
from tests.support import (
    make_timestamp,
    to_multiset,
    make_deliveries_df,
    make_df,
    make_raw_df,
    report,
    settings,
)

# Low thresholds make Spark plan a few thousand rows as it would terabytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture
def inputs(spark, sample_tables):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield InputTables(spark, sample_tables)


@pytest.fixture
def executed_plan(capsys):
    def get_final_plan(df):
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.partition("\n+- == Initial Plan ==")[0]

    return get_final_plan


def test_dashboard_prunes_columns_and_scans_once(inputs, executed_plan):
    plan = executed_plan(dashboard.top_brands(inputs.named_events()))
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert (
        "device:array<struct<brand_name:string>>" in read_schema
        and "event_text" not in read_schema
        and "patient" not in read_schema
    )


def test_root_causes_shuffle_reports_once_after_partial_deduplication(
    inputs, executed_plan
):
    plan = executed_plan(
        problem_charts.root_cause_distribution(inputs.events(), inputs.problem_rules())
    )
    assert (
        len(
            re.findall(r"Exchange hashpartitioning\((?:mdr_report_key|event_key)", plan)
        )
        == 1
    )
    assert (
        re.search(r"WindowGroupLimit .* Partial", plan)
        and "Join" not in plan
        and "Python" not in plan
    )


def test_incremental_fact_avoids_joins_and_pushes_down_load_time_filter(
    inputs, executed_plan
):
    staged_df = filter_since_high_water_mark(
        stage_raw_reports(inputs.raw(), inputs.name_rules()),
        inputs.raw(before=CUTOFF),
        "loaded_at",
    )
    plan = executed_plan(fact_rows(staged_df, Calendar(RUN_DATE)))
    assert "GreaterThanOrEqual(loaded_at," in plan and "Exchange" not in plan


def test_recent_week_search_pushes_down_load_time_filter(inputs, executed_plan):
    plan = executed_plan(
        search(inputs.raw(), ["DYE"], date(2025, 9, 7), date(2025, 9, 13))
    )
    assert "GreaterThanOrEqual(loaded_at,2025-09" in plan


def test_json_bodies_are_parsed_once(inputs, executed_plan):
    parsed_df = parse_deliveries(inputs.read("landed_files"))
    for df in (
        get_valid_reports(parsed_df),
        get_rejected_deliveries(parsed_df),
        get_search_outcomes(inputs.read("api_pages")),
    ):
        assert executed_plan(df).count("concat([, body") == 1


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame (a third of the keys are 0, a sixth null) and a lookup table of the odd keys."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id END AS key"
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        key_expr, "xxhash64(id) % 9999 AS n"
    )
    lookup_df = spark.range(1, 60_000, 2).select(
        col("id").alias("key"), F.hash("id").cast("bigint").alias("n")
    )
    return skewed_df, lookup_df


@pytest.mark.parametrize("operation", ["matching", "total"])
def test_aqe_splits_skewed_join_key(spark, skewed, executed_plan, operation):
    skewed_df, lookup_df = skewed
    with settings(spark, LARGE_SCALE_CONF):
        joined_df = {
            "matching": matching(skewed_df, lookup_df, ["key"])
            .groupBy("key", "n")
            .count(),
            "total": with_total(skewed_df, "n", "total", ["key"]),
        }[operation]
        assert "skew=true" in executed_plan(joined_df)


@pytest.mark.parametrize("operation", ["as_of", "delete_insert", "relationships"])
def test_hot_keys_do_not_skew_partitions_without_broadcast_or_aqe(
    spark, warehouse, skewed, operation
):
    skewed_df, lookup_df = (
        warehouse.create_view(name, df)
        for name, df in zip(("children", "parents"), skewed)
    )
    with settings(spark, {**LARGE_SCALE_CONF, "spark.sql.adaptive.enabled": "false"}):
        joined_df = {
            "as_of": lambda: join_as_of(
                skewed_df,
                lookup_df.withColumnRenamed("n", "since"),
                ["key"],
                "n",
                "since",
            ),
            "delete_insert": lambda: DeleteInsert(
                ["key"], None, lookup_df, spread_by=["n"]
            ).apply(skewed_df, skewed_df.limit(0)),
            "relationships": lambda: Relationships(
                "children", "key", "parents", "key"
            ).failures(warehouse),
        }[operation]()
        rows_per_task = Counter(
            row.task
            for row in joined_df.withColumn("task", spark_partition_id()).collect()
        )
    assert (
        rows_per_task.total() >= 40_000
        and max(rows_per_task.values()) < 0.04 * rows_per_task.total()
    )


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame that is written or collected."""
    plans, df_class = [], type(spark.range(0))
    write = df_class.write.fget
    collect = df_class.collect

    def with_plan_capture(action):
        def wrapper(df):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "write", property(with_plan_capture(write)))
    monkeypatch.setattr(df_class, "collect", with_plan_capture(collect))
    return plans


def test_weekly_build_and_checks_each_scan_large_tables_at_most_twice(
    inputs, warehouse, written_plans
):
    def count_scans(table_name):
        return sum(
            len(re.findall(rf"FileScan .*/{table_name}\b", plan))
            for plan in written_plans
        )

    models = define_all_models(
        inputs.name_rules(), inputs.problem_rules(), Calendar(RUN_DATE)
    )
    build(warehouse, models, sources={RAW_TABLE: inputs.raw()})
    assert (count_scans(RAW_TABLE), count_scans(FACT_TABLE)) == (2, 1)
    written_plans.clear()
    run_checks(warehouse, STAR_CHECKS)
    assert count_scans(FACT_TABLE) == 2
    assert count_scans("dim_devices") == count_scans("dim_manufacturers") == 2


def test_salted_join_counts_keys_only_if_lookup_is_too_large_to_broadcast(
    spark, skewed, written_plans, executed_plan
):
    broadcast_df = salted_join(*skewed, ["key"], "left_anti", ["n"])
    assert written_plans == [] and "Exchange hashpartitioning" not in executed_plan(
        broadcast_df
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        salted_df = salted_join(*skewed, ["key"], "left_anti", ["n"])
        assert "_salt" in executed_plan(salted_df) and to_multiset(
            salted_df
        ) == to_multiset(broadcast_df)


def test_high_water_mark_lookup_scans_only_recent_loads(
    spark, inputs, warehouse, written_plans
):
    def read_new_loads(context):
        return context.from_high_water_mark(context.read("source"), "loaded_at")

    model = Model(
        RAW_TABLE,
        read_new_loads,
        ["source"],
        "incremental",
        KeepLatest(["key"], ["loaded_at"]),
    )
    for last_day in (1, 2, 3):
        loads = [(day, make_timestamp(day)) for day in range(1, last_day + 1)]
        written_plans.clear()
        build(
            warehouse,
            [model],
            sources={
                "source": make_df(spark, "key int, loaded_at timestamp_ntz", *loads)
            },
        )
    assert "GreaterThanOrEqual(loaded_at,2025-01-01" in written_plans[
        0
    ] and to_multiset(warehouse.read(RAW_TABLE)) == to_multiset(loads)
    assert (
        get_next_load_time(warehouse, make_timestamp(4)) == make_timestamp(4)
        and "GreaterThanOrEqual(loaded_at,2025-01-04" in written_plans[-1]
    )
    assert (
        get_next_load_time(warehouse, make_timestamp(3))
        == get_next_load_time(warehouse, make_timestamp(1))
        == make_timestamp(3).replace(microsecond=1)
    )


def test_refresh_scans_ledger_once_and_skips_commit_for_repeated_input(
    spark, inputs, warehouse, written_plans
):
    def refresh(n_keys, turn):
        df = spark.range(n_keys).selectExpr("id", f"{turn} AS turn")
        IncrementalSummary("turns", ["id"], ["turn"], ["turn"]).refresh(warehouse, df)
        return (
            warehouse.table("turns").version(),
            warehouse.table("turns_ledger").version(),
        )

    refresh(100, turn=1)
    refresh(3, turn=2)
    written_plans.clear()
    versions = refresh(1, turn=3)
    assert (
        sum(
            len(re.findall(r"FileScan .*/turns_ledger\b", plan))
            for plan in written_plans
        )
        == 1
    )
    assert refresh(1, turn=3) == versions and to_multiset(
        warehouse.read("turns")
    ) == to_multiset([(1, 97), (2, 2), (3, 1)])


def test_upsert_across_clustered_table_does_not_shuffle_existing_rows(
    spark, inputs, table, written_plans
):
    def make_batch(step, turn):
        return spark.range(0, 1000, step).selectExpr(
            "xxhash64(id) AS key", "id div 10 AS day", f"{turn} AS turn"
        )

    strategy = KeepLatest(["key"], ["turn"])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_incremental(table, make_batch(1, turn=1), strategy, cluster_by=["day"])
    batch_df = make_batch(20, turn=2).union(make_batch(7, turn=0))
    write_incremental(table, batch_df, strategy, cluster_by=["day"])
    plan_above_scan, marker, _ = written_plans[-1].partition("/subject/")
    assert marker and "Exchange" not in plan_above_scan
    assert to_multiset(table.read()) == to_multiset(
        strategy.apply(make_batch(1, turn=1), batch_df)
    )


def test_suggestions_do_not_sort_or_hash_terms_by_report(inputs, written_plans):
    rules = inputs.problem_rules()
    suggest_categories(inputs.events(), rules)
    plan_above_dedup, marker, _ = written_plans[-1].partition("Window [row_number()")
    assert marker and "Generate" in plan_above_dedup
    assert not re.search(r"Window|Sort |event_key", plan_above_dedup)


def test_backfill_sorts_reports_only_after_shuffle_and_without_json_payload(
    inputs, warehouse, written_plans
):
    backfill(warehouse, inputs.raw(), MONITORED_SINCE, RUN_DATE, make_timestamp(1))
    (extract_plan,) = [plan for plan in written_plans if "row_number()" in plan]
    _, marker, pre_shuffle_plan = extract_plan.partition("Exchange")
    assert (
        marker
        and "Sort " not in pre_shuffle_plan
        and not re.search("to_json|StructsToJson", extract_plan)
    )


@pytest.mark.parametrize("n_keys", [10_000, 40_000])
def test_range_partitions_stay_bounded_and_hot_keys_are_deduplicated_before_shuffle(
    spark, monkeypatch, executed_plan, n_keys
):
    monkeypatch.setattr(ranking, "ROWS_PER_RANGE", 2_000)
    df = spark.range(2 * n_keys).selectExpr(f"least(id, {n_keys}) AS key", "id AS turn")
    latest_df = ranking.get_latest_per_key_by_range(df, "key", ["turn"])
    assert to_multiset(latest_df) == to_multiset(
        [*[(key, key) for key in range(n_keys)], (n_keys, 2 * n_keys - 1)]
    )
    assert max(to_multiset(latest_df.select(spark_partition_id())).values()) <= 2_000
    assert re.search(
        r"(?s)Exchange rangepartitioning.*WindowGroupLimit [^\n]* Partial",
        executed_plan(latest_df),
    )


def test_reports_are_shuffled_once_between_source_and_raw_table(
    inputs, warehouse, written_plans, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    files_df = extract_weeks(inputs.raw(), landing_dir)
    (extract_plan,) = [plan for plan in written_plans if "write_fragments" in plan]
    assert (
        extract_plan.count("Exchange") == 1 and f"{RAW_TABLE}.parquet" in extract_plan
    )

    load_deliveries(
        warehouse, read_pending_deliveries(warehouse, landing_dir), make_timestamp(1)
    )
    (split_plan,) = [plan for plan in written_plans if "read_parts" in plan]
    assert not re.search(
        "Exchange|Sort |event_text", split_plan.partition("read_parts")[0]
    )
    assert to_multiset(
        warehouse.read(RAW_TABLE).groupBy("source_file").count()
    ) == to_multiset(files_df.select("file_path", "n_reports"))


def test_tables_default_to_zstd_unless_session_sets_codec(spark, table):
    table.replace(spark.range(1))
    assert {name.split(".")[-2] for name in table.read().inputFiles()} == {"zstd"}
    snappy_session = spark.newSession()
    snappy_session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    Table(snappy_session, table.location).replace(snappy_session.range(1))
    assert {name.split(".")[-2] for name in table.read().inputFiles()} == {"snappy"}


def test_only_oversized_files_are_split_across_tasks(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    report_counts = {"small.json": 20, "large.json": 400}
    landing_dir.mkdir()
    for name, n_reports in report_counts.items():
        (landing_dir / name).write_text(
            json.dumps([report(str(row)) for row in range(1, n_reports + 1)])
        )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        parts_df = read_json_arrays_balanced(
            list_with_sizes(spark, str(landing_dir), "*.json"),
            str(landing_dir),
            part_bytes=1_000,
        )
        tasks_per_file = Counter(
            name
            for name, _ in set(
                parts_df.select("source_file", spark_partition_id()).collect()
            )
        )
    assert tasks_per_file["small.json"] == 1 < tasks_per_file["large.json"]
    load_deliveries(warehouse, parts_df, make_timestamp(1))
    expected = [
        (name, row, str(row))
        for name, n_reports in report_counts.items()
        for row in range(1, n_reports + 1)
    ]
    assert to_multiset(
        warehouse.read(RAW_TABLE).select("source_file", "file_row", "mdr_report_key")
    ) == to_multiset(expected)


def test_previous_load_files_are_not_rewritten_unless_rows_change(
    spark, inputs, warehouse
):
    models = [
        define_staging_model(inputs.name_rules()),
        define_fact_model(Calendar(RUN_DATE), refers_to=()),
    ]
    reports, files = [], set()
    for day in (12, 19, 26):
        incomplete_report = report(
            f"{day}-odd", None, None, loaded_at=make_timestamp(day), source_file=None
        )
        reports += [
            report(str(day), loaded_at=make_timestamp(day)),
            report(None, loaded_at=make_timestamp(day)),
            incomplete_report,
            incomplete_report,
        ]
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            build(warehouse, models, sources={RAW_TABLE: make_raw_df(spark, *reports)})
        previous_files = files
        files = set(warehouse.read(FACT_TABLE).inputFiles())
        assert previous_files < files
    assert warehouse.read(FACT_TABLE).count() == 6


@pytest.mark.parametrize("n_rows", [0, 1, 20_000])
def test_single_scan_sizes_range_partitions_and_detects_hot_keys(
    spark, monkeypatch, written_plans, n_rows
):
    df = spark.range(n_rows).selectExpr(
        "CASE id % 3 WHEN 1 THEN 0 WHEN 2 THEN id END AS key", "id AS turn"
    )
    monkeypatch.setattr(ranking, "ROWS_PER_RANGE", 2_000)
    monkeypatch.setattr(
        type(df), "count", lambda input_df: input_df.groupBy().count().first()[0]
    )
    latest_df = ranking.get_latest_per_key_by_range(df, "key", ["turn"])
    assert len(written_plans) == 1
    assert to_multiset(latest_df) == to_multiset(
        ranking.get_latest_per_key(df, ["key"], ["turn"])
    )


def test_load_scans_parsed_reports_once_to_list_files_and_once_to_write(
    warehouse, written_plans, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # The malformed JSON body is synthetic test data.
    bodies = {
        "full.json": json.dumps([report("1"), report("1"), report(None)]),
        "none.json": "[]",
        "cut.json": "[{",
    }
    for name, body in bodies.items():
        (landing_dir / name).write_text(body)
    load_deliveries(
        warehouse,
        read_pending_deliveries(warehouse, str(landing_dir)),
        make_timestamp(1),
    )
    assert (
        sum(
            len(re.findall(r"FileScan parquet \[[^]]*file_row", plan))
            for plan in written_plans
        )
        == 2
    )
    load_log_df = warehouse.read(LOAD_LOG_TABLE).select(
        "source_file", "n_reports", "rejection"
    )
    assert to_multiset(load_log_df) == to_multiset(
        [
            ("full.json", 3, None),
            ("none.json", 0, None),
            ("cut.json", None, "malformed JSON"),
        ]
    )


def test_upsert_scans_table_once_before_rewriting_affected_files(
    spark, inputs, tmp_path, written_plans
):
    table = Table(spark, str(tmp_path / "größe 5% + rest" / "subject"))
    schema = "key int, turn int"
    for rows in (
        [(1, 1), (2, 1)],
        [(1, 2)],
        [(1, None)],
        [(None, 1)],
        [(2, 9)],
        [(3, 1)],
    ):
        table.append(make_df(spark, schema, *rows).coalesce(1))
    files_before = set(table.read().inputFiles())
    written_plans.clear()
    batch_df = make_df(spark, schema, (1, 5), (1, 5), (2, 5), (None, 5), (4, None))
    write_incremental(table, batch_df, KeepLatest(["key"], ["turn"]))
    assert (
        sum(len(re.findall(r"FileScan .*/subject\b", plan)) for plan in written_plans)
        == 2
    )
    assert to_multiset(table.read()) == to_multiset(
        [(1, 5), (2, 1), (2, 9), (None, 5), (3, 1), (4, None)]
    )
    assert len(files_before & set(table.read().inputFiles())) == 2


def test_single_raw_table_scan_determines_load_time_and_files_to_rewrite(
    spark, inputs, warehouse, written_plans
):
    raw_table = warehouse.table(RAW_TABLE)
    for name, loaded_at in (
        ("again", make_timestamp(1)),
        ("again", None),
        ("refused", make_timestamp(2)),
        (None, make_timestamp(9)),
    ):
        raw_table.append(
            make_raw_df(spark, report("old", source_file=name, loaded_at=loaded_at))
        )
    # The malformed JSON body is synthetic test data.
    deliveries_df = make_deliveries_df(
        spark,
        ("again", make_timestamp(3), [report("new")]),
        ("refused", make_timestamp(3), "[{"),
        (None, make_timestamp(3), []),
    )
    written_plans.clear()
    run = run_week(
        warehouse,
        deliveries_df,
        [define_staging_model(inputs.name_rules())],
        date(2025, 1, 5),
        checks=[],
    )
    assert (
        sum(
            len(re.findall(rf"FileScan .*/{RAW_TABLE}\b", plan))
            for plan in written_plans
        )
        == 2
    )
    assert run.loaded_at == make_timestamp(9).replace(microsecond=1)
    stored_df = raw_table.read().select("source_file", "mdr_report_key")
    assert to_multiset(stored_df) == to_multiset(
        [("again", "new"), ("refused", "old"), (None, "old")]
    )


def test_filtered_charts_do_not_regroup_or_sort_terms_by_report(inputs, executed_plan):
    events_df = inputs.named_events()
    devices_df = build_devices_from_raw(inputs.raw(), inputs.name_rules())
    plan = executed_plan(
        filtered_charts.build_charts_by_filter(
            events_df, devices_df, inputs.problem_rules(), Calendar(RUN_DATE)
        )
    )
    assert not re.search(r"ObjectHashAggregate|(Aggregate|Sort) ?.{0,7}event_key", plan)
    assert plan.count("FileScan") == 2 and plan.count("array_min(") == 1


def test_filtered_charts_split_skewed_device_partition(spark, inputs, executed_plan):
    brand_col = expr("if(id % 5 = 0, 'busy', string(id))")
    devices_col = transform(
        "device", lambda device: device.withField("brand_name", brand_col)
    )
    replicated_df = spark.range(20_000).crossJoin(
        broadcast(make_raw_df(spark, report("1")))
    )
    key_col = expr("string(id)")
    raw_df = replicated_df.withColumns(
        {
            "mdr_report_key": key_col,
            "device": devices_col,
            "product_problems": array(key_col),
        }
    )
    name_rules = inputs.name_rules()
    events_df = get_current_events(raw_df, name_rules)
    devices_df = build_devices_from_raw(raw_df, name_rules)
    with settings(
        spark,
        {
            **LARGE_SCALE_CONF,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        },
    ):
        charts_df = filtered_charts.build_charts_by_filter(
            events_df, devices_df, inputs.problem_rules(), Calendar(RUN_DATE)
        )
        assert re.search(
            r"AQEShuffleRead.* skewed\n.*\n.*hashpartitioning\(_device",
            executed_plan(charts_df),
        )
