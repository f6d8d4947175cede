"""Test boundary cases against hand-calculated results and expected column types."""

from datetime import date

import pytest
from pyspark.sql.functions import expr

from devigil.analytics import (
    dashboard,
    filtered_charts,
    loads,
    problem_charts,
    report_details,
    rule_audits,
    signals,
)
from devigil.models.categories import ProblemRule, ProblemRules
from devigil.models.dimensions import Calendar, build_devices_from_raw
from devigil.models.names import NameRules
from devigil.models.problems import get_all_root_causes
from devigil.models.staging import get_current_events
from devigil.queries import maintenance
from devigil.queries.dashboard import dashboard_charts_by_filter, monthly_event_trend
from devigil.queries.ingestion import reload_source_files
from devigil.sources.schemas import TABLE_SCHEMAS
from tests.support import (
    make_timestamp,
    to_multiset,
    make_deliveries_df,
    device,
    make_df,
    make_raw_df,
    report,
)

EMPTY_NAME_RULES = NameRules([])
CALENDAR = Calendar(date(2025, 12, 5))


def assert_result(actual_df, schema, *expected_rows):
    expected_df = make_df(actual_df.sparkSession, schema, *expected_rows)
    assert actual_df.dtypes == expected_df.dtypes and to_multiset(
        actual_df
    ) == to_multiset(expected_df)


def make_reports_from_counts(spark, *groups):
    """Build a raw reports DataFrame from (count, brand, extra fields) tuples, giving each report a unique key."""
    reports = [
        {"device": [device(brand)], **fields}
        for count, brand, fields in groups
        for _ in range(count)
    ]
    return make_raw_df(
        spark, *[report(str(key), **fields) for key, fields in enumerate(reports)]
    )


def make_product_rules(spark, *rules):
    rows = [
        (rule_id, "product", "Injury", *rule)
        for rule_id, rule in enumerate(rules, start=1)
    ]
    return ProblemRules.from_table(
        make_df(spark, TABLE_SCHEMAS["problem_rules"].toDDL(), *rows)
    )


def test_emerging_risk_requires_five_events_and_triple_the_eight_week_baseline(spark):
    current_week, eight_weeks_ago, nine_weeks_ago = (
        {"received": day} for day in ("20250309", "20250112", "20250111")
    )
    groups = [
        (5, "A", current_week),
        (4, "B", current_week),
        (6, "C", current_week),
        (16, "C", eight_weeks_ago),
        (4, "C", nine_weeks_ago),
    ]
    raw_df = make_reports_from_counts(
        spark,
        *groups,
        (6, "D", current_week),
        (17, "D", eight_weeks_ago),
        (9, " ", current_week),
    )
    assert_result(
        signals.detect_emerging_risks(
            get_current_events(raw_df, EMPTY_NAME_RULES), CALENDAR
        ).where("week_start > '2025-02-01'"),
        "brand_name string, week_start date, n_events bigint, n_serious bigint, baseline double",
        ("A", date(2025, 3, 9), 5, 5, 0.0),
        ("C", date(2025, 3, 9), 6, 6, 2.0),
    )


def test_disproportionality_requires_at_least_three_events_and_ratio_of_two(spark):
    leak, crack, brand_specific, blank = (
        {"product_problems": items}
        for items in (["Leak", "Leak"], ["Crack"], ["Own"], [""])
    )
    raw_df = make_reports_from_counts(
        spark,
        (3, "A", leak),
        (2, "A", crack),
        (4, "A", blank),
        (3, "B", leak),
        (7, "B", brand_specific),
    )
    assert_result(
        signals.find_disproportionate_problems(
            get_current_events(raw_df, EMPTY_NAME_RULES)
        ),
        "brand_name string, problem string, n_events bigint, n_brand bigint, n_other_events bigint, n_other bigint, "
        "reporting_ratio double",
        ("A", "Leak", 3, 5, 3, 10, 2.0),
        ("B", "Own", 7, 10, 0, 5, None),
    )


def test_problem_share_is_relative_to_event_type_total(spark):
    problem_lists = [["Leak, Leak"], ["Leak", None], None, []]
    injuries = [(1, "A", {"product_problems": items}) for items in problem_lists]
    raw_df = make_reports_from_counts(
        spark, *injuries, (1, "A", {"event_type": "Other"})
    )
    assert_result(
        problem_charts.compute_problem_frequency(get_current_events(raw_df)),
        "event_type string, side string, problem string, n_mentions bigint, n_events bigint, share double",
        ("Injury", "product", "Leak", 3, 2, 0.5),
        ("Injury", "product", "", 2, 2, 0.5),
    )


def test_audits_detect_rules_that_are_shadowed_or_match_only_unsplit_items(spark):
    rules = make_product_rules(
        spark, ("Leak%", "Wet", 3), ("Leak", "Damp", 2), ("Cut, Torn", "Broken", 1)
    )
    raw_df = make_reports_from_counts(
        spark,
        (1, "A", {"product_problems": ["Leak", "Leaky", "Cut, Torn"]}),
        (1, "A", {}),
    )
    assert_result(
        rule_audits.compute_rule_coverage(raw_df, rules),
        "rule_id bigint, category string, n_matched bigint, n_decided bigint, n_events bigint",
        (1, "Wet", 2, 2, 1),
        (2, "Damp", 1, 0, 0),
        (3, "Broken", 0, 0, 0),
    )
    assert_result(
        rule_audits.find_root_causes_changed_by_splitting(raw_df, rules),
        "event_key string, side string, event_type string, split_category string, whole_category string",
        ("0", "product", "Injury", "Wet", "Broken"),
    )


def test_first_match_takes_precedence_among_three_thousand_rules(spark):
    patterns = [f"%{index:04}%" for index in range(2_999)] + ["%"]
    rows = [
        (rule_id, "brand", pattern, True, f"Name {rule_id}")
        for rule_id, pattern in enumerate(patterns)
    ]
    name_rules = NameRules.from_table(
        make_df(spark, TABLE_SCHEMAS["name_rules"].toDDL(), *reversed(rows))
    )
    rules = make_product_rules(
        spark,
        *[(pattern, f"Kind {index % 7}", 1) for index, pattern in enumerate(patterns)],
    )
    raw_df = make_reports_from_counts(
        spark,
        *[(1, text, {"product_problems": [text]}) for text in ("2998 2500", "none")],
    )
    causes = get_all_root_causes(
        get_current_events(raw_df, name_rules), rules, ["brand_name"]
    ).select("brand_name", "problem_category")
    assert to_multiset(causes) == to_multiset(
        [("Name 2500", "Kind 1"), ("Name 2999", "Kind 3")]
    )


def test_filters_use_max_attribute_values_per_device(spark):
    def make_device_list(brand, generic_name, device_class):
        return [
            device(
                brand, generic_name=generic_name, openfda={"device_class": device_class}
            )
        ]

    raw_df = make_raw_df(
        spark,
        report("1", "Death", device=make_device_list("A", "Valve", "2")),
        report("2", device=make_device_list("A", "Ring", "3")),
        report("3", None, device=make_device_list("B", "Valve", None)),
    )
    assert_result(
        dashboard.compute_totals_by_filter(
            get_current_events(raw_df, EMPTY_NAME_RULES),
            build_devices_from_raw(raw_df, EMPTY_NAME_RULES),
        ),
        "device_class string, generic_name string, n_events bigint, n_deaths bigint, n_injuries bigint, "
        "n_devices bigint, n_manufacturers bigint",
        *[("3", name, 2, 1, 1, 1, 1) for name in ("Valve", None)],
        *[("Unknown", name, 1, 0, 0, 1, 1) for name in ("Valve", None)],
        *[(None, name, 3, 1, 1, 2, 1) for name in ("Valve", None)],
    )


def test_filtered_monthly_trend_matches_dashboard_chart(spark, sample_tables):
    trend = monthly_event_trend(spark, sample_tables, device_class="3")
    charts = dashboard_charts_by_filter(spark, sample_tables)
    expected_df = charts.where(
        "chart = 'trend' AND device_class = '3' AND generic_name IS NULL"
    )
    actual_df = trend.select(
        "event_type", expr("string(year * 100 + month)"), "n_events"
    )
    assert (
        to_multiset(actual_df)
        == to_multiset(expected_df.select("event_type", "label", "n_events"))
        != to_multiset([])
    )


def test_filtered_charts_count_events_once_despite_duplicates_nulls_and_empty_arrays(
    spark,
):
    rules = [
        ProblemRule(1, "product", "Death", "Leak", "Seal", 2),
        ProblemRule(2, "product", "Death", "C%", "Body", 1),
    ]
    duplicated = report(
        "1", "Death", product_problems=["Leak", " Leak ,Crack", None, ""]
    )
    null_date = report(
        "2",
        "Death",
        None,
        product_problems=[],
        patient=[{"patient_problems": ["Pain", "Pain"]}],
    )
    null_type = report("3", None, product_problems=["Leak"], device=None)
    raw_df = make_raw_df(
        spark,
        duplicated,
        duplicated,
        null_date,
        null_type,
        report("4", received="20191231"),
        report(None),
    )
    events = get_current_events(raw_df, EMPTY_NAME_RULES)
    devices = build_devices_from_raw(raw_df, EMPTY_NAME_RULES)
    charts = filtered_charts.build_charts_by_filter(
        events, devices, ProblemRules(rules), CALENDAR
    )
    assert_result(
        charts.where("device_class IS NULL AND generic_name IS NULL").drop(
            *filtered_charts.FILTER_COLUMNS
        ),
        "chart string, event_type string, label string, n_events bigint",
        *[
            ("severity", event_type, "", n)
            for event_type, n in (("Death", 2), ("Injury", 1), ("Unknown", 1))
        ],
        *[("trend", event_type, "202501", 1) for event_type in ("Death", "Unknown")],
        *[
            ("brand", event_type, "Acme Valve", n)
            for event_type, n in (("Death", 2), ("Injury", 1))
        ],
        *[
            ("product_problem", "Death", term, n)
            for term, n in (("Leak", 1), ("Crack", 1), ("", 2))
        ],
        *[
            ("product_cause", "Death", cause, 1)
            for cause in ("Body", "Insufficient Information")
        ],
        ("patient_problem", "Death", "Pain", 1),
        ("patient_cause", "Death", "Symptomatic Presentation", 1),
    )


def test_reconciliation_counts_rows_as_duplicate_superseded_or_current(spark):
    later_load = {"source_file": "later", "loaded_at": make_timestamp(19)}
    raw_df = make_raw_df(
        spark,
        report("1"),
        report("1"),
        report("2", received="x"),
        report("1", **later_load),
    )
    assert_result(
        loads.reconcile_row_counts(raw_df),
        "source_file string, n_rows bigint, n_repeats bigint, n_superseded bigint, n_current bigint, n_undated bigint, "
        "last_loaded_at timestamp_ntz",
        ("valves/first.json", 3, 1, 1, 1, 1, make_timestamp(12)),
        ("later", 1, 0, 0, 1, 0, make_timestamp(19)),
    )


def test_latest_five_reports_per_manufacturer_break_ties_by_key(spark):
    oldest_report = report(
        "0", "Death", device=[device(code=None)], loaded_at=make_timestamp(5)
    )
    raw_df = make_raw_df(
        spark,
        oldest_report,
        *[report(key) for key in ("3", "10", "2", "5", "4")],
        report("9", loaded_at=make_timestamp(19)),
    )
    assert_result(
        report_details.summarize_manufacturers(raw_df, EMPTY_NAME_RULES),
        "manufacturer_name string, product_codes string, latest_reports string, any_death boolean, example_code string",
        ("ACME", "DYE,Unknown", "9,10,2,3,4", True, "DYE"),
    )


def test_report_is_withdrawn_only_if_absent_from_all_files(spark):
    keys_by_file = {"a": "1234", "b": "2", "c": "5"}
    raw_df = make_raw_df(
        spark,
        *[
            report(key, source_file=name)
            for name, keys in keys_by_file.items()
            for key in keys
        ],
    )
    # The truncated JSON body is synthetic test data.
    redeliveries_df = make_deliveries_df(
        spark,
        ("a", make_timestamp(20), [report("3")]),
        ("new", make_timestamp(20), [report("4")]),
        ("c", make_timestamp(20), "["),
    )
    assert_result(
        loads.withdrawals(raw_df, redeliveries_df),
        "mdr_report_key string, source_file string, loaded_at timestamp_ntz, event_type string",
        ("1", "a", make_timestamp(12), "Injury"),
    )


@pytest.fixture(scope="module")
def partitioned_tables(spark, sample_tables, tmp_path_factory):
    folder = tmp_path_factory.mktemp("partitioned")
    partition_columns = {"event_register": "product_code", "raw_reports": "loaded_at"}
    for table in (*partition_columns, "event_changes", "landed_files"):
        df = spark.read.parquet(f"{sample_tables}/{table}.parquet")
        df.write.parquet(
            f"{folder}/{table}.parquet", partitionBy=partition_columns.get(table)
        )
    return str(folder)


@pytest.mark.parametrize(
    "query",
    [
        maintenance.merge_upsert,
        maintenance.delete_insert,
        maintenance.insert_overwrite_range,
        maintenance.microbatch_replace,
        maintenance.incremental_append,
        reload_source_files,
    ],
)
def test_results_match_for_partitioned_and_unpartitioned_inputs(
    spark, sample_tables, partitioned_tables, query
):
    expected_df = query(spark, sample_tables)
    assert to_multiset(
        query(spark, partitioned_tables).select(*expected_df.columns)
    ) == to_multiset(expected_df)
