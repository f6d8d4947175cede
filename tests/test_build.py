from datetime import date
from functools import partial
from graphlib import CycleError

import pandas as pd
import pyarrow.parquet as pq
import pytest

from devigil.analytics import dashboard, problem_charts
from devigil.models.categories import DEATH_PATIENT, INJURY_PATIENT, INJURY_PRODUCT
from devigil.models.default_rules import (
    get_default_name_rules,
    get_default_problem_rules,
)
from devigil.models.dimensions import DIMENSIONS, Calendar
from devigil.models.fact import FACT_TABLE
from devigil.models.staging import stage_raw_reports
from devigil.plans.build import Model, build
from devigil.plans.load import RAW_TABLE
from devigil.plans.star import define_all_models, define_star_models, read_events
from devigil.quality.fixtures import find_mismatches
from devigil.quality.model_contract import ContractError
from devigil.queries.inputs import CUTOFF, RUN_DATE, InputTables
from devigil.queries.star import clustered_table_write
from tests.support import to_multiset, device, make_raw_df, report, settings

CHAINED_MODELS = [
    Model.from_sql("tripled", "SELECT id * 3 AS id FROM {shifted}"),
    Model.from_sql("shifted", "SELECT id + 1 AS id FROM {base}", materialized="view"),
    Model(
        "base",
        lambda context: context.spark.range(context.settings["n"]),
        settings={"n": 2},
    ),
    Model("apart", lambda context: pd.DataFrame({"id": [7]})),
]


def test_models_are_built_in_dependency_order(warehouse):
    build_order = build(warehouse, CHAINED_MODELS)
    assert (
        build_order.index("base")
        < build_order.index("shifted")
        < build_order.index("tripled")
    )
    assert to_multiset(warehouse.read("tripled")) == to_multiset(
        [(3,), (6,)]
    ) and to_multiset(warehouse.read("apart")) == to_multiset([(7,)])
    assert warehouse.is_view("shifted") and not warehouse.table("shifted").exists()


def test_selectors(warehouse):
    chain = ["base", "shifted", "tripled"]
    for selector, expected in {
        "+tripled": chain,
        "base+": chain,
        "tripled": chain[2:],
        "a*": ["apart"],
    }.items():
        assert build(warehouse, CHAINED_MODELS, [selector]) == expected
    assert warehouse.table("base").version().number == 2
    with pytest.raises(ValueError, match="No model matches"):
        build(warehouse, CHAINED_MODELS, ["misspelt"])


def test_incremental_model_reads_existing_rows_except_on_full_refresh(warehouse):
    def get_next_id(context):
        return (
            context.this.selectExpr("max(id) + 1 AS id")
            if context.is_incremental
            else context.spark.range(1)
        )

    models = [Model("counter", get_next_id, materialized="incremental")]
    for full_refresh, expected in ((False, [0]), (False, [0, 1]), (True, [0])):
        build(warehouse, models, full_refresh=full_refresh)
        assert to_multiset(warehouse.read("counter")) == to_multiset(zip(expected))


def test_failed_model_preserves_its_table_and_skips_only_downstream_models(warehouse):
    build(warehouse, CHAINED_MODELS)
    failing_model = Model(
        "base", lambda context: context.spark.range(5), contract={"id": "string"}
    )
    with pytest.raises(ContractError):
        build(
            warehouse,
            [
                failing_model,
                *[model for model in CHAINED_MODELS if model.name != "base"],
            ],
        )
    versions = {
        name: warehouse.table(name).version().number
        for name in ("base", "tripled", "apart")
    }
    assert versions == {"base": 1, "tripled": 1, "apart": 2}


def test_rejects_cycles_and_undeclared_dependencies(warehouse):
    with pytest.raises(CycleError):
        build(
            warehouse,
            [Model.from_sql("hen", "FROM {egg}"), Model.from_sql("egg", "FROM {hen}")],
        )
    with pytest.raises(ValueError, match="must list base"):
        build(warehouse, [Model("hasty", lambda context: context.read("base"))])


def test_incremental_merge_matches_full_refresh_and_is_idempotent(
    spark, warehouse, awkward_tables
):
    inputs = InputTables(spark, awkward_tables)
    models = define_star_models(inputs.name_rules(), Calendar(RUN_DATE))
    build(warehouse, models, sources={RAW_TABLE: inputs.raw(before=CUTOFF)})
    build(warehouse, models, sources={RAW_TABLE: inputs.raw()})
    merged_rows = to_multiset(warehouse.read(FACT_TABLE))
    dim_versions = [warehouse.table(dim.name).version() for dim in DIMENSIONS]
    for full_refresh in (False, True):
        build(warehouse, models, [FACT_TABLE], full_refresh, {RAW_TABLE: inputs.raw()})
        assert to_multiset(warehouse.read(FACT_TABLE)) == merged_rows
    assert [warehouse.table(dim.name).version() for dim in DIMENSIONS] == dim_versions


def test_dashboard_results_match_between_star_schema_and_raw_table(
    spark, warehouse, awkward_tables
):
    inputs = InputTables(spark, awkward_tables)
    calendar = Calendar(RUN_DATE)
    build(
        warehouse,
        define_star_models(inputs.name_rules(), calendar),
        sources={RAW_TABLE: inputs.raw()},
    )
    for chart in (
        partial(dashboard.overview, calendar=calendar),
        partial(dashboard.monthly_trend, calendar=calendar),
        dashboard.top_brands,
        partial(problem_charts.root_cause_distribution, rules=inputs.problem_rules()),
    ):
        assert to_multiset(chart(read_events(warehouse))) == to_multiset(
            chart(inputs.named_events())
        )


def test_clustered_model_is_globally_sorted_across_files(spark, sample_tables):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        files = sorted(clustered_table_write(spark, sample_tables).inputFiles())
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    keys = [(row["product_code"], row["date_received"] or date.min) for row in rows]
    assert len(files) > 1 and keys == sorted(keys)


def test_calendar_is_truncated_to_max_days():
    assert Calendar(date(2030, 1, 1), max_days=2500).last_day == date(2026, 11, 4)
    assert Calendar(date(2030, 1, 1)).last_day == date(2030, 1, 1)


def test_default_name_rules_are_applied_in_order(spark):
    cases = {
        ("UNSPECIFIED INVOS PRODUCT", "COVIDIEN/MEDTRONIC"): (
            "INVOS Cerebral/Somatic Oximeter",
            "Covidien",
        ),
        ("fore-sight elite", "medtronic / covidien"): (
            "Fore-Sight Tissue Oximeter",
            "Medtronic",
        ),
        ("NI", "unknown"): ("Unknown", None),
        (" ni-x ", " UNKNOWN "): ("Ni-X", "UNKNOWN"),
    }
    staged_df = stage_raw_reports(
        make_raw_df(spark, *[report("1", device=[device(*names)]) for names in cases]),
        get_default_name_rules(),
    )
    expected = [
        {"brand_name": brand, "manufacturer_name": manufacturer}
        for brand, manufacturer in cases.values()
    ]
    assert find_mismatches(staged_df, expected).collect() == []


def test_default_problem_rules_differ_by_event_type_and_side(spark, warehouse):
    problems = {
        "patient": [{"patient_problems": ["Fever", "Rupture"]}],
        "product_problems": ["Calcified", "Material Split, Cut or Torn"],
    }
    raw_df = make_raw_df(
        spark, report("1", "Death", **problems), report("2", "Injury", **problems)
    )
    build(
        warehouse,
        define_all_models(
            get_default_name_rules(), get_default_problem_rules(), Calendar(RUN_DATE)
        ),
        sources={RAW_TABLE: raw_df},
    )
    for track, expected in {
        DEATH_PATIENT: ("1", "Structural / Mechanical"),
        INJURY_PATIENT: ("2", "Infectious"),
        INJURY_PRODUCT: ("2", "Hemodynamic / Functional"),
    }.items():
        assert to_multiset(warehouse.read(track.mart("root_cause"))) == to_multiset(
            [expected]
        )
