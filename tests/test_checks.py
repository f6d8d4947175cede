from datetime import date, timedelta

import pytest
from pyspark.sql.types import StructType

from devigil.quality.checks import (
    AcceptedValues,
    CustomCheck,
    NotNull,
    Relationships,
    Unique,
    has_errors,
    run_checks,
)
from devigil.quality.fixtures import create_fixture_df, find_mismatches
from devigil.quality.freshness import freshness, with_freshness_status
from devigil.quality.model_contract import ContractError, enforce_contract
from tests.support import make_timestamp, to_multiset, make_df


@pytest.fixture
def stocked(spark, warehouse):
    items = [(1, "a", 1), (1, "z", 7), (1, "z", 7), (None, None, None), (None, "y", 8)]
    warehouse.store("items", make_df(spark, "id int, kind string, owner int", *items))
    warehouse.store("owners", make_df(spark, "id int", (1,), (1,), (None,)))
    return warehouse


def get_check_results(warehouse, *checks):
    return {
        row.test_name: (row.failures, row.status)
        for row in run_checks(warehouse, checks).collect()
    }


def test_each_check_type_counts_failures(stocked):
    assert get_check_results(
        stocked,
        NotNull("items", "id"),
        NotNull("items", "kind", where="id = 1"),
        Unique("items", "id"),
        AcceptedValues("items", "kind", ["a"]),
        Relationships("items", "owner", "owners", "id"),
        CustomCheck("items", "owner", lambda df, _: df.where("owner > 7")),
    ) == {
        "not_null_items_id": (2, "error"),
        "not_null_items_kind": (0, "pass"),
        "unique_items_id": (1, "error"),
        "accepted_values_items_kind": (2, "error"),
        "relationships_items_owner": (3, "error"),
        "custom_items_owner": (1, "error"),
    }
    assert has_errors(stocked.read("check_results"))


@pytest.mark.parametrize("n_checks, n_own_scans", [(4, 0), (6, 3)])
@pytest.mark.parametrize("kept", ["true", "false", "kind IS NULL"])
def test_shared_scan_failure_counts_match_individual_checks(
    stocked, monkeypatch, kept, n_checks, n_own_scans
):
    stocked.store("items", stocked.read("items").where(kept))
    checks = [
        NotNull("items", "id"),
        Unique("items", "id"),
        Unique("items", "owner"),
        Unique("items", "kind", where="owner != 7"),
        Relationships("items", "owner", "owners", "id"),
        Relationships("items", "id", "owners", "id"),
    ][:n_checks]
    expected_counts = {check.name: check.failures(stocked).count() for check in checks}
    separate_scans = []
    original_measured = Unique.measured
    monkeypatch.setattr(
        Unique,
        "measured",
        lambda check, tables: separate_scans.append(check)
        or original_measured(check, tables),
    )
    assert {
        name: failures
        for name, (failures, _) in get_check_results(stocked, *checks).items()
    } == expected_counts
    assert len(separate_scans) == n_own_scans


def test_limits_measures_and_thresholds(stocked):
    assert get_check_results(
        stocked,
        Unique("items", "id", alias="summed", measure="sum(n_records)", error_if="> 3"),
        Unique(
            "items",
            "id",
            alias="none_to_sum",
            measure="sum(n_records)",
            where="kind = 'a'",
        ),
        Relationships(
            "items",
            "owner",
            "owners",
            "id",
            alias="limited",
            limit=2,
            warn_if="> 2",
            error_if="> 2",
        ),
    ) == {"summed": (3, "warn"), "none_to_sum": (0, "pass"), "limited": (2, "pass")}
    assert not has_errors(stocked.read("check_results"))


@pytest.mark.parametrize("kept_as", ["table", "view"])
def test_stored_failures_contain_full_rows_and_overwrite_previous_run(stocked, kept_as):
    for condition in (None, "kind = 'y'"):
        get_check_results(
            stocked, NotNull("items", "id", where=condition, store_failures=kept_as)
        )
    assert to_multiset(stocked.read("not_null_items_id_failures")) == to_multiset(
        [(None, "y", 8)]
    )


def test_invalid_check_does_not_block_other_checks(stocked):
    assert get_check_results(
        stocked,
        NotNull("items", "misspelt"),
        NotNull("items", "kind"),
        Unique("absent", "id"),
    ) == {
        "not_null_items_misspelt": (None, "error"),
        "not_null_items_kind": (1, "error"),
        "unique_absent_id": (None, "error"),
    }


def test_freshness_status_reflects_source_age(spark):
    loads_df = make_df(
        spark,
        "source string, loaded timestamp_ntz",
        ("a", make_timestamp(9)),
        ("b", make_timestamp(7)),
        ("c", make_timestamp(1)),
        ("d", None),
    )
    freshness_df = with_freshness_status(
        freshness(loads_df, "loaded", make_timestamp(10), ["source"]),
        timedelta(days=1),
        timedelta(days=5),
    )
    assert dict(freshness_df.select("source", "status").collect()) == {
        "a": "pass",
        "b": "warn",
        "c": "error",
        "d": "error",
    }


@pytest.mark.parametrize(
    "declared, complaint",
    [
        ({"a": "bigint", "b": "string"}, "a is int but should be bigint"),
        ({"a": "int"}, "b is string but should be absent"),
        ({"a": "int", "b": "string", "c": "date"}, "c is absent but should be date"),
        ({"a": "int", "b": None}, "have no type"),
    ],
)
def test_contract_error_identifies_invalid_column(spark, declared, complaint):
    with pytest.raises(ContractError, match=complaint):
        enforce_contract(make_df(spark, "a int, b string"), declared)


def test_fixtures_fill_missing_columns_and_cast_to_schema(spark):
    schema = StructType.fromDDL("n int, day date, tags array<string>")
    df = create_fixture_df(
        spark,
        schema,
        [{"n": "3", "day": date(2025, 1, 2)}, {"n": "many", "tags": ["a"]}],
    )
    assert to_multiset(df) == to_multiset(
        [(3, date(2025, 1, 2), None), (None, None, ["a"])]
    )
    assert to_multiset(find_mismatches(df, [{"n": 3}, {"n": 4}])) == to_multiset(
        [(None, "actual", 1), (4, "expected", 1)]
    )
    with pytest.raises(ValueError, match="misspelt"):
        create_fixture_df(spark, schema, [{"misspelt": 1}])
