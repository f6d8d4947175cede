import random
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from devigil.functions.dates import literal
from devigil.operators.snapshots import HistoryColumns, Snapshot
from tests.support import make_timestamp, to_multiset, make_df

EXTRACT_SCHEMA = "run timestamp_ntz, key int, state string, stamp timestamp_ntz"
RUN_TIMESTAMPS = [make_timestamp(1, month) for month in range(2, 8)]
BY_STATE = Snapshot(["key"], check_columns=["state"])
BY_STAMP = Snapshot(["key"], updated_at="stamp")


def make_random_extracts():
    rng = random.Random(3)
    return [
        (
            run_at,
            key,
            rng.choice(["a", "a", "b", None]),
            make_timestamp(rng.choice([10, 20]), rng.randint(1, run_at.month - 1)),
        )
        for run_at in RUN_TIMESTAMPS
        for key in range(150)
        if rng.random() < 0.7
    ]


def compute_expected_history(extracts, snapshot):
    """Build the SCD Type 2 history per run and key, as rows of [key, state, valid_from, valid_to, is_deleted]."""
    history, latest_by_key = [], {}

    def open_version(key, state, effective_at, is_deleted=False):
        if key in latest_by_key and latest_by_key[key][3] is None:
            latest_by_key[key][3] = effective_at
        latest_by_key[key] = [key, state, effective_at, None, is_deleted]
        history.append(latest_by_key[key])

    for run_at in RUN_TIMESTAMPS:
        source_by_key = {
            key: (state, updated_at)
            for row_run_at, key, state, updated_at in extracts
            if row_run_at == run_at
        }
        for key, (state, updated_at) in source_by_key.items():
            effective_at = updated_at if snapshot.updated_at else run_at
            if key not in latest_by_key:
                open_version(key, state, effective_at)
                continue
            _, old_state, valid_from, valid_to, is_deleted = latest_by_key[key]
            if valid_to or is_deleted:
                open_version(
                    key,
                    state,
                    effective_at if effective_at > (valid_to or valid_from) else run_at,
                )
            elif updated_at > valid_from if snapshot.updated_at else state != old_state:
                open_version(key, state, effective_at)
        for key, state, _, valid_to, is_deleted in list(latest_by_key.values()):
            if key in source_by_key or valid_to or is_deleted:
                continue
            if snapshot.hard_deletes == "invalidate":
                latest_by_key[key][3] = run_at
            elif snapshot.hard_deletes == "new_record":
                open_version(key, state, run_at, is_deleted=True)
    return history


@pytest.mark.parametrize("runs_per_pass", [1, 4, 100])
@pytest.mark.parametrize("hard_deletes", ["ignore", "invalidate", "new_record"])
@pytest.mark.parametrize("snapshot", [BY_STATE, BY_STAMP], ids=["check", "timestamp"])
def test_history_matches_reference_implementation(
    spark, table, snapshot, hard_deletes, runs_per_pass
):
    snapshot = replace(snapshot, hard_deletes=hard_deletes)
    extracts = make_random_extracts()
    snapshot.catch_up(
        table,
        make_df(spark, EXTRACT_SCHEMA, *extracts, *extracts[::7]),
        "run",
        runs_per_pass,
    )
    history_df = table.read()
    is_deleted = col("is_deleted") if hard_deletes == "new_record" else lit(False)
    expected = compute_expected_history(extracts, snapshot)
    assert to_multiset(
        history_df.select("key", "state", "valid_from", "valid_to", is_deleted)
    ) == to_multiset(expected)
    assert history_df.select("scd_id").distinct().count() == len(expected)


def extract(spark, *rows):
    return make_df(spark, "key int, state string", *rows)


def test_replaying_latest_run_is_idempotent(spark, table):
    snapshot = replace(BY_STATE, hard_deletes="new_record")
    latest_df = extract(spark, (1, "b"))
    snapshot.run(table, extract(spark, (1, "a"), (2, "a")), make_timestamp(1))
    snapshot.run(table, latest_df, make_timestamp(2))
    version_before = table.version()
    snapshot.run(table, latest_df, make_timestamp(2))
    snapshot.catch_up(
        table, latest_df.withColumn("run", literal(make_timestamp(2))), "run"
    )
    assert table.version() == version_before
    assert to_multiset(
        snapshot.apply(table.read(), latest_df, make_timestamp(3))
    ) == to_multiset(table.read())


def test_empty_extract_invalidates_all_current_versions(spark, table):
    snapshot = replace(BY_STATE, hard_deletes="invalidate")
    snapshot.run(table, extract(spark, (1, "a")), make_timestamp(1))
    snapshot.run(table, extract(spark), make_timestamp(2))
    assert to_multiset(table.read().select("key", "valid_to")) == to_multiset(
        [(1, make_timestamp(2))]
    )


def test_supports_custom_column_names_and_adding_end_date_sentinel_later(spark, table):
    end_date_sentinel = datetime(2199, 12, 31)
    base_snapshot = replace(
        BY_STATE, names=HistoryColumns(valid_from="since", valid_to="until")
    )
    base_snapshot.run(table, extract(spark, (1, "a")), make_timestamp(1))
    for day, state in ((2, "b"), (3, "c")):
        replace(base_snapshot, open_marker=end_date_sentinel).run(
            table, extract(spark, (1, state)), make_timestamp(day)
        )
    expected = [
        ("a", make_timestamp(1), make_timestamp(2)),
        ("b", make_timestamp(2), make_timestamp(3)),
        ("c", make_timestamp(3), end_date_sentinel),
    ]
    assert to_multiset(table.read().select("state", "since", "until")) == to_multiset(
        expected
    )


def test_composite_keys_allow_nulls(spark, table):
    snapshot = Snapshot(["key", "part"], check_columns="all")
    for day, state in ((1, "a"), (2, "a"), (3, "b")):
        snapshot.run(
            table,
            make_df(
                spark, "key int, part int, state string", (1, None, state), (1, 2, "z")
            ),
            make_timestamp(day),
        )
    expected = [(None, "a", make_timestamp(3)), (None, "b", None), (2, "z", None)]
    assert to_multiset(table.read().select("part", "state", "valid_to")) == to_multiset(
        expected
    )


def test_conflicting_rows_for_one_key_fail_the_run(spark, table):
    with pytest.raises(Exception, match="different rows for the key"):
        BY_STATE.run(table, extract(spark, (1, "a"), (1, "b")), make_timestamp(1))
    assert not table.exists()


@pytest.mark.parametrize(
    "options",
    [{}, {"check_columns": "state"}, {"updated_at": "stamp", "hard_deletes": "drop"}],
)
def test_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        Snapshot(["key"], **options)
