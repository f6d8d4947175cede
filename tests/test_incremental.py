from datetime import date
from itertools import permutations

import pytest

from devigil.operators.incremental import (
    Append,
    DeleteInsert,
    InsertOverwrite,
    KeepLatest,
    Merge,
    high_water_mark,
    replace_days,
    filter_since_high_water_mark,
    write_incremental,
)
from devigil.operators.schema_drift import SchemaDriftError, build_drift_report
from tests.support import make_timestamp, to_multiset, make_df, settings

SCHEMA = "key int, text string, turn int"
KEPT = (1, "kept", 5)
MATCHED = (2, "old", 5)
KEYLESS = (None, "old", 5)
STALE = (2, "stale", 1)
LATEST = (2, None, 2)
NEW = (3, "new", 1)
NEW_KEYLESS = (None, "new", 1)


@pytest.fixture
def batch(spark):
    return make_df(spark, SCHEMA, STALE, LATEST, NEW, NEW_KEYLESS)


@pytest.fixture
def target(spark, table):
    table.replace(make_df(spark, SCHEMA, KEPT, MATCHED, KEYLESS).repartition(3))
    return table


@pytest.mark.parametrize(
    "strategy, expected",
    [
        (Append(), [KEPT, MATCHED, KEYLESS, STALE, LATEST, NEW, NEW_KEYLESS]),
        (Merge(["key"], ["turn"]), [KEPT, LATEST, KEYLESS, NEW, NEW_KEYLESS]),
        (Merge(["key"], ["turn"], null_safe=True), [KEPT, LATEST, NEW, NEW_KEYLESS]),
        (KeepLatest(["key"], ["turn"]), [KEPT, MATCHED, KEYLESS, NEW]),
        (
            Merge(["key"], ["turn"], update_columns=["TURN"]),
            [KEPT, (2, "old", 2), KEYLESS, NEW, NEW_KEYLESS],
        ),
        (
            Merge(["key"], ["turn"], exclude_columns=["Text"]),
            [KEPT, (2, "old", 2), KEYLESS, NEW, NEW_KEYLESS],
        ),
        (
            Merge(["key"], ["turn"], predicate="turn > 5"),
            [KEPT, MATCHED, LATEST, KEYLESS, NEW, NEW_KEYLESS],
        ),
        (DeleteInsert(["key"]), [KEPT, KEYLESS, STALE, LATEST, NEW, NEW_KEYLESS]),
        (
            DeleteInsert(["key"], "turn > 5"),
            [KEPT, MATCHED, KEYLESS, STALE, LATEST, NEW, NEW_KEYLESS],
        ),
        (InsertOverwrite("key > 1"), [KEPT, KEYLESS, STALE, LATEST, NEW, NEW_KEYLESS]),
        (InsertOverwrite(), [STALE, LATEST, NEW, NEW_KEYLESS]),
        (
            InsertOverwrite(columns=["turn"]),
            [(None, None, turn) for turn in (1, 2, 1, 1)],
        ),
    ],
)
def test_applies_strategy_to_existing_table(target, batch, strategy, expected):
    write_incremental(target, batch, strategy)
    assert to_multiset(target.read()) == to_multiset(expected)


@pytest.mark.parametrize("strategy", [Merge(["key"], ["turn"]), DeleteInsert(["key"])])
def test_write_with_non_null_keys_is_idempotent(target, batch, strategy):
    write_incremental(target, batch.dropna(subset="key"), strategy)
    first_run_df = target.read()
    write_incremental(target, batch.dropna(subset="key"), strategy)
    assert to_multiset(target.read()) == to_multiset(first_run_df)


def test_keep_latest_is_order_independent_and_prefers_batch_on_tie(spark):
    strategy = KeepLatest(["key"], ["turn"])
    for order in permutations([MATCHED, STALE, LATEST]):
        result_df = make_df(spark, SCHEMA)
        for row in order:
            result_df = strategy.apply(result_df, make_df(spark, SCHEMA, row))
        assert to_multiset(result_df) == to_multiset([MATCHED])
    assert to_multiset(
        strategy.apply(result_df, make_df(spark, SCHEMA, (2, "tied", 5)))
    ) == to_multiset([(2, "tied", 5)])


def test_merge_with_duplicate_source_keys_fails_and_leaves_table_unchanged(
    target, batch
):
    with pytest.raises(Exception, match="several rows for the key"):
        write_incremental(target, batch, Merge(["key"]))
    assert to_multiset(target.read()) == to_multiset([KEPT, MATCHED, KEYLESS])


def test_rejects_invalid_merge_options(batch):
    with pytest.raises(ValueError, match="not both"):
        Merge(["key"], update_columns=["text"], exclude_columns=["turn"])
    with pytest.raises(ValueError, match="misspelt"):
        Merge(["key"], update_columns=["misspelt"]).apply(batch, batch)


def test_batch_rewrites_only_affected_files_of_clustered_table(spark, table):
    def make_batch_df(start, version):
        return spark.range(start, 1000).selectExpr(
            "xxhash64(id) AS key", "id div 10 AS day", f"{version} AS turn"
        )

    strategy = KeepLatest(["key"], ["turn"])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_incremental(
            table, make_batch_df(0, version=1), strategy, cluster_by=["day"]
        )
    files_before = set(table.read().inputFiles())
    write_incremental(
        table, make_batch_df(950, version=2), strategy, cluster_by=["day"]
    )
    assert (
        len(files_before) > 2
        and len(files_before - set(table.read().inputFiles())) == 1
    )
    assert to_multiset(table.read().groupBy("turn").count()) == to_multiset(
        [(1, 950), (2, 50)]
    )


def test_full_refresh_discards_existing_rows(target, batch):
    write_incremental(target, batch, Merge(["key"], ["turn"]), full_refresh=True)
    assert to_multiset(target.read()) == to_multiset([LATEST, NEW, NEW_KEYLESS])


@pytest.mark.parametrize("days_per_commit", [None, 1, 2])
def test_replace_days_overwrites_whole_days_regardless_of_batch_size(
    spark, table, days_per_commit
):
    def make_rows(origin, *days):
        return [(day and date(2025, 1, day), origin) for day in days]

    table.replace(
        make_df(
            spark, "day date, origin string", *make_rows("old", None, 1, 2, 3, 4, 5)
        )
    )
    source_df = make_df(
        spark, "day date, origin string", *make_rows("new", None, 1, 2, 2, 4, 5)
    )
    replace_days(table, source_df, "day", date(2025, 1, 2), date(2025, 1, 3))
    replace_days(
        table, source_df, "day", date(2025, 1, 2), date(2025, 1, 5), days_per_commit
    )
    assert to_multiset(table.read()) == to_multiset(
        make_rows("old", None, 1, 5) + make_rows("new", 2, 2, 4)
    )


def test_high_water_mark_filter_is_inclusive_and_skipped_for_empty_target(spark):
    source_df = make_df(
        spark,
        "loaded_at timestamp_ntz",
        (make_timestamp(1),),
        (make_timestamp(2),),
        (make_timestamp(3),),
    )
    target_df = make_df(
        spark, "loaded_at timestamp_ntz", (make_timestamp(1),), (make_timestamp(2),)
    )
    assert to_multiset(
        filter_since_high_water_mark(source_df, target_df, "loaded_at")
    ) == to_multiset([(make_timestamp(2),), (make_timestamp(3),)])
    assert (
        filter_since_high_water_mark(source_df, target_df.limit(0), "loaded_at").count()
        == 3
    )


@pytest.mark.parametrize("earlier_mark", [None, "9", "10", "11", "of another type"])
def test_high_water_mark_is_independent_of_previous_value(spark, earlier_mark):
    target_df = make_df(spark, "turn int", (9,), (None,), (10,))
    assert high_water_mark(target_df, "turn", earlier_mark) == "10"
    assert high_water_mark(target_df.limit(0), "turn", earlier_mark) is None


@pytest.fixture
def drifted(spark):
    return make_df(spark, "KEY int, turn bigint, note string", (2, 2**40, "added"))


@pytest.mark.parametrize(
    "policy, expected",
    [
        (
            "append_new_columns",
            [(*KEPT, None), (2, "old", 2**40, "added"), (*KEYLESS, None)],
        ),
        ("sync_all_columns", [(1, 5, None), (2, 2**40, "added"), (None, 5, None)]),
    ],
)
def test_schema_evolution_policies_update_target_schema(
    target, drifted, policy, expected
):
    write_incremental(target, drifted, Merge(["key"]), policy)
    assert to_multiset(target.read()) == to_multiset(expected)


@pytest.mark.parametrize("policy", ["ignore", "no such policy"])
def test_ignoring_drift_drops_new_columns_and_widens_types(spark, target, policy):
    widened_df = make_df(
        spark,
        "key int, text string, turn bigint, note string",
        (2, "new", 2**40, "dropped"),
    )
    write_incremental(target, widened_df, Merge(["key"]), policy)
    assert to_multiset(target.read()) == to_multiset([KEPT, (2, "new", 2**40), KEYLESS])


@pytest.mark.parametrize(
    "policy, reasons", [("ignore", ["text"]), ("fail", ["note", "text", "turn"])]
)
def test_schema_drift_error_leaves_table_unchanged(target, drifted, policy, reasons):
    version_before = target.version()
    with pytest.raises(SchemaDriftError) as exc_info:
        write_incremental(target, drifted, Merge(["key"]), policy)
    assert [column.column_name for column in exc_info.value.differences] == reasons
    assert target.version() == version_before


def test_merge_can_order_by_source_only_column(spark, target):
    sequenced_df = make_df(
        spark, f"{SCHEMA}, arrival int", (*LATEST, 1), (*STALE, 2), (*NEW_KEYLESS, 3)
    )
    write_incremental(target, sequenced_df, Merge(["key"], ["arrival"]))
    assert to_multiset(target.read()) == to_multiset(
        [KEPT, STALE, KEYLESS, NEW_KEYLESS]
    )


def test_re_adding_dropped_column_does_not_restore_old_values(spark, target, drifted):
    write_incremental(target, drifted, Merge(["key"]), "sync_all_columns")
    write_incremental(
        target, make_df(spark, SCHEMA, NEW), Append(), "append_new_columns"
    )
    assert to_multiset(target.read().select("text").dropna()) == to_multiset([("new",)])


def test_equal_schemas_have_no_drift(batch):
    assert build_drift_report(batch, batch.select("turn", "text", "key")).count() == 0
