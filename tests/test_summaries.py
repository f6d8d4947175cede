import random
from collections import defaultdict
from dataclasses import replace

import pytest

from devigil.operators.summaries import IncrementalSummary
from devigil.storage.table import Table
from tests.support import to_multiset, make_df

SCHEMA = "key int, turn int, team string, points int"
TEAM_SUMMARY = IncrementalSummary(
    "teams",
    ["key"],
    ["turn"],
    ["team"],
    sums={"total": "points"},
    maxima={"best": "points"},
)


def compute_expected_summary(rows):
    points_by_team = defaultdict(list)
    for _, _, team, points in {
        row[0]: row for row in sorted(rows, key=lambda row: row[1])
    }.values():
        points_by_team[team].append(points)
    non_null_points = {
        team: [value for value in points if value is not None]
        for team, points in points_by_team.items()
    }
    return [
        (team, len(points_by_team[team]), sum(points), max(points, default=None))
        for team, points in non_null_points.items()
    ]


def test_out_of_order_refreshes_match_full_recomputation(spark, warehouse):
    rng = random.Random(5)
    versioned_rows = [
        (
            key,
            row_version,
            rng.choice([None, *"abcdefgh"]),
            rng.choice([None, *range(-5, 50)]),
        )
        for key in range(20)
        for row_version in range(6)
    ]
    processed_rows = []
    for batch_size in (25, 0, 25, 60):
        batch = rng.choices(versioned_rows, k=batch_size)
        processed_rows += batch
        TEAM_SUMMARY.refresh(warehouse, make_df(spark, SCHEMA, *batch))
        assert to_multiset(warehouse.read("teams")) == to_multiset(
            compute_expected_summary(processed_rows)
        )
    TEAM_SUMMARY.full_refresh(warehouse, make_df(spark, SCHEMA, *versioned_rows[:9]))
    assert to_multiset(warehouse.read("teams")) == to_multiset(
        compute_expected_summary(versioned_rows[:9])
    )


def test_ledger_compaction_removes_retracted_entries(spark, warehouse):
    for row_version in range(3):
        TEAM_SUMMARY.refresh(
            warehouse,
            make_df(
                spark,
                SCHEMA,
                *[(key, row_version, "a", row_version) for key in range(4)]
            ),
        )
    assert warehouse.read("teams_ledger").count() == 4 and to_multiset(
        warehouse.read("teams")
    ) == to_multiset([("a", 4, 8, 2)])


def test_retry_recovers_refresh_interrupted_between_writes(
    spark, warehouse, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    update_df = make_df(spark, SCHEMA, (1, 2, "b", 3))
    TEAM_SUMMARY.refresh(
        warehouse, make_df(spark, SCHEMA, (1, 1, "a", 9), (2, 1, "a", 4))
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "rewrite", raise_interrupted)
        TEAM_SUMMARY.refresh(warehouse, update_df)
    TEAM_SUMMARY.refresh(warehouse, update_df)
    assert to_multiset(warehouse.read("teams")) == to_multiset(
        [("a", 1, 4, 4), ("b", 1, 3, 3)]
    )


@pytest.mark.parametrize(
    "policy, expected", [("apply", ("a", 2, 14, 4)), ("continue", ("a", 2, 7, 4))]
)
def test_definition_change_is_applied_or_ignored_per_policy(
    spark, warehouse, policy, expected
):
    TEAM_SUMMARY.refresh(warehouse, make_df(spark, SCHEMA, (1, 1, "a", 3)))
    doubled_summary = replace(
        TEAM_SUMMARY, sums={"total": "points * 2"}, on_definition_change=policy
    )
    doubled_summary.refresh(warehouse, make_df(spark, SCHEMA, (2, 1, "a", 4)))
    assert to_multiset(warehouse.read("teams")) == to_multiset([expected])


def test_definition_change_raises_with_fail_policy(spark, warehouse):
    df = make_df(spark, SCHEMA, (1, 1, "a", 3))
    TEAM_SUMMARY.refresh(warehouse, df)
    with pytest.raises(ValueError, match="other groups or measures"):
        replace(TEAM_SUMMARY, groups=["points"], on_definition_change="fail").refresh(
            warehouse, df
        )
