"""Test that approximate aggregations and model predictions meet their stated accuracy."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from devigil.analytics.suggestions import suggest_categories
from devigil.analytics.triage import LABELS, triage_reports
from devigil.models.categories import ProblemRule, ProblemRules
from devigil.models.staging import get_current_events
from devigil.queries.quality import (
    approx_distinct_overview,
    approx_load_delay_quantiles,
)
from devigil.queries.reports import predict_event_type
from devigil.queries.rules import suggest_problem_categories
from devigil.queries.statements import prepend_shared_definitions
from tests.support import (
    make_timestamp,
    to_multiset,
    make_raw_df,
    report,
    run_duckdb_sql,
)


@pytest.fixture(params=["larger_tables", "awkward_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def exact(folder, sql):
    return list(
        to_multiset(run_duckdb_sql(folder, prepend_shared_definitions(sql))).elements()
    )


def test_distinct_counts_are_within_five_percent(spark, folder):
    sql = """
        SELECT coalesce(month, 'all'), count(*), count(DISTINCT mdr_report_key), count(DISTINCT listing_id)
        FROM (SELECT *, strftime(loaded_at, '%Y-%m') AS month FROM raw_reports) GROUP BY ROLLUP (month)
    """
    estimates = sorted(approx_distinct_overview(spark, folder).collect())
    for estimate, expected in zip(estimates, sorted(exact(folder, sql)), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_delay_quantile_rank_error_is_within_one_percent(spark, folder):
    sql = "SELECT product_code, list(loaded_at::DATE - day) FROM current_reports WHERE day IS NOT NULL GROUP BY ALL"
    delays = dict(exact(folder, sql))
    estimates = approx_load_delay_quantiles(spark, folder).collect()
    assert len(estimates) == len(delays)
    for code, n_events, *quantiles in estimates:
        assert n_events == len(delays[code]) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, days in enumerate(sorted(delays[code]), start=1)
                if days == estimate
            ]
            assert (
                min(abs(rank - probability * n_events) for rank in ranks)
                <= 0.01 * n_events + 1
            )


@pytest.mark.parametrize("tables", ["sample_tables", "larger_tables"])
def test_triage_beats_majority_class_baseline_on_holdout_reports(
    spark, request, tables
):
    predictions = predict_event_type(spark, request.getfixturevalue(tables)).collect()
    labeled = [row for row in predictions if row.reported_type in LABELS]
    ((_, n_majority),) = Counter(row.reported_type for row in labeled).most_common(1)
    n_correct = sum(row.predicted_type == row.reported_type for row in labeled)
    assert (n_correct - n_majority) / len(labeled) >= 0.15


def test_triage_scores_every_report_outside_training_set(spark, awkward_tables):
    sql = f"""
        SELECT mdr_report_key, event_type FROM current_reports
        WHERE NOT coalesce(event_type IN {LABELS} AND loaded_at < '2025-07-01', false)
    """
    predictions = predict_event_type(spark, awkward_tables).collect()
    assert to_multiset([row[:2] for row in predictions]) == to_multiset(
        exact(awkward_tables, sql)
    )
    assert all(
        row.predicted_type in LABELS and 0 <= row.confidence <= 1 for row in predictions
    )


def test_triage_predicts_from_full_narrative_and_ignores_reported_type(spark):
    narratives = {"Death": "never woke", "Malfunction": "screen dark"}
    training_reports = [
        report(f"{label}{n}", label, event_text=text)
        for label, text in narratives.items()
        for n in range(20)
    ]
    mislabeled = report(
        "late",
        "Death",
        event_text="filler " * 20_000 + "Screen: DARK.",
        loaded_at=make_timestamp(20),
    )
    predictions_df = triage_reports(
        make_raw_df(spark, *training_reports, mislabeled),
        trained_before=make_timestamp(15),
    )
    assert to_multiset(predictions_df.drop("confidence")) == to_multiset(
        [("late", "Death", "Malfunction")]
    )


def test_suggestions_have_one_row_per_unmatched_term(spark, folder):
    sql = """
        SELECT event_type, side, problem, count(DISTINCT event_key)
        FROM terms ANTI JOIN rule_matches USING (event_type, side, problem)
        WHERE event_type IN ('Death', 'Injury') AND problem != '' GROUP BY ALL
    """
    suggestions_df = suggest_problem_categories(spark, folder)
    assert to_multiset(
        suggestions_df.select("event_type", "side", "problem", "n_events")
    ) == to_multiset(exact(folder, sql))
    assert suggestions_df.where(~col("score").between(0, 1)).isEmpty()


def test_suggests_correct_categories_for_held_out_terms(spark):
    terms_by_category = {
        "Leaks": ["Seam Leak", "Slow Leak"],
        "Power": ["Battery Flat", "Battery Hot"],
        "Cracks": ["Frame Crack"],
    }
    lexical_matches = {
        "leaking seal": "Leaks",
        "SWOLLEN BATTERY": "Power",
        "Cracked Lid": "Cracks",
    }
    cooccurrence_matches = {"Wyz": "Leaks", "Qux": "Power"}
    rng = random.Random(4)
    problem_lists = [
        rng.sample(terms, len(terms)) for terms in terms_by_category.values()
    ] + [[term] for term in (*lexical_matches, "Vjj")]
    problem_lists += [
        [term, rng.choice(terms_by_category[category])]
        for term, category in cooccurrence_matches.items()
    ]
    raw_df = make_raw_df(
        spark,
        *[
            report(str(key), product_problems=problems)
            for key, problems in enumerate(problem_lists * 5)
        ],
    )
    entries = [
        (term, category)
        for category, terms in terms_by_category.items()
        for term in terms
    ]
    rules = ProblemRules(
        ProblemRule(index, "product", "Injury", *entry, 1)
        for index, entry in enumerate(entries)
    )

    suggestions_df = suggest_categories(get_current_events(raw_df), rules).select(
        "problem", "suggested_category"
    )
    assert dict(suggestions_df.collect()) == {
        **lexical_matches,
        **cooccurrence_matches,
        "Vjj": None,
    }


def test_category_cooccurrence_excludes_self_matches(spark):
    categories = {"Leak%": "Leaks", "Flat": "Power"}
    rules = ProblemRules(
        ProblemRule(1, "product", "Injury", *entry, 1) for entry in categories.items()
    )
    problem_lists = [
        ["Leak A", "Leak B"],
        ["Flat", " Flat"],
        ["Wyz", "Leak A", "Wyz"],
        ["Qux, Flat", None],
        [],
        None,
    ]
    raw_df = make_raw_df(
        spark,
        *[
            report(str(key), product_problems=problems)
            for key, problems in enumerate(problem_lists)
        ],
    )
    suggestions_df = suggest_categories(get_current_events(raw_df), rules).select(
        "problem", "n_events", "suggested_category"
    )
    assert to_multiset(suggestions_df) == to_multiset(
        [("Wyz", 1, "Leaks"), ("Qux", 1, None)]
    )
