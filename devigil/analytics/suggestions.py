"""Suggest a category for problem terms that no rule matches, as a starting point for new rules.

Terms matched by a rule serve as labeled examples for their side, across both deaths and injuries. Each term
has two kinds of features: character 4-grams (`wording`) and the categories of other terms that co-occur in
the same reports (`company`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_remove,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    struct,
    when,
    zip_with,
)

from devigil.functions.text import split_items
from devigil.models.categories import SIDES, ProblemRules
from devigil.models.problems import (
    PROBLEM_LIST_COLUMNS,
    TRACK_COLUMNS,
    filter_serious_events,
)
from devigil.operators.joins import prepare_lookup
from devigil.operators.ranking import get_top_n_per_group
from devigil.storage.scratch import materialize

_TERM_KEYS = [*TRACK_COLUMNS, "problem"]
_FEATURE_KEYS = ["side", "kind", "feature"]


def suggest_categories(
    events: DataFrame, rules: ProblemRules, ngram_weight: float = 0.7
) -> DataFrame:
    """Return each unmatched term in the death and injury tracks with its `n_events` and top-scoring category.

    Each of a term's features votes for the categories whose examples share it. `wording_score` (n-grams) and
    `company_score` (co-occurrence) are the top category's vote shares, from 0 to 1; `score` is their weighted mean.
    Variants of matched terms score about 0.4 or higher; much lower scores are unreliable. A term that shares no
    features with any example gets a null category. `events` must have one row per report.
    """
    features = _extract_term_features(_count_category_cooccurrences(events, rules))
    votes = prepare_lookup(
        _compute_feature_votes(features.where(isnotnull("category")))
    )
    unmatched = features.where(isnull("category")).join(votes, _FEATURE_KEYS, "left")

    def compute_vote_share(kind: str) -> Column:
        weighted_votes = F.sum(when(col("kind") == kind, col("weight") * col("vote")))
        return F.round(coalesce(weighted_votes, lit(0.0)), 6).alias(f"{kind}_score")

    score = ngram_weight * col("wording_score") + (1 - ngram_weight) * col(
        "company_score"
    )
    candidates = (
        unmatched.groupBy(*_TERM_KEYS, "n_events", "suggested_category")
        .agg(compute_vote_share("wording"), compute_vote_share("company"))
        .withColumn("score", F.round(score, 6))
    )
    highest_score_first = [desc("score"), asc_nulls_last("suggested_category")]
    return get_top_n_per_group(
        candidates, _TERM_KEYS, highest_score_first, 1, "_place"
    ).drop("_place")


def _count_category_cooccurrences(events: DataFrame, rules: ProblemRules) -> DataFrame:
    """Return each distinct term with its `category` (null if unmatched), `n_events` and category co-occurrence counts.

    Co-occurrence uses each report's set of categories, so the cost scales with terms rather than term pairs. The set is
    computed within the report's row, so a task holds counts per distinct term, never the terms of all its reports.
    """
    all_labels = array_compact(
        zip_with("terms.side", "terms.category", _format_category_label)
    )

    def occurs_once(label: Column) -> Column:
        return array_size(array_remove("listed", label)) == array_size("listed") - 1

    reports = _categorize_event_terms(filter_serious_events(events), rules).withColumn(
        "listed", all_labels
    )
    distinct_labels = array_distinct("listed")
    labeled_reports = reports.withColumns(
        {"labels": distinct_labels, "lone": F.filter(distinct_labels, occurs_once)}
    )
    # Use inline_outer so Spark does not infer a filter that would evaluate the rules twice.
    terms = labeled_reports.select(
        "event_type", "labels", "lone", inline_outer("terms")
    ).where(isnotnull("problem"))
    label = _format_category_label(col("side"), col("category"))
    other_labels = array_except(
        "labels", array(when(array_contains("lone", label), label))
    )
    # Append a null sentinel that occurs once per term and report, so its count is the term's event count.
    cooccurrences = terms.withColumn("others", other_labels).withColumn(
        "companion", explode(array_append("others", None))
    )
    counts = cooccurrences.groupBy(*_TERM_KEYS, "category", "companion").count()
    cooccurrence_list = collect_list(
        when(isnotnull("companion"), struct("companion", "count"))
    )
    return materialize(
        counts.groupBy(*_TERM_KEYS, "category").agg(
            F.max("count").alias("n_events"), cooccurrence_list.alias("company")
        )
    )


def _categorize_event_terms(events: DataFrame, rules: ProblemRules) -> DataFrame:
    """Return each event's type and distinct, non-empty `terms` as an array of (`side`, `problem`, `category`)."""

    def categorize_side(side: str, name: str) -> Column:
        def build_term_struct(problem: Column, category: Column) -> Column:
            return struct(
                lit(side).alias("side"),
                problem.alias("problem"),
                category.alias("category"),
            )

        return zip_with(name, rules.ruled_categories(name, side), build_term_struct)

    distinct_terms = {
        name: array_except(split_items(coalesce(name, lit(""))), array(lit("")))
        for name in PROBLEM_LIST_COLUMNS
    }
    return events.withColumns(distinct_terms).select(
        "event_type",
        concat(*map(categorize_side, SIDES, PROBLEM_LIST_COLUMNS)).alias("terms"),
    )


def _format_category_label(side: Column, category: Column) -> Column:
    return concat(side, lit(": "), category)


def _extract_term_features(terms: DataFrame) -> DataFrame:
    """Return one row per term, feature `kind` and `feature`. Weights sum to 1 for each term and kind."""
    padded = concat(lit(" "), lower("problem"), lit("  "))
    ngrams = array_distinct(regexp_extract_all(padded, lit("(?s)(?=(.{4}))")))
    term_columns = [*_TERM_KEYS, "category", "n_events"]
    ngram_features = terms.withColumn("runs", ngrams).select(
        *term_columns,
        lit("wording").alias("kind"),
        explode("runs").alias("feature"),
        (1 / array_size("runs")).alias("weight"),
    )
    n_cooccurrences = aggregate(
        "company.count", lit(0).cast("bigint"), lambda total, count: total + count
    )
    cooccurrence_features = terms.select(
        *term_columns, n_cooccurrences.alias("n_meetings"), inline("company")
    ).selectExpr(
        *term_columns,
        "'company' AS kind",
        "companion AS feature",
        "count / n_meetings AS weight",
    )
    return ngram_features.unionByName(cooccurrence_features)


def _compute_feature_votes(examples: DataFrame) -> DataFrame:
    """Split each feature's `vote` across categories in proportion to its mean weight in their examples.

    Using the mean instead of the sum avoids a bias toward categories with many terms.
    """
    category_sizes = examples.groupBy("side", "category").agg(
        F.sum("weight").alias("size")
    )
    weights = examples.groupBy(*_FEATURE_KEYS, "category").agg(
        F.sum("weight").alias("weight")
    )
    mean_weight = col("weight") / col("size")
    vote = mean_weight / F.sum(mean_weight).over(Window.partitionBy(*_FEATURE_KEYS))
    weights_with_sizes = weights.join(
        prepare_lookup(category_sizes), ["side", "category"]
    )
    return weights_with_sizes.select(
        *_FEATURE_KEYS, col("category").alias("suggested_category"), vote.alias("vote")
    )
