"""Audits that show maintainers how the hand-written rules perform on real reports."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    split,
    struct,
    trim,
    upper,
    when,
)

from devigil.models.categories import ProblemRules
from devigil.models.names import NAME_KINDS, NameRules
from devigil.models.problems import (
    TRACK_COLUMNS,
    unpivot_problem_sides,
    explode_problem_terms,
    filter_serious_events,
)
from devigil.models.reports import (
    REPORT_KEY,
    current,
    get_first_device_field,
    get_first_patient_problems,
)
from devigil.models.staging import flatten
from devigil.operators.components import connected_components
from devigil.operators.frames import create_literal_df
from devigil.operators.joins import prepare_lookup
from devigil.operators.near_matches import find_one_edit_edges
from devigil.storage.scratch import materialize

# Short names cause false matches: a single edit can produce another company's name.
MIN_FUZZY_MATCH_LENGTH = 6


def audit_name_standardization(
    raw: DataFrame, name_rules: NameRules, kind: Literal["brand", "manufacturer"]
) -> DataFrame:
    """Return each raw brand or manufacturer name with its standardized name, applied rule and row count."""
    name_counts = (
        flatten(raw)
        .groupBy(col(f"raw_{kind}_name").alias("raw_name"))
        .agg(count("*").alias("n_rows"))
    )
    rule_input = name_counts.withColumns(
        {f"raw_{name_kind}_name": col("raw_name") for name_kind in NAME_KINDS}
    )
    standardized = name_rules.with_rule_ids(name_rules.with_names(rule_input))
    return standardized.select(
        "raw_name", f"{kind}_name", col(f"{kind}_rule_id").alias("rule_id"), "n_rows"
    )


def cluster_manufacturer_spellings(raw: DataFrame) -> DataFrame:
    """Cluster manufacturer spellings transitively at edit distance 1, naming each cluster by its most frequent one.

    Spellings are normalized by keeping only ASCII letters and digits and converting to uppercase.
    """
    name_counts = raw.groupBy(
        get_first_device_field("manufacturer_d_name").alias("name")
    ).count()
    spelling = upper(regexp_replace("name", "[^A-Za-z0-9]+", "")).alias("spelling")
    spelling_counts = name_counts.groupBy(spelling).agg(F.sum("count").alias("n_rows"))
    spellings = materialize(
        spelling_counts.withColumn("node", monotonically_increasing_id())
    ).where("spelling != ''")

    edges = find_one_edit_edges(
        spellings.where(length("spelling") >= MIN_FUZZY_MATCH_LENGTH),
        "node",
        "spelling",
    )
    members = spellings.join(connected_components(edges), "node", "left").select(
        "spelling", "n_rows", coalesce("component", "node").alias("cluster")
    )
    most_frequent_spelling = F.min(struct(-col("n_rows"), "spelling"))["spelling"]
    clusters = members.groupBy("cluster").agg(
        most_frequent_spelling.alias("cluster_name"), count("*").alias("cluster_size")
    )
    return members.join(prepare_lookup(clusters), "cluster").drop("cluster")


def compute_rule_coverage(raw: DataFrame, rules: ProblemRules) -> DataFrame:
    """For each rule, count matched terms, terms where it is the first match, and events with such a first match.

    A rule with no matches is unused; one that matches but is never the first match is shadowed by earlier rules.
    """
    terms = explode_problem_terms(
        current(flatten(raw)).withColumnRenamed(REPORT_KEY, "event_key")
    )
    matches = terms.select(
        "event_key", posexplode(rules.matching_rules()).alias("place", "rule_id")
    )
    event_matches = matches.groupBy("event_key", "rule_id").agg(
        count("*").alias("n_matched"), count_if(col("place") == 0).alias("n_decided")
    )
    rule_counts = event_matches.groupBy("rule_id").agg(
        F.sum("n_matched").alias("n_matched"),
        F.sum("n_decided").alias("n_decided"),
        count_if(col("n_decided") > 0).alias("n_events"),
    )
    rule_rows = [(rule.rule_id, rule.category) for rule in rules.rules]
    all_rules = create_literal_df(
        raw.sparkSession, rule_rows, "rule_id bigint, category string"
    )
    return all_rules.join(rule_counts, "rule_id", "left").fillna(0)


def find_root_causes_changed_by_splitting(
    raw: DataFrame, rules: ProblemRules
) -> DataFrame:
    """Find the events and sides whose root cause would change if items were not split on commas."""
    reports = current(
        raw,
        "event_type",
        get_first_patient_problems().alias("patient_problems"),
        "product_problems",
    )
    problem_lists = unpivot_problem_sides(
        filter_serious_events(reports).withColumnRenamed(REPORT_KEY, "event_key")
    )
    items = problem_lists.where(array_join("problems", "").contains(",")).withColumn(
        "item", explode("problems")
    )

    # Position 0 holds the unsplit item; later positions hold its comma-separated parts.
    item = coalesce("item", lit(""))
    position = col("place")
    variants = posexplode(concat(array(item), split(item, ","))).alias(
        "place", "problem"
    )
    terms = items.select("event_key", *TRACK_COLUMNS, variants).withColumn(
        "problem", trim("problem")
    )
    root_causes = (
        terms.withColumn("rank", rules.rank())
        .groupBy("event_key", "side", "event_type")
        .agg(
            rules.category(F.min(when(position > 0, col("rank")))).alias(
                "split_category"
            ),
            rules.category(F.min(when(position == 0, col("rank")))).alias(
                "whole_category"
            ),
        )
    )
    return root_causes.where("split_category != whole_category")
