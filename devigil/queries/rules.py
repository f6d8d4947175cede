"""Audit queries for maintaining the name and category rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from devigil.analytics import rule_audits
from devigil.analytics.suggestions import suggest_categories
from devigil.queries.inputs import InputTables


def clean_brand_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each brand spelling with its standardized name and the rule applied."""
    inputs = InputTables(spark, folder)
    return rule_audits.audit_name_standardization(
        inputs.raw(), inputs.name_rules(), "brand"
    )


def clean_manufacturer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each manufacturer spelling with its standardized name and the rule applied."""
    inputs = InputTables(spark, folder)
    return rule_audits.audit_name_standardization(
        inputs.raw(), inputs.name_rules(), "manufacturer"
    )


def manufacturer_spelling_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster manufacturer spellings by transitive fuzzy matching to find variants that the rules miss."""
    return rule_audits.cluster_manufacturer_spellings(InputTables(spark, folder).raw())


def problem_rule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each category rule matches and how often it determines the category."""
    inputs = InputTables(spark, folder)
    return rule_audits.compute_rule_coverage(inputs.raw(), inputs.problem_rules())


def root_cause_whole_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the events whose root cause changes when terms containing commas are not split."""
    inputs = InputTables(spark, folder)
    return rule_audits.find_root_causes_changed_by_splitting(
        inputs.raw(), inputs.problem_rules()
    )


def suggest_problem_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a category for each term that no rule matches."""
    inputs = InputTables(spark, folder)
    return suggest_categories(inputs.events(), inputs.problem_rules())
