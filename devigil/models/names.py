"""Standardize brand and manufacturer names using ordered rules, where the first match wins."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, lower

from devigil.functions.patterns import first_that_holds, build_like_sql
from devigil.functions.text import title_case
from devigil.models.reports import UNKNOWN

NAME_KINDS = ("brand", "manufacturer")


class NameRule(NamedTuple):
    """Maps untrimmed names that fully match `pattern` to `standard_name`; None marks a junk value."""

    rule_id: int
    applies_to: str
    pattern: str
    ignore_case: bool
    standard_name: str | None


class NameRules:
    """Standardization rules for `brand` and `manufacturer` names.

    Rules are maintained manually and don't grow with report volume. They are inlined in the query plan, so no
    join is needed.
    """

    def __init__(self, rules: Iterable[NameRule]):
        self._rules = sorted(rules, key=lambda rule: rule.rule_id)

    @classmethod
    def from_table(cls, rules_df: DataFrame) -> NameRules:
        return cls(map(NameRule._make, rules_df.select(*NameRule._fields).collect()))

    def with_names(self, df: DataFrame) -> DataFrame:
        """Add `brand_name` and `manufacturer_name`, standardized from `raw_brand_name` and `raw_manufacturer_name`.

        A blank or junk brand becomes 'Unknown', and a junk manufacturer becomes null. Unmatched names are
        trimmed, and unmatched brands are also title-cased.
        """
        matched_brand = first_that_holds(
            self._cases("brand", _name_or_unknown), otherwise="string(NULL)"
        )
        brand = coalesce(
            matched_brand,
            title_case(expr("nullif(trim(raw_brand_name), '')")),
            lit(UNKNOWN),
        )
        manufacturer = first_that_holds(
            self._cases("manufacturer", attrgetter("standard_name")),
            otherwise="trim(raw_manufacturer_name)",
        )
        return _with_rule_columns(df, brand_name=brand, manufacturer_name=manufacturer)

    def with_rule_ids(self, df: DataFrame) -> DataFrame:
        """Add `brand_rule_id` and `manufacturer_rule_id`: the first matching rule's id, or null if none matches."""
        ids = {
            kind: first_that_holds(
                self._cases(kind, attrgetter("rule_id")), "bigint(NULL)"
            )
            for kind in NAME_KINDS
        }
        return _with_rule_columns(
            df, brand_rule_id=ids["brand"], manufacturer_rule_id=ids["manufacturer"]
        )

    def _cases(
        self, kind: str, get_value: Callable[[NameRule], str | int | None]
    ) -> list[tuple[str, str | int | None]]:
        blank_case = [("trim(raw_brand_name) = ''", None)] if kind == "brand" else []
        return blank_case + [
            (_build_rule_condition(rule), get_value(rule))
            for rule in self._rules
            if rule.applies_to == kind
        ]


def _build_rule_condition(rule: NameRule) -> str:
    if rule.ignore_case:
        return build_like_sql(f"_lower_{rule.applies_to}", rule.pattern, lowered=True)
    return build_like_sql(f"raw_{rule.applies_to}_name", rule.pattern)


def _name_or_unknown(rule: NameRule) -> str:
    return UNKNOWN if rule.standard_name is None else rule.standard_name


def _with_rule_columns(df: DataFrame, **rule_columns: Column) -> DataFrame:
    """Add columns built from rule conditions, lower-casing each name once instead of once per rule."""
    lowercase_columns = {
        f"_lower_{kind}": lower(f"raw_{kind}_name") for kind in NAME_KINDS
    }
    return (
        df.withColumns(lowercase_columns)
        .withColumns(rule_columns)
        .drop(*lowercase_columns)
    )
