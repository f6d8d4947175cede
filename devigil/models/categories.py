"""Categorize problems using ordered rules, where the first match wins."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when

from devigil.functions.patterns import (
    all_that_hold,
    literal_at_index,
    first_for_each,
    first_that_holds,
    build_like_sql,
)
from devigil.models.reports import DEATH, INJURY

SIDES = ("patient", "product")


class Track(NamedTuple):
    """An event type and side (patient or product), with the default category and priority for unmatched terms."""

    event_type: str
    side: str
    category: str
    priority: int

    def mart(self, stage: str) -> str:
        """Return the name of the track's `exploded`, `category` or `root_cause` table."""
        return f"{self.event_type.lower()}_{self.side}_problems_{stage}"


DEATH_PATIENT = Track(DEATH, "patient", "Symptomatic Presentation", 8)
DEATH_PRODUCT = Track(DEATH, "product", "Insufficient Information", 4)
INJURY_PATIENT = Track(INJURY, "patient", "Symptomatic Presentation", 8)
INJURY_PRODUCT = Track(INJURY, "product", "Insufficient Information", 5)
TRACKS = (DEATH_PATIENT, DEATH_PRODUCT, INJURY_PATIENT, INJURY_PRODUCT)


class ProblemRule(NamedTuple):
    """Assigns `category` to terms of this side and event type that fully match `pattern` (case-sensitive)."""

    rule_id: int
    side: str
    event_type: str
    pattern: str
    category: str
    priority: int


class ProblemRules:
    """Builds categorization expressions over the `event_type`, `side` and `problem` columns.

    A term's category and priority are encoded as one integer rank, in root cause selection order: by priority,
    then by name. The minimum of an integer can use hash aggregation, whereas that of a string requires a sort.
    """

    def __init__(self, rules: Iterable[ProblemRule]):
        self.rules = sorted(rules)
        self._outcomes = sorted(
            {(entry.priority, entry.category) for entry in (*self.rules, *TRACKS)}
        )

    @classmethod
    def from_table(cls, rules_df: DataFrame) -> ProblemRules:
        return cls(
            map(ProblemRule._make, rules_df.select(*ProblemRule._fields).collect())
        )

    def rank(
        self, tracks: Sequence[Track] = TRACKS, each_of: str | None = None
    ) -> Column:
        """Return the rank of the term's category, or null if the term is null or the row is outside `tracks`.

        If `each_of` names an array column of terms, return an array of their ranks.
        """
        first_match = (
            partial(first_for_each, each_of, "problem") if each_of else first_that_holds
        )
        rank = when(isnull(each_of or "problem"), None)
        for track in tracks:
            cases = self._cases(track.event_type, track.side, self._rank_of)
            rank = rank.when(
                _matches_track(track.event_type, track.side),
                first_match(cases, str(self._rank_of(track))),
            )
        return rank

    def category(self, rank: Column) -> Column:
        return literal_at_index([category for _, category in self._outcomes], rank)

    def priority(self, rank: Column) -> Column:
        return literal_at_index(
            [priority for priority, _ in self._outcomes], rank, "int"
        )

    def ruled_category(self) -> Column:
        """Return the category of the first rule that matches the term, or null if none does."""
        return self._over_own_rules(
            partial(first_that_holds, otherwise="string(NULL)"), attrgetter("category")
        )

    def ruled_categories(self, terms_column: str, side: str) -> Column:
        """Apply `ruled_category` to each element of an array column of an event's terms for one side."""

        def categorize_terms(event_type: str | None) -> Column:
            cases = self._cases(event_type, side, attrgetter("category"))
            return first_for_each(terms_column, "problem", cases, "string(NULL)")

        categories = categorize_terms(None)
        for event_type in dict.fromkeys(rule.event_type for rule in self.rules):
            categories = when(
                col("event_type") == event_type, categorize_terms(event_type)
            ).otherwise(categories)
        return categories

    def matching_rules(self) -> Column:
        """Return the ids of all rules that match the term, in order of precedence."""
        return self._over_own_rules(all_that_hold, attrgetter("rule_id"))

    def _rank_of(self, entry: ProblemRule | Track) -> int:
        return self._outcomes.index((entry.priority, entry.category))

    def _cases(
        self, event_type: str | None, side: str, get_value: Callable
    ) -> list[tuple[str, str | int]]:
        track_rules = [
            rule
            for rule in self.rules
            if (rule.event_type, rule.side) == (event_type, side)
        ]
        return [
            (build_like_sql("problem", rule.pattern), get_value(rule))
            for rule in track_rules
        ]

    def _over_own_rules(
        self, build_expr: Callable[[list], Column], get_value: Callable
    ) -> Column:
        expr = when(isnull("problem"), build_expr([]))
        for track in dict.fromkeys((rule.event_type, rule.side) for rule in self.rules):
            expr = expr.when(
                _matches_track(*track), build_expr(self._cases(*track, get_value))
            )
        return expr


def _matches_track(event_type: str, side: str) -> Column:
    return (col("event_type") == event_type) & (col("side") == side)
