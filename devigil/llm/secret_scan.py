"""Detect credentials with regex rules and by testing long tokens for randomness. Uses no Python UDFs."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    create_map,
    desc,
    flatten,
    floor,
    get,
    greatest,
    inline,
    length,
    lit,
    log10,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from devigil.functions.lambdas import let
from devigil.functions.logic import is_false_or_null
from devigil.llm.frames import select_texts
from devigil.llm.randomness import score_randomness
from devigil.storage.scratch import materialize


@dataclass(frozen=True)
class SecretRule:
    """A rule that flags leftmost, non-overlapping `pattern` matches whose `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        2,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", 16),
    SecretRule("hex", "[0-9a-f]{32,}", 32),
)
RANDOM_KIND = "random"

# P-values are rounded up to log-scale levels, 32 per decade, so that a small histogram can rank them all.
_LEVELS_PER_DECADE = 32


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    min_token_length: int = 20,
    false_discovery_rate: float = 0.01,
) -> DataFrame:
    """Return `doc_id` and `spans` for each input row. Spans are (kind, start, end), sorted by start and then by rule.

    Offsets are zero-based and measured in code points, and the end is exclusive. A rule's span covers its whole match.

    In addition, every token of at least `min_token_length` characters is tested with `score_randomness`. Tokens
    are stratified across the corpus by encoding and by length, within a factor of two, because the tests gain
    power with length. In each stratum the Benjamini-Hochberg procedure rejects tokens as non-random, so that at
    most `false_discovery_rate` of the rejected tokens are expected to be random. The remaining tokens become spans
    of kind "random", unless they are contained in another span.

    A null or empty text has no spans. Rows with a null or duplicate id are scanned like any other.
    """
    if min_token_length < 2:
        raise ValueError("Tokens need at least two characters to be tested.")
    text = col("text")
    rule_spans = flatten(
        array(
            *[_find_rule_spans(text, rule, rank) for rank, rule in enumerate(rules)],
            _empty_spans(),
        )
    )
    tokens = _score_tokens(text, min_token_length)
    scanned = materialize(
        select_texts(documents).select(
            "doc_id", rule_spans.alias("ruled"), tokens.alias("tokens")
        )
    )

    thresholds = _compute_rejection_thresholds(
        scanned.select(inline("tokens")), false_discovery_rate
    )
    random_tokens = F.filter(
        "tokens",
        lambda token: is_false_or_null(token["level"] >= thresholds[token["stratum"]]),
    )
    random_spans = transform(random_tokens, lambda token: _make_span(token, len(rules)))
    kinds = lit([*(rule.kind for rule in rules), RANDOM_KIND])

    def label_span(span: Column) -> Column:
        return struct(
            kinds[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        )

    spans = _drop_contained_spans(concat("ruled", random_spans), len(rules))
    return scanned.select(
        "doc_id", transform(sort_array(spans), label_span).alias("spans")
    )


def _find_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return each match as (start, end, captured value). Offsets are cumulative sums of match and gap lengths."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
            operator.add,
        )

        def build_structs(values: Column) -> Column:
            return transform(
                ends,
                lambda end, i: struct(
                    (end - length(matches[i])).alias("start"),
                    end.alias("end"),
                    values[i].alias("value"),
                ),
            )

        values = regexp_extract_all(text, lit(pattern), group) if group else matches
        return when(size(matches) > 0, let(values, build_structs)).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan under an associative operation, in log n steps that double the stride."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(items: Column) -> Column:
        last_step = floor(log2(greatest(size(items), lit(1))))
        return aggregate(sequence(lit(0), last_step), items, scan_step)

    return let(values, scan)


def _make_span(match: Column, rank: int) -> Column:
    return struct(
        match["start"].alias("start"),
        lit(rank).alias("rank"),
        match["end"].alias("end"),
    )


def _empty_spans() -> Column:
    return array().cast("array<struct<start: int, rank: int, end: int>>")


def _find_rule_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    valid_matches = F.filter(
        _find_matches(text, rule.pattern, rule.group),
        lambda m: length(m["value"]) >= rule.min_length,
    )
    return transform(valid_matches, lambda match: _make_span(match, rank))


def _score_tokens(text: Column, min_length: int) -> Column:
    """Return scored tokens as (start, end, stratum, level), where a higher level means a smaller p-value.

    Alphanumeric runs are also tested separately, so that a prefix such as `key_` cannot mask a secret.
    """
    patterns = (
        f"[A-Za-z0-9]{{{min_length},}}",
        f"[A-Za-z0-9+/_-]{{{min_length},}}={{0,2}}",
    )
    tokens = concat(
        *[_find_matches(text, f"(?<![A-Za-z0-9]){pattern}") for pattern in patterns]
    )

    def annotate_token(token: Column, result: Column) -> Column:
        stratum = concat_ws(
            ":", result["encoding"], floor(log2(length(token["value"])))
        )
        level = floor(-log10(result["p_value"]) * _LEVELS_PER_DECADE)
        return (
            token.dropFields("value")
            .withField("stratum", stratum)
            .withField("level", level)
        )

    distinct_tokens = let(
        sort_array(tokens),
        lambda arr: F.filter(arr, lambda x, i: is_false_or_null(x == get(arr, i - 1))),
    )
    return transform(
        distinct_tokens,
        lambda token: let(
            score_randomness(token["value"]),
            lambda result: annotate_token(token, result),
        ),
    )


def _compute_rejection_thresholds(
    tokens: DataFrame, false_discovery_rate: float
) -> Column:
    """Return a map from each stratum (at most 155) to the minimum level at which tokens are rejected as non-random."""
    stratum_window = Window.partitionBy("stratum")
    cumulative_fraction = F.sum("count").over(
        stratum_window.orderBy(desc("level"))
    ) / F.sum("count").over(stratum_window)
    histogram = (
        tokens.groupBy("stratum", "level")
        .count()
        .withColumn("share", cumulative_fraction)
    )
    significant = histogram.where(
        F.pow(10, -col("level") / _LEVELS_PER_DECADE)
        <= false_discovery_rate * col("share")
    )
    thresholds = significant.groupBy("stratum").agg(F.min("level")).collect()
    return create_map(*[lit(value) for row in thresholds for value in row]).cast(
        "map<string, bigint>"
    )


def _drop_contained_spans(spans: Column, rank: int) -> Column:
    """Drop the spans of the given rank that are contained in another span."""

    def filter_spans(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, i: (span["rank"] != rank)
            | is_false_or_null(span["end"] <= get(max_ends, i - 1)),
        )

    keyed_spans = transform(
        spans, lambda span: struct(span["start"], -span["end"], span.alias("span"))
    )
    ordered_spans = sort_array(keyed_spans)["span"]
    return let(
        ordered_spans,
        lambda arr: let(
            _prefix_scan(arr["end"], greatest),
            lambda max_ends: filter_spans(arr, max_ends),
        ),
    )
