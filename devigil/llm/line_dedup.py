"""Remove exact and near-duplicate lines across a corpus. No Python code runs on the executors.

Texts are split on line feeds. Lines are ordered by `doc_id` (nulls last), then by line number. A line is removed if
any earlier line in the corpus is identical, or is within `max_edits` character edits and both have at least
`min_length` characters; in shorter lines, two edits can change the meaning entirely. Blank lines are always kept.

Rows with the same `doc_id` and `text` are treated as one document and get the same result. Different texts with the
same id are ordered by text hash. A null text stays null.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from devigil.functions.lambdas import let
from devigil.llm.edit_distance import (
    banded_edit_distance,
    build_index_keys,
    passes_parity_filter,
    bigram_parity_signature,
    build_probe_keys,
)
from devigil.llm.frames import (
    join_lookup,
    materialize_lookup,
    text_or_empty,
    select_texts,
    row_as_struct,
)
from devigil.operators.joins import prepare_lookup
from devigil.storage.scratch import materialize

DEFAULT_MAX_EDITS = 2
MIN_LENGTH = 20
LINES_PER_GROUP = 1_000


def deduplicate_lines(
    documents: DataFrame,
    max_edits: int = DEFAULT_MAX_EDITS,
    min_length: int = MIN_LENGTH,
    lines_per_group: int = LINES_PER_GROUP,
) -> DataFrame:
    """Return the original `row`, its deduplicated `text` and the removed line numbers for each input row.

    `exact_lines` and `near_lines` hold zero-based line numbers. `lines_per_group` limits how many lines a task holds
    per segment and does not affect the result.
    """
    if min_length <= max_edits:
        raise ValueError(
            "Lines must be longer than the number of edits to be split into segments."
        )
    find_removals = partial(
        _find_lines_to_remove,
        _explode_lines(documents),
        max_edits,
        min_length,
        lines_per_group,
    )
    removals = materialize_lookup(
        find_removals, 4 * (size("exact_lines") + size("near_lines"))
    )
    joined = documents.select(row_as_struct(), _document_key().alias("document")).join(
        removals, "document", "left"
    )
    with_removals = joined.select(
        "row",
        *[
            coalesce(name, array()).alias(name)
            for name in ("exact_lines", "near_lines")
        ],
    )
    return with_removals.withColumn(
        "text", _remove_lines(col("row.text"), concat("exact_lines", "near_lines"))
    )


def drop_duplicate_lines(
    documents: DataFrame,
    max_edits: int = DEFAULT_MAX_EDITS,
    min_length: int = MIN_LENGTH,
) -> DataFrame:
    """Deduplicate the lines in `text`, keeping the same columns. Drop documents that become blank as a result."""
    deduplicated = deduplicate_lines(documents, max_edits, min_length)
    filtered = deduplicated.where(
        col("text").eqNullSafe(col("row.text")) | _has_content(col("text"))
    )
    return filtered.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _find_lines_to_remove(
    lines: DataFrame, max_edits: int, min_length: int, lines_per_group: int
) -> DataFrame:
    """Return the `exact_lines` and `near_lines` to remove for each `document` that has duplicate lines."""
    exact_duplicates = _find_exact_duplicates(lines).withColumn("exact", lit(True))
    candidates = _find_candidate_lines(
        lines.where(col("length") >= min_length), max_edits
    )
    near_duplicates = _find_near_duplicates(
        candidates, max_edits, lines_per_group
    ).withColumn("exact", lit(False))

    def collect_line_numbers(condition: Column) -> Column:
        return sort_array(collect_set(when(condition, col("place.number"))))

    return (
        exact_duplicates.unionByName(near_duplicates)
        .groupBy(col("place.document").alias("document"))
        .agg(
            collect_line_numbers(col("exact")).alias("exact_lines"),
            collect_line_numbers(~col("exact")).alias("near_lines"),
        )
    )


def _document_key() -> Column:
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        xxhash64(text_or_empty()).alias("version"),
    )


def _has_content(text: Column) -> Column:
    return text.rlike(r"\S")


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its `length`, `line_hash` and position in the corpus (`place`)."""
    keyed_texts = select_texts(documents).select(
        _document_key().alias("document"), "text"
    )
    lines = keyed_texts.select(
        "document", posexplode(split("text", "\n")).alias("number", "line")
    )
    return lines.where(_has_content(col("line"))).select(
        "line",
        length("line").alias("length"),
        xxhash64("line").alias("line_hash"),
        struct("document", "number").alias("place"),
    )


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Return the positions of each line after its first occurrence. Join on two hashes to avoid shuffling text."""
    join_keys = ["line_hash", "second_hash"]
    hashed_lines = materialize(
        lines.select(
            "line_hash", xxhash64("length", "line").alias("second_hash"), "place"
        )
    )
    first_occurrences = hashed_lines.groupBy(*join_keys).agg(
        F.min("place").alias("first"), count("*").alias("copies")
    )
    duplicates = join_lookup(
        hashed_lines,
        first_occurrences.where("copies > 1"),
        join_keys,
        ["place"],
        payload_bytes=64,
    )
    return duplicates.where("place != first").select("place")


def _find_candidate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return distinct lines that match another in the segment index, with their first `place` and shared `segments`.

    The index stores only the minimum and maximum line hash per segment. That is enough to tell whether a probe
    matches another line without generating all pairs.
    """
    probes = lines.select(
        "line_hash",
        build_probe_keys(col("line"), col("length"), max_edits).alias("keys"),
    )
    probes = probes.distinct()
    index = (
        probes.select(
            "line_hash", explode(F.slice("keys", 1, max_edits + 1)).alias("segment")
        )
        .groupBy("segment")
        .agg(F.min("line_hash").alias("least"), F.max("line_hash").alias("greatest"))
    )
    matches = probes.select(
        "line_hash", explode(array_distinct("keys")).alias("segment")
    ).join(prepare_lookup(index), "segment")
    shared_segments = (
        matches.where("line_hash != least OR line_hash != greatest")
        .select("segment", explode(array("line_hash", "least")).alias("line_hash"))
        .groupBy("line_hash")
        .agg(collect_set("segment").alias("segments"))
    )
    candidates = join_lookup(
        lines,
        shared_segments,
        ["line_hash"],
        ["place"],
        payload_bytes=8 * size("segments"),
    )
    distinct_lines = candidates.groupBy("line", "length", "line_hash", "segments").agg(
        F.min("place").alias("place")
    )
    return materialize(
        distinct_lines.withColumn("parities", bigram_parity_signature(col("line")))
    )


def _find_near_duplicates(
    candidates: DataFrame, max_edits: int, lines_per_group: int
) -> DataFrame:
    """Return the positions of candidate lines that are within `max_edits` of an earlier candidate.

    A semi-join stops at a line's first match and never enumerates pairs. Skewed segments are hash-partitioned into
    groups. Lines probe one group before the others, which resolves nearly all of a large near-duplicate cluster.
    """
    index_keys = build_index_keys(col("line"), col("length"), max_edits)
    entries = candidates.withColumn("segment", explode("segments")).drop("segments")
    entries = entries.withColumn("indexed", array_contains(index_keys, col("segment")))
    group_counts = entries.groupBy("segment").agg(
        ceil(count("*") / lines_per_group).alias("n_groups")
    )
    skewed_segments = materialize_lookup(group_counts.where("n_groups > 1"))
    entries = entries.join(skewed_segments, "segment", "left").fillna(1, ["n_groups"])
    targets = entries.select(
        row_as_struct(), pmod("line_hash", "n_groups").alias("partner_group")
    )

    is_candidate_pair = (
        (col("row.place") < col("place"))
        & (col("indexed") | col("row.indexed"))
        & passes_parity_filter(col("parities"), col("row.parities"), max_edits)
    )
    is_near_duplicate = when(
        is_candidate_pair,
        banded_edit_distance(col("line"), col("row.line"), max_edits) <= max_edits,
    )

    def find_matches(probes: DataFrame) -> DataFrame:
        same_group = (col("segment") == col("row.segment")) & (
            col("group") == col("partner_group")
        )
        return materialize(
            probes.join(targets, same_group & is_near_duplicate, "left_semi").select(
                "place"
            )
        )

    first_pass_matches = find_matches(
        entries.withColumn("group", pmod("segment", "n_groups"))
    )
    if skewed_segments.isEmpty():
        return first_pass_matches
    unmatched = entries.where("n_groups > 1").join(
        first_pass_matches, "place", "left_anti"
    )
    other_groups = array_remove(
        sequence(lit(0), col("n_groups") - 1), pmod("segment", "n_groups")
    )
    return first_pass_matches.union(
        find_matches(unmatched.withColumn("group", explode(other_groups)))
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def rebuild_text(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return when(size(line_numbers) > 0, let(split(text, "\n"), rebuild_text)).otherwise(
        text
    )
