import random
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, least, levenshtein, lit

from devigil.llm.edit_distance import (
    banded_edit_distance,
    build_index_keys,
    passes_parity_filter,
    bigram_parity_signature,
    build_probe_keys,
)
from devigil.llm.line_dedup import deduplicate_lines, drop_duplicate_lines
from tests.llm.corpora import make_df, make_edge_case_rows, make_text, assert_rows_equal


def add_typos(rng, text, n_edits, alphabet="abé𝒳"):
    """Apply `n_edits` random character deletions, substitutions or insertions to the text."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(alphabet), rng.choice(alphabet) + text[pos]])
            + text[pos + 1 :]
        )
    return text


def is_within_edit_distance(left, right, max_edits):
    if abs(len(left) - len(right)) > max_edits:
        return False
    first_mismatch = next(
        (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]), None
    )
    if first_mismatch is None:
        return True
    suffix_pairs = [
        (left[first_mismatch + a :], right[first_mismatch + b :])
        for a, b in ((1, 1), (1, 0), (0, 1))
    ]
    return max_edits > 0 and any(
        is_within_edit_distance(*suffixes, max_edits - 1) for suffixes in suffix_pairs
    )


def compute_expected_line_dedup(rows, max_edits, min_length):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        retained_lines = []
        exact_duplicates = []
        near_duplicates = []
        for line_number, line in enumerate((text or "").split("\n")):
            candidates = (
                other for other in seen if min(len(line), len(other)) >= min_length
            )
            if not line.strip(" \t\r\x0b\x0c"):
                retained_lines.append(line)
                continue
            if line in seen:
                exact_duplicates.append(line_number)
            elif any(
                is_within_edit_distance(line, other, max_edits) for other in candidates
            ):
                near_duplicates.append(line_number)
            else:
                retained_lines.append(line)
            seen.add(line)
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            exact_duplicates,
            near_duplicates,
        )
    return [results[row] for row in rows]


@pytest.mark.parametrize("max_edits", [0, 2, 5])
def test_banded_distance_matches_levenshtein_and_filters_have_no_false_negatives(
    spark, max_edits
):
    rng = random.Random(max_edits)
    short = [
        "".join(letters)
        for length in range(1, 6)
        for letters in product("ab", repeat=length)
    ]
    originals = [
        "".join(rng.choices("abé𝒳", k=rng.randint(9, 150))) for _ in range(1_500)
    ]
    pairs = [
        *product(short, short),
        *((text, add_typos(rng, text, rng.randint(0, 7))) for text in originals),
    ]
    pairs = spark.createDataFrame(
        [sorted(pair, key=len) for pair in pairs], "short string, long string"
    )
    short, long = col("short"), col("long")
    distance = least(levenshtein(short, long), lit(max_edits + 1))
    mismatches = [
        banded_edit_distance(*texts, max_edits) != distance
        for texts in ((short, long), (long, short))
    ]
    probe_keys = build_probe_keys(long, F.length(long), max_edits)
    index_keys = build_index_keys(short, F.length(short), max_edits)
    is_candidate = arrays_overlap(probe_keys, index_keys) & passes_parity_filter(
        bigram_parity_signature(short), bigram_parity_signature(long), max_edits
    )
    assert (
        pairs.where(
            mismatches[0] | mismatches[1] | (distance <= max_edits) & ~is_candidate
        ).collect()
        == []
    )


@pytest.mark.parametrize(("max_edits", "lines_per_group"), [(2, 1_000), (3, 5)])
def test_line_dedup_matches_brute_force(spark, max_edits, lines_per_group):
    rng = random.Random(1)
    base_lines = [make_text(rng, rng.randint(3, 14)) + " end" for _ in range(25)]
    lines = [
        add_typos(
            rng, rng.choice([base_lines[0], rng.choice(base_lines)]), rng.randint(0, 5)
        )
        for _ in range(500)
    ]
    lines += ["", "  ", "Yes.", "Yes!", "Yes."] * 10
    rows = [
        (doc_id, "\n".join(rng.sample(lines, rng.randint(1, 9))))
        for doc_id in range(120)
    ] + make_edge_case_rows()
    result_df = deduplicate_lines(make_df(spark, rows), max_edits, 20, lines_per_group)
    expected = compute_expected_line_dedup(rows, max_edits, 20)
    assert_rows_equal(
        result_df.select("row.doc_id", "text", "exact_lines", "near_lines"), expected
    )
    assert sum(len(near_duplicates) for *_, near_duplicates in expected) > 50


def test_preserves_schema_and_drops_emptied_documents(spark):
    line = "a line that is long enough to have typos"
    rows = [
        (1, f"{line}\n\nown"),
        (2, f"{line}s\n"),
        (3, f"new\n{line}\n\nend"),
        (4, None),
        (5, ""),
        (6, ""),
    ]
    docs_df = make_df(spark, rows)
    result_df = drop_duplicate_lines(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        result_df.select("doc_id", "text"), [rows[0], (3, "new\n\nend"), *rows[3:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(make_df(spark, [])).collect() == []
