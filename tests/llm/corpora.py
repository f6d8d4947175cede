"""Small synthetic corpora for the tests."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names that the operators use for their intermediate columns.
CLASHING_COLUMNS = (
    "row",
    "text_key",
    "text_hash",
    "size",
    "label",
    "score",
    "node",
    "document",
    "line",
    "place",
    "count",
    "shard",
    "piece_id",
    "length",
    "term",
    "position",
    "keeper",
    "spans",
    "votes",
    "word",
    "key",
)


def make_vocabulary(size, seed=0):
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnprst" for vowel in "aeioué"]
    return list(
        dict.fromkeys(
            "".join(rng.choices(syllables, k=rng.randint(1, 4)))
            for _ in range(3 * size)
        )
    )[:size]


WORDS = make_vocabulary(2_000)
_ZIPF_WEIGHTS = [1 / (rank + 3) for rank in range(len(WORDS))]


def make_text(rng, n_words):
    return " ".join(rng.choices(WORDS, _ZIPF_WEIGHTS, k=n_words))


def make_edge_case_rows(first_id=10_000):
    """Return rows with null, empty, blank and very long texts, null and duplicate IDs, a duplicate row and unusual characters."""
    rng = random.Random(first_id)
    duplicate_text = make_text(rng, 30)
    texts = [
        None,
        "",
        " \t\n \r\n",
        "x",
        "É é 𝒳 İ\x00ß　 z",
        make_text(rng, 30_000),
        "y" * 20_000,
        None,
        duplicate_text,
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], make_text(rng, 25)),
        (None, make_text(rng, 20)),
        (None, None),
        (None, duplicate_text),
    ]


def make_df(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a multi-partition DataFrame with extra columns whose names collide with intermediate columns."""
    rows = spark.createDataFrame(rows, schema)
    return rows.selectExpr(
        "*",
        *[
            f"'extra' AS {name}"
            for name in CLASHING_COLUMNS
            if name not in rows.columns
        ],
    )


def assert_rows_equal(actual, expected):
    """Assert that a DataFrame contains exactly the expected tuples, including duplicates, in any order."""
    assert sorted(map(tuple, actual.collect()), key=repr) == sorted(
        map(tuple, expected), key=repr
    )


def groups_of(n_nodes, edges):
    """Return the connected component of each node, as a set of nodes."""
    components = [{node} for node in range(n_nodes)]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return components


def min_id(ids):
    return min((row_id for row_id in ids if row_id is not None), default=None)
