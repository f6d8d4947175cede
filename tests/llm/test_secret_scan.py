"""Test secret scanning. All credentials in this module are synthetic."""

import random
import re
from string import ascii_letters, ascii_uppercase, digits

from pyspark.sql import functions as F
from pyspark.sql.functions import col, transform

from devigil.llm.randomness import score_randomness
from devigil.llm.secret_scan import find_secrets
from tests.llm.corpora import make_df, make_edge_case_rows, make_text, assert_rows_equal

ALPHABETS = {
    "hex": digits + "abcdef",
    "base32": ascii_uppercase + "234567",
    "base64": ascii_letters + digits + "-_",
}
SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def find_secret_spans(text):
    spans = [
        (match.start(), rank, match.end(), kind)
        for rank, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def test_detects_known_patterns_with_code_point_offsets(spark):
    rng = random.Random(0)
    parts = ["Password", "token", "API_KEY", "ſecret", "=", " : ", '"', "𝒳é", " ", "\n"]
    parts += ["AKIA", "ABCDEF", "0123456789abcdef"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(400)]
    texts += [
        "token=secret: abcdefgh",
        "token=1234567 token=12345678",
        "a" * 31,
        "a" * 32,
    ]
    texts += ["𝒳 secret=abcdefgh " * 3_000]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    spans = transform(
        F.filter("spans", lambda span: span["kind"] != "random"),
        lambda span: span.cast("string"),
    )
    expected = [
        (doc_id, ["{%s, %d, %d}" % span for span in find_secret_spans(text)])
        for doc_id, text in rows
    ]
    assert_rows_equal(
        find_secrets(make_df(spark, rows)).select("doc_id", spans), expected
    )


def test_detects_random_tokens_and_ignores_benign_tokens(spark):
    rng = random.Random(1)
    secrets = [
        "".join(rng.choices(rng.choice([*ALPHABETS.values()]), k=rng.randint(22, 80)))
        for _ in range(300)
    ]
    benign_tokens = [
        "AbstractSingletonProxyFactoryBean",
        "Donaudampfschifffahrtsgesellschaft",
        "INTERNATIONALIZATIONSETTINGS",
        "docs/reference/configuration-options",
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "1212121212121212121212121",
        "------------------------------",
        *(make_text(rng, 20).replace(" ", "").replace("é", "e") for _ in range(300)),
    ]
    rows = [
        (doc_id, f"é {token} and more")
        for doc_id, token in enumerate(secrets + benign_tokens)
    ]
    spans = {
        row.doc_id: [span[1:] for span in row.spans]
        for row in find_secrets(make_df(spark, rows)).collect()
    }
    assert sum(
        spans[doc_id] == [(2, 2 + len(token))] for doc_id, token in enumerate(secrets)
    ) >= 0.95 * len(secrets)
    assert [
        token
        for doc_id, token in enumerate(benign_tokens, len(secrets))
        if spans[doc_id]
    ] == []


def test_randomness_tests_are_calibrated_and_detect_nonrandom_tokens(spark):
    rng = random.Random(2)
    tokens = [
        (name, "".join(rng.choices(symbols, k=120)))
        for name, symbols in ALPHABETS.items()
        for _ in range(400)
    ]
    scored_df = spark.createDataFrame(tokens, "name string, token string").withColumn(
        "t", score_randomness(col("token"))
    )
    rows = scored_df.select("name", "t.*").collect()
    assert sum(row.encoding == row.name for row in rows) > 0.98 * len(rows)
    for test_name in ("symbols", "classes", "runs", "serial", "p_value"):
        assert 0.06 < sum(row[test_name] < 0.1 for row in rows) / len(rows) < 0.16

    shuffled = "".join(rng.sample(ALPHABETS["hex"] * 4, 64))
    nonrandom = [
        ("".join(rng.choices("05af", k=64)),),
        ("".join(sorted(shuffled)),),
        ("0f1e2d3c4b5a6978" * 4,),
    ]
    scored_df = spark.createDataFrame(nonrandom, "token string").select(
        score_randomness(col("token")).alias("t")
    )
    few_symbols, ascending, alternating = scored_df.select("t.*").collect()
    assert few_symbols.symbols < 1e-9 < min(ascending.symbols, alternating.symbols)
    assert max(ascending.serial, ascending.runs, alternating.runs) < 1e-9


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_df(spark, [])).collect() == []
