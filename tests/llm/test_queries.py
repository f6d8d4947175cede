"""Test query schemas, parity with reference SQL, and held-out accuracy on the sample tables."""

import hashlib
import zlib

import pytest

from devigil.llm import queries
from devigil.llm.statements import read_sql_statement
from devigil.threads import SparkThreadPool
from tests.support import to_multiset, make_df, run_duckdb_sql

PREDICTION_SCHEMA = "doc_id long, held_out boolean, score double, predicted int"
EXPECTED_SCHEMAS = {
    "quality_classifier": PREDICTION_SCHEMA,
    "toxicity": PREDICTION_SCHEMA,
    "sequence_packing": "doc_id long, piece int, start long, length long, ids_crc32 long, "
    "sequence_id long, offset long",
    "secret_scan": "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string",
    "jaccard_join": "doc_id long, n_shingles long, component_id long",
    "balanced_shards": "doc_id long, size long, text_crc32 long, law string, shard int, slot long, grown_shard int",
    "decontamination": "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, "
    "contaminated boolean, n_near_items long",
    "lattice_likelihood": "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double",
    "embedding_dedup": "vec_id long, n_links long, component_id long, kept boolean",
    "line_dedup": "doc_id long, text string, n_exact long, n_near long",
}


@pytest.fixture(scope="module")
def results(spark, sample_tables):
    def run_query(name):
        return getattr(queries, name)(spark, sample_tables).toArrow()

    with SparkThreadPool(spark) as pool:
        yield {name: pool.submit(run_query, name) for name in EXPECTED_SCHEMAS}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_query_has_expected_schema_and_covers_all_input_ids(
    spark, sample_tables, results, name
):
    result = results[name].result()
    expected = make_df(spark, EXPECTED_SCHEMAS[name]).toArrow()
    assert (result.column_names, result.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    key = result.column_names[0]
    ids = run_duckdb_sql(
        sample_tables,
        f"SELECT {key} FROM {'documents' if key == 'doc_id' else 'embeddings'}",
    )
    assert set(result[key].to_pylist()) == set(ids[key].to_pylist())


@pytest.mark.parametrize("name", ["jaccard_join", "embedding_dedup"])
def test_query_matches_reference_sql(sample_tables, results, name):
    assert to_multiset(results[name].result()) == to_multiset(
        run_duckdb_sql(sample_tables, read_sql_statement(name))
    )


@pytest.mark.parametrize(
    ("name", "column"), [("quality_classifier", "quality"), ("toxicity", "toxic")]
)
def test_classifier_meets_accuracy_threshold_on_held_out_split(
    spark, sample_tables, results, name, column
):
    rows = results[name].result().to_pylist()
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    held_out = {row["doc_id"]: row["predicted"] for row in rows if row["held_out"]}
    training_labels = queries.read_training_labels(
        spark, sample_tables, column
    ).collect()
    assert held_out.keys().isdisjoint(row.doc_id for row in training_labels)
    labels = to_multiset(
        run_duckdb_sql(sample_tables, f"SELECT doc_id, {column} FROM labels")
    )
    correct = [
        held_out[doc_id] == label for doc_id, label in labels if doc_id in held_out
    ]
    assert sum(correct) >= 0.8 * len(correct) > 0


def test_secret_scan_digest_covers_known_pattern_spans(results):
    for row in results["secret_scan"].result().to_pylist():
        pattern_spans = [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("random")
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(pattern_spans)
