import os
import random

import pytest

from corpus_pipeline import STAGES, run
from devigil.storage.scratch import materialize
from tests.llm.corpora import make_df, make_edge_case_rows, make_text

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_QUESTION = (
    "which of these made up words comes last when all of them are sorted"
)


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(doc_id, int(doc_id < 100)) for doc_id in range(130)] + [
        (row[0], 1) for row in make_edge_case_rows()
    ]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    spark.createDataFrame(
        [(0, BENCHMARK_QUESTION)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_only_expected_documents(spark, folder):
    rng = random.Random(0)
    texts = {
        doc_id: f"{make_text(rng, 80)}\n{make_text(rng, 80)}" for doc_id in range(100)
    }
    # Add synthetic low-quality documents.
    texts |= {
        doc_id: make_text(rng, 90).replace(" ", "$$$ ") for doc_id in range(100, 135)
    }
    unique_line = make_text(rng, 80)
    texts |= {
        200: texts[0],
        201: f"{texts[1]}!\n{unique_line}",
        202: texts[2].replace("\n", " "),
    }
    texts |= {203: f"{make_text(rng, 150)} {BENCHMARK_QUESTION}"}
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in [*texts.items(), *make_edge_case_rows()]
    ]
    docs_df = make_df(spark, rows, CORPUS_SCHEMA)

    remaining_ids = set(texts)
    for (_, stage), removed_ids in zip(
        STAGES, [set(range(100, 135)), {200}, {202}, {203}]
    ):
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, folder))
        remaining_ids -= removed_ids
        assert (
            docs_df.dtypes == input_df.dtypes
            and {row.doc_id for row in docs_df.collect()} & set(texts) == remaining_ids
        )
    assert docs_df.where("doc_id = 201").select("text", "n_chars").first() == (
        unique_line,
        len(unique_line),
    )
    first_pieces_df = STAGES[-1][1](spark, docs_df, folder).where("piece = 0")
    assert first_pieces_df.count() == docs_df.count() > len(remaining_ids)


def test_stage_output_is_deleted_after_next_stage_is_materialized(
    spark, folder, monkeypatch
):
    def list_checkpoints():
        return set(os.listdir(spark.conf.get("spark.checkpoint.dir")))

    def drop_first_document(_spark, docs_df, _data_dir):
        checkpoint_counts.append(len(list_checkpoints() - initial_checkpoints))
        return docs_df.where(f"doc_id >= {len(checkpoint_counts)}")

    spark.range(5).toDF("doc_id").write.parquet(f"{folder}/documents.parquet")
    monkeypatch.setattr(
        "corpus_pipeline.STAGES", [("without_first", drop_first_document)] * 4
    )
    initial_checkpoints = list_checkpoints()
    checkpoint_counts = []
    assert run(spark, folder).collect() == [(4,)]
    assert (
        checkpoint_counts == [0, 1, 1, 1]
        and len(list_checkpoints() - initial_checkpoints) == 1
    )
    assert spark.read.parquet(f"{folder}/documents.parquet").count() == 5


def test_empty_corpus_returns_no_rows(spark, folder):
    spark.createDataFrame([], CORPUS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert run(spark, folder).collect() == []
