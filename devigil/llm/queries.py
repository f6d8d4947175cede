"""Run the corpus operators with their production settings on a folder of Parquet tables.

The tables are `documents` (doc_id, text), `labels` (doc_id, quality, toxic), `benchmark` (item_id, text) and
`embeddings` (vec_id, embedding). Every query processes its entire input table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from devigil.llm.decontamination import measure_contamination
from devigil.llm.embedding_dedup import cluster_embeddings
from devigil.llm.jaccard_join import JaccardSimilarity, find_near_duplicate_groups
from devigil.llm.line_dedup import deduplicate_lines
from devigil.llm.lm_scoring import fit_language_model, score_texts
from devigil.llm.packing import pack_documents
from devigil.llm.quality import MIN_QUALITY_SCORE, fit_quality_model, score_quality
from devigil.llm.secret_scan import RANDOM_KIND, RULES, find_secrets
from devigil.llm.sharding import assign_shards, build_exact_duplicate_edges
from devigil.llm.toxicity import fit_toxicity_model, score_toxicity

SEQUENCE_TOKENS = 1_024
END_TOKEN_ID = 2
N_SHARDS = 16


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def read_training_labels(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """Read one column of `labels` as `label`, excluding the fifth of the ids held out for evaluation."""
    return (
        read_table(spark, folder, "labels")
        .where(~_in_fold(0, of=5))
        .select("doc_id", col(column).alias("label"))
    )


def build_packing_manifest(
    documents: DataFrame, tokenizers: str | None = None
) -> DataFrame:
    """Return each document piece's position in the 1,024-token sequences, with a checksum instead of its token ids."""
    pieces = pack_documents(
        documents,
        _resolve_tokenizer_path(tokenizers, "byte_bpe_50k.json"),
        SEQUENCE_TOKENS,
        END_TOKEN_ID,
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being good quality, and the prediction at a threshold of 0.3."""
    documents = read_table(spark, folder, "documents")
    model = fit_quality_model(documents, read_training_labels(spark, folder, "quality"))
    return _select_predictions(score_quality(documents, model), MIN_QUALITY_SCORE)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being toxic, and the prediction at a threshold of 0.5."""
    documents = read_table(spark, folder, "documents")
    model = fit_toxicity_model(documents, read_training_labels(spark, folder, "toxic"))
    return _select_predictions(score_toxicity(documents, model), 0.5)


def sequence_packing(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences. `tokenizers` defaults to $TOKENIZER_DIR."""
    return build_packing_manifest(read_table(spark, folder, "documents"), tokenizers)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 shards of roughly equal byte size, co-locating identical texts.

    `law` names the balancing metric. `grown_shard` is null because adding a shard requires resharding the corpus.
    """
    documents = read_table(spark, folder, "documents")
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    assignment = assign_shards(
        documents, build_exact_duplicate_edges(documents), N_SHARDS
    )
    return assignment.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def lattice_likelihood(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under subword and word models trained on 6/7 of the corpus."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(2, of=7)
    model = fit_language_model(
        documents.where(~held_out),
        _resolve_tokenizer_path(tokenizers, "piece_bpe_32k.model"),
    )
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    scores = score_texts(documents, model).withColumn("held_out", held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's edges at a cosine similarity of at least 0.9, its cluster, and whether it is retained."""
    return cluster_embeddings(read_table(spark, folder, "embeddings"), threshold=0.9)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's match count per rule, a digest of the rule spans, and all spans as `kind:start:end`."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("spans", lambda span: span["kind"] != RANDOM_KIND)
    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *[count_spans(rule.kind) for rule in RULES],
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, at a Jaccard threshold of 0.9 over three-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, folder, "documents"),
        JaccardSimilarity(shingle_words=3, threshold=0.9),
    )


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the items it matches exactly or approximately."""
    report = measure_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        size("near_item_ids").cast("long").alias("n_near_items"),
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and return each document's text and removal counts."""
    return deduplicate_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "row.doc_id",
        "text",
        size("exact_lines").cast("long").alias("n_exact"),
        size("near_lines").cast("long").alias("n_near"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether `doc_id` hashes to the given fold. Null ids are in every fold, so they are never trained on."""
    return coalesce(crc32(col("doc_id").cast("string")) % of == fold, lit(True))


def _select_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", predicted
    )


def _resolve_tokenizer_path(tokenizers: str | None, name: str) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)
