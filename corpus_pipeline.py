"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the `labels` and
`benchmark` tables. All stages except the last preserve the input columns. Every stage accepts null or empty text, null
or duplicate IDs, extra columns and empty tables; see each stage's docstring for how they are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from devigil.llm.decontamination import drop_contaminated
from devigil.llm.jaccard_join import JaccardSimilarity, drop_near_duplicates
from devigil.llm.line_dedup import drop_duplicate_lines
from devigil.llm.quality import drop_low_quality, fit_quality_model
from devigil.llm.queries import build_packing_manifest, read_table, read_training_labels
from devigil.storage.scratch import materialize_with_cleanup


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier, treating null text as empty. Without labels, keep all rows."""
    return drop_low_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, sf_dir, "quality"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and recompute `n_chars` if present.

    Documents left with no content are dropped. Null and empty texts are kept, and duplicate rows get the same result.
    """
    deduplicated = drop_duplicate_lines(docs)
    return (
        deduplicated.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduplicated
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at a Jaccard threshold of 0.8 on five-word shingles, keeping the lowest ID per group.

    This also removes exact duplicate rows. Texts with no words are never grouped and are always kept.
    """
    return drop_near_duplicates(docs, JaccardSimilarity(shingle_words=5, threshold=0.8))


def remove_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share ten consecutive words with a benchmark item. Each row is checked independently."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences and return the manifest. Null text becomes a single end token."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", remove_benchmark_quotes),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is written to shared storage as Parquet and read back. It is deleted once the next output is
    written, so at most two are stored at a time.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if n_stages == 0:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        return materialize_with_cleanup(
            lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
