"""Detect benchmark contamination in documents by searching a positional index. No Python runs on executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from devigil.llm.frames import (
    join_lookup,
    materialize_lookup,
    text_key,
    text_or_empty,
    row_as_struct,
)
from devigil.llm.positional_index import PositionalIndex, as_term, words
from devigil.storage.scratch import materialize

WINDOW_WORDS = 10


def find_benchmark_matches(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Find occurrences of n-grams from benchmark items (`item_id`, `text`) in an indexed corpus.

    An n-gram is `window` consecutive words of an item. A shorter item yields one n-gram, and an item without words
    yields none. Returns `item_id` along with the columns of `PositionalIndex.search`. An n-gram shared by several
    items is searched only once.
    """
    items = benchmark.select(
        "item_id", transform(words(text_or_empty()), as_term).alias("all")
    )
    starts = explode(sequence(lit(1), greatest(size("all") - window + 1, lit(1))))
    ngrams = items.withColumn("first", starts).select(
        "item_id", F.slice("all", "first", window).alias("terms")
    )
    ngrams = ngrams.where("size(terms) > 0")
    phrases = materialize(
        ngrams.select("terms")
        .distinct()
        .withColumn("phrase", monotonically_increasing_id())
    )
    phrase_items = materialize_lookup(
        ngrams.distinct().join(phrases, "terms").select("phrase", "item_id")
    )
    return index.search(phrases, slop).join(phrase_items, "phrase")


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 1,
) -> DataFrame:
    """Measure each document's overlap with the benchmark, returning one row per input row.

    Words are runs of ASCII letters, digits and non-ASCII characters, and only A-Z are lowercased. Returns
    `doc_id`, `n_words`, `n_hit` (the number of words covered by exact n-gram matches), `item_ids` (the items with
    an exact match, sorted) and `near_item_ids` (other items with an n-gram that matches with its words up to
    `slop` positions out of place).

    A null text has no words. Rows with a null or duplicate id are each scored on their own text. Duplicate items
    count once; an item with a null id contributes to `n_hit` but is not listed.
    """
    index = PositionalIndex.build(documents)
    matches = find_benchmark_matches(index, benchmark, window, slop)
    end = when(col("exact"), col("start") + col("length"))
    preceding_rows = (
        Window.partitionBy("document")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_hits = greatest(
        end - greatest("start", F.max(end).over(preceding_rows)), lit(0)
    )
    hits = (
        matches.withColumn("newly_hit", n_new_hits)
        .groupBy("document")
        .agg(
            F.sum("newly_hit").alias("n_hit"),
            sort_array(collect_set(when(col("exact"), col("item_id")))).alias(
                "item_ids"
            ),
            sort_array(collect_set("item_id")).alias("all_item_ids"),
        )
    )
    return (
        index.documents()
        .join(hits, "document", "left")
        .select(
            "doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce(array_except("all_item_ids", "item_ids"), array()).alias(
                "near_item_ids"
            ),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows whose text contains a benchmark n-gram. Other rows, including null and empty texts, are unchanged."""

    def find_contaminated_keys() -> DataFrame:
        index = PositionalIndex.build(documents)
        contaminated = index.documents().join(
            find_benchmark_matches(index, benchmark, window), "document", "left_semi"
        )
        return contaminated.select("text_key").distinct()

    keyed = documents.select(row_as_struct(), text_key().alias("text_key"))
    return join_lookup(
        keyed, find_contaminated_keys, ["text_key"], ["row.doc_id"], "left_anti"
    ).select("row.*")
