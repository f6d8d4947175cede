"""A positional inverted index of a corpus, with phrase and proximity search. Uses no Python UDFs."""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    floor,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    struct,
    translate,
    when,
)

from devigil.llm.frames import join_lookup, materialize_lookup, text_key, select_texts
from devigil.storage.scratch import materialize

# ASCII letters and digits, and all non-ASCII characters.
_WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"

# The join key includes a position bucket, so a term repeated throughout a document joins only to nearby positions.
_POSITION_BUCKET_SIZE = 64


def words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def as_term(word: Column) -> Column:
    """Normalize a word to an index term by lowercasing ASCII letters only."""
    is_ascii = octet_length(word) == length(word)
    return when(is_ascii, lower(word)).otherwise(
        translate(word, ascii_uppercase, ascii_lowercase)
    )


@dataclass(frozen=True)
class PositionalIndex:
    """An inverted index with one row per word occurrence: `term`, `document` and zero-based `position`.

    `document` is a surrogate key for the corpus row. Each document's first entry also has a `header` with its metadata;
    a document without words has a header-only entry. `entries` can be saved and reloaded for later searches.
    """

    entries: DataFrame

    @classmethod
    def build(cls, documents: DataFrame) -> PositionalIndex:
        """Index every word of every row, in one pass without a shuffle."""
        tokenized = select_texts(documents).select(
            monotonically_increasing_id().alias("document"),
            "doc_id",
            text_key().alias("text_key"),
            words(col("text")).alias("words"),
        )
        with_counts = tokenized.withColumn("n_words", size("words").cast("long"))
        exploded = with_counts.select(
            "*", posexplode_outer("words").alias("position", "word")
        )
        header = when(
            coalesce("position", lit(0)) == 0, struct("doc_id", "text_key", "n_words")
        )
        entries = exploded.select(
            as_term(col("word")).alias("term"),
            "document",
            "position",
            header.alias("header"),
        )
        return cls(materialize(entries))

    def documents(self) -> DataFrame:
        """Return `document`, `doc_id`, `text_key` and `n_words` for each indexed row."""
        return self.entries.where(col("header.n_words").isNotNull()).select(
            "document", "header.*"
        )

    def postings(self, terms: DataFrame) -> DataFrame:
        """Return the posting lists for the terms in the `term` column."""
        return self._joined_to(terms.select("term").distinct(), "left_semi").drop(
            "header"
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of phrases, each given as a unique numeric id `phrase` and a non-empty array `terms`.

        Returns `phrase`, `document`, `start`, `length` and `exact`. Candidate starts are the positions of a phrase's
        rarest term minus that term's offset. Every other term must occur within `slop` positions of its expected
        position; the match is `exact` if all terms are at their expected positions.

        The second rarest term is checked next, which prunes nearly all false positives. The longer posting lists
        of the other terms are then read only for the remaining documents.
        """
        terms = self._by_rarity(phrases)
        starts = self._joined_to(terms.where("rarity = 1"), "inner").select(
            "phrase",
            "document",
            (col("position") - col("offset")).alias("start"),
            "length",
        )
        # A single-term phrase has no second term, so its only term is checked against itself.
        second_rarest = terms.where(col("rarity") == least(lit(2), "length"))
        candidates = materialize(
            _build_probes(starts, second_rarest, slop).join(
                *_prepare_proximity_join(self.postings(second_rarest), slop),
                "left_semi",
            )
        )
        candidates = candidates.select(*starts.columns)

        candidate_docs = materialize_lookup(candidates.select("document").distinct())
        candidate_postings = self.postings(terms).join(
            candidate_docs, "document", "left_semi"
        )
        matches = _build_probes(candidates, terms, slop).join(
            *_prepare_proximity_join(candidate_postings, slop)
        )
        exact_offset = when(
            col("position") == col("start") + col("offset"), col("offset")
        )
        match_counts = matches.groupBy(*starts.columns).agg(
            size(collect_set("offset")).alias("n_near"),
            size(collect_set(exact_offset)).alias("n_in_place"),
        )
        return match_counts.where("n_near = length").select(
            *starts.columns, expr("n_in_place = length").alias("exact")
        )

    def _joined_to(self, terms: DataFrame, how: str) -> DataFrame:
        return join_lookup(
            self.entries,
            terms,
            ["term"],
            ["document", "position"],
            how,
            octet_length("term"),
        )

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase's terms with their `offset` and `rarity` rank, where 1 is the shortest posting list."""
        terms = phrases.select(
            "phrase",
            size("terms").alias("length"),
            posexplode("terms").alias("offset", "term"),
        )
        with_counts = terms.join(
            materialize(self.postings(terms).groupBy("term").count()), "term", "left"
        )
        rarity_window = Window.partitionBy("phrase").orderBy(
            asc_nulls_first("count"), "offset"
        )
        return materialize(
            with_counts.withColumn("rarity", row_number().over(rarity_window)).drop(
                "count"
            )
        )


def _build_probes(starts: DataFrame, terms: DataFrame, slop: int) -> DataFrame:
    """Expand each candidate start into one row per phrase term and position bucket where that term could match."""
    offsets = terms.select("phrase", "offset", "term")
    probes = join_lookup(
        starts,
        offsets,
        ["phrase"],
        ["document", "start"],
        payload_bytes=octet_length("term"),
    )
    expected_pos = col("start") + col("offset")
    buckets = sequence(
        floor((expected_pos - slop) / _POSITION_BUCKET_SIZE),
        floor((expected_pos + slop) / _POSITION_BUCKET_SIZE),
    )
    return probes.withColumn("stretch", explode(buckets))


def _prepare_proximity_join(postings: DataFrame, slop: int) -> tuple[DataFrame, Column]:
    """Return the postings with aliased columns, and the condition for joining them to probes."""
    aliased = postings.select(
        col("term").alias("listed_term"),
        col("document").alias("listed_document"),
        "position",
    )
    same_term_and_doc = (col("term") == col("listed_term")) & (
        col("document") == col("listed_document")
    )
    same_bucket = col("stretch") == floor(col("position") / _POSITION_BUCKET_SIZE)
    return aliased, same_term_and_doc & same_bucket & (
        F.abs(col("position") - col("start") - col("offset")) <= slop
    )
