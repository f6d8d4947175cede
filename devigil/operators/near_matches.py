"""Match strings at edit distance 1 without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    least,
    left,
    length,
    lit,
    nullif,
    sequence,
    sha2,
    substr,
)

# A pattern stores literal text only for the block containing its wildcard. The rest of a long string is hashed
# once per block rather than once per wildcard position.
_BLOCK_SIZE = 64


def find_one_edit_edges(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return enough edges (`a`, `b`) between the IDs of distinct strings to connect all pairs at edit distance 1.

    Each string generates patterns with a wildcard replacing one character or inserted between two. Strings share a
    pattern if and only if they differ by one insertion, deletion or substitution. A pattern matches at most one string
    per character of the alphabet, plus one with the wildcard empty, and each is linked only to the lowest ID among them.
    """
    text, wildcard_width, block_start, offset = map(
        col, (text_column, "_width", "_start", "_place")
    )
    max_position = length(text) - wildcard_width
    outside_block = concat(
        left(text, block_start),
        substr(text, block_start + _BLOCK_SIZE + wildcard_width + 1),
    )
    blocks = (
        df.withColumn("_width", explode(lit([0, 1])))
        .where(max_position >= 0)
        .withColumn("_start", explode(sequence(lit(0), max_position, lit(_BLOCK_SIZE))))
        .select(
            col(id_column).alias("a"),
            wildcard_width,
            block_start,
            substr(text, block_start + 1, _BLOCK_SIZE + wildcard_width).alias("_block"),
            sha2(nullif(outside_block, lit("")), 256).alias("_outside"),
        )
    )
    offsets = sequence(
        lit(0), least(length("_block") - wildcard_width, lit(_BLOCK_SIZE - 1))
    )
    block_pattern = concat(
        left("_block", offset), substr("_block", offset + wildcard_width + 1)
    )
    patterns = blocks.withColumn("_place", explode(offsets)).withColumn(
        "_inside", block_pattern
    )
    pattern_window = Window.partitionBy("_inside", "_outside", block_start, offset)
    return patterns.select("a", F.min("a").over(pattern_window).alias("b")).where(
        "a != b"
    )
