"""String expressions for capitalization, hash keys and delimited lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    initcap,
    left,
    length,
    lit,
    lower,
    md5,
    octet_length,
    split,
    split_part,
    substr,
    transform,
    trim,
    upper,
    when,
)

# ASCII word delimiters, excluding the space. They are listed individually because Java matches such a
# character class with a table lookup, which is several times faster than ranges or intersections.
_WORD_DELIMITER_PATTERN = "[{}]".format(
    "".join(
        f"\\x{code:02x}"
        for code in range(128)
        if not chr(code).isalnum() and chr(code) not in "' "
    )
)


def title_case(text: Column) -> Column:
    """Lowercase a string and capitalize each word: `PRO/MAX D'OR` becomes `Pro/Max D'or`.

    A word starts after any ASCII character except a letter, digit or apostrophe. Spark's `initcap` is used only for
    space-delimited ASCII, since it ignores other delimiters and title case isn't uppercase for some non-ASCII letters.
    """
    words = split(lower(text), f"(?<= |{_WORD_DELIMITER_PATTERN})")
    capitalized = transform(
        words, lambda word: concat(upper(left(word, lit(1))), substr(word, lit(2)))
    )
    can_use_initcap = (octet_length(text) == length(text)) & ~text.rlike(
        _WORD_DELIMITER_PATTERN
    )
    return when(can_use_initcap, initcap(text)).otherwise(array_join(capitalized, ""))


def hashed_key(*columns: Column, separator: str = "-") -> Column:
    """Return the MD5 hash of the columns cast to strings and joined by `separator`. Nulls become empty strings."""
    return md5(
        concat_ws(
            separator, *[coalesce(column.cast("string"), lit("")) for column in columns]
        )
    )


def join_items(items: Column) -> Column:
    """Join an array into a comma-separated string. Null elements become empty strings; a null array returns null."""
    return array_join(items, ", ", null_replacement="")


def split_items(text: Column) -> Column:
    """Split a string on commas and trim spaces from each item. An empty string yields one empty item."""
    return transform(split(text, ","), lambda item: trim(item))


def piece(text: Column, delimiter: str, position: int) -> Column:
    """Return the delimited part at the one-based `position` (-1 is the last), or an empty string if out of range."""
    return split_part(text, lit(delimiter), lit(position))
