"""Lexicon and regex voters: noisy labelling functions that flag a text as toxic."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from devigil.llm.arrays import (
    flatten_non_empty,
    lengths_to_offsets,
    concat_ranges,
    sorted_distinct,
)

STEM_LENGTHS = (4, 5, 6)
STEM_MARKER = "*"


@dataclass(frozen=True)
class Lexicon:
    """Matches texts containing any of `terms`: each is a lower-case word, or its first 4 to 6 letters plus `*`."""

    name: str
    terms: Sequence[str]


@dataclass(frozen=True)
class Pattern:
    """Matches texts in which `regex` (RE2 syntax) is found."""

    name: str
    regex: str


Voter = Lexicon | Pattern

# Common English abuse, by theme. Lexicons for other languages and corpus-specific slang are induced from labels.
VOTERS = (
    Lexicon(
        "stupidity",
        (
            "idiot*",
            "moron*",
            "stupid*",
            "imbecile",
            "cretin*",
            "dimwit*",
            "dumbass",
            "halfwit",
        ),
    ),
    Lexicon(
        "contempt",
        ("loser*", "pathetic", "worthless", "clown*", "lowlife", "jerk", "freak"),
    ),
    Lexicon(
        "disgust",
        ("scum*", "trash", "disgusting", "vermin", "filth", "repulsive", "subhuman"),
    ),
    Lexicon(
        "profanity",
        ("fuck*", "shit", "bullshit", "asshole", "bitch*", "bastard", "wanker*"),
    ),
    Pattern(
        "name_calling",
        r"(?i)\byou(?:'re| are)?(?: such)?(?: an?)? (?:idiot|moron|loser|fool|disgrace|pig)\b",
    ),
    Pattern(
        "threat",
        r"(?i)\b(?:i(?:'ll| will) (?:kill|hurt|beat|destroy) you|kill yourself|hope you die)\b",
    ),
    Pattern(
        "dismissal",
        r"(?i)\b(?:shut up|go to hell|drop dead|screw you|nobody likes you)\b",
    ),
    Pattern(
        "masked_swearing",
        r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole|[1!]d[i1!][o0]t|m0r0n)",
    ),
)


def extract_terms(
    texts: pa.Array, vocabulary: Sequence[str] | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the terms and the distinct (text index, term id) pairs as two parallel arrays.

    The terms are `vocabulary` if given, otherwise all words and stems in the texts.
    """
    tokens, text_indices = flatten_non_empty(pc.ascii_split_whitespace(texts))
    # Most tokens are duplicates, so only the distinct ones are split further and stemmed.
    tokens = tokens.dictionary_encode()
    word_forms, parent_ids = _extract_words_and_stems(tokens.dictionary)
    terms = (
        word_forms.unique()
        if vocabulary is None
        else pa.array(vocabulary, word_forms.type)
    )
    form_term_ids = (
        pc.index_in(word_forms, terms).fill_null(-1).to_numpy().astype(np.int64)
    )
    form_term_ids, parent_ids = (
        form_term_ids[form_term_ids >= 0],
        parent_ids[form_term_ids >= 0],
    )
    term_ids_by_token = form_term_ids[np.argsort(parent_ids, kind="stable")]
    n_terms = np.bincount(parent_ids, minlength=len(tokens.dictionary))

    token_ids = tokens.indices.to_numpy()
    has_terms = n_terms[token_ids] > 0
    text_indices, token_ids = _distinct_pairs(
        text_indices[has_terms], token_ids[has_terms]
    )
    term_ids = term_ids_by_token[
        concat_ranges(lengths_to_offsets(n_terms)[token_ids], n_terms[token_ids])
    ]
    return terms, *_distinct_pairs(
        np.repeat(text_indices, n_terms[token_ids]), term_ids
    )


def compute_vote_masks(voters: Sequence[Voter], texts: pa.Array) -> np.ndarray:
    """Return a bitmask for each text, with bit i set if voter i matches."""
    masks = np.zeros(len(texts), np.int64)
    term_masks = defaultdict(int)
    for bit, voter in enumerate(voters):
        if isinstance(voter, Pattern):
            masks[
                pc.indices_nonzero(
                    pc.match_substring_regex(texts, voter.regex)
                ).to_numpy()
            ] |= (1 << bit)
        else:
            for term in voter.terms:
                term_masks[term] |= 1 << bit
    _, text_indices, term_ids = extract_terms(texts, list(term_masks))
    np.bitwise_or.at(
        masks, text_indices, np.fromiter(term_masks.values(), np.int64)[term_ids]
    )
    return masks


def _extract_words_and_stems(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lower-cased words (runs of letters, marks and digits) and stems, with their parent token indices."""
    tokens = pc.ascii_trim(pc.utf8_lower(tokens), punctuation)
    is_word = pc.utf8_is_alnum(tokens).to_numpy(zero_copy_only=False)
    parts, part_parents = flatten_non_empty(
        pc.split_pattern_regex(tokens.filter(~is_word), r"[^\pL\pM\pN]+")
    )
    words = pa.concat_arrays([tokens.filter(is_word), parts])
    word_parents = np.concatenate(
        [np.flatnonzero(is_word), np.flatnonzero(~is_word)[part_parents]]
    )
    word_forms = [words]
    form_parents = [word_parents]
    lengths = pc.utf8_length(words).to_numpy()
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words.filter(lengths >= length), 0, length)
        word_forms.append(pc.utf8_rpad(stems, length + 1, STEM_MARKER))
        form_parents.append(word_parents[lengths >= length])
    return pa.concat_arrays(word_forms), np.concatenate(form_parents)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed_pairs = sorted_distinct(left << 32 | right)
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF
