"""Batch tokenization with a byte-level BPE, encoding each distinct word only once."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from devigil.llm.arrays import get_string_buffers, to_binary_array

ID_TYPE = np.dtype("<u4")

_CACHE_BYTES = 24 * 2**20
_WORDS_PER_CALL = 2_000
_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})

# Lookup table of the bytes that can start a whitespace character in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)

# The split pattern shared by all byte-level tokenizers, and the bytes that their vocabularies map to themselves.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}

# Short Latin-script words, whose character classes are consistent across regex engines and Unicode versions.
_PLAIN_WORD_PATTERN = r"\A [!-~\x{A1}-\x{24F}][\n!-~\x{A1}-\x{24F}]{0,99}\z"


def validate_wordwise_tokenizer(definition: str) -> None:
    """Raise ValueError unless the JSON defines a tokenizer whose tokens preserve input bytes and never span words."""
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    component_types = config["model"].get("type"), pre_tokenizer.get("type")
    is_byte_level = component_types == ("BPE", "ByteLevel") and pre_tokenizer.get(
        "use_regex", True
    )
    can_span_words = any(
        token["lstrip"] or token["rstrip"] or " " in token["content"]
        for token in config.get("added_tokens", [])
    )
    if (
        not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or config.get("normalizer")
        or can_span_words
    ):
        raise ValueError(
            "Packing needs a byte-level BPE tokenizer that neither normalizes nor adds or strips spaces."
        )


class WordwiseTokenizer:
    """A caching tokenizer that produces the same ids as the underlying one, without adding special tokens.

    The split pattern always breaks before a space followed by a non-whitespace character. Texts are split at
    those boundaries, and each word's ids are stored in a memory-bounded cache. Plain words are encoded with
    tiktoken, which is several times faster, if the vocabulary's ids match its merge ranks.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        byte_lengths |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        self._token_bytes = np.array(
            [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
        )
        self._added = [token.content for token in added_tokens.values()]
        self._by_rank = _build_tiktoken_encoding(
            json.loads(definition)["model"], self._added
        )
        self._known = _CACHE_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the n + 1 offsets that delimit them."""
        data, text_offsets = get_string_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == 0x20)
        is_boundary[spaces[~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]]] = is_boundary[
            text_offsets
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = get_string_buffers(
            self._ids_of(words.dictionary.view(pa.string())).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            word_offsets[boundaries.searchsorted(text_offsets)] // ID_TYPE.itemsize,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        hits = self._known.filter(pc.is_in(self._known["word"], words)).combine_chunks()
        misses = words.filter(pc.invert(pc.is_in(words, hits["word"])))
        is_plain = pc.match_substring_regex(misses, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        ) & bool(self._by_rank)
        for added_token in self._added:
            is_plain &= ~pc.match_substring(misses, added_token).to_numpy(
                zero_copy_only=False
            )
        groups = (misses.filter(is_plain), self._merged_by_rank), (
            misses.filter(~is_plain),
            self._tokenized,
        )
        encoded = pa.Table.from_batches(
            [batch for group in groups for batch in self._entries(*group)],
            _CACHE_SCHEMA,
        ).combine_chunks()
        self._known = pa.concat_tables(
            [self._known if self._known.nbytes < _CACHE_BYTES else hits, encoded]
        )
        lookup = pa.concat_tables([hits, encoded])
        return lookup["ids"].combine_chunks().take(pc.index_in(words, lookup["word"]))

    def _entries(
        self, uncached_words: pa.Array, encode: Callable[[list[str]], list[int]]
    ) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(uncached_words), _WORDS_PER_CALL):
            words = uncached_words.slice(start, _WORDS_PER_CALL)
            ids = np.array(
                encode(words.to_numpy(zero_copy_only=False).tolist()), ID_TYPE
            )
            offsets = np.cumsum(self._token_bytes[ids]).searchsorted(
                get_string_buffers(words)[1], side="right"
            )
            yield pa.record_batch(
                [words, to_binary_array(ids, offsets)], schema=_CACHE_SCHEMA
            )

    def _merged_by_rank(self, words: list[str]) -> list[int]:
        return self._by_rank.encode_ordinary("".join(words))

    def _tokenized(self, words: list[str]) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [words], is_pretokenized=True, add_special_tokens=False
        )[0].ids


def _build_tiktoken_encoding(
    model: dict, added_tokens: list[str]
) -> tiktoken.Encoding | None:
    """Convert the vocabulary for tiktoken, or return None unless it is exactly all bytes plus the merges in order."""
    vocabulary = {
        token: token_id
        for token, token_id in model["vocab"].items()
        if token not in added_tokens
    }
    merge_ids = [
        vocabulary.get("".join(pair).replace(" ", ""), -1) for pair in model["merges"]
    ]
    if (
        len(vocabulary) != 256 + len(merge_ids)
        or (np.diff([-1, *merge_ids]) <= 0).any()
    ):
        return None
    byte_decoder = dict(
        enumerate(sorted(set(range(256)) - _PRINTABLE_BYTES), start=256)
    )
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in vocabulary.items()
    }
    return tiktoken.Encoding(
        "words", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
