import os
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from math import ceil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from devigil.llm.bin_search import best_fit_decreasing, improve_by_swaps
from devigil.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpora import make_df, make_edge_case_rows, make_text


def get_vocabulary_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 40), max_size=40))
def test_swap_search_reaches_local_optimum(sizes):
    bins = improve_by_swaps([[item] for item in range(len(sizes))], sizes, 40)
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))
    sizes_by_bin = [[sizes[item] for item in items] for items in bins]
    subset_sums = [
        {
            sum(subset)
            for n_items in range(3)
            for subset in combinations(item_sizes, n_items)
        }
        for item_sizes in sizes_by_bin
    ]
    loads = [sum(item_sizes) for item_sizes in sizes_by_bin]
    assert all(load <= 40 for load in loads)
    for a, b in combinations(range(len(bins)), 2):
        max_loads = {
            max(loads[a] + added - removed, loads[b] - added + removed)
            for removed in subset_sums[a]
            for added in subset_sums[b]
        }
        assert not any(max(loads[a], loads[b]) < load <= 40 for load in max_loads)


def test_swaps_use_fewer_bins_than_best_fit():
    rng = random.Random(0)
    sizes = [rng.randint(250, 500) for _ in range(600)]
    best_fit_bins = best_fit_decreasing(sizes, 1_024)
    assert len(improve_by_swaps(best_fit_bins, sizes, 1_024)) <= 0.97 * len(
        best_fit_bins
    )


@pytest.mark.parametrize("pieces_per_group", [50_000, 150])
def test_packing_is_lossless_and_sequences_are_nearly_full(spark, pieces_per_group):
    rng = random.Random(1)
    edge_cases = [
        " ",
        "  ",
        "\n",
        " ",
        " ",
        "\x85",
        "\x1c",
        "'s",
        "'",
        "é",
        "𝒳",
        "—",
        "7",
        "a",
        "<|endoftext|>",
    ]
    texts = [make_text(rng, rng.randint(1, 50)) for _ in range(300)] + [
        " a" * 63,
        " a" * 64,
        " a" * 127,
    ]
    texts += [
        "".join(rng.choices(edge_cases, k=rng.randint(1, 30))) for _ in range(300)
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    packed_df = pack_documents(
        make_df(spark, rows), get_vocabulary_path(), 64, 2, pieces_per_group
    )
    pieces = packed_df.collect()

    tokenizer = Tokenizer.from_file(get_vocabulary_path())
    expected = Counter()
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        starts = sorted({0, *range(len(token_ids) % 64, len(token_ids), 64)})
        for piece_index, (start, piece_tokens) in enumerate(
            zip(starts, np.split(token_ids, starts[1:]))
        ):
            expected[
                doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()
            ] += 1
    assert (
        Counter(
            (row.doc_id, row.piece, row.start, row.length, bytes(row.token_ids))
            for row in pieces
        )
        == expected
    )

    sequences = defaultdict(list)
    for row in sorted(pieces, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for sequence in sequences.values():
        *offsets, total_length = accumulate((row.length for row in sequence), initial=0)
        assert [row.offset for row in sequence] == offsets and total_length <= 64
    assert len(sequences) <= ceil(sum(row.length for row in pieces) / 64) + 2
    assembled = {
        row.sequence_id: bytes(row.token_ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert assembled == {
        sequence_id: b"".join(row.token_ids for row in sequence)
        for sequence_id, sequence in sequences.items()
    }


def test_rejects_tokenizer_that_modifies_text(spark):
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(
            make_df(spark, []), get_vocabulary_path("word_bpe_49k.json"), 64, 2
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(make_df(spark, []), get_vocabulary_path(), 64, 2).collect() == []
    )
