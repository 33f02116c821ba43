"""Test token pieces against direct tokenizer output, and sequence packing with an exact round trip."""

import os
import random
from collections import Counter, defaultdict
from itertools import combinations, permutations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedfold.llm import packing
from feedfold.llm.tokens import tokenize_and_split, get_tokenizer_path
from tests.llm import by_hand
from tests.llm.corpora import (
    assert_colliding_columns_unchanged,
    make_documents,
    with_colliding_columns,
)
from tests.support.results import assert_same_rows, make_df

needs_tokenizers = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="no folder of tokenizers is named"
)


def test_local_search_uses_fewer_bins_than_best_fit():
    bins = packing.best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)
    assert (len(bins), sorted(map(sorted, packing.improve_packing(bins, 10)))) == (
        3,
        [[3, 3, 4], [3, 3, 4]],
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 30), max_size=25))
def test_local_search_preserves_pieces_and_reaches_local_optimum(lengths):
    bins = packing.improve_packing([[length] for length in lengths], 30)
    assert Counter(length for pieces in bins for length in pieces) == Counter(lengths)
    assert all(sum(pieces) <= 30 for pieces in bins)
    for target_bin, source_bin in permutations(bins, 2):
        for swap_sizes in [(0, 1), (1, 1), (1, 2), (2, 1)]:
            deltas = {
                sum(added) - sum(removed)
                for removed, added in product(
                    *map(combinations, (target_bin, source_bin), swap_sizes)
                )
            }
            assert not any(
                delta > 0 and sum(source_bin) < sum(target_bin) + delta <= 30
                for delta in deltas
            )


@needs_tokenizers
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piece_token_ids_match_tokenizer_output(spark, odd_rows, name):
    rng = random.Random(10)
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    parts = [" ", " ", "\n", "\t", "\r", "\u00a0", "\u0085", "\u3000", "\x1c"]
    parts += ["'s", "it", "é", "中", "7", "!", ".", ",", "<|endoftext|>"]
    rows = [
        *odd_rows,
        *(
            (100 + i, "".join(rng.choices(parts, k=rng.randrange(40))))
            for i in range(500)
        ),
    ]
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text, *_ in rows
    ]
    expected = [
        (doc_id, piece_index, start, len(ids), np.array(ids, "<u4").tobytes())
        for doc_id, doc_token_ids in encoded
        for piece_index, (start, ids) in enumerate(
            by_hand.split_into_chunks([*doc_token_ids, 0], 32)
        )
    ]
    assert_same_rows(
        tokenize_and_split(
            with_colliding_columns(make_documents(spark, rows), "ids"),
            get_tokenizer_path(name),
            32,
        ),
        expected,
    )


def test_packed_sequences_are_contiguous_nearly_full_and_deterministic(
    spark, as_if_large
):
    rng = random.Random(11)
    lengths = [rng.randint(1, 100) for _ in range(2_000)]
    rows = [
        (doc_id, length, bytes([doc_id % 256]) * length)
        for doc_id, length in enumerate(lengths)
    ]
    rows += [(None, 7, b"repeats")] * 1_000
    pieces_df = with_colliding_columns(
        make_df(spark, "doc_id bigint, length bigint, ids binary", rows), "offset"
    )
    packed_df = packing.pack(pieces_df, capacity=100, pieces_per_pool=700)
    actual = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }

    seq_lengths = defaultdict(int)
    for row in sorted(actual, key=lambda row: row.offset):
        assert row.offset == seq_lengths[row.sequence_id] and sequences[
            row.sequence_id
        ][row.offset :].startswith(row.ids)
        seq_lengths[row.sequence_id] += row.length
    assert (
        len(actual) == len(rows)
        and max(seq_lengths.values()) <= 100
        and len(seq_lengths) < 1.01 * sum(seq_lengths.values()) / 100
    )
    assert_colliding_columns_unchanged(actual)
    assert_same_rows(
        packing.pack(
            pieces_df.repartition(3), capacity=100, pieces_per_pool=700
        ).collect(),
        actual,
    )


def test_accepts_empty_input_and_null_length_but_rejects_oversized_piece(spark):
    assert packing.pack(make_df(spark, "length bigint", [])).collect() == []
    assert packing.pack(make_df(spark, "length bigint", [(None,)])).first().offset == 0
    with pytest.raises(ValueError, match="does not fit"):
        packing.pack(make_df(spark, "length bigint", [(2_049,)]))
