"""Test substring deduplication against a brute-force reference that tracks every sliding window."""

import random
from hashlib import sha256
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedfold.llm import bwt, queries, repeats
from feedfold.llm.arrays import to_byte_buffer
from tests.llm import by_hand
from tests.llm.corpora import (
    assert_colliding_columns_unchanged,
    make_documents,
    prose,
    with_colliding_columns,
)
from tests.support.recording import recorded
from tests.support.results import assert_same_rows, load

STRINGS = st.lists(st.sampled_from([0, 97, 98, 255]), max_size=30).map(bytes)


def outcomes(rows):
    return [
        (row.doc_id, [tuple(span) for span in row.removed], bytes(row.kept_bytes))
        for row in rows
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(STRINGS, min_size=1, max_size=4), min_size=1, max_size=4),
    st.integers(1, 32),
)
def test_merged_bwt_sorts_all_suffixes_and_computes_lcp_array(shards, depth):
    merged = bwt.merge(
        [bwt.transform(*to_byte_buffer(pa.array(shard))) for shard in shards], depth
    )
    strings = [string for shard in shards for string in shard]
    suffixes = [
        strings[index][len(strings[index]) - length :][:depth]
        for index, length in zip(*merged[:2])
    ]
    assert suffixes == sorted(
        string[start:][:depth] for string in strings for start in range(len(string) + 1)
    )
    assert merged.common.tolist() == [
        len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]


def test_matches_reference_on_edge_case_rows(spark, odd_rows):
    distinct_docs = sorted(
        {row[:2] for row in odd_rows}, key=lambda row: (row[0] is None, row[0])
    )
    expected = dict(
        zip(
            distinct_docs,
            by_hand.remove_repeated_spans([text for _, text in distinct_docs], 100),
        )
    )
    with recorded(spark) as recording:
        actual = repeats.remove_duplicate_substrings(
            with_colliding_columns(make_documents(spark, odd_rows), "Removed")
        ).collect()
    assert_same_rows(
        outcomes(actual), [(row[0], *expected[row[:2]]) for row in odd_rows]
    )
    assert_colliding_columns_unchanged(actual)
    recording.assert_sound(python_allowed=True)


def test_splitting_skewed_anchors_into_single_windows_preserves_result(
    spark, monkeypatch
):
    monkeypatch.setattr(repeats, "LANE_BYTES", 2_000)
    rng = random.Random(1)
    parts = ["".join(rng.choices("abc", k=rng.randrange(1, 40))) for _ in range(12)] + [
        "a" * 70,
        "ab" * 30,
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(6))) for _ in range(300)]
    actual_df = repeats.remove_duplicate_substrings(
        make_documents(spark, enumerate(texts)), min_bytes=30, fragments_per_anchor=12
    )
    expected = [
        (doc_id, *result)
        for doc_id, result in enumerate(by_hand.remove_repeated_spans(texts, 30))
    ]
    assert_same_rows(outcomes(actual_df.collect()), expected)


def test_respects_character_boundaries_and_handles_duplicate_doc_ids(spark):
    rows = [
        (1, "xä-shared-äx"),
        (2, "yĤ-shared-öy"),
        (3, "one PASSAGE ab"),
        (3, "two PASSAGE cd"),
    ]
    actual = repeats.remove_duplicate_substrings(
        make_documents(spark, rows), min_bytes=9, whole_characters=True
    ).collect()
    remaining_texts = {bytes(row.kept_bytes).decode() for row in actual} - {
        "xä-shared-äx",
        "yĤöy",
    }
    assert remaining_texts in ({"one PASSAGE ab", "twocd"}, {"oneab", "two PASSAGE cd"})


def test_accepts_empty_input_but_rejects_zero_min_bytes(spark):
    assert (
        repeats.remove_duplicate_substrings(make_documents(spark, [])).collect() == []
    )
    with pytest.raises(ValueError, match="min_bytes"):
        repeats.remove_duplicate_substrings(make_documents(spark, []), min_bytes=0)


def test_query_matches_reference_on_sample_data(spark, test_data):
    rows = sorted(
        load(test_data / "sf0.001", "documents"), key=lambda row: row["doc_id"]
    )
    expected = [
        (
            row["doc_id"],
            size := len(row["text"].encode()),
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for row, (spans, kept_bytes) in zip(
            rows, by_hand.remove_repeated_spans([row["text"] for row in rows], 100)
        )
    ]
    assert_same_rows(
        queries.repeated_passages(spark, str(test_data / "sf0.001")), expected
    )


def test_fragments_sharing_only_a_short_phrase_are_not_indexed(spark, monkeypatch):
    # Synthetic texts share a phrase below the minimum match length; only the last text duplicates a longer passage.
    phrase = "a phrase that every one of these texts has"
    texts = [f"{prose(i, 40)}{phrase}{prose(1_000 + i, 40)}" for i in range(200)]
    texts.append(f"{prose('own', 40)}{texts[0][10:160]}{prose('end', 40)}")
    original_merge_lanes = repeats._merge_lanes
    fragment_counts = []

    def merge_lanes_spy(fragments, width):
        fragment_counts.append(fragments.count())
        return original_merge_lanes(fragments, width)

    monkeypatch.setattr(repeats, "_merge_lanes", merge_lanes_spy)
    actual = repeats.remove_duplicate_substrings(
        make_documents(spark, enumerate(texts))
    ).collect()
    expected = [
        (doc_id, *result)
        for doc_id, result in enumerate(by_hand.remove_repeated_spans(texts, 100))
    ]
    assert_same_rows(outcomes(actual), expected)
    assert 0 < fragment_counts[0] < 20


def test_avoids_shuffling_one_row_per_fragment(spark):
    docs_df = make_documents(
        spark, [(doc_id, prose(doc_id, 5_000)) for doc_id in range(20)]
    )
    with recorded(spark) as recording:
        actual = repeats.remove_duplicate_substrings(docs_df).collect()
    assert not any(row.removed for row in actual)
    assert recording.shuffled_rows < 1_000


@pytest.mark.parametrize("min_bytes", [1, 2, 7])
def test_finds_all_duplicates_with_short_windows(spark, min_bytes):
    rng = random.Random(min_bytes)
    texts = ["".join(rng.choices("abcd", k=rng.randrange(60))) for _ in range(40)]
    actual_df = repeats.remove_duplicate_substrings(
        make_documents(spark, enumerate(texts)), min_bytes
    )
    expected = [
        (doc_id, *result)
        for doc_id, result in enumerate(by_hand.remove_repeated_spans(texts, min_bytes))
    ]
    assert_same_rows(outcomes(actual_df.collect()), expected)
