"""Test SimHash fingerprints against a reference implementation, and groups against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from feedfold.llm import bk_trees, queries, simhash
from tests.llm import by_hand
from tests.llm.corpora import (
    assert_colliding_columns_unchanged,
    make_documents,
    with_colliding_columns,
)
from tests.support.recording import recorded
from tests.support.results import assert_same_rows, make_df, load


def to_signed(fingerprints):
    return np.array(fingerprints, np.uint64).view(np.int64)


def find_near_duplicate_pairs(fingerprints):
    pairs = combinations(enumerate(fingerprints), 2)
    return [
        (i, j) for (i, left), (j, right) in pairs if (left ^ right).bit_count() <= 4
    ]


@pytest.fixture
def fingerprints():
    """Generate random walks of up to six bit flips per step, so many pairs fall just either side of the Hamming radius."""
    rng = random.Random(5)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    for _ in range(500):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        )
    return rng.sample(values, len(values))


def test_bk_tree_radius_search_matches_brute_force(fingerprints):
    distinct = list(set(fingerprints))
    nodes = to_signed(distinct)
    sizes = np.array([len(distinct)])
    forest = bk_trees.BKForest(nodes, bk_trees.build_trees(nodes, sizes), sizes)
    expected = [
        (nodes[i], nodes[j])
        for pair in find_near_duplicate_pairs(distinct)
        for i, j in (pair, pair[::-1])
    ]
    assert_same_rows(zip(*forest.search(nodes, np.zeros(len(nodes), int), 4)), expected)


@pytest.mark.parametrize("count", [0, 10**7, 10**11])
def test_near_duplicates_share_a_bucket_at_any_corpus_size(count):
    masks = simhash.choose_bucket_masks(count, 4, simhash.TREE_SIZE)
    rng = random.Random(6)
    for _ in range(2_000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_groups_near_duplicates_across_shards_of_skewed_buckets(spark, fingerprints):
    fingerprints_df = make_df(
        spark,
        "doc_id bigint, fingerprint bigint",
        enumerate(to_signed(fingerprints).tolist()),
    )
    with recorded(spark) as recording:
        actual_df = simhash.group_near_duplicates(fingerprints_df, tree_size=6).drop(
            "fingerprint"
        )
        assert_same_rows(
            actual_df,
            enumerate(
                by_hand.label_components(
                    len(fingerprints), find_near_duplicate_pairs(fingerprints)
                )
            ),
        )
    recording.assert_sound(python_allowed=True)


def test_groups_and_deduplicates_edge_case_rows(spark, odd_rows):
    fingerprinted_df = simhash.with_fingerprints(
        with_colliding_columns(make_documents(spark, odd_rows), "fingerprint")
    )
    actual = simhash.group_near_duplicates(fingerprinted_df).collect()
    assert [row.fingerprint % 2**64 for row in actual] == [
        by_hand.fingerprint(row.text) for row in actual
    ]
    component_ids = {2: 1, 3: 1, 9: -8}
    expected = [(doc_id, component_ids.get(doc_id, doc_id)) for doc_id, *_ in odd_rows]
    assert_same_rows([(row.doc_id, row.component_id) for row in actual], expected)
    assert_colliding_columns_unchanged(actual)
    assert_same_rows(
        simhash.drop_near_duplicates(fingerprinted_df).select("doc_id"),
        {(component_id,) for _, component_id in expected},
    )


def test_near_duplicate_search_does_not_scan_materialized_text(spark, odd_rows):
    fingerprinted_df = simhash.with_fingerprints(
        make_documents(spark, odd_rows).selectExpr("*", "NULL AS untyped")
    )
    with recorded(spark) as recording:
        deduped_df = simhash.drop_near_duplicates(fingerprinted_df)
    read_schemas = {
        node["metadata"]["ReadSchema"] for node in recording.nodes("Scan parquet")
    }
    assert read_schemas == {"struct<doc_id:bigint,node:bigint>"}
    assert set(deduped_df.collect()) < set(fingerprinted_df.collect())


def test_handles_empty_input(spark):
    assert (
        simhash.group_near_duplicates(
            simhash.with_fingerprints(make_documents(spark, []))
        ).collect()
        == []
    )


def test_query_matches_reference_on_sample_data(spark, test_data):
    rows = sorted(
        load(test_data / "sf0.001", "documents"), key=lambda row: row["doc_id"]
    )
    hashes = [by_hand.fingerprint(row["text"]) for row in rows]
    component_ids = [
        rows[i]["doc_id"]
        for i in by_hand.label_components(len(rows), find_near_duplicate_pairs(hashes))
    ]
    expected = [
        (row["doc_id"], f"{bits:016x}", component_id)
        for row, bits, component_id in zip(rows, hashes, component_ids)
    ]
    assert_same_rows(
        queries.simhash_groups(spark, str(test_data / "sf0.001")), expected
    )
