"""Tests for embedding similarity grouping against a brute-force pairwise comparison of random vectors."""

import math

import numpy as np
import pytest

from feedfold.llm import cross_polytope, embeddings
from feedfold.llm.embeddings import group_similar_embeddings
from tests.llm import by_hand
from tests.llm.corpora import assert_colliding_columns_unchanged, with_colliding_columns
from tests.support.recording import recorded
from tests.support.results import assert_same_rows, make_df

SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def test_fast_transform_matches_hadamard_matrix():
    expected = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert np.allclose(cross_polytope.hadamard_transform(np.eye(16)) * 4, expected)


@pytest.mark.parametrize(("buckets", "dimensions"), [(10, 3), (500, 64), (10**8, 100)])
def test_recall_at_threshold_holds_across_sizes(buckets, dimensions):
    lsh = cross_polytope.CrossPolytopeLSH.fit(
        buckets, dimensions, min_cosine=0.9, recall=0.99, probes=3
    )
    base, noise = l2_normalize(
        np.random.default_rng(5).normal(size=(2, 600, dimensions))
    )
    neighbors = 0.9 * base + math.sqrt(0.19) * l2_normalize(
        noise - (noise * base).sum(axis=1, keepdims=True) * base
    )
    assert (
        cross_polytope.is_candidate_pair(lsh.buckets(base), lsh.buckets(neighbors))
        .any(axis=1)
        .mean()
        > 0.96
    )


@pytest.mark.parametrize(
    ("block_size", "clumps"), [(40, 0), (8, 1)], ids=["in blocks", "as a clump"]
)
def test_skewed_buckets_produce_no_duplicate_or_false_links(
    spark, monkeypatch, block_size, clumps
):
    rng = np.random.default_rng(1)
    centres = []
    find_centres = embeddings._clump_centres
    monkeypatch.setattr(
        embeddings,
        "_clump_centres",
        lambda *args: centres.append(find_centres(*args)) or centres[0],
    )
    # The last two vectors lie outside the cluster's dense core but are linked to every vector in it.
    cluster = np.eye(24)[0] + np.concatenate(
        [0.008 * rng.normal(size=(120, 24)), 0.25 * np.eye(24)[1:3]]
    )
    plane, _ = np.linalg.qr(rng.normal(size=(24, 2)))
    chain = [
        plane @ [math.cos(angle), math.sin(angle)] for angle in np.arange(10) * 0.24
    ]
    vectors = rng.permutation(
        np.concatenate([cluster, cluster[:9], chain, rng.normal(size=(150, 24))])
    )
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    component_labels = by_hand.label_components(
        len(vectors), np.argwhere(adjacency).tolist()
    )

    with recorded(spark) as recording:
        result = group_similar_embeddings(
            make_df(spark, SCHEMA, enumerate(vectors.tolist())), block_size=block_size
        )
        expected = [
            (i, adjacency[i].sum() - 1, label, i == label)
            for i, label in enumerate(component_labels)
        ]
        assert_same_rows(result.drop("embedding"), expected)
    recording.assert_sound(python_allowed=True)
    assert len(centres[0]) == clumps


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [0.0, -0.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (9, [1.0, 2.0]),
        (9, [1.0, 2.0]),
        (8, [1e300, 2e300]),
        (None, [1e-300, 2e-300]),
    ]
    rows += [(20, [1.0, 2.0, 0.0]), (None, [-5.0])]
    result = group_similar_embeddings(
        with_colliding_columns(make_df(spark, SCHEMA, rows), "KEPT")
    ).collect()
    expected = [(i, 0, i, True) for i in range(len(invalid_vectors))]
    expected += [
        (9, 3, 8, False),
        (9, 3, 8, False),
        (8, 3, 8, True),
        (None, 3, 8, False),
    ]
    expected += [(20, 0, 20, True), (None, 0, None, True)]
    assert_same_rows(
        [(row.vec_id, row.n_links, row.component_id, row.kept) for row in result],
        expected,
    )
    assert_colliding_columns_unchanged(result, "vec_id")


def test_handles_empty_input(spark):
    assert group_similar_embeddings(make_df(spark, SCHEMA, [])).collect() == []
