"""Tests for the conditional random field: agreement with brute-force enumeration, and held-out accuracy."""

import zlib
from itertools import product

import numpy as np
import pytest

from feedfold.llm import chain_crf, queries
from feedfold.llm.line_quality import LineQualityModel
from tests.llm.corpora import (
    assert_colliding_columns_unchanged,
    make_documents,
    prose,
    with_colliding_columns,
)
from tests.support.results import make_df, load

LABEL_SCHEMA = "doc_id bigint, quality int"


def junk(seed, words):
    """Generate deliberately corrupted text."""
    return prose(seed, words).replace(" ", "### ")


def test_marginals_loss_and_gradient():
    rng = np.random.default_rng(7)
    lengths = np.array([4, 0, 1, 3])
    features = rng.normal(size=(8, 3))
    weights = rng.normal(size=4)
    labels = rng.integers(0, 2, 8)
    label_seqs = np.array(list(product([0, 1], repeat=8)))
    transition_idx = np.array([0, 1, 2, 5, 6])
    agreements = (
        label_seqs[:, transition_idx] == label_seqs[:, transition_idx + 1]
    ).sum(axis=1)
    probs = np.exp(label_seqs @ features @ weights[:-1] + weights[-1] * agreements)
    probs /= probs.sum()

    def loss_fn(params):
        return chain_crf.loss_and_gradient(params, features, labels, lengths)

    assert chain_crf.marginals(weights, features, lengths) == pytest.approx(
        probs @ label_seqs
    )
    assert loss_fn(weights)[0] == pytest.approx(
        -np.log(probs[(label_seqs == labels).all(axis=1)][0])
    )
    numerical_grad = [
        (loss_fn(weights + step)[0] - loss_fn(weights - step)[0]) / 2e-6
        for step in np.eye(4) * 1e-6
    ]
    assert loss_fn(weights)[1] == pytest.approx(numerical_grad, abs=1e-6)


def test_labels_individual_lines_and_scores_edge_case_rows(spark, odd_rows):
    examples = [(100 + i, (junk, prose)[i % 2](i, 80)) for i in range(200)]
    labels = [(doc_id, doc_id % 2) for doc_id, _ in examples] + [
        (None, 1),
        (1, 1),
        (5, None),
        (101, 1),
        (999, 0),
    ]
    corpus = with_colliding_columns(make_documents(spark, examples + odd_rows), "label")
    model = LineQualityModel.fit(corpus, make_df(spark, LABEL_SCHEMA, labels))

    clean = prose("good", 300)
    corrupted = junk("bad", 100)
    result = model.score(
        with_colliding_columns(
            make_documents(spark, [*odd_rows, (50, f"{clean}\n{corrupted}")]), "score"
        )
    ).collect()
    scores = {row.doc_id: row.score for row in result}
    assert scores[50] == pytest.approx(len(clean) / len(clean + corrupted), abs=0.05)
    assert (
        scores[1] == scores[2] == scores[3] == 0
        and scores[None] > 0.9
        and scores[2**62] > 0.9
    )
    assert len(result) == len(odd_rows) + 1 and all(
        0 <= row.score <= 1 for row in result
    )
    assert_colliding_columns_unchanged(result)


def test_empty_training_set_gives_neutral_score(spark):
    model = LineQualityModel.fit(
        make_documents(spark, []), make_df(spark, LABEL_SCHEMA, [])
    )
    assert model.score(make_documents(spark, [(1, "a line")])).first().score == 0.5
    assert model.score(make_documents(spark, [])).collect() == []


def test_held_out_accuracy_on_sample_tables(spark, test_data):
    result = {
        row.doc_id: row
        for row in queries.quality_scores(spark, str(test_data / "sf0.01")).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in result.items()
    )
    labels = [
        row
        for row in load(test_data / "sf0.01", "labels")
        if result[row["doc_id"]].held_out
    ]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    result[row["doc_id"]].predicted == quality
                    for row in labels
                    if row["quality"] == quality
                ]
            )
            > 0.9
        )
