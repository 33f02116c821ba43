"""Test unigram scores against reference counts, and training of the neural language model."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from feedfold.llm import lm_scoring, queries
from feedfold.llm.lm_scoring import END_TOKEN, LmSettings, score_documents
from feedfold.llm.log_bilinear import LogBilinear
from tests.llm import by_hand
from tests.llm.corpora import make_documents, with_colliding_columns
from tests.support.recording import recorded


def tokens(text):
    return [*by_hand.split_words(by_hand.ascii_lower(text)), END_TOKEN]


def test_model_is_normalized_and_converges_with_nce():
    rng = np.random.default_rng(9)
    model = LogBilinear(np.full(5, 0.2), context=2, dimensions=8)
    symbols = (np.arange(500) % 5).astype(np.uint16)
    contexts = model.contexts_of(symbols, np.array([0, 1, 500]))
    assert contexts[:4].tolist() == [[5, 5], [5, 5], [1, 5], [2, 1]]
    for _ in range(100):
        model.step(
            model.nce_gradient(contexts, symbols, rng.integers(0, 5, 10)),
            learning_rate=0.15,
        )
    assert model.log_probabilities(contexts, symbols).mean() > -0.1
    assert np.exp(
        model.log_probabilities(np.tile([0, 3], (5, 1)), np.arange(5))
    ).sum() == pytest.approx(1, abs=1e-5)


def test_token_counts_and_base_scores_on_edge_case_rows(spark, odd_rows):
    counts = Counter(
        token
        for doc_id, text, _ in odd_rows
        if doc_id not in (6, 11)
        for token in tokens(text)
    )
    total = counts.total()
    tokens_by_doc = {doc_id: tokens(text) for doc_id, text, _ in odd_rows}
    corpus_df = with_colliding_columns(make_documents(spark, odd_rows), "score")
    smoothed_total = total + len(counts) + 1
    with recorded(spark) as recording:
        actual = score_documents(corpus_df, col("doc_id").isin(6, 11)).collect()
    recording.assert_sound(python_allowed=True)
    assert len(actual) == len(odd_rows)
    for row in actual:
        token_counts = [counts[token] for token in tokens_by_doc[row.doc_id]]
        assert row[1:5] == (
            row.doc_id in (6, 11),
            len(token_counts),
            sum(count > 0 for count in token_counts),
            total,
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 1) / smoothed_total) for count in token_counts)
        )
        assert -math.inf < row.score < 0


def test_scores_reflect_word_order_and_rare_word_frequency(spark):
    cycle = [f"word{i}" for i in range(20)]
    training_rows = [(doc_id, " ".join(cycle * 20)) for doc_id in range(60)] + [
        (60, "going going going doing")
    ]
    held_out_texts = [
        " ".join(cycle),
        " ".join(random.Random(1).sample(cycle, 20)),
        "going",
        "doing",
    ]
    docs_df = make_documents(
        spark,
        training_rows + [(100 + i, text) for i, text in enumerate(held_out_texts)],
    )
    settings = LmSettings(frequent_tokens=21, batch_tokens=64, averagings=2)
    scored_df = (
        score_documents(docs_df, col("doc_id") >= 100, settings)
        .filter("held_out")
        .orderBy("doc_id")
    )
    ordered, shuffled, seen_three_times, seen_once = scored_df.collect()
    assert (
        shuffled.score < shuffled.base_score and ordered.score > ordered.base_score / 2
    )
    assert seen_three_times.score - seen_once.score == pytest.approx(
        math.log10(4 / 2), abs=1e-4
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "never seen")]], ids=["empty", "all held out"]
)
def test_handles_empty_training_set(spark, rows):
    assert score_documents(make_documents(spark, rows), lit(True)).collect() == [
        (1, True, 3, 0, 0, 0.0, pytest.approx(0, abs=1e-6)) for _ in rows
    ]


def test_model_outperforms_unigram_baseline_on_held_out_sample_data(spark, test_data):
    held_out_df = queries.language_model_scores(
        spark, str(test_data / "sf0.01")
    ).filter("held_out")
    assert (
        held_out_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
        > 0.03
    )


def test_counts_large_vocabulary_without_shuffling_one_row_per_word(spark):
    rows = [
        (doc_id, " ".join(f"w{doc_id % 5}_{i}" for i in range(4_000)))
        for doc_id in range(10)
    ]
    with recorded(spark) as recording:
        actual = score_documents(
            make_documents(spark, rows).repartition(4), col("doc_id").isin(0, 5)
        ).collect()
    assert sorted(row[:5] for row in actual) == [
        (doc_id, doc_id % 5 == 0, 4_001, 4_001 if doc_id % 5 else 1, 32_008)
        for doc_id in range(10)
    ]
    assert recording.shuffled_rows < 4_000


def test_precomputed_log_normalizers_give_same_probabilities(spark):
    rng = np.random.default_rng(3)
    model = LogBilinear(np.full(20, 0.05), context=2, dimensions=8)
    contexts = rng.integers(0, 21, (500, 2))
    targets = rng.integers(0, 20, 500)
    model.step(
        model.nce_gradient(contexts, targets, rng.integers(0, 20, 10)),
        learning_rate=0.5,
    )
    log_normalizers = lm_scoring._precompute_log_normalizers(spark, model).value
    expected = model.log_probabilities(contexts, targets)
    assert model.log_probabilities(contexts, targets, log_normalizers) == pytest.approx(
        expected, abs=1e-5
    )
