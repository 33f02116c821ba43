"""Tests for quality metrics against the reference implementation, and for host blocking."""

import random

import numpy as np
import pytest

from feedfold.llm.host_quality import (
    METRIC_COLUMNS,
    fit_beta_prior,
    evaluate_host_quality,
    with_quality_metrics,
)
from tests.llm import by_hand
from tests.llm.corpora import (
    assert_colliding_columns_unchanged,
    make_documents,
    prose,
    with_colliding_columns,
)
from tests.support.results import make_df


def test_metrics_and_base_rules_on_edge_cases_and_repetitive_texts(spark, odd_rows):
    rng = random.Random(2)
    repetitive = [
        (100, "".join(rng.choices(["a ", "b ", "a\n"], k=rng.randrange(60))), "c")
        for _ in range(200)
    ]
    metrics_df = with_quality_metrics(
        with_colliding_columns(
            make_documents(spark, odd_rows + repetitive), "n_words", "kept"
        )
    )
    result = evaluate_host_quality(metrics_df).collect()
    assert len(result) == len(odd_rows) + len(repetitive)
    for row in result:
        assert {
            name: row[name] for name in METRIC_COLUMNS
        } == by_hand.compute_text_metrics(row.text)
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.kept and row.base_failed)
    assert_colliding_columns_unchanged(result)


def test_blocks_host_only_with_sufficient_evidence(spark, as_if_large):
    hosts = {f"usual{i}": (40, i % 8) for i in range(40)}
    hosts |= {"spam": (60, 45), "new": (4, 3), None: (60, 50)}
    rows = [
        (i, "too short" if i < failures else prose(i, 30), host)
        for host, (count, failures) in hosts.items()
        for i in range(count)
    ]
    passing_rows = (
        evaluate_host_quality(with_quality_metrics(make_documents(spark, rows)))
        .filter("NOT rule_failed")
        .collect()
    )
    assert len(passing_rows) == sum(
        count - failures for count, failures in hosts.values()
    )
    assert {row.source for row in passing_rows if not row.kept} == {"spam"}
    rates = {row.source: row.host_failure_rate for row in passing_rows}
    assert rates[None] < rates["new"] < 0.5 < rates["spam"] < 0.75


def test_recovers_beta_prior_from_hosts_of_varying_size(spark):
    rng = np.random.default_rng(3)
    counts = rng.integers(1, 60, 5_000)
    failures = rng.binomial(counts, rng.beta(2, 8, len(counts)))
    hosts = make_df(
        spark,
        "documents bigint, failures bigint",
        zip(counts.tolist(), failures.tolist()),
    )
    assert fit_beta_prior(hosts) == pytest.approx((2, 8), rel=0.2)


@pytest.mark.parametrize(
    "rows", [[], [(1, "short"), (2, None)]], ids=["empty", "all fail"]
)
def test_handles_input_with_no_passing_documents(spark, rows):
    assert [
        row.kept
        for row in evaluate_host_quality(
            with_quality_metrics(make_documents(spark, rows))
        ).collect()
    ] == [False] * len(rows)
