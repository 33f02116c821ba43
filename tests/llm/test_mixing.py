"""Test source targets against a reference implementation, and the sampling rates and copy counts that meet them."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from feedfold.llm import mixing
from tests.llm import by_hand
from tests.llm.corpora import (
    assert_colliding_columns_unchanged,
    make_documents,
    with_colliding_columns,
)
from tests.support.recording import recorded
from tests.support.results import assert_same_rows, make_df

SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHTS = mixing.cycling_weights([5, 2, 1])


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: [5, 2, 1][i % 3] for i, name in enumerate(names)}, {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in sizes.keys() - capped
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name in sizes.keys() - capped
            if weights[name] * scale > 3 * sizes[name]
        }
        if not newly_capped:
            return {name: weight * scale for name, weight in weights.items()} | capped
        capped |= newly_capped


def test_exponentially_tilted_rates_meet_source_targets_regardless_of_partitioning(
    spark, request
):
    rng = random.Random(8)
    doc_counts = {"Z": 8, "a": 900, "b": 200, "é": 230, "📦": 300, None: 100}
    rows = [
        (i, source, int(rng.lognormvariate(4, 1)))
        for source in doc_counts
        for i in range(doc_counts[source])
    ]
    rows += [(None, "a", 50)] * 800 + [
        (1, "empty", 0),
        (2, "empty", None),
        (3, "b", None),
    ]
    sizes_df = with_colliding_columns(make_df(spark, SCHEMA, rows), "target")
    actual = mixing.balance_sources(sizes_df, WEIGHTS).collect()
    by_source = defaultdict(list)
    for row in actual:
        by_source[row.source].append(row)
    targets = reference_targets(
        {
            source: sum(row.size or 0 for row in group)
            for source, group in by_source.items()
        }
    )

    assert (
        len(actual) == len(rows) and targets["Z"] == 3 * by_source["Z"][0].source_size
    )
    for source, group in by_source.items():
        assert group[0].target == pytest.approx(targets[source])
        assert sum(row.rate * (row.size or 0) for row in group) == pytest.approx(
            targets[source], rel=1e-5
        )
        assert sum(row.copies * (row.size or 0) for row in group) == pytest.approx(
            targets[source], rel=0.003
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in group
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in group
            if row.size and 0 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
    assert_colliding_columns_unchanged(actual)

    request.getfixturevalue("as_if_large")
    with recorded(spark) as recording:
        assert_same_rows(
            mixing.balance_sources(sizes_df.repartition(3), WEIGHTS).collect(), actual
        )
    recording.assert_sound()


def test_repeats_rows_according_to_named_weights(spark):
    sizes_df = make_df(
        spark, SCHEMA, [(1, "wanted", 10), (2, None, 10), (3, "other", 10)]
    )
    mixed_df = mixing.repeat_rows(
        mixing.balance_sources(sizes_df, mixing.named_weights({"wanted": 2, None: 1}))
    )
    assert_same_rows(mixed_df.select("doc_id", "copy"), [(1, 0), (1, 1), (2, 0)])


def test_word_count_on_edge_case_rows(spark, odd_rows):
    for text, count in (
        make_documents(spark, odd_rows)
        .select("text", mixing.word_count(col("text")))
        .collect()
    ):
        assert count == len(by_hand.split_words(text))


def test_handles_empty_input(spark):
    assert mixing.balance_sources(make_df(spark, SCHEMA, []), WEIGHTS).collect() == []
