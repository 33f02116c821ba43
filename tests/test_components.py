"""Tests for connected components, with and without graph contraction."""

import random
from collections import defaultdict

import pytest

from feedfold import frames
from feedfold.operators.components import connected_components
from feedfold.operators.identities import resolve_identities
from tests.support.results import make_df


def brute_force_components(edges):
    components = []
    for scope, src, dst in edges:
        endpoints = {(scope, src), (scope, dst)}
        overlapping = [component for component in components if component & endpoints]
        components = [
            component for component in components if not component & endpoints
        ] + [endpoints.union(*overlapping)]
    return set(map(frozenset, components))


@pytest.mark.parametrize(
    "links_per_task", [40, 10_000], ids=["contracted", "solved at once"]
)
def test_matches_brute_force_on_chain_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(6)
    edges = [("chain", f"{node:04}", f"{node + 1:04}") for node in range(500)]
    edges += [("star", "hub", f"{node:04}") for node in range(200)]
    edges += [("random", *map(str, rng.sample(range(400), 2))) for _ in range(220)]
    edges += [("tiny", "", "a\0b"), ("tiny", "a\0c", "d"), ("tiny", "d", "a\0c")]
    components = defaultdict(set)
    for row in connected_components(
        make_df(spark, "scope string, one string, other string", edges), links_per_task
    ).collect():
        components[row.scope, row.component].add((row.scope, row.node))
    assert set(map(frozenset, components.values())) == brute_force_components(edges)


def test_handles_hub_and_giant_component_without_broadcast(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    edges = [("one", 0, node) for node in range(1, 300)] + [
        ("one", 400, 401),
        ("two", 0, 1),
    ]
    components = defaultdict(set)
    for row in connected_components(
        make_df(spark, "scope string, one long, other long", edges), 100
    ).collect():
        components[row.scope, row.component].add((row.scope, row.node))
    assert set(map(frozenset, components.values())) == brute_force_components(edges)


def test_value_shared_by_many_keys_avoids_all_pairs_join(spark):
    df = spark.range(60_000).selectExpr(
        "'shop' AS bucket", "format_string('%05d', id) AS key", "'switchboard' AS phone"
    )
    groups_df = (
        resolve_identities(df, "bucket", "key", "phone")
        .groupBy("group_key", "group_size")
        .count()
    )
    assert groups_df.collect() == [("00000", 60_000, 60_000)]
