"""Tests for glob patterns, routing and the feed registry."""

import random
from fnmatch import fnmatchcase

import pytest

from feedfold import Feed, FeedRegistry, Layout
from feedfold.feeds import FEED_SCHEMA
from feedfold.functions.globs import matches_glob
from tests.support.awkward_tables import FEEDS
from tests.support.results import evaluate, make_df

REGISTRY = FeedRegistry(Feed(*feed) for feed in reversed(FEEDS))


def route_keys(spark, registry, keys):
    rows = registry.route(
        make_df(spark, "object_key string", [(key,) for key in keys])
    ).collect()
    return {
        row.object_key: (row.route, row.feed_name, row.master_key, row.primary_key)
        for row in rows
    }


def test_glob_matching_agrees_with_fnmatch(spark):
    rng = random.Random(5)
    tokens = [
        "*",
        "*",
        "?",
        "a",
        "b",
        "/",
        ".",
        "[",
        "]",
        "!",
        "\\",
        "^",
        "$",
        "'",
        "[a-b]",
        "[!a]",
        "[]a]",
        "[b-a]",
        "[!]]",
        "[a-]",
        "[&&^]",
    ]
    patterns = ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(250)]
    texts = [
        "".join(rng.choices("aabbA/.[]!-\\^&\n📦", k=rng.randrange(5)))
        for _ in range(600)
    ]
    actual = evaluate(
        spark,
        f"transform(array(text), key -> array({', '.join(matches_glob('key', pattern) for pattern in patterns)}))[0]",
        texts,
    )
    assert actual == [
        [fnmatchcase(text, pattern) for pattern in patterns] for text in texts
    ]


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    assert evaluate(
        spark, matches_glob("text", "*a" * 30 + "*b"), ["a" * 1_000, "a" * 1_000 + "b"]
    ) == [False, True]


def test_routes_keys_to_first_matching_feed_or_default(spark):
    unrouted = ("none", None, None, None)
    expected = {
        "user/orders.csv": ("registered", "Orders", "mstr/orders.csv", "No"),
        "user/orders/a/b.csv": ("registered", "Orders", "mstr/orders.csv", "No"),
        "user/orders_rush_1.csv": ("registered", "Rush", "mstr/rush.csv", "No"),
        "partner/a.csv": ("registered", "Partners", "mstr/partner.csv", "Id"),
        "user/orders.CSV": ("default", "orders.CSV", "mstr/orders.CSV", "Id"),
        "user/orders.csv\n": ("default", "orders.csv\n", "mstr/orders.csv\n", "Id"),
        "user/superuser/a.csv": (
            "default",
            "superuser/a.csv",
            "mstr/superuser/a.csv",
            "Id",
        ),
        **dict.fromkeys(
            ["orders.csv", "old/user/orders.csv", "mstr/orders.csv", "User/a.csv", ""],
            unrouted,
        ),
    }
    assert route_keys(spark, REGISTRY, [*expected, None]) == {
        **expected,
        None: unrouted,
    }
    for key, (_, *expected_fields) in expected.items():
        feed = REGISTRY.feed_for(key)
        assert [
            getattr(feed, name, None)
            for name in ("feed_name", "master_key", "primary_key")
        ] == expected_fields


def test_empty_registry_routes_with_custom_layout(spark):
    registry = FeedRegistry(layout=Layout("in/", "golden/", "code"))
    assert route_keys(spark, registry, ["in/a", "user/a"]) == {
        "in/a": ("default", "a", "golden/a", "code"),
        "user/a": ("none", None, None, None),
    }


def test_routing_scales_to_thousand_feeds(spark):
    registry = FeedRegistry(
        Feed(number, f"feed {number}", f"user/f{number}_*", f"mstr/{number}", "Id")
        for number in range(1_000)
    )
    keys_df = spark.range(1_000).selectExpr(
        "id", "'user/f' || id || '_x' AS object_key"
    )
    assert registry.route(keys_df).filter("priority = id").count() == 1_000


def test_registry_round_trips_through_table(spark):
    assert FeedRegistry.from_table(REGISTRY.to_table(spark)).feeds == REGISTRY.feeds


def test_rejects_duplicate_feed_priorities(spark):
    with pytest.raises(ValueError, match="same priority"):
        FeedRegistry.from_table(make_df(spark, FEED_SCHEMA, FEEDS[:1] * 2))
