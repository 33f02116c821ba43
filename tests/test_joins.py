"""Tests that lookup joins match regular joins and handle key skew without adaptive query execution."""

import pytest
from pyspark.sql.functions import spark_partition_id

from feedfold import frames
from feedfold.joins import LookupTable
from feedfold.queries import accounts, contacts, notifications, service
from feedfold.session import using_settings
from tests.support.results import assert_same_rows


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which half of the rows have team 0 and a tenth have a null team."""
    team_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 != 1 THEN id % 500 END AS team"
    )
    return spark.range(8_000, numPartitions=8).selectExpr(team_expr, "id")


@pytest.fixture
def facts(spark):
    return spark.range(400).selectExpr("nullif(id, 399) AS team", "-id AS fact")


@pytest.mark.parametrize("limit", [10**6, 0], ids=["broadcast", "salted"])
def test_lookup_join_matches_regular_join_for_each_join_type(
    as_if_large, monkeypatch, rows, facts, limit
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", limit)
    lookup = LookupTable(facts, ["team"])
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert_same_rows(
            lookup.join(rows, ["id"], how), rows.join(facts, "team", how).collect()
        )
    assert lookup.join(rows.limit(0), ["id"]).collect() == []


def test_salted_join_spreads_skewed_key_across_partitions(
    spark, as_if_large, monkeypatch, rows, facts
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    with using_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        joined_df = LookupTable(facts, ["team"]).join(rows, ["id"])
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 8_000 / 6


@pytest.mark.parametrize(
    "query",
    [
        service.merge_service_typed,
        contacts.master_rollback,
        accounts.late_overwrites,
        notifications.object_exists,
    ],
)
def test_queries_return_same_rows_with_broadcast_disabled(
    spark, awkward_dir, monkeypatch, query
):
    expected = query(spark, awkward_dir).collect()
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    assert expected and sorted(
        map(repr, query(spark, awkward_dir).collect())
    ) == sorted(map(repr, expected))
