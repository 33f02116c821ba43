"""Tests for joining rows to group aggregates when one skewed key holds half of the rows."""

import pytest

from feedfold import frames
from feedfold.session import using_settings
from tests.support.recording import recorded
from tests.support.results import get_physical_plan

# Lower the AQE thresholds so that a few thousand rows count as a skewed partition.
LOW_SKEW_THRESHOLD_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.mark.parametrize(
    ("limit", "join"),
    [(10**6, "BroadcastHashJoin"), (10**3, "SortMergeJoin(skew=true)")],
)
def test_uses_broadcast_join_below_threshold_and_skew_join_above(
    spark, as_if_large, monkeypatch, limit, join
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", limit)
    df = spark.range(20_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 0, id % 500) AS team", "xxhash64(id) AS tag"
    )
    with using_settings(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        joined_df = df.join(
            frames.broadcast_if_small(
                frames.aggregate_by(df, ["team"], size="count(*)")
            ),
            "team",
        )
        assert len(joined_df.collect()) == 20_000
    assert join in get_physical_plan(joined_df)


def test_checkpoint_and_sum_runs_in_single_job(spark):
    with recorded(spark) as metrics:
        df, total = frames.checkpoint_and_sum(spark.range(100), "id")
    assert (metrics.jobs, total, df.columns, df.count()) == (1, 4950, ["id"], 100)


def test_checkpoint_and_sum_returns_zero_for_empty_inputs(spark):
    empty_at_runtime_df = (
        spark.range(9).filter("hash(id) = 0").repartition(3).distinct()
    )
    for df in (
        frames.create_empty_df(spark, "id bigint"),
        spark.range(0),
        empty_at_runtime_df,
    ):
        assert frames.checkpoint_and_sum(df)[1] == 0
