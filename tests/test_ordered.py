"""Tests that partitioned scans match standard window functions without sending a large group to a single task."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    last,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from feedfold.operators.ordered import (
    first_after,
    max_before,
    last_before,
    with_row_number,
    sum_before,
    with_running_aggregates,
)
from tests.support.results import assert_same_rows

ROW_COUNT = 6_000


@pytest.fixture
def rows(spark):
    """Return skewed rows: half have a null group key, with values so sparse that some partitions hold only nulls."""
    return spark.range(ROW_COUNT).selectExpr(
        "IF(id % 2 = 0, NULL, id % 301) AS team",
        "xxhash64(id) AS place",
        "IF(id % 2500 = 0 OR id % 6 = 1, id % 997, NULL) AS value",
    )


def get_max_partition_size(df):
    return max(
        Counter(
            row.task for row in df.withColumn("task", spark_partition_id()).collect()
        ).values()
    )


@pytest.mark.parametrize("slices", ["one", "many"])
def test_running_aggregates_match_window_functions(request, rows, slices):
    if slices == "many":
        request.getfixturevalue("as_if_large")
    value = col("value")
    actual_df = with_running_aggregates(
        rows,
        ["team"],
        ["place"],
        total=sum_before(value),
        most=max_before(value),
        last=last_before(value),
        next=first_after(value),
    )
    window = Window.partitionBy("team").orderBy("place")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = rows.select(
        "*",
        zeroifnull(F.sum(value).over(preceding_window)).alias("total"),
        F.max(value).over(preceding_window).alias("most"),
        last(value, True).over(preceding_window).alias("last"),
        first(value, True).over(following_window).alias("next"),
    )
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize("by", [["team"], []])
def test_row_numbers_match_window_function(rows, as_if_large, by):
    expected_df = rows.withColumn(
        "number", row_number().over(Window.partitionBy(*by).orderBy("place"))
    )
    assert_same_rows(with_row_number(rows, by, ["place"], "number"), expected_df)


def test_skewed_group_is_split_across_partitions(rows, as_if_large):
    assert (
        get_max_partition_size(
            with_running_aggregates(
                rows, ["team"], ["place"], total=sum_before(col("value"))
            )
        )
        < ROW_COUNT / 4
    )
    assert (
        get_max_partition_size(with_row_number(rows, ["team"], ["place"], "number"))
        < ROW_COUNT / 4
    )
