"""Tests that approximate queries stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import UTC

import pytest

from feedfold.operators.sketches import find_hot_keys
from feedfold.queries import accounts, contacts, get_equivalent_sql, notifications
from tests.support.results import load, run_sql


@pytest.fixture(params=["sf0.1", "awkward"])
def tables(request, test_data, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(test_data / request.param)


def is_within_tolerance(estimate, exact, tolerance):
    return abs(estimate - exact) <= max(tolerance, 2)


def test_distinct_keys(spark, tables):
    day_by_upload = {
        row["upload_id"]: row["received_at"].date()
        for row in load(tables, "upload_files")
    }
    keys_by_day = defaultdict(set)
    for row in load(tables, "account_uploads"):
        if row["upload_id"] in day_by_upload:
            keys_by_day[day_by_upload[row["upload_id"]]].add(row["account_id"])
    actual = sorted(accounts.approx_distinct_keys(spark, tables).collect())
    cumulative_keys = set()
    assert [row.upload_day for row in actual] == sorted(keys_by_day)
    for day, daily_estimate, cumulative_estimate in actual:
        cumulative_keys |= keys_by_day[day]
        assert is_within_tolerance(
            daily_estimate, len(keys_by_day[day]), 0.05 * len(keys_by_day[day])
        )
        assert is_within_tolerance(
            cumulative_estimate, len(cumulative_keys), 0.05 * len(cumulative_keys)
        )


def test_hot_keys(spark, tables):
    counts = Counter(row["account_id"] for row in load(tables, "account_uploads"))
    total = counts.total()
    actual = dict(accounts.approx_hot_keys(spark, tables).collect())
    assert actual.keys() >= {
        key for key, count in counts.items() if count >= 0.001 * total
    }
    assert all(
        counts[key] >= 0.0005 * total and abs(estimate - counts[key]) <= 0.0005 * total
        for key, estimate in actual.items()
    )


def test_detects_hot_key_at_threshold_in_million_rows(spark):
    df = spark.range(1_000_000).selectExpr(
        "CASE WHEN id % 1000 = 0 THEN NULL WHEN id % 2500 = 1 THEN -1 ELSE id END AS key"
    )
    ((key, estimate),) = find_hot_keys(df, "key").collect()
    assert key is None and 1_000 <= estimate <= 1_250


def test_merge_forecast(spark, tables):
    master_keys = defaultdict(set)
    upload_keys = defaultdict(set)
    for keys, table_name in [
        (master_keys, "contact_master"),
        (upload_keys, "contact_uploads"),
    ]:
        for row in load(tables, table_name):
            keys[row["bucket_name"]].add(row["email"])
    actual = contacts.approx_merge_forecast(spark, tables).collect()
    assert sorted(row.bucket_name for row in actual) == sorted(
        master_keys.keys() | upload_keys.keys()
    )
    for bucket, merged, matched, new in actual:
        exact = len(master_keys[bucket] | upload_keys[bucket])
        assert is_within_tolerance(merged, exact, 0.05 * exact)
        assert (
            is_within_tolerance(
                matched, len(master_keys[bucket] & upload_keys[bucket]), 0.1 * exact
            )
            and 0 <= matched <= merged
        )
        assert (
            is_within_tolerance(
                new, len(upload_keys[bucket] - master_keys[bucket]), 0.1 * exact
            )
            and 0 <= new <= merged
        )


def test_delivery_lag(spark, tables):
    lags_by_day = defaultdict(list)
    events_sql = f"({get_equivalent_sql(notifications.event_extract)}) JOIN notifications USING (seq)"
    for row in run_sql(
        tables,
        f"SELECT received_at, event_time FROM {events_sql} WHERE event_time IS NOT NULL",
    ).to_pylist():
        lags_by_day[row["received_at"].astimezone(UTC).date()].append(
            (row["received_at"] - row["event_time"]).total_seconds()
        )
    actual = notifications.approx_delivery_lag(spark, tables).collect()
    assert {row.received_day: row.notification_count for row in actual} == {
        day: len(lags) for day, lags in lags_by_day.items()
    }
    for day, count, *estimates in actual:
        sorted_lags = sorted(lags_by_day[day])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            low = max(math.floor((quantile - 0.005) * count), 1)
            high = min(math.ceil((quantile + 0.005) * count), count)
            assert (
                sorted_lags[low - 1] - 0.001
                <= estimate
                <= sorted_lags[high - 1] + 0.001
            )
