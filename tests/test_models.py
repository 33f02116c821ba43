"""Tests for model accuracy on held-out rows and behaviour with little or no training data. Small inputs are synthetic."""

import math
import statistics
from datetime import UTC, datetime

import pytest

from feedfold import Feed, FeedRegistry
from feedfold.frames import checkpoint_and_sum
from feedfold.models.column_renames import suggest_renames
from feedfold.models.merge_duration import DurationModel
from feedfold.models.merge_failure import FailureModel
from feedfold.queries import get_equivalent_sql, logs, objects
from tests.support.one_at_a_time import ReferenceService
from tests.support.results import make_df, run_sql

LONG_AGO = datetime(2000, 1, 1, tzinfo=UTC)
TIMING_SCHEMA = (
    "stg_file_size bigint, mstr_prev_file_size bigint, actual_seconds double"
)


@pytest.fixture(scope="module")
def tables(test_data):
    return str(test_data / "sf0.1")


def test_duration_model_outperforms_median_baseline(spark, tables):
    train_durations, test_durations = {}, {}
    for row in run_sql(tables, get_equivalent_sql(logs.log_merge_history)).to_pylist():
        if row["status"] == "Success" and None not in (
            row["stg_file_size"],
            row["mstr_prev_file_size"],
        ):
            split = (
                train_durations
                if row["started_at"] < logs.TRAINING_CUTOFF
                else test_durations
            )
            split[row["run_id"], row["entry_no"]] = (
                row["finished_at"] - row["started_at"]
            ).total_seconds()
    predictions = logs.merge_duration_model(spark, tables).collect()
    assert {
        (row.run_id, row.entry_no): row.actual_seconds for row in predictions
    } == test_durations
    median = statistics.median(train_durations.values())
    assert (
        sum(abs(row.predicted_seconds - row.actual_seconds) for row in predictions)
        < sum(abs(median - duration) for duration in test_durations.values()) / 4
    )


@pytest.mark.parametrize(
    "merges",
    [
        [(10, 0, 2.0)],
        [(10, 10, 2.0), (20, 20, 3.0)],
        [(10, 0, 2.0), (10, 0, 2.0), (10, 0, 2.01)],
    ],
)
def test_duration_model_fits_tiny_or_collinear_training_data(spark, merges):
    train_df = make_df(spark, TIMING_SCHEMA, merges)
    predictions = train_df.select(
        DurationModel.fit(train_df).predicted_seconds()
    ).collect()
    assert [row[0] for row in predictions] == pytest.approx(
        [merge[2] for merge in merges], abs=0.05
    )


def test_failure_model_ranks_failed_attempts_higher(spark, tables):
    predictions = logs.merge_failure_model(spark, tables).collect()
    failed, passed = (
        [row.failure_risk for row in predictions if row.has_failed == label]
        for label in (True, False)
    )
    assert (
        statistics.mean(
            (pos > neg) + (pos == neg) / 2 for pos in failed for neg in passed
        )
        > 0.85
    )
    assert sum(failed + passed) == pytest.approx(len(failed), rel=0.2)


def test_failure_model_scores_unseen_names_when_trained_without_failures(spark):
    model = FailureModel.fit(
        make_df(
            spark,
            "bucket_name string, object_key string, has_failed boolean",
            [("a", "user/1.csv", False)],
        )
    )
    (prediction,) = model.score(
        make_df(spark, "bucket_name string, object_key string", [("new", "")])
    ).collect()
    assert 0 <= prediction.failure_risk < 0.5


def test_failure_model_scores_in_session_with_observed_metric(spark):
    rows = [("a", "user/1.csv", False), ("b", "user/1.txt", True)]
    attempts_df = make_df(
        spark, "bucket_name string, object_key string, has_failed boolean", rows
    )
    checkpoint_and_sum(attempts_df)
    risks = {
        row.has_failed: row.failure_risk
        for row in FailureModel.fit(attempts_df).score(attempts_df).collect()
    }
    assert risks[False] < 0.5 < risks[True]


def test_suggested_feed_matches_routed_feed(spark, tables):
    suggestions = objects.feed_suggestion_model(spark, tables).collect()
    assert (
        statistics.mean(
            row.suggested_priority == row.routed_priority
            for row in suggestions
            if row.routed_priority is not None
        )
        > 0.95
    )
    assert any(row.routed_priority is None for row in suggestions)
    stored = ReferenceService(tables).objects
    predictions = {
        (stored[row[:2]]["file_text"], row.suggested_priority, row.confidence)
        for row in suggestions
    }
    assert len(predictions) == len({text for text, _, _ in predictions})


@pytest.mark.parametrize(
    ("query", "highest"),
    [
        (logs.merge_duration_model, math.inf),
        (logs.merge_failure_model, 1),
        (objects.feed_suggestion_model, 1),
    ],
)
def test_predictions_are_in_range_for_edge_cases_and_null_without_training_data(
    spark, awkward_dir, query, highest
):
    predictions = [row[-1] for row in query(spark, awkward_dir).collect()]
    assert predictions and all(
        math.isfinite(value) and 0 <= value <= highest for value in predictions
    )
    assert {row[-1] for row in query(spark, awkward_dir, LONG_AGO).collect()} == {None}


def test_detects_renames_by_name_or_values_but_not_position_alone(spark):
    files = {
        "mstr/parts.csv": "No,Colour,Supplier,Weight\n1,red,Acme Ltd,1.5\n2,blue,Bolt Co,2.5\n3,red,Acme Ltd,0.5\n",
        "user/parts by name": "No,Colour,Weight,supplier_name\n4,red,1.0,Cog Works\n",
        "user/parts by values": "No,Supplier,Weight,Hue\n4,Cog Co,1.0,red\n5,Cog Co,1.0,blue\n6,Cog Co,1.0,red\n",
        "user/parts two": "No,Color,Supplier,Weight kg\n4,green,Cog Works,7.5\n",
        "user/parts unrelated": "No,Colour,Supplier,Price\n4,red,Cog Works,9.9\n",
        "user/parts only added": "No,Colour,Supplier,Weight,Weight 2\n4,red,Cog Works,1.5,1.5\n",
        "user/parts broken": 'No,Color\n4,"red\n',
    }
    store_df = make_df(
        spark,
        "bucket_name string, object_key string, file_text string",
        [("shop", *file) for file in files.items()],
    )
    renames = suggest_renames(
        store_df,
        FeedRegistry([Feed(0, "Parts", "user/parts*", "mstr/parts.csv", "No")]),
    ).collect()
    assert {
        (row.object_key, row.upload_column, row.master_column) for row in renames
    } == {
        ("user/parts by name", "supplier_name", "Supplier"),
        ("user/parts by values", "Hue", "Colour"),
        ("user/parts two", "Color", "Colour"),
        ("user/parts two", "Weight kg", "Weight"),
    }


def test_rename_suggestions_have_high_precision_and_recall(spark, tables):
    def normalize(column):
        return column.strip().lower().removesuffix("_v2")

    reference = ReferenceService(tables)
    expected = set()
    for name, upload, target, _ in reference.targets():
        master = reference.masters.get(target)
        if master and not master.faults and not upload.faults:
            missing = {
                normalize(column): column
                for column in master.columns
                if column not in upload.columns
            }
            added = [
                column for column in upload.columns if column not in master.columns
            ]
            expected |= {
                (*name, column, missing[normalize(column)])
                for column in added
                if normalize(column) in missing
            }
    actual = {
        (*row[:2], row.upload_column, row.master_column)
        for row in objects.column_rename_suggestions(spark, tables).collect()
    }
    assert len(actual & expected) >= 0.95 * max(len(actual), len(expected)) > 0
