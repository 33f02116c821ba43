"""Jobs that analyze the workers' text logs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedfold.models.merge_duration import DurationModel, get_merge_durations
from feedfold.models.merge_failure import FailureModel, get_finished_attempts
from feedfold.operators import log_reports
from feedfold.sinks.versioned import append_if_absent
from feedfold.sources.tables import read_table
from feedfold.sources.worker_logs import parse_merge_attempts
from feedfold.status import STATISTICS
from feedfold.workspace import checkpoint_rows, new_folder_path

TRAINING_CUTOFF = datetime(2026, 2, 22, tzinfo=UTC)


def log_merge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logs into a typed history table with one row per merge attempt."""
    attempts = parse_merge_attempts(_read_logs(spark, data_dir), *STATISTICS)
    return append_if_absent(
        spark, new_folder_path(spark, "merge-history"), attempts, ["run_id", "entry_no"]
    )


def log_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's duration, time spent merging and crash status."""
    return log_reports.summarize_runs(_read_logs(spark, data_dir))


def merge_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report merges, failures, changed rows and master rewrite cost per day and bucket."""
    return log_reports.daily_report(_read_logs(spark, data_dir))


def lost_update_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost updates: merges that did not start from the master written by the previous merge."""
    return log_reports.lost_updates(_read_logs(spark, data_dir))


def upload_volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag merged uploads that are unusually small or large for their master."""
    return log_reports.find_volume_outliers(_read_logs(spark, data_dir))


def merge_duration_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on merges before ``cutoff`` and predict the duration of later merges."""
    train_df, test_df = _split_train_test(
        get_merge_durations(_read_logs(spark, data_dir)), cutoff
    )
    model = DurationModel.fit(train_df)
    predicted = model.predicted_seconds() if model else lit(None).cast("double")
    return test_df.select(
        "run_id", "entry_no", "actual_seconds", predicted.alias("predicted_seconds")
    )


def merge_failure_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on merge attempts before ``cutoff`` and score the failure risk of later attempts."""
    train_df, test_df = _split_train_test(
        get_finished_attempts(_read_logs(spark, data_dir)), cutoff
    )
    model = FailureModel.fit(train_df)
    scored = (
        model.score(test_df)
        if model
        else test_df.withColumn("failure_risk", lit(None).cast("double"))
    )
    return scored.select("run_id", "entry_no", "has_failed", "failure_risk")


def _read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "worker_logs")


def _split_train_test(
    attempts: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    attempts = checkpoint_rows(attempts)
    is_training = col("started_at") < lit(cutoff)
    return attempts.filter(is_training), attempts.filter(~is_training)
