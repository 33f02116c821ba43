"""Reports on merge history. Each function takes the table of worker log entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_divide

from feedfold.frames import aggregate_by, broadcast_if_small, stack
from feedfold.functions.clock import MICROS_PER_SECOND, micros_between, utc_date
from feedfold.functions.sql import total
from feedfold.operators.ordered import (
    last_before,
    compute_medians,
    with_running_aggregates,
)
from feedfold.sources.worker_logs import COMPLETED, parse_merge_attempts
from feedfold.status import SUCCESS
from feedfold.workspace import checkpoint_rows

_ATTEMPT_KEYS = ["run_id", "entry_no"]
_LOG_MASTER_KEYS = ["bucket_name", "mstr_file_name"]
_IS_SUCCESS = f"status = '{SUCCESS}'"


def summarize_runs(logs: DataFrame) -> DataFrame:
    """Return each worker run's start and end times, attempt counts, busy time and completion status."""
    entries = logs.selectExpr(
        "run_id", "logged_at", f"entry_text = '{COMPLETED}' AS completes"
    )
    attempts = parse_merge_attempts(logs).select(
        *_ATTEMPT_KEYS, micros_between("started_at", "finished_at").alias("busy")
    )
    return aggregate_by(
        stack([entries, attempts]),
        ["run_id"],
        started_at="min(logged_at)",
        ended_at="max(logged_at)",
        attempt_count="count(entry_no)",
        unfinished_count="count(entry_no) - count(busy)",
        busy_seconds=f"{total('busy')} / {MICROS_PER_SECOND}",
        is_completed="bool_or(completes)",
    )


def daily_report(logs: DataFrame) -> DataFrame:
    """Return merge counts, changed row counts and write amplification per day and bucket."""
    attempts = parse_merge_attempts(
        logs, "update_count", "new_record_count", "stg_file_size", "mstr_new_file_size"
    )
    report = aggregate_by(
        attempts.withColumn("merge_day", utc_date("started_at")),
        ["merge_day", "bucket_name"],
        attempt_count="count(*)",
        success_count=f"count_if({_IS_SUCCESS})",
        failure_count=f"count_if(status NOT IN ('{SUCCESS}', ''))",
        rows_updated=total("update_count", where=_IS_SUCCESS),
        rows_added=total("new_record_count", where=_IS_SUCCESS),
        bytes_uploaded=total("stg_file_size", where=_IS_SUCCESS),
        bytes_written=total("mstr_new_file_size", where=_IS_SUCCESS),
    )
    return report.withColumn(
        "write_amplification", try_divide("bytes_written", "bytes_uploaded")
    )


def lost_updates(logs: DataFrame) -> DataFrame:
    """Find merges whose starting master row count differs from the count written by the previous merge.

    ``finding`` is ``reset`` if the master was empty, and ``shrunk`` or ``grown`` otherwise.
    """
    required_columns = ["mstr_file_name", "mstr_prev_row_count", "mstr_new_row_count"]
    merges = (
        parse_merge_attempts(logs, *required_columns)
        .dropna(subset=required_columns)
        .select(*_ATTEMPT_KEYS, "bucket_name", "started_at", *required_columns)
    )
    with_expected_rows = with_running_aggregates(
        merges.withColumnRenamed("mstr_prev_row_count", "found_rows"),
        _LOG_MASTER_KEYS,
        ["started_at", *_ATTEMPT_KEYS],
        expected_rows=last_before(col("mstr_new_row_count")),
    )
    finding = "CASE WHEN found_rows = 0 THEN 'reset' WHEN found_rows < expected_rows THEN 'shrunk' ELSE 'grown' END"
    mismatches = with_expected_rows.filter("found_rows != expected_rows")
    return mismatches.selectExpr(
        *_ATTEMPT_KEYS,
        *_LOG_MASTER_KEYS,
        "expected_rows",
        "found_rows",
        f"{finding} AS finding",
    )


def find_volume_outliers(
    logs: DataFrame, factor: int = 10, min_merges: int = 5
) -> DataFrame:
    """Find merged uploads with a row count below ``median / factor`` or above ``median * factor`` for their master."""
    required_columns = ["mstr_file_name", "stg_row_count"]
    successes = (
        parse_merge_attempts(logs, *required_columns)
        .filter(_IS_SUCCESS)
        .dropna(subset=required_columns)
    )
    merges = checkpoint_rows(
        successes.select(*_ATTEMPT_KEYS, "bucket_name", *required_columns)
    )
    medians = compute_medians(merges, _LOG_MASTER_KEYS, "stg_row_count").filter(
        col("value_count") >= min_merges
    )

    direction = f"""CASE WHEN CAST(stg_row_count AS DECIMAL(19)) * {factor} < median THEN 'small'
                         WHEN stg_row_count > median * {factor} THEN 'large' END AS direction"""
    with_median = merges.join(broadcast_if_small(medians), _LOG_MASTER_KEYS)
    flagged = with_median.selectExpr(
        *merges.columns, "double(median) AS median_rows", direction
    )
    return flagged.filter("direction IS NOT NULL")
