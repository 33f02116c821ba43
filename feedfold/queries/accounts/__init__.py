"""Jobs for the account feed: a single very large master, keyed by ``account_id``."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from feedfold.operators import changes, merge_counts, sketches
from feedfold.operators import upsert as merging
from feedfold.operators.ordered import with_row_number
from feedfold.operators.upsert import ARRIVAL_ORDER, UPLOAD_ID, data_columns, row_origin
from feedfold.sinks.versioned import VersionedFolder
from feedfold.sources.tables import read_table
from feedfold.streaming.merging import MasterStream
from feedfold.streaming.recovery import verify_crash_recovery
from feedfold.streaming.replay import replay
from feedfold.workspace import new_folder_path

KEY = "account_id"
KEYS = [KEY]


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all uploads into the master: fully replace matched rows, insert new keys and keep the remaining rows."""
    return merging.upsert(*_feed(spark, data_dir), KEYS).drop(*ARRIVAL_ORDER)


def merge_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's row number in the merged master: untouched rows first, then upserted rows by last arrival."""
    merged = merging.upsert(*_feed(spark, data_dir), KEYS).select(KEY, *ARRIVAL_ORDER)
    return with_row_number(merged, [], ARRIVAL_ORDER, "row_no").select(
        "row_no", KEY, row_origin(), *ARRIVAL_ORDER
    )


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all master and upload rows under the evolved schema, matching columns by name and widening types."""
    combined = merging.union_by_name(*_feed(spark, data_dir))
    return combined.select(row_origin(), *ARRIVAL_ORDER, *data_columns(combined))


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each upload for staging, keeping the last row per key."""
    return merging.keep_last(_uploads(spark, data_dir), [UPLOAD_ID, KEY])


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows kept and dropped when deduplicating each upload, and report its most frequent account."""
    return merge_counts.count_duplicates(
        _uploads(spark, data_dir), KEY
    ).withColumnRenamed("top_key", "top_account_id")


def update_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the master rows updated by the uploads."""
    return merge_counts.update_count(*_feed(spark, data_dir), KEYS)


def insert_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts inserted by the uploads."""
    return merge_counts.insert_count(*_feed(spark, data_dir), KEYS)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for the upload, the old master and the new master."""
    return merge_counts.compute_table_shapes(*_feed(spark, data_dir), KEY)


def merge_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table shapes and duplicate, update and insert counts for a single merge of all uploads."""
    return merge_counts.compute_merge_statistics(*_feed(spark, data_dir), KEY)


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of account inserts and updates for downstream systems, excluding no-op updates."""
    return changes.build_change_feed(*_feed(spark, data_dir), KEYS)


def master_as_of(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2026, 3, 15, tzinfo=UTC),
) -> DataFrame:
    """Return a snapshot of the master as of ``moment``, with each row's source upload ID."""
    merged = changes.master_as_of(
        *_feed(spark, data_dir),
        KEYS,
        read_table(spark, data_dir, "upload_files"),
        moment,
    )
    return merged.select(*data_columns(merged), UPLOAD_ID)


def late_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose merged row comes from an older, late-arriving file."""
    return changes.find_late_overwrites(
        _uploads(spark, data_dir), KEYS, read_table(spark, data_dir, "upload_files")
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative number of distinct accounts in the uploads."""
    return sketches.estimate_distinct_keys_by_day(
        _uploads(spark, data_dir), KEY, read_table(spark, data_dir, "upload_files")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: accounts that make up at least 0.1% of all upload rows."""
    return sketches.find_hot_keys(_uploads(spark, data_dir), KEY)


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploads into the master as a stream and return the final published master."""
    master, uploads = _feed(spark, data_dir)
    job = MasterStream(
        VersionedFolder(spark, new_folder_path(spark, "account-master")), master, KEY
    )
    replay(job, uploads, UPLOAD_ID)
    published = job.master()
    return published.select(*data_columns(published), UPLOAD_ID)


def stream_restart_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a streaming merge with a simulated crash and batch replay, and return its audit table."""
    master, uploads = _feed(spark, data_dir)
    job = MasterStream(
        VersionedFolder(spark, new_folder_path(spark, "audited-account-master")),
        master,
        KEY,
        audited=True,
    )
    verify_crash_recovery(job, uploads)
    return job.audit().select(
        UPLOAD_ID,
        "stg_row_count",
        "update_count",
        "new_record_count",
        "mstr_new_row_count",
    )


def _uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_uploads")


def _feed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "account_master"), _uploads(spark, data_dir)
