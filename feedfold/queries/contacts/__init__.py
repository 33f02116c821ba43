"""Jobs for the contact feed: one master per bucket, keyed by ``email`` without normalization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedfold.operators import changes, identities, sketches
from feedfold.operators.ordered import with_row_number
from feedfold.operators.upsert import (
    ARRIVAL_ORDER,
    UPLOAD_ID,
    data_columns,
    row_origin,
    union_by_name,
    upsert,
)
from feedfold.plans.typed_masters import TypedMasters, export_csv
from feedfold.sinks.versioned import VersionedFolder
from feedfold.sources.tables import read_table
from feedfold.workspace import new_folder_path

BUCKET = "bucket_name"
KEYS = [BUCKET, "email"]


def upsert_text_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploads into all buckets' masters at once and number the rows within each new master."""
    merged = upsert(*_feed(spark, data_dir), KEYS)
    numbered = with_row_number(merged, [BUCKET], ARRIVAL_ORDER, "row_no")
    return numbered.select(
        BUCKET, "row_no", row_origin(), *data_columns(merged, BUCKET)
    )


def first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load of each bucket's master from the uploads alone and return the published rows."""
    masters = _create_masters(spark)
    masters.first_load(read_table(spark, data_dir, "contact_uploads"))
    published = masters.published()
    return with_row_number(published, [BUCKET], ARRIVAL_ORDER, "row_no").select(
        BUCKET, "row_no", *data_columns(published, BUCKET)
    )


def merge_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the uploads in arrival order, publish the masters and return the merge counts for each upload."""
    return (
        _create_masters(spark)
        .merge(*_feed(spark, data_dir))
        .select(
            BUCKET,
            UPLOAD_ID,
            "stg_row_count",
            "stg_duplicates",
            "stg_distinct_row_count",
            "mstr_prev_row_count",
            "update_count",
            "new_record_count",
            "mstr_new_row_count",
        )
    )


def master_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each master with its latest upload rolled back and return the deleted or restored rows."""
    return _create_masters(spark).roll_back(*_feed(spark, data_dir))


def master_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each bucket's master as CSV and return the records read back from the output files."""
    masters = read_table(spark, data_dir, "contact_master")
    return export_csv(
        masters, [BUCKET], new_folder_path(spark, "contact-csv")
    ).records()


def column_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values cleared, filled or changed by full-row replacement, per master and column."""
    return changes.count_column_changes(*_feed(spark, data_dir), KEYS)


def key_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's version history, with the upload IDs that bound each version's validity range."""
    versions = changes.build_key_history(*_feed(spark, data_dir), KEYS)
    range_columns = ["from_upload_id", "to_upload_id"]
    return versions.select(
        BUCKET,
        "version_no",
        *data_columns(versions, BUCKET, "version_no", *range_columns),
        *range_columns,
    )


def upload_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each contact or account upload that remain in its master."""
    feeds = [
        (read_table(spark, data_dir, "contact_uploads"), KEYS),
        (read_table(spark, data_dir, "account_uploads"), ["account_id"]),
    ]
    return changes.count_surviving_rows(
        read_table(spark, data_dir, "upload_files"), feeds
    )


def email_key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate contacts whose email addresses differ but normalize to the same value."""
    variants = identities.find_key_variants(
        union_by_name(*_feed(spark, data_dir)), KEYS
    )
    return variants.withColumnRenamed("normal_key", "normal_email")


def contact_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve identities within each master by grouping email addresses linked by shared phone numbers."""
    groups = identities.resolve_identities(
        union_by_name(*_feed(spark, data_dir)), BUCKET, "email", shared="phone"
    )
    return groups.withColumnRenamed("group_key", "group_email")


def contacts_without_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merged contacts that reference an account missing from both the account master and its uploads."""
    merged = upsert(*_feed(spark, data_dir), KEYS)
    accounts = [
        read_table(spark, data_dir, name)
        for name in ("account_master", "account_uploads")
    ]
    return identities.find_orphan_rows(merged, "account_id", accounts).select(
        *KEYS, "account_id", UPLOAD_ID
    )


def approx_merge_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each master's resulting size and its update and insert counts without running the merge."""
    return sketches.estimate_merge_counts(*_feed(spark, data_dir), KEYS)


def _feed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "contact_master"), read_table(
        spark, data_dir, "contact_uploads"
    )


def _create_masters(spark: SparkSession) -> TypedMasters:
    return TypedMasters(
        VersionedFolder(spark, new_folder_path(spark, "contact-masters")), KEYS
    )
