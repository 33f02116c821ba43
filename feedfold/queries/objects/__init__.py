"""Jobs that read and validate the object store's CSV files and check the feed registry against them."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedfold.feeds import OBJECT, FeedRegistry
from feedfold.frames import repartition_to_cores
from feedfold.models.column_renames import suggest_renames
from feedfold.models.feed_suggestion import FeedSuggester, content_terms
from feedfold.operators import deliveries, file_checks, inventory, schemas
from feedfold.sources.csv_objects import (
    select_csv_objects,
    explode_records,
    parse_objects,
    filter_well_formed,
)
from feedfold.sources.tables import read_registry, read_table
from feedfold.workspace import checkpoint_rows


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every well-formed upload and master as ordered records, using each file's own header and dialect."""
    return explode_records(
        filter_well_formed(parse_objects(*_read_objects_and_registry(spark, data_dir)))
    )


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each stored file from all values, without sampling."""
    return schemas.column_types(*_read_objects_and_registry(spark, data_dir))


def csv_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report parse errors for unreadable files, with row-level detail."""
    return file_checks.find_csv_errors(*_read_objects_and_registry(spark, data_dir))


def scan_or_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape of each master targeted by uploads, treating a missing master as empty."""
    return file_checks.inspect_masters(*_read_objects_and_registry(spark, data_dir))


def key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each upload and its master contain the feed's key column, and report close matches."""
    return file_checks.check_key_columns(*_read_objects_and_registry(spark, data_dir))


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge of each upload independently against its stored master."""
    return file_checks.preview_merges(*_read_objects_and_registry(spark, data_dir))


def master_key_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored masters that will lose rows in their next merge because of duplicate or missing keys."""
    return file_checks.check_master_keys(*_read_objects_and_registry(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between each upload's header and its master's."""
    return schemas.detect_schema_drift(*_read_objects_and_registry(spark, data_dir))


def master_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each master's evolved schema, with the columns and widened types required by all of its uploads."""
    return schemas.compute_evolved_schemas(*_read_objects_and_registry(spark, data_dir))


def inference_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns, such as postal codes, phone numbers and keys, where type inference would alter or merge values."""
    return schemas.find_lossy_inference(*_read_objects_and_registry(spark, data_dir))


def column_rename_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest which new upload columns are likely to be renamed master columns."""
    return suggest_renames(*_read_objects_and_registry(spark, data_dir))


def dialect_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads whose delimiter appears to differ from the one configured for their feed."""
    return file_checks.find_dialect_mismatches(*_store(spark, data_dir))


def object_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full path, master path and display names of each stored object that is routed to a feed."""
    routed = deliveries.route_events(*_store(spark, data_dir)).filter("route != 'none'")
    return routed.select(
        *OBJECT, "upload_path", "master_path", "stg_file_name", "mstr_file_name"
    )


def object_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the storage used by each master and its uploads."""
    return inventory.storage_by_master(*_store(spark, data_dir))


def repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files uploaded under different names."""
    return inventory.find_duplicate_uploads(*_store(spark, data_dir))


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the registry against stored object keys for unused, overlapping and shadowed patterns."""
    return inventory.feed_overlap(*_store(spark, data_dir))


def unregistered_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest registry patterns for uploads that fall back to the default feed."""
    return inventory.suggest_feed_patterns(*_store(spark, data_dir))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the freshness of registered feeds per bucket to identify stale feeds."""
    return inventory.compute_feed_freshness(*_store(spark, data_dir))


def feed_suggestion_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2026, 3, 22, tzinfo=UTC),
) -> DataFrame:
    """Train on the registered feeds' uploads from before ``cutoff`` and suggest a feed for each remaining upload."""
    uploads = select_csv_objects(*_read_objects_and_registry(spark, data_dir)).filter(
        "is_upload AND size_bytes > 0"
    )
    is_training = col("priority").isNotNull() & (col("modified_at") < lit(cutoff))
    features = checkpoint_rows(
        uploads.select(
            *OBJECT,
            "priority",
            "modified_at",
            content_terms(col("file_text")).alias("terms"),
        )
    )
    scoring_df = features.filter(~is_training)
    if model := FeedSuggester.fit(features.filter(is_training)):
        scoring_df = model.suggest(scoring_df)
    else:
        scoring_df = scoring_df.selectExpr(
            "*",
            "CAST(NULL AS BIGINT) AS suggested_priority",
            "CAST(NULL AS DOUBLE) AS confidence",
        )
    return scoring_df.select(
        *OBJECT,
        col("priority").alias("routed_priority"),
        "suggested_priority",
        "confidence",
    )


def _store(spark: SparkSession, data_dir: str) -> tuple[DataFrame, FeedRegistry]:
    return read_table(spark, data_dir, "stored_objects"), read_registry(spark, data_dir)


def _read_objects_and_registry(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, FeedRegistry]:
    objects, registry = _store(spark, data_dir)
    return repartition_to_cores(objects), registry
