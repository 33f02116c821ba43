"""Schemas and readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedfold.feeds import FEED_SCHEMA, FeedRegistry

SCHEMAS = {
    "feeds": FEED_SCHEMA,
    "stored_objects": "bucket_name string, object_key string, modified_at timestamp, file_text string",
    "notifications": "seq bigint, queue_name string, message_id string, received_at timestamp, body string",
    "upload_files": "upload_id bigint, bucket_name string, object_key string, sent_at timestamp, received_at timestamp",
    "account_master": (
        "line_no bigint, account_id bigint, holder_name string, city string, balance double, is_active boolean, "
        "credit_limit bigint, postal_code bigint, note string"
    ),
    "account_uploads": (
        "upload_id bigint, line_no bigint, account_id bigint, holder_name string, balance double, "
        "is_active boolean, credit_limit double, postal_code string, note string, tier string"
    ),
    "contact_master": (
        "line_no bigint, bucket_name string, email string, full_name string, phone string, account_id bigint, "
        "opt_in boolean"
    ),
    "contact_uploads": (
        "upload_id bigint, line_no bigint, bucket_name string, full_name string, email string, phone string, "
        "account_id bigint, opt_in boolean, locale string"
    ),
    "worker_logs": "run_id bigint, entry_no bigint, queue_name string, logged_at timestamp, entry_text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_registry(spark: SparkSession, data_dir: str) -> FeedRegistry:
    """Load the feed registry from the ``feeds`` table in ``data_dir``."""
    return FeedRegistry.from_table(read_table(spark, data_dir, "feeds"))
