"""Batch and streaming jobs for the notification queue."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from feedfold.feeds import OBJECT, Layout
from feedfold.frames import partition_count
from feedfold.operators import deliveries, sessions
from feedfold.plans.triage import triage_notifications
from feedfold.sinks.versioned import VersionedFolder
from feedfold.sources.notifications import parse_object_events
from feedfold.sources.object_stores import TableStore
from feedfold.sources.tables import read_registry, read_table
from feedfold.streaming.intake import DeduplicationStream, WorkQueueStream
from feedfold.streaming.monitoring import (
    FeedTrafficStream,
    IdleStopStream,
    WriteConfirmationStream,
)
from feedfold.streaming.replay import replay
from feedfold.workspace import new_folder_path


def event_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid notification bodies into a typed table of object events."""
    return _read_events(spark, data_dir).select(
        "seq",
        *OBJECT,
        Layout().path().alias("object_path"),
        "event_name",
        "event_time",
        "object_size",
        "sequencer",
        "record_count",
    )


def event_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid notifications separately and return the validation result for each."""
    return triage_notifications(
        _read_notifications(spark, data_dir), new_folder_path(spark, "triage")
    ).select("seq", "verdict")


def landing_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down queue traffic into uploads, master writes and unrelated objects."""
    return deliveries.traffic_by_folder(_read_events(spark, data_dir))


def feed_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each object event to its feed and return the key column, CSV dialect, paths and display names."""
    return _read_routes(spark, data_dir).select(
        "seq",
        "route",
        "feed_name",
        "primary_key",
        "field_delimiter",
        "text_qualifier",
        "upload_path",
        "master_path",
        "stg_file_name",
        "mstr_file_name",
    )


def feed_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the default feeds derived for upload events that match no pattern, with their notification counts."""
    default_routes = _read_routes(spark, data_dir).filter("route = 'default'")
    feed_columns = [
        "object_key",
        "feed_name",
        "master_key",
        "primary_key",
        "field_delimiter",
        "text_qualifier",
    ]
    return default_routes.groupBy(*feed_columns).agg(
        count("*").alias("notification_count")
    )


def object_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile events with the store listing to find objects that are missing or have since been overwritten."""
    return deliveries.reconcile_with_listing(
        _read_events(spark, data_dir), _list_objects(spark, data_dir)
    )


def missed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored uploads for which no notification will trigger a merge, with the reason."""
    return deliveries.find_missed_uploads(
        _read_events(spark, data_dir), _list_objects(spark, data_dir)
    )


def out_of_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find notifications that were delivered after a newer event on the same object."""
    return deliveries.find_out_of_order_events(_read_events(spark, data_dir))


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the delay between an event and its delivery."""
    return deliveries.delivery_lag_percentiles(_read_events(spark, data_dir))


def idle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize deliveries to reconstruct the uptime and downtime of each queue's worker."""
    return sessions.sessionize(
        sessions.to_delivery_spans(_read_notifications(spark, data_dir))
    )


def idle_limit_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare idle timeouts by the worker starts and uptime they would produce for the recorded traffic."""
    return sessions.compute_idle_limit_costs(
        sessions.to_delivery_spans(_read_notifications(spark, data_dir))
    )


def notification_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream notifications into a durable work queue of pending merges."""
    job = WorkQueueStream(
        _create_versioned_folder(spark, "work-queue"), read_registry(spark, data_dir)
    )
    replay(job, _read_notifications(spark, data_dir), "seq")
    return job.work()


def stream_dedup_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, emitting each message once no matter how late it is redelivered."""
    notifications = _read_notifications(spark, data_dir)
    job = DeduplicationStream(
        _create_versioned_folder(spark, "first-deliveries"),
        _state_partition_count(notifications),
    )
    replay(job, notifications, "seq")
    return job.messages().select(
        "queue_name", "message_id", "seq", "received_at", "body"
    )


def stream_feed_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream's upload event counts and bytes per feed and hourly event-time window."""
    job = FeedTrafficStream(
        _create_versioned_folder(spark, "feed-traffic"), read_registry(spark, data_dir)
    )
    replay(job, _read_notifications(spark, data_dir), "seq")
    return job.current()


def stream_idle_stop(
    spark: SparkSession, data_dir: str, idle_limit: timedelta = sessions.IDLE_LIMIT
) -> DataFrame:
    """Emit a stop event whenever a queue in the stream has been idle for ``idle_limit`` (15 minutes by default)."""
    notifications = _read_notifications(spark, data_dir).drop("body")
    job = IdleStopStream(
        _create_versioned_folder(spark, "idle-stops"),
        idle_limit,
        state_partitions=_state_partition_count(notifications),
    )
    replay(job, notifications, "seq")
    job.close()
    return job.stops()


def stream_write_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each streamed upload to a write of its master within ten minutes, and flag unmatched uploads as alerts."""
    notifications = _read_notifications(spark, data_dir)
    registry = read_registry(spark, data_dir)
    folder = _create_versioned_folder(spark, "write-confirmations")
    job = WriteConfirmationStream(
        folder, registry, state_partitions=_state_partition_count(notifications)
    )
    replay(job, notifications, "seq")
    return job.current().drop("received_at")


def _state_partition_count(notifications: DataFrame) -> int:
    return max(partition_count(notifications), 4)


def _read_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "notifications")


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_object_events(_read_notifications(spark, data_dir))


def _read_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.route_events(
        _read_events(spark, data_dir), read_registry(spark, data_dir)
    )


def _list_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableStore(read_table(spark, data_dir, "stored_objects")).listing()


def _create_versioned_folder(spark: SparkSession, label: str) -> VersionedFolder:
    return VersionedFolder(spark, new_folder_path(spark, label))
