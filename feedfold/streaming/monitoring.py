"""Streaming jobs that monitor queue traffic, idle periods, and uploads with no subsequent master write.

These jobs avoid watermarks, which would drop late deliveries and never emit the final rows. The state store keeps
per-period aggregates that any delivery can still update, and each batch writes the rows it changes.
Results are therefore independent of batch boundaries and arrival order.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.streaming import DataStreamWriter

from feedfold.feeds import FeedRegistry
from feedfold.functions.clock import add_duration
from feedfold.operators import deliveries, sessions
from feedfold.operators.upsert import keep_last
from feedfold.sinks.versioned import VersionedFolder, append_if_absent
from feedfold.sources.notifications import parse_object_events
from feedfold.streaming.job import ROCKSDB_STATE_SETTINGS, StreamJob


class UpsertStream(StreamJob):
    """A streaming aggregation published as a table that resolves each key to its latest ``revision`` on read."""

    schema: str
    keys: tuple[str, ...]

    @abstractmethod
    def revisions(self, notifications: DataFrame) -> DataFrame:
        """Define the streaming aggregation that produces the table's rows."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.revisions(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._record)
        )

    def current(self) -> DataFrame:
        """Return the latest revision of every row."""
        return self._newest(self._written()).drop("revision")

    def _written(self) -> DataFrame:
        return self.folder.read("revisions", f"{self.schema}, revision int")

    def _newest(self, df: DataFrame) -> DataFrame:
        return keep_last(df, self.keys, ["revision"])

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the updated rows as a new revision. They hold totals, not deltas, so replays are idempotent."""
        with self.folder.commit(batch_id) as version:
            revision_df = batch_df.withColumn("revision", lit(version.number))
            self.folder.append("revisions", version, revision_df, condense=self._newest)


class FeedTrafficStream(UpsertStream):
    """Counts upload notifications per feed and event-time hour, including deliveries that arrive days late."""

    schema = "hour_start timestamp, priority bigint, notification_count bigint, announced_bytes bigint, late_count bigint"
    keys = ("hour_start", "priority")

    def __init__(self, folder: VersionedFolder, registry: FeedRegistry) -> None:
        super().__init__(folder, state_partitions=4)
        self.registry = registry

    def revisions(self, notifications: DataFrame) -> DataFrame:
        return deliveries.hourly_feed_traffic(
            parse_object_events(notifications), self.registry
        )


class IdleStopStream(UpsertStream):
    """Emits a stop event for a queue's worker whenever the queue has been idle for ``idle_limit``.

    The state holds one delivery span per queue and period, from which sessions are derived using event time,
    never processing time. Stop events are written once and cannot be retracted, so by default they are all
    deferred until :meth:`close`.

    :param lateness: emit a stop event as soon as the same queue has a delivery this long after the stop time.
        Deliveries that exceed this allowed lateness are still counted, but a session they extend gets a second
        stop event.
    """

    schema = "queue_name string, period timestamp, started_at timestamp, last_message_at timestamp, message_count bigint"
    keys = ("queue_name", "period")
    settings = ROCKSDB_STATE_SETTINGS

    def __init__(
        self,
        folder: VersionedFolder,
        idle_limit: timedelta = sessions.IDLE_LIMIT,
        lateness: timedelta | None = None,
        state_partitions: int | None = None,
    ) -> None:
        super().__init__(folder, state_partitions)
        self.idle_limit = idle_limit
        self.lateness = lateness
        self._outgoing = VersionedFolder(folder.spark, f"{folder.root}/outgoing")

    def revisions(self, notifications: DataFrame) -> DataFrame:
        return sessions.aggregate_spans_by_period(
            sessions.to_delivery_spans(notifications), self.idle_limit
        )

    def close(self) -> None:
        """Flush all pending stop events. Call this once the stream has been stopped permanently."""
        self._send(sessions.sessionize(self.current(), self.idle_limit))

    def stops(self) -> DataFrame:
        """Return the stop events emitted so far."""
        return self._outgoing.read(
            "rows",
            "queue_name string, stop_at timestamp, message_count bigint, action string",
        )

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        super()._record(batch_df, batch_id)
        if self.lateness is not None:
            spans = self._written()
            updated_queues = spans.filter(
                col("revision") == self.folder.latest().number
            ).select("queue_name")
            sessions_df = sessions.sessionize(
                self._newest(spans.join(updated_queues, "queue_name", "left_semi")),
                self.idle_limit,
            )
            with_max_ts = sessions_df.withColumn(
                "newest",
                F.max("last_message_at").over(Window.partitionBy("queue_name")),
            )
            self._send(
                with_max_ts.filter(
                    add_duration("last_message_at", self.idle_limit + self.lateness)
                    <= col("newest")
                )
            )

    def _send(self, closed_sessions: DataFrame) -> None:
        events = sessions.build_stop_events(closed_sessions, self.idle_limit)
        append_if_absent(
            self._outgoing.spark, self._outgoing.root, events, ["queue_name", "stop_at"]
        )


class WriteConfirmationStream(UpsertStream):
    """Matches each upload notification to a master write within ``timeout``. Unmatched uploads become alerts.

    An upload is written as soon as it is seen and updated when its matching write arrives, however late.
    """

    schema = (
        "seq bigint, bucket_name string, master_key string, received_at timestamp, "
        "write_seq bigint, wait_seconds double"
    )
    keys = ("seq",)
    settings = ROCKSDB_STATE_SETTINGS

    def __init__(
        self,
        folder: VersionedFolder,
        registry: FeedRegistry,
        timeout: timedelta = timedelta(minutes=10),
        state_partitions: int | None = None,
    ) -> None:
        super().__init__(folder, state_partitions)
        self.registry = registry
        self.within = timeout

    def revisions(self, notifications: DataFrame) -> DataFrame:
        activity = deliveries.get_master_activity(
            parse_object_events(notifications), self.registry
        )
        return deliveries.match_uploads_to_writes(activity, self.within)

    def alerts(self, now: datetime) -> DataFrame:
        """Return the uploads that have timed out as of ``now`` without a matching write."""
        return self.current().filter(
            isnull("write_seq") & (add_duration("received_at", self.within) < lit(now))
        )
