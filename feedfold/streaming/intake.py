"""Streaming jobs that ingest queue notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from feedfold.feeds import FeedRegistry
from feedfold.frames import aggregate_by, stack, with_columns
from feedfold.operators.deliveries import classify_notifications
from feedfold.sinks.versioned import VersionedFolder
from feedfold.sources.tables import SCHEMAS
from feedfold.streaming.job import ROCKSDB_STATE_SETTINGS, StreamJob

WORK_SCHEMA = "seq bigint, outcome string, bucket_name string, object_key string, master_key string, primary_key string"


class WorkQueueStream(StreamJob):
    """Classifies each notification by the merge it requests and appends it to the work table exactly once."""

    def __init__(self, folder: VersionedFolder, registry: FeedRegistry) -> None:
        super().__init__(folder)
        self.registry = registry
        self.table_path = f"{folder.root}/work"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            classify_notifications(stream, self.registry)
            .writeStream.format("parquet")
            .option("path", self.table_path)
        )

    def work(self) -> DataFrame:
        """Return the work table."""
        return self.folder.spark.read.schema(WORK_SCHEMA).parquet(self.table_path)


class DeduplicationStream(StreamJob):
    """Deduplicates messages so that a redelivery cannot overwrite newer data with a stale file.

    The state store tracks each message's first delivery, excluding the body, with no TTL.
    ``dropDuplicates`` is unsuitable because it keeps an arbitrary delivery within a batch rather than the first.
    """

    settings = ROCKSDB_STATE_SETTINGS

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        # current_timestamp() is the batch timestamp, so a later batch never supersedes an emitted delivery.
        arrivals = with_columns(
            stream, arrival="struct(current_timestamp() AS batch, seq)"
        )
        first_seen = aggregate_by(
            arrivals,
            ["queue_name", "message_id"],
            seq="min(arrival).seq",
            is_first="true",
        )
        # After the union, each batch contains its deliveries plus the first-seen seq of each of their messages.
        combined = stack(
            [
                stream.selectExpr("seq", "struct(*) AS delivery"),
                first_seen.select("seq", "is_first"),
            ]
        )
        return combined.writeStream.outputMode("update").foreachBatch(self._pass_on)

    def messages(self) -> DataFrame:
        """Return the first delivery of every message processed so far."""
        return self.folder.read("messages", SCHEMAS["notifications"])

    def _pass_on(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.folder.has_reached(batch_id):
            # A replayed batch must still be evaluated to update the state store.
            batch_df.count()
            return
        flagged = aggregate_by(
            batch_df, ["seq"], delivery="max(delivery)", is_first="bool_or(is_first)"
        )
        new_messages = flagged.filter("is_first AND delivery IS NOT NULL").select(
            "delivery.*"
        )
        with self.folder.commit(batch_id) as version:
            self.folder.append("messages", version, new_messages)
