"""Base class and shared utilities for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from feedfold.session import with_isolated_session
from feedfold.sinks.versioned import VersionedFolder

# For unbounded state: RocksDB keeps it off-heap, and each batch checkpoints only its changes.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_inbox(
    spark: SparkSession,
    inbox_path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files that arrive in a folder as a stream, oldest first."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(inbox_path)


class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint under one folder.

    The source can be any streaming DataFrame with the required columns. Spark commits a batch to the checkpoint
    only after writing it, so a crash in between replays the batch and every job must write idempotently.
    The output and checkpoint are coupled: to start from scratch, use a new folder.

    :param state_partitions: number of state store partitions, defaulting to the session's shuffle partitions.
        Every partition is written in every batch, and the number cannot change after the first run.
    """

    settings: Mapping[str, str] = {}
    """Spark settings required by this job, applied in an isolated session so they do not affect other jobs."""

    def __init__(
        self, folder: VersionedFolder, state_partitions: int | None = None
    ) -> None:
        self.folder = folder
        self.state_partitions = state_partitions

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Define the stream's transformations and sink."""

    def start(
        self, stream: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint with trigger interval ``every``. If unset, process available data and stop."""
        trigger = (
            {"processingTime": f"{every.total_seconds()} seconds"}
            if every
            else {"availableNow": True}
        )
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        if settings := {**self.settings, **shuffle_conf}:
            stream = with_isolated_session(stream, settings)
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder.root}/progress"
        )
        return writer.trigger(**trigger).start()
