"""Worker lifecycle: merge incoming uploads and request a shutdown after an idle timeout."""

from __future__ import annotations

import time
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from feedfold.frames import create_single_row_df, with_constants
from feedfold.operators import log_reports
from feedfold.operators.sessions import IDLE_LIMIT, STOP
from feedfold.plans.service import MergeService
from feedfold.session import run_concurrently
from feedfold.sinks.versioned import VersionedFolder
from feedfold.sinks.worker_log import build_log_entries
from feedfold.sources.tables import SCHEMAS
from feedfold.streaming.merging import MergeServiceStream
from feedfold.workspace import checkpoint_rows

STOP_MESSAGE = "Stop Instance"
OUTGOING_SCHEMA = "queue_name string, message string, instance_id string, action string, sent_at timestamp"


class Worker:
    """Runs a merge service until idle. Stop events, logs and reports are stored in ``runs`` next to the masters."""

    def __init__(
        self,
        service: MergeService,
        instance_id: str,
        idle_limit: timedelta | None = IDLE_LIMIT,
    ) -> None:
        self.service = service
        self.instance_id = instance_id
        self.idle_limit = idle_limit
        self.folder = VersionedFolder(service.spark, f"{service.folder.root}/runs")

    def serve(
        self, notifications: DataFrame, every: timedelta = timedelta(seconds=20)
    ) -> None:
        """Resume the stream and block until the idle limit is reached, or indefinitely if there is no limit.

        The next call resumes a crashed run, so every merge is logged exactly once.
        """
        self._await_idle(MergeServiceStream(self.service).start(notifications, every))
        self._sign_off()

    def outgoing(self) -> DataFrame:
        """Return the stop events: one per run and queue served, or one with a null queue if a run served none."""
        return self.folder.read("outgoing", OUTGOING_SCHEMA)

    def log(self) -> DataFrame:
        """Return the log entries of all completed runs."""
        return self.folder.read("log", SCHEMAS["worker_logs"])

    def daily_report(self) -> DataFrame:
        """Return the merges per day and bucket, as of the last shutdown."""
        return self.folder.read_latest("daily_report")

    def lost_updates(self) -> DataFrame:
        """Return the merges whose input master differs from the previous merge's output, as of the last shutdown."""
        return self.folder.read_latest("lost_updates")

    def _await_idle(self, query: StreamingQuery) -> None:
        last_active, last_offset = time.monotonic(), None
        while not query.awaitTermination(0.2):
            progress = query.lastProgress
            offset = progress.sources[0].endOffset if progress else None
            if (
                progress is None
                or offset != last_offset
                or query.status["isDataAvailable"]
            ):
                last_active = time.monotonic()
                last_offset = offset
            elif (
                self.idle_limit is not None
                and time.monotonic() - last_active >= self.idle_limit.total_seconds()
            ):
                query.stop()

    def _sign_off(self) -> None:
        log_version = self.folder.latest()
        merge_version = self.service.folder.latest()
        in_current_run = col("commit_no") > (log_version.progress if log_version else 0)
        results = self.service.results().filter(in_current_run)
        audit = self.service.audit().filter(in_current_run)
        queues = checkpoint_rows(
            results.filter("seq IS NOT NULL").select("queue_name").distinct()
        )
        if queues.isEmpty():
            queues = create_single_row_df(self.folder.spark, "queue_name string")
        stop_events = with_constants(
            queues,
            message=STOP_MESSAGE,
            instance_id=self.instance_id,
            action=STOP,
            sent_at=datetime.now(UTC),
        )

        with self.folder.commit(
            merge_version.number if merge_version else 0
        ) as version:
            self.folder.append(
                "log",
                version,
                build_log_entries(results, audit, stop_events, version.number),
            )
            log_df = self.folder.read(
                "log", SCHEMAS["worker_logs"], self.folder.parts(version)
            )
            run_concurrently(
                self.folder.spark,
                lambda: self.folder.append("outgoing", version, stop_events),
                lambda: self.folder.write(
                    "daily_report", version, log_reports.daily_report(log_df)
                ),
                lambda: self.folder.write(
                    "lost_updates", version, log_reports.lost_updates(log_df)
                ),
            )
