"""Crash recovery check that injects a failure between a batch's write and its checkpoint commit."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by
from pyspark.sql.streaming import DataStreamWriter

from feedfold.operators.upsert import UPLOAD_ID
from feedfold.streaming.job import StreamJob
from feedfold.streaming.merging import MasterStream
from feedfold.streaming.replay import deliver_batches

_INJECTED_FAILURE_MESSAGE = "planned stop before the stream's progress is saved"


def verify_crash_recovery(
    job: MasterStream, uploads: DataFrame, batches: int = 3
) -> None:
    """Replay ``uploads`` through an audited job, crash it after the first batch, and check that it recovers.

    The restarted stream receives the first batch again. Raises if the final master row count does not match
    the audit table.
    """
    streams = deliver_batches(uploads, UPLOAD_ID, f"{job.folder.root}/inbox", batches)
    first_stream = next(streams)
    try:
        _CrashAfterWriteJob(job).start(first_stream).awaitTermination()
    except StreamingQueryException as error:
        if _INJECTED_FAILURE_MESSAGE not in str(error):
            raise
    job.start(first_stream).awaitTermination()
    for stream in streams:
        job.start(stream).awaitTermination()

    audit_count = job.audit().agg(max_by("mstr_new_row_count", UPLOAD_ID)).first()[0]
    if audit_count is not None and audit_count != (
        master_count := job.master().count()
    ):
        raise RuntimeError(
            f"the master has {master_count} rows, but the audit table says {audit_count}"
        )


class _CrashAfterWriteJob(StreamJob):
    def __init__(self, job: MasterStream) -> None:
        super().__init__(job.folder)
        self.job = job

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def merge_then_fail(uploads: DataFrame, batch_id: int) -> None:
            self.job.merge_batch(uploads, batch_id)
            raise InterruptedError(_INJECTED_FAILURE_MESSAGE)

        return stream.writeStream.foreachBatch(merge_then_fail)
