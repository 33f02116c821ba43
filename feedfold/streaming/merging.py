"""Streaming jobs that merge uploads into master tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from feedfold.operators.merge_counts import compute_counts_per_upload
from feedfold.operators.upsert import UPLOAD_ID, upsert, upsert_into_unique
from feedfold.plans.service import MergeService
from feedfold.session import run_concurrently
from feedfold.sinks.versioned import VersionedFolder
from feedfold.streaming.job import StreamJob

UPLOAD_AUDIT_SCHEMA = (
    f"{UPLOAD_ID} bigint, stg_row_count bigint, stg_duplicates bigint, stg_distinct_row_count bigint, "
    "mstr_prev_row_count bigint, update_count bigint, new_record_count bigint, mstr_new_row_count bigint"
)


class MergeServiceStream(StreamJob):
    """Runs a :class:`MergeService` on notifications as they arrive.

    A notification is considered processed only once its batch is committed, regardless of its result.
    """

    def __init__(self, service: MergeService) -> None:
        super().__init__(service.folder)
        self.service = service

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        columns = [
            name for name in stream.columns if name in ("seq", "queue_name", "body")
        ]
        return stream.select(*columns).writeStream.foreachBatch(
            lambda batch_df, _: self.service.process(batch_df)
        )


class MasterStream(StreamJob):
    """Upserts a stream of upload rows into one large typed master, publishing a full snapshot after each batch.

    Each master row records its source upload and line, so a late or duplicate row cannot overwrite a newer one.

    :param initial_master: the master table before the first batch.
    :param audited: also write per-upload merge counts in the same commit. Requires uploads to arrive in order
        and not be split across batches.
    """

    def __init__(
        self,
        folder: VersionedFolder,
        initial_master: DataFrame,
        key: str,
        audited: bool = False,
    ) -> None:
        super().__init__(folder)
        self.initial = initial_master
        self.keys = [key]
        self.audited = audited

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.merge_batch)

    def merge_batch(self, uploads: DataFrame, batch_id: int) -> None:
        """Merge one batch, skipping it if it has already been committed."""
        if self.folder.has_reached(batch_id):
            return
        with self.folder.commit(batch_id) as version:
            master = self.master()
            upsert_fn = upsert if version.number == 1 else upsert_into_unique
            write_tasks = [
                lambda: self.folder.write(
                    "master", version, upsert_fn(master, uploads, self.keys)
                )
            ]
            if self.audited:
                write_tasks.append(
                    lambda: self.folder.append(
                        "audit",
                        version,
                        compute_counts_per_upload(master, uploads, self.keys),
                    )
                )
            run_concurrently(uploads.sparkSession, *write_tasks)

    def master(self) -> DataFrame:
        """Return the latest master snapshot, or the initial master if none has been published."""
        return (
            self.folder.read_latest("master") if self.folder.latest() else self.initial
        )

    def audit(self) -> DataFrame:
        """Return one row of counts per merged upload."""
        return self.folder.read("audit", UPLOAD_AUDIT_SCHEMA)
