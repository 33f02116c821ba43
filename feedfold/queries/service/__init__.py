"""End-to-end merge service jobs over the notifications, feed registry and stored objects."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedfold import status
from feedfold.feeds import MASTER, OBJECT, FeedRegistry
from feedfold.frames import repartition_to_cores, stack
from feedfold.plans.rebuild import MasterRebuild
from feedfold.plans.service import Backlog, MergeService
from feedfold.sinks.versioned import append_if_absent
from feedfold.sources.notifications import parse_object_events
from feedfold.sources.tables import read_registry, read_table
from feedfold.streaming.merging import MergeServiceStream
from feedfold.streaming.replay import deliver_batches, replay
from feedfold.streaming.worker import Worker
from feedfold.workspace import new_folder_path

CATCH_UP_AT = datetime(2026, 3, 15, tzinfo=UTC)


def merge_service_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the entire backlog and return the records of the published CSV masters."""
    service = _create_service(spark, data_dir)
    service.process(_read_notifications(spark, data_dir))
    return service.masters.cells()


def merge_service_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the backlog with type inference enabled. Each header row also includes its ``column_types``."""
    service = _create_service(spark, data_dir, infer_types=True)
    service.process(_read_notifications(spark, data_dir))
    column_types = service.masters.catalog().select(
        *MASTER, lit(0).cast("bigint").alias("row_no"), "column_types"
    )
    return service.masters.cells().join(column_types, [*MASTER, "row_no"], "left")


def merge_service_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the service on the notification stream and return the lineage of each final master row."""
    service = _create_service(spark, data_dir)
    replay(MergeServiceStream(service), _read_notifications(spark, data_dir), "seq")
    return service.masters.open().rows.select(
        *MASTER, "key_text", col("source_turn").alias("source_seq"), "source_row"
    )


def merge_service_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merge result for each notification so that failed uploads can be fixed and resubmitted."""
    results = _create_backlog(spark, data_dir).results()
    return append_if_absent(
        spark, new_folder_path(spark, "merge-results"), results, ["seq"]
    ).drop("reason")


def merge_service_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the fifteen statistics of every successful merge to an audit table."""
    records = _create_backlog(spark, data_dir).audit()
    return append_if_absent(
        spark, new_folder_path(spark, "merge-audit"), records, ["seq"]
    ).drop("report")


def audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the backlog and return each merge's statistics formatted as ``name: value`` log lines.

    A master is written once per backlog, so its size is reported in the record of its last merge.
    """
    service = _create_service(spark, data_dir)
    service.process(_read_notifications(spark, data_dir))
    return service.audit().select("seq", "bucket_name", "report")


def master_catch_up(
    spark: SparkSession, data_dir: str, moment: datetime = CATCH_UP_AT
) -> DataFrame:
    """Backfill uploads that have no notification by merging them on demand between two backlog runs.

    Returns the records of the published masters as a consumer would read them.
    """
    service = _create_service(spark, data_dir)
    notifications = _read_notifications(spark, data_dir)
    is_before_backfill = col("received_at") < lit(moment)
    uploads = service.store.listing().filter(service.layout.is_upload())
    service.process(notifications.filter(is_before_backfill))
    service.merge_now(
        uploads.join(
            parse_object_events(notifications).select(*OBJECT).distinct(),
            list(OBJECT),
            "left_anti",
        )
    )
    service.process(notifications.filter(~is_before_backfill))
    return service.masters.cells()


def service_run_log(
    spark: SparkSession,
    data_dir: str,
    instance_id: str = "replay",
    idle_limit: timedelta = timedelta(seconds=1),
) -> DataFrame:
    """Consume the queue as a stream until it is idle, and return the merges and stop events with their timestamps."""
    service = _create_service(spark, data_dir)
    streams = deliver_batches(
        _read_notifications(spark, data_dir),
        "seq",
        f"{service.folder.root}/inbox",
        batches=2,
    )
    MergeServiceStream(service).start(first_stream := next(streams)).awaitTermination()
    worker = Worker(service, instance_id, idle_limit)
    worker.serve(next(streams, first_stream), every=timedelta(milliseconds=200))

    merges = service.results().filter(col("status") != status.INVALID_MESSAGE)
    status_expr = f"IF(status = '{status.SKIPPED}', '', status) AS status"
    stop_events = worker.outgoing().filter("queue_name IS NOT NULL")
    return stack(
        [
            merges.selectExpr(
                "queue_name",
                "seq",
                "'merge' AS action",
                *OBJECT,
                status_expr,
                "started_at",
                "finished_at",
            ),
            stop_events.selectExpr(
                "queue_name",
                "action",
                "sent_at AS started_at",
                "sent_at AS finished_at",
            ),
        ]
    )


def master_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish all masters from the landing folder alone, and return the lineage of each row."""
    rebuild = MasterRebuild(
        spark,
        *_read_registry_and_store(spark, data_dir),
        new_folder_path(spark, "rebuilt-masters"),
    )
    rebuild.run()
    return rebuild.masters.open().rows.select(
        *MASTER,
        "key_text",
        col("source_turn.object_key").alias("source_key"),
        "source_row",
    )


def _read_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "notifications")


def _read_registry_and_store(
    spark: SparkSession, data_dir: str
) -> tuple[FeedRegistry, DataFrame]:
    return read_registry(spark, data_dir), repartition_to_cores(
        read_table(spark, data_dir, "stored_objects")
    )


def _create_service(
    spark: SparkSession, data_dir: str, infer_types: bool = False
) -> MergeService:
    return MergeService(
        spark,
        *_read_registry_and_store(spark, data_dir),
        new_folder_path(spark, "merge-service"),
        infer_types,
    )


def _create_backlog(spark: SparkSession, data_dir: str) -> Backlog:
    return Backlog(
        _read_notifications(spark, data_dir), *_read_registry_and_store(spark, data_dir)
    )
