"""Tests for streaming jobs across stops, restarts and batch replays. All messages are synthetic."""

from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from feedfold import FeedRegistry, MergeService, VersionedFolder, filesystem, upsert
from feedfold.operators.log_reports import summarize_runs
from feedfold.sources.tables import SCHEMAS, read_table
from feedfold.streaming.intake import DeduplicationStream
from feedfold.streaming.job import read_inbox
from feedfold.streaming.merging import MasterStream
from feedfold.streaming.monitoring import (
    FeedTrafficStream,
    IdleStopStream,
    WriteConfirmationStream,
)
from feedfold.streaming.recovery import verify_crash_recovery
from feedfold.streaming.replay import deliver_batches, replay
from feedfold.streaming.worker import Worker
from tests.support.awkward_tables import make_notification_body
from tests.support.results import assert_same_rows, make_df

NOON = datetime(2026, 3, 2, 12, tzinfo=UTC)
UPLOAD = make_notification_body("shop", "user/a.csv", size=10)
WRITE = make_notification_body("shop", "mstr/a.csv")


def minutes_after_noon(minutes):
    return NOON + timedelta(minutes=minutes)


@pytest.fixture
def folder(spark, tmp_path):
    return VersionedFolder(spark, f"{tmp_path}/job")


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a function that runs a job on a new batch. With ``crash``, the job fails right after committing and is restarted."""
    original_create_marker = filesystem.create_marker

    def commit_then_fail(*args):
        original_create_marker(*args)
        raise OSError("power cut")

    def run_batch(job, batch_df, crash=False):
        batch_df.write.mode("append").parquet(f"{tmp_path}/inbox")
        stream_df = read_inbox(spark, f"{tmp_path}/inbox", batch_df.schema)
        if crash:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="power cut"
            ):
                patch.setattr(filesystem, "create_marker", commit_then_fail)
                job.start(stream_df).awaitTermination()
            job.start(stream_df).awaitTermination()
        else:
            job.start(stream_df).awaitTermination()

    return run_batch


@pytest.fixture
def messages(spark):
    """Return a factory that builds notifications with increasing seq from (queue, message id, minutes after noon, body)."""
    seq_counter = count(1)

    def make_messages(*rows):
        return make_df(
            spark,
            SCHEMAS["notifications"],
            [
                (
                    next(seq_counter),
                    queue,
                    message_id,
                    minutes_after_noon(minutes),
                    body,
                )
                for queue, message_id, minutes, body in rows
            ],
        )

    return make_messages


def test_deduplicates_messages_across_crash_and_restart(folder, deliver, messages):
    job = DeduplicationStream(folder)
    late_df = messages(("q", "m1", 0, "sent first, arrives last"))
    deliver(
        job,
        messages(("q", "m1", 1, None), ("q", "m1", 2, None), ("other", "m1", 3, "x")),
        crash=True,
    )
    deliver(
        job, messages(("q", "m1", 10**6, None), ("q", "m2", 10**6, None)).union(late_df)
    )
    assert_same_rows(
        job.messages().select("seq", "body"), [(2, None), (4, "x"), (6, None)]
    )
    assert any(Path(folder.root).glob("progress/state/**/*.changelog"))
    assert "RocksDB" not in folder.spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_late_traffic_counts_in_event_time_window_and_replay_is_idempotent(
    folder, deliver, messages
):
    job = FeedTrafficStream(folder, FeedRegistry())
    deliver(
        job, messages(("q", "m1", 5, UPLOAD), ("q", "m2", 6_000, UPLOAD)), crash=True
    )
    deliver(
        job,
        messages(
            (
                "q",
                "m3",
                9_000,
                make_notification_body(
                    "shop", "user/b", size=5, time="2026-03-02T12:59:59.999Z"
                ),
            )
        ),
    )
    assert_same_rows(
        job.current(),
        [(NOON, None, 2, 15, 1), (minutes_after_noon(6_000), None, 1, 10, 0)],
    )


@pytest.mark.parametrize("batches", [1, 3, 5])
def test_stop_events_are_independent_of_batching_for_out_of_order_messages(
    folder, messages, batches
):
    arrivals = [("q", 0), ("other", 17), ("q", 14), ("other", -10), ("other", 3)]
    job = IdleStopStream(folder, state_partitions=1)
    replay(
        job,
        messages(*[(queue, "", minute, None) for queue, minute in arrivals]),
        "seq",
        batches,
    )
    job.close()
    assert_same_rows(
        job.stops(),
        [
            ("q", minutes_after_noon(29), 2, "stop"),
            ("other", minutes_after_noon(32), 3, "stop"),
        ],
    )


def test_early_stop_events_use_per_queue_watermark_and_emit_once_across_restarts(
    folder, deliver, messages
):
    def make_job():
        return IdleStopStream(
            folder,
            timedelta(minutes=5),
            lateness=timedelta(minutes=1),
            state_partitions=1,
        )

    deliver(
        make_job(),
        messages(("slow", "", 0, None), ("q", "", 0, None), ("q", "", 7, None)),
        crash=True,
    )
    assert_same_rows(make_job().stops(), [("q", minutes_after_noon(5), 1, "stop")])
    deliver(
        make_job(),
        messages(("q", "", 11, None), ("q", "", 16, None), ("slow", "", 4, None)),
    )
    make_job().close()
    make_job().close()
    expected = [
        ("q", minutes_after_noon(5), 1),
        ("q", minutes_after_noon(16), 2),
        ("q", minutes_after_noon(21), 1),
        ("slow", minutes_after_noon(9), 2),
    ]
    assert_same_rows(make_job().stops().drop("action"), expected)


@pytest.mark.parametrize("batches", [1, 3, 5])
def test_confirmations_are_independent_of_batching_for_out_of_order_messages(
    folder, messages, batches
):
    arrivals = [
        (0, UPLOAD),
        (12, make_notification_body("other", "mstr/a.csv")),
        (9, WRITE),
        (21, WRITE),
        (11, UPLOAD),
    ]
    job = WriteConfirmationStream(folder, FeedRegistry(), state_partitions=1)
    replay(
        job, messages(*[("q", "", *arrival) for arrival in arrivals]), "seq", batches
    )
    assert_same_rows(
        job.current().select("seq", "write_seq", "wait_seconds"),
        [(1, 3, 540.0), (5, 4, 600.0)],
    )


def test_alert_is_raised_mid_stream_and_cleared_by_late_write(
    folder, deliver, messages
):
    job = WriteConfirmationStream(folder, FeedRegistry(), state_partitions=1)
    deliver(
        job,
        messages(("q", "", 0, UPLOAD), ("q", "", 0, WRITE), ("q", "", 20, UPLOAD)),
        crash=True,
    )
    assert job.alerts(now=minutes_after_noon(20)).select("seq").collect() == [(1,)]
    deliver(
        job,
        messages(
            ("q", "", 30, WRITE),
            ("q", "", 30, WRITE),
            ("q", "", 30, UPLOAD),
            ("q", "", 1, WRITE),
        ),
    )
    assert_same_rows(
        job.current().select("seq", "write_seq", "wait_seconds"),
        [(1, 7, 60.0), (3, 4, 600.0), (6, None, None)],
    )


def test_worker_logs_each_merge_once_and_builds_reports_from_log(
    spark, tmp_path, messages
):
    objects_df = make_df(
        spark,
        "bucket_name string, object_key string, file_text string",
        [("shop", "user/a.csv", "Id\n1\n")],
    )
    worker = Worker(
        MergeService(spark, FeedRegistry(), objects_df, f"{tmp_path}/out"),
        "box",
        timedelta(seconds=0.2),
    )
    messages(
        ("q", "", 0, UPLOAD), ("q", "", 1, WRITE), ("q", "", 2, UPLOAD)
    ).write.parquet(f"{tmp_path}/inbox")
    for _ in range(2):
        worker.serve(
            read_inbox(spark, f"{tmp_path}/inbox", SCHEMAS["notifications"]),
            timedelta(seconds=0.1),
        )

    assert_same_rows(
        worker.outgoing().select("queue_name", "instance_id"),
        [("q", "box"), (None, "box")],
    )
    assert_same_rows(
        summarize_runs(worker.log()).select("attempt_count", "is_completed"),
        [(3, True), (0, True)],
    )
    metric_columns = [
        "attempt_count",
        "success_count",
        "rows_updated",
        "rows_added",
        "bytes_written",
    ]
    assert worker.daily_report().select(*metric_columns).collect() == [(3, 2, 1, 1, 5)]
    assert worker.lost_updates().collect() == []


def test_each_batch_publishes_full_master_regardless_of_arrival_order(
    spark, folder, deliver, awkward_dir
):
    master_df, uploads_df = (
        read_table(spark, awkward_dir, name)
        for name in ("account_master", "account_uploads")
    )
    job = MasterStream(folder, master_df, "account_id")
    first_batch_df = uploads_df.filter("line_no % 3 = 0")
    deliver(job, first_batch_df, crash=True)
    assert_same_rows(job.master(), upsert(master_df, first_batch_df, ["account_id"]))
    deliver(job, uploads_df.filter("line_no % 6 != 0"))
    assert_same_rows(job.master(), upsert(master_df, uploads_df, ["account_id"]))
    assert folder.latest().number == 2


def test_replay_preserves_rows_when_seq_exceeds_double_precision(spark, tmp_path):
    history_df = spark.range(9).selectExpr(f"{2**62} + id * 100000 + 1 AS seq")
    assert len(list(deliver_batches(history_df, "seq", f"{tmp_path}/inbox"))) == 3
    assert_same_rows(spark.read.parquet(f"{tmp_path}/inbox"), history_df)


def test_simulated_crash_replays_batch(spark, folder):
    batch_ids = []

    class RecordingMasterStream(MasterStream):
        def merge_batch(self, uploads_df, batch_id):
            batch_ids.append(batch_id)
            super().merge_batch(uploads_df, batch_id)

    job = RecordingMasterStream(
        folder,
        make_df(spark, "line_no bigint, key int", [(1, 1), (2, 1)]),
        "key",
        audited=True,
    )
    verify_crash_recovery(
        job,
        make_df(
            spark,
            "upload_id bigint, line_no bigint, key int",
            [(1, 1, 1), (1, 2, 2), (2, 1, 2), (2, 2, None)],
        ),
        batches=2,
    )
    assert batch_ids == [0, 0, 1]
    assert_same_rows(
        job.audit().select(
            "upload_id", "update_count", "new_record_count", "mstr_new_row_count"
        ),
        [(1, 2, 1, 2), (2, 1, 1, 3)],
    )
