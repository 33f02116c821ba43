"""Tests that merging a backlog in one batch matches merging its files sequentially."""

import csv
import io
from collections import defaultdict
from datetime import UTC
from decimal import Decimal

import pytest

from feedfold.queries import service
from feedfold.status import STATISTICS
from tests.support.one_at_a_time import (
    ReferenceService,
    parse_object_reference,
    infer_type,
)
from tests.support.results import assert_same_rows, load


@pytest.fixture
def model(data_dir):
    return ReferenceService(data_dir).work_off_queue()


def sources(model):
    return [
        (*master_id, row.values.get(master.key), row.source, row.number)
        for master_id, master in model.merged().items()
        for row in master.rows
    ]


def records(model):
    return [
        (*master_id, row_no, cells)
        for master_id, master in model.merged().items()
        for row_no, cells in enumerate(master.records())
    ]


def test_published_masters(spark, data_dir, model):
    assert_same_rows(service.merge_service_batch(spark, data_dir), records(model))


def test_results(spark, data_dir, model):
    assert_same_rows(service.merge_service_results(spark, data_dir), model.results)


def test_audit_records(spark, data_dir, model):
    assert_same_rows(service.merge_service_audit(spark, data_dir), model.audit)


def test_audit_log(spark, data_dir, model):
    def format_report(record):
        return "".join(
            f"{name}: {'' if record[name] is None else record[name]}\n"
            for name in STATISTICS
        )

    last_merges = {
        (record["bucket_name"], f"mstr/{record['mstr_file_name']}"): record
        for record in model.audit
    }
    for master_id, record in last_merges.items():
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\n").writerows(
            model.masters[master_id].records()
        )
        record["mstr_new_file_size"] = len(buffer.getvalue().encode())
    assert_same_rows(
        service.audit_log(spark, data_dir),
        [
            (record["seq"], record["bucket_name"], format_report(record))
            for record in model.audit
        ],
    )


def test_stream_with_restarts(spark, data_dir, model):
    assert_same_rows(service.merge_service_stream(spark, data_dir), sources(model))


def test_missed_uploads_are_merged_between_two_backlogs(spark, data_dir):
    model = ReferenceService(data_dir)
    queue = sorted(load(data_dir, "notifications"), key=lambda row: row["seq"])
    backlogs = {True: [], False: []}
    for row in queue:
        backlogs[row["received_at"].replace(tzinfo=UTC) < service.CATCH_UP_AT].append(
            parse_object_reference(row["body"])
        )
    notified = {*backlogs[True], *backlogs[False]}
    for file_id in [
        *backlogs[True],
        *(file_id for file_id in model.uploads if file_id not in notified),
        *backlogs[False],
    ]:
        model.apply(file_id, None)
    assert_same_rows(service.master_catch_up(spark, data_dir), records(model))


def test_run_logs_merges_chronologically_then_stops_every_queue(spark, data_dir, model):
    rows = service.service_run_log(spark, data_dir).collect()
    queue_by_seq = {
        row["seq"]: row["queue_name"] for row in load(data_dir, "notifications")
    }
    merges = [
        (
            queue_by_seq[seq],
            seq,
            "merge",
            bucket,
            key,
            "" if status == "Skipped" else status,
        )
        for seq, bucket, key, status in model.results
        if status != "Invalid message"
    ]
    stops = [
        (queue, None, "stop", None, None, None) for queue in set(queue_by_seq.values())
    ]
    assert_same_rows([row[:6] for row in rows], merges + stops)

    sorted_rows = sorted(rows, key=lambda row: (row.seq is None, row.seq or 0))
    for timestamps in zip(*[row[6:] for row in sorted_rows]):
        assert list(timestamps) == sorted(timestamps)
    assert all(row.started_at <= row.finished_at for row in rows)
    assert (
        sorted_rows[len(merges) - 1].finished_at < sorted_rows[len(merges)].started_at
    )


def test_rebuild(spark, data_dir):
    assert_same_rows(
        service.master_rebuild(spark, data_dir),
        sources(ReferenceService(data_dir).rebuild()),
    )


def test_typed_masters_preserve_values_and_widen_types_across_merged_files(
    spark, data_dir, model
):
    files_by_master = defaultdict(
        list,
        {
            master_id: [master]
            for master_id, master in ReferenceService(data_dir).masters.items()
        },
    )
    for record in model.audit:
        bucket = record["bucket_name"]
        files_by_master[bucket, f"mstr/{record['mstr_file_name']}"].append(
            model.uploads[bucket, f"user/{record['stg_file_name']}"]
        )
    actual_rows = {
        (row.bucket_name, row.master_key, row.row_no): row
        for row in service.merge_service_typed(spark, data_dir).collect()
    }

    for master_id, master in model.merged().items():
        header, *rows = master.records()
        types = [
            infer_type(
                [
                    value
                    for table in files_by_master[master_id]
                    for value in table.values(column)
                ]
            )
            for column in header
        ]
        header_row = actual_rows.pop((*master_id, 0))
        assert (header_row.cells, header_row.column_types) == (header, types)
        for row_no, cells in enumerate(rows, 1):
            for dtype, expected, actual in zip(
                types, cells, actual_rows.pop((*master_id, row_no)).cells, strict=True
            ):
                if expected is None or dtype == "string":
                    assert actual == expected
                elif dtype == "double":
                    assert Decimal(actual) == Decimal(expected)
                else:
                    assert actual == (
                        str(int(expected))
                        if dtype == "bigint"
                        else expected.capitalize()
                    )
    assert not actual_rows
