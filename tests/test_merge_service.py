"""End-to-end tests for the merge service on real files, including reruns and mid-run failures."""

import csv
import io
import re

import pytest

from feedfold import (
    Backlog,
    Feed,
    FeedRegistry,
    MasterRebuild,
    MergeService,
    VersionedFolder,
    merge_file,
)
from feedfold.feeds import MASTER
from feedfold.sources.files import ReadSizes
from feedfold.sources.object_stores import FolderStore, TableStore
from feedfold.sources.tables import read_registry, read_table
from tests.support.awkward_tables import make_notifications
from tests.support.files import parts, write_file, read_parts
from tests.support.one_at_a_time import ReferenceService
from tests.support.results import assert_same_rows, make_df, get_physical_plan

REGISTRY = FeedRegistry(
    [
        Feed(0, "Parts", "user/parts*", "mstr/parts.csv", "No", ";", "'"),
        Feed(1, "Partners", "partner/*", "mstr/partner.csv", "Id"),
    ]
)
FILES = {
    "mstr/parts.csv": 'No,title\n1,"bolt, long"\n2,nut\n',
    "user/parts 1": "No;price\n02;'1;50'\n3;4\n",
    "user/parts 2": 'title;No\nsaid "pin";3.0\n',
    "user/parts empty": "",
    "user/parts latin": "No;title\n9;März\n".encode("latin-1"),
    "user/parts unkeyed": "no\n1\n",
    "user/_März [1]:*.csv": "Id\nNA\n",
    "partner/a.csv": "Id\n1\n",
}


@pytest.fixture
def store(tmp_path):
    for key, content in FILES.items():
        write_file(tmp_path, f"store/shop/{key}", content)
    write_file(tmp_path, "store/private/user/payroll.csv", "Id\n1\n")
    return f"{tmp_path}/store"


def get_master_paths(service):
    return {row.master_key: row.path for row in service.masters.catalog().collect()}


def test_service_is_idempotent_and_recovers_from_failed_commit(
    spark, store, tmp_path, monkeypatch
):
    expected_statuses = {
        "user/parts 1": "Success",
        None: "Invalid message",
        "mstr/parts.csv": "Skipped",
        "user/parts": "User file not found",
        "user/../../private/user/payroll.csv": "User file not found",
        "user/parts 1/" + "x" * 300: "User file not found",
        "partner/a.csv": "User object error",
        "user/": "Error",
        "user/parts empty": "Error",
        "user/parts latin": "Error",
        "user/parts unkeyed": "Key error",
        "user/_März [1]:*.csv": "Success",
    }
    backlog = dict(enumerate(expected_statuses))
    service = MergeService(spark, REGISTRY, store, f"{tmp_path}/out")
    assert service.masters.cells().collect() == []
    service.process(make_notifications(spark, backlog))
    assert {
        row.object_key: row.status for row in service.results().collect()
    } == expected_statuses
    assert service.rejected().collect() == [(1, "not_json", "{broken")]
    first_paths = get_master_paths(service)
    expected_rows = [
        ["No", "title", "price"],
        ["1", "bolt, long", ""],
        ["02", "", "1;50"],
        ["3", "", "4"],
    ]
    assert {key: read_parts(folder) for key, folder in first_paths.items()} == {
        "mstr/parts.csv": expected_rows,
        "mstr/_März [1]:*.csv": [["Id"], [""]],
    }

    service.process(make_notifications(spark, backlog))
    assert service.folder.latest().number == 1

    backlog[50] = "user/parts 2"
    original_write = VersionedFolder.write

    def fail_on_audit_write(folder, table, version, df):
        if table == "audit":
            raise OSError("disk full")
        original_write(folder, table, version, df)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(VersionedFolder, "write", fail_on_audit_write)
        service.process(make_notifications(spark, backlog))
    assert (get_master_paths(service), service.results().count()) == (
        first_paths,
        len(expected_statuses),
    )

    service = MergeService(spark, REGISTRY, store, f"{tmp_path}/out")
    service.process(make_notifications(spark, backlog))
    second_paths = get_master_paths(service)
    assert second_paths["mstr/_März [1]:*.csv"] == first_paths["mstr/_März [1]:*.csv"]
    assert read_parts(first_paths["mstr/parts.csv"]) == expected_rows
    assert read_parts(second_paths["mstr/parts.csv"]) == [
        *expected_rows[:3],
        ["3.0", 'said "pin"', ""],
    ]
    assert service.masters.cells().count() == 6
    assert sorted(row.seq for row in service.results().collect()) == sorted(backlog)

    csv_buffer = io.StringIO()
    csv.writer(csv_buffer, lineterminator="\n").writerows(expected_rows)
    audit = {row.seq: row for row in service.audit().collect()}
    assert sorted(audit) == [0, 11, 50]
    assert (
        audit[0].mstr_new_file_size
        == audit[50].mstr_prev_file_size
        == len(csv_buffer.getvalue())
    )
    assert (
        audit[50].mstr_prev_row_count,
        audit[50].update_count,
        audit[50].new_record_count,
    ) == (3, 1, 0)


def test_large_master_is_written_as_multiple_ordered_part_files(
    spark, tmp_path, as_if_large
):
    keys = [str(i * 7919 % 5_000) for i in range(5_000)]
    write_file(tmp_path, "store/shop/user/parts", "No\n" + "\n".join(keys))
    write_file(tmp_path, "store/shop/user/parts unkeyed", "no\n1\n")
    rebuild = MasterRebuild(spark, REGISTRY, f"{tmp_path}/store", f"{tmp_path}/out")
    rebuild.run()
    (folder,) = get_master_paths(rebuild).values()
    assert len(parts(folder)) > 4 and {part.suffix for part in parts(folder)} == {
        ".csv"
    }
    assert read_parts(folder) == [["No"], *[[key] for key in keys]]
    assert rebuild.left_out().collect() == [
        (
            "shop",
            "user/parts unkeyed",
            "mstr/parts.csv",
            "Key error",
            "the upload lacks the key column",
        )
    ]


def test_merge_with_chunked_reads_matches_reference_service(
    spark, awkward_dir, tmp_path
):
    reference = ReferenceService(awkward_dir)
    for (bucket, key), row in reference.objects.items():
        if bucket == "busy" and key.endswith("/"):
            (tmp_path / bucket / key).mkdir(parents=True, exist_ok=True)
        elif bucket == "busy":
            write_file(tmp_path, f"{bucket}/{key}", row["file_text"])
    reference.objects = {
        object_id: row
        for object_id, row in reference.objects.items()
        if object_id[0] == "busy"
    }
    reference.work_off_queue()

    store = FolderStore(
        spark, str(tmp_path), ReadSizes(whole_file_bytes=2, chunk_bytes=16)
    )
    backlog = Backlog(
        read_table(spark, awkward_dir, "notifications"),
        read_registry(spark, awkward_dir),
        store,
    )
    assert_same_rows(backlog.results().drop("reason"), reference.results)
    assert_same_rows(backlog.audit().drop("report"), reference.audit)
    merged_df = backlog.merges.merged().rows
    assert_same_rows(
        merged_df.select(*MASTER, "source_turn", "source_row", "cells"),
        reference.merged_rows(),
    )


def test_small_fetch_pushes_down_object_key_filter(spark, awkward_dir):
    keys_df = make_df(
        spark,
        "bucket_name string, object_key string",
        [("busy", "stray.csv"), ("quiet", "it's gone")],
    )
    fetched_df = (
        TableStore(read_table(spark, awkward_dir, "stored_objects"))
        .fetch(keys_df)
        .whole
    )
    assert re.search(r"PushedFilters: .*In\(object_key", get_physical_plan(fetched_df))
    assert fetched_df.collect() == [("busy", "stray.csv", 5, "Id\n1\n", None)]


def test_missing_store_raises_error(spark, tmp_path):
    with pytest.raises(Exception, match="cannot be reached"):
        Backlog(
            make_notifications(spark, {1: "user/a"}), REGISTRY, f"{tmp_path}/unmounted"
        ).results().collect()


def test_folder_store_lists_empty_and_hidden_files(spark, store):
    expected = [
        ("shop", key, len(content if isinstance(content, bytes) else content.encode()))
        for key, content in FILES.items()
    ]
    assert_same_rows(
        FolderStore(spark, store).listing().drop("modified_at"),
        [*expected, ("private", "user/payroll.csv", 5)],
    )


def test_rejects_master_outside_master_folder(spark, store, tmp_path):
    registry = FeedRegistry([Feed(0, "Loop", "user/*", "user/all.csv", "Id")])
    with pytest.raises(ValueError, match="Loop"):
        MergeService(spark, registry, store, f"{tmp_path}/out").process(
            make_notifications(spark, {1: "user/a"})
        )


def test_service_and_merge_file_share_committed_state(spark, store, tmp_path):
    output_path = f"{tmp_path}/out"
    service = MergeService(spark, REGISTRY, store, output_path)
    write_file(store, "shop/user/parts 3", "No;price\n1;9\n")
    service.process(make_notifications(spark, {7: "user/parts 1"}))
    merge_result = merge_file(
        spark, f"{store}/shop", "user/parts 2", REGISTRY.feeds[0], output_path
    )
    service.process(make_notifications(spark, {3: "user/parts 3"}))

    assert (
        merge_result.statistics["mstr_prev_row_count"],
        merge_result.statistics["update_count"],
    ) == (3, 1)
    expected_rows = [
        ["No", "title", "price"],
        ["02", "", "1;50"],
        ["3.0", 'said "pin"', ""],
        ["1", "", "9"],
    ]
    assert read_parts(service.masters.locate("shop", "mstr/parts.csv")) == expected_rows
    for df in (service.results(), service.audit()):
        rows = df.orderBy("commit_no").collect()
        timestamps = [
            timestamp for row in rows for timestamp in (row.started_at, row.finished_at)
        ]
        assert ([row.seq for row in rows], timestamps) == (
            [7, None, 3],
            sorted(set(timestamps)),
        )


@pytest.mark.parametrize(
    "batches", [[[1, 2]], [[1], [2]]], ids=["one batch", "two batches"]
)
def test_typed_masters_have_unique_keys_regardless_of_batch_boundaries(
    spark, tmp_path, batches
):
    csv_texts = [
        "No;zip;load\nTRUE;1;0.5\ntrue;2;1\nTrue;007;2\n",
        "No;zip;load\nFALSE;AB1;03\n",
    ]
    rows = [
        ("shop", f"user/parts {seq}", text) for seq, text in enumerate(csv_texts, 1)
    ]
    store_df = make_df(
        spark, "bucket_name string, object_key string, file_text string", rows
    )
    service = MergeService(
        spark, REGISTRY, store_df, f"{tmp_path}/out", infer_types=True
    )
    for batch in batches:
        service.process(
            make_notifications(spark, {seq: f"user/parts {seq}" for seq in batch})
        )
    expected_rows = [
        ["No", "zip", "load"],
        ["True", "007", "2.0"],
        ["False", "AB1", "3.0"],
    ]
    assert read_parts(service.masters.locate("shop", "mstr/parts.csv")) == expected_rows


def test_boolean_key_type_is_inferred_across_all_file_chunks(spark, tmp_path):
    write_file(tmp_path, "shop/user/flags", "Id\n" + "TRUE\ntrue\nfalse\n" * 9)
    write_file(tmp_path, "shop/user/words", "Id\n" + "TRUE\ntrue\n" * 9 + "maybe\n")
    store = FolderStore(
        spark, str(tmp_path), ReadSizes(whole_file_bytes=2, chunk_bytes=16)
    )
    backlog = Backlog(
        make_notifications(spark, {1: "user/flags", 2: "user/words"}),
        FeedRegistry(),
        store,
        typed_keys=True,
    )
    expected_keys = [(1, "True"), (1, "False"), (2, "TRUE"), (2, "true"), (2, "maybe")]
    assert_same_rows(
        backlog.merges.merged().rows.select("source_turn", "key_text"), expected_keys
    )
