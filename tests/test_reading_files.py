"""Tests for files that are modified, deleted or unreadable during processing. All data is synthetic."""

import gzip
import io
import zipfile
from pathlib import Path

import pytest

from feedfold import (
    Backlog,
    FeedRegistry,
    MergeService,
    filesystem,
    merge_file,
    read_csv,
)
from feedfold.compression import compressing
from feedfold.session import using_settings
from feedfold.sources import files
from feedfold.sources.files import FileChangedError, ReadSizes, read_files
from feedfold.sources.object_stores import FolderStore, with_file_paths
from feedfold.sources.staging import stage_files
from tests.support.awkward_tables import make_notifications
from tests.support.files import parts, write_file
from tests.support.recording import recorded
from tests.support.results import assert_same_rows, make_df

SMALL_READ_SIZES = ReadSizes(whole_file_bytes=64, chunk_bytes=256)
SAMPLE_CSV = "Id,note\n" + "".join(
    f'{number},"line\r{number}"\n' for number in range(60)
)


def create_object_keys_df(spark, *keys):
    return make_df(
        spark, "bucket_name string, object_key string", [("shop", key) for key in keys]
    )


def compress_text(text, extension):
    buffer = io.BytesIO()
    with compressing(buffer, extension) as stream:
        stream.write(text.encode())
    return buffer.getvalue()


def create_zip_archive(*members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name in members:
            archive.writestr(name, SAMPLE_CSV)
    return buffer.getvalue()


def test_files_changed_after_listing_are_read_in_full_or_reported_missing(
    spark, tmp_path, monkeypatch
):
    modified_path, deleted_path = (
        write_file(tmp_path, f"shop/user/{name}", "Id\n1\n")
        for name in ("longer", "gone")
    )
    original_load = filesystem.load

    def change_after_listing(spark, reader, paths):
        listed_df = original_load(spark, reader, paths)
        if f"file:{deleted_path}" in paths:
            Path(modified_path).write_text("Id\n7\n8\n9\n")
            Path(deleted_path).unlink()
        return listed_df

    monkeypatch.setattr(filesystem, "load", change_after_listing)
    backlog = Backlog(
        make_notifications(spark, {1: "user/longer", 2: "user/gone"}),
        FeedRegistry(),
        str(tmp_path),
    )
    assert_same_rows(
        backlog.results().select("seq", "status"),
        [(1, "Success"), (2, "User file not found")],
    )
    assert_same_rows(
        backlog.merges.merged().rows.select("key_text"), [("7",), ("8",), ("9",)]
    )


def test_overwritten_large_file_raises_instead_of_merging_partially(spark, tmp_path):
    write_file(tmp_path, "shop/user/a", SAMPLE_CSV)
    contents = FolderStore(spark, str(tmp_path), SMALL_READ_SIZES).fetch(
        create_object_keys_df(spark, "user/a")
    )
    write_file(tmp_path, "shop/user/a", SAMPLE_CSV + "60,more\n")
    with pytest.raises(FileChangedError):
        stage_files(contents, FeedRegistry())


def test_large_file_deleted_before_open_is_skipped(spark, tmp_path, monkeypatch):
    path = Path(write_file(tmp_path, "shop/user/a", SAMPLE_CSV))
    original_stamp = filesystem.stamp
    monkeypatch.setattr(
        filesystem, "stamp", lambda *args: path.unlink() or original_stamp(*args)
    )
    assert (
        FolderStore(spark, str(tmp_path), SMALL_READ_SIZES)
        .existing(create_object_keys_df(spark, "user/a"))
        .collect()
        == []
    )


def test_file_with_cr_line_endings_is_read_in_parallel_without_shuffle_join(
    spark, tmp_path
):
    path = write_file(tmp_path, "old.csv", SAMPLE_CSV.replace("\n", "\r"))
    with using_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "100",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        chunks_df = read_files(spark, [path], SMALL_READ_SIZES).chunks
        with recorded(spark) as metrics:
            table = read_csv(spark, path, sizes=SMALL_READ_SIZES)
    assert chunks_df.selectExpr("spark_partition_id()").distinct().count() > 5
    assert_same_rows(
        table.to_frame(),
        [(number + 1, str(number), f"line\r{number}") for number in range(60)],
    )
    assert not metrics.nodes("SortMergeJoin|ShuffledHashJoin")


def test_filesystem_name_limits_apply_only_to_local_roots(spark):
    keys_df = create_object_keys_df(
        spark, "user/a//b", f"user/{'x' * 300}", "user/../../other/a", "user/a"
    )
    assert with_file_paths(keys_df, "s3a://store").count() == 3
    assert with_file_paths(keys_df, "file:/store").collect() == [
        ("shop", "user/a", "file:/store/shop/user/a")
    ]


def test_permission_error_is_reported_and_transient_error_is_raised(monkeypatch):
    def read_with_error(error):
        def raise_error(*_):
            raise error

        monkeypatch.setattr(files, "resolve_in_task", raise_error)
        return list(
            files._read_file_chunks(
                {"file_path": "file:/a", "content": None, "ending": ""},
                SMALL_READ_SIZES,
                {},
            )
        )

    assert [
        chunk["read_error"] for chunk in read_with_error(PermissionError("denied"))
    ] == ["denied"]
    with pytest.raises(TimeoutError):
        read_with_error(TimeoutError())


def test_compressed_uploads_and_masters(spark, tmp_path):
    valid_files = {
        f"user/a.csv{ext}": compress_text(SAMPLE_CSV, ext.lower())
        for ext in (".gz", ".bz2", ".XZ", ".zip")
    }
    invalid_files = {
        f"user/cut{key[6:]}": content[:-9] for key, content in valid_files.items()
    } | {
        "user/plain.bz2": SAMPLE_CSV,
        "user/two.zip": create_zip_archive("a", "b"),
        "user/none.zip": create_zip_archive(),
    }
    for key, content in (
        valid_files | invalid_files | {"mstr/a.csv.gz": gzip.compress(b"Id\n100\n")}
    ).items():
        write_file(tmp_path, f"store/shop/{key}", content)
    store = FolderStore(
        spark, f"{tmp_path}/store", ReadSizes(whole_file_bytes=300, chunk_bytes=128)
    )
    service = MergeService(spark, FeedRegistry(), store, f"{tmp_path}/out")
    service.process(
        make_notifications(spark, dict(enumerate(valid_files | invalid_files)))
    )

    results = {row.object_key: row for row in service.results().collect()}
    assert {results[key].status for key in valid_files} == {"Success"}
    assert {
        (results[key].status, "damaged" in results[key].reason) for key in invalid_files
    } == {("Error", True)}
    expected = [
        (f"mstr/{key[5:]}", 62 if key.endswith("gz") else 61) for key in valid_files
    ]
    assert_same_rows(service.masters.cells().groupBy("master_key").count(), expected)
    first_part = parts(service.masters.locate("shop", "mstr/a.csv.gz"))[0]
    assert first_part.name.endswith(".csv.gz") and gzip.decompress(
        first_part.read_bytes()
    ).startswith(b"Id,note\n")

    for key in ("user/a.csv.zip", "user/cut.csv.gz"):
        result = merge_file(
            spark,
            f"{tmp_path}/store/shop",
            key,
            FeedRegistry().feed_for(key),
            f"{tmp_path}/out",
        )
        assert result.status == results[key].status
