"""Tests for merging an uploaded file into a master file. In the CSV test data, a slash represents a line break."""

import pytest

from feedfold import Feed, Ledger, merge_file
from feedfold.status import STATISTICS
from tests.support.files import write_file, read_parts
from tests.support.recording import recorded

FEED = Feed(0, "Parts", "user/parts*.csv", "mstr/parts.csv", "No")
UPLOAD = "user/parts [1].csv"


def merge(spark, bucket_dir, master, upload, feed=FEED, **options):
    for key, text in {feed.master_key: master, UPLOAD: upload}.items():
        if text is not None:
            write_file(bucket_dir, key, text.replace("/", "\n"))
    return merge_file(
        spark, str(bucket_dir), UPLOAD, feed, f"{bucket_dir}/out", **options
    )


def open_ledger(spark, bucket_dir):
    return Ledger(spark, f"{bucket_dir}/out")


def published(spark, bucket_dir):
    return open_ledger(spark, bucket_dir).masters.locate(
        bucket_dir.name, FEED.master_key
    )


def read_master_text(spark, bucket_dir):
    return "/".join(map(",".join, read_parts(published(spark, bucket_dir))))


@pytest.mark.parametrize(
    ("master", "upload", "merged", "updates", "inserts"),
    [
        pytest.param(
            None, "v,No/a,1", "No,v/1,a", 0, 1, id="a first load puts the key first"
        ),
        pytest.param(
            "No,v/1,a/2,b",
            "No,v/1,a/2,NA",
            "No,v/1,a/2,",
            2,
            0,
            id="a match is an update, and null erases",
        ),
        pytest.param(
            "No,v/x,a/,b",
            "No,v/,c/y,d/null,e",
            "No,v/x,a/y,d/,e",
            1,
            1,
            id="missing keys are one key",
        ),
        pytest.param(
            "No,v/1,a/1,b/2,c/2,d",
            "No,v/1,e",
            "No,v/2,d/1,e",
            2,
            0,
            id="repeated master keys collapse",
        ),
        pytest.param(
            "No,v/7,a",
            "V,No/b,007/c,7.0",
            "No,v,V/7.0,,c",
            1,
            0,
            id="numeric keys compare by value",
        ),
        pytest.param(
            "No/7/x",
            "No/007/X",
            "No/7/x/007/X",
            0,
            2,
            id="textual keys compare exactly",
        ),
        pytest.param(
            "No,v/x,a", "No,w", "No,v,w/x,a,", 0, 0, id="a bare header adds its columns"
        ),
        pytest.param(None, "No,w", "No,w", 0, 0, id="a master may have no rows"),
    ],
)
def test_successful_merges(spark, tmp_path, master, upload, merged, updates, inserts):
    result = merge(spark, tmp_path, master, upload)
    assert (
        result.status,
        result.statistics["update_count"],
        result.statistics["new_record_count"],
    ) == (
        "Success",
        updates,
        inserts,
    )
    assert read_master_text(spark, tmp_path) == merged


@pytest.mark.parametrize(
    ("master", "upload", "status"),
    [
        ("No,v/1,a", None, "User file not found"),
        ("No,v/1,a", "", "Error"),
        ("No,v/1,a", "no,v/1,a/2,b,c", "Error"),
        ('No,v/1,"a', "no,v/1,b", "Error"),
        ("No,v/1,a", "no,v/1,b", "Key error"),
        ("v/a", "No,v/1,b", "Key error"),
        ("No,v/1,a", "No,v/x,b", "Error"),
    ],
)
def test_failed_merge_leaves_master_unchanged(spark, tmp_path, master, upload, status):
    result = merge(spark, tmp_path, master, upload)
    assert (result.status, result.statistics) == (status, None)
    assert published(spark, tmp_path) is None
    assert open_ledger(spark, tmp_path).results().select(
        "object_key", "status"
    ).collect() == [(UPLOAD, status)]
    assert (tmp_path / FEED.master_key).read_text() == master.replace("/", "\n")


@pytest.mark.parametrize("key", ["partner/parts.csv", "user/../partner/parts.csv"])
def test_rejects_file_outside_landing_folder(spark, tmp_path, key):
    write_file(tmp_path, "partner/parts.csv", "No\n1\n")
    assert (
        merge_file(spark, str(tmp_path), key, FEED, f"{tmp_path}/out").status
        == "User object error"
    )


def test_validation_and_size_metrics_add_no_extra_scans(spark, tmp_path):
    with recorded(spark) as execution:
        result = merge(spark, tmp_path, "No,v/1,a/1,b/,c/2", "No,v//,d/3,/3,")
    assert read_master_text(spark, tmp_path) == "No,v/1,b/2,/,d/3,"
    assert result.statistics["mstr_new_file_size"] == len("No,v/1,b/2,/,d/3,/")
    # Both tables are scanned three times: to number the rows, to infer the key type, and to merge.
    assert (
        sum(
            "records#" in scan["simpleString"]
            for scan in execution.nodes("Scan ExistingRDD")
        )
        == 6
    )
    assert (
        sum(
            "place:" in scan["metadata"]["ReadSchema"]
            for scan in execution.nodes("Scan parquet")
        )
        == 2
    )
    (size_scan,) = [
        scan
        for scan in execution.nodes("Scan parquet")
        if "line_bytes" in scan["metadata"]["ReadSchema"]
    ]
    assert "place:" in size_scan["metadata"]["ReadSchema"]


def test_successive_merges_are_incremental_and_audited(spark, tmp_path):
    master = "No,title/1,bolt/2,nut/3,pin/"
    upload = "No;price/2;'1'/4;2.50/02;3/"
    feed = Feed(0, "Parts", "user/parts*.csv", FEED.master_key, "No", ";", "'")
    first = merge(spark, tmp_path, master, upload, feed)
    master_size = len(read_master_text(spark, tmp_path)) + 1
    expected = [
        "parts [1].csv",
        "parts.csv",
        3,
        2,
        len(upload),
        1,
        2,
        3,
        2,
        len(master),
        4,
        3,
        master_size,
        1,
        1,
    ]
    assert first.statistics == dict(zip(STATISTICS, expected))

    second = merge(spark, tmp_path, None, "No,sold/+5,TRUE", infer_types=True)
    assert second.statistics["mstr_prev_file_size"] == master_size
    assert (
        read_master_text(spark, tmp_path)
        == "No,title,price,sold/1,bolt,,/3,pin,,/4,,2.5,/2,,3.0,/5,,,True"
    )
    audit = open_ledger(spark, tmp_path).audit().orderBy("commit_no").collect()
    assert [{name: row[name] for name in STATISTICS} for row in audit] == [
        first.statistics,
        second.statistics,
    ]
    assert audit[0].report.splitlines() == [
        f"{name}: {value}" for name, value in first.statistics.items()
    ]
