"""Tests for the command-line interface."""

import json

import pyarrow.parquet as pq
import pytest

from feedfold.cli import main
from tests.support.awkward_tables import START, make_notification_body, write_table
from tests.support.files import write_file, read_parts


@pytest.fixture
def site(tmp_path):
    feed = {
        "priority": 1,
        "feed_name": "Parts",
        "key_pattern": "user/parts*",
        "master_key": "mstr/parts.csv",
        "primary_key": "No",
    }
    write_file(tmp_path, "feeds.json", json.dumps([feed]))
    write_file(tmp_path, "store/shop/user/parts.csv", "No,v\n1,a\n1,b\n")
    (tmp_path / "inbox").mkdir()
    write_table(
        tmp_path / "inbox",
        "notifications",
        [(1, "q", "m", START, make_notification_body("shop", "user/parts.csv"))],
    )
    return tmp_path


def publish_args(root):
    return [
        "--feeds",
        f"{root}/feeds.json",
        "--store-folder",
        f"{root}/store",
        "--output",
        f"{root}/out",
    ]


def test_serve_stops_when_idle_and_batch_rerun_is_noop(spark, site, capsys):
    serve_args = ["serve", "--notifications", f"{site}/inbox", *publish_args(site)]
    for args in (
        [
            *serve_args,
            "--every",
            "0.2",
            "--idle-minutes",
            "0.01",
            "--instance-id",
            "box",
        ],
        serve_args,
    ):
        assert main(args, spark) == 0
        assert "|Success|1 " in capsys.readouterr().out
    stop_messages = pq.read_table(
        site / "out/runs/outgoing",
        columns=["queue_name", "message", "instance_id", "action"],
    )
    assert [list(row.values()) for row in stop_messages.to_pylist()] == [
        ["q", "Stop Instance", "box", "stop"]
    ]
    assert (
        main(["locate", "--output", f"{site}/out", "shop", "mstr/parts.csv"], spark)
        == 0
    )
    assert read_parts(capsys.readouterr().out.strip()) == [["No", "v"], ["1", "b"]]


def test_merge_file_reports_status_in_exit_code(spark, site, capsys):
    merge_args = [
        "merge-file",
        "--feeds",
        f"{site}/feeds.json",
        "--output",
        f"{site}/out",
        f"{site}/store/shop",
    ]
    assert [
        main([*merge_args, key], spark)
        for key in ("user/parts.csv", "user/gone.csv", "stray.csv")
    ] == [0, 1, 1]
    captured = capsys.readouterr()
    assert "stg_duplicates: 1\n" in captured.out
    assert "User file not found" in captured.err and "Skipped" in captured.err


def test_rebuild(spark, site, capsys):
    assert main(["rebuild", *publish_args(site)], spark) == 0
    assert "1 masters published, 0 uploads left out" in capsys.readouterr().out


def test_lists_and_runs_named_queries(spark, awkward_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "merge_stats" in capsys.readouterr().out
    assert (
        main(
            ["query", "merge_stats", awkward_dir, "--output", f"{tmp_path}/stats"],
            spark,
        )
        == 0
    )
    assert pq.read_table(tmp_path / "stats").num_rows == 1
