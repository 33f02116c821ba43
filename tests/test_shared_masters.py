"""Tests for masters shared by feeds with different merge keys. Input files are randomly generated."""

import random

import pytest

from feedfold import Backlog, Feed, FeedRegistry
from feedfold.feeds import MASTER
from feedfold.operators import text_merge
from feedfold.sources.tables import read_registry, read_table
from tests.support.awkward_tables import (
    START,
    make_notifications,
    make_notification_body,
    write_table,
)
from tests.support.one_at_a_time import ReferenceService
from tests.support.recording import recorded
from tests.support.results import assert_same_rows, make_df

KEY_COLUMNS = ["a", "b", "c"]


def generate_random_csv(rng):
    columns = rng.sample([*KEY_COLUMNS, "d"], rng.randint(1, 4))
    value_pools = [
        rng.choice([["1", "01", "2", "3", ""]] * 3 + [["1", "01", "x", ""], [""]])
        for _ in columns
    ]
    rows = [
        [f'"{rng.choice(pool)}"' for pool in value_pools]
        for _ in range(rng.randrange(5))
    ]
    return "\n".join(map(",".join, [columns, *rows])) + rng.choice(
        ["\n"] * 15 + ['\n"']
    )


def write_tables(output_dir, seed):
    rng, objects, bodies = random.Random(seed), [], []
    for bucket in map(str, range(150)):
        keys = [f"user/{rng.choice(KEY_COLUMNS)}{number}" for number in range(5)]
        objects += [
            (bucket, key, START, generate_random_csv(rng))
            for key in keys + ["mstr/all"] * rng.randrange(2)
        ]
        bodies += [
            make_notification_body(bucket, key) for key in rng.choices(keys, k=5)
        ]
    rng.shuffle(bodies)
    feeds = [
        (rank, key, f"user/{key}*", "mstr/all", key, ",", '"')
        for rank, key in enumerate(KEY_COLUMNS)
    ]
    write_table(output_dir, "feeds", feeds)
    write_table(output_dir, "stored_objects", objects)
    write_table(
        output_dir,
        "notifications",
        [(seq, "queue", str(seq), START, body) for seq, body in enumerate(bodies)],
    )


@pytest.mark.parametrize(
    "rows_per_task", [1_000, 12], ids=["all replayed", "larger ones in stretches"]
)
def test_merge_with_changing_key_columns_matches_sequential_merge(
    spark, tmp_path, monkeypatch, rows_per_task
):
    monkeypatch.setattr(text_merge, "REPLAYED_ROWS_PER_TASK", rows_per_task)
    write_tables(tmp_path, seed=8)
    model = ReferenceService(tmp_path).work_off_queue()
    notifications_df, objects_df = (
        read_table(spark, tmp_path, name)
        for name in ("notifications", "stored_objects")
    )
    backlog = Backlog(notifications_df, read_registry(spark, tmp_path), objects_df)

    assert_same_rows(backlog.results().drop("reason"), model.results)
    assert_same_rows(backlog.audit().drop("report"), model.audit)
    merged = backlog.merges.merged()
    expected_headers = [
        (bucket, master.columns) for (bucket, _), master in model.merged().items()
    ]
    assert_same_rows(merged.headers.select("bucket_name", "columns"), expected_headers)
    assert_same_rows(
        merged.rows.select(*MASTER, "source_turn", "source_row", "cells"),
        model.merged_rows(),
    )


def test_job_count_does_not_grow_with_key_column_changes(spark):
    registry = FeedRegistry([Feed(0, "Parts", "user/parts", "mstr/m", "No")])
    objects = [
        ("shop", "user/parts", "No,Id\n1,5\n"),
        ("shop", "user/m", "Id,No\n6,2\n"),
    ]
    objects_df = make_df(
        spark, "bucket_name string, object_key string, file_text string", objects
    )
    job_counts = []
    for count in (2, 200):
        with recorded(spark) as metrics:
            backlog = Backlog(
                make_notifications(
                    spark, {seq: objects[seq % 2][1] for seq in range(count)}
                ),
                registry,
                objects_df,
            )
            assert_same_rows(
                backlog.merges.merged().rows.select("source_turn"),
                [(count - 2,), (count - 1,)],
            )
        job_counts.append(metrics.jobs)
    assert job_counts[1] < 1.2 * job_counts[0]
