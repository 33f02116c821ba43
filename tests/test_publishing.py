"""Tests for commits and the jobs that publish typed masters and tables. All contact data is synthetic."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from feedfold import VersionedFolder, filesystem
from feedfold.operators.master_state import MasterState
from feedfold.operators.ordered import with_row_number
from feedfold.operators.upsert import ARRIVAL_ORDER, upsert
from feedfold.plans.triage import triage_notifications
from feedfold.plans.typed_masters import (
    IncompleteHistoryError,
    TypedMasters,
    export_csv,
)
from feedfold.queries import contacts
from feedfold.session import run_concurrently, using_settings
from feedfold.sinks import csv_files, versioned
from feedfold.sinks.masters import MergedMasters
from feedfold.sinks.versioned import ConcurrentWriteError, append_if_absent
from feedfold.sources.tables import read_table
from feedfold.workspace import (
    new_folder_path,
    own_scratch_folder,
    get_shared_folder,
    materialize,
)
from tests.support.files import parts, write_file
from tests.support.one_at_a_time import parse_object_reference
from tests.support.recording import recorded
from tests.support.results import assert_same_rows, make_df, load

KEY_COLUMNS = ["bucket_name", "email"]
MASTER_SCHEMA = "line_no bigint, bucket_name string, email string, score int"
UPLOADS_SCHEMA = (
    "upload_id bigint, line_no bigint, bucket_name string, score int, email string"
)


@pytest.fixture
def folder(spark, tmp_path):
    return VersionedFolder(spark, f"{tmp_path}/out [1]")


def normalize_row_order(masters_df):
    """Replace the arrival order columns with a row number within each master."""
    return with_row_number(masters_df, ["bucket_name"], ARRIVAL_ORDER, "row_no").drop(
        *ARRIVAL_ORDER
    )


def test_writes_are_visible_only_after_commit(spark, folder):
    with folder.commit() as version:
        folder.write("numbers", version, spark.range(2))
        assert folder.read("numbers", "id bigint").collect() == []
    with pytest.raises(ZeroDivisionError), folder.commit() as version:
        folder.write("numbers", version, spark.range(5, 9))
        raise ZeroDivisionError
    assert_same_rows(folder.read_latest("numbers", "id bigint"), [(0,), (1,)])


def test_concurrent_commit_rejects_slower_writer(folder):
    with pytest.raises(ConcurrentWriteError), folder.commit(progress=1), folder.commit(
        progress=-2
    ):
        pass
    assert [version.progress for version in folder.parts()] == [-2]


def test_compaction_preserves_appended_rows(spark, folder, monkeypatch):
    monkeypatch.setattr(versioned, "_SPANS", (4, 2, 1))
    monkeypatch.setattr(versioned, "_COMMITS_PER_SHELF", 3)
    for commit_no in range(1, 8):
        with folder.commit() as version:
            folder.append(
                "numbers",
                version,
                spark.range(commit_no - 1, commit_no, numPartitions=1),
            )
    reopened = VersionedFolder(spark, folder.root)
    assert [version.number for version in reopened.parts()] == [4, 6, 7]
    assert_same_rows(reopened.read("numbers", "id bigint"), spark.range(7))


def test_commit_listing_and_read_overhead_stays_low_with_long_history(
    folder, monkeypatch
):
    for commit_no in range(1, 5_001):
        write_file(
            folder.root, f"commits/{(commit_no - 1) // 256}/{commit_no:06d}_0_a", ""
        )
    listings, child_names = [], filesystem.child_names
    monkeypatch.setattr(
        filesystem,
        "child_names",
        lambda *args: listings.append(child_names(*args)) or listings[-1],
    )
    with folder.commit() as version:
        assert version.number == 5_001
    assert sum(map(len, listings)) < 1_000
    assert len(folder.parts()) < 25


def test_append_if_absent_skips_existing_rows(spark, folder):
    append_if_absent(spark, folder.root, spark.range(3), ["id"])
    assert_same_rows(
        append_if_absent(spark, folder.root, spark.range(4), ["id"]), spark.range(4)
    )


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    assert new_folder_path(spark, "a").startswith(
        spark.conf.get("spark.checkpoint.dir", None) or get_shared_folder(spark)
    )
    assert new_folder_path(spark, "a") != new_folder_path(spark, "a")


def test_scratch_cleanup_removes_only_tables_materialized_in_context(spark):
    outer_df = materialize(spark.range(3), "kept")
    with own_scratch_folder(spark):
        (scoped_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(2), "passing")
        )
        assert scoped_df.count() == 2
    assert not any(filesystem.exists(spark, file) for file in scoped_df.inputFiles())
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_first_load_writes_one_master_per_bucket_with_key_column_first(spark, folder):
    TypedMasters(folder, KEY_COLUMNS).first_load(
        make_df(
            spark, UPLOADS_SCHEMA, [(1, 1, "north", 5, "a"), (2, 1, "south", 6, "")]
        )
    )
    files = list(Path(folder.root).glob("masters/*/*/*.parquet"))
    assert len({file.parent for file in files}) == 2
    assert {tuple(pq.read_schema(file).names) for file in files} == {
        ("email", "score", "bucket_name", *ARRIVAL_ORDER)
    }


def test_first_load_raises_when_committed_master_is_unreadable(spark, folder):
    with folder.commit():
        pass
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        TypedMasters(folder, KEY_COLUMNS).first_load(
            make_df(spark, UPLOADS_SCHEMA, [(1, 1, "north", 5, "a")])
        )


def test_merges_are_incremental_and_preserve_other_masters(spark, folder):
    initial_df = make_df(
        spark,
        MASTER_SCHEMA,
        [
            (1, "north", "a", 1),
            (2, "north", "b", 2),
            (3, "idle", "a", 3),
            (4, "idle", "a", 4),
        ],
    )
    masters = TypedMasters(folder, KEY_COLUMNS)
    masters.merge(
        initial_df,
        make_df(
            spark, UPLOADS_SCHEMA, [(1, 1, "north", 5, "a"), (2, 1, "south", 6, "c")]
        ),
    )
    evolved_schema_df = make_df(
        spark,
        UPLOADS_SCHEMA.replace("score int", "score double") + ", tag string",
        [(3, 1, "north", 0.5, "d", "new")],
    )
    results_df = masters.merge(initial_df, evolved_schema_df)

    assert results_df.select(
        "upload_id", "mstr_prev_row_count", "mstr_new_row_count"
    ).collect() == [(3, 2, 3)]
    expected = [
        ("north", "b", 2, 1, None),
        ("north", "a", 5, 2, None),
        ("north", "d", 0.5, 3, "new"),
        ("south", "c", 6, 1, None),
        ("idle", "a", 3, 1, None),
        ("idle", "a", 4, 2, None),
    ]
    assert_same_rows(
        normalize_row_order(masters.current(initial_df)).select(
            *KEY_COLUMNS, "score", "row_no", "tag"
        ),
        expected,
    )


def test_sequential_merge_publishes_upserted_masters(spark, folder, awkward_dir):
    initial_df, uploads_df = (
        read_table(spark, awkward_dir, name)
        for name in ("contact_master", "contact_uploads")
    )
    masters = TypedMasters(folder, KEY_COLUMNS)
    masters.merge(initial_df, uploads_df)
    expected_df = (
        contacts.upsert_text_keys(spark, awkward_dir)
        .filter("bucket_name != 'idle'")
        .drop("origin")
    )
    assert_same_rows(
        normalize_row_order(masters.published()).select(*expected_df.columns),
        expected_df,
    )


@pytest.fixture
def small_masters(spark):
    """Return an empty initial state and ten uploads for each of four masters, totalling 4,000 rows with unique keys."""
    uploads_df = spark.range(4_000, numPartitions=2).selectExpr(
        "id DIV 100 AS upload_id",
        "id AS line_no",
        "'b' || id DIV 1000 AS bucket_name",
        "1 AS score",
        "'k' || id email",
    )
    return make_df(spark, MASTER_SCHEMA, []), uploads_df


@pytest.fixture
def mixed_masters(spark, as_if_large):
    """Return initial rows and uploads for a large master skewed on the null key and several small masters.

    The small masters cover duplicate rows, null and empty keys, and null and empty bucket names.
    """
    edge_keys = [
        (bucket, email)
        for bucket in ("north", "", None)
        for email in ("a", "a", None, "")
    ]
    lines = list(
        enumerate(
            [
                *edge_keys,
                *[("large", f"k{line}" if line % 3 else None) for line in range(600)],
            ]
        )
    )
    upload_rows = [
        (upload, line, bucket, upload, email)
        for upload in (2, 3)
        for line, (bucket, email) in lines[::upload]
    ]
    master_rows = [(line, bucket, email, 0) for line, (bucket, email) in lines[:300]]
    return make_df(spark, MASTER_SCHEMA, master_rows), make_df(
        spark, UPLOADS_SCHEMA, [*upload_rows, *upload_rows[:9], (4, 1, "new", 4, None)]
    )


def assert_only_large_master_is_split_into_ordered_parts(folder):
    for master_dir in Path(folder.root).glob("masters/*/master_folder=*"):
        files = parts(master_dir)
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        sort_keys = [(row["upload_id"] or 0, row["line_no"]) for row in rows]
        assert sort_keys == sorted(sort_keys)
        assert (len(files) > 1) == ("=large~" in master_dir.name)


def test_merge_shuffles_small_masters_once_excluding_counts(
    spark, folder, small_masters
):
    with recorded(spark) as metrics:
        TypedMasters(folder, KEY_COLUMNS).merge(*small_masters)
    # Two of the three shuffles carry only the data needed to compute counts.
    assert metrics.shuffled_rows < 3.5 * 4_000


def test_merge_matches_upsert_for_small_and_large_masters(folder, mixed_masters):
    (initial_df, uploads_df), masters = mixed_masters, TypedMasters(folder, KEY_COLUMNS)
    masters.merge(initial_df, uploads_df)
    expected_df = upsert(
        initial_df.filter("bucket_name IS NOT NULL"), uploads_df, KEY_COLUMNS
    )
    assert_same_rows(masters.published().select(*expected_df.columns), expected_df)
    assert_only_large_master_is_split_into_ordered_parts(folder)


def test_merge_counts_handle_null_and_empty_keys_and_duplicate_rows_and_line_numbers(
    spark, folder
):
    master_emails = ["a", "a", None, None, "b", "b"]
    initial_df = make_df(
        spark,
        MASTER_SCHEMA,
        [(line, "north", email, 0) for line, email in enumerate(master_emails)],
    )
    uploads = {
        1: [(1, "a"), (1, "a"), (2, None), (2, ""), (3, None)],
        2: [(1, "b"), (None, ""), (None, "c")],
    }
    north_rows = [
        (upload, line, "north", 1, email)
        for upload, lines in uploads.items()
        for line, email in lines
    ]
    results_df = TypedMasters(folder, KEY_COLUMNS).merge(
        initial_df,
        make_df(spark, UPLOADS_SCHEMA, [*north_rows, (3, 1, "south", 1, None)]),
    )
    count_cols = [
        "stg_row_count",
        "stg_distinct_row_count",
        "mstr_prev_row_count",
        "update_count",
        "mstr_new_row_count",
    ]
    assert_same_rows(
        results_df.select("upload_id", *count_cols),
        [(1, 4, 3, 6, 4, 4), (2, 3, 3, 4, 2, 5), (3, 1, 1, 0, 0, 1)],
    )


def test_rollback_restores_rows_and_can_empty_master(spark, folder):
    initial_df = make_df(spark, MASTER_SCHEMA, [(1, "north", "a", 1)])
    uploads_df = make_df(
        spark,
        UPLOADS_SCHEMA,
        [
            (1, 1, "north", 2, "b"),
            (2, 1, "north", 3, "a"),
            (2, 2, "north", 4, "c"),
            (3, 1, "south", 5, "d"),
        ],
    )
    masters = TypedMasters(folder, KEY_COLUMNS)
    masters.merge(initial_df, uploads_df)
    masters.roll_back(initial_df, uploads_df)
    assert_same_rows(
        normalize_row_order(masters.published()),
        [("north", "a", 1, 1), ("north", "b", 2, 2)],
    )


def test_rollback_shuffles_small_masters_once(spark, folder, small_masters):
    with recorded(spark) as metrics:
        rollback_rows = (
            TypedMasters(folder, KEY_COLUMNS).roll_back(*small_masters).collect()
        )
    assert [row.action for row in rollback_rows] == ["delete"] * 400
    assert metrics.shuffled_rows < 1.5 * 4_000


def test_rollback_reverts_latest_upload_for_small_and_large_masters(
    folder, mixed_masters
):
    (initial_df, uploads_df), masters = mixed_masters, TypedMasters(folder, KEY_COLUMNS)
    rollback_df = masters.roll_back(initial_df, uploads_df)
    expected_df = upsert(
        initial_df, uploads_df.filter("upload_id = 2"), KEY_COLUMNS
    ).filter("bucket_name IS NOT NULL")
    assert_same_rows(masters.published().select(*expected_df.columns), expected_df)
    assert_only_large_master_is_split_into_ordered_parts(folder)

    scores = {(row.bucket_name, row.email): row.score for row in expected_df.collect()}
    latest_df = (
        uploads_df.filter("upload_id > 2 AND bucket_name IS NOT NULL")
        .select("upload_id", *KEY_COLUMNS)
        .distinct()
    )
    assert_same_rows(
        rollback_df,
        [
            (
                bucket,
                upload,
                "restore" if (bucket, email) in scores else "delete",
                email,
                scores.get((bucket, email)),
            )
            for upload, bucket, email in latest_df.collect()
        ],
    )


def test_rollback_restores_previous_version_and_preserves_other_masters(spark, folder):
    initial_df = make_df(spark, MASTER_SCHEMA, [(1, "north", "a", 1)])
    masters = TypedMasters(folder, KEY_COLUMNS)
    first_batch_df = make_df(
        spark, UPLOADS_SCHEMA, [(1, 1, "north", 2, "b"), (2, 1, "south", 3, "c")]
    )
    second_batch_df = make_df(
        spark, UPLOADS_SCHEMA, [(3, 1, "north", 4, "b"), (3, 2, "north", 5, "d")]
    )
    masters.merge(initial_df, first_batch_df)
    first_snapshot = masters.published().collect()
    masters.merge(initial_df, second_batch_df)
    with pytest.raises(IncompleteHistoryError, match="north"):
        masters.roll_back(initial_df, first_batch_df)

    rollback_df = masters.roll_back(initial_df, second_batch_df)
    assert_same_rows(
        rollback_df,
        [("north", 3, "restore", "b", 2), ("north", 3, "delete", "d", None)],
    )
    assert_same_rows(
        masters.published().select(*first_snapshot[0].asDict()), first_snapshot
    )
    assert len(list(Path(folder.root).glob("masters/*/master_folder=south*"))) == 1

    masters.roll_back(initial_df, first_batch_df.filter("bucket_name = 'north'"))
    assert_same_rows(
        masters.published().select(*KEY_COLUMNS, "score"),
        [("north", "a", 1), ("south", "c", 3)],
    )


def test_export_overwrites_only_masters_present_in_input(spark, folder):
    export_csv(
        make_df(
            spark, MASTER_SCHEMA, [(1, "north", "old", 1), (2, "south", "#kept", None)]
        ),
        KEY_COLUMNS[:1],
        folder.root,
    )
    records_df = export_csv(
        make_df(spark, MASTER_SCHEMA, [(1, "north", " new, ", 2)]),
        KEY_COLUMNS[:1],
        folder.root,
    ).records()
    assert_same_rows(
        records_df,
        [
            ("north", 0, "email,score"),
            ("north", 1, '" new, ",2'),
            ("south", 0, "email,score"),
            ("south", 1, "#kept,"),
        ],
    )


def test_master_with_header_only_first_part_is_read_with_single_header(
    spark, folder, as_if_large
):
    key_schema = "bucket_name string, master_key string"
    headers_df = make_df(
        spark, f"{key_schema}, columns array<string>", [("shop", "mstr/a", ["k"])]
    )
    rows_df = make_df(
        spark,
        f"{key_schema}, source_commit int, source_turn bigint, source_row bigint, cells array<string>",
        [("shop", "mstr/a", 0, None, row_no, [str(row_no)]) for row_no in (1, 2)],
    )
    masters = MergedMasters(folder)
    with folder.commit() as version:
        masters.publish(version, MasterState(headers_df, rows_df))
    assert [part.read_text() for part in parts(masters.catalog().first().path)] == [
        "k\n",
        "k\n1\n",
        "k\n2\n",
    ]
    assert_same_rows(
        masters.cells().select("row_no", "cells"), [(0, ["k"]), (1, ["1"]), (2, ["2"])]
    )


def test_rejected_bodies_are_written_unchanged_to_separate_partition(
    spark, folder, awkward_dir
):
    triage_notifications(read_table(spark, awkward_dir, "notifications"), folder.root)
    (rejected_dir,) = Path(folder.root).glob("notifications/*/outcome=rejected")
    expected = [
        (row["seq"], row["body"])
        for row in load(awkward_dir, "notifications")
        if not parse_object_reference(row["body"])
    ]
    assert_same_rows(pq.read_table(rejected_dir, columns=["seq", "body"]), expected)


@pytest.mark.parametrize("is_mounted", [True, False])
def test_driver_renames_part_files_only_on_unmounted_storage(
    spark, tmp_path, monkeypatch, is_mounted
):
    rename_results = []

    def spy_for_each(request, paths):
        rename_results.extend(filesystem.for_each(request, paths))

    monkeypatch.setattr(csv_files, "for_each", spy_for_each)
    if not is_mounted:
        monkeypatch.setattr(
            csv_files, "qualified", lambda _, path: f"hdfs://elsewhere{path}"
        )
    records_df = spark.range(60, numPartitions=2).selectExpr(
        f"'m' || id DIV 20 AS {csv_files.FOLDER_COLUMN}",
        "id % 20 DIV 10 AS part",
        "id AS place",
        "'é' || id AS text",
    )
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        csv_files.write_parts(records_df, f"{tmp_path}/masters")
    files = sorted(tmp_path.glob("masters/*/part-*.csv"))
    assert [
        (file.parent.name, file.name, file.read_text("utf-8")) for file in files
    ] == [
        (
            f"{csv_files.FOLDER_COLUMN}=m{file_index // 2}",
            f"part-{file_index % 2:019d}.csv",
            "".join(f"é{10 * file_index + line}\n" for line in range(10)),
        )
        for file_index in range(6)
    ]
    assert len(rename_results) == (0 if is_mounted else 6)
