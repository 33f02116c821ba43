"""Tests for upserts on typed tables."""

import pytest

from feedfold import MissingKeyError, keep_last, union_by_name, upsert
from feedfold.operators.merge_counts import (
    compute_counts_per_upload,
    compute_merge_statistics,
)
from feedfold.operators.upsert import ARRIVAL_ORDER, upsert_into_unique
from feedfold.sources.tables import read_table
from feedfold.workspace import checkpoint_rows
from tests.support.recording import recorded
from tests.support.results import assert_same_rows, make_df, load, get_physical_plan

KEY_COLUMNS = ["account_id"]


@pytest.fixture
def accounts(spark, awkward_dir):
    return read_table(spark, awkward_dir, "account_master"), read_table(
        spark, awkward_dir, "account_uploads"
    )


def test_upsert_replaces_entire_rows_and_orders_them_last(spark):
    master_df = make_df(
        spark,
        "line_no int, sku int, title string, shelf string",
        [(1, 1, "bolt", "A"), (2, 2, "nut", "B"), (3, 3, "pin", "C")],
    )
    uploads_df = make_df(
        spark,
        "upload_id int, line_no int, price double, sku int, title string",
        [(1, 1, 0.1, 2, "old nut"), (1, 2, 0.4, 4, "cog"), (1, 3, 0.2, 2, None)],
    )
    merged_df = (
        upsert(master_df, uploads_df, ["sku"])
        .orderBy(*ARRIVAL_ORDER)
        .drop(*ARRIVAL_ORDER)
    )
    assert merged_df.columns == ["sku", "title", "shelf", "price"]
    assert merged_df.collect() == [
        (1, "bolt", "A", None),
        (3, "pin", "C", None),
        (4, "cog", None, 0.4),
        (2, None, None, 0.2),
    ]


def test_union_widens_types_and_preserves_special_characters_in_column_names(spark):
    master_df = make_df(
        spark, "`a.b` int, `c``d` bigint, `e f` boolean, g bigint", [(1, 2, True, 7)]
    )
    uploads_df = make_df(
        spark,
        "`a.b` bigint, `c``d` float, `e f` bigint, g string",
        [(2**40, 0.5, 3, "007")],
    )
    union_df = union_by_name(master_df, uploads_df)
    assert union_df.dtypes == [
        ("a.b", "bigint"),
        ("c`d", "double"),
        ("e f", "string"),
        ("g", "string"),
    ]
    assert_same_rows(
        keep_last(union_df, ["a.b"], ["c`d"]),
        [(1, 2.0, "true", "7"), (2**40, 0.5, "3", "007")],
    )


def test_union_rejects_column_names_differing_only_in_case(spark):
    with pytest.raises(ValueError, match="differ only in case"):
        union_by_name(
            make_df(spark, "name string", []), make_df(spark, "Name string", [])
        )


@pytest.mark.parametrize("role", ["master", "upload"])
def test_upsert_rejects_input_without_exact_key_column(accounts, role):
    tables = dict(zip(["master", "upload"], accounts))
    tables[role] = tables[role].withColumnRenamed("account_id", "Account_Id")
    with pytest.raises(MissingKeyError, match=role):
        upsert(*tables.values(), KEY_COLUMNS)


def test_upsert_is_idempotent(accounts):
    merged_df = upsert(*accounts, KEY_COLUMNS)
    assert_same_rows(
        upsert(merged_df, accounts[1].repartition(5), KEY_COLUMNS), merged_df
    )


@pytest.mark.parametrize(
    ("broadcast_bytes", "is_broadcast"), [(10**6, True), (100, False)]
)
def test_broadcasts_keys_only_below_threshold_and_ignores_stale_rows(
    accounts, as_if_large, broadcast_bytes, is_broadcast
):
    master_df, uploads_df = accounts
    previous_df = checkpoint_rows(
        upsert(master_df, uploads_df.filter("line_no % 2 = 0"), KEY_COLUMNS)
    )
    merged_df = upsert_into_unique(
        previous_df, uploads_df.filter("line_no % 2 != 0"), KEY_COLUMNS, broadcast_bytes
    )
    assert ("BroadcastHashJoin" in get_physical_plan(merged_df)) == is_broadcast
    assert_same_rows(merged_df, upsert(master_df, uploads_df, KEY_COLUMNS))


def test_row_counts_are_zero_for_empty_inputs(accounts):
    master_df, uploads_df = accounts
    assert compute_merge_statistics(
        master_df.limit(0), uploads_df.limit(0), "account_id"
    ).collect() == [(0, 8, 0, 0, 0, 8, 0, 9, 0, 0)]


def test_counts_per_upload_shuffle_each_upload_row_at_most_twice(spark):
    uploads_df = spark.range(1_000, numPartitions=2).selectExpr(
        "id % 2 AS upload_id", "id DIV 2 AS line_no", "id * 7 AS account_id"
    )
    with recorded(spark) as metrics:
        counts = compute_counts_per_upload(
            uploads_df.drop("upload_id").limit(0), uploads_df, KEY_COLUMNS
        ).collect()
    assert [(row.stg_row_count, row.stg_distinct_row_count) for row in counts] == [
        (500, 500)
    ] * 2
    assert metrics.shuffled_rows < 2_100


def test_counts_per_upload_match_sequential_merge(accounts, awkward_dir):
    master_keys = [row["account_id"] for row in load(awkward_dir, "account_master")]
    key_by_line = {
        (row["upload_id"], row["line_no"]): row["account_id"]
        for row in load(awkward_dir, "account_uploads")
    }
    expected = []
    for upload_id in sorted({upload_id for upload_id, _ in key_by_line}):
        upload_keys = {
            key
            for (row_upload_id, _), key in key_by_line.items()
            if row_upload_id == upload_id
        }
        merged_keys = list(upload_keys.union(master_keys))
        expected.append(
            (
                upload_id,
                len(master_keys),
                sum(key in upload_keys for key in master_keys),
                len(upload_keys.difference(master_keys)),
                len(merged_keys),
            )
        )
        master_keys = merged_keys
    columns = [
        "upload_id",
        "mstr_prev_row_count",
        "update_count",
        "new_record_count",
        "mstr_new_row_count",
    ]
    assert_same_rows(
        compute_counts_per_upload(*accounts, KEY_COLUMNS).select(*columns), expected
    )
