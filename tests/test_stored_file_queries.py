"""Tests that queries over stored CSV files match a character-by-character reference parser."""

import re
import string
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from feedfold.queries import objects
from tests.support.one_at_a_time import ReferenceService, merge, infer_type
from tests.support.results import assert_same_rows


@pytest.fixture
def model(data_dir):
    return ReferenceService(data_dir)


def filter_readable_files(files):
    return {file_id: table for file_id, table in files.items() if not table.faults}


def test_csv_scan(spark, data_dir, model):
    files = filter_readable_files(model.uploads | model.masters)
    expected = [
        (*file_id, row_no, cells)
        for file_id, table in files.items()
        for row_no, cells in enumerate(table.records())
    ]
    assert_same_rows(objects.csv_scan(spark, data_dir), expected)


def test_csv_faults(spark, data_dir, model):
    expected = [
        (*file_id, *error)
        for file_id, table in (model.uploads | model.masters).items()
        for error in table.faults
    ]
    assert_same_rows(objects.csv_faults(spark, data_dir), expected)


def test_csv_infer_types(spark, data_dir, model):
    expected = []
    for file_id, table in filter_readable_files(model.uploads | model.masters).items():
        for position, column in enumerate(table.columns, 1):
            values = table.values(column)
            inferred_type = (infer_type(values) or "double") if table.rows else "string"
            expected.append(
                (
                    *file_id,
                    position,
                    column,
                    inferred_type,
                    len(values),
                    len(table.rows) - len(values),
                )
            )
    assert_same_rows(objects.csv_infer_types(spark, data_dir), expected)


def test_scan_or_empty(spark, data_dir, model):
    expected = []
    for master_id, key in {(target, key) for _, _, target, key in model.targets()}:
        master = model.masters.get(master_id)
        if master is None:
            expected.append((*master_id, key, "absent", 0, 1, [key]))
        elif master.faults:
            expected.append((*master_id, key, "malformed", None, None, None))
        else:
            expected.append(
                (
                    *master_id,
                    key,
                    "read",
                    len(master.rows),
                    len(master.columns),
                    master.columns,
                )
            )
    assert_same_rows(objects.scan_or_empty(spark, data_dir), expected)


def test_key_check(spark, data_dir, model):
    def normalize_name(name):
        return name.strip(" ").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )

    expected = []
    for file_id, upload, target, key in model.targets():
        if upload.faults:
            continue
        master = model.masters.get(target)
        in_upload = key in upload.columns
        in_master = (
            True if master is None else None if master.faults else key in master.columns
        )
        status = (
            "Error"
            if in_master is None
            else "OK" if in_upload and in_master else "Key error"
        )
        similar_column = (
            None
            if in_upload
            else next(
                (
                    column
                    for column in upload.columns
                    if normalize_name(column) == normalize_name(key)
                ),
                None,
            )
        )
        expected.append((*file_id, key, in_upload, in_master, status, similar_column))
    assert_same_rows(objects.key_check(spark, data_dir), expected)


def test_merge_preview(spark, data_dir, model):
    count_columns = [
        "stg_row_count",
        "stg_duplicates",
        "update_count",
        "new_record_count",
        "mstr_new_row_count",
    ]
    expected = []
    for file_id, upload, target, key in model.targets():
        status, _, counts = merge(model.masters.get(target), upload, key)
        expected.append(
            (
                *file_id,
                status,
                *[(counts or {}).get(column) for column in count_columns],
            )
        )
    assert_same_rows(objects.merge_preview(spark, data_dir), expected)


def test_master_key_health(spark, data_dir, model):
    expected = []
    for master_id, master in filter_readable_files(model.masters).items():
        key = next(
            (
                feed["primary_key"]
                for feed in model.feeds
                if feed["master_key"] == master_id[1]
            ),
            "Id",
        )
        key_counts = Counter(master.keys(key))
        key_stats = (
            key_counts[None],
            sum(count > 1 for count in key_counts.values()),
            len(master.rows) - len(key_counts),
        )
        expected.append(
            (
                *master_id,
                key,
                len(master.rows),
                *(key_stats if key in master.columns else [None] * 3),
            )
        )
    assert_same_rows(objects.master_key_health(spark, data_dir), expected)


def test_schema_drift(spark, data_dir, model):
    masters = filter_readable_files(model.masters)
    expected = []
    for file_id, upload, target, _ in model.targets():
        if (
            upload.faults
            or target not in masters
            or upload.columns == masters[target].columns
        ):
            continue
        upload_cols, master_cols = upload.columns, masters[target].columns
        is_reordered = [col for col in upload_cols if col in master_cols] != [
            col for col in master_cols if col in upload_cols
        ]
        added_cols = [col for col in upload_cols if col not in master_cols]
        missing_cols = [col for col in master_cols if col not in upload_cols]
        expected.append((*file_id, target[1], added_cols, missing_cols, is_reordered))
    assert_same_rows(objects.schema_drift(spark, data_dir), expected)


def test_master_schema_evolution(spark, data_dir, model):
    masters = filter_readable_files(model.masters)
    uploads_by_master = defaultdict(list)
    leading_columns = {}
    for file_id, upload, target, key in model.targets():
        if not upload.faults and key in upload.columns:
            uploads_by_master[target].append((file_id[1], upload))
            leading_columns.setdefault(target, [] if target in masters else [key])
    expected = []
    for target, uploads in uploads_by_master.items():
        tables = ([(target[1], masters[target])] if target in masters else []) + uploads
        columns = dict.fromkeys(
            leading_columns[target]
            + [column for _, table in tables for column in table.columns]
        )
        for position, column in enumerate(columns, 1):
            source_tables = [
                (key, table) for key, table in tables if column in table.columns
            ]
            widened_type = infer_type(
                [value for _, table in source_tables for value in table.values(column)]
            )
            expected.append(
                (
                    *target,
                    column,
                    position,
                    source_tables[0][0],
                    len(source_tables),
                    widened_type,
                )
            )
    assert_same_rows(objects.master_schema_evolution(spark, data_dir), expected)


def test_inference_damage(spark, data_dir, model):
    expected = []
    for file_id, upload, _, key in model.targets():
        for column in (
            [] if upload.faults else filter(upload.is_numeric, upload.columns)
        ):
            values = upload.values(column)
            padded_count = sum(
                bool(re.match(r"\+|-?0[0-9]", value)) for value in values
            )
            collision_count = len(set(values)) - len(set(map(Decimal, values)))
            if padded_count or collision_count:
                expected.append(
                    (*file_id, column, column == key, padded_count, collision_count)
                )
    assert_same_rows(objects.inference_damage(spark, data_dir), expected)
