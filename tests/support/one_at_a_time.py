"""Brute-force reference implementation of the service: parses CSV character by character and merges files serially."""

import json
import re
from dataclasses import dataclass, field
from decimal import Decimal
from fnmatch import fnmatchcase

from feedfold.functions.values import NULL_STRINGS
from tests.support.results import load

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")
BOOLEANS = {"True", "TRUE", "true", "False", "FALSE", "false"}


def parse_csv_text(text, delimiter=",", quote='"'):
    """Return the fields of every record, and whether the last record has an unclosed quote."""
    records, fields, state = [], [""], "line start"
    for character in text.removeprefix("\N{BYTE ORDER MARK}"):
        if state == "quoted":
            if character == quote:
                state = "after quote"
            else:
                fields[-1] += character
        elif character == quote and state != "plain":
            fields[-1] += quote if state == "after quote" else ""
            state = "quoted"
        elif character == delimiter:
            fields.append("")
            state = "field start"
        elif character in "\r\n":
            if state != "line start":
                records.append(fields)
            fields, state = [""], "line start"
        else:
            fields[-1] += character
            state = "plain"
    return records + ([] if state == "line start" else [fields]), state == "quoted"


@dataclass
class Row:
    values: dict
    number: int
    source: object = None


@dataclass
class Table:
    columns: list
    rows: list = field(default_factory=list)
    size: int | None = 0
    faults: list = field(default_factory=list)
    key: str | None = None

    def values(self, column):
        return [
            row.values[column]
            for row in self.rows
            if row.values.get(column) is not None
        ]

    def is_numeric(self, column):
        """Return whether all non-null values in the column are numeric, or None if there are none."""
        values = self.values(column)
        return all(map(NUMBER.fullmatch, values)) if values else None

    def keys(self, column):
        raw_keys = [row.values.get(column) for row in self.rows]
        return (
            [key and Decimal(key) for key in raw_keys]
            if self.is_numeric(column)
            else raw_keys
        )

    def records(self):
        return [
            self.columns,
            *[[row.values.get(name) for name in self.columns] for row in self.rows],
        ]


def read_text(text, delimiter=",", quote='"'):
    records, has_unclosed_quote = parse_csv_text(text, delimiter, quote)
    table = Table([], size=len(text.encode()))
    if not records:
        table.faults = [(0, "no_header", None)]
    elif has_unclosed_quote:
        table.faults = [(len(records) - 1, "open_quote", None)]
    else:
        for index, raw_name in enumerate(records[0]):
            name = base_name = raw_name or f"Unnamed: {index}"
            number = 0
            while name in table.columns:
                number += 1
                name = f"{base_name}.{number}"
            table.columns.append(name)
        for number, fields in enumerate(records[1:], 1):
            if len(fields) > len(table.columns):
                table.faults.append(
                    (number, "long_row", len(fields) - len(table.columns))
                )
            table.rows.append(
                Row(
                    {
                        name: text
                        for name, text in zip(table.columns, fields)
                        if text not in NULL_STRINGS
                    },
                    number,
                )
            )
    return table


def infer_type(values):
    if not values:
        return None
    if all(map(INTEGER.fullmatch, values)):
        return (
            "bigint"
            if all(-(2**63) <= int(value) < 2**63 for value in values)
            else "string"
        )
    if all(map(NUMBER.fullmatch, values)):
        return "double"
    return "boolean" if BOOLEANS.issuperset(values) else "string"


def merge(master, upload, key_column, source=None):
    """Upsert an upload and return the status, new master and statistics. ``master`` is None on an initial load."""
    master = master or Table([key_column])
    if upload.faults or master.faults:
        return "Error", None, None
    if key_column not in upload.columns or key_column not in master.columns:
        return "Key error", None, None
    if {upload.is_numeric(key_column), master.is_numeric(key_column)} == {True, False}:
        return "Error", None, None
    master_keys = master.keys(key_column)
    upload_keys = upload.keys(key_column)
    latest_by_key = {}
    for key, row in zip(
        master_keys + upload_keys,
        master.rows + [Row(row.values, row.number, source) for row in upload.rows],
    ):
        latest_by_key.pop(key, None)
        latest_by_key[key] = row
    columns = master.columns + [
        name for name in upload.columns if name not in master.columns
    ]
    distinct_upload_keys = set(upload_keys)
    statistics = {
        "stg_row_count": len(upload.rows),
        "stg_column_count": len(upload.columns),
        "stg_file_size": upload.size,
        "stg_duplicates": len(upload.rows) - len(distinct_upload_keys),
        "stg_distinct_row_count": len(distinct_upload_keys),
        "mstr_prev_row_count": len(master.rows),
        "mstr_prev_column_count": len(master.columns),
        "mstr_prev_file_size": master.size,
        "mstr_new_row_count": len(latest_by_key),
        "mstr_new_column_count": len(columns),
        "mstr_new_file_size": None,
        "update_count": sum(key in distinct_upload_keys for key in master_keys),
        "new_record_count": len(distinct_upload_keys - set(master_keys)),
    }
    return (
        "Success",
        Table(columns, list(latest_by_key.values()), size=None, key=key_column),
        statistics,
    )


def parse_object_reference(body):
    """Return the bucket and object key from a notification body, or None if it is invalid."""
    try:
        records = json.loads(body, parse_constant=int)["Records"]
        object_ref = (
            records[0]["s3"]["bucket"]["name"],
            records[0]["s3"]["object"]["key"],
        )
    except (TypeError, ValueError, LookupError):
        return None
    return object_ref if all(isinstance(part, str) for part in object_ref) else None


class ReferenceService:
    """In-memory object store and feed registry loaded from ``data_dir``. Merging uploads updates its masters."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.feeds = sorted(load(data_dir, "feeds"), key=lambda feed: feed["priority"])
        self.objects = {
            (row["bucket_name"], row["object_key"]): row
            for row in load(data_dir, "stored_objects")
        }
        self.masters = {
            ref: read_text(row["file_text"])
            for ref, row in self.objects.items()
            if ref[1].startswith("mstr/")
        }
        self.uploads = {}
        for ref in sorted(
            self.objects, key=lambda ref: (self.objects[ref]["modified_at"], ref[1])
        ):
            if ref[1].startswith("user/"):
                feed = self.feed(ref[1])
                self.uploads[ref] = read_text(
                    self.objects[ref]["file_text"],
                    feed["field_delimiter"],
                    feed["text_qualifier"],
                )
        self.results, self.audit = [], []

    def feed(self, key):
        default = {
            "master_key": f"mstr/{key[5:]}",
            "primary_key": "Id",
            "field_delimiter": ",",
            "text_qualifier": '"',
        }
        matching_feeds = (
            feed for feed in self.feeds if fnmatchcase(key, feed["key_pattern"])
        )
        return next(matching_feeds, default if key.startswith("user/") else None)

    def targets(self):
        """Yield (upload reference, table, master reference, key column) for every upload, oldest first."""
        for (bucket, key), upload in self.uploads.items():
            feed = self.feed(key)
            yield (bucket, key), upload, (bucket, feed["master_key"]), feed[
                "primary_key"
            ]

    def merged(self):
        return {ref: master for ref, master in self.masters.items() if master.key}

    def merged_rows(self):
        """Return every row of the merged masters with its lineage: the source merge and source row number."""
        return [
            (*ref, row.source, row.number, cells)
            for ref, master in self.merged().items()
            for row, cells in zip(master.rows, master.records()[1:])
        ]

    def apply(self, ref, source):
        if ref is None:
            return "Invalid message"
        if (feed := self.feed(ref[1])) is None:
            return "Skipped"
        if ref not in self.objects:
            return "User file not found"
        if ref not in self.uploads:
            return "User object error"
        target = ref[0], feed["master_key"]
        status, master, statistics = merge(
            self.masters.get(target), self.uploads[ref], feed["primary_key"], source
        )
        if master:
            self.masters[target] = master
            names = {
                "stg_file_name": ref[1].removeprefix("user/"),
                "mstr_file_name": target[1].removeprefix("mstr/"),
            }
            self.audit.append(
                {"seq": source, "bucket_name": ref[0], **names, **statistics}
            )
        return status

    def work_off_queue(self):
        for notification in sorted(
            load(self.data_dir, "notifications"), key=lambda row: row["seq"]
        ):
            ref = parse_object_reference(notification["body"])
            self.results.append(
                (
                    notification["seq"],
                    *(ref or (None, None)),
                    self.apply(ref, notification["seq"]),
                )
            )
        return self

    def rebuild(self):
        self.masters = {}
        self.results = [(*ref, self.apply(ref, ref[1])) for ref in self.uploads]
        return self
