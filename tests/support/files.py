"""Helpers for writing input files and reading published output without Spark."""

import csv
from pathlib import Path


def write_file(root, path, content):
    """Write content without newline translation, creating parent directories as needed."""
    file_path = Path(root) / path
    file_path.parent.mkdir(parents=True, exist_ok=True)
    file_path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(file_path)


def parts(table_dir):
    """List the part files of a published table, sorted by name."""
    return sorted(Path(table_dir).glob("part-*"))


def read_parts(table_dir):
    """Read a published CSV table and return its header followed by all rows. Every part must have the same header."""
    headers, rows = set(), []
    for part in parts(table_dir):
        with part.open(newline="", encoding="utf-8") as csv_file:
            header, *data_rows = csv.reader(csv_file)
        headers.add(tuple(header))
        rows += data_rows
    (header,) = headers
    return [list(header), *rows]
