"""Order-preserving reader for CSV files of any size, with parallel reads and multiline field support.

Spark's built-in reader cannot combine the two: with ``multiLine``, each file is read by a single task. Here, large
files are read in splits as plain lines, and :mod:`feedfold.sources.csv_pieces` reassembles the records.

A *table* is a single file, or a directory of part files that are ordered by name and each start with the header.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedfold import filesystem
from feedfold.frames import create_empty_df, create_single_row_df, stack
from feedfold.functions.csv_text import Dialect, cell_at, strip_bom
from feedfold.functions.sql import Sql, literal
from feedfold.functions.values import infer_common_type, type_flag
from feedfold.sources.csv_pieces import (
    explode_numbered_rows,
    summarize_tables,
    parse_chunks,
    align_record_boundaries,
)
from feedfold.sources.files import (
    IGNORED_FILE_PATTERN,
    FileContents,
    ReadSizes,
    read_files,
    read_files_sequentially,
)


class MalformedCsvError(ValueError):
    """Raised when a file cannot be read as CSV."""


@dataclass(frozen=True)
class CsvTable:
    """A well-formed CSV table. ``rows`` holds each row's 1-based ``line_no`` and its ``fields``."""

    columns: list[str]
    rows: DataFrame
    size_bytes: int = 0

    def values(self, name: str) -> Sql:
        """Return an expression for a column's string values. Missing values and absent columns yield null."""
        return (
            cell_at("fields", self.columns.index(name))
            if name in self.columns
            else "string(NULL)"
        )

    def to_frame(self, infer_types: bool = False) -> DataFrame:
        """Return ``line_no`` and the named columns, ready for :func:`feedfold.operators.upsert.upsert`."""
        column_exprs = [self.values(name) for name in self.columns]
        if infer_types:
            column_exprs = [
                f"CAST({expr} AS {data_type})"
                for expr, data_type in zip(
                    column_exprs, infer_column_types(self.rows, column_exprs)
                )
            ]
        return self.rows.selectExpr("line_no", *column_exprs).toDF(
            "line_no", *self.columns
        )


def read_csv(
    spark: SparkSession,
    path: str,
    dialect: Dialect = Dialect(),
    sizes: ReadSizes = ReadSizes(),
) -> CsvTable:
    """Read and validate the table at ``path``. Raises :class:`MalformedCsvError` if any part is malformed."""
    if IGNORED_FILE_PATTERN.search(path) and filesystem.is_file(spark, path):
        file_df = create_single_row_df(
            spark,
            "file_path string, content binary",
            file_path=filesystem.qualified(spark, path),
        )
        contents = read_files_sequentially(file_df, sizes)
    else:
        contents = read_files(spark, [path], sizes)
    if (
        error_row := contents.whole.filter("read_error IS NOT NULL")
        .select("read_error")
        .first()
    ):
        raise MalformedCsvError(f"{path} cannot be read: {error_row.read_error}")
    chunks_df, chunk_metadata_df = parse_chunks(
        to_record_texts(contents, dialect),
        dialect,
        table=literal(path),
        with_outline=True,
    )
    contents.confirm_unchanged()
    summary = summarize_tables(chunk_metadata_df).first()
    if summary is None or summary.fault:
        raise MalformedCsvError(
            f"{path} {summary.fault if summary else 'has no header'}"
        )
    return CsvTable(
        summary.columns,
        explode_numbered_rows(chunks_df).toDF("line_no", "fields"),
        summary.size_bytes,
    )


def read_csv_or_empty(spark: SparkSession, path: str, key_column: str) -> CsvTable:
    """Read a master, or return an empty table with only the key column if it is missing. Malformed files still raise."""
    if filesystem.exists(spark, path):
        return read_csv(spark, path)
    return CsvTable(
        [key_column], create_empty_df(spark, "line_no bigint, fields array<string>")
    )


def infer_column_types(df: DataFrame, column_exprs: Sequence[Sql]) -> list[str]:
    """Infer the narrowest type that fits all values of each string column. All-null columns default to ``string``."""
    inferred_types = df.selectExpr(
        *[infer_common_type(f"bit_or({type_flag(expr)})") for expr in column_exprs]
    ).first()
    return [data_type or "string" for data_type in inferred_types]


def to_record_texts(contents: FileContents, dialect: Dialect) -> DataFrame:
    """Convert files to record-aligned text chunks: one per small file, several per large file.

    Unreadable files raise an error when the result is evaluated.
    """
    text_expr = f"IF(read_error IS NULL, {strip_bom('file_text')}, raise_error(read_error)) AS text"
    position_exprs = ["1 AS piece_no", "true AS opens_file"]
    small_files_df = contents.whole.selectExpr(
        "file_path", "size_bytes AS file_size", *position_exprs, text_expr
    )
    return (
        small_files_df
        if contents.chunks is None
        else stack([small_files_df, align_record_boundaries(contents.chunks, dialect)])
    )
