"""Read small files whole and large files in parallel as line-aligned chunks.

Spark's file sources are used where possible. Files they cannot read fall back to Python, each read by a single
task: compressed files, empty files, and files whose names start with ``_`` or ``.`` or contain a colon.
"""

from __future__ import annotations

import io
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedfold import filesystem
from feedfold.compression import (
    CorruptArchiveError,
    compression_extension,
    decompressing,
)
from feedfold.filesystem import resolve_in_task
from feedfold.frames import (
    broadcast_if_small,
    create_empty_df,
    partition_count,
    stack,
    with_fixed_splits,
)
from feedfold.functions.csv_text import BYTE_ORDER_MARK
from feedfold.functions.sql import Sql
from feedfold.workspace import materialize

# File names that Spark's file sources skip or cannot open.
IGNORED_FILE_PATTERN = re.compile(r"/(?:[_.]|[^/]*:)[^/]*$|\._COPYING_$")

_CHUNK_SCHEMA = "file_path string, file_size bigint, split_start bigint, first_line bigint, content binary"
_CHUNK_EXPRS = (
    "file_path",
    "file_size",
    "struct(split_start, first_line) AS position",
    "string(content) AS text",
)
_SNIFF_BYTES = 64 * 1024


class FileChangedError(OSError):
    """A file was replaced or deleted during a read, so its chunks may be inconsistent."""


@dataclass(frozen=True)
class ReadSizes:
    """Size limit for whole-file reads and chunk size for larger files. Neither affects the results."""

    whole_file_bytes: int = 32 * 1024 * 1024
    chunk_bytes: int = 4 * 1024 * 1024


@dataclass(frozen=True)
class FileContents:
    """Text contents of a set of files, each with its ``size_bytes`` and the columns passed in the read request."""

    whole: DataFrame
    """One row per small file, with its ``file_text``, or with the ``read_error`` that kept it from being read."""
    large: DataFrame | None = None
    """One row per file that is read in chunks, if there are any."""
    chunks: DataFrame | None = None
    """Their lines: ``file_path``, ``file_size``, and ``text`` by ``position``."""
    checks: tuple[Callable[[], object], ...] = ()

    def plus(self, other: FileContents) -> FileContents:
        """Return the union of these contents and ``other``."""
        pairs = [
            (self.whole, other.whole),
            (self.large, other.large),
            (self.chunks, other.chunks),
        ]
        df_groups = [[df for df in pair if df is not None] for pair in pairs]
        return FileContents(
            *[stack(dfs) if dfs else None for dfs in df_groups],
            self.checks + other.checks,
        )

    def names(self, *columns: str) -> DataFrame:
        """Select the given columns for all files, both small and large."""
        return stack(
            df.select(*columns) for df in (self.whole, self.large) if df is not None
        )

    def confirm_unchanged(self) -> None:
        """Raise :class:`FileChangedError` if a file changed during the read. Call after materializing the chunks."""
        for check in self.checks:
            check()


def read_files(
    spark: SparkSession,
    paths: list[str],
    sizes: ReadSizes,
    wanted: DataFrame | None = None,
) -> FileContents:
    """Read the files that Spark finds at or under ``paths``.

    :param wanted: a checkpointed DataFrame with a fully qualified ``file_path``. If provided, only those files are
        returned, and any that Spark skips are looked up individually. Missing files are omitted.
    """
    ignore_options = dict.fromkeys(
        ["ignoreMissingFiles", "ignoreCorruptFiles"], wanted is not None
    )
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, **ignore_options
    )
    listing_df = filesystem.load(spark, reader, paths).filter(
        "NOT contains(_metadata.file_name, ':')"
    )
    requested_df = None if wanted is None else broadcast_if_small(wanted)

    def select_files(predicate: Sql, *columns: Sql) -> DataFrame:
        files = listing_df.filter(predicate).selectExpr(
            "path AS file_path", "length AS size_bytes", *columns
        )
        return files if requested_df is None else files.join(requested_df, "file_path")

    def select_if_any(predicate: Sql, *columns: Sql) -> DataFrame | None:
        return (
            select_files(predicate, *columns)
            if partition_count(listing_df.filter(predicate))
            else None
        )

    is_small = f"_metadata.file_size <= {sizes.whole_file_bytes}"
    is_uncompressed = f"{compression_extension('_metadata.file_name')} = ''"
    if (
        wanted is None
        and select_if_any(f"NOT ({is_small} AND {is_uncompressed})") is None
    ):
        return _to_file_contents(select_files("true", "content"))

    parts = [
        _to_file_contents(
            create_empty_df(
                spark, "file_path string, size_bytes bigint, content binary"
            )
        )
    ]
    if (
        small := select_if_any(f"{is_small} AND {is_uncompressed}", "content")
    ) is not None:
        parts.append(
            _to_file_contents(
                small if wanted is None else materialize(small, "small-files")
            )
        )
    if (
        compressed := select_if_any(f"{is_small} AND NOT {is_uncompressed}", "content")
    ) is not None:
        parts.append(read_files_sequentially(compressed, sizes))
    if (
        large := select_if_any(
            f"NOT {is_small} AND {is_uncompressed}",
            "xxhash64(_metadata.file_path) AS file_id",
        )
    ) is not None:
        parts.extend(_read_in_splits(materialize(large, "large-files"), sizes))

    contents = reduce(FileContents.plus, parts)
    if wanted is not None:
        unread_df = wanted.join(contents.names("file_path"), "file_path", "left_anti")
    elif (unread_df := select_if_any(f"NOT {is_small}")) is None:
        return contents
    elif contents.large is not None:
        unread_df = unread_df.join(contents.large, "file_path", "left_anti")
    fallback_df = unread_df.repartition(
        spark.sparkContext.defaultParallelism
    ).selectExpr("*", "binary(NULL) AS content")
    return contents.plus(read_files_sequentially(fallback_df, sizes))


def read_files_sequentially(files: DataFrame, sizes: ReadSizes) -> FileContents:
    """Stream and decompress each file from its ``content``, or from ``file_path`` if ``content`` is null.

    Memory use is bounded regardless of the decompressed size. A corrupt file returns only its ``read_error``.
    """
    input_df = files.drop("size_bytes").selectExpr(
        "*", f"{compression_extension('file_path')} AS ending"
    )
    metadata_df = input_df.drop("content", "ending")
    chunk_ddl = "size_bytes bigint, chunk_no bigint, is_last boolean, content binary, read_error string"
    parts = input_df.mapInArrow(
        partial(_read_file_batches, sizes=sizes),
        f"{metadata_df.schema.toNullable().toDDL()}, {chunk_ddl}",
    )
    parts = materialize(
        parts, "unpacked-files", {"parquet.page.size.row.check.min": "1"}
    )

    is_whole = "chunk_no = 0 OR read_error IS NOT NULL"
    whole = parts.filter(f"is_last AND ({is_whole})")
    contents = FileContents(
        whole.selectExpr(
            *metadata_df.columns,
            "size_bytes",
            "string(content) AS file_text",
            "read_error",
        )
    )
    large = parts.filter(f"is_last AND NOT ({is_whole})").select(
        *metadata_df.columns, "size_bytes"
    )
    if large.isEmpty():
        return contents
    chunks = parts.join(
        broadcast_if_small(large.select("file_path")), "file_path", "left_semi"
    )
    indexed_df = chunks.selectExpr(
        "*", "size_bytes AS file_size", "0L AS split_start", "chunk_no AS first_line"
    )
    return replace(contents, large=large, chunks=indexed_df.selectExpr(*_CHUNK_EXPRS))


def _to_file_contents(files: DataFrame) -> FileContents:
    text_df = files.selectExpr(
        "* EXCEPT (content)",
        "string(content) AS file_text",
        "string(NULL) AS read_error",
    )
    return FileContents(text_df)


def _read_in_splits(large: DataFrame, sizes: ReadSizes) -> Iterator[FileContents]:
    """Read large files as lines, splitting on CR or LF, whichever is more frequent at the start of each file.

    The paths are collected to the driver, as in Spark's own file listing. Files that cannot be opened are skipped.
    """
    spark = large.sparkSession
    file_ids = dict(large.select("file_path", "file_id").collect())
    file_stats = {}

    def detect_line_ending(path: str) -> str | None:
        try:
            file_stats[path] = filesystem.stamp(spark, path)
            head = filesystem.read_first_bytes(spark, path, _SNIFF_BYTES)
        except Py4JJavaError:
            return None
        return max("\n\r", key=lambda line_end: head.count(ord(line_end)))

    def check_unchanged(path: str) -> None:
        if filesystem.stamp(spark, path) != file_stats[path]:
            raise FileChangedError(f"{path} changed while it was being read")

    def read_chunks(line_end: str) -> DataFrame:
        paths = [path for path in file_ids if line_ends[path] == line_end]
        lines = filesystem.load(
            spark, spark.read.format("text").option("lineSep", line_end), paths
        ).selectExpr(
            "xxhash64(_metadata.file_path) AS file_id",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS line_id",
            "binary(value) AS line",
        )
        files = {file_ids[path]: (path, file_stats[path].size) for path in paths}
        join_lines = partial(
            _join_lines,
            files=files,
            line_end=line_end.encode(),
            chunk_bytes=sizes.chunk_bytes,
        )
        return with_fixed_splits(
            lines.mapInArrow(join_lines, _CHUNK_SCHEMA)
        ).selectExpr(*_CHUNK_EXPRS)

    line_ends = dict(zip(file_ids, filesystem.for_each(detect_line_ending, file_ids)))
    if readable_paths := [path for path in file_ids if line_ends[path]]:
        files = large.filter(
            ~col("file_path").isin(*file_ids.keys() - readable_paths)
        ).drop("file_id")
        chunks = stack(map(read_chunks, set(map(line_ends.get, readable_paths))))
        check = partial(filesystem.for_each, check_unchanged, readable_paths)
        yield FileContents(
            create_empty_df(spark, "file_path string"), files, chunks, (check,)
        )


def _join_lines(
    batches: Iterator[pa.RecordBatch],
    files: dict[int, tuple[str, int]],
    line_end: bytes,
    chunk_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive lines of a split into chunks, avoiding the shuffle that Spark built-ins would need."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch["line"]).to_numpy(), dtype=np.int64)
            // chunk_bytes
        )
        keys = np.stack(
            [batch["file_id"].to_numpy(), batch["split_start"].to_numpy(), chunk_ids]
        )
        offsets = np.flatnonzero(
            np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))
        )
        grouped_lines = pa.ListArray.from_arrays(
            np.append(offsets, len(batch)), batch["line"]
        )
        first_rows = batch.drop_columns("line").take(offsets)
        paths, file_sizes = zip(*map(files.get, first_rows["file_id"].to_pylist()))
        texts = [
            text + line_end
            for text in pc.binary_join(grouped_lines, line_end).to_pylist()
        ]
        columns = {
            "split_start": first_rows["split_start"],
            "first_line": first_rows["line_id"],
            "content": texts,
        }
        yield pa.record_batch({"file_path": paths, "file_size": file_sizes, **columns})


def _read_file_batches(
    batches: Iterator[pa.RecordBatch], sizes: ReadSizes
) -> Iterator[pa.RecordBatch]:
    chunk_fields = {
        "size_bytes": pa.int64(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
    }
    chunk_fields |= {"content": pa.binary(), "read_error": pa.string()}
    fs_cache = {}
    for batch in batches:
        schema = pa.schema(
            [
                *batch.drop_columns(["content", "ending"]).schema,
                *pa.schema(chunk_fields),
            ]
        )
        buffer, buffered_bytes = [], 0
        for file in batch.to_pylist():
            for chunk in _read_file_chunks(file, sizes, fs_cache):
                buffer.append(file | chunk)
                if (
                    buffered_bytes := buffered_bytes + len(chunk["content"])
                ) >= sizes.chunk_bytes:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _read_file_chunks(file: dict, sizes: ReadSizes, fs_cache: dict) -> Iterator[dict]:
    """Yield a file's chunks. Potentially transient errors are re-raised so that Spark retries the task."""
    size = 0
    try:
        source, size, check_unchanged = _open(
            file["file_path"], file["content"], fs_cache
        )
        with source, decompressing(source, file["ending"]) as content:
            for chunk_no, (chunk, is_last) in enumerate(
                _iter_line_chunks(content, sizes)
            ):
                yield {
                    "size_bytes": size,
                    "chunk_no": chunk_no,
                    "is_last": is_last,
                    "content": chunk,
                }
        check_unchanged()
    except (FileNotFoundError, NotADirectoryError):
        return
    except (OSError, CorruptArchiveError, pa.ArrowInvalid) as error:
        if isinstance(error, OSError) and not (
            isinstance(error, PermissionError) or "ACCESS_DENIED" in str(error)
        ):
            raise
        yield {
            "size_bytes": size,
            "chunk_no": 0,
            "is_last": True,
            "content": b"",
            "read_error": str(error),
        }


def _open(
    path: str, content: bytes | None, fs_cache: dict
) -> tuple[BinaryIO, int, Callable[[], None]]:
    if content is not None:
        return io.BytesIO(content), len(content), lambda: None
    arrow_fs, location = resolve_in_task(path, fs_cache)
    file_info = arrow_fs.get_file_info(location.rstrip("/"))
    # A trailing slash denotes a directory marker, which is an empty object.
    if file_info.type != (
        fs.FileType.Directory if path.endswith("/") else fs.FileType.File
    ):
        raise FileNotFoundError(path)
    if not file_info.is_file:
        return _open(path, b"", fs_cache)

    def check_unchanged() -> None:
        current_info = arrow_fs.get_file_info(location)
        if (current_info.size, current_info.mtime_ns) != (
            file_info.size,
            file_info.mtime_ns,
        ):
            raise FileChangedError(f"{path} changed while it was being read")

    return arrow_fs.open_input_file(location), file_info.size, check_unchanged


def _iter_line_chunks(
    content: BinaryIO, sizes: ReadSizes
) -> Iterator[tuple[bytes, bool]]:
    """Yield line-aligned ``(chunk, is_last)`` pairs. If there are multiple chunks, strip the BOM from the first."""
    buffer = bytearray(content.read(sizes.whole_file_bytes))
    bom = BYTE_ORDER_MARK.encode()
    while block := content.read(sizes.chunk_bytes):
        if end := max(buffer.rfind(b"\n"), buffer.rfind(b"\r")) + 1:
            yield bytes(buffer[:end]).removeprefix(bom), False
            buffer, bom = buffer[end:], b""
        buffer += block
    yield bytes(buffer), True
