"""Object stores for uploads and initial masters, backed by a table or a filesystem."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import Protocol

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, split

from feedfold import filesystem
from feedfold.feeds import OBJECT
from feedfold.filesystem import resolve_in_task
from feedfold.frames import broadcast_if_small, stack, with_columns
from feedfold.functions.sql import literal
from feedfold.sources.csv_objects import with_sizes
from feedfold.sources.files import (
    IGNORED_FILE_PATTERN,
    FileContents,
    ReadSizes,
    read_files,
    read_files_sequentially,
)
from feedfold.workspace import checkpoint_rows

MAX_NAMED_OBJECTS = 1_000
MAX_NAMED_FILES = 20_000


class ObjectStore(Protocol):
    """Store interface used by jobs. ``keys_df`` has one row per object, with ``bucket_name`` and ``object_key``."""

    def listing(self) -> DataFrame:
        """Return the bucket, key, ``modified_at`` and ``size_bytes`` of every object."""

    def existing(self, keys_df: DataFrame) -> DataFrame:
        """Return the bucket and key of each requested object that exists, matching keys exactly."""

    def fetch(self, keys_df: DataFrame) -> FileContents:
        """Return the contents of the requested objects that exist."""

    def fetch_folder(self, prefix: str) -> FileContents:
        """Return the contents of all objects whose key starts with ``prefix``."""


def open_store(
    spark: SparkSession, store: ObjectStore | DataFrame | str
) -> ObjectStore:
    """Resolve a store from an existing instance, a table of objects, or a path with one subdirectory per bucket."""
    if isinstance(store, DataFrame):
        return TableStore(store)
    return FolderStore(spark, store) if isinstance(store, str) else store


class TableStore:
    """Object store backed by a table of ``bucket_name``, ``object_key``, ``modified_at`` and ``file_text``.

    Binary objects, such as compressed files, store their content in an additional ``file_bytes`` column.
    """

    def __init__(self, objects: DataFrame, sizes: ReadSizes = ReadSizes()) -> None:
        self.objects = with_sizes(objects)
        self.sizes = sizes

    def listing(self) -> DataFrame:
        return self.objects.select(*OBJECT, "modified_at", "size_bytes")

    def existing(self, keys_df: DataFrame) -> DataFrame:
        return self.objects.select(*OBJECT).join(keys_df, list(OBJECT), "left_semi")

    def fetch(self, keys_df: DataFrame) -> FileContents:
        """Fetch the requested objects, using predicate pushdown for small key sets such as a micro-batch."""
        key_rows = keys_df.select(*OBJECT).take(MAX_NAMED_OBJECTS + 1)
        if len(key_rows) > MAX_NAMED_OBJECTS:
            return self._contents(
                self.objects.join(
                    broadcast_if_small(keys_df), list(OBJECT), "left_semi"
                )
            )
        if not key_rows:
            return self._contents(self.objects.limit(0))
        # Only single-column predicates are pushed down; a second filter matches the exact (bucket, key) pairs.
        buckets, keys = (literal(*set(values)) for values in zip(*key_rows))
        pairs = ", ".join(f"array({literal(*row)})" for row in key_rows)
        candidates_df = self.objects.filter(
            f"bucket_name IN ({buckets}) AND object_key IN ({keys})"
        )
        return self._contents(
            candidates_df.filter(f"array(bucket_name, object_key) IN ({pairs})")
        )

    def fetch_folder(self, prefix: str) -> FileContents:
        return self._contents(self.objects.filter(col("object_key").startswith(prefix)))

    def _contents(self, objects: DataFrame) -> FileContents:
        text_exprs = [*OBJECT, "size_bytes", "file_text", "string(NULL) AS read_error"]
        if "file_bytes" not in objects.columns:
            return FileContents(objects.selectExpr(*text_exprs))
        path_sql = "concat_ws('/', url_encode(bucket_name), object_key) AS file_path"
        binary_df = objects.filter("file_bytes IS NOT NULL").selectExpr(
            *OBJECT, path_sql, "file_bytes AS content"
        )
        text_contents = FileContents(
            objects.filter("file_bytes IS NULL").selectExpr(*text_exprs)
        )
        return text_contents.plus(read_files_sequentially(binary_df, self.sizes))


class FolderStore:
    """Object store backed by files at ``<root>/<bucket_name>/<object_key>``, read by :mod:`feedfold.sources.files`.

    Spark skips empty files and names that start with ``_`` or ``.``, all of which are valid objects.
    These are discovered through Arrow filesystems, so ``root`` must be a path or URI that both Spark and Arrow support.
    """

    def __init__(
        self, spark: SparkSession, root: str, sizes: ReadSizes = ReadSizes()
    ) -> None:
        self.spark = spark
        self.root = filesystem.qualified(spark, root).rstrip("/")
        self.sizes = sizes

    def listing(self) -> DataFrame:
        """List objects breadth-first, with one Spark job per directory level."""
        schema = (
            "path string, is_file boolean, modified_nanos bigint, size_bytes bigint"
        )
        levels = []
        folders = self.spark.sql("SELECT '' AS path")
        while not folders.isEmpty():
            repartitioned_df = folders.repartition(
                self.spark.sparkContext.defaultParallelism
            )
            levels.append(
                checkpoint_rows(
                    repartitioned_df.mapInArrow(
                        partial(_list_folders, root=self.root), schema
                    )
                )
            )
            folders = levels[-1].filter("NOT is_file").select("path")
        files = (
            stack(levels)
            .withColumn("parts", split("path", "/", 3))
            .filter("is_file AND size(parts) = 3")
        )
        return files.selectExpr(
            "get(parts, 1) AS bucket_name",
            "get(parts, 2) AS object_key",
            "timestamp_micros(modified_nanos DIV 1000) AS modified_at",
            "size_bytes",
        )

    def existing(self, keys_df: DataFrame) -> DataFrame:
        return (
            keys_df.select(*OBJECT)
            if keys_df.isEmpty()
            else self.fetch(keys_df).names(*OBJECT)
        )

    def fetch(self, keys_df: DataFrame) -> FileContents:
        """Read the requested files by explicit path, falling back to a full store listing if there are too many."""
        if not filesystem.exists(self.spark, f"{self.root}/"):
            raise FileNotFoundError(f"the store {self.root} cannot be reached")
        files = checkpoint_rows(with_file_paths(keys_df, self.root))
        path_rows = files.select("file_path").take(MAX_NAMED_FILES + 1)
        if len(path_rows) > MAX_NAMED_FILES:
            return read_files(self.spark, [f"{self.root}/"], self.sizes, files)
        paths = [path for (path,) in path_rows if not IGNORED_FILE_PATTERN.search(path)]
        file_mask = filesystem.for_each(partial(filesystem.is_file, self.spark), paths)
        return read_files(
            self.spark,
            [path for path, is_file in zip(paths, file_mask) if is_file],
            self.sizes,
            files,
        )

    def fetch_folder(self, prefix: str) -> FileContents:
        return self.fetch(self.listing().filter(col("object_key").startswith(prefix)))


def with_file_paths(objects: DataFrame, root: str) -> DataFrame:
    """Return each object's bucket, key and ``file_path`` under a fully qualified ``root``.

    Keys come from messages, so any that would escape their bucket are dropped to prevent path traversal. For a
    local root, keys that are not valid local paths are also dropped.
    """
    path = "concat_ws('/', '', bucket_name, object_key)"
    is_invalid = rf"bucket_name = '' OR contains(bucket_name, '/') OR {path} RLIKE r'/\.\.?(?:/|\z)|\x00'"
    if root.startswith("file:"):
        is_invalid += f""" OR contains({path}, '//') OR octet_length({path}) >= {4096 - len(root.encode())}
                           OR exists(split({path}, '/'), name -> octet_length(name) > 255)"""
    return with_columns(
        objects.filter(f"NOT ({is_invalid})").select(*OBJECT),
        file_path=f"{literal(root)} || {path}",
    )


def _list_folders(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    arrow_fs, base_path = resolve_in_task(root, {})
    for folder in (name for batch in batches for name in batch["path"].to_pylist()):
        entries = arrow_fs.get_file_info(fs.FileSelector(base_path + folder))
        columns = {
            "path": pa.array(
                [f"{folder}/{entry.base_name}" for entry in entries], pa.string()
            ),
            "is_file": pa.array([entry.is_file for entry in entries], pa.bool_()),
            "modified_nanos": pa.array(
                [entry.mtime_ns for entry in entries], pa.int64()
            ),
            "size_bytes": pa.array([entry.size for entry in entries], pa.int64()),
        }
        yield pa.record_batch(columns)
