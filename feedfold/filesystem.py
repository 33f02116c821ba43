"""File operations missing from the DataFrame API, for any file system Spark is configured to use."""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple, TypeVar
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from feedfold.session import using_settings

T = TypeVar("T")

_LISTING_LOCK = threading.Lock()
_IO_EXECUTOR = ThreadPoolExecutor(8, thread_name_prefix="feedfold-files")


class FileVersion(NamedTuple):
    """File size and modification time, used to detect changes."""

    size: int
    modified_millis: int


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at the literal ``path``."""
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` exists and is a file."""
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    return hadoop_fs.isFile(hadoop_path)


def qualified(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute URI."""
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    return str(hadoop_fs.makeQualified(hadoop_path))


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names directly under ``folder``. A missing folder gives an empty list; other errors propagate."""
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not hadoop_fs.exists(hadoop_path):
        return []
    # Fetch all paths as a single "{a,b}" string, since one JVM call per path would be too slow.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        hadoop_fs.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    return (
        f",{joined_paths[1:-1]}".split(f",{paths[0].getParent()}/")[1:]
        if len(paths)
        else []
    )


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the data file paths under a folder, using Spark's file listing."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return [unquote(uri) for uri in load(spark, reader, [folder]).inputFiles()]


def stamp(spark: SparkSession, path: str) -> FileVersion | None:
    """Return a file's size and modification time, or None if it does not exist."""
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not hadoop_fs.exists(hadoop_path):
        return None
    file_status = hadoop_fs.getFileStatus(hadoop_path)
    return FileVersion(file_status.getLen(), file_status.getModificationTime())


def read_first_bytes(spark: SparkSession, path: str, count: int) -> bytes:
    """Read up to ``count`` bytes from the start of a file."""
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = hadoop_fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(count))
    finally:
        stream.close()


def for_each(request: Callable[[str], T], paths: Collection[str]) -> list[T]:
    """Call ``request`` on each path in a thread pool, since remote storage calls are I/O-bound."""
    return list(_IO_EXECUTOR.map(request, paths))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, which is atomic on every storage backend."""
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    hadoop_fs.create(hadoop_path, False).close()


def load(spark: SparkSession, reader: DataFrameReader, paths: list[str]) -> DataFrame:
    """Load ``paths`` literally, escaping any glob characters.

    Folders are listed with one task per core rather than one task per folder.
    """
    num_tasks = str(spark.sparkContext.defaultParallelism)
    with _LISTING_LOCK, using_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks}
    ):
        return reader.load(
            [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
        )


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_in_task(
    path: str, fs_cache: dict[str, tuple[fs.FileSystem, str]]
) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified path to an Arrow file system and path, caching file systems in ``fs_cache``."""
    storage_uri, uri_path = re.fullmatch(
        r"([^:/]+:(?://[^/]*)?)(.*)", path, re.DOTALL
    ).groups()
    if storage_uri.startswith("file:"):
        return fs.LocalFileSystem(), uri_path
    if storage_uri not in fs_cache:
        fs_cache[storage_uri] = fs.FileSystem.from_uri(
            re.sub("^s3a:", "s3:", storage_uri)
        )
    arrow_fs, base_path = fs_cache[storage_uri]
    return arrow_fs, base_path.rstrip("/") + uri_path
