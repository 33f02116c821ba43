"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from feedfold import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, setting it as the checkpoint directory if none is set.

    Only local sessions fall back to a temporary folder when none is configured. It is removed when Python exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="feedfold-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/feedfold/{prefix}-{uuid.uuid4().hex}"


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(
    df: DataFrame, prefix: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` to Parquet with the given writer ``options`` and read it back.

    Unlike a checkpoint, this allows column pruning downstream and gives Spark accurate size statistics
    for choosing a join strategy.
    """
    spark = df.sparkSession
    scratch_folder = _scratch_folder.get()
    folder = (
        f"{scratch_folder}/{prefix}-{uuid.uuid4().hex}"
        if scratch_folder
        else new_folder_path(spark, prefix)
    )
    df.write.options(**(options or {})).parquet(folder)
    return filesystem.load(
        spark, spark.read.format("parquet").schema(df.schema), [folder]
    )


@contextmanager
def own_scratch_folder(spark: SparkSession) -> Iterator[None]:
    """Redirect :func:`materialize` output to a new scratch folder that is deleted when the ``with`` block exits.

    Without this, a long-running service would accumulate a copy of every batch.
    """
    folder = new_folder_path(spark, "scratch")
    fs, path = filesystem.resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)
    token = _scratch_folder.set(folder)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        fs.delete(path, True)
