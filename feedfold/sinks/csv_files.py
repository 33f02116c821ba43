"""CSV writers for masters: UTF-8, comma-delimited, LF line endings, minimal double quoting, nulls as empty fields.

Masters of any size are written in parallel as part files whose names sort in row order. Every part file includes
the header, so any CSV reader can load either a single part or the whole directory.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import nullcontext
from functools import partial
from itertools import chain, groupby, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import BooleanType, StructField

from feedfold.compression import compressing
from feedfold.filesystem import (
    list_data_files,
    for_each,
    qualified,
    resolve_hadoop_path,
    resolve_in_task,
)
from feedfold.functions.sql import Sql, identifier
from feedfold.functions.values import format_boolean
from feedfold.session import with_isolated_session, using_settings

FOLDER_COLUMN = "master_folder"

# File creation dominates the cost of writing a small master, so spread even small datasets across all cores.
MAX_PARALLELISM_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}


def write_csv(
    rows: DataFrame, path: str, order: Sequence[str], cells: Mapping[str, Sql]
) -> None:
    """Write rows as CSV, sorted by the ``order`` columns. ``cells`` maps each header name to a string expression.

    The output is partitioned by :data:`FOLDER_COLUMN` if that column is present.
    """
    partition_cols = [FOLDER_COLUMN] if FOLDER_COLUMN in rows.columns else []
    if len({name.lower() for name in cells}) < len(cells):
        rows = with_isolated_session(rows, {"spark.sql.caseSensitive": "true"})
    data_cols = [
        F.expr(f"coalesce({expr}, '')").alias(name) for name, expr in cells.items()
    ]
    with using_settings(rows.sparkSession, MAX_PARALLELISM_SETTINGS):
        sorted_df = rows.repartitionByRange(
            *partition_cols, *order
        ).sortWithinPartitions(*partition_cols, *order)
        writer = sorted_df.select(*partition_cols, *data_cols).write.partitionBy(
            *partition_cols
        )
        # The writer quotes a first field that starts with the comment character, so use a comma, which is quoted anyway.
        writer.option("comment", ",").csv(
            path,
            header=True,
            escape='"',
            lineSep="\n",
            emptyValue='""' if len(data_cols) == 1 else "",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )


def write_parts(records: DataFrame, path: str) -> None:
    """Write preformatted records for multiple masters in one job, as ``<FOLDER_COLUMN>/part-<part>.csv``.

    On a mounted file system, each task writes and names its own files. Spark's writers would spawn processes for
    every file and then move the files sequentially, which takes longer than the merge itself.

    Other storage may only be accessible through Hadoop. Spark's CSV writer requires the same columns in all rows,
    so the text writer is used instead and the files are renamed afterwards.

    :param records: rows with :data:`FOLDER_COLUMN`, ``part``, ``place`` and ``text``. A part must not span partitions.
    """
    spark = records.sparkSession
    if qualified(spark, path).startswith("file:"):
        _write_in_tasks(records.withColumn("ending", lit("")), path)
        return
    by_part_df = records.selectExpr(
        f"concat_ws('+', {FOLDER_COLUMN}, nullif(part, 0)) AS {FOLDER_COLUMN}",
        "place",
        "text",
    )
    writer = (
        by_part_df.sortWithinPartitions(FOLDER_COLUMN, "place")
        .drop("place")
        .write.partitionBy(FOLDER_COLUMN)
    )
    writer.option("maxRecordsPerFile", 0).text(path, lineSep="\n")
    fs = resolve_hadoop_path(spark, path)[0]
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")

    def rename_part_file(file_path: str) -> None:
        root, folder, _ = file_path.rsplit("/", 2)
        master_dir, has_part_suffix, part = folder.partition("+")
        if not fs.rename(
            hadoop_path(file_path),
            hadoop_path(f"{root}/{master_dir}/{_part_name(int(part or 0))}"),
        ):
            raise OSError(f"{file_path} could not be renamed")
        if has_part_suffix:
            # The write above created this directory for this part only, so it is now empty.
            fs.delete(hadoop_path(f"{root}/{folder}"), False)

    for_each(rename_part_file, list_data_files(spark, path))


def write_compressed_parts(records: DataFrame, path: str) -> None:
    """Like :func:`write_parts`, but compress each part according to the file extension in ``ending``."""
    _write_in_tasks(records, path)


def format_cell(field: StructField) -> Sql:
    """Return an expression that formats a typed column as the strings stored in masters."""
    value = identifier(field.name)
    return (
        format_boolean(value)
        if isinstance(field.dataType, BooleanType)
        else f"string({value})"
    )


def _part_name(part: int) -> str:
    return f"part-{part:019d}.csv"


def _write_in_tasks(records: DataFrame, path: str) -> None:
    sorted_df = records.sortWithinPartitions(FOLDER_COLUMN, "place").select(
        FOLDER_COLUMN, "part", "ending", "text"
    )
    sorted_df.mapInArrow(
        partial(_write_task_parts, root=qualified(records.sparkSession, path)),
        "none boolean",
    ).collect()


def _write_task_parts(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Write a task's part files. File names depend only on the rows, so a retried task overwrites its own output.

    Each part is staged in a hidden file until complete, so an interrupted attempt cannot corrupt another's output.
    """
    (fs, base_path), attempt_id = resolve_in_task(root, {}), uuid.uuid4().hex
    for (label, part, extension), chunks in groupby(
        _group_lines_by_part(batches), key=lambda chunk: chunk[:3]
    ):
        folder = f"{base_path}/{FOLDER_COLUMN}={label}"
        fs.create_dir(folder)
        payloads = (payload for *_, payload in chunks)
        head = list(islice(payloads, 2))
        size = len(head[0]) if len(head) == 1 else None
        with fs.open_output_stream(f"{folder}/.{attempt_id}", compression=None) as file:
            with (
                compressing(file, extension, size) if extension else nullcontext(file)
            ) as stream:
                stream.writelines(chain(head, payloads))
        fs.move(f"{folder}/.{attempt_id}", f"{folder}/{_part_name(part)}{extension}")
    yield from ()


def _group_lines_by_part(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, str, bytes]]:
    """Concatenate each batch's lines by part, yielding ``(folder, part number, extension, content)`` tuples."""
    for batch in filter(len, batches):
        run_ends = {
            end
            for name in (FOLDER_COLUMN, "part")
            for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
        }
        offsets = [0, *sorted(run_ends)]
        payloads = pc.binary_join(
            pa.ListArray.from_arrays(offsets, batch["text"].cast(pa.binary())), b"\n"
        )
        key_columns = batch.drop_columns("text").take(offsets[:-1]).to_pydict().values()
        yield from zip(
            *key_columns, (payload + b"\n" for payload in payloads.to_pylist())
        )
