"""Upserts on typed DataFrames: append the uploads to the master and keep the latest row per key.

DataFrames are unordered, so row order is tracked in two metadata columns. Every row has a ``line_no``,
its position in its file, and upload rows also have an ``upload_id``, the order of arrival. Master
rows get a null ``upload_id``, which sorts before every upload.

``keys`` lists the key column last, after any columns that identify the master when a DataFrame holds several.
Key matching is null-safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, desc, row_number, when
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
)

from feedfold.frames import (
    BROADCAST_BYTES,
    estimate_hash_table_bytes,
    join_null_safe,
    stack,
)
from feedfold.functions.sql import column
from feedfold.workspace import checkpoint_rows

UPLOAD_ID = "upload_id"
LINE_NO = "line_no"
ARRIVAL_ORDER = (UPLOAD_ID, LINE_NO)


class MissingKeyError(ValueError):
    """Raised when a table is missing a merge key column."""

    def __init__(self, role: str, key: str, columns: Sequence[str]) -> None:
        super().__init__(
            f"the {role} has no key column {key!r}; its columns are {list(columns)}"
        )


def require_keys(df: DataFrame, keys: Sequence[str], role: str) -> None:
    """Raise :class:`MissingKeyError` if a key column is missing. Unlike Spark's name resolution, case matters."""
    for key in keys:
        if key not in df.columns:
            raise MissingKeyError(role, key, df.columns)


def data_columns(df: DataFrame, *excluded: str) -> list[str]:
    """Return the column names of ``df``, except the ordering columns and ``excluded``."""
    return [name for name in df.columns if name not in (*ARRIVAL_ORDER, *excluded)]


def row_origin() -> Column:
    """Return an ``origin`` column that labels each unioned or merged row as ``master`` or ``upload``."""
    return when(col(UPLOAD_ID).isNull(), "master").otherwise("upload").alias("origin")


def wider_type(left: DataType, right: DataType) -> DataType:
    """Return a common type, widening mixed integers to bigint, other numbers to double and the rest to string."""
    if left == right or isinstance(right, NullType):
        return left
    if isinstance(left, NullType):
        return right
    if isinstance(left, IntegralType) and isinstance(right, IntegralType):
        return LongType()
    if isinstance(left, NumericType) and isinstance(right, NumericType):
        return DoubleType()
    return StringType()


def union_by_name(master: DataFrame, uploads: DataFrame) -> DataFrame:
    """Union ``master`` and ``uploads`` by column name, merging their schemas.

    The master's columns come first, followed by new ones. Missing columns are filled with null, and shared
    columns are cast to their :func:`wider_type`.
    """
    types: dict[str, DataType] = {}
    for field in [*master.schema, *uploads.schema]:
        types[field.name] = wider_type(
            types.get(field.name, field.dataType), field.dataType
        )
    lowercase_names = [name.lower() for name in types]
    if case_conflicts := [
        name for name in types if lowercase_names.count(name.lower()) > 1
    ]:
        raise ValueError(
            f"a typed table cannot hold columns that differ only in case: {case_conflicts}"
        )

    def widen_types(df: DataFrame) -> DataFrame:
        columns_to_cast = [
            field.name for field in df.schema if field.dataType != types[field.name]
        ]
        return df.withColumns(
            {name: column(name).cast(types[name]) for name in columns_to_cast}
        )

    return stack([widen_types(master), widen_types(uploads)])


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the entire last row according to ``order_by``.

    Spark applies the limit of one row per key both before and after the shuffle, so even a heavily skewed key
    sends at most one row per task to the window.
    """
    require_keys(df, keys, "input")
    latest_first = Window.partitionBy(*map(column, keys)).orderBy(
        *[desc(column(name)) for name in order_by]
    )
    return (
        df.withColumn("_age", row_number().over(latest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def upsert(master: DataFrame, uploads: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace matched rows entirely, insert new keys and keep unmatched master rows.

    A null or missing column in an upload overwrites the master's value with null. Duplicate master keys are
    deduplicated even if no upload contains them, and no key is ever deleted. The result keeps the ordering
    columns, and sorting by them gives the row order of the new master.
    """
    require_keys(master, keys, "master")
    require_keys(uploads, keys, "upload")
    return keep_last(union_by_name(master, uploads), keys)


def upsert_into_unique(
    master: DataFrame,
    uploads: DataFrame,
    keys: Sequence[str],
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Run an :func:`upsert` into a master with unique keys, such as the result of an earlier merge.

    If the estimated size of the upload keys is at most ``broadcast_bytes``, they are broadcast so that only
    the matching master rows are shuffled. Otherwise, this falls back to a regular upsert.
    """
    require_keys(master, keys, "master")
    require_keys(uploads, keys, "upload")
    master, uploads = union_by_name(master, uploads.limit(0)), union_by_name(
        master.limit(0), uploads
    )
    latest_uploads = checkpoint_rows(keep_last(uploads, keys))
    upload_keys = latest_uploads.select(*map(column, keys))
    if estimate_hash_table_bytes(upload_keys) > broadcast_bytes:
        return upsert(master, latest_uploads, keys)
    upload_keys = broadcast(upload_keys)
    unmatched = join_null_safe(master, upload_keys, keys, "left_anti")
    return stack(
        [
            unmatched,
            upsert(
                join_null_safe(master, upload_keys, keys, "left_semi"),
                latest_uploads,
                keys,
            ),
        ]
    )
