"""DataFrame helpers shared by the operators, including input column isolation and salted joins for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from feedfold.frames import join_null_safe
from feedfold.session import using_settings
from feedfold.workspace import materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Use small row groups and check their size after every row, since a single row can hold megabytes.
_BULK_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}
_TEXT_BYTES_PER_BUCKET = 16 << 20
_BUCKETS_PER_PARTITION = 2


def nest_input_columns(df: DataFrame, /, **working_columns: Column) -> DataFrame:
    """Nest the input columns in the struct ``row``, so that their names cannot collide with the working columns."""
    return df.select(
        struct("*").alias("row"),
        *[column.alias(name) for name, column in working_columns.items()],
    )


def unnest_input_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Restore the input columns and append the output columns, which replace input columns of the same name."""
    input_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in output_columns
    ]
    return df.select(
        *[col("row").getField(name).alias(name) for name in input_columns],
        *output_columns,
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def total(df: DataFrame, column: Column | str) -> int:
    """Sum a column over all rows."""
    return df.agg(F.sum(column)).first()[0] or 0


def bucket_count(texts: DataFrame) -> int:
    """Return the number of hash buckets for keys extracted from ``text``, so that each bucket fits in task memory."""
    min_buckets = total(texts, octet_length("text")) // _TEXT_BYTES_PER_BUCKET + 1
    return max(min_buckets, _BUCKETS_PER_PARTITION * shuffle_partitions(texts))


def materialize_large_table(df: DataFrame, label: str) -> DataFrame:
    """Materialize a corpus-sized table and immediately delete its shuffle files.

    Spark would otherwise keep the shuffle files of all steps until a later garbage collection.
    """
    with using_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, label, _BULK_WRITE_OPTIONS)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join to a table with one row per key, salting hot keys across several tasks. The join is null-safe.

    A key is hot if it has more than one partition's share of the rows, so there are fewer hot keys than
    partitions and they can be broadcast.

    :param df: must be checkpointed or materialized, so that a retried task assigns each row the same salt.
    :param count_col: the column of ``lookup_df`` that holds each key's row count in ``df``.
    """
    num_salts = ceil(
        col(count_col) / max(1.0, total(lookup_df, count_col) / shuffle_partitions(df))
    )
    hot_keys = broadcast(
        lookup_df.filter(num_salts > 1).select(*join_keys, num_salts.alias("_salt"))
    )
    salt = coalesce(pmod(xxhash64(monotonically_increasing_id()), "_salt"), lit(0))
    salted = join_null_safe(df, hot_keys, join_keys, "left").withColumn("_salt", salt)
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return join_null_safe(salted, replicated, [*join_keys, "_salt"], how).drop("_salt")
