"""Co-locate each small master in one partition so that a single task can both merge and write it.

Merging by key and writing by master otherwise require a shuffle each. Only large masters need both: the first
deduplicates their hot keys, and the second splits them into ordered parts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from feedfold.frames import aggregate_by, checkpoint_and_sum, rows_per_task
from feedfold.functions.sql import column

# A small master has at most 1/N of a shuffle partition's rows, so that several can fit in one task.
_PARTS_PER_SHARE = 8
_MASTERS_PER_TASK = 2


class MasterSizes:
    """Classify masters as small or large.

    Only a few masters per shuffle partition can be large, so their identifiers are collected to the driver.

    :param counts: any number of rows per master, with ``row_count`` summing to the total rows to merge.
    :param keys: the columns that identify a master, followed by the key column.
    """

    def __init__(self, counts: DataFrame, keys: Sequence[str]) -> None:
        spark = counts.sparkSession
        master_columns = keys[:-1]
        sizes, total_rows = checkpoint_and_sum(
            aggregate_by(counts, master_columns, row_count="sum(row_count)"),
            "row_count",
        )
        row_threshold = rows_per_task(spark, total_rows // _PARTS_PER_SHARE)
        large_masters = sizes.filter(col("row_count") > row_threshold).collect()

        self._keys = [column(key) for key in keys]
        self._is_large = lit(bool(large_masters))
        # Filter each column separately to allow predicate pushdown. A small master that also matches is still
        # handled correctly.
        for name in master_columns:
            self._is_large &= column(name).isNull() | column(name).isin(
                {row[name] for row in large_masters} - {None}
            )
        small_row_count = total_rows - sum(row.row_count for row in large_masters)
        self._tasks = max(
            math.ceil(small_row_count / (_MASTERS_PER_TASK * row_threshold)),
            spark.sparkContext.defaultParallelism,
        )

    def large(self, df: DataFrame) -> DataFrame:
        """Return the rows of the large masters."""
        return df.filter(self._is_large)

    def gathered(self, df: DataFrame) -> DataFrame:
        """Return the remaining rows partitioned by master, so per-key operations need no further shuffle."""
        # Versions of a row are similar, so sorting them together improves shuffle compression.
        sorted_by_key = df.filter(~self._is_large).sortWithinPartitions(*self._keys)
        return sorted_by_key.repartition(self._tasks, *self._keys[:-1])
