"""Skew-resistant joins against per-key lookup tables.

Adaptive query execution does not split a hot key if the next operator needs the join's partitioning, as a per-key
window or aggregation does. An entire master would then go through one task, so these joins handle skew themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from feedfold.frames import aggregate_by, checkpoint_and_sum, checkpoint_for_join
from feedfold.functions.sql import column

_SALT = "_salt"


class LookupTable:
    """A table with one or a few rows per join key. It is checkpointed and sized once, then reused across joins."""

    def __init__(self, lookup_df: DataFrame, keys: Sequence[str]) -> None:
        self.table, self._is_small = checkpoint_for_join(lookup_df)
        self.keys = list(keys)

    def join(
        self, df: DataFrame, spread_by: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Return ``df.join(lookup_df, keys, how)`` for an inner, left, semi or anti join.

        A small lookup table is broadcast. Otherwise, any key with more rows than an average partition is salted
        across several tasks, and its lookup rows are replicated for each salt. There are fewer hot keys than
        partitions, so the list of hot keys is safe to broadcast.

        :param spread_by: columns that distinguish rows with the same key. The salt is derived from their hash, so it
            is deterministic across task retries.
        """
        if self._is_small:
            return df.join(broadcast(self.table), self.keys, how)
        hot_keys = broadcast(self._tasks_per_hot_key(df))
        row_salt = zeroifnull(pmod(xxhash64(*map(column, spread_by)), _SALT))
        all_salts = explode(sequence(lit(0), zeroifnull(col(_SALT) - 1)))
        salted_df = df.join(hot_keys, self.keys, "left").withColumn(_SALT, row_salt)
        replicated_df = self.table.join(hot_keys, self.keys, "left").withColumn(
            _SALT, all_salts
        )
        return salted_df.join(replicated_df, [*self.keys, _SALT], how).drop(_SALT)

    def _tasks_per_hot_key(self, df: DataFrame) -> DataFrame:
        key_counts, total_rows = checkpoint_and_sum(
            aggregate_by(df, self.keys, _rows="count(*)"), "_rows"
        )
        rows_per_partition = max(
            1.0,
            total_rows / int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        num_tasks = ceil(col("_rows") / rows_per_partition)
        return key_counts.filter(num_tasks > 1).select(
            *map(column, self.keys), num_tasks.alias(_SALT)
        )
