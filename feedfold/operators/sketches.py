"""Approximate statistics for planning merges. Sketches have a fixed size, so no keys are shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from feedfold.frames import aggregate_by, stack, with_columns
from feedfold.functions.clock import utc_date
from feedfold.functions.sql import column
from feedfold.operators.upsert import UPLOAD_ID

# 2**14 registers give a standard error of 0.8 percent.
_SKETCH = "hll_sketch_agg(key_hash, 14)"
# Sketches are pre-aggregated into this many groups, so no single task reads a sketch from every other task.
_MERGE_GROUPS = 256


def estimate_distinct_keys_by_day(
    uploads: DataFrame, key: str, upload_files: DataFrame
) -> DataFrame:
    """Estimate the daily and cumulative number of distinct uploaded keys."""
    upload_days = upload_files.select(
        UPLOAD_ID, utc_date("received_at").alias("upload_day")
    )
    hashed = uploads.select(UPLOAD_ID, _hash_key(key)).join(upload_days, UPLOAD_ID)
    # The unpartitioned window holds only one sketch per calendar day.
    return aggregate_by(hashed, ["upload_day"], sketch=_SKETCH).selectExpr(
        "upload_day",
        "hll_sketch_estimate(sketch) AS day_keys",
        "hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY upload_day)) AS keys_so_far",
    )


def find_hot_keys(rows: DataFrame, key: str, min_fraction: float = 0.001) -> DataFrame:
    """Find the keys that account for at least ``min_fraction`` of the rows, using a frequent-items sketch.

    There are no false negatives. Counts are overestimated by at most ``min_fraction / 4`` of the total row count,
    so keys slightly below the threshold may also be reported.
    """
    max_tracked = math.ceil(12 / min_fraction)
    top_k = math.ceil(2 / min_fraction)
    grouped_keys = rows.select(
        column(key).alias("key"),
        (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
    )
    partial = aggregate_by(
        grouped_keys,
        ["merge_group"],
        sketch=f"approx_top_k_accumulate(key, {max_tracked})",
        seen="count(*)",
    )
    # Group by a constant so that empty input, which has no sketches to combine, produces no rows.
    single_group = with_columns(partial, merge_group="0")
    combined = aggregate_by(
        single_group,
        ["merge_group"],
        sketch=f"approx_top_k_combine(sketch, {max_tracked})",
        seen="sum(seen)",
    )
    top_keys = combined.selectExpr(
        "seen",
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (key, estimated_rows)",
    )
    return top_keys.filter(f"estimated_rows / seen >= {min_fraction}D").select(
        col("key").alias(key), "estimated_rows"
    )


def estimate_merge_counts(
    master: DataFrame, uploads: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Estimate each master's key count after the merge, and how many uploaded keys are matched or new."""
    *master_id_columns, key = keys
    inputs = {False: master, True: uploads}
    hashed = stack(
        df.select(*master_id_columns, _hash_key(key), lit(is_upload).alias("is_upload"))
        for is_upload, df in inputs.items()
    )
    master_sketch = f"{_SKETCH} FILTER (WHERE NOT is_upload)"
    upload_sketch = f"{_SKETCH} FILTER (WHERE is_upload)"
    estimates = aggregate_by(
        hashed, master_id_columns, held=master_sketch, sent=upload_sketch
    ).selectExpr(
        *master_id_columns,
        "hll_sketch_estimate(held) AS held",
        "hll_sketch_estimate(sent) AS sent",
        "hll_sketch_estimate(hll_union(held, sent)) AS either",
    )
    clamped = with_columns(
        estimates, merged_keys="least(greatest(either, held, sent), held + sent)"
    )
    return clamped.selectExpr(
        *master_id_columns,
        "merged_keys",
        "held + sent - merged_keys AS matched_keys",
        "merged_keys - held AS new_keys",
    )


def _hash_key(key: str) -> Column:
    """Hash the key, because the sketch would otherwise ignore nulls and empty strings."""
    return xxhash64(column(key)).alias("key_hash")
