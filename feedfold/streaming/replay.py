"""Replay historical data through a streaming job for backfills and recovery testing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_percentile, col

from feedfold.streaming.job import StreamJob, read_inbox


def replay(
    job: StreamJob, history: DataFrame, order_col: str, batches: int = 3
) -> None:
    """Run ``job`` over ``history`` in batches ordered by ``order_col``, restarting from the checkpoint for each."""
    for stream in deliver_batches(
        history, order_col, f"{job.folder.root}/inbox", batches
    ):
        job.start(stream).awaitTermination()


def deliver_batches(
    history: DataFrame, order_col: str, inbox_path: str, batches: int = 3
) -> Iterator[DataFrame]:
    """Write ``history`` to ``inbox_path`` in up to ``batches`` consecutive ranges, yielding the stream after each.

    ``order_col`` must be a non-null integer or timestamp column. Rows with equal values stay in the same batch.
    """
    sort_key = col(order_col).cast("bigint")
    quantiles = [i / batches for i in range(1, batches + 1)]
    upper_bounds = (
        history.agg(approx_percentile(sort_key, quantiles, 1_000)).first()[0] or []
    )
    # The bounds are approximate, so leave the last range open-ended to include all remaining rows.
    split_points = sorted(set(upper_bounds))[:-1]
    for lower, upper in pairwise([None, *split_points, None]):
        batch_df = history if lower is None else history.filter(sort_key > lower)
        batch_df = batch_df if upper is None else batch_df.filter(sort_key <= upper)
        batch_df.write.mode("append").parquet(inbox_path)
        yield read_inbox(history.sparkSession, inbox_path, history.schema)
