"""Worker sessions per queue. A worker starts on a delivery and stops once the queue reaches the idle limit.

A gap exactly equal to the limit stops the worker. Two deliveries in the same period of that length cannot be
separated by such a gap, so deliveries are first aggregated into one *span* per queue and period.
Each window partition then holds at most one row per period, regardless of message volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from feedfold.frames import aggregate_by, with_columns
from feedfold.functions.clock import (
    MICROS_PER_SECOND,
    add_duration,
    to_micros,
    truncate_to_period,
)

IDLE_LIMIT = timedelta(minutes=15)
STOP = "stop"

_QUEUE_WINDOW = "PARTITION BY queue_name ORDER BY started_at"
_SPAN_AGGREGATES = {
    "started_at": "min(started_at)",
    "last_message_at": "max(last_message_at)",
    "message_count": "sum(message_count)",
}


def to_delivery_spans(notifications: DataFrame) -> DataFrame:
    """Convert every delivery, valid or not, to a single-message span."""
    return notifications.selectExpr(
        "queue_name",
        "received_at AS started_at",
        "received_at AS last_message_at",
        "1L AS message_count",
    )


def aggregate_spans_by_period(spans: DataFrame, period: timedelta) -> DataFrame:
    """Aggregate spans into one per queue and ``period``. Also supports streaming DataFrames."""
    if period <= timedelta(0):
        raise ValueError("the idle limit must be positive")
    by_period = spans.withColumn("period", truncate_to_period("started_at", period))
    return aggregate_by(by_period, ["queue_name", "period"], **_SPAN_AGGREGATES)


def sessionize(spans: DataFrame, idle_limit: timedelta = IDLE_LIMIT) -> DataFrame:
    """Merge spans, which may include previously computed sessions, into sessions per queue.

    ``session_no`` starts at 1 for each queue. ``off_micros`` is the worker's downtime before the session.
    """
    is_new_session = f"pause >= {to_micros(idle_limit)}"
    session_no = f"1 + count_if({is_new_session}) OVER ({_QUEUE_WINDOW})"
    numbered = with_columns(_with_idle_gaps(spans, idle_limit), session_no=session_no)
    off_micros = f"max(pause - {to_micros(idle_limit)}) FILTER (WHERE {is_new_session})"
    return aggregate_by(
        numbered,
        ["queue_name", "session_no"],
        **_SPAN_AGGREGATES,
        off_micros=off_micros,
    )


def build_stop_events(
    closed_sessions: DataFrame, idle_limit: timedelta = IDLE_LIMIT
) -> DataFrame:
    """Build a worker stop event for each closed session."""
    stop_at = add_duration("last_message_at", idle_limit).alias("stop_at")
    return closed_sessions.select(
        "queue_name", stop_at, "message_count", lit(STOP).alias("action")
    )


def compute_idle_limit_costs(
    spans: DataFrame, limits_in_minutes: Sequence[int] = (5, 15, 30, 60)
) -> DataFrame:
    """Compute the worker's start count and total runtime for each queue and candidate idle limit."""
    spans_with_gaps = _with_idle_gaps(spans, timedelta(minutes=min(limits_in_minutes)))
    limit_micros = f"limit_minutes * {to_micros(timedelta(minutes=1))}L"
    # The first span has no preceding gap, so it accounts for the idle time after the last span instead.
    running_micros = f"unix_micros(last_message_at) - unix_micros(started_at) + least(pause, {limit_micros})"
    return aggregate_by(
        spans_with_gaps.withColumn(
            "limit_minutes", explode(lit(list(limits_in_minutes)))
        ),
        ["queue_name", "limit_minutes"],
        start_count=f"1 + count_if(pause >= {limit_micros})",
        running_seconds=f"sum({running_micros}) / {MICROS_PER_SECOND}",
    )


def _with_idle_gaps(spans: DataFrame, period: timedelta) -> DataFrame:
    """Aggregate spans per queue and period, and add the preceding idle gap in microseconds as ``pause``."""
    period_spans = aggregate_spans_by_period(spans, period)
    prev_message_at = f"max(last_message_at) OVER ({_QUEUE_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return with_columns(
        period_spans, pause=f"unix_micros(started_at) - unix_micros({prev_message_at})"
    )
