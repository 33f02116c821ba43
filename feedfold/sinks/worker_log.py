"""Formats the service's merge history as worker log entries, so the worker log reports can run on it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedfold import status
from feedfold.frames import stack
from feedfold.functions.sql import literal
from feedfold.operators.ordered import with_row_number
from feedfold.sources.worker_logs import COMPLETED, ATTEMPT_START_PREFIX, RESULT_PREFIX


def build_log_entries(
    results_df: DataFrame, audit_df: DataFrame, stops_df: DataFrame, service_run_id: int
) -> DataFrame:
    """Build the log entries for one service run, as one worker run per queue that ends with its stop message."""
    attempts_df = results_df.filter(f"status != '{status.INVALID_MESSAGE}'").join(
        audit_df.select("commit_no", "turn", "report"), ["commit_no", "turn"], "left"
    )
    start_expr = f"{literal(ATTEMPT_START_PREFIX)} || bucket_name || '/' || object_key"
    result_expr = (
        f"{literal(RESULT_PREFIX)} || IF(status = '{status.SKIPPED}', '', status)"
    )
    entry_specs = [
        ("started_at", start_expr),
        ("finished_at", "report"),
        ("finished_at", result_expr),
    ]
    entry_structs = ", ".join(
        f"struct({time_col} AS logged_at, {text_expr} AS entry_text)"
        for time_col, text_expr in entry_specs
    )
    completion_struct = (
        f"struct(sent_at AS logged_at, {literal(COMPLETED)} AS entry_text)"
    )
    steps_df = stack(
        [
            attempts_df.selectExpr(
                "queue_name",
                "false AS is_stop",
                "commit_no",
                "turn",
                f"array({entry_structs}) AS entries",
            ),
            stops_df.selectExpr(
                "queue_name",
                "true AS is_stop",
                f"array({completion_struct}) AS entries",
            ),
        ]
    )
    numbered_df = with_row_number(
        steps_df, ["queue_name"], ["is_stop", "commit_no", "turn"], "step"
    )
    exploded_df = numbered_df.selectExpr(
        "*", "posexplode(entries) AS (place, entry)"
    ).filter("entry.entry_text IS NOT NULL")
    return exploded_df.selectExpr(
        f"shiftrightunsigned(xxhash64(queue_name, {service_run_id}), 1) AS run_id",
        f"(step - 1) * {len(entry_specs)} + place + 1 AS entry_no",
        "queue_name",
        "entry.*",
    )
