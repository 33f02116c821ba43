"""Parse merge attempts from worker text logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from feedfold.frames import aggregate_by
from feedfold.functions.sql import Sql, literal
from feedfold.operators.ordered import last_before, with_running_aggregates
from feedfold.status import STATISTIC_COUNTS, STATISTICS

# Prefixes of the relevant log entries, and the message logged when a run exits cleanly.
ATTEMPT_START_PREFIX = "Processing the file: s3://"
ATTEMPT_START_PATTERN = rf"(?s)\A{ATTEMPT_START_PREFIX}([^/]*)/(.*)"
RESULT_PREFIX = "Merge Result: "
STATISTICS_PREFIX = "stg_file_name: "
COMPLETED = "Completed"


def parse_merge_attempts(logs: DataFrame, *statistics: str) -> DataFrame:
    """Return one row per file merge attempt.

    An attempt starts at the entry that names the file and includes the run's entries up to the next such
    entry. ``status`` and ``finished_at`` come from its first result entry and are null if the run crashed before
    logging one. The requested ``statistics`` come from its first statistics entry; unparseable values are null.
    Duplicate log entries are ignored.

    Irrelevant entries are filtered out and statistics are parsed before the shuffle, to avoid moving raw log
    text between executors.
    """
    if unknown := set(statistics) - set(STATISTICS):
        raise ValueError(f"unknown statistics: {sorted(unknown)}")
    parsers = _build_entry_parsers(statistics)
    filtered_df = logs.filter(
        " OR ".join(predicate for predicate, _ in parsers.values())
    )
    entry_exprs = [
        f"IF({predicate}, struct({fields}), NULL) AS {kind}"
        for kind, (predicate, fields) in parsers.items()
    ]
    entries = filtered_df.selectExpr("run_id", "entry_no", *entry_exprs).distinct()

    start_entry_no = expr("IF(opening IS NULL, NULL, entry_no)")
    windowed_df = with_running_aggregates(
        entries, ["run_id"], ["entry_no"], opened_before=last_before(start_entry_no)
    )
    sessionized_df = windowed_df.withColumn(
        "attempt", coalesce(start_entry_no, "opened_before")
    ).filter("attempt IS NOT NULL")

    first_entry_aggs = {
        kind: f"min_by({kind}, entry_no) FILTER (WHERE {kind} IS NOT NULL)"
        for kind in parsers
    }
    attempts = aggregate_by(sessionized_df, ["run_id", "attempt"], **first_entry_aggs)
    return attempts.selectExpr(
        "run_id", "attempt AS entry_no", *[f"{kind}.*" for kind in parsers]
    )


def _build_entry_parsers(statistics: Sequence[str]) -> dict[str, tuple[Sql, Sql]]:
    """Map each log entry type to its SQL match predicate and field extraction expressions."""
    pattern = literal(ATTEMPT_START_PATTERN)
    bucket, key = (
        f"regexp_extract(entry_text, {pattern}, {group})" for group in (1, 2)
    )
    parsers = {
        "opening": (
            f"entry_text RLIKE {pattern}",
            f"{bucket} AS bucket_name, {key} AS object_key, logged_at AS started_at",
        ),
        "result": (
            f"startswith(entry_text, {literal(RESULT_PREFIX)})",
            f"logged_at AS finished_at, substr(entry_text, {len(RESULT_PREFIX) + 1}) AS status",
        ),
    }
    if statistics:
        fields = ", ".join(
            f"{_extract_statistic(name)} AS {name}" for name in statistics
        )
        parsers["statistics"] = (
            f"startswith(entry_text, {literal(STATISTICS_PREFIX)})",
            fields,
        )
    return parsers


def _extract_statistic(name: str) -> Sql:
    if name in STATISTIC_COUNTS:
        # The number is optional so that an unparseable first occurrence yields null instead of matching a later line.
        pattern = rf"\n{name}: (?:([+-]?[0-9]+) *(?:\n|\z))?"
        return f"try_cast(regexp_extract(entry_text, {literal(pattern)}) AS BIGINT)"
    label = f"\n{name}: "
    return f"rtrim(substr(regexp_substr(chr(10) || entry_text, {literal(f'(?d){label}.*')}), {len(label) + 1}))"
