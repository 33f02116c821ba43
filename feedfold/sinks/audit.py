"""Audit record schema and report formatting for merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, format_string

from feedfold.status import STATISTICS, STATISTIC_COUNTS, STATISTIC_NAMES

AUDIT_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in STATISTIC_NAMES),
        *(f"{name} bigint" for name in STATISTIC_COUNTS),
        "report string",
    ]
)


def with_report(statistics_df: DataFrame) -> DataFrame:
    """Add a ``report`` column with the fifteen statistics as ``name: value`` lines. Null values are left blank."""
    template = "".join(f"{name}: %s\n" for name in STATISTICS)
    values = [expr(f"coalesce(CAST({name} AS STRING), '')") for name in STATISTICS]
    return statistics_df.withColumn("report", format_string(template, *values))
