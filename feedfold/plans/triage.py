"""Validate notifications and quarantine the invalid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from feedfold.sinks.versioned import VersionedFolder
from feedfold.sources.notifications import VALID, parse_notifications


def triage_notifications(notifications: DataFrame, output: str) -> DataFrame:
    """Write the original notifications and their ``verdict`` to ``accepted`` and ``rejected`` partitions.

    Returns the written rows, including the ``outcome`` partition column.
    """
    outcome = (
        when(col("verdict") == VALID, "accepted").otherwise("rejected").alias("outcome")
    )
    validated = parse_notifications(notifications).select(
        *notifications.columns, "verdict", outcome
    )
    folder = VersionedFolder(notifications.sparkSession, output)
    with folder.commit() as version:
        validated.write.partitionBy("outcome").parquet(
            folder.path("notifications", version)
        )
    return folder.read("notifications", validated.schema, [version])
