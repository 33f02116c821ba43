"""The output directory shared by all entry points, containing the masters and their merge history."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedfold.feeds import MASTER, Layout
from feedfold.frames import create_empty_df, conform_to_schema, with_constants
from feedfold.session import run_concurrently
from feedfold.sinks.audit import AUDIT_SCHEMA, with_report
from feedfold.sinks.masters import MergedMasters
from feedfold.sinks.versioned import Version, VersionedFolder

# ``seq`` is null for directly requested merges. ``commit_no`` and ``turn`` order all merges, regardless of trigger.
_COMMIT_FIELDS = (
    "commit_no int, turn bigint, started_at timestamp, finished_at timestamp"
)
SCHEMAS = {
    "results": (
        "seq bigint, bucket_name string, object_key string, status string, reason string, master_key string, "
        f"queue_name string, {_COMMIT_FIELDS}"
    ),
    "audit": f"seq bigint, bucket_name string, {AUDIT_SCHEMA}, {_COMMIT_FIELDS}",
    "rejected": "seq bigint, verdict string, body string",
}


class Ledger:
    """Single access point for locating and reading the masters under ``output`` and their merge history."""

    def __init__(
        self, spark: SparkSession, output: str, layout: Layout = Layout()
    ) -> None:
        self.spark = spark
        self.layout = layout
        self.folder = VersionedFolder(spark, output)
        self.masters = MergedMasters(self.folder)

    def results(self) -> DataFrame:
        """Return the outcome and timestamps of every notification and direct request.

        Merges in the same commit run together, so they share timestamps.
        """
        return self.folder.read("results", SCHEMAS["results"])

    def audit(self, version: Version | None = None) -> DataFrame:
        """Return the statistics of every successful merge, optionally filtered to one commit."""
        if version is None:
            return self.folder.read("audit", SCHEMAS["audit"])
        return self.folder.read("audit", SCHEMAS["audit"], [version]).filter(
            col("commit_no") == version.number
        )

    def rejected(self) -> DataFrame:
        """Return the notifications that were rejected as invalid."""
        return self.folder.read("rejected", SCHEMAS["rejected"])

    def record(
        self,
        version: Version,
        started_at: datetime,
        results: DataFrame,
        statistics: DataFrame | None = None,
        rejected: DataFrame | None = None,
    ) -> None:
        """Append a commit's results, audit records and rejected notifications after its masters are written.

        Only the final state of each master is written, so only its last merge has a new file size.
        """
        tables = {"results": results, "rejected": rejected, "audit": None}
        if statistics is not None:
            written_df = self.masters.written_by(version)
            sizes_df = written_df.selectExpr(
                *MASTER, "last_turn AS turn", "size_bytes AS mstr_new_file_size"
            )
            named_stats_df = statistics.withColumns(self.layout.display_names())
            tables["audit"] = with_report(
                named_stats_df.join(sizes_df, [*MASTER, "turn"], "left")
            )
        commit_metadata = {
            "commit_no": version.number,
            "started_at": started_at,
            "finished_at": datetime.now(UTC),
        }

        def append_to_table(table: str, df: DataFrame | None) -> None:
            df = create_empty_df(self.spark, SCHEMAS[table]) if df is None else df
            self.folder.append(
                table,
                version,
                conform_to_schema(
                    with_constants(df, **commit_metadata), SCHEMAS[table]
                ),
            )

        run_concurrently(
            self.spark,
            *[partial(append_to_table, table, df) for table, df in tables.items()],
        )
