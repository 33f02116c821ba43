"""Rebuild masters using only the uploads in the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedfold.feeds import OBJECT, FeedRegistry
from feedfold.operators.master_state import MasterState
from feedfold.operators.text_merge import MergeRun
from feedfold.sinks.masters import MergedMasters
from feedfold.sinks.versioned import VersionedFolder
from feedfold.sources.object_stores import ObjectStore, open_store
from feedfold.sources.staging import stage_files
from feedfold.status import SUCCESS
from feedfold.workspace import own_scratch_folder, materialize

_TURN_TYPE = "struct<modified_at: timestamp, object_key: string>"


class MasterRebuild:
    """Rebuilds every master by merging its uploads oldest first, without using notifications or existing masters."""

    def __init__(
        self,
        spark: SparkSession,
        registry: FeedRegistry,
        store: ObjectStore | DataFrame | str,
        output: str,
    ) -> None:
        self.registry = registry
        self.store = open_store(spark, store)
        self.folder = VersionedFolder(spark, output)
        self.masters = MergedMasters(self.folder, _TURN_TYPE)

    def run(self) -> None:
        """Publish the rebuilt masters as CSV, together with the list of uploads that could not be merged."""
        uploads = self.store.listing().filter(self.registry.layout.is_upload())
        with own_scratch_folder(self.folder.spark), self.folder.commit() as version:
            requests = materialize(
                uploads.selectExpr(*OBJECT, "struct(modified_at, object_key) AS turn"),
                "landed",
            )
            files = stage_files(
                self.store.fetch_folder(self.registry.layout.landing_folder),
                self.registry,
            )
            merges = MergeRun(
                MasterState.staged(files.limit(0), _TURN_TYPE), files, requests
            )
            self.masters.publish(version, merges.merged())
            self.folder.write(
                "left_out",
                version,
                merges.outcomes().filter(col("status") != SUCCESS).drop("turn"),
            )

    def left_out(self) -> DataFrame:
        """Return the uploads that the latest run could not merge, with the failure reason."""
        return self.folder.read_latest(
            "left_out",
            "bucket_name string, object_key string, master_key string, status string, reason string",
        )
