"""The merge service, which processes a notification backlog and publishes masters, results and audit records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from feedfold import status
from feedfold.feeds import MASTER, OBJECT, FeedRegistry
from feedfold.frames import broadcast_if_small, conform_to_schema, stack, with_columns
from feedfold.operators.master_state import MasterState
from feedfold.operators.ordered import with_row_number
from feedfold.operators.text_merge import MergeRun
from feedfold.session import run_concurrently
from feedfold.sinks.audit import with_report
from feedfold.sinks.ledger import Ledger
from feedfold.sinks.masters import MergedMasters
from feedfold.sources.notifications import VALID, parse_notifications
from feedfold.sources.object_stores import ObjectStore, open_store
from feedfold.sources.staging import stage_files
from feedfold.workspace import own_scratch_folder, materialize

_REQUEST_SCHEMA = (
    "seq bigint, turn bigint, queue_name string, verdict string, body string, bucket_name string, object_key string, "
    "master_key string"
)


class Backlog:
    """Computes the merge results for a set of notifications in ``seq`` order, without publishing them.

    :param published: masters written by earlier merges. They take precedence over those in the store.
    :param typed_keys: compare keys by boolean value when a file's key column contains only booleans.
    """

    _seq_of_turn = "turn"

    def __init__(
        self,
        notifications: DataFrame,
        registry: FeedRegistry,
        store: ObjectStore | DataFrame | str,
        published: MergedMasters | None = None,
        typed_keys: bool = False,
    ) -> None:
        folder = registry.layout.master_folder
        if invalid_feeds := [
            feed.feed_name
            for feed in registry.feeds
            if not feed.master_key.startswith(folder)
        ]:
            raise ValueError(
                f"the masters of these feeds lie outside {folder}: {invalid_feeds}"
            )
        self._registry = registry
        self._store = open_store(notifications.sparkSession, store)
        self._published = published
        self._typed_keys = typed_keys
        self._announced = materialize(
            conform_to_schema(
                registry.route(self._requests(notifications)), _REQUEST_SCHEMA
            ),
            "announced",
        )

    @cached_property
    def merges(self) -> MergeRun:
        """The merge run for the requested uploads that exist. Only those uploads and their masters are read."""
        requests = self._announced.filter(self._registry.layout.is_upload())
        objects_to_fetch = requests.selectExpr(
            "bucket_name", "explode(array(object_key, master_key)) AS object_key"
        ).distinct()
        published = (
            self._published.open(requests.select(*MASTER).distinct())
            if self._published
            else None
        )
        if published:
            objects_to_fetch = objects_to_fetch.join(
                published.headers.select(*MASTER).toDF(*OBJECT),
                list(OBJECT),
                "left_anti",
            )
        files = stage_files(
            self._store.fetch(objects_to_fetch), self._registry, self._typed_keys
        )
        masters = MasterState.staged(files, "bigint")
        return MergeRun(
            masters.plus(published) if published else masters, files, requests
        )

    def rejected(self) -> DataFrame:
        """Return the invalid notifications, each with its ``verdict`` and original ``body``."""
        return self._announced.filter(col("verdict") != VALID).select(
            "seq", "verdict", "body"
        )

    def results(self, *extra_columns: str) -> DataFrame:
        """Return a ``status`` for every notification, with a ``reason`` where the status alone is ambiguous.

        :param extra_columns: any of ``turn``, ``queue_name`` and ``master_key`` to include in the result.
        """
        outside_landing = self._announced.filter(
            col("master_key").isNotNull() & ~self._registry.layout.is_upload()
        )
        existing_objects = broadcast_if_small(
            self._store.existing(outside_landing.select(*OBJECT).distinct())
        )
        path_errors = outside_landing.join(existing_objects, list(OBJECT)).select(
            "turn", lit(status.OUTSIDE_LANDING).alias("status")
        )
        merge_outcomes = self.merges.outcomes().select("turn", "status", "reason")
        return self._announced.join(
            stack([merge_outcomes, path_errors]), "turn", "left"
        ).selectExpr(
            "seq",
            *OBJECT,
            f"""CASE WHEN verdict != '{VALID}' THEN '{status.INVALID_MESSAGE}'
                     WHEN master_key IS NULL THEN '{status.SKIPPED}'
                     ELSE coalesce(status, '{status.FILE_NOT_FOUND}') END AS status""",
            f"IF(verdict = '{VALID}', reason, verdict) AS reason",
            *extra_columns,
        )

    def statistics(self) -> DataFrame:
        """Return statistics for every successful merge, with its ``seq`` and ``turn``."""
        return with_columns(self.merges.statistics(), seq=self._seq_of_turn)

    def audit(self) -> DataFrame:
        """Return an audit record for every successful merge. The new master's size is null as it is not written yet."""
        display_names = self._registry.layout.display_names()
        records = with_columns(
            self.statistics(), **display_names, mstr_new_file_size="bigint(NULL)"
        )
        return with_report(records.select("seq", "bucket_name", *status.STATISTICS))

    @staticmethod
    def _requests(notifications: DataFrame) -> DataFrame:
        return with_columns(
            parse_notifications(notifications),
            turn="seq",
            body=f"IF(verdict = '{VALID}', NULL, body)",
        )


class _DirectRequests(Backlog):
    """A backlog of objects requested directly rather than through notifications, each with its ``turn``."""

    _seq_of_turn = "bigint(NULL)"

    @staticmethod
    def _requests(notifications: DataFrame) -> DataFrame:
        return notifications.select(*OBJECT, "turn", lit(VALID).alias("verdict"))


class MergeService(Ledger):
    """Keeps the CSV masters under ``output`` up to date.

    The store is never written to. A master is initialized from its stored object, if any, and is kept under ``output``
    after its first merge. :func:`feedfold.merge_file` updates the same masters when given the same output.

    :param store: a table of stored objects, or the path of a folder with one subfolder of files per bucket.
    :param infer_types: normalize values to their column's type (``007`` as ``7``) instead of keeping the raw text.
    """

    def __init__(
        self,
        spark: SparkSession,
        registry: FeedRegistry,
        store: ObjectStore | DataFrame | str,
        output: str,
        infer_types: bool = False,
    ) -> None:
        super().__init__(spark, output, registry.layout)
        self.registry = registry
        self.store = open_store(spark, store)
        self.infer_types = infer_types

    def process(self, notifications: DataFrame) -> None:
        """Merge the uploads in ``notifications`` and publish masters, results and audit records in one commit.

        Notifications that already have a result are skipped, so reruns and replayed batches are idempotent.
        """
        min_seq, max_seq = notifications.agg(F.min("seq"), F.max("seq")).first()
        if min_seq is None:
            return
        if self.folder.has_reached(min_seq):
            processed = self.results().filter(col("seq").between(min_seq, max_seq))
            notifications = notifications.join(processed, "seq", "left_anti")
            if notifications.isEmpty():
                return
        self._merge(Backlog, notifications, progress=max_seq)

    def merge_now(
        self,
        uploads: DataFrame,
        order_by: Sequence[str] = ("modified_at", "object_key"),
    ) -> None:
        """Merge uploads without notifications, such as rows from the store's listing, in one commit."""
        columns = list(dict.fromkeys([*order_by, *OBJECT]))
        self._merge(
            _DirectRequests,
            with_row_number(uploads.select(*columns), [], columns, "turn"),
            progress=0,
        )

    def _merge(
        self, backlog_cls: type[Backlog], requests: DataFrame, progress: int
    ) -> None:
        started_at = datetime.now(UTC)
        with own_scratch_folder(self.spark), self.folder.commit(progress) as version:
            published = self.masters if version.number > 1 else None
            backlog = backlog_cls(
                requests, self.registry, self.store, published, self.infer_types
            )
            merged = (
                backlog.merges.merged_with_types()
                if self.infer_types
                else backlog.merges.merged()
            )
            _, results, statistics = run_concurrently(
                requests.sparkSession,
                lambda: self.masters.publish(version, merged),
                lambda: backlog.results("turn", "queue_name", "master_key"),
                backlog.statistics,
            )
            self.record(version, started_at, results, statistics, backlog.rejected())
