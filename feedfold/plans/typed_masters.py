"""Jobs that publish the master tables of a feed delivered as typed tables, with one master per bucket.

``keys`` lists the columns that identify a master, followed by the primary key column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from feedfold.frames import aggregate_by, broadcast_if_small, stack
from feedfold.functions.sql import column
from feedfold.joins import LookupTable
from feedfold.operators.changes import diff_latest_upload
from feedfold.operators.gathering import MasterSizes
from feedfold.operators.merge_counts import compute_counts_per_upload
from feedfold.operators.upsert import (
    LINE_NO,
    UPLOAD_ID,
    data_columns,
    keep_last,
    require_keys,
    union_by_name,
    upsert,
)
from feedfold.session import run_concurrently
from feedfold.sinks.masters import CsvMasters, TableMasters
from feedfold.sinks.versioned import VersionedFolder
from feedfold.workspace import checkpoint_rows

# Lineage of a published version: its base version (null for the initial state) and the uploads merged on top of it.
_LINEAGE = (
    "built_on string, first_upload bigint, last_upload bigint, upload_count bigint"
)


class IncompleteHistoryError(ValueError):
    """Raised when the given uploads do not match those of a published master's last merge."""


@dataclass(frozen=True)
class TypedMasters:
    """The masters of one typed feed, published under ``folder``."""

    folder: VersionedFolder
    keys: Sequence[str]

    @property
    def _store(self) -> TableMasters:
        return TableMasters(self.folder, self.keys[:-1], [_LINEAGE])

    def current(self, initial: DataFrame) -> DataFrame:
        """Return the published masters, falling back to ``initial`` for those that have never been published."""
        store = self._store
        if self.folder.latest() is None:
            return initial
        published = LookupTable(store.catalog().select(*store.names), store.names)
        return union_by_name(
            store.read(), published.join(initial, [LINE_NO], "left_anti")
        )

    def published(self) -> DataFrame:
        """Read the published masters. Sort by ``upload_id`` and ``line_no`` to restore row order."""
        return self._store.read()

    def first_load(self, uploads: DataFrame) -> None:
        """Run the initial load from uploads. A missing master is treated as empty, so its key column comes first."""
        require_keys(uploads, self.keys, "upload")
        empty_master = uploads.select(*map(column, self.keys), LINE_NO).limit(0)
        with self.folder.commit() as version:
            merged = upsert(self._touched(empty_master, uploads), uploads, self.keys)
            self._store.publish(version, merged, self._lineage(uploads))

    def merge(self, initial: DataFrame, uploads: DataFrame) -> DataFrame:
        """Upsert uploads in arrival order and return the persisted merge counts for each upload.

        Each master with uploads is written once. The others are unchanged.
        """
        with self.folder.commit() as version:
            files = self._files(uploads)
            affected = self._touched(initial, files)

            def publish() -> None:
                sizes = self._sizes(affected, files)
                # Checkpoint because these rows are sampled before the write, which would run the upsert twice.
                large_df = checkpoint_rows(
                    upsert(sizes.large(affected), sizes.large(uploads), self.keys)
                )
                small_df = keep_last(
                    sizes.gathered(union_by_name(affected, uploads)), self.keys
                )
                self._store.publish(
                    version, large_df, self._lineage(files), gathered=small_df
                )

            results, _ = run_concurrently(
                self.folder.spark,
                lambda: compute_counts_per_upload(affected, uploads, self.keys),
                publish,
            )
            self.folder.write("results", version, results)
        return self.folder.read("results", results.schema, [version])

    def roll_back(self, initial: DataFrame, uploads: DataFrame) -> DataFrame:
        """Roll back the latest upload of each master in ``uploads`` and return the resulting row changes.

        Each affected master is rebuilt from the version published before its last merge, or from ``initial`` if there
        is none. ``uploads`` must therefore contain all uploads of that merge and no later ones, or
        :class:`IncompleteHistoryError` is raised. Earlier uploads are ignored, and other masters keep their version.

        For each key in a rolled-back upload, ``action`` is ``restore`` if the key has a previous row and
        ``delete`` otherwise.
        """
        store = self._store
        key_columns = [column(key) for key in self.keys]
        with self.folder.commit() as version:
            files = self._files(uploads)
            plans = broadcast_if_small(self._rollback_plans(files))
            base_versions = plans.filter("built_on IS NOT NULL").selectExpr(
                *store.names, "built_on AS held_in"
            )
            base = initial.join(
                plans.filter("built_on IS NULL"), store.names, "left_semi"
            )
            if version.number > 1:
                base = union_by_name(base, store.read(base_versions))
            with_first_id = uploads.join(
                plans.selectExpr(*store.names, "first_upload AS _first"), store.names
            )
            recent = with_first_id.filter(f"{UPLOAD_ID} >= _first").select(
                *map(column, uploads.columns)
            )

            sizes = self._sizes(base, files)
            combined = union_by_name(base, recent)
            large_diff, small_diff = run_concurrently(
                self.folder.spark,
                lambda: checkpoint_rows(
                    diff_latest_upload(base, recent, self.keys, files, sizes.large)
                ),
                lambda: checkpoint_rows(
                    diff_latest_upload(base, recent, self.keys, files, sizes.gathered)
                ),
            )

            def select_old_rows(diff: DataFrame) -> DataFrame:
                return (
                    diff.filter("old IS NOT NULL")
                    .select(*key_columns, "old.*")
                    .select(*map(column, combined.columns))
                )

            store.publish(
                version,
                select_old_rows(large_diff),
                self._rolled_back(plans, base_versions),
                gathered=select_old_rows(small_diff),
            )
        return (
            stack([large_diff, small_diff])
            .filter("new IS NOT NULL")
            .select(
                *key_columns[:-1],
                col("new")[UPLOAD_ID].alias("undone_upload_id"),
                expr("IF(old IS NULL, 'delete', 'restore') AS action"),
                key_columns[-1],
                *[
                    col("old")[name].alias(name)
                    for name in data_columns(combined, *self.keys)
                ],
            )
        )

    def _files(self, uploads: DataFrame) -> DataFrame:
        """Compute ``row_count`` per master and upload in one pass, for reuse by steps that only need this summary."""
        return checkpoint_rows(
            aggregate_by(uploads, [*self._store.names, UPLOAD_ID], row_count="count(*)")
        )

    def _sizes(self, masters: DataFrame, files: DataFrame) -> MasterSizes:
        return MasterSizes(
            stack([masters.selectExpr(*self._store.names, "1L AS row_count"), files]),
            self.keys,
        )

    def _lineage(self, uploads: DataFrame) -> DataFrame:
        """Build the catalog lineage entries for merging ``uploads`` into the current masters."""
        id_columns = self._store.names
        current = self._store.catalog().selectExpr(*id_columns, "held_in AS built_on")
        return _aggregate_upload_ranges(
            uploads.select(*id_columns, UPLOAD_ID).distinct(), id_columns
        ).join(current, id_columns, "left")

    def _rollback_plans(self, files: DataFrame) -> DataFrame:
        """Return the last merge's lineage and the last retained upload ID for each master in ``files``."""
        id_columns = self._store.names
        published = self._store.catalog().selectExpr(
            *id_columns,
            "built_on",
            "struct(first_upload, last_upload, upload_count) AS published",
        )
        with_lineage = files.select(*id_columns, UPLOAD_ID).join(
            published, id_columns, "left"
        )
        # Null out earlier upload IDs instead of filtering them, so a master with no other uploads still fails validation.
        masked_upload_id = expr(
            f"IF({UPLOAD_ID} < published.first_upload, NULL, {UPLOAD_ID})"
        )
        recent = checkpoint_rows(with_lineage.withColumn(UPLOAD_ID, masked_upload_id))
        plans = checkpoint_rows(
            _aggregate_upload_ranges(recent, [*id_columns, "built_on", "published"])
        )
        if mismatch := plans.filter(
            "published != struct(first_upload, last_upload, upload_count)"
        ).first():
            master_id = [mismatch[name] for name in id_columns]
            raise IncompleteHistoryError(
                f"{master_id} was last built from {mismatch.published.asDict()}"
            )
        retained = (
            recent.select(*id_columns, UPLOAD_ID)
            .join(plans, id_columns)
            .filter(f"{UPLOAD_ID} < last_upload")
        )
        return plans.join(
            aggregate_by(retained, id_columns, last_staying=f"max({UPLOAD_ID})"),
            id_columns,
            "left",
        )

    def _rolled_back(self, plans: DataFrame, base_versions: DataFrame) -> DataFrame:
        """Build the post-rollback catalog entries. Undoing an entire merge restores the previous merge's entry."""
        store = self._store
        is_full_rollback = "upload_count = 1 AND built_on IS NOT NULL"
        truncated = plans.filter(f"NOT ({is_full_rollback})").selectExpr(
            *store.names,
            "built_on",
            "first_upload",
            "last_staying AS last_upload",
            "upload_count - 1 AS upload_count",
        )
        reverted = base_versions.join(
            plans.filter(is_full_rollback), store.names, "left_semi"
        )
        entries = store.written_by(*store.holding_versions(reverted))
        return stack(
            [truncated, entries.join(reverted, [*store.names, "held_in"], "left_semi")]
        )

    def _touched(self, initial: DataFrame, uploads: DataFrame) -> DataFrame:
        id_columns = self._store.names
        return LookupTable(uploads.select(*id_columns).distinct(), id_columns).join(
            self.current(initial), [LINE_NO], "left_semi"
        )


def export_csv(
    masters: DataFrame, id_columns: Sequence[str], output_path: str
) -> CsvMasters:
    """Publish all rows of each master in a typed table as CSV under ``output_path``, ordered by ``line_no``."""
    published = CsvMasters(
        VersionedFolder(masters.sparkSession, output_path), id_columns
    )
    with published.folder.commit() as version:
        published.publish_table(version, masters)
    return published


def _aggregate_upload_ranges(
    upload_ids: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    first, last, count = (
        f"{function}({UPLOAD_ID})" for function in ("min", "max", "count")
    )
    return aggregate_by(
        upload_ids,
        group_columns,
        first_upload=first,
        last_upload=last,
        upload_count=count,
    )
