"""Merge a single CSV upload into a CSV master. Both files can be of any size."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from itertools import zip_longest

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedfold import filesystem, status
from feedfold.feeds import MASTER, Feed, Layout
from feedfold.frames import (
    aggregate_by,
    create_single_row_df,
    stack,
    with_columns,
    with_constants,
)
from feedfold.functions import values
from feedfold.functions.sql import literal
from feedfold.operators.master_state import ROW_ORDER, UNPUBLISHED_COMMIT, MasterState
from feedfold.operators.merge_counts import compute_row_counts
from feedfold.operators.text_merge import with_column_types
from feedfold.operators.upsert import MissingKeyError
from feedfold.session import run_concurrently
from feedfold.sinks.ledger import SCHEMAS, Ledger
from feedfold.sinks.versioned import Version
from feedfold.sources.csv_files import (
    CsvTable,
    MalformedCsvError,
    read_csv,
    read_csv_or_empty,
)
from feedfold.sources.files import FileChangedError
from feedfold.workspace import checkpoint_rows, own_scratch_folder

logger = logging.getLogger(__name__)

_TURN = 1
_HEADER_SCHEMA = (
    "bucket_name string, master_key string, columns array<string>, column_classes array<int>, primary_key string, "
    "key_kind string, is_malformed boolean, last_turn bigint"
)


class KeyKindError(ValueError):
    """Raised when one key column is numeric and the other textual, so they cannot be matched."""


@dataclass(frozen=True)
class MergeResult:
    """The status of a merge, with its fifteen ``statistics`` on success or a ``reason`` on failure."""

    status: str
    reason: str | None = None
    statistics: dict[str, int | str] | None = None


def merge_file(
    spark: SparkSession,
    bucket: str,
    upload_key: str,
    feed: Feed,
    output: str,
    infer_types: bool = False,
    layout: Layout = Layout(),
) -> MergeResult:
    """Merge the upload ``<bucket>/<upload_key>`` into the feed's master and publish the result under ``output``.

    Uses the latest master published there by this function or the service, falling back to the file in the
    bucket. The last row for each key is kept. Failures are recorded and returned rather than raised,
    and leave the master unchanged.

    :param bucket: path to the bucket's folder. The last path component is the bucket name.
    :param infer_types: normalize values to their column's type (``007`` as ``7``) instead of keeping the raw text.
    """
    bucket = filesystem.qualified(spark, bucket).rstrip("/")
    merge = _FileMerge(
        Ledger(spark, output, layout), bucket, upload_key, feed, infer_types
    )
    try:
        result = merge.refusal() or merge.run()
    except MissingKeyError as error:
        result = MergeResult(status.KEY_ERROR, str(error))
    except (MalformedCsvError, KeyKindError, FileChangedError) as error:
        result = merge.refusal() or MergeResult(status.ERROR, str(error))
    except (PySparkException, Py4JJavaError) as error:
        logger.exception("merging %s failed", merge.upload_path)
        result = merge.refusal() or MergeResult(status.ERROR, str(error))
    if result.status != status.SUCCESS:
        merge.record_failure(result)
    logger.info("merging %s: %s", merge.upload_path, result)
    return result


class _FileMerge:
    def __init__(
        self,
        ledger: Ledger,
        bucket: str,
        upload_key: str,
        feed: Feed,
        infer_types: bool,
    ) -> None:
        self.spark = ledger.spark
        self.ledger = ledger
        self.feed = feed
        self.infer_types = infer_types
        self.bucket = bucket
        self.upload_key = upload_key
        self.upload_path = f"{bucket}/{upload_key}"
        self.master = dict(zip(MASTER, [bucket.rpartition("/")[2], feed.master_key]))
        self.request = self.master | {"object_key": upload_key, "turn": _TURN}
        self.started_at = datetime.now(UTC)

    def refusal(self) -> MergeResult | None:
        landing_folder = self.ledger.layout.landing_folder
        if not filesystem.exists(self.spark, self.upload_path):
            return MergeResult(
                status.FILE_NOT_FOUND, f"{self.upload_path} does not exist"
            )
        if not self.upload_key.startswith(
            landing_folder
        ) or ".." in self.upload_key.split("/"):
            return MergeResult(
                status.OUTSIDE_LANDING,
                f"{self.upload_key} does not lie under {landing_folder}",
            )
        return None

    def run(self) -> MergeResult:
        with own_scratch_folder(self.spark), self.ledger.folder.commit() as version:
            upload, (master, previous_flags) = run_concurrently(
                self.spark, self._read_upload, self._read_master
            )
            merged, statistics = self._merge(master, upload, previous_flags)
            _, statistics = run_concurrently(
                self.spark,
                lambda: self.ledger.masters.publish(version, merged),
                lambda: checkpoint_rows(statistics),
            )
            self._record(version, MergeResult(status.SUCCESS), statistics)
            audit_record = self.ledger.audit(version).select(*status.STATISTICS).first()
        return MergeResult(status.SUCCESS, statistics=audit_record.asDict())

    def record_failure(self, result: MergeResult) -> None:
        with self.ledger.folder.commit() as version:
            self.ledger.masters.publish_nothing(version)
            self._record(version, result)

    def _record(
        self, version: Version, result: MergeResult, statistics: DataFrame | None = None
    ) -> None:
        outcome = create_single_row_df(
            self.spark,
            SCHEMAS["results"],
            **self.request,
            status=result.status,
            reason=result.reason,
        )
        self.ledger.record(version, self.started_at, outcome, statistics)

    def _read_upload(self) -> CsvTable:
        return _with_lineage(
            read_csv(self.spark, self.upload_path, self.feed.dialect),
            UNPUBLISHED_COMMIT,
            _TURN,
        )

    def _read_master(self) -> tuple[CsvTable, list[int]]:
        """Return the current master and the type flags previously recorded for its columns."""
        entry = self.ledger.masters.entry(*self.master.values())
        if entry is None:
            stored = read_csv_or_empty(
                self.spark,
                f"{self.bucket}/{self.feed.master_key}",
                self.feed.primary_key,
            )
            return _with_lineage(stored, 0, None), []
        rows = self.ledger.masters.open(
            create_single_row_df(self.spark, _HEADER_SCHEMA, **self.master)
        ).rows
        published = CsvTable(
            entry.columns,
            rows.selectExpr(*ROW_ORDER, "cells AS fields"),
            entry.size_bytes,
        )
        return published, entry.column_classes or []

    def _merge(
        self, master: CsvTable, upload: CsvTable, previous_flags: list[int]
    ) -> tuple[MasterState, DataFrame]:
        """Return the merged master and a single-row DataFrame of statistics."""
        key = self.feed.primary_key
        order_by = ", ".join(ROW_ORDER)
        rows, key_kind = _union_with_normalized_keys(
            master, upload, key, self.infer_types
        )
        latest_per_key = aggregate_by(
            with_columns(
                rows,
                key=values.canonicalize_key(
                    "key_text", literal(key_kind or values.TEXTUAL)
                ),
            ),
            ["key"],
            kept=f"max_by(struct(is_upload, {order_by}, key_text, fields), struct({order_by}))",
            _upload_rows="count_if(is_upload)",
            _master_rows="count_if(NOT is_upload)",
        )
        latest_per_key = checkpoint_rows(
            latest_per_key.select("kept.*", "_upload_rows", "_master_rows")
        )

        # Align to the merged schema after deduplication, so only the retained rows are rearranged.
        columns = list(dict.fromkeys([*master.columns, *upload.columns]))
        cell_exprs = [
            f"IF(is_upload, {upload.values(name)}, {master.values(name)})"
            for name in columns
        ]
        cell_exprs[columns.index(key)] = "key_text"
        merged_rows = with_columns(
            with_constants(latest_per_key, **self.master),
            cells=f"array({', '.join(cell_exprs)})",
        )
        metadata = {
            "columns": columns,
            "primary_key": key,
            "key_kind": key_kind,
            "is_malformed": False,
            "last_turn": _TURN,
        }
        if self.infer_types:
            type_flags = rows.selectExpr(
                *[
                    f"zeroifnull(bit_or({values.type_flag(expr)}))"
                    for expr in cell_exprs
                ]
            ).first()
            metadata["column_classes"] = [
                new | old
                for new, old in zip_longest(type_flags, previous_flags, fillvalue=0)
            ]
        header = create_single_row_df(
            self.spark, _HEADER_SCHEMA, **self.master, **metadata
        )
        merged = MasterState(
            header, merged_rows.select(*MASTER, *ROW_ORDER, "key_text", "cells")
        )

        statistics = with_constants(
            compute_row_counts(latest_per_key),
            **self.request,
            stg_column_count=len(upload.columns),
            stg_file_size=upload.size_bytes,
            mstr_prev_column_count=len(master.columns),
            mstr_prev_file_size=master.size_bytes,
            mstr_new_column_count=len(columns),
        )
        return with_column_types(merged) if self.infer_types else merged, statistics


def _with_lineage(table: CsvTable, commit: int, turn: int | None) -> CsvTable:
    lineage_columns = dict(
        zip(ROW_ORDER, [lit(commit), lit(turn).cast("bigint"), col("line_no")])
    )
    return replace(table, rows=table.rows.withColumns(lineage_columns).drop("line_no"))


def _union_with_normalized_keys(
    master: CsvTable, upload: CsvTable, key: str, typed_keys: bool
) -> tuple[DataFrame, str | None]:
    """Return the union of both tables with a ``key_text`` column, and their common key kind."""
    dfs = []
    for role, table in {"upload": upload, "master": master}.items():
        if key not in table.columns:
            raise MissingKeyError(role, key, table.columns)
        dfs.append(
            with_columns(
                table.rows, is_upload=lit(table is upload), key_text=table.values(key)
            )
        )
    rows = stack(dfs)
    key_profiles = aggregate_by(
        rows,
        ["is_upload"],
        kind=values.infer_key_kind(f"bool_and({values.is_number('key_text')})"),
        is_boolean=f"bool_and({values.is_boolean('key_text')})",
    ).collect()
    key_kinds = {profile.kind for profile in key_profiles if profile.kind}
    if len(key_kinds) > 1:
        raise KeyKindError("one key column is numeric and the other textual")
    for profile in key_profiles:
        if typed_keys and profile.is_boolean:
            is_raw_input = f"is_upload = {profile.is_upload} AND source_commit IN (0, {UNPUBLISHED_COMMIT})"
            rows = with_columns(
                rows,
                key_text=f"IF({is_raw_input}, {values.normalize_boolean('key_text')}, key_text)",
            )
    return rows, next(iter(key_kinds), None)
