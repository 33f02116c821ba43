"""Change data capture for merges: change feeds, version history and point-in-time snapshots.

The inputs follow the conventions of :mod:`feedfold.operators.upsert`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from feedfold.frames import aggregate_by, stack, with_columns
from feedfold.functions.sql import column
from feedfold.joins import LookupTable
from feedfold.operators.ordered import (
    first_after,
    last_before,
    sum_before,
    with_running_aggregates,
)
from feedfold.operators.upsert import (
    ARRIVAL_ORDER,
    LINE_NO,
    UPLOAD_ID,
    data_columns,
    keep_last,
    union_by_name,
    upsert,
)


def pair_old_and_new_rows(
    df: DataFrame, keys: Sequence[str], is_change: Column
) -> DataFrame:
    """Pair each key's latest change row (``new``) with its latest non-change row (``old``).

    Both are structs, null if the key has no such row. A single aggregation computes both to avoid a join.
    """
    row = struct(*[column(name) for name in df.columns if name not in keys])
    sort_key = struct(*ARRIVAL_ORDER)
    old = max_by(row, when(~is_change, sort_key))
    new = max_by(row, when(is_change, sort_key))
    return aggregate_by(df, keys, old=old, new=new)


def build_change_feed(
    master: DataFrame, uploads: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the net insert or update for each key with its changed columns, excluding no-op updates."""
    combined = union_by_name(master, uploads)
    pairs = pair_old_and_new_rows(combined, keys, col(UPLOAD_ID).isNotNull()).filter(
        "new IS NOT NULL"
    )
    old, new = col("old"), col("new")
    changed_columns = [
        when(~old[name].eqNullSafe(new[name]), name)
        for name in data_columns(combined, *keys)
    ]
    changes = pairs.select(
        *map(column, keys),
        when(old.isNull(), "insert").otherwise("update").alias("change_type"),
        array_compact(array(*changed_columns))
        .cast("array<string>")
        .alias("changed_columns"),
        *[f"new.{name}" for name in ARRIVAL_ORDER],
    )
    return changes.filter("change_type = 'insert' OR size(changed_columns) > 0")


def count_column_changes(
    master: DataFrame, uploads: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count erased, filled, changed and unchanged values in matched rows, per master and column."""

    def count_changes(name: str) -> Column:
        old, new = col("old")[name], col("new")[name]
        return struct(
            lit(name).alias("column_name"),
            count_if(old.isNotNull() & new.isNull()).alias("erased_count"),
            count_if(old.isNull() & new.isNotNull()).alias("filled_count"),
            count_if(old != new).alias("changed_count"),
            count_if(old.eqNullSafe(new)).alias("same_count"),
        )

    combined = union_by_name(master, uploads)
    pairs = pair_old_and_new_rows(combined, keys, col(UPLOAD_ID).isNotNull()).filter(
        "old IS NOT NULL AND new IS NOT NULL"
    )
    change_counts = array(*map(count_changes, data_columns(combined, *keys)))
    return aggregate_by(pairs, keys[:-1], tallies=change_counts).select(
        *keys[:-1], inline("tallies")
    )


def build_key_history(
    master: DataFrame, uploads: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history of each key, with validity ranges expressed as upload IDs.

    An upload creates a version if its last row for the key differs from the previous version.
    ``from_upload_id`` is null for the master's version and ``to_upload_id`` is null for the current one.
    """
    combined = union_by_name(master, uploads)
    values = struct(*map(column, data_columns(combined, *keys)))
    deduplicated = keep_last(combined, [*keys, UPLOAD_ID], [LINE_NO]).drop(LINE_NO)
    with_previous = with_running_aggregates(
        deduplicated, keys, [UPLOAD_ID], _earlier=last_before(values)
    )
    changes = with_previous.filter(~values.eqNullSafe(col("_earlier"))).drop("_earlier")
    versions = with_running_aggregates(
        changes,
        keys,
        [UPLOAD_ID],
        version_no=sum_before(lit(1)),
        to_upload_id=first_after(col(UPLOAD_ID)),
    )
    return with_columns(versions, version_no="version_no + 1").withColumnRenamed(
        UPLOAD_ID, "from_upload_id"
    )


def master_as_of(
    master: DataFrame,
    uploads: DataFrame,
    keys: Sequence[str],
    upload_files: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Merge only the uploads that ``upload_files`` lists as received at or before ``as_of``."""
    received_ids = upload_files.filter(col("received_at") <= lit(as_of)).select(
        UPLOAD_ID
    )
    return upsert(
        master,
        LookupTable(received_ids, [UPLOAD_ID]).join(uploads, [LINE_NO], "left_semi"),
        keys,
    )


def diff_latest_upload(
    master: DataFrame,
    uploads: DataFrame,
    keys: Sequence[str],
    files: DataFrame | None = None,
    select_masters: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return each key's row before its master's latest upload (``old``) and in that upload (``new``).

    :param files: optional listing of each master's uploads, which avoids an extra scan of the upload rows.
    :param select_masters: selects whole masters from the unioned rows, and may repartition them.
    """
    latest = aggregate_by(
        uploads if files is None else files,
        keys[:-1],
        upload_id=F.max(UPLOAD_ID),
        _is_latest="true",
    )
    combined = union_by_name(
        master,
        LookupTable(latest, [*keys[:-1], UPLOAD_ID]).join(uploads, [LINE_NO], "left"),
    )
    pairs = pair_old_and_new_rows(
        select_masters(combined), keys, col("_is_latest").isNotNull()
    )
    return pairs.withColumns(
        {side: col(side).dropFields("_is_latest") for side in ("old", "new")}
    )


def find_late_overwrites(
    uploads: DataFrame, keys: Sequence[str], upload_files: DataFrame
) -> DataFrame:
    """Find keys whose merged row comes from a file that was sent before another file with the same key."""
    sent_at_lookup = LookupTable(upload_files.select(UPLOAD_ID, "sent_at"), [UPLOAD_ID])
    with_sent_at = sent_at_lookup.join(
        uploads.select(*map(column, keys), *ARRIVAL_ORDER), [LINE_NO], "left"
    )
    latest_per_key = aggregate_by(
        with_sent_at,
        keys,
        winning="max(struct(upload_id, sent_at))",
        newest="max(struct(sent_at, upload_id))",
    )
    overwritten = with_columns(
        latest_per_key.filter("newest.sent_at > winning.sent_at"),
        winning_upload_id="winning.upload_id",
        winning_sent_at="winning.sent_at",
        newest_upload_id="newest.upload_id",
        newest_sent_at="newest.sent_at",
    )
    return overwritten.drop("winning", "newest")


def count_surviving_rows(
    upload_files: DataFrame, feeds: Sequence[tuple[DataFrame, Sequence[str]]]
) -> DataFrame:
    """Count each listed file's total rows and the rows that are still current in a master.

    :param feeds: one ``(uploads, keys)`` pair per feed.
    """
    row_markers = []
    for uploads, keys in feeds:
        lines = uploads.select(*ARRIVAL_ORDER).distinct()
        latest_per_key = aggregate_by(uploads, keys, upload_id=F.max(UPLOAD_ID))
        row_markers += [
            lines.selectExpr(UPLOAD_ID, "1 AS line"),
            latest_per_key.selectExpr(UPLOAD_ID, "1 AS survivor"),
        ]
    counts = aggregate_by(
        stack(row_markers),
        [UPLOAD_ID],
        row_count="count(line)",
        surviving_count="count(survivor)",
    )
    file_counts = (
        upload_files.select(UPLOAD_ID)
        .join(counts, UPLOAD_ID, "left")
        .fillna(0, ["row_count", "surviving_count"])
    )
    return with_columns(
        file_counts, is_superseded="row_count > 0 AND surviving_count = 0"
    )
