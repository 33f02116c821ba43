"""Merge statistics, computed from the key and ordering columns only.

A matched master row counts as an update even if no value changes, and each duplicate master row is counted.
Upload rows with the same ``upload_id`` and ``line_no`` were stored twice and are counted once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from feedfold.frames import aggregate_by, join_null_safe, stack, with_columns
from feedfold.functions.sql import column, total
from feedfold.operators.ordered import last_before, sum_before, with_running_aggregates
from feedfold.operators.upsert import (
    ARRIVAL_ORDER,
    UPLOAD_ID,
    data_columns,
    require_keys,
)


def update_count(
    master: DataFrame, uploads: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the master rows that the uploads replace."""
    master_key_counts = aggregate_by(
        _select_keys(master, keys, "master"), keys, _copies="count(*)"
    )
    upload_keys = _select_keys(uploads, keys, "upload").distinct()
    return aggregate_by(
        join_null_safe(master_key_counts, upload_keys, keys),
        [],
        update_count=total("_copies"),
    )


def insert_count(
    master: DataFrame, uploads: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the keys that the uploads add to the master."""
    return aggregate_by(
        _count_rows_per_key(master, uploads, keys),
        [],
        new_record_count="count_if(_master_rows = 0)",
    )


def compute_row_counts(key_counts: DataFrame) -> DataFrame:
    """Compute the row counts of one merge from the per-key ``_master_rows`` and ``_upload_rows``."""
    return aggregate_by(
        key_counts,
        [],
        stg_row_count=total("_upload_rows"),
        stg_duplicates=total("_upload_rows - 1", where="_upload_rows > 0"),
        stg_distinct_row_count="count_if(_upload_rows > 0)",
        mstr_prev_row_count=total("_master_rows"),
        mstr_new_row_count="count(*)",
        update_count=total("_master_rows", where="_upload_rows > 0"),
        new_record_count="count_if(_master_rows = 0)",
    )


def compute_merge_statistics(
    master: DataFrame, uploads: DataFrame, key: str
) -> DataFrame:
    """Return one row of table shapes and duplicate, update and insert counts for merging all uploads at once."""
    upload_columns = data_columns(uploads)
    master_columns = data_columns(master)
    return compute_row_counts(
        _count_rows_per_key(master, _distinct_upload_lines(uploads, [key]), [key])
    ).selectExpr(
        "stg_row_count",
        f"{len(upload_columns)}L AS stg_column_count",
        "stg_duplicates",
        "stg_distinct_row_count",
        "mstr_prev_row_count",
        f"{len(master_columns)}L AS mstr_prev_column_count",
        "mstr_new_row_count",
        f"{len({*master_columns, *upload_columns})}L AS mstr_new_column_count",
        "update_count",
        "new_record_count",
    )


def compute_table_shapes(master: DataFrame, uploads: DataFrame, key: str) -> DataFrame:
    """Return the row and column counts of the upload, old master and new master, one row per table."""
    return compute_merge_statistics(master, uploads, key).selectExpr(
        """stack(3, 'upload', stg_row_count, stg_column_count,
                    'old master', mstr_prev_row_count, mstr_prev_column_count,
                    'new master', mstr_new_row_count, mstr_new_column_count) AS (table_role, row_count, column_count)"""
    )


def count_duplicates(uploads: DataFrame, key: str) -> DataFrame:
    """Count the rows kept and dropped by deduplication in each upload, and find its most frequent key.

    Ties for ``top_key`` go to the smallest key. Null keys are counted separately and excluded from ``top_key``.
    """
    lines = _distinct_upload_lines(uploads, [key]).withColumnRenamed(key, "key")
    return aggregate_by(
        aggregate_by(lines, [UPLOAD_ID, "key"], copies="count(*)"),
        [UPLOAD_ID],
        stg_row_count="sum(copies)",
        stg_distinct_row_count="count(*)",
        stg_duplicates="sum(copies - 1)",
        null_key_rows=total("copies", where="key IS NULL"),
        top_key="min_by(key, struct(-copies, key)) FILTER (WHERE key IS NOT NULL)",
        top_key_rows="max(IF(key IS NULL, 0, copies))",
    )


def compute_counts_per_upload(
    master: DataFrame, uploads: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the merge counts of each upload when uploads are merged sequentially in arrival order."""
    require_keys(uploads, keys, "upload")
    # When counting lines, the key only distinguishes rows with the same line number, so its hash is sufficient.
    lines = _distinct_upload_lines(
        uploads.withColumn(keys[-1], xxhash64(column(keys[-1]))), keys
    )
    row_counts = aggregate_by(lines, [*keys[:-1], UPLOAD_ID], stg_row_count="count(*)")
    return compute_sequential_counts(
        _union_keys(master, uploads, keys), row_counts, keys, UPLOAD_ID
    ).drop("is_first_merge")


def compute_sequential_counts(
    rows: DataFrame,
    merges: DataFrame,
    keys: Sequence[str],
    turn: str,
    cumulative: Sequence[str] = (),
) -> DataFrame:
    """Compute the row counts for a sequence of merges without executing them.

    A key is an insert in the first merge that contains it and an update in every later one, so only each
    key's first ``turn`` is needed. The master's size is then a running total of the inserts. The first merge
    differs only in that the master still contains its duplicate (*surplus*) rows.

    :param rows: the ``keys`` of all master rows, with a null ``turn``, and of all upload rows, with the first
        turn at which their file is merged.
    :param merges: one row per master and ``turn``, with ``stg_row_count`` and ``stg_distinct_row_count``.
        Other columns are passed through. If no file is merged twice, ``stg_distinct_row_count`` may be omitted,
        and is then computed in the same shuffle that finds the first turns.
    :param cumulative: columns of ``merges`` whose total over the preceding merges is added as ``<name>_before``.
    """
    master_id_columns = list(keys[:-1])
    count_distinct = "stg_distinct_row_count" not in merges.columns
    merge_columns = (
        [*merges.columns, "stg_distinct_row_count"]
        if count_distinct
        else merges.columns
    )
    combined = stack([merges, _count_first_seen_keys(rows, keys, turn, count_distinct)])
    max_exprs = {
        name: f"max({name})"
        for name in merge_columns
        if name not in (*master_id_columns, turn)
    }
    per_turn = aggregate_by(
        combined,
        [*master_id_columns, turn],
        _added=total("_added"),
        _surplus=total("_surplus"),
        **max_exprs,
    )

    running_totals = {f"{name}_before": sum_before(col(name)) for name in cumulative}
    running_counts = with_running_aggregates(
        per_turn,
        master_id_columns,
        [turn],
        _keys_before=sum_before(col("_added")),
        _turn_before=last_before(col(turn)),
        _opening_surplus=sum_before(expr(f"IF({turn} IS NULL, _surplus, 0)")),
        **running_totals,
    )
    is_first = "_turn_before IS NULL"
    return running_counts.filter(f"{turn} IS NOT NULL").selectExpr(
        *merge_columns,
        *running_totals,
        f"{is_first} AS is_first_merge",
        "stg_row_count - stg_distinct_row_count AS stg_duplicates",
        f"_keys_before + IF({is_first}, _opening_surplus, 0) AS mstr_prev_row_count",
        f"stg_distinct_row_count - _added + IF({is_first}, _surplus, 0) AS update_count",
        "_added AS new_record_count",
        "_keys_before + _added AS mstr_new_row_count",
    )


def _count_first_seen_keys(
    rows: DataFrame, keys: Sequence[str], turn: str, count_distinct: bool
) -> DataFrame:
    """Count, per turn, the inserted keys and the duplicate master rows of keys first uploaded in that turn.

    The initial master is treated as an extra null turn that contributes all of its keys and duplicate rows.

    :param count_distinct: also count the distinct keys of each turn. Each key then collects one value per merge
        that contains it, regardless of its row count, instead of only its first turn.
    """
    turns_expr = (
        f"collect_set({turn})"
        if count_distinct
        else f"IF(min({turn}) IS NULL, array(), array(min({turn})))"
    )
    per_key = aggregate_by(
        rows, keys, _held=f"count_if({turn} IS NULL)", _turns=turns_expr
    )
    key_turns = with_columns(per_key, _first_turn="array_min(_turns)").selectExpr(
        "* EXCEPT (_turns)",
        f"explode(IF(_held > 0, concat(_turns, array(NULL)), _turns)) AS {turn}",
    )
    count_exprs = {
        "_added": f"count_if({turn} IS NULL OR ({turn} = _first_turn AND _held = 0))",
        "_surplus": total(
            "greatest(_held - 1, 0)", where=f"{turn} IS NULL OR {turn} = _first_turn"
        ),
    }
    if count_distinct:
        count_exprs["stg_distinct_row_count"] = "count(*)"
    return aggregate_by(key_turns, [*keys[:-1], turn], **count_exprs)


def _select_keys(
    df: DataFrame, keys: Sequence[str], role: str, *extra_columns: str
) -> DataFrame:
    require_keys(df, keys, role)
    return df.select(*map(column, keys), *extra_columns)


def _distinct_upload_lines(uploads: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _select_keys(uploads, keys, "upload", *ARRIVAL_ORDER).distinct()


def _union_keys(
    master: DataFrame, uploads: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return stack(
        [
            _select_keys(master, keys, "master"),
            _select_keys(uploads, keys, "upload", UPLOAD_ID),
        ]
    )


def _count_rows_per_key(
    master: DataFrame, uploads: DataFrame, keys: Sequence[str]
) -> DataFrame:
    rows = _union_keys(master, uploads, keys)
    return aggregate_by(
        rows,
        keys,
        _master_rows=f"count_if({UPLOAD_ID} IS NULL)",
        _upload_rows=f"count({UPLOAD_ID})",
    )
