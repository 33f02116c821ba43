"""State of CSV masters between merges, and the validation rules that reject a merge."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from feedfold.feeds import MASTER
from feedfold.frames import stack
from feedfold.functions.sql import literal
from feedfold.functions.values import value_or_null
from feedfold.sources.csv_pieces import explode_numbered_rows
from feedfold.status import ERROR, KEY_ERROR, SUCCESS

ROW_ORDER = ("source_commit", "source_turn", "source_row")
"""Lineage columns that also define a master's row order. A stored master has commit 0 and a null turn."""

UNPUBLISHED_COMMIT = 2**31 - 1
"""Sentinel ``source_commit`` for rows from in-progress merges."""

# Merge failure rules as (condition, status, reason), in evaluation order.
_FAILURE_RULES = (
    ("read_error IS NOT NULL", ERROR, "'the upload cannot be read: ' || read_error"),
    ("is_malformed", ERROR, "'the upload is malformed'"),
    (
        "master_read_error IS NOT NULL",
        ERROR,
        "'the master cannot be read: ' || master_read_error",
    ),
    ("master_is_malformed", ERROR, "'the master is malformed'"),
    ("key_index IS NULL", KEY_ERROR, "'the upload lacks the key column'"),
    ("NOT master_has_key", KEY_ERROR, "'the master lacks the key column'"),
    (
        "key_kind != master_kind",
        ERROR,
        "'one key column is numeric and the other textual'",
    ),
)


@dataclass(frozen=True)
class MasterState:
    """Header metadata and rows for a set of masters."""

    headers: DataFrame
    """One row per master: ``columns``, ``is_malformed``, ``size_bytes``, its ``primary_key`` and ``key_kind``."""
    rows: DataFrame
    """Data rows: raw ``cells`` in header order, plus the :data:`ROW_ORDER` columns."""

    @classmethod
    def staged(cls, files: DataFrame, turn_type: str) -> MasterState:
        """Build the state from the stored masters among the staged files."""
        masters = files.filter("NOT is_upload")
        metadata_columns = [
            "columns",
            "is_malformed",
            "read_error",
            "size_bytes",
            "primary_key",
            "key_kind",
        ]
        rows = explode_numbered_rows(
            masters.filter("NOT is_malformed"), *MASTER
        ).selectExpr(
            *MASTER,
            "0 AS source_commit",
            f"CAST(NULL AS {turn_type}) AS source_turn",
            "row_no AS source_row",
            f"transform(fields, text -> {value_or_null('text')}) AS cells",
        )
        headers = masters.filter("is_first_piece")
        return cls(
            headers.selectExpr(
                *MASTER, *metadata_columns, "CAST(NULL AS array<int>) AS column_classes"
            ),
            rows,
        )

    def plus(self, other: MasterState) -> MasterState:
        """Return the union with ``other``, which must contain a disjoint set of masters."""
        return MasterState(
            stack([self.headers, other.headers]), stack([self.rows, other.rows])
        )

    def only(self, master_ids: DataFrame) -> MasterState:
        """Keep only the masters listed in ``master_ids``."""
        return MasterState(
            *(
                df.join(master_ids, list(MASTER), "left_semi")
                for df in (self.headers, self.rows)
            )
        )

    def without(self, master_ids: DataFrame) -> MasterState:
        """Drop the masters listed in ``master_ids``."""
        return MasterState(
            *(
                df.join(master_ids, list(MASTER), "left_anti")
                for df in (self.headers, self.rows)
            )
        )


def with_merge_status(merges: DataFrame) -> DataFrame:
    """Add ``status`` and ``reason`` columns based on each merge's upload and target master metadata."""
    status_cases = " ".join(
        f"WHEN {condition} THEN {literal(status)}"
        for condition, status, _ in _FAILURE_RULES
    )
    reason_cases = " ".join(
        f"WHEN {condition} THEN {reason}" for condition, _, reason in _FAILURE_RULES
    )
    return merges.selectExpr(
        "*",
        f"CASE {status_cases} ELSE {literal(SUCCESS)} END AS status",
        f"CASE {reason_cases} END AS reason",
    )
