"""Merge into masters whose key column changes between uploads.

When feeds with different key columns share a master, each merge depends on all previous ones. One task per master
replays the merges using only key columns and row positions, and the retained positions are joined back to the
cells. The number of Spark jobs does not depend on how often the key column changes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from feedfold.feeds import MASTER, OBJECT
from feedfold.frames import aggregate_by, stack, with_columns
from feedfold.functions import values
from feedfold.functions.csv_text import index_of
from feedfold.operators.master_state import (
    ROW_ORDER,
    UNPUBLISHED_COMMIT,
    MasterState,
    with_merge_status,
)
from feedfold.sources.csv_pieces import explode_numbered_rows
from feedfold.status import SUCCESS
from feedfold.workspace import materialize

_MASTER_JOIN_KEYS = list(MASTER)
_MASTER_WINDOW = f"PARTITION BY {', '.join(MASTER)}"
_COUNT_COLUMNS = (
    "mstr_prev_row_count",
    "mstr_prev_column_count",
    "mstr_prev_file_size",
    "mstr_new_row_count",
    "mstr_new_column_count",
    "update_count",
    "new_record_count",
)
_STEP_TYPE = pa.struct(
    {"merge_no": pa.int32(), "master_has_key": pa.bool_(), "master_kind": pa.string()}
    | dict.fromkeys(_COUNT_COLUMNS, pa.int64())
)
_REPLAY_SCHEMA = pa.schema(
    dict.fromkeys([*MASTER, "primary_key", "key_kind"], pa.string())
    | {
        "columns": pa.list_(pa.string()),
        "survivors": pa.list_(pa.int32()),
        "steps": pa.list_(_STEP_TYPE),
    }
)


class ReplayedMerges:
    """Results of replaying ``merges`` in order. Each master, with all of its uploads, must fit in one task."""

    def __init__(
        self, masters: MasterState, uploads: DataFrame, merges: DataFrame
    ) -> None:
        master_metadata = masters.headers.selectExpr(
            *MASTER,
            "columns AS held_columns",
            "size_bytes AS held_bytes",
            "is_malformed AS master_is_malformed",
            "read_error AS master_read_error",
        )
        merges = with_columns(
            merges.join(master_metadata, _MASTER_JOIN_KEYS, "left"),
            merge_no=f"row_number() OVER ({_MASTER_WINDOW} ORDER BY turn)",
            is_sound="NOT is_malformed AND key_index IS NOT NULL AND master_is_malformed IS NOT TRUE",
        )
        merges = materialize(merges, "rival-merges")
        self._rows = _index_rows(
            masters, uploads.join(merges.where("is_sound"), list(OBJECT), "left_semi")
        )

        key_names = aggregate_by(merges, MASTER, claimed="collect_set(primary_key)")
        keys = self._rows.join(key_names, _MASTER_JOIN_KEYS).selectExpr(
            "*", "explode(claimed) AS name"
        )
        keys = with_columns(
            keys.selectExpr(
                *OBJECT,
                "master_key",
                "place",
                "name",
                "try_element_at(by_name, name) AS text",
            ),
            number=f"IF({values.is_number('text')}, {values.canonicalize_number('text')}, NULL)",
        )
        cogrouped = (
            merges.drop("turn")
            .groupBy(*MASTER)
            .cogroup(materialize(keys, "rival-keys").groupBy(*MASTER))
        )
        self._replayed = materialize(
            cogrouped.applyInArrow(_replay_merges, from_arrow_schema(_REPLAY_SCHEMA)),
            "replayed",
        )

        steps = self._replayed.selectExpr(*MASTER, "inline(steps)")
        self.outcomes = materialize(
            with_merge_status(merges.join(steps, [*MASTER, "merge_no"])),
            "replayed-merges",
        )
        self._successes = self.outcomes.where(f"status = '{SUCCESS}'")

    @property
    def inputs(self) -> DataFrame:
        """All master and upload rows involved in successful merges, aligned to the new header."""
        last_turns = aggregate_by(self._successes, OBJECT, last_turn="max(turn)")
        rows = self._rows.join(last_turns, list(OBJECT), "left").where(
            "object_key IS NULL OR last_turn IS NOT NULL"
        )
        rows = with_columns(
            rows.join(
                self._headers().select(*MASTER, "columns", "primary_key"),
                _MASTER_JOIN_KEYS,
            ),
            source_turn="coalesce(last_turn, source_turn)",
            cells="transform(columns, name -> try_element_at(by_name, name))",
        )
        key_text = f"get(cells, {index_of('columns', 'primary_key')}) AS key_text"
        return rows.selectExpr(*MASTER, "place", *ROW_ORDER, key_text, "cells")

    def merged(self) -> MasterState:
        retained = self._replayed.selectExpr(*MASTER, "explode(survivors) AS place")
        return MasterState(
            self._headers(),
            self.inputs.join(retained, [*MASTER, "place"], "left_semi").drop("place"),
        )

    def statistics(self) -> DataFrame:
        return self._successes.selectExpr(
            *MASTER,
            "turn",
            "object_key",
            "row_count AS stg_row_count",
            "key_count AS stg_distinct_row_count",
            "row_count - key_count AS stg_duplicates",
            "bigint(size(columns)) AS stg_column_count",
            "size_bytes AS stg_file_size",
            *_COUNT_COLUMNS,
        )

    def _headers(self) -> DataFrame:
        last_turns = aggregate_by(
            self._successes, MASTER, last_turn="max(turn)", is_malformed="false"
        )
        return self._replayed.drop("survivors", "steps").join(
            last_turns, _MASTER_JOIN_KEYS
        )


def _index_rows(masters: MasterState, uploads: DataFrame) -> DataFrame:
    """Union master and upload rows, adding a ``by_name`` cell map and a 0-based ``place`` in each file's row order."""
    upload_rows = explode_numbered_rows(
        uploads, *MASTER, "object_key", "columns"
    ).selectExpr(
        "* EXCEPT (row_no, fields)",
        f"{UNPUBLISHED_COMMIT} AS source_commit",
        "row_no AS source_row",
        f"transform(fields, text -> {values.value_or_null('text')}) AS cells",
    )
    rows = with_columns(
        stack(
            [
                masters.rows.join(
                    masters.headers.select(*MASTER, "columns"), _MASTER_JOIN_KEYS
                ),
                upload_rows,
            ]
        ),
        by_name="map_from_entries(arrays_zip(columns, cells))",
        place=f"row_number() OVER ({_MASTER_WINDOW} ORDER BY object_key, {', '.join(ROW_ORDER)}) - 1",
    )
    return materialize(
        rows.select(*MASTER, "object_key", *ROW_ORDER, "place", "by_name"), "rival-rows"
    )


class _KeyColumn:
    """A dictionary-encoded key column, indexed by row position. Code 0 marks nulls and failed numeric conversions."""

    def __init__(self, cells: pa.Table) -> None:
        self._texts, self._numbers = (
            cells[name]
            .combine_chunks()
            .dictionary_encode()
            .indices.fill_null(-1)
            .to_numpy()
            + 1
            for name in ("text", "number")
        )

    def kind(self, positions: np.ndarray) -> str | None:
        numeric_codes = self._numbers[positions][self._texts[positions] > 0]
        if not len(numeric_codes):
            return None
        return values.NUMERIC if numeric_codes.all() else values.TEXTUAL

    def keys(self, positions: np.ndarray, kind: str | None) -> np.ndarray:
        return (self._numbers if kind == values.NUMERIC else self._texts)[positions]


def _replay_merges(merges: pa.Table, cells: pa.Table) -> pa.Table:
    merges, cells, empty = (
        merges.sort_by("merge_no").to_pylist(),
        cells.sort_by("place"),
        np.empty(0, np.int32),
    )
    key_names = {merge["primary_key"] for merge in merges}
    key_columns = {
        name: _KeyColumn(cells.filter(pc.equal(cells["name"], name)))
        for name in key_names
    }
    by_file = cells.group_by("object_key").aggregate([("place", "distinct")])
    positions_by_file = {
        key.as_py(): np.sort(indices.values)
        for key, indices in zip(by_file["object_key"], by_file["place_distinct"])
    }

    positions = positions_by_file.get(None, empty)
    columns = merges[0]["held_columns"]
    size_bytes = merges[0]["held_bytes"] if columns else 0
    master = {name: merges[0][name] for name in MASTER}
    steps = []
    for merge in merges:
        key, key_column = merge["primary_key"], key_columns[merge["primary_key"]]
        prev_columns = columns or [key]
        master_kind = key_column.kind(positions)
        kind = master_kind or merge["key_kind"]
        steps.append(
            {
                "merge_no": merge["merge_no"],
                "master_has_key": key in prev_columns,
                "master_kind": master_kind,
            }
        )
        if not (
            merge["is_sound"]
            and key in prev_columns
            and merge["key_kind"] in (None, kind)
        ):
            continue
        candidates = np.concatenate(
            [positions, positions_by_file.get(merge["object_key"], empty)]
        )
        keys = key_column.keys(candidates, kind)
        master_keys = keys[: len(positions)]
        upload_keys = keys[len(positions) :]
        positions = candidates[
            np.sort(len(candidates) - 1 - np.unique(keys[::-1], return_index=True)[1])
        ]
        columns = list(dict.fromkeys([*prev_columns, *merge["columns"]]))
        updates = int(np.isin(master_keys, upload_keys).sum())
        inserts = len(np.setdiff1d(upload_keys, master_keys))
        steps[-1].update(
            zip(
                _COUNT_COLUMNS,
                [
                    len(master_keys),
                    len(prev_columns),
                    size_bytes,
                    len(positions),
                    len(columns),
                    updates,
                    inserts,
                ],
            )
        )
        size_bytes = None
        master = master | {"primary_key": key, "key_kind": kind}
    return pa.Table.from_pylist(
        [master | {"columns": columns, "survivors": positions, "steps": steps}],
        _REPLAY_SCHEMA,
    )
