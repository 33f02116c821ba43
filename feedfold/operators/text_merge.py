"""Merge a backlog of CSV uploads into many masters, each with its own schema, in one job.

The result is equivalent to merging the uploads sequentially in ``turn`` order. Sequential execution is
unnecessary because each outcome can be derived from a few properties of the files:

* whether a merge succeeds depends on the two files and on the key kind (numeric or text), which the master
  either already has or inherits from the first upload with keys;
* a column's position is determined by the first successful upload that contains it;
* the row retained for each key is the one with the highest turn and row number.

Statuses and headers are therefore aggregations over one row per merge, and rows are deduplicated in a single
shuffle by key. A file that is requested multiple times is still read only once.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from feedfold.feeds import MASTER, OBJECT
from feedfold.frames import aggregate_by, broadcast_if_small, stack, with_columns
from feedfold.functions import values
from feedfold.functions.csv_text import cell_at, index_of
from feedfold.joins import LookupTable
from feedfold.operators.master_state import (
    ROW_ORDER,
    UNPUBLISHED_COMMIT,
    MasterState,
    with_merge_status,
)
from feedfold.operators.merge_counts import compute_sequential_counts
from feedfold.operators.rival_keys import ReplayedMerges
from feedfold.operators.upsert import keep_last
from feedfold.sources.staging import FILE_METADATA_COLUMNS
from feedfold.status import SUCCESS
from feedfold.workspace import checkpoint_rows, materialize

REPLAYED_ROWS_PER_TASK = 500_000

_ON_MASTER = list(MASTER)
_ON_OBJECT = list(OBJECT)
_IS_MERGEABLE = "NOT is_malformed AND key_index IS NOT NULL"


class MergeRun:
    """The result of merging staged uploads into their masters.

    Two feeds with different key columns can share a master. Merges into such a master are replayed in one task
    (:mod:`feedfold.operators.rival_keys`). If it has too many rows for one task, they are split into *segments*,
    each using one key column and distributed across the cluster. All other masters share a single segment.

    :param requests: one row per merge, with ``bucket_name``, ``object_key`` and a ``turn`` of any sortable
        type that is unique per master. Requests for files that were not staged are skipped.
    """

    def __init__(
        self, masters: MasterState, files: DataFrame, requests: DataFrame
    ) -> None:
        uploads = files.filter("is_upload")
        merges = requests.select("turn", *OBJECT).join(
            uploads.filter("is_first_piece").select(*FILE_METADATA_COLUMNS), _ON_OBJECT
        )
        validated = _validate_merges(masters, merges)
        self._opening = masters
        self._apart = [
            _MergeSegment(masters, uploads, validated.filter("NOT has_rival_keys"))
        ]
        self._stretches = []

        pending = validated.filter("has_rival_keys").select(*merges.columns)
        if pending.isEmpty():
            return
        replayable = broadcast_if_small(_find_replayable_masters(masters, pending))
        self._apart.append(
            ReplayedMerges(
                masters.only(replayable),
                uploads,
                pending.join(replayable, _ON_MASTER, "left_semi"),
            )
        )
        pending = pending.join(replayable, _ON_MASTER, "left_anti")
        while not pending.isEmpty():
            masters = masters.only(
                broadcast_if_small(pending.select(*MASTER).distinct())
            )
            masters = MasterState(
                checkpoint_rows(masters.headers), checkpoint_rows(masters.rows)
            )
            masters, segment_merges, pending = _split_at_key_change(masters, pending)
            self._stretches.append(
                _MergeSegment(
                    masters, uploads, _validate_merges(masters, segment_merges)
                )
            )
            merged = self._stretches[-1].merged()
            masters = merged.plus(masters.without(merged.headers))

    def outcomes(self) -> DataFrame:
        """Return the ``status`` of every merge and the ``reason`` for each failure."""
        columns = ["turn", *OBJECT, "master_key", "status", "reason"]
        return stack(
            part.outcomes.select(*columns) for part in self._apart + self._stretches
        )

    def statistics(self) -> DataFrame:
        """Return the counts for every successful merge. File size is known only for a master read from a file."""
        return stack(part.statistics() for part in self._apart + self._stretches)

    def merged(self) -> MasterState:
        """Return the final state of the masters with a successful merge. Rows also include ``key_text``."""
        base_state = reduce(MasterState.plus, (part.merged() for part in self._apart))
        if not (segment_states := [segment.merged() for segment in self._stretches]):
            return base_state
        headers = stack(
            state.headers.withColumn("stretch", lit(index))
            for index, state in enumerate(segment_states)
        )
        rows = stack(
            state.rows.withColumn("stretch", lit(index))
            for index, state in enumerate(segment_states)
        )
        final_headers = keep_last(headers, MASTER, ["stretch"])
        final_rows = rows.join(final_headers, [*MASTER, "stretch"], "left_semi")
        return base_state.plus(
            MasterState(final_headers.drop("stretch"), final_rows.drop("stretch"))
        )

    def merged_with_types(self) -> MasterState:
        """Return the result of :meth:`merged` with :func:`with_column_types` applied.

        Each column gets the narrowest type that fits every value ever merged into it, including overwritten ones.
        Type flags from earlier commits persist in ``column_classes``, so batch boundaries do not affect the result.
        """
        masters = self.merged()
        inputs = stack(
            part.inputs.select(*MASTER, "cells")
            for part in self._apart + self._stretches
        )
        input_cells = inputs.selectExpr(*MASTER, "posexplode(cells) AS (slot, cell)")
        previous_flags = self._opening.headers.selectExpr(
            *MASTER, "posexplode(column_classes) AS (slot, classes)"
        )
        type_flags = stack(
            [
                with_columns(input_cells, classes=values.type_flag("cell")),
                previous_flags,
            ]
        )
        column_flags = aggregate_by(
            type_flags, [*MASTER, "slot"], classes="bit_or(classes)"
        )
        flags_by_slot = aggregate_by(
            column_flags,
            MASTER,
            classes="map_from_entries(collect_list(struct(slot, classes)))",
        )
        headers = with_columns(
            masters.headers.join(flags_by_slot, _ON_MASTER, "left"),
            column_classes="transform(columns, (_, slot) -> coalesce(try_element_at(classes, slot), 0))",
        )
        return with_column_types(
            MasterState(
                materialize(headers.drop("classes"), "typed-headers"), masters.rows
            )
        )


def with_column_types(masters: MasterState) -> MasterState:
    """Infer ``column_types`` from ``column_classes`` and add each row's type-normalized cells as ``spelled``."""
    types_expr = (
        f"transform(column_classes, classes -> {values.infer_common_type('classes')})"
    )
    headers = with_columns(masters.headers, column_types=types_expr)
    normalize_expr = f"zip_with(cells, column_types, (cell, name) -> {values.normalize_value('cell', 'name')})"
    rows = LookupTable(headers.select(*MASTER, "column_types"), MASTER).join(
        masters.rows, ROW_ORDER
    )
    return MasterState(
        headers, with_columns(rows, spelled=normalize_expr).drop("column_types")
    )


class _MergeSegment:
    """A group of validated merges in which each master uses a single key column."""

    def __init__(
        self, masters: MasterState, uploads: DataFrame, outcomes: DataFrame
    ) -> None:
        self.outcomes = outcomes
        self._masters = masters
        self._uploads = uploads
        self._successes = outcomes.filter(col("status") == SUCCESS)

    @cached_property
    def inputs(self) -> DataFrame:
        """All master and upload rows being merged, aligned to the merged header and with a canonical ``key``."""
        rows = self._pieces.selectExpr(
            *MASTER,
            "last_turn",
            "first_row",
            "key_index",
            "slots",
            "posexplode(arrays_zip(rows, keys)) AS (place, row)",
        )
        upload_rows = rows.selectExpr("*", "row.rows AS fields").selectExpr(
            *MASTER,
            "row.keys AS key",
            f"{UNPUBLISHED_COMMIT} AS source_commit",
            "last_turn AS source_turn",
            "first_row + place AS source_row",
            f"{cell_at('fields', 'key_index')} AS key_text",
            f"transform(slots, slot -> {cell_at('fields', 'slot')}) AS cells",
        )
        return stack([upload_rows, self._held])

    def merged(self) -> MasterState:
        rows = keep_last(self.inputs, [*MASTER, "key"], ROW_ORDER)
        return MasterState(self._headers.table.drop("key_slot"), rows.drop("key"))

    def statistics(self) -> DataFrame:
        merges = self._successes.selectExpr(
            *MASTER,
            "turn",
            "object_key",
            "opening_bytes",
            "size(opening_columns) AS opening_width",
            "row_count AS stg_row_count",
            "key_count AS stg_distinct_row_count",
            "bigint(size(columns)) AS stg_column_count",
            "size_bytes AS stg_file_size",
        )
        added_columns = aggregate_by(
            self._debuts().selectExpr("*", "debut.turn"),
            [*MASTER, "turn"],
            added="count(name)",
        )
        upload_keys = self._pieces.selectExpr(
            *MASTER, "first_turn AS turn", "explode(keys) AS key"
        )
        keys = stack([upload_keys, self._held.select(*MASTER, "key")])
        counts = compute_sequential_counts(
            keys,
            stack([merges, added_columns]),
            [*MASTER, "key"],
            "turn",
            cumulative=["added"],
        )
        return counts.selectExpr(
            "* EXCEPT (opening_bytes, opening_width, added, added_before, is_first_merge)",
            "opening_width + added_before AS mstr_prev_column_count",
            "opening_width + added_before + zeroifnull(added) AS mstr_new_column_count",
            "IF(is_first_merge, opening_bytes, NULL) AS mstr_prev_file_size",
        )

    def _debuts(self) -> DataFrame:
        """Find the first occurrence of each new column. A null ``name`` represents merges that add no columns."""
        master_columns = [*MASTER, "opening_columns", "primary_key", "master_kind"]
        new_columns_expr = (
            "posexplode_outer(array_except(columns, opening_columns)) AS (place, name)"
        )
        new_columns = self._successes.selectExpr(
            *master_columns, "turn", new_columns_expr
        )
        return aggregate_by(
            new_columns,
            [*master_columns, "name"],
            debut="min(struct(turn, place))",
            last_turn="max(turn)",
        )

    @cached_property
    def _headers(self) -> LookupTable:
        headers = aggregate_by(
            self._debuts().withColumnRenamed("master_kind", "key_kind"),
            [*MASTER, "opening_columns", "primary_key", "key_kind"],
            columns="concat(opening_columns, array_compact(sort_array(collect_list(struct(debut, name))).name))",
            last_turn="max(last_turn)",
            is_malformed="false",
            size_bytes="bigint(NULL)",
        )
        indexed_headers = with_columns(
            headers.drop("opening_columns"), key_slot=index_of("columns", "primary_key")
        )
        return LookupTable(indexed_headers, MASTER)

    @cached_property
    def _pieces(self) -> DataFrame:
        """The chunks of the merged files, with ``slots`` mapping each master column to its index in the file.

        If a file is merged repeatedly, the first merge determines which keys are new and the last its row order.
        """
        file_columns = [*OBJECT, "master_key", "columns"]
        files = aggregate_by(
            self._successes, file_columns, first_turn="min(turn)", last_turn="max(turn)"
        )
        target_headers = self._headers.table.selectExpr(*MASTER, "columns AS target")
        slots_expr = (
            f"transform(target, name -> {index_of('columns', 'name')}) AS slots"
        )
        column_mappings = files.join(target_headers, _ON_MASTER).selectExpr(
            *OBJECT, "first_turn", "last_turn", slots_expr
        )
        return LookupTable(column_mappings, OBJECT).join(
            self._uploads, spread_by=["first_row"]
        )

    @cached_property
    def _held(self) -> DataFrame:
        return self._headers.join(self._masters.rows, spread_by=ROW_ORDER).selectExpr(
            *MASTER,
            f"{values.canonicalize_key('get(cells, key_slot)', 'key_kind')} AS key",
            *ROW_ORDER,
            "get(cells, key_slot) AS key_text",
            "zip_with(cells, columns, (cell, _) -> cell) AS cells",
        )


def _validate_merges(masters: MasterState, merges: DataFrame) -> DataFrame:
    """Add each merge's status and the state of its master at the start of the segment.

    The status is valid only if the master has no conflicting key columns, that is, ``has_rival_keys`` is false.
    """
    requested_keys = aggregate_by(
        merges,
        [*MASTER, "primary_key"],
        is_serious=f"bool_or({_IS_MERGEABLE})",
        first_kind=f"min_by(key_kind, turn) FILTER (WHERE {_IS_MERGEABLE} AND key_kind IS NOT NULL)",
    )
    existing_headers = masters.headers.selectExpr(
        *MASTER,
        "struct(columns, is_malformed, read_error, size_bytes, primary_key, key_kind) AS held",
    )
    merge_keys_expr = f"collect_set(IF(is_serious, primary_key, NULL)) OVER (PARTITION BY {', '.join(MASTER)})"
    initial_states = requested_keys.join(
        existing_headers, _ON_MASTER, "left"
    ).selectExpr(
        *MASTER,
        "primary_key",
        "held.is_malformed AS master_is_malformed",
        "held.read_error AS master_read_error",
        "coalesce(array_contains(held.columns, primary_key), true) AS master_has_key",
        "coalesce(held.columns, array(primary_key)) AS opening_columns",
        "IF(held IS NULL, 0, held.size_bytes) AS opening_bytes",
        "coalesce(held.key_kind, first_kind) AS master_kind",
        f"size(array_compact(array_union({merge_keys_expr}, array(held.primary_key)))) > 1 AS has_rival_keys",
    )
    return materialize(
        with_merge_status(merges.join(initial_states, [*MASTER, "primary_key"])),
        "assessed-merges",
    )


def _find_replayable_masters(masters: MasterState, merges: DataFrame) -> DataFrame:
    """Return the target masters whose total of existing rows, uploaded rows and merges fits in one replay task."""
    existing_rows = masters.only(
        broadcast_if_small(merges.select(*MASTER).distinct())
    ).rows.selectExpr(*MASTER, "1L AS load")
    file_loads = aggregate_by(
        merges, [*MASTER, "object_key"], load="zeroifnull(max(row_count)) + count(*)"
    )
    total_loads = aggregate_by(
        stack([existing_rows, file_loads]), MASTER, load="sum(load)"
    )
    return total_loads.filter(col("load") <= REPLAYED_ROWS_PER_TASK).select(*MASTER)


def _split_at_key_change(
    masters: MasterState, pending: DataFrame
) -> tuple[MasterState, DataFrame, DataFrame]:
    """Return the masters rekeyed for the next segment, that segment's merges, and the remaining merges.

    A master's segment uses the key column of the first merge that can succeed. It ends at the first merge keyed on
    another column that the master may have by then. A merge keyed on a column it cannot have simply fails.
    """
    mergeable = pending.filter(_IS_MERGEABLE)
    existing_headers = masters.headers.selectExpr(
        *MASTER, "columns AS held", "is_malformed"
    )
    requested_keys = aggregate_by(
        mergeable, [*MASTER, "primary_key"], since="min(turn)"
    ).join(existing_headers, _ON_MASTER, "left")
    valid_keys = requested_keys.filter(
        "is_malformed IS NULL OR (NOT is_malformed AND array_contains(held, primary_key))"
    )
    segment_keys = checkpoint_rows(
        aggregate_by(
            valid_keys, [*MASTER, "held"], primary_key="min_by(primary_key, since)"
        )
    )

    upload_columns = mergeable.selectExpr(
        *MASTER, "primary_key", "turn", "explode(columns) AS name"
    )
    added_columns = aggregate_by(
        upload_columns, [*MASTER, "primary_key", "name"], since="min(turn)"
    )
    added_columns = added_columns.join(segment_keys, [*MASTER, "primary_key"]).filter(
        "NOT array_contains(coalesce(held, array()), name)"
    )
    non_key_columns = stack(
        [added_columns, segment_keys.selectExpr("*", "explode(held) AS name")]
    ).filter("name != primary_key")
    key_changes = mergeable.join(
        non_key_columns.selectExpr(*MASTER, "name AS primary_key", "since"),
        [*MASTER, "primary_key"],
    )
    boundaries = aggregate_by(
        key_changes.filter("since IS NULL OR turn > since"), MASTER, ends_at="min(turn)"
    )
    with_boundaries = checkpoint_rows(
        pending.join(broadcast_if_small(boundaries), _ON_MASTER, "left")
    )
    segment_merges, remaining_merges = (
        with_boundaries.filter(condition).drop("ends_at")
        for condition in ("ends_at IS NULL OR turn < ends_at", "turn >= ends_at")
    )
    return (
        _rekey_masters(masters, segment_keys.drop("held")),
        segment_merges,
        remaining_merges,
    )


def _rekey_masters(masters: MasterState, leads: DataFrame) -> MasterState:
    """Set each master's ``primary_key`` from ``leads`` and infer its kind. New masters get only the key column."""
    headers = leads.join(
        masters.headers.select(*MASTER, "columns", "size_bytes"), _ON_MASTER, "left"
    ).selectExpr(
        *MASTER,
        "primary_key",
        f"{index_of('columns', 'primary_key')} AS slot",
        "IF(columns IS NULL, 0, size_bytes) AS size_bytes",
        "coalesce(columns, array(primary_key)) AS columns",
        "false AS is_malformed",
    )
    cells = masters.rows.selectExpr(*MASTER, "posexplode(cells) AS (slot, cell)")
    key_kinds = aggregate_by(
        cells,
        [*MASTER, "slot"],
        key_kind=values.infer_key_kind(f"bool_and({values.is_number('cell')})"),
    )
    rekeyed = headers.join(key_kinds, [*MASTER, "slot"], "left").drop("slot")
    return MasterState(
        checkpoint_rows(stack([rekeyed, masters.without(leads).headers])), masters.rows
    )
