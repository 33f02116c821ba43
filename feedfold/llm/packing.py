"""Bin-pack document pieces into as few training sequences as possible, without splitting them further.

Pieces are partitioned into bounded-size pools with similar length distributions. Each pool is packed with best-fit
decreasing, then improved by local search over its underfull bins. The search applies single-piece moves, one-for-one
swaps and two-for-one swaps whenever they increase the sum of squared bin loads. This shifts tokens from lighter bins
to fuller ones until some bins are empty.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, insort
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from feedfold.frames import aggregate_by
from feedfold.llm.arrays import lengths_to_offsets
from feedfold.llm.tables import nest_input_columns, unnest_input_columns
from feedfold.operators.ordered import with_row_number
from feedfold.workspace import checkpoint_rows

PIECES_PER_POOL = 20_000

_POOLS_PER_TASK = 32

Bin = list[int]
"""The lengths of the pieces in one sequence."""


def pack(
    df: DataFrame, capacity: int = 2048, pieces_per_pool: int = PIECES_PER_POOL
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset``, so that each sequence's pieces are contiguous from offset 0.

    Every row is packed, including duplicates. A null or negative ``length`` is treated as 0, and a length above
    ``capacity`` raises ``ValueError``. Results are deterministic and independent of partitioning. Empty input
    produces empty output. Other columns pass through unless they collide with an output name; they are checkpointed
    once and shuffled once, so drop unused ones first.
    """
    length = greatest(col("length"), lit(0)).cast("long")
    keyed_df = nest_input_columns(
        df, length=length, row_id=monotonically_increasing_id()
    )
    rows_df = checkpoint_rows(
        keyed_df.withColumn("draw", xxhash64(col("row").cast("string")))
    )
    n_pieces, max_length = rows_df.agg(F.count("*"), F.max("length")).first()
    if n_pieces and max_length > capacity:
        raise ValueError(
            f"a piece of {max_length} tokens does not fit a sequence of {capacity}"
        )

    # Round-robin in length order gives every pool the same length distribution, so all have short pieces to fill gaps.
    n_pools = n_pieces // pieces_per_pool + 1
    n_tasks = max(
        min(n_pools, df.sparkSession.sparkContext.defaultParallelism * 4),
        n_pools // _POOLS_PER_TASK,
    )
    ranked_df = with_row_number(
        rows_df.drop("row"), [], ["length", "draw", "row_id"], "turn"
    )
    pooled_df = ranked_df.select(
        (col("turn") % n_pools).cast("int").alias("pool"), "turn", "row_id", "length"
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool.sort_by("turn"), capacity)

    by_pool = pooled_df.repartitionById(n_tasks, "pool").groupBy("pool")
    layout_df = by_pool.applyInArrow(
        pack_pool, "row_id long, sequence_id long, offset long"
    )
    return unnest_input_columns(
        rows_df.select("row_id", "row").join(layout_df, "row_id"),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with the concatenated binary ``ids`` of its pieces and their ``offsets``."""
    parts_df = aggregate_by(
        packed_df,
        ["sequence_id"],
        parts="sort_array(collect_list(struct(offset, ids)))",
    )
    concat_expr = "aggregate(parts, X'', (before, part) -> concat(before, part.ids))"
    return parts_df.selectExpr(
        "sequence_id", f"{concat_expr} AS ids", "parts.offset AS offsets"
    )


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[Bin]:
    """Place each piece, longest first, into the fullest bin with enough remaining capacity."""
    bins, free_space = [], []
    for length in sorted(lengths, reverse=True):
        best_fit = bisect_left(free_space, (length, 0))
        remaining, index = (
            free_space.pop(best_fit)
            if best_fit < len(free_space)
            else (capacity, len(bins))
        )
        if index == len(bins):
            bins.append([])
        bins[index].append(length)
        insort(free_space, (remaining - length, index))
    return bins


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Exchange pieces between underfull bins while the sum of squared loads increases. Return the non-empty bins."""
    search = _ExchangeIndex(bins, capacity)
    improved = True
    while improved:
        improved = False
        for index in search.underfull():
            while search.fill_up(index):
                improved = True
    return [pieces for pieces in search.bins if pieces]


class _ExchangeIndex:
    """Bins and an index of exchange candidates: every single piece or pair of pieces in an underfull bin.

    Moving ``d`` tokens from a bin with load ``b`` to one with load ``a`` increases the sum of squared loads by
    ``2 * d * (a + d - b)``. Among candidates with the same token count, only the one from the least-loaded bin matters.
    """

    def __init__(self, bins: list[Bin], capacity: int) -> None:
        self.bins = [list(pieces) for pieces in bins]
        self._capacity = capacity
        self._versions = [0] * len(bins)
        self._offers = defaultdict(list)
        # Lower bound on the load of any bin with a matching candidate, indexed by (piece count, token count).
        self._lightest = np.full((3, capacity + 1), capacity)
        for index in range(len(bins)):
            self._publish(index)

    def underfull(self) -> list[int]:
        """Return the indices of partially filled bins, in descending order of load."""
        loads = {index: sum(pieces) for index, pieces in enumerate(self.bins) if pieces}
        return sorted(
            (index for index in loads if loads[index] < self._capacity),
            key=loads.get,
            reverse=True,
        )

    def fill_up(self, index: int) -> bool:
        """Apply the best exchange that increases this bin's load. Return whether one was found."""
        load = sum(self.bins[index])
        if not 0 < load < self._capacity:
            return False
        subsets = _exchange_candidates(self.bins[index])
        moves = [
            ((), 1),
            *((subset, 1) for subset in subsets),
            *((subset, 2) for subset in subsets if len(subset) == 1),
        ]
        deltas = np.arange(1, self._capacity - load + 1)
        piece_counts = np.array([[count] for _, count in moves])
        token_counts = np.array([[sum(subset)] for subset, _ in moves]) + deltas

        skipped, found = [], False
        while (
            not found
            and (
                gains := deltas
                * (load + deltas - self._lightest[piece_counts, token_counts])
            ).max()
            > 0
        ):
            move_idx, delta_idx = divmod(int(gains.argmax()), len(deltas))
            key = moves[move_idx][1], int(token_counts[move_idx, delta_idx])
            heap = self._offers[key]
            lower_bound = self._lightest[key]
            while heap and (
                heap[0][1] == index or heap[0][2] != self._versions[heap[0][1]]
            ):
                skipped.append(heapq.heappop(heap))
            self._lightest[key] = heap[0][0] if heap else self._capacity
            if found := self._lightest[key] == lower_bound:
                _, donor_idx, _, incoming = heap[0]
                self._replace(index, moves[move_idx][0], incoming)
                self._replace(donor_idx, incoming, moves[move_idx][0])
        for entry in skipped:
            if entry[2] == self._versions[entry[1]]:
                self._offer(*entry)
        return bool(found)

    def _replace(
        self, index: int, outgoing: tuple[int, ...], incoming: tuple[int, ...]
    ) -> None:
        for length in outgoing:
            self.bins[index].remove(length)
        self.bins[index].extend(incoming)
        self._versions[index] += 1
        self._publish(index)

    def _publish(self, index: int) -> None:
        if (load := sum(self.bins[index])) < self._capacity:
            for subset in _exchange_candidates(self.bins[index]):
                self._offer(load, index, self._versions[index], subset)

    def _offer(
        self, load: int, index: int, version: int, subset: tuple[int, ...]
    ) -> None:
        key = len(subset), sum(subset)
        heapq.heappush(self._offers[key], (load, index, version, subset))
        self._lightest[key] = self._offers[key][0][0]


def _exchange_candidates(pieces: Bin) -> list[tuple[int, ...]]:
    """Return the distinct subsets of one or two pieces. Even a bin with many pieces has few distinct lengths."""
    distinct = sorted(set(pieces))
    equal_pairs = [(length, length) for length in distinct if pieces.count(length) > 1]
    return [*zip(distinct), *combinations(distinct, 2), *equal_pairs]


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    """Pack a pool that is sorted by length. Each sequence's id is the row number (``turn``) of its first piece."""
    bins = improve_packing(
        best_fit_decreasing(pool["length"].to_pylist(), capacity), capacity
    )
    sizes = [len(pieces) for pieces in bins]
    lengths = np.concatenate(bins)
    first_idx = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
    offsets = lengths_to_offsets(lengths)[:-1]
    rows = pool.take(np.argsort(np.argsort(lengths, kind="stable")))
    return pa.table(
        {
            "row_id": rows["row_id"],
            "sequence_id": rows["turn"].take(first_idx),
            "offset": offsets - offsets[first_idx],
        }
    )
