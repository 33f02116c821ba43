"""Skew-tolerant row numbers, running aggregates and medians within groups.

A window function processes each group in a single task, which fails once one bucket, run or key holds a large
share of a table. This module samples the data to find large groups and range-partition them into *slices* of
roughly equal size. Each slice is processed independently, and one summary row per slice carries state across
slice boundaries. The rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    broadcast,
    coalesce,
    desc,
    get,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from feedfold.frames import (
    aggregate_by,
    checkpoint_and_sum,
    join_null_safe,
    rows_per_task,
)
from feedfold.functions.sql import column, identifier

_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 12
_SLICE = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding or following rows, excluding the current row."""

    value: Column
    over_rows: Callable[[Column], Column]
    """The window aggregate, applied to ordered values."""
    of_slice: Callable[[Column, Column], Column]
    """The equivalent aggregate over unordered rows, given their values and sort keys."""
    combine: Callable[[Column, Column], Column]
    """Combines the result within a slice with the carryover from other slices."""
    looks_ahead: bool = False

    def over(
        self, value: Column, group_by: Sequence[str], order: Sequence[str]
    ) -> Column:
        """Evaluate the aggregate on ``value`` as a window function."""
        direction = desc if self.looks_ahead else asc
        window = Window.partitionBy(*map(identifier, group_by)).orderBy(
            *[direction(identifier(name)) for name in order]
        )
        return self.over_rows(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Build an aggregate for the sum over preceding rows, or 0 if there are none."""
    return RunningAggregate(
        value,
        over_rows=F.sum,
        of_slice=lambda col, _: F.sum(col),
        combine=lambda local, carryover: zeroifnull(local) + zeroifnull(carryover),
    )


def sum_after(value: Column) -> RunningAggregate:
    """Build an aggregate for the sum over following rows, or 0 if there are none."""
    return replace(sum_before(value), looks_ahead=True)


def max_before(value: Column) -> RunningAggregate:
    """Build an aggregate for the maximum over preceding rows."""
    return RunningAggregate(
        value, over_rows=F.max, of_slice=lambda col, _: F.max(col), combine=greatest
    )


def last_before(value: Column) -> RunningAggregate:
    """Build an aggregate for the last non-null value in the preceding rows."""
    return RunningAggregate(
        value,
        over_rows=lambda col: last(col, ignorenulls=True),
        of_slice=lambda col, sort_key: max_by(col, when(col.isNotNull(), sort_key)),
        combine=coalesce,
    )


def first_after(value: Column) -> RunningAggregate:
    """Build an aggregate for the first non-null value in the following rows."""
    return replace(
        last_before(value),
        of_slice=lambda col, sort_key: min_by(col, when(col.isNotNull(), sort_key)),
        looks_ahead=True,
    )


def with_running_aggregates(
    rows: DataFrame,
    group_by: Sequence[str],
    order: Sequence[str],
    /,
    **wanted: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per ``group_by`` group, sorted by ``order``. Tie order is nondeterministic."""
    rows, row_count = checkpoint_and_sum(rows)
    sliced, carryover = rows.withColumn(_SLICE, lit(0)), dict.fromkeys(
        wanted, lit(None)
    )
    if row_count > (task_size := rows_per_task(rows.sparkSession, row_count)):
        sliced = _assign_slices(
            sliced, group_by, order, row_count, max(1, task_size // _SLICES_PER_TASK)
        )
        carryover_df = broadcast(
            _compute_slice_carryover(
                sliced.filter(F.col(_SLICE).isNotNull()), group_by, order, wanted
            )
        )
        sliced = join_null_safe(sliced, carryover_df, [*group_by, _SLICE], "left")
        carryover = {name: F.col("_carried")[name] for name in wanted}

    result_columns = {
        name: agg.combine(
            agg.over(agg.value, [*group_by, _SLICE], order), carryover[name]
        )
        for name, agg in wanted.items()
    }
    return sliced.withColumns(result_columns).drop(_SLICE, "_carried")


def with_row_number(
    rows: DataFrame, group_by: Sequence[str], order: Sequence[str], output_column: str
) -> DataFrame:
    """Add a 1-based bigint row number per ``group_by`` group, sorted by ``order``, as ``output_column``."""
    numbered = with_running_aggregates(
        rows, group_by, order, **{output_column: sum_before(lit(1))}
    )
    return numbered.withColumn(output_column, column(output_column) + 1)


def compute_medians(
    rows: DataFrame, group_by: Sequence[str], value_column: str
) -> DataFrame:
    """Compute the exact decimal ``median`` and the ``value_count`` of a non-null integer column.

    Spark's built-in ``median`` collects a group's values in one task. This instead finds the one or two middle
    values by comparing the number of values below and above each one.
    """
    value_counts = aggregate_by(rows, [*group_by, value_column], _ties="count(*)")
    ties = F.col("_ties")
    ranked = with_running_aggregates(
        value_counts,
        group_by,
        [value_column],
        _below=sum_before(ties),
        _above=sum_after(ties),
    )
    return aggregate_by(
        ranked.filter("abs(_below - _above) <= _ties"),
        group_by,
        median=f"avg(CAST({identifier(value_column)} AS DECIMAL(19)))",
        value_count="max(_below + _ties + _above)",
    )


def _assign_slices(
    rows: DataFrame,
    group_by: Sequence[str],
    order: Sequence[str],
    row_count: int,
    slice_size: int,
) -> DataFrame:
    """Split each group into numbered slices of about ``slice_size`` rows. Groups that need no split get null.

    There are only a few boundaries per partition across all groups, so they can be broadcast.
    """
    sort_key = struct(*map(identifier, order))
    # The constant field provides a join key even when there are no grouping columns.
    grouped = rows.withColumn(
        "_group",
        struct(
            *map(identifier, group_by), xxhash64(sort_key).bitwiseAND(0).alias("_any")
        ),
    )
    stride = min(slice_size, _SAMPLES_PER_SLICE)
    sample = grouped.select("_group", sort_key.alias("cut")).sample(
        stride / slice_size, seed=0
    )
    boundaries_expr = (
        f"filter(sort_array(collect_list(cut)), (_, rank) -> (rank + 1) % {stride} = 0)"
    )
    boundaries = aggregate_by(sample, ["_group"], _cuts=boundaries_expr).filter(
        "size(_cuts) > 0"
    )

    def binary_search_step(index: Column, step: Column) -> Column:
        return when(get("_cuts", index + step - 1) < sort_key, index + step).otherwise(
            index
        )

    step_sizes = lit(
        [1 << power for power in range((row_count // slice_size).bit_length(), -1, -1)]
    )
    slice_id = when(
        F.col("_cuts").isNotNull(), aggregate(step_sizes, lit(0), binary_search_step)
    )
    return (
        grouped.join(broadcast(boundaries), "_group", "left")
        .withColumn(_SLICE, slice_id)
        .drop("_group", "_cuts")
    )


def _compute_slice_carryover(
    sliced: DataFrame,
    group_by: Sequence[str],
    order: Sequence[str],
    wanted: dict[str, RunningAggregate],
) -> DataFrame:
    """Compute each slice's carryover from the other slices in its group, as the struct ``_carried``."""
    slice_keys = [*group_by, _SLICE]
    sort_key = struct(*map(identifier, order))
    summaries = {
        name: agg.of_slice(agg.value, sort_key) for name, agg in wanted.items()
    }
    carryover = [
        agg.over(column(name), group_by, [_SLICE]).alias(name)
        for name, agg in wanted.items()
    ]
    return aggregate_by(sliced, slice_keys, **summaries).select(
        *map(identifier, slice_keys), struct(*carryover).alias("_carried")
    )
