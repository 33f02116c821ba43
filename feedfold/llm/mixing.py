"""Resample sources to target token proportions using entropy balancing (Hainmueller, 2012).

Of all document sampling rates that meet each source's token target, choose those closest in relative entropy to
sampling every document once: ``min(max_copies, exp(multiplier * size))``, with one Lagrange multiplier per source.
The multipliers minimize the convex dual and are found with Newton's method. Each iteration is a single aggregation
over document counts grouped by source and size. No per-source data is collected to the driver, so the source can be
a high-cardinality key such as the host.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from feedfold.frames import aggregate_by, join_null_safe, with_columns
from feedfold.llm.tables import (
    nest_input_columns,
    salted_join,
    total,
    unnest_input_columns,
)
from feedfold.operators.ordered import (
    with_row_number,
    sum_before,
    with_running_aggregates,
)
from feedfold.workspace import checkpoint_rows

WeightFunction = Callable[[DataFrame], DataFrame]
"""Adds a ``weight`` column to a DataFrame with one row per ``source``."""

_TOLERANCE = 1e-6
_MAX_STEPS = 100
_RATE_UNITS = 1 << 24
_CLASSES_PER_TASK = 500_000
# row_id only breaks ties between duplicate rows, which may be too numerous for a single task.
_ROUNDING_ORDER = ["size", "draw", "row_id"]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. The key ``None`` matches the null source."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources_df: sources_df.withColumn(
        "weight", coalesce(*cases, lit(float(default)))
    )


def cycling_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def assign_weights(df: DataFrame) -> DataFrame:
        ranked_df = with_row_number(
            df.withColumn("nameless", isnull("source")),
            [],
            ["nameless", "source"],
            "turn",
        )
        weight = lit([float(weight) for weight in cycle])[
            ((col("turn") - 1) % len(cycle)).cast("int")
        ]
        return ranked_df.withColumn("weight", weight).drop("nameless", "turn")

    return assign_weights


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace. Return 0 for null text."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def balance_sources(
    df: DataFrame, weights: WeightFunction, budget: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Compute the ``copies`` of each row in the mix. All columns are checkpointed once, so drop unused ones first.

    ``budget`` times the total token count is allocated to sources by weight. Targets are capped at ``max_copies``
    times the source size, and any excess is redistributed by weight. Rates are rounded up or down so that each source
    is within half a document of its target. A null source is its own group. A null or negative size is treated as 0;
    such rows get rate 1, or 0 if the source's target is 0. Results are deterministic and independent of partitioning.

    Also adds ``source_size``, the source's ``target`` and the unrounded ``rate``. Duplicate rows are rounded
    individually. Other columns pass through unless they collide with an output name. Empty input produces empty output.

    :param df: rows with ``source`` and ``size`` (token count) columns.
    """
    if max_copies < 1 or budget < 0:
        raise ValueError(
            "max_copies must be at least 1, and the budget must not be negative"
        )
    size = greatest(col("size"), lit(0)).cast("long")
    keyed_df = nest_input_columns(
        df, source=col("source"), size=size, row_id=monotonically_increasing_id()
    )
    rows_df = checkpoint_rows(
        keyed_df.withColumn("draw", xxhash64(col("row").cast("string")))
    )
    keys_df = checkpoint_rows(rows_df.drop("row"))

    histogram_df = checkpoint_rows(
        aggregate_by(keys_df, ["source", "size"], documents="count(*)")
    )
    n_tasks = histogram_df.count() // _CLASSES_PER_TASK + 1
    histogram_df = checkpoint_rows(histogram_df.repartition(n_tasks))
    sources_df = aggregate_by(
        histogram_df,
        ["source"],
        source_documents="sum(documents)",
        source_size="sum(documents * size)",
        smallest="coalesce(min(nullif(size, 0)), 1)",
    )
    weighted_df = checkpoint_rows(
        weights(checkpoint_rows(sources_df.coalesce(n_tasks))).coalesce(n_tasks)
    )
    solution_df = _solve_dual(
        histogram_df,
        _with_token_targets(weighted_df, budget, max_copies),
        max_copies,
        n_tasks,
    )
    rates_df = salted_join(
        keys_df, solution_df, ["source"], "source_documents"
    ).withColumn("rate", _sampling_rate(max_copies))
    output_cols = ["source_size", "target", "rate"]
    rounded_df = _correct_rounding_error(
        _round_to_copies(
            rates_df.select("row_id", "source", "size", "draw", *output_cols)
        )
    )
    result_df = rows_df.select("row_id", "row").join(
        rounded_df.select("row_id", *output_cols, "copies"), "row_id"
    )
    return unnest_input_columns(result_df, *output_cols, "copies")


def repeat_rows(balanced_df: DataFrame) -> DataFrame:
    """Explode each row into ``copies`` rows, with a zero-based index in the ``copy`` column."""
    return balanced_df.filter("copies > 0").withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )


def _with_token_targets(
    sources_df: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Add each source's token ``target`` by water-filling, redistributing the excess of capped sources by weight."""
    token_budget = budget * total(sources_df, "source_size")
    cap = col("source_size") * max_copies
    tokens_per_weight = 0.0
    while True:
        is_capped = col("weight") * tokens_per_weight >= cap
        capped_tokens, uncapped_weight = sources_df.agg(
            zeroifnull(F.sum(when(is_capped, cap))),
            _fixed_point_sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (token_budget - capped_tokens) / uncapped_weight <= tokens_per_weight
        ):
            return sources_df.withColumn(
                "target", least(col("weight") * tokens_per_weight, cap.cast("double"))
            )
        tokens_per_weight = (token_budget - capped_tokens) / uncapped_weight


def _solve_dual(
    histogram_df: DataFrame, sources_df: DataFrame, max_copies: int, n_tasks: int
) -> DataFrame:
    """Solve for each source's ``multiplier`` using Newton's method.

    The dual's gradient is the sampled token count minus the target, and its Hessian is diagonal. The rate cap makes
    the gradient non-smooth, so fall back to bisection when a Newton step leaves the bracketing interval.
    """
    upper_bound = f"{math.log(max_copies)}D / smallest"
    state_df = with_columns(
        sources_df,
        low="least(ln(try_divide(target, source_size)) / smallest, 0D)",
        high=upper_bound,
        multiplier=f"if(target >= {max_copies} * source_size, {upper_bound}, 0D)",
    )
    columns = state_df.columns
    rate = _sampling_rate(max_copies)
    sampled_tokens = col("documents") * col("size") * rate
    for _ in range(_MAX_STEPS):
        derivatives_df = aggregate_by(
            join_null_safe(histogram_df, state_df, ["source"]),
            columns,
            gradient=_fixed_point_sum(sampled_tokens) - col("target"),
            hessian=_fixed_point_sum(
                when(rate < max_copies, sampled_tokens * col("size"))
            ),
        )
        iteration_df = with_columns(
            checkpoint_rows(derivatives_df.coalesce(n_tasks)),
            settled=f"abs(gradient) <= greatest({_TOLERANCE} * target, 0.01D)",
            low="if(gradient < 0, multiplier, low)",
            high="if(gradient > 0, multiplier, high)",
            newton="multiplier - try_divide(gradient, hessian)",
        )
        if iteration_df.filter("NOT settled").isEmpty():
            return iteration_df.select(columns)
        step = "CASE WHEN settled THEN multiplier WHEN low < newton AND newton < high THEN newton ELSE (low + high) / 2"
        state_df = with_columns(iteration_df, multiplier=f"{step} END").select(columns)
    raise ArithmeticError(f"the rates did not converge in {_MAX_STEPS} steps")


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = least(exp(col("multiplier") * col("size")), lit(float(max_copies)))
    return when(col("target") > 0, capped_rate).otherwise(0.0)


def _fixed_point_sum(value: Column) -> Column:
    """Sum as decimals to avoid floating-point error that depends on row order."""
    return F.sum(value.cast("decimal(38, 12)")).cast("double")


def _round_to_copies(rates_df: DataFrame) -> DataFrame:
    """Round rates by systematic sampling in size order, carrying each rounding error to the next document."""
    rates_df = rates_df.withColumn(
        "units", F.round(col("rate") * _RATE_UNITS).cast("long")
    )
    cumsum_df = with_running_aggregates(
        rates_df,
        ["source"],
        _ROUNDING_ORDER,
        before=sum_before(col("units") % _RATE_UNITS),
    )
    return with_columns(
        cumsum_df,
        copies=f"((before + {_RATE_UNITS // 2}) % {_RATE_UNITS} + units) div {_RATE_UNITS}",
    )


def _correct_rounding_error(rounded_df: DataFrame) -> DataFrame:
    """Offset the rounding error from a source's largest documents by rounding some of its smallest the other way."""
    rounded_df = checkpoint_rows(rounded_df)
    residuals_df = aggregate_by(
        rounded_df,
        ["source"],
        documents="count(*)",
        gap="max(target) - sum(copies * size)",
    )
    candidates_df = with_columns(
        salted_join(rounded_df, checkpoint_rows(residuals_df), ["source"], "documents"),
        move="CASE WHEN gap > 0 AND copies < rate THEN 1 WHEN gap < 0 AND copies > rate THEN -1 ELSE 0 END",
    )
    cumsum_df = with_running_aggregates(
        candidates_df,
        ["source"],
        _ROUNDING_ORDER,
        closed=sum_before(expr("abs(move) * size")),
    )
    return with_columns(
        cumsum_df, copies="copies + if(closed + size / 2 < abs(gap), move, 0)"
    )
