"""Rule-based document quality filtering and host-level blocking.

If most of a host's documents fail a rule, the rest are likely to be low quality too. But three failures
out of four are weak evidence, so each host's failure rate is shrunk towards a beta prior fitted to all hosts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from feedfold.frames import aggregate_by, broadcast_if_small, with_columns
from feedfold.llm.arrays import (
    dictionary_encode_lines,
    dictionary_encode_words,
    to_byte_buffer,
    apply_text_udf,
)
from feedfold.llm.tables import nest_input_columns, salted_join, unnest_input_columns
from feedfold.workspace import checkpoint_rows

SYMBOLS = b"#*$%&|<>"
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Lower and upper bounds on the prior's effective sample size, in documents.
_PRIOR_STRENGTH = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Failure thresholds for documents and hosts. The first two are the base rules."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 25
    max_dup_line_percent: int = 60
    max_host_failure_rate: float = 0.5


def with_quality_metrics(documents: DataFrame, window_words: int = 8) -> DataFrame:
    """Compute quality metrics for each ``text``, without a shuffle. Words are split on ASCII whitespace.

    Adds the counts ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters in
    :data:`SYMBOLS`; ``n_lines``, non-blank lines; ``n_dup_lines``, those that duplicate an earlier line; and
    ``n_repeat_words``, words in any n-gram of length ``window_words`` that repeats within the text. All are 0
    for null or empty text. Long texts are not truncated.
    """
    if window_words < 2:
        raise ValueError("a window needs at least two words")
    metrics = apply_text_udf(
        partial(_compute_metrics, window=window_words),
        ", ".join(f"{name} long" for name in METRIC_COLUMNS),
    )
    return unnest_input_columns(
        nest_input_columns(documents, measures=metrics).select("row", "measures.*"),
        *METRIC_COLUMNS,
    )


def evaluate_host_quality(
    metrics: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Apply the rules to the output of :func:`with_quality_metrics`. All columns are checkpointed, so drop unused ones.

    Adds ``base_failed``; ``rule_failed``, true if any rule fails; ``host_failure_rate``, the posterior mean;
    ``host_blocked``; and ``kept``, true if the document passes every rule and its host is not blocked. Documents with
    a null host are not treated as one host: they get the prior mean and are filtered by the rules alone. Duplicate
    rows are counted separately. A rate exactly at the threshold does not block the host. Other columns pass through
    unless they share a name with an output column. Empty input returns an empty result.
    """
    base_condition = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    extra_condition = (
        f"100 * n_symbols > {rules.max_symbols_per_100_words} * n_words"
        f" OR 100 * n_dup_lines > {rules.max_dup_line_percent} * n_lines"
    )
    checked = checkpoint_rows(
        nest_input_columns(
            metrics,
            host=col(host),
            base_failed=expr(base_condition),
            rule_failed=expr(f"{base_condition} OR {extra_condition}"),
        )
    )
    hosts = checkpoint_rows(
        aggregate_by(
            checked, ["host"], documents="count(*)", failures="count_if(rule_failed)"
        )
    )
    alpha, beta = fit_beta_prior(hosts.filter("host IS NOT NULL"))

    has_host = col("host").isNotNull()
    posterior = (col("failures") + alpha) / (col("documents") + alpha + beta)
    host_status = with_columns(
        hosts,
        host_failure_rate=when(has_host, posterior).otherwise(alpha / (alpha + beta)),
        host_blocked=has_host & (posterior > rules.max_host_failure_rate),
    )
    evaluated = salted_join(
        checked, broadcast_if_small(host_status), ["host"], "documents"
    )
    evaluated = with_columns(evaluated, kept="NOT (rule_failed OR host_blocked)")
    return unnest_input_columns(
        evaluated,
        "base_failed",
        "kept",
        "rule_failed",
        "host_failure_rate",
        "host_blocked",
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior on host failure rates from ``documents`` and ``failures``, using the method of moments.

    The variance of the observed rates is first corrected for the sampling noise of small hosts.
    """
    rate = "failures / documents"
    mean, variance, noise = hosts.selectExpr(
        f"avg({rate})", f"var_samp({rate})", "avg(1 / documents)"
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH
    if mean is None:
        return min_strength / 2, min_strength / 2
    correlation = (
        (variance / (mean * (1 - mean)) - noise) / (1 - noise)
        if variance and noise < 1
        else 0
    )
    strength = (
        min(max_strength, max(min_strength, 1 / correlation - 1))
        if correlation > 0
        else max_strength
    )
    return mean * strength, (1 - mean) * strength


def _compute_metrics(texts: pa.Array, window: int) -> pa.StructArray:
    def count_per_text(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(texts)).astype(np.int64)

    data, offsets = to_byte_buffer(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    word_text_idx, word_codes, words = dictionary_encode_words(texts)
    line_text_idx, line_codes, _ = dictionary_encode_lines(texts)
    metrics = [
        count_per_text(word_text_idx),
        count_per_text(word_text_idx, pc.utf8_length(words).to_numpy()[word_codes]),
        np.diff(np.searchsorted(np.flatnonzero(is_symbol[data]), offsets)),
        count_per_text(line_text_idx),
        count_per_text(line_text_idx)
        - count_per_text(np.unique(line_text_idx << 32 | line_codes) >> 32),
        count_per_text(
            word_text_idx[_in_repeated_window(word_text_idx, word_codes, window)]
        ),
    ]
    return pa.StructArray.from_arrays(metrics, METRIC_COLUMNS)


def _in_repeated_window(
    text_idx: np.ndarray, codes: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of words in repeated n-grams. Uses prefix doubling: an n-gram repeats only if both halves do."""
    ngram_ids = codes.astype(np.int64)
    starts = np.arange(len(codes))
    length = 1
    while length < window and len(starts):
        step = min(length, window - length)
        n_ids = ngram_ids.max() + 1
        starts = starts[starts + step < len(ngram_ids)]
        starts = starts[
            (ngram_ids[starts + step] >= 0)
            & (text_idx[starts + step] == text_idx[starts])
        ]
        # After the first iteration, n-gram ids are already scoped to their text.
        left = (
            text_idx[starts] * n_ids + ngram_ids[starts]
            if length == 1
            else ngram_ids[starts]
        )
        pair_ids = (
            pa.array(left * n_ids + ngram_ids[starts + step])
            .dictionary_encode()
            .indices.to_numpy()
        )
        repeated = np.bincount(pair_ids)[pair_ids] > 1
        ngram_ids = np.full(len(ngram_ids), -1)
        starts = starts[repeated]
        length = length + step
        ngram_ids[starts] = pair_ids[repeated]
    covered = np.zeros(len(codes), bool)
    for step in range(window):
        covered[starts + step] = True
    return covered
