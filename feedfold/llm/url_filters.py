"""Match URLs against allowlist and blocklist rules using a sort-merge range join.

With its host reversed, a rule like ``example.com/en/`` becomes the key ``com.example/en/``, and matches a single
interval of keys: those with that prefix. A URL has a key for each of its parent domains. Rules and URL keys are
sorted together, and one sweep with a stack of the open, nested intervals finds the longest prefix match
for every key. Neither side is broadcast, so a blocklist may be as large as the crawl.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    inline,
    left,
    lit,
    pmod,
    regexp_extract,
    reverse,
    size,
    split,
    struct,
    xxhash64,
)

from feedfold.frames import aggregate_by, stack, with_columns
from feedfold.functions.text import ascii_lower
from feedfold.llm.tables import (
    nest_input_columns,
    salted_join,
    shuffle_partitions,
    unnest_input_columns,
)
from feedfold.workspace import checkpoint_rows

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_MAX_LABELS = 127
_SAMPLES_PER_RANGE = 20
_BOUND_CHARACTERS = 512
_MATCH_SCHEMA = pa.schema(
    [
        (name, pa.string())
        for name in ("host", "path", "rule_host", "rule_path", "verdict")
    ]
)


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from (verdict, host, path) tuples."""
    rule_structs = [
        struct(*[lit(field).cast("string") for field in rule]) for rule in rules
    ]
    rules_array = array(*rule_structs).cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(0, 1, 1, 1).select(inline(rules_array))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the best matching ``rule``, and the ``verdict``.

    A rule matches its host and all subdomains, by path prefix. The longest rule takes precedence; ties go to the
    longer host, then to the block rule. If no rule matches, ``rule`` is null and the verdict is ``default``.
    Hosts are ASCII-lowercased but not otherwise normalized. A URL that is null or lacks ``://`` has an empty host
    and path. Duplicate rows are preserved, and empty input produces empty output. Other columns pass through unless
    they share a name with an output column; they are checkpointed once and shuffled once, so drop unused ones first.

    :param rules: rows of ``verdict``, ``host`` and ``path``. A null path matches every path. Rules without a valid
        verdict, or with a host or path that cannot occur in a URL, are ignored.
    """
    host, path = (
        regexp_extract(coalesce(col("url"), lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    nested_df = checkpoint_rows(
        nest_input_columns(pages, host=ascii_lower(host), path=path)
    )
    distinct_urls = checkpoint_rows(
        aggregate_by(nested_df, ["host", "path"], pages="count(*)")
    )

    intervals = _rules_to_intervals(rules)
    matches = _range_join(_keys(distinct_urls, intervals), intervals)
    best_matches = aggregate_by(
        matches.withColumn("rule", concat("rule_host", "rule_path")),
        ["host", "path"],
        best="max(struct(length(rule) AS size, length(rule_host) AS host_size, rule, verdict))",
    )
    url_verdicts = with_columns(
        distinct_urls.join(best_matches, ["host", "path"], "left"),
        rule="best.rule",
        verdict=coalesce("best.verdict", lit(default)),
    )
    joined = salted_join(
        nested_df, checkpoint_rows(url_verdicts), ["host", "path"], "pages"
    )
    return unnest_input_columns(joined, "host", "path", "rule", "verdict")


def _reversed_host_labels(host_col: str) -> Column:
    return reverse(split(host_col, r"\."))


def _rules_to_intervals(rules: DataFrame) -> DataFrame:
    normalized_rules = rules.select(
        "verdict",
        ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
    ).withColumn("depth", size(_reversed_host_labels("host")))
    valid_rules = normalized_rules.filter(
        col("verdict").isin(ALLOW, BLOCK)
        & expr(
            f"host != '' AND host NOT RLIKE '[/?#]' AND path NOT RLIKE '[?#]' AND depth <= {_MAX_LABELS}"
        )
    )
    distinct_rules = aggregate_by(
        valid_rules, ["host", "path", "depth"], verdict="max(verdict)"
    )
    return checkpoint_rows(
        distinct_rules.withColumn(
            "key",
            concat_ws("/", array_join(_reversed_host_labels("host"), "."), "path"),
        )
    )


def _keys(urls: DataFrame, intervals: DataFrame) -> DataFrame:
    """Generate a join key per parent domain of each URL, only at the domain depths used by the rules.

    The host is appended after a separator that cannot occur in a path, so that the home pages of a whole top-level
    domain do not share one key.
    """
    depths = lit(sorted(intervals.agg(collect_set("depth")).first()[0])).cast(
        "array<int>"
    )
    parent_domains = urls.select(
        "host",
        "path",
        _reversed_host_labels("host").alias("labels"),
        explode(depths).alias("depth"),
    )
    key_expr = (
        "concat(array_join(slice(labels, 1, depth), '.'), '/', path, '#', host) AS key"
    )
    return parent_domains.filter("depth <= cardinality(labels)").selectExpr(
        "host", "path", key_expr
    )


def _range_join(keys: DataFrame, intervals: DataFrame) -> DataFrame:
    """Range-partition the keys evenly, replicate intervals to the partitions they overlap, and sweep each partition."""
    combined = stack([keys, intervals.drop("depth")])
    bounds = _estimate_range_bounds(combined, shuffle_partitions(combined))

    @arrow_udf("array<int>")
    def assign_ranges_udf(start_keys: pa.Array, is_interval: pa.Array) -> pa.Array:
        range_ids = (
            _overlapping_ranges(bounds, *row)
            for row in zip(start_keys.to_pylist(), is_interval.to_pylist())
        )
        return pa.array(range_ids, pa.list_(pa.int32()))

    with_ranges = combined.withColumn(
        "range", explode(assign_ranges_udf("key", col("verdict").isNotNull()))
    )
    sorted_df = with_ranges.repartitionById(
        len(bounds) + 1, "range"
    ).sortWithinPartitions("key")
    schema = ", ".join(f"{name} string" for name in _MATCH_SCHEMA.names)
    return sorted_df.select("key", "host", "path", "verdict").mapInArrow(
        _sweep_intervals, schema
    )


def _estimate_range_bounds(df: DataFrame, num_ranges: int) -> list[str]:
    """Estimate key quantiles from a sample. They only balance the partitions and do not affect results."""
    sample_size = num_ranges * _SAMPLES_PER_RANGE
    sample_df = df.filter(
        pmod(xxhash64("key"), lit(df.count() // sample_size + 1)) == 0
    )
    sample_keys = sorted(
        key
        for (key,) in sample_df.select(left("key", lit(_BOUND_CHARACTERS))).take(
            2 * sample_size
        )
    )
    return sample_keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _overlapping_ranges(bounds: list[str], key: str, is_interval: bool) -> list[int]:
    first = bisect_right(bounds, key)
    last = (
        bisect_right(bounds, key, key=lambda bound: bound[: len(key)])
        if is_interval
        else first
    )
    return list(range(first, last + 1))


def _sweep_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    active_rules = []
    for batch in batches:
        matches = []
        for key, host, path, verdict in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            while active_rules and not key.startswith(active_rules[-1][0]):
                active_rules.pop()
            if verdict is not None:
                active_rules.append((key, host, path, verdict))
            elif active_rules:
                matches.append((host, path, *active_rules[-1][1:]))
        if matches:
            yield pa.record_batch(list(zip(*matches)), schema=_MATCH_SCHEMA)
