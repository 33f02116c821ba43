"""Exact, byte-level substring deduplication across a corpus.

Duplicates are suffix array intervals in which adjacent suffixes share a long prefix. A single suffix array over the
whole corpus would need a shuffle per byte of that prefix, so the work is split into independent merge groups (*lanes*):

1. Texts are split into fragments such that equal windows have equal anchors (:mod:`feedfold.llm.anchors`).
   Identical fragments are deduplicated to their earliest occurrence. Fragments that cannot share a window
   with another are pruned, and the rest are assigned to merge groups by anchor.
2. Each merge group has a few shards. The Burrows-Wheeler transform (BWT) of each shard is built independently,
   and only the transforms are shuffled to the next stage.
3. A group's BWTs are merged by interleave refinement (:mod:`feedfold.llm.bwt`), which also yields the common
   prefix lengths. In each interval of equal windows, all but the earliest occurrence are duplicates.

Hashes are only used to route data; duplicates are always confirmed by comparing the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    pmod,
    rank,
    row_number,
    when,
    xxhash64,
)

from feedfold.frames import (
    aggregate_by,
    with_columns_evaluated_once,
    join_null_safe,
    stack,
    with_columns,
)
from feedfold.llm import anchors, bwt
from feedfold.llm.arrays import (
    MEGABYTE,
    iter_block_slices,
    to_binary_array,
    mark_run_starts,
    to_byte_buffer,
    to_list_array,
    lengths_to_offsets,
)
from feedfold.llm.tables import (
    nest_input_columns,
    salted_join,
    shuffle_partitions,
    materialize_large_table,
    total,
    unnest_input_columns,
)
from feedfold.workspace import checkpoint_rows, own_scratch_folder

LANE_BYTES = MEGABYTE
SHARDS_PER_MERGE_GROUP = 4
FRAGMENTS_PER_ANCHOR = 1024

_DOCUMENT_KEYS = ["doc_id", "digest"]
_SPAN_COLUMNS = [*_DOCUMENT_KEYS, "start", "end"]
_SPAN_SCHEMA = "doc_id: long, digest: long, start: int, end: int"


def remove_duplicate_substrings(
    documents: DataFrame,
    min_bytes: int = 100,
    whole_characters: bool = False,
    fragments_per_anchor: int = FRAGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove every byte of ``text`` covered by a substring of ``min_bytes`` UTF-8 bytes that also occurs earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same one; occurrences may
    overlap but never cross documents. Null ids sort last, and different texts with the same id are ordered by hash.
    Rows with the same id and text are one document and get the same result. Null text is treated as empty, and long
    texts are never truncated. Other columns pass through unless they share a name with an output column. Empty
    input produces empty output.

    Adds ``removed``, the maximal removed spans as byte offsets ``start`` and ``end``, and ``kept_bytes``.

    :param whole_characters: keep partially duplicated characters, so that ``kept_bytes`` is valid UTF-8.
    :param fragments_per_anchor: maximum fragments one anchor may contribute to a merge group. Does not affect results.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    text = coalesce(col("row.text").cast("binary"), lit(b"")).alias("text")
    keyed = nest_input_columns(documents, doc_id=col("doc_id").cast("long")).withColumn(
        "digest", xxhash64(text)
    )
    with own_scratch_folder(documents.sparkSession):
        spans = _find_duplicate_spans(
            keyed.select(*_DOCUMENT_KEYS, text), min_bytes, fragments_per_anchor
        )
        spans_by_document = checkpoint_rows(
            aggregate_by(
                spans,
                _DOCUMENT_KEYS,
                spans="sort_array(collect_set(struct(start, end)))",
            )
        )

    @arrow_udf("removed array<struct<start: int, end: int>>, kept_bytes binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return _remove_spans(texts, spans, whole_characters)

    joined = with_columns_evaluated_once(
        join_null_safe(keyed, spans_by_document, _DOCUMENT_KEYS, "left"),
        cut=remove_spans_udf(text, "spans"),
    )
    return unnest_input_columns(joined.select("row", "cut.*"), "removed", "kept_bytes")


def _find_duplicate_spans(
    texts: DataFrame, width: int, max_fragments: int
) -> DataFrame:
    """Return possibly overlapping spans whose union covers exactly the duplicate windows."""
    candidates = materialize_large_table(
        anchors.find_candidate_fragments(texts, width), "located"
    )
    fragments = materialize_large_table(
        _with_fragment_text(_flag_hot_anchors(candidates, max_fragments), texts),
        "fragments",
    )
    pruned = materialize_large_table(
        _flag_duplicates_and_prune(
            fragments.filter("anchor IS NOT NULL AND NOT crowded"), width
        ),
        "sifted",
    )
    known_duplicates = [fragments.filter("anchor IS NULL"), pruned.filter("is_copy")]
    to_index = [pruned.filter("NOT is_copy")]

    # Boilerplate can put one anchor in most documents, causing skew. Deduplicate its identical fragments, keeping the
    # earliest, and redistribute the rest by splitting them further, down to single windows if necessary.
    num_positions = anchors.count_anchor_positions(width)
    while not (hot_fragments := fragments.filter("crowded")).isEmpty():
        deduplicated = materialize_large_table(
            _deduplicate_fragments(hot_fragments), "earliest"
        )
        known_duplicates.append(
            join_null_safe(
                hot_fragments.select(_SPAN_COLUMNS),
                deduplicated.select(_SPAN_COLUMNS),
                _SPAN_COLUMNS,
                "left_anti",
            )
        )
        if num_positions == 1:
            to_index.append(deduplicated)
            break
        num_positions = max(1, num_positions // 8)
        subfragments = materialize_large_table(
            anchors.split_fragments(deduplicated, width, num_positions), "finer"
        )
        with_shared_anchor = salted_join(
            subfragments, _find_hot_anchors(subfragments, 1), ["anchor"], "sharers"
        )
        fragments = materialize_large_table(
            with_shared_anchor.withColumn("crowded", col("sharers") > max_fragments),
            "fragments",
        )
        to_index.append(fragments.filter("NOT crowded"))

    merged = _merge_lanes(
        stack(df.select(*_SPAN_COLUMNS, "anchor", "text") for df in to_index), width
    )
    return stack(
        df.select(_SPAN_COLUMNS)
        for df in [materialize_large_table(merged, "spans"), *known_duplicates]
    )


def _find_hot_anchors(fragments: DataFrame, threshold: int) -> DataFrame:
    anchor_counts = aggregate_by(fragments, ["anchor"], sharers="count(*)")
    return materialize_large_table(
        anchor_counts.filter(col("sharers") > threshold), "anchors"
    )


def _flag_hot_anchors(fragments: DataFrame, threshold: int) -> DataFrame:
    with_counts = salted_join(
        fragments,
        _find_hot_anchors(fragments, threshold),
        ["anchor"],
        "sharers",
        "left",
    )
    return with_counts.withColumn(
        "crowded", expr("sharers IS NOT NULL AND anchor IS NOT NULL")
    )


def _with_fragment_text(fragments: DataFrame, texts: DataFrame) -> DataFrame:
    fragments_by_document = aggregate_by(
        fragments,
        _DOCUMENT_KEYS,
        wanted="collect_set(struct(start, end, anchor, lead, crowded))",
    )
    schema = f"struct<{_SPAN_SCHEMA}, anchor: long, lead: int, crowded: boolean, text: binary>"
    return join_null_safe(texts, fragments_by_document, _DOCUMENT_KEYS).mapInArrow(
        _extract_fragment_text, schema
    )


def _extract_fragment_text(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Slice each fragment's bytes out of its document.

    Spark's ``substring`` would copy the whole binary text for each fragment, which is quadratic in the text length.
    """
    for texts in (
        batch[block]
        for batch in batches
        for block in iter_block_slices(batch["text"], MEGABYTE)
    ):
        (data, offsets), fragment_lists = to_byte_buffer(texts["text"]), texts["wanted"]
        doc_idx = np.repeat(
            np.arange(len(texts)), pc.list_value_length(fragment_lists).to_numpy()
        )
        fragments, content = (
            pa.RecordBatch.from_struct_array(fragment_lists.flatten()),
            data.tobytes(),
        )
        bounds = [
            (offsets[doc_idx] + fragments[name].to_numpy()).tolist()
            for name in ("start", "end")
        ]
        fragment_texts = pa.array(
            [content[start:end] for start, end in zip(*bounds)], texts["text"].type
        )
        columns = [
            *texts.select(_DOCUMENT_KEYS).take(doc_idx).columns,
            *fragments.columns,
            fragment_texts,
        ]
        yield pa.record_batch(
            columns, names=[*_DOCUMENT_KEYS, *fragments.column_names, "text"]
        )


def _duplicate_fragment_window() -> WindowSpec:
    return Window.partitionBy("anchor", "text").orderBy(
        asc_nulls_last("doc_id"), "digest", "start"
    )


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    return (
        fragments.withColumn("turn", row_number().over(_duplicate_fragment_window()))
        .filter("turn = 1")
        .drop("turn")
    )


def _flag_duplicates_and_prune(fragments: DataFrame, width: int) -> DataFrame:
    """Flag later occurrences of identical fragments as ``is_copy``, and drop other fragments that cannot have a match.

    Chance anchor collisions increase with corpus size. Without pruning, merge input would grow faster than the corpus.
    """
    # Duplicate rows of the same document tie in rank, so they are not flagged as copies of each other.
    flagged = fragments.repartition("anchor").withColumn(
        "is_copy", rank().over(_duplicate_fragment_window()) > 1
    )
    before_hash, after_hash = (
        when(~col("is_copy"), context_hash)
        for context_hash in anchors.hash_anchor_context(width)
    )
    with_context = with_columns(
        flagged, before=before_hash, after=after_hash, text="IF(is_copy, NULL, text)"
    )
    match_count = greatest(
        *[
            count(context_col).over(Window.partitionBy("anchor", context_col))
            for context_col in ("before", "after")
        ]
    )
    return (
        with_context.withColumn("alike", match_count)
        .filter("is_copy OR alike > 1")
        .select(*_SPAN_COLUMNS, "anchor", "text", "is_copy")
    )


def _merge_lanes(fragments: DataFrame, width: int) -> DataFrame:
    num_groups = total(fragments, col("end") - col("start")) // LANE_BYTES + 1
    num_partitions = min(
        num_groups * SHARDS_PER_MERGE_GROUP, shuffle_partitions(fragments)
    )
    sharded = fragments.select(
        pmod("anchor", lit(num_groups)).alias("lane"),
        pmod(xxhash64("text"), lit(SHARDS_PER_MERGE_GROUP)).alias("shard"),
        "text",
        *_SPAN_COLUMNS,
    )
    schema = f"lane long, symbols binary, heads array<long>, origins array<struct<{_SPAN_SCHEMA}, string: int>>"
    shards = (
        sharded.repartition(num_partitions, "lane", "shard")
        .groupBy("lane", "shard")
        .applyInArrow(_build_shard_bwt, schema)
    )

    def find_group_duplicates(group: pa.Table) -> pa.Table:
        return _find_duplicates_in_merge_group(group, width)

    return (
        shards.repartition(num_partitions, "lane")
        .groupBy("lane")
        .applyInArrow(find_group_duplicates, f"struct<{_SPAN_SCHEMA}>")
    )


def _build_shard_bwt(fragments: pa.Table) -> pa.Table:
    """Build the BWT of the shard's distinct strings, and record each fragment's string index."""
    strings = fragments["text"].combine_chunks().dictionary_encode()
    symbols, heads = bwt.transform(*to_byte_buffer(strings.dictionary))
    origins = (
        fragments.select(_SPAN_COLUMNS)
        .append_column("string", strings.indices)
        .to_struct_array()
        .combine_chunks()
    )
    return pa.table(
        {
            "lane": fragments["lane"][:1],
            "symbols": [symbols.tobytes()],
            "heads": to_list_array(heads, [len(heads)]),
            "origins": to_list_array(origins, [len(origins)]),
        }
    )


def _find_duplicates_in_merge_group(shards: pa.Table, width: int) -> pa.Table:
    transforms = [
        bwt.ShardBWT(
            np.frombuffer(symbols.as_buffer(), np.uint8), heads.values.to_numpy()
        )
        for symbols, heads in zip(shards["symbols"], shards["heads"])
    ]
    origins = _order_distinct_fragments(shards)
    _, first_origin_idx = np.unique(origins["string"].to_numpy(), return_index=True)

    suffixes = bwt.merge(transforms, depth=width)
    windows = np.flatnonzero(suffixes.length >= width)
    is_run_start = suffixes.common[windows] < width
    origin_idx = first_origin_idx[suffixes.string[windows]]
    sort_key = (
        origin_idx << 32
        | origins["end"].to_numpy()[origin_idx] - suffixes.length[windows]
    )
    earliest_key = np.minimum.reduceat(sort_key, np.flatnonzero(is_run_start))[
        np.cumsum(is_run_start) - 1
    ]

    duplicate_keys = np.sort(sort_key[sort_key != earliest_key])
    is_run_start = mark_run_starts(duplicate_keys - np.arange(len(duplicate_keys)))
    first = duplicate_keys[is_run_start]
    last = duplicate_keys[np.roll(is_run_start, -1)]
    doc_keys = origins.select(_DOCUMENT_KEYS).take(first >> 32)
    partial_duplicates = pa.table(
        [*doc_keys.columns, first.astype(np.int32), last.astype(np.int32) + width],
        names=_SPAN_COLUMNS,
    )
    # Later occurrences of a string fall in the same intervals as its first, so they are never the earliest.
    full_duplicates = origins.select(_SPAN_COLUMNS).take(
        np.delete(np.arange(len(origins)), first_origin_idx)
    )
    return pa.concat_tables([partial_duplicates, full_duplicates])


def _order_distinct_fragments(shards: pa.Table) -> pa.Table:
    """Return the merge group's distinct fragments, earliest first, with string indices made unique across shards."""
    origins_by_shard = shards["origins"].combine_chunks()
    shard_offsets = lengths_to_offsets(pc.list_value_length(shards["heads"]).to_numpy())
    origins = pa.Table.from_struct_array(origins_by_shard.flatten())
    string_idx = (
        origins["string"].to_numpy()
        + shard_offsets[pc.list_parent_indices(origins_by_shard).to_numpy()]
    )
    indexed = origins.select(_SPAN_COLUMNS).append_column("string", [string_idx])
    distinct = indexed.group_by(indexed.column_names, use_threads=False).aggregate([])
    return distinct.sort_by([(name, "ascending") for name in _SPAN_COLUMNS])


def _remove_spans(
    texts: pa.Array, spans: pa.ListArray, whole_characters: bool
) -> pa.StructArray:
    """Merge each text's sorted spans where they overlap or are adjacent, and remove them from the text."""
    data, offsets = to_byte_buffer(texts)
    doc_idx = np.repeat(
        np.arange(len(texts)), pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    start, end = (
        offsets[doc_idx] + bound.to_numpy() for bound in spans.flatten().flatten()
    )
    end = np.maximum.accumulate(end)
    is_run_start = mark_run_starts(doc_idx) | (start > np.roll(end, 1))
    doc_idx, start, end = (
        doc_idx[is_run_start],
        start[is_run_start],
        end[np.roll(is_run_start, -1)],
    )
    if whole_characters:
        is_inside_char = partial(
            _is_inside_utf8_char, data, offsets[doc_idx], offsets[doc_idx + 1]
        )
        for _ in range(3):
            start, end = start + is_inside_char(start), end - is_inside_char(end)
        doc_idx, start, end = (column[start < end] for column in (doc_idx, start, end))

    lengths = np.diff(
        np.concatenate([[0], np.column_stack([start, end]).ravel(), [len(data)]])
    )
    kept_data = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
    kept_offsets = offsets - lengths_to_offsets(
        np.bincount(doc_idx, end - start, len(texts)).astype(np.int64)
    )
    kept_bytes = to_binary_array(kept_data, kept_offsets)
    bounds = [(bound - offsets[doc_idx]).astype(np.int32) for bound in (start, end)]
    removed = to_list_array(
        pa.StructArray.from_arrays(bounds, ["start", "end"]),
        np.bincount(doc_idx, minlength=len(texts)),
    )
    return pa.StructArray.from_arrays(
        [removed, kept_bytes.cast(texts.type)], ["removed", "kept_bytes"]
    )


def _is_inside_utf8_char(
    data: np.ndarray, low: np.ndarray, high: np.ndarray, places: np.ndarray
) -> np.ndarray:
    return (
        (low < places)
        & (places < high)
        & (data.take(places, mode="clip") & 0xC0 == 0x80)
    )
