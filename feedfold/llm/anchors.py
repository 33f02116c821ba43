"""Split texts into fragments so that identical windows always fall into fragments with the same key.

A *window* is a substring of ``width`` bytes within one text. Its *anchor*, or minimizer, is the substring of a third
of that width with the smallest hash (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). The anchor depends only on
the window, so identical windows have the same anchor at the same offset. Consecutive windows usually share an
anchor, and together they form one *fragment*. A fragment with a unique anchor contains no duplicate windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    substring,
    when,
    xxhash64,
)

from feedfold.llm.arrays import (
    MEGABYTE,
    iter_block_slices,
    to_binary_array,
    mark_run_starts,
    to_byte_buffer,
)
from feedfold.llm.tables import bucket_count

_BLOCK_BYTES = 8 * MEGABYTE
_WINDOWS_PER_BATCH = 1 << 16
_POSITION_MASK = (1 << 24) - 1
_MULTIPLIER = 0x9E3779B97F4A7C15

# Occurrence status of a fragment's anchor within its own block of texts.
_ALONE, _FIRST_OF_SEVERAL, _LATER, _PERIODIC = range(4)

_FRAGMENT_DTYPE = np.dtype(
    {
        "names": [
            "doc_id",
            "digest",
            "start",
            "end",
            "anchor",
            "lead",
            "seen",
            "lacks_id",
        ],
        "formats": ["<i8", "<i8", "<i4", "<i4", "<i8", "<i4", "i1", "?"],
    }
)


def find_candidate_fragments(texts: DataFrame, width: int) -> DataFrame:
    """Find every fragment that may contain a duplicate window, without shuffling any text.

    Periodic text like ``ha ha ha`` would produce one fragment per period. From the second period on, it is
    collapsed into one row with a null anchor instead, and every window in such a row is a duplicate.

    There is a fragment for every few words, and most are unique. To avoid shuffling a row per fragment, each
    block of texts packs its fragments into one row per anchor bucket.

    :param texts: DataFrame with columns ``doc_id``, ``digest`` and ``text``.
    :return: ``doc_id``, ``digest``, the byte offsets ``start`` and ``end``, the hash ``anchor``, and ``lead``,
        the anchor's offset in the fragment.
    """
    partition_fn = partial(
        _partition_fragments, width=width, buckets=bucket_count(texts)
    )
    bucketed_df = texts.mapInArrow(partition_fn, "bucket long, fragments binary")
    schema = "doc_id long, digest long, start int, end int, anchor long, lead int"
    return bucketed_df.groupBy("bucket").applyInArrow(
        _find_candidates_in_bucket, schema
    )


def count_anchor_positions(width: int) -> int:
    """Return the number of possible anchor positions in a window, which is also the maximum windows per fragment."""
    return width - max(1, width // 3) + 1


def hash_anchor_context(width: int) -> list[Column]:
    """Hash the ``text`` immediately before and after a fragment's anchor. A side that is too short yields null.

    Every window fully contains at least one of the two contexts, so fragments that match on neither share no window.
    """
    num_positions = count_anchor_positions(width)
    context_len = num_positions // 2
    size = col("end") - col("start")
    return [
        when(
            (offset >= 0) & (offset + context_len <= size),
            xxhash64(substring("text", offset + 1, context_len)),
        )
        for offset in (
            col("lead") - context_len,
            col("lead") + width - num_positions + 1,
        )
    ]


def split_fragments(fragments: DataFrame, width: int, max_windows: int) -> DataFrame:
    """Split fragments and their ``text`` into pieces of at most ``max_windows`` windows, with longer, rarer anchors.

    Split points are relative to the original anchor, so identical windows still share a key. The new anchor is the
    overlap of all windows between two split points; when ``max_windows`` is 1, that is the window itself.
    """
    cells = expr(
        f"sequence(int((lead - (end - start - {width})) div {max_windows}), int(lead div {max_windows}))"
    )
    anchor_start = col("lead") - col("cell") * max_windows
    offset = greatest(anchor_start - max_windows + 1, lit(0))
    size = least(anchor_start + width, col("end") - col("start")) - offset
    return fragments.withColumn("cell", explode(cells)).select(
        "doc_id",
        "digest",
        (col("start") + offset).alias("start"),
        (col("start") + offset + size).alias("end"),
        xxhash64(
            "anchor",
            "cell",
            substring("text", anchor_start + 1, width - max_windows + 1),
        ).alias("anchor"),
        (anchor_start - offset).alias("lead"),
        substring("text", offset + 1, size).alias("text"),
    )


def _partition_fragments(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch[block]
        for batch in batches
        for block in iter_block_slices(batch["text"], _BLOCK_BYTES)
    ):
        data, offsets = to_byte_buffer(texts["text"])
        if np.diff(offsets).max() < width:
            continue
        chunk_starts = range(0, len(data) - width + 1, _WINDOWS_PER_BATCH)
        spans = [
            _collapse_periodic_fragments(
                data, offsets, *_find_fragment_spans(data, offsets, low, width)
            )
            for low in chunk_starts
        ]
        start, end, anchor_pos, anchor, is_periodic = map(np.concatenate, zip(*spans))

        non_periodic_idx = np.flatnonzero(~is_periodic)
        _, first_idx, counts = np.unique(
            anchor[non_periodic_idx], return_index=True, return_counts=True
        )
        status = np.where(is_periodic, _PERIODIC, _LATER)
        status[non_periodic_idx[first_idx]] = np.where(
            counts > 1, _FIRST_OF_SEVERAL, _ALONE
        )
        doc_idx = np.searchsorted(offsets, start, side="right") - 1
        doc_ids = texts["doc_id"].take(doc_idx)
        doc_start = offsets[doc_idx]
        doc_key = doc_ids.fill_null(0).to_numpy(), texts["digest"].to_numpy()[doc_idx]
        is_null_id = doc_ids.is_null().to_numpy(zero_copy_only=False)
        fields = [
            *doc_key,
            start - doc_start,
            end - doc_start,
            anchor,
            anchor_pos - start,
            status,
            is_null_id,
        ]

        # Only an anchor's first fragment in each block must be bucketed by anchor; spread the rest to avoid skew.
        key = np.where(
            status < _LATER, anchor, np.arange(len(anchor)) ^ doc_key[0] ^ doc_key[1]
        )
        bucket = (key.view(np.uint64) * np.uint64(_MULTIPLIER) >> np.uint64(32)).view(
            np.int64
        ) % buckets
        order = np.argsort(bucket)
        bucket_starts = np.flatnonzero(mark_run_starts(bucket[order]))
        packed = to_binary_array(
            np.rec.fromarrays(fields, _FRAGMENT_DTYPE).take(order),
            np.append(bucket_starts, len(order)),
        )
        yield pa.record_batch(
            {
                "bucket": bucket[order[bucket_starts]],
                "fragments": packed.cast(pa.binary()),
            }
        )


def _find_candidates_in_bucket(bucket: pa.Table) -> pa.Table:
    fragments = to_byte_buffer(bucket["fragments"].combine_chunks())[0].view(
        _FRAGMENT_DTYPE
    )
    codes = pa.array(fragments["anchor"].copy()).dictionary_encode().indices.to_numpy()
    candidates = fragments.compress(
        (np.bincount(codes)[codes] > 1) | (fragments["seen"] != _ALONE)
    )
    null_masks = {
        "doc_id": candidates["lacks_id"].copy(),
        "anchor": candidates["seen"] == _PERIODIC,
    }
    return pa.table(
        {
            name: pa.array(candidates[name].copy(), mask=null_masks.get(name))
            for name in _FRAGMENT_DTYPE.names[:-2]
        }
    )


def _find_fragment_spans(
    data: np.ndarray, offsets: np.ndarray, low: int, width: int
) -> tuple[np.ndarray, ...]:
    """Return the start, end, anchor position and anchor hash of each fragment in the chunk of windows at ``low``."""
    high = min(low + _WINDOWS_PER_BATCH, len(data) - width + 1)
    num_positions = count_anchor_positions(width)
    hashes = _sliding_reduce(
        data[low : high + width - 1] * np.uint64(_MULTIPLIER),
        width - num_positions + 1,
        lambda left, right, step: left * np.uint64(pow(_MULTIPLIER, step, 1 << 64))
        + right,
    ).view(np.int64)
    packed = hashes & ~_POSITION_MASK | np.arange(len(hashes))
    anchor_pos = (
        _sliding_reduce(
            packed, num_positions, lambda left, right, _: np.minimum(left, right)
        )
        & _POSITION_MASK
    )
    text_end = np.repeat(offsets[1:], np.diff(np.clip(offsets, low, high)))
    anchor_pos[np.arange(low + width, high + width) > text_end] = -1

    first = np.flatnonzero(mark_run_starts(anchor_pos))
    last = np.append(first[1:], len(anchor_pos)) - 1
    in_bounds = anchor_pos[first] >= 0
    first, last = first[in_bounds], last[in_bounds]
    return (
        low + first,
        low + last + width,
        low + anchor_pos[first],
        hashes[anchor_pos[first]],
    )


def _sliding_reduce(
    values: np.ndarray,
    span: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``span`` values, in a logarithmic number of passes."""
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        values = combine(values[:-step], values[step:], step)
        covered = covered + step
    return values


def _collapse_periodic_fragments(
    data: np.ndarray,
    offsets: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    anchor_pos: np.ndarray,
    anchor: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Flag fragments that repeat the bytes one anchor earlier as periodic, and merge each run of them into one."""
    prev_start = start - np.diff(anchor_pos, prepend=0)
    text_start = offsets[np.searchsorted(offsets, start, side="right") - 1]
    is_periodic = (
        ~mark_run_starts(anchor)
        & ~mark_run_starts(text_start)
        & (prev_start >= text_start)
    )
    view = memoryview(data)
    candidates = zip(
        *(column[is_periodic].tolist() for column in (start, end, prev_start))
    )
    is_periodic[is_periodic] = [
        bytes(view[low:high]) == bytes(view[prev : prev + high - low])
        for low, high, prev in candidates
    ]
    is_start = ~is_periodic | mark_run_starts(is_periodic)
    return (
        start[is_start],
        end[np.roll(is_start, -1)],
        anchor_pos[is_start],
        anchor[is_start],
        is_periodic[is_start],
    )
