"""Build multi-string Burrows-Wheeler transforms (BWTs) per shard and merge them across shards.

A BWT has one row per suffix, in sorted order, and stores only the byte preceding each suffix. Every string
ends in a unique terminator that sorts before all bytes, so matches never cross a string boundary, and
row ``i`` is the empty suffix of string ``i``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from feedfold.llm.arrays import mark_run_starts, lengths_to_offsets, concat_ranges

_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7


class ShardBWT(NamedTuple):
    """The BWT of a single shard."""

    symbols: np.ndarray
    heads: np.ndarray
    """Rows whose suffix is an entire string. They have no preceding byte, so their symbols are undefined."""


class MergedSuffixes(NamedTuple):
    """The suffixes of all shards in merged sort order."""

    string: np.ndarray
    """The index of the string that each suffix belongs to, numbered consecutively across shards."""
    length: np.ndarray
    common: np.ndarray
    """The longest common prefix (LCP) length of each suffix and its predecessor, capped at the merge depth."""


def transform(data: np.ndarray, offsets: np.ndarray) -> ShardBWT:
    """Build the BWT of the strings ``data[offsets[i]:offsets[i + 1]]``."""
    text = np.insert(data.astype(np.int16) + 1, offsets[1:], 0)
    prev_symbols = text[_build_suffix_array(text) - 1]
    return ShardBWT(
        (prev_symbols - 1).astype(np.uint8), np.flatnonzero(prev_symbols == 0)
    )


def merge(shards: Sequence[ShardBWT], depth: int) -> MergedSuffixes:
    """Sort the suffixes of all shards by their first ``depth`` bytes, using only the BWTs."""
    symbols = np.concatenate([shard.symbols for shard in shards])
    offsets = lengths_to_offsets([len(shard.symbols) for shard in shards])
    lf_mapping = np.concatenate(
        [_last_to_first(shard, offset) for shard, offset in zip(shards, offsets)]
    )
    terminator_rows = np.concatenate(
        [offset + np.arange(len(shard.heads)) for shard, offset in zip(shards, offsets)]
    )
    interleave, lcp = _refine_interleave(symbols, lf_mapping, terminator_rows, depth)
    string_ids, lengths = _locate_suffixes(lf_mapping, terminator_rows)
    return MergedSuffixes(string_ids[interleave], lengths[interleave], lcp)


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the tied suffixes in each pass."""
    positions = np.arange(len(text))
    ends = np.flatnonzero(text == 0)
    string_end = np.repeat(ends, np.diff(ends, prepend=-1))
    keys = np.zeros(len(text), np.int64)
    for step in range(_SYMBOLS_PER_KEY):
        keys = keys << _SYMBOL_BITS | text[np.minimum(positions + step, string_end)]
    keys[ends] = np.arange(-len(ends), 0)

    suffix_array = np.empty_like(positions)
    rank = np.empty_like(positions)
    suffixes = positions
    depth = _SYMBOLS_PER_KEY
    while len(positions):
        order = np.argsort(keys)
        suffixes = suffixes[order]
        is_start = mark_run_starts(keys[order])
        suffix_array[positions], rank[suffixes] = suffixes, np.maximum.accumulate(
            positions * is_start
        )
        tied = np.flatnonzero(~(is_start & np.append(is_start[1:], True)))
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = (
            rank[suffixes] * len(text)
            + rank[np.minimum(suffixes + depth, string_end[suffixes])]
        )
        depth *= 2
    return suffix_array


def _last_to_first(shard: ShardBWT, offset: int) -> np.ndarray:
    """Return the LF mapping: for each row, the row of the suffix that is one byte longer, or -1 if there is none."""
    rows = np.delete(np.arange(len(shard.symbols)), shard.heads)
    lf_mapping = np.full(len(shard.symbols), -1)
    lf_mapping[rows[np.argsort(shard.symbols[rows], kind="stable")]] = (
        offset + len(shard.heads) + np.arange(len(rows))
    )
    return lf_mapping


def _refine_interleave(
    symbols: np.ndarray, lf_mapping: np.ndarray, terminator_rows: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the interleave (the row at each position of the merged order) and the LCP array.

    If the interleave is correct for the first h bytes, a stable sort of its rows by symbol makes it correct for
    h + 1 (Holt and McMillan, "Merging of multi-string BWTs with applications", 2014). Rows that are still tied
    form a block, and the pass that first separates two adjacent rows determines their LCP (Egidi and Manzini,
    "Lightweight BWT and LCP merging via the Gap algorithm", 2017). Only a block that has just split can split
    another, so each pass skips all other blocks.
    """
    rows = np.flatnonzero(lf_mapping >= 0)
    rows = rows[np.argsort(symbols[rows], kind="stable")]
    interleave = np.concatenate([terminator_rows, lf_mapping[rows]])
    is_start = np.concatenate(
        [np.ones(len(terminator_rows), bool), mark_run_starts(symbols[rows])]
    )
    lcp = np.where(is_start, 0, depth)
    rows = interleave.copy()
    block = np.maximum.accumulate(np.arange(len(symbols), dtype=np.int32) * is_start)
    block_by_row = np.empty_like(block)
    block_by_row[rows] = block

    for prefix_len in range(1, depth):
        next_rows = lf_mapping.take(rows)
        order = np.argsort(symbols.take(rows), kind="stable")
        order = order.compress((next_rows >= 0).take(order))
        if not len(order):
            break
        rows = next_rows.take(order)
        old_block = block_by_row.take(rows)

        # A block's ID is its start position. Rows stay together if they were mapped from the same block.
        starts = np.flatnonzero(
            mark_run_starts(old_block) | mark_run_starts(block.take(order))
        )
        sizes = np.diff(starts, append=len(rows))
        is_start = mark_run_starts(old_block.take(starts))
        new_block = (
            old_block.take(starts) + starts - np.maximum.accumulate(starts * is_start)
        )
        lcp[new_block.compress(~is_start)] = prefix_len

        has_split = ~(is_start & np.append(is_start[1:], True))
        rows = rows.compress(np.repeat(has_split, sizes))
        new_block = new_block.compress(has_split)
        sizes = sizes.compress(has_split)
        block = np.repeat(new_block.astype(np.int32), sizes)
        interleave[concat_ranges(new_block, sizes)], block_by_row[rows] = rows, block
    return interleave, lcp


def _locate_suffixes(
    lf_mapping: np.ndarray, terminator_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's string index and suffix length, by traversing all strings backwards at once."""
    string_ids = np.empty(len(lf_mapping), np.int32)
    lengths = np.empty(len(lf_mapping), np.int32)
    rows = terminator_rows
    active_ids = np.arange(len(terminator_rows))
    suffix_len = 0
    while len(rows):
        string_ids[rows], lengths[rows] = active_ids, suffix_len
        rows = lf_mapping[rows]
        rows, active_ids, suffix_len = (
            rows[rows >= 0],
            active_ids[rows >= 0],
            suffix_len + 1,
        )
    return string_ids, lengths
