"""Shared Arrow and NumPy helpers for executor tasks: size-bounded text blocks, tokenization and ragged arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

MEGABYTE = 1 << 20


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def iter_block_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a batch into slices of whole texts, each exceeding ``max_bytes`` by at most one text."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    starts = np.flatnonzero(mark_run_starts(byte_offsets // max_bytes)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(texts)]))


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply a vectorized function to the ``text`` column block by block, replacing nulls with empty strings."""

    @arrow_udf(return_type)
    def apply_in_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(texts[block].fill_null(""))
                for block in iter_block_slices(texts, MEGABYTE)
            ]
        )

    return apply_in_blocks(col("text").cast("string"))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy binary array of the bytes of ``values`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def dictionary_encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts on ASCII whitespace. Return each word's text index and code, and the dictionary of words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    return _dictionary_encode(word_lists, words, pc.binary_length(words).to_numpy() > 0)


def dictionary_encode_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Like :func:`dictionary_encode_words`, but for non-blank lines."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    return _dictionary_encode(
        line_lists,
        lines,
        pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0,
    )


def _dictionary_encode(
    lists: pa.ListArray, values: pa.Array, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    encoded = values.filter(mask).dictionary_encode()
    return (
        pc.list_parent_indices(lists).to_numpy()[mask],
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )
