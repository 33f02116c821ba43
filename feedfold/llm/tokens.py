"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from feedfold.llm.arrays import (
    MEGABYTE,
    iter_block_slices,
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
)

_BLOCK_BYTES = 7 * MEGABYTE
_WORD_CACHE_BYTES = 16 * MEGABYTE
_BYTES_PER_CALL = 1 << 16
_WORDS_PER_STRING = 100


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: Path | str,
    max_tokens: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id``, and split into chunks of at most ``max_tokens``, with no shuffle.

    Every chunk of a document except the first is full. A null or empty text yields a single one-token chunk, and
    duplicate rows yield duplicate chunks. Input columns other than ``doc_id`` are dropped.

    :param tokenizer_path: a ``tokenizers`` library file. It only needs to exist on the driver.
    :return: one row per chunk, with ``doc_id``; ``piece``, the zero-based chunk index; ``start``, the token offset
        in the document; ``length``; and ``ids``, as little-endian unsigned 32-bit integers.
    """
    tokenizer_json = Path(tokenizer_path).read_bytes()
    token_bytes = _bytes_per_token(json.loads(tokenizer_json))
    compressed_json = zlib.compress(tokenizer_json, 1)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for sub_batch in (
            batch[block]
            for batch in batches
            for block in iter_block_slices(batch["text"], _BLOCK_BYTES)
        ):
            encode = encode or _build_encoder(
                zlib.decompress(compressed_json), token_bytes
            )
            ids, offsets = encode(sub_batch["text"])
            yield _pieces(
                sub_batch["doc_id"],
                np.insert(ids, offsets[1:], eos_token_id),
                np.diff(offsets) + 1,
                max_tokens,
            )

    texts = documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("binary").alias("text"),
    )
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _build_encoder(
    tokenizer_json: bytes, token_bytes: np.ndarray | None
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    model = Tokenizer.from_buffer(tokenizer_json)
    model.no_truncation()
    model.no_padding()
    return (
        partial(_encode_full_texts, model)
        if token_bytes is None
        else _CachingWordEncoder(model, token_bytes).encode
    )


def _bytes_per_token(config: dict) -> np.ndarray | None:
    """Return the byte length of each token by id, or None if this is not a plain byte-level tokenizer.

    Such a tokenizer covers every byte exactly once, and never merges across a boundary from :func:`_mark_word_ends`.
    """
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_plain_byte_level = (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and "merges" in model
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and all(
            token["content"].split() == [token["content"]]
            and not (token["lstrip"] or token["rstrip"])
            for token in added_tokens
        )
    )
    if not is_plain_byte_level:
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array(
        [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)], np.uint16
    )


def _encode_full_texts(
    model: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts, and the offsets that separate them."""
    ids, counts = [np.empty(0, "<u4")], []
    for block in iter_block_slices(texts, _BYTES_PER_CALL):
        text_batch = [
            (text or b"").decode(errors="replace") for text in texts[block].to_pylist()
        ]
        encoded = [
            encoding.ids
            for encoding in model.encode_batch_fast(
                text_batch, add_special_tokens=False
            )
        ]
        ids.append(np.fromiter(chain.from_iterable(encoded), "<u4"))
        counts.extend(map(len, encoded))
    return np.concatenate(ids), lengths_to_offsets(counts)


class _CachingWordEncoder:
    """A much faster equivalent of :func:`_encode_full_texts` that caches the token ids of words seen in a task."""

    def __init__(self, model: Tokenizer, token_bytes: np.ndarray) -> None:
        self._model = model
        self._token_bytes = token_bytes
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_byte_buffer(texts)
        is_boundary = _mark_word_ends(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        num_cached = len(self._words) if self._words.nbytes <= _WORD_CACHE_BYTES else 0
        dict_encoded = pa.concat_arrays(
            [self._words[:num_cached], to_binary_array(data, word_offsets)]
        ).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids[:num_cached], self._encode_each(self._words[num_cached:])]
        )
        ids_per_word = self._ids.take(dict_encoded.indices[num_cached:])
        return (
            ids_per_word.flatten().to_numpy(),
            ids_per_word.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )

    def _encode_each(self, words: pa.Array) -> pa.LargeListArray:
        """Concatenate words where their boundaries are preserved, tokenize, and split the ids per word by byte offset."""
        data, offsets = to_byte_buffer(words)
        needs_split = ~_mark_word_ends(data)[offsets]
        needs_split[::_WORDS_PER_STRING] = True
        ids, _ = _encode_full_texts(
            self._model, to_binary_array(data, offsets[needs_split])
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids
        )


def _mark_word_ends(data: np.ndarray) -> np.ndarray:
    """Mark boundaries that no token spans: whitespace after non-whitespace, and a comma or period after a letter."""
    is_boundary = np.zeros(len(data) + 1, bool)
    prev_byte = data[:-1]
    next_byte = data[1:]
    is_word_end = is_boundary[1:-1]
    is_word_end |= ((next_byte == ord(" ")) | (next_byte == ord("\n"))) & (
        prev_byte > ord(" ")
    )
    # All non-ASCII whitespace starts with one of these UTF-8 lead bytes.
    is_word_end[1:] &= data[:-2] != 0xC2
    is_word_end[2:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_word_end |= (
        ((next_byte == ord(",")) | (next_byte == ord(".")))
        & (prev_byte >= ord("a"))
        & (prev_byte <= ord("z"))
    )
    return is_boundary


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    chunk_counts = -(-sizes // max_tokens)
    doc_idx = np.repeat(np.arange(len(sizes)), chunk_counts)
    chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    end = sizes[doc_idx] - (chunk_counts[doc_idx] - 1 - chunk_idx) * max_tokens
    start = np.maximum(end - max_tokens, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": to_binary_array(ids, lengths_to_offsets(end - start)).cast(
                pa.binary()
            ),
        }
    )
