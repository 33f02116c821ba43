"""Document quality scoring based on the fraction of text in good lines.

A conditional random field (CRF) labels each line good or bad, using shape features of the line and its two neighbours.
The features are vocabulary-independent, so one model works across languages. Only documents have labels, and their
lines inherit them. If every training sequence were one document, the model would learn that labels never change, so
each sequence concatenates runs of lines from several documents.
"""

from __future__ import annotations

import string
import zlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from feedfold.llm import chain_crf
from feedfold.llm.arrays import (
    mark_run_starts,
    dictionary_encode_lines,
    dictionary_encode_words,
    to_byte_buffer,
    to_list_array,
    lengths_to_offsets,
    apply_text_udf,
    concat_ranges,
)
from feedfold.llm.tables import nest_input_columns, unnest_input_columns

_CAPITALS, _STOPS = string.ascii_uppercase, ".?"
_CHARACTER_CLASSES = (
    _CAPITALS,
    _STOPS,
    string.digits,
    ",;:",
    "!",
    "|",
    "#*$%&<>",
    "\"'()+-/=@[\\]^_`{}~",
)
_RUNS_PER_CHAIN = 2


@dataclass(frozen=True)
class LineQualityModel:
    """A trained line quality CRF. Its weights are a few dozen floats and can be stored as a plain list."""

    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_documents: int = 6000,
        lines_per_document: int = 12,
        penalty: float = 0.05,
    ) -> LineQualityModel:
        """Train on a bounded, deterministic, hash-based sample of the labelled documents.

        Labels that are null or match no document are ignored. If an id has several labels, the lowest is used.
        With no usable labels, the model predicts a probability of 0.5 for every line.

        :param labels: rows of ``doc_id`` and ``quality``, which is 1 for good and 0 for bad.
        :param max_documents: maximum number of documents to sample.
        :param lines_per_document: maximum number of lines per document, sampled as one contiguous run at any offset.
        """
        labels_by_doc = labels.filter(
            "doc_id IS NOT NULL AND quality IN (0, 1)"
        ).groupBy("doc_id")
        matched_labels = labels_by_doc.agg(F.min("quality").alias("label")).join(
            documents.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        sampled_labels = broadcast(
            matched_labels.orderBy(xxhash64("doc_id")).limit(max_documents)
        )
        run_features = apply_text_udf(
            partial(_sample_training_runs, most=lines_per_document),
            "array<array<float>>",
        )
        runs = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
        runs = runs.select(
            xxhash64("doc_id", "text").alias("draw"),
            "label",
            run_features.alias("lines"),
        )
        sample = runs.orderBy("draw").limit(max_documents).toArrow().sort_by("draw")

        lines = sample["lines"].combine_chunks()
        lengths = lines.value_lengths().to_numpy()
        n_features = extract_line_features(pa.array([""]))[2].shape[1]
        features = (
            lines.flatten()
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, n_features)
        )
        chain_lengths = np.bincount(
            np.arange(len(lengths)) // _RUNS_PER_CHAIN, lengths
        ).astype(np.int64)
        line_labels = np.repeat(sample["label"].to_numpy(), lengths).astype(np.float64)
        return cls(
            tuple(
                chain_crf.fit(
                    features, line_labels, chain_lengths, penalty, steps=80
                ).tolist()
            )
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``line_scores`` and ``score``, computed from ``text`` alone and without a shuffle.

        ``line_scores`` holds the probability that each non-blank line is good. ``score`` is their mean, weighted by
        line length, or 0 for null or blank text. Each row is scored independently and in full. Other columns pass
        through unless they share a name with an output column. Empty input returns an empty result.
        """
        scored = apply_text_udf(
            partial(_score_texts, weights=np.array(self.weights)),
            "line_scores array<double>, score double",
        )
        return unnest_input_columns(
            nest_input_columns(documents, scored=scored).select("row", "scored.*"),
            "line_scores",
            "score",
        )


def extract_line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, character length and feature vector of each non-blank line."""
    text_idx, codes, lines = dictionary_encode_lines(texts)
    shape_features = _shapes(pc.ascii_trim_whitespace(lines))[codes]
    is_first = mark_run_starts(text_idx)
    is_last = np.roll(is_first, -1)
    is_duplicate = np.ones(len(text_idx), bool)
    is_duplicate[np.unique(text_idx << 32 | codes, return_index=True)[1]] = False
    # At text boundaries, pad the missing neighbour with the line's own features.
    prev_features = np.where(
        is_first[:, None], shape_features, np.roll(shape_features, 1, axis=0)
    )
    next_features = np.where(
        is_last[:, None], shape_features, np.roll(shape_features, -1, axis=0)
    )
    features = np.column_stack(
        [
            shape_features,
            prev_features,
            next_features,
            is_first,
            is_last,
            is_first & is_last,
            is_duplicate,
            np.ones(len(text_idx)),
        ]
    )
    return text_idx, pc.utf8_length(lines).to_numpy()[codes], features


def _shapes(lines: pa.Array) -> np.ndarray:
    """Compute shape features for each trimmed line. Character ratios are square-rooted to amplify rare characters."""
    data, offsets = to_byte_buffer(lines)
    n_bytes = np.diff(offsets)
    n_classes = len(_CHARACTER_CLASSES) + 1
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES, 1):
        byte_to_class[list(characters.encode())] = class_id
    positions = np.flatnonzero(byte_to_class[data])
    flat_idx = (
        np.searchsorted(offsets, positions, side="right") - 1
    ) * n_classes + byte_to_class[data[positions]]
    class_counts = np.bincount(flat_idx, minlength=len(lines) * n_classes).reshape(
        -1, n_classes
    )[:, 1:]

    line_idx, codes, words = dictionary_encode_words(lines)
    n_words = np.bincount(line_idx, minlength=len(lines))

    def compute_word_fraction(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(lines)) / n_words

    keys = line_idx << 32 | codes
    return np.column_stack(
        [
            np.sqrt(class_counts / n_bytes[:, None]),
            np.isin(data[offsets[:-1]], list(_CAPITALS.encode())),
            np.isin(data[offsets[1:] - 1], list(_STOPS.encode())),
            np.log(n_words) / 4,
            np.log(n_bytes / n_words) / 2,
            compute_word_fraction(
                line_idx[pc.utf8_length(words).to_numpy()[codes] <= 3]
            ),
            compute_word_fraction(line_idx[~mark_run_starts(keys)]),
            1 - compute_word_fraction(pc.unique(keys).to_numpy() >> 32),
        ]
    )


def _sample_training_runs(texts: pa.Array, most: int) -> pa.ListArray:
    text_idx, _, features = extract_line_features(texts)
    line_counts = np.bincount(text_idx, minlength=len(texts))
    run_lengths = np.minimum(line_counts, most)
    hashes = np.array([zlib.crc32(text.as_buffer()) for text in texts])
    sampled = features[
        concat_ranges(
            lengths_to_offsets(line_counts)[:-1]
            + hashes % (line_counts - run_lengths + 1),
            run_lengths,
        )
    ].astype(np.float32)
    return to_list_array(
        to_list_array(sampled.ravel(), np.full(len(sampled), sampled.shape[1])),
        run_lengths,
    )


def _score_texts(texts: pa.Array, weights: np.ndarray) -> pa.StructArray:
    text_idx, line_lengths, features = extract_line_features(texts)
    line_counts = np.bincount(text_idx, minlength=len(texts))
    line_scores = chain_crf.marginals(weights, features, line_counts)
    good_chars, total_chars = (
        np.bincount(text_idx, weight, len(texts))
        for weight in (line_scores * line_lengths, line_lengths)
    )
    score = good_chars / np.maximum(total_chars, 1)
    return pa.StructArray.from_arrays(
        [to_list_array(line_scores, line_counts), score], ["line_scores", "score"]
    )
