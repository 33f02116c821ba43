"""Predict which feed a file belongs to from its content alone."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    col,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    transform,
)

from feedfold.feeds import MAX_FEEDS
from feedfold.functions.text import ascii_lower, text_shape

_NUM_FEATURES = 2**14


def content_terms(text: Column) -> Column:
    """Extract a file's feature terms: the words and delimiters in its first line, and the shapes of all its fields.

    The file is not parsed, since its CSV dialect depends on the feed being predicted and it may be malformed.
    """
    first_line = ascii_lower(regexp_extract(text, r"[^\r\n]+", 0))
    header_tokens = regexp_extract_all(first_line, lit(r"\p{L}+|[,;\t|]"), 0)
    shapes = array_distinct(
        regexp_extract_all(text_shape(text), lit(r"""[^\s,;|"']+"""), 0)
    )
    return concat(
        transform(header_tokens, lambda token: concat(lit("header "), token)), shapes
    )


@dataclass(frozen=True)
class FeedSuggester:
    """Naive Bayes classifier over :func:`content_terms`. Model size depends only on the number of feeds."""

    classifier: NaiveBayesModel
    priorities: list[int]

    @classmethod
    def fit(cls, uploads: DataFrame) -> FeedSuggester | None:
        """Train on rows with ``terms`` and their feed's ``priority``. Return None if the input is empty."""
        priorities = sorted(
            row.priority
            for row in uploads.select("priority").distinct().take(MAX_FEEDS + 1)
        )
        if len(priorities) > MAX_FEEDS:
            raise ValueError(f"the model tells at most {MAX_FEEDS} feeds apart")
        if not priorities:
            return None
        label = array_position(_as_array(priorities), col("priority")) - 1
        return cls(
            NaiveBayes(smoothing=0.01).fit(
                _with_features(uploads).withColumn("label", label)
            ),
            priorities,
        )

    def suggest(self, uploads: DataFrame) -> DataFrame:
        """Add ``suggested_priority`` and ``confidence`` to rows with ``terms``."""
        return self.classifier.transform(_with_features(uploads)).select(
            *uploads.columns,
            get(_as_array(self.priorities), col("prediction").cast("int")).alias(
                "suggested_priority"
            ),
            array_max(vector_to_array(col("probability"))).alias("confidence"),
        )


def _as_array(priorities: list[int]) -> Column:
    return lit(priorities).cast("array<bigint>")


def _with_features(uploads: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    ).transform(uploads)
