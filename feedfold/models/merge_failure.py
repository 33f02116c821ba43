"""Predict an upload's failure probability from its bucket and object key, without reading the file."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    lit,
    regexp_extract_all,
)

from feedfold.functions.text import mask_digit_runs
from feedfold.sources.worker_logs import parse_merge_attempts
from feedfold.status import SUCCESS
from feedfold.workspace import checkpoint_rows

# Feature hashing keeps the model size fixed regardless of the number of buckets and object keys.
_NUM_FEATURES = 2**13


def get_finished_attempts(logs: DataFrame) -> DataFrame:
    """Return merge attempts that were neither skipped nor interrupted, with a ``has_failed`` flag."""
    return (
        parse_merge_attempts(logs)
        .filter("status != ''")
        .withColumn("has_failed", col("status") != SUCCESS)
    )


@dataclass(frozen=True)
class FailureModel:
    """Logistic regression on the bucket name and the object key's words, symbols and digit-masked pattern."""

    regression: LogisticRegressionModel

    @classmethod
    def fit(cls, attempts: DataFrame) -> FailureModel | None:
        """Fit the model to the output of :func:`get_finished_attempts`, or return None if it is empty.

        Attempts that differ only in the digits of their object keys are aggregated into one weighted example,
        so training iterates over far fewer rows than the logs contain.
        """
        group_columns = [
            "bucket_name",
            mask_digit_runs(col("object_key")).alias("object_key"),
            col("has_failed").cast("double").alias("label"),
        ]
        training_data = checkpoint_rows(
            attempts.groupBy(*group_columns).agg(count("*").alias("weight"))
        )
        if training_data.isEmpty():
            return None
        estimator = LogisticRegression(
            weightCol="weight",
            family="binomial",
            regParam=1e-3,
            standardization=False,
            maxIter=20,
            tol=1e-4,
        )
        return cls(
            _without_summary(
                estimator.fit(_with_features(training_data)), attempts.sparkSession
            )
        )

    def score(self, uploads: DataFrame) -> DataFrame:
        """Add ``failure_risk``, between 0 and 1, to rows with a ``bucket_name`` and an ``object_key``."""
        scored = self.regression.transform(_with_features(uploads))
        # Round for reproducibility: the last digits depend on floating-point summation order during training.
        risk = F.round(vector_to_array(col("probability"))[1], 6)
        return scored.select(*uploads.columns, risk.alias("failure_risk"))


def _without_summary(
    model: LogisticRegressionModel, spark: SparkSession
) -> LogisticRegressionModel:
    """Drop the training summary. It references the session, which is not serializable after observing a metric."""
    model._java_obj.setSummary(spark._jvm.scala.Option.empty())
    return model


def _with_features(uploads: DataFrame) -> DataFrame:
    key_pattern = mask_digit_runs(col("object_key"))
    terms = {
        "name_terms": array_append(
            regexp_extract_all(key_pattern, lit(r"\p{L}+|[^\p{L}*]"), 0), key_pattern
        ),
        "bucket_terms": array("bucket_name"),
    }
    df = uploads.withColumns(terms)
    for name in terms:
        df = HashingTF(
            inputCol=name,
            outputCol=f"{name}_vector",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ).transform(df)
    return VectorAssembler(
        inputCols=[f"{name}_vector" for name in terms], outputCol="features"
    ).transform(df)
