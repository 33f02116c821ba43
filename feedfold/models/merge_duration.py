"""Linear model of merge duration: a fixed cost plus per-byte costs for the upload and the master."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from feedfold.functions.clock import seconds_between
from feedfold.sources.worker_logs import parse_merge_attempts
from feedfold.status import SUCCESS

SIZE_COLUMNS = ("stg_file_size", "mstr_prev_file_size")


def get_merge_durations(logs: DataFrame) -> DataFrame:
    """Return successful merge attempts with known file sizes, adding their duration as ``actual_seconds``."""
    successes = (
        parse_merge_attempts(logs, *SIZE_COLUMNS)
        .filter(col("status") == SUCCESS)
        .dropna(subset=list(SIZE_COLUMNS))
    )
    return successes.withColumn(
        "actual_seconds", seconds_between("started_at", "finished_at")
    )


@dataclass(frozen=True)
class DurationModel:
    """Fitted intercept and per-byte coefficients, in seconds."""

    fixed: float
    per_upload_byte: float
    per_master_byte: float

    @classmethod
    def fit(cls, merges: DataFrame) -> DurationModel | None:
        """Fit the model to the output of :func:`get_merge_durations` in one pass, or return None if it is empty.

        Long merges have higher variance than short ones, so each is weighted by the inverse of its duration.
        This also keeps a stalled merge from dominating the fit.
        """
        if merges.isEmpty():
            return None
        weighted = merges.withColumn(
            "weight", 1 / greatest(F.abs("actual_seconds"), lit(0.1))
        )
        training_data = VectorAssembler(
            inputCols=list(SIZE_COLUMNS), outputCol="features"
        ).transform(weighted)
        estimator = LinearRegression(
            labelCol="actual_seconds",
            weightCol="weight",
            solver="normal",
            regParam=1e-6,
        )
        model = estimator.fit(training_data)
        return cls(model.intercept, *map(float, model.coefficients))

    def predicted_seconds(self) -> Column:
        """Predict merge duration in seconds from the upload and master sizes, rounded to the millisecond."""
        upload_bytes, master_bytes = map(col, SIZE_COLUMNS)
        seconds = (
            self.fixed
            + upload_bytes * self.per_upload_byte
            + master_bytes * self.per_master_byte
        )
        return F.round(greatest(seconds, lit(0.0)), 3)
