"""Spark session setup and utilities."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One service batch generates more classes than the default 100-entry cache can retain for the next batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``.

    Results do not depend on these settings, so the library also works with an externally created session.
    """
    builder = SparkSession.builder.appName("feedfold").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps as concurrent Spark jobs to use otherwise idle cores.

    Waits for all steps to finish before returning or raising.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def with_isolated_session(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return ``df`` bound to a copy of its session with ``settings`` applied, without affecting other queries."""
    spark = df.sparkSession
    view = f"feedfold_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for name, value in (
        spark.conf.getAll | dict(settings)
    ).items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(name, value)
    df.createGlobalTempView(view)
    try:
        return isolated_session.table(
            f"{isolated_session.conf.get('spark.sql.globalTempDatabase')}.{view}"
        ).select("*")
    finally:
        spark.catalog.dropGlobalTempView(view)


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings for the duration of a ``with`` block, then restore the previous values.

    The overrides are visible to other threads sharing the session, so only use settings that cannot affect results.
    """
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
