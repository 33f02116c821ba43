"""Predefined jobs over a directory of input tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that publish output write to a new directory under ``spark.checkpoint.dir``. To choose the output path,
use the underlying class or function directly.

Jobs that can be expressed in SQL have a ``.sql`` file of the same name in their package, in DuckDB's dialect.
The tests use it as an independent reference implementation.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)/(\w+)\}\}")


def get_equivalent_sql(query: Query) -> str:
    """Return the SQL equivalent of ``query``, expanding each ``{{subpackage/name}}`` include into a subquery."""
    return _read_sql(query.__module__.rpartition(".")[2], query.__name__)


def _read_sql(subpackage: str, name: str) -> str:
    sql = (resources.files(__name__) / subpackage / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{_read_sql(*match.groups())})", sql)
