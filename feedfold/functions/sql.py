"""Helpers for building Spark SQL expression strings.

The CSV expressions are deeply nested and use many lambdas. They are easier to read as SQL, and Spark parses
each in a single JVM call, whereas building one from ``Column`` objects takes thousands.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import col

Sql = str
"""A Spark SQL expression string, for use with ``selectExpr``, ``where`` or ``functions.expr``."""


def literal(*values: str) -> Sql:
    """Format strings as escaped, comma-separated SQL string literals."""
    escaped = (
        re.sub(r"['\\$\x00-\x1f]", lambda match: f"\\u{ord(match[0]):04x}", value)
        for value in values
    )
    return ", ".join(f"'{value}'" for value in escaped)


def identifier(name: str) -> Sql:
    """Quote a column name, which may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains special characters."""
    return col(identifier(name))


def total(expr: Sql, where: Sql = "true") -> Sql:
    """Sum ``expr`` over the rows matching ``where``, returning 0 instead of null if there are no values."""
    return f"coalesce(sum({expr}) FILTER (WHERE {where}), 0)"
