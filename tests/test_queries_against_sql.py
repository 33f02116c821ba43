"""Tests that every query with a companion .sql file returns exactly the same rows as that SQL."""

import inspect
from pathlib import Path

import pytest

from feedfold.queries import (
    accounts,
    contacts,
    get_equivalent_sql,
    logs,
    notifications,
    objects,
)
from tests.support.results import assert_same_rows, run_sql

QUERIES = [
    query
    for module in (accounts, contacts, notifications, objects, logs)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__
    and Path(module.__file__).with_name(f"{name}.sql").exists()
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_equivalent_sql(spark, data_dir, query):
    assert_same_rows(
        query(spark, data_dir), run_sql(data_dir, get_equivalent_sql(query))
    )
