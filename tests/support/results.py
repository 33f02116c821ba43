"""Helpers for reading tables and comparing results regardless of row order."""

import io
import math
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_df(spark, schema_ddl, rows):
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def evaluate(spark, expression, texts):
    """Evaluate an expression with each input as the ``text`` column and return the results in input order."""
    input_df = make_df(spark, "place int, text string", enumerate(texts)).repartition(2)
    result_df = input_df.withColumn(
        "value", expr(expression) if isinstance(expression, str) else expression
    )
    return [row.value for row in result_df.orderBy("place").collect()]


def get_physical_plan(df):
    """Return the physical plan as text."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def load(data_dir, table_name):
    """Return a table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Run DuckDB SQL over the Parquet tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(actual, expected):
    """Compare DataFrames, Arrow tables or lists of tuples as multisets of rows."""
    if isinstance(actual, DataFrame) and isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names
    actual_rows = _to_multiset(actual)
    expected_rows = _to_multiset(expected)
    unexpected = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    assert not (unexpected or missing), (
        f"{len(unexpected)} unexpected rows, such as {sorted(unexpected, key=repr)[:3]}; "
        f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:3]}"
    )


def _to_multiset(rows):
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    return Counter(map(_normalize_value, rows))


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return "not a number" if isinstance(value, float) and math.isnan(value) else value
