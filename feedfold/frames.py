"""Small DataFrame helpers that the rest of the library builds on."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, inline, lit, struct
from pyspark.sql.types import StructType

from feedfold.functions.sql import Sql, identifier
from feedfold.workspace import checkpoint_rows

BROADCAST_BYTES = 64 * 1024 * 1024
# Conservative (high) estimate of a row's size in a join hash table.
_HASH_TABLE_ROW_BYTES_SQL = "octet_length(to_json(struct(*))) + 64"
_BYTES_PER_SHUFFLED_ROW = 512


def with_columns(rows: DataFrame, /, **columns: Column | Sql) -> DataFrame:
    """Add or replace the named columns."""
    return rows.withColumns({name: _as_column(expr) for name, expr in columns.items()})


def with_constants(rows: DataFrame, /, **values: object) -> DataFrame:
    """Add or replace columns with literal values."""
    return rows.withColumns({name: lit(value) for name, value in values.items()})


def with_columns_evaluated_once(
    rows: DataFrame, /, **columns: Column | Sql
) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    With ``withColumn``, Spark inlines the expression into every pushed-down filter and into lambdas,
    where it runs once per array element. Wrapping it in a generator acts as an optimisation barrier.
    """
    return rows.select("*", inline(array(struct(*_alias_columns(columns)))))


def aggregate_by(
    rows: DataFrame, group_cols: Sequence[str], /, **aggregates: Column | Sql
) -> DataFrame:
    """Compute the named aggregates grouped by ``group_cols``, or over all rows if it is empty."""
    return rows.groupBy(*map(identifier, group_cols)).agg(*_alias_columns(aggregates))


def stack(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared ``keys`` using null-safe equality, keeping the left side's key columns."""
    key_aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    join_condition = " AND ".join(
        f"{identifier(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    ).drop(*key_aliases.values())


def estimate_hash_table_bytes(rows: DataFrame) -> int:
    """Estimate the size in bytes of a join hash table built from ``rows``, erring on the high side."""
    return rows.selectExpr(f"sum({_HASH_TABLE_ROW_BYTES_SQL})").first()[0] or 0


def checkpoint_and_sum(rows: DataFrame, expr: Sql = "1") -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and sum ``expr`` in the same pass. The default expression counts rows."""
    observation = Observation()
    observed_df = rows.selectExpr("*", f"{expr} AS _summed").observe(
        observation, F.expr("sum(_summed) AS total")
    )
    return (
        checkpoint_rows(observed_df.drop("_summed")),
        observation.get.get("total") or 0,
    )


def checkpoint_for_join(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Checkpoint one side of a join and also return whether it is small enough to broadcast."""
    rows, size_bytes = checkpoint_and_sum(rows, _HASH_TABLE_ROW_BYTES_SQL)
    return rows, size_bytes <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint one side of a join and add a broadcast hint if its estimated size is small enough.

    Without the hint, Spark only discovers that a derived side is small after shuffling the other side. A side
    too large to broadcast uses a shuffle join but still needs the checkpoint: adaptive query execution does
    not split skewed join keys if one side comes directly from an aggregation on those keys.
    """
    rows, is_small = checkpoint_for_join(rows)
    return broadcast(rows) if is_small else rows


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimiser knows is empty, so operations on it are pruned from the plan."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_single_row_df(
    spark: SparkSession, schema: str, /, **values: object
) -> DataFrame:
    """Return a single-row DataFrame, filling unspecified columns with null."""
    return conform_to_schema(
        with_constants(spark.range(1, numPartitions=1).drop("id"), **values), schema
    )


def conform_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Select and cast exactly the columns of ``schema``, filling those missing from ``rows`` with null."""
    input_cols = rows.columns
    types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    return rows.selectExpr(
        *[
            f"CAST({name if name in input_cols else 'NULL'} AS {types[name]}) {name}"
            for name in types
        ]
    )


def with_fixed_splits(scan: DataFrame) -> DataFrame:
    """Pin a file scan's input splits across passes. Spark would otherwise resize them as the executor count changes."""
    spark = scan.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(scan._jdf.rdd(), scan._jdf.schema()), spark
    )


def partition_count(scan: DataFrame) -> int:
    """Return the number of partitions in a file scan or checkpoint without reading any data."""
    return scan.rdd.getNumPartitions()


def rows_per_task(spark: SparkSession, count: int) -> int:
    """Return ``count`` divided by the shuffle partition count, or the rows per advisory-sized partition if larger."""
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    advisory_rows = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            advisory_size
        )
        // _BYTES_PER_SHUFFLED_ROW
    )
    return max(
        count // int(spark.conf.get("spark.sql.shuffle.partitions")), advisory_rows, 1
    )


def repartition_to_cores(scan: DataFrame) -> DataFrame:
    """Repartition a scan to one partition per core if it has too few splits. Large inputs are returned unchanged."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan if partition_count(scan) > cores // 2 else scan.repartition(cores)


def _as_column(expr: Column | Sql) -> Column:
    return F.expr(expr) if isinstance(expr, str) else expr


def _alias_columns(columns: dict[str, Column | Sql]) -> list[Column]:
    return [_as_column(expr).alias(name) for name, expr in columns.items()]
