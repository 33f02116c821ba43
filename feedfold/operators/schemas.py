"""Schema inference, drift detection and schema evolution for stored CSV files.

Each function takes the table of stored objects and the feed registry. Malformed files are excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_except, col, expr

from feedfold.feeds import MASTER, OBJECT, FeedRegistry
from feedfold.frames import aggregate_by, with_columns_evaluated_once, with_columns
from feedfold.functions.values import (
    infer_common_type,
    is_number,
    canonicalize_number,
    combined_type_flags,
)
from feedfold.sources.csv_objects import (
    explode_columns,
    parse_objects,
    filter_well_formed,
)


def column_types(objects: DataFrame, registry: FeedRegistry) -> DataFrame:
    """Infer the type of every column of every file from all of its values.

    Values are not trimmed, dates remain strings, and nulls do not widen integers to doubles. An all-null
    column is ``double``, and the columns of a file without rows are ``string``.
    """
    return _classify_columns(
        filter_well_formed(parse_objects(objects, registry))
    ).selectExpr(
        *OBJECT,
        "column_no",
        "column_name",
        f"coalesce({infer_common_type('classes')}, IF(row_count = 0, 'string', 'double')) AS inferred_type",
        "bigint(size(values)) AS value_count",
        "row_count - size(values) AS null_count",
    )


def detect_schema_drift(objects: DataFrame, registry: FeedRegistry) -> DataFrame:
    """List the uploads that add, omit or reorder columns relative to their stored master."""
    files = filter_well_formed(parse_objects(objects, registry))
    masters = files.filter("NOT is_upload").select(
        *MASTER, col("columns").alias("held")
    )
    drifted = (
        files.filter("is_upload").join(masters, list(MASTER)).filter("columns != held")
    )
    added = array_except("columns", "held")
    omitted = array_except("held", "columns")
    return drifted.select(
        *OBJECT,
        "master_key",
        added.alias("added_columns"),
        omitted.alias("omitted_columns"),
        (array_except("columns", added) != array_except("held", omitted)).alias(
            "is_reordered"
        ),
    )


def compute_evolved_schemas(objects: DataFrame, registry: FeedRegistry) -> DataFrame:
    """Compute the columns and widened types each master needs to accommodate all of its uploads.

    The stored master comes first, then the uploads that have the key column, oldest first. Columns are ordered
    by first appearance, except that a newly created master starts with its key column.
    """
    files = filter_well_formed(parse_objects(objects, registry)).filter(
        "NOT is_upload OR array_contains(columns, primary_key)"
    )
    file_sort_key = "struct(is_upload, modified_at, object_key) AS file"
    columns = aggregate_by(
        _classify_columns(files),
        [*MASTER, "column_name"],
        debut=f"min(struct({file_sort_key}, column_no, column_name = primary_key AS is_key))",
        file_count="count(*)",
        widened_type=infer_common_type("bit_or(classes)"),
        is_uploaded="bool_or(is_upload)",
    )
    # Each window partition has one row per column of a master, regardless of the number of files.
    master_window = "PARTITION BY bucket_name, master_key"
    flagged_columns = with_columns(
        columns,
        leads=f"debut.is_key AND debut.file.is_upload AND debut.file = min(debut.file) OVER ({master_window})",
        has_uploads=f"bool_or(is_uploaded) OVER ({master_window})",
    )
    return flagged_columns.filter("has_uploads").selectExpr(
        *MASTER,
        "column_name",
        f"row_number() OVER ({master_window} ORDER BY leads DESC, debut) AS column_no",
        "debut.file.object_key AS first_object_key",
        "file_count",
        "widened_type",
    )


def find_lossy_inference(objects: DataFrame, registry: FeedRegistry) -> DataFrame:
    """Find numeric upload columns that would lose information when parsed as numbers.

    ``padded_count`` counts the values that lose a plus sign or leading zeros. ``collapsed_count`` counts the
    distinct strings that become duplicates of another, as 007 and 7.0 do with 7.
    """
    columns = explode_columns(
        filter_well_formed(parse_objects(objects, registry)).filter("is_upload")
    )
    numeric_columns = columns.filter(f"forall(values, value -> {is_number('value')})")
    numeric_columns = with_columns_evaluated_once(
        numeric_columns, spellings="array_distinct(values)"
    )
    distinct_numbers = (
        f"array_distinct(transform(spellings, value -> {canonicalize_number('value')}))"
    )
    # Equal numbers are also equal as doubles, so rule out collisions with this much cheaper check first.
    may_collide = "size(array_distinct(transform(spellings, value -> double(value) + 0))) < size(spellings)"
    loss_counts = with_columns_evaluated_once(
        numeric_columns,
        padded_count=r"bigint(size(filter(values, value -> value RLIKE r'\A(?:\+|-?0[0-9])')))",
        collapsed_count=f"IF({may_collide}, size(spellings) - size({distinct_numbers}), 0L)",
    )
    return loss_counts.filter("padded_count > 0 OR collapsed_count > 0").select(
        *OBJECT,
        "column_name",
        expr("column_name = primary_key AS is_key"),
        "padded_count",
        "collapsed_count",
    )


def _classify_columns(files: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        explode_columns(files), classes=combined_type_flags("values")
    )
