"""CSV parsing for a DataFrame of stored objects, each with its own header and dialect.

Each object is one row with its content in ``file_text``. All transformations are row-level, so any
number of files can be parsed without a shuffle, and a malformed file cannot affect the others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from feedfold.feeds import OBJECT, FeedRegistry
from feedfold.frames import with_columns_evaluated_once, with_columns
from feedfold.functions import csv_text
from feedfold.functions.csv_text import Dialect, cell_at
from feedfold.functions.sql import Sql, literal
from feedfold.functions.values import is_number, canonicalize_key, infer_key_kind


def select_csv_objects(objects_df: DataFrame, registry: FeedRegistry) -> DataFrame:
    """Filter to uploads and stored masters, and attach the read options for each.

    Adds ``is_upload`` and the columns from :meth:`FeedRegistry.route`. A master uses its own object key as
    ``master_key``, the primary key of its first feed, and always the default dialect.
    """
    layout = registry.layout
    master_options = {
        "master_key": "object_key",
        "primary_key": registry.key_of_master("object_key"),
        "field_delimiter": literal(Dialect.delimiter),
        "text_qualifier": literal(Dialect.quote),
    }
    option_exprs = {
        name: f"IF(is_upload, {name}, {value})"
        for name, value in master_options.items()
    }
    files = with_sizes(objects_df).filter(layout.is_upload() | layout.is_master())
    return with_columns(
        registry.route(files.withColumn("is_upload", layout.is_upload())),
        **option_exprs,
    )


def with_sizes(objects_df: DataFrame) -> DataFrame:
    """Add ``size_bytes`` from the content length, unless the object listing already provides it."""
    if "size_bytes" in objects_df.columns:
        return objects_df
    size_exprs = [
        f"octet_length({name})"
        for name in ("file_bytes", "file_text")
        if name in objects_df.columns
    ]
    return objects_df.selectExpr(
        "*", f"bigint(coalesce({', '.join(size_exprs)})) AS size_bytes"
    )


def parse_objects(objects_df: DataFrame, registry: FeedRegistry) -> DataFrame:
    """Parse the objects returned by :func:`select_csv_objects`, replacing ``file_text`` with the parsed content.

    Adds ``columns`` (null without a header), ``rows`` (each an array of fields), ``row_count``,
    ``has_open_quote`` and ``is_malformed``. A file is malformed if it has no header, an unclosed
    quote, or a row with more fields than the header.
    """
    records_expr = _split_by_dialect(
        registry, Dialect.split_records, csv_text.strip_bom("file_text")
    )
    table_expr = _split_by_dialect(registry, Dialect.split_fields, "_records")
    files = with_columns_evaluated_once(
        select_csv_objects(objects_df, registry), _records=records_expr
    )
    files = with_columns_evaluated_once(
        files, _table=table_expr, has_open_quote=csv_text.has_unclosed_quote("_records")
    )
    files = with_columns_evaluated_once(
        files,
        columns=csv_text.column_names("get(_table, 0)"),
        is_malformed=f"size(_table) = 0 OR has_open_quote OR {csv_text.max_field_count('_table')} > size(get(_table, 0))",
        row_count="greatest(size(_table) - 1, 0L)",
    )
    return files.selectExpr(
        "* EXCEPT (file_text, _records, _table)",
        "slice(_table, 2, size(_table)) AS rows",
    )


def filter_well_formed(files: DataFrame) -> DataFrame:
    """Filter out parsed files that are malformed."""
    return files.filter("NOT is_malformed")


def explode_records(files: DataFrame) -> DataFrame:
    """Explode parsed files into one row per record, with the header at ``row_no`` 0."""
    values_expr = f"transform(rows, fields -> transform(columns, (_, index) -> {cell_at('fields', 'index')}))"
    records_df = files.selectExpr(
        *OBJECT, f"posexplode(concat(array(columns), {values_expr})) AS (place, cells)"
    )
    return records_df.selectExpr(*OBJECT, "bigint(place) AS row_no", "cells")


def explode_columns(files: DataFrame) -> DataFrame:
    """Explode parsed files into one row per column: 1-based ``column_no``, ``column_name`` and non-null ``values``."""
    values_expr = (
        f"array_compact(transform(rows, fields -> {cell_at('fields', 'index')}))"
    )
    column_structs = f"transform(columns, (name, index) -> struct(index + 1 AS column_no, name AS column_name, {values_expr} AS values))"
    return files.selectExpr("* EXCEPT (rows, columns)", f"inline({column_structs})")


def with_key_metadata(files: DataFrame) -> DataFrame:
    """Add the ``primary_key`` metadata needed to merge parsed files.

    ``key_index`` is null if the key column is missing. ``key_kind`` is numeric or textual, or null if there are
    no values. ``keys`` holds each row's canonical key, and ``key_count`` is the number of distinct keys. Both
    are null if the file cannot be merged.
    """
    files = with_columns_evaluated_once(
        files, key_index=csv_text.index_of("columns", "primary_key")
    )
    mergeable_rows = "IF(key_index IS NULL OR is_malformed, NULL, rows)"
    files = with_columns_evaluated_once(
        files,
        _texts=f"transform({mergeable_rows}, fields -> {cell_at('fields', 'key_index')})",
    )
    files = with_columns_evaluated_once(
        files,
        key_kind=infer_key_kind(
            f"array_min(transform(_texts, text -> {is_number('text')}))"
        ),
    )
    files = with_columns_evaluated_once(
        files, keys=f"transform(_texts, text -> {canonicalize_key('text', 'key_kind')})"
    )
    return with_columns(
        files, key_count="bigint(array_size(array_distinct(keys)))"
    ).drop("_texts")


def _split_by_dialect(
    registry: FeedRegistry, split_fn: Callable[[Dialect, Sql], Sql], source: Sql
) -> Sql:
    """Split ``source`` using each row's dialect. Each dialect gets a CASE branch so its patterns are compiled once."""
    cases = [
        f"WHEN {literal(dialect.delimiter + dialect.quote)} THEN {split_fn(dialect, source)}"
        for dialect in registry.dialects()
    ]
    return f"CASE field_delimiter || text_qualifier {' '.join(cases)} END"
