"""Parse backlog files once into a staging table that provides both file metadata and rows for the merge.

The table has one row per file chunk, with its ``rows``, their canonical ``keys`` and the starting row number
``first_row``. A small file is a single chunk. File metadata is repeated on every chunk, and ``is_first_piece``
marks one chunk per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat

from feedfold.feeds import OBJECT, FeedRegistry
from feedfold.frames import (
    aggregate_by,
    broadcast_if_small,
    with_columns_evaluated_once,
    stack,
    with_columns,
)
from feedfold.functions.csv_text import Dialect, cell_at, index_of
from feedfold.functions.sql import Sql, literal
from feedfold.functions.values import (
    is_boolean,
    is_number,
    canonicalize_key,
    infer_key_kind,
    normalize_boolean,
)
from feedfold.sources.csv_objects import (
    select_csv_objects,
    parse_objects,
    with_key_metadata,
)
from feedfold.sources.csv_pieces import (
    summarize_tables,
    parse_chunks,
    align_record_boundaries,
)
from feedfold.sources.files import FileContents
from feedfold.workspace import checkpoint_rows, materialize

FILE_METADATA_COLUMNS = (
    *OBJECT,
    "is_upload",
    "master_key",
    "primary_key",
    "size_bytes",
    "read_error",
    "is_malformed",
    "columns",
    "row_count",
    "key_index",
    "key_kind",
    "key_count",
)
_CHUNK_COLUMNS = ("is_first_piece", "first_row", "rows", "keys")


def stage_files(
    contents: FileContents, registry: FeedRegistry, typed_keys: bool = False
) -> DataFrame:
    """Parse the uploads and stored masters in ``contents`` and materialize them in the shared directory.

    Files that are not valid UTF-8 are marked as malformed.

    :param typed_keys: normalize candidate primary key columns that contain only booleans, so that keys compare
        by value. Each file is evaluated independently.
    """
    feeds = registry.feeds_of_master("master_key")
    key_names = (
        f"array_append({feeds}.primary_key, {literal(registry.layout.default_key)})"
        if typed_keys
        else None
    )
    text_df = with_columns(
        contents.whole, file_text="coalesce(try_validate_utf8(file_text), '')"
    )
    small_df = parse_objects(text_df, registry)
    if typed_keys:
        small_df = _normalize_booleans(
            with_columns_evaluated_once(
                small_df, boolean_slots=_boolean_column_indices(key_names)
            )
        )
    dfs = [
        with_columns(with_key_metadata(small_df), is_first_piece="true", first_row="1L")
    ]
    if contents.large is not None:
        large_df = checkpoint_rows(select_csv_objects(contents.large, registry))
        for dialect in registry.dialects():
            files = large_df.filter(
                concat("field_delimiter", "text_qualifier")
                == dialect.delimiter + dialect.quote
            )
            if not files.isEmpty():
                dfs.append(
                    _stage_large_files(files, contents.chunks, dialect, key_names)
                )
    staged_df = materialize(
        stack(df.select(*FILE_METADATA_COLUMNS, *_CHUNK_COLUMNS) for df in dfs),
        "staged-files",
    )
    contents.confirm_unchanged()
    return staged_df


def _boolean_column_indices(column_names: Sql) -> Sql:
    """Build SQL for the indices of the named columns that contain only booleans in ``rows``."""
    indices = f"array_compact(transform({column_names}, name -> {index_of('columns', 'name')}))"
    return f"filter({indices}, slot -> forall(rows, fields -> {is_boolean(cell_at('fields', 'slot'))} IS NOT FALSE))"


def _normalize_booleans(chunks: DataFrame) -> DataFrame:
    field_sql = (
        f"IF(array_contains(boolean_slots, slot), {normalize_boolean('text')}, text)"
    )
    rows_sql = (
        f"transform(rows, fields -> transform(fields, (text, slot) -> {field_sql}))"
    )
    normalized_df = with_columns_evaluated_once(
        chunks, respelled=f"IF(size(boolean_slots) > 0, {rows_sql}, rows)"
    )
    return normalized_df.drop("rows", "boolean_slots").withColumnRenamed(
        "respelled", "rows"
    )


def _stage_large_files(
    files: DataFrame, chunks: DataFrame, dialect: Dialect, key_names: Sql | None
) -> DataFrame:
    """Stage large files, aggregating across chunks the metadata that small files derive from a single row."""
    file_chunks = chunks.join(
        broadcast_if_small(files.select("file_path")), "file_path", "left_semi"
    )
    parsed_df, metadata_df = parse_chunks(
        align_record_boundaries(file_chunks, dialect),
        dialect,
        table="file_path",
        with_outline=True,
    )
    summaries = summarize_tables(metadata_df).drop("size_bytes")

    files = with_columns(
        files.withColumnRenamed("file_path", "table").join(summaries, "table", "left"),
        read_error="string(NULL)",
        is_malformed="columns IS NULL OR fault IS NOT NULL",
        key_index=index_of("columns", "primary_key"),
    )
    files = checkpoint_rows(files)
    parsed_df = parsed_df.join(
        broadcast_if_small(files.select("table", "master_key", "columns", "key_index")),
        "table",
    )
    if key_names:
        chunk_indices = aggregate_by(
            parsed_df,
            ["table"],
            slots=f"collect_set({_boolean_column_indices(key_names)})",
        )
        intersect_sql = "aggregate(slots, get(slots, 0), (common, own) -> array_intersect(common, own)) AS boolean_slots"
        common_indices = broadcast_if_small(
            chunk_indices.selectExpr("table", intersect_sql)
        )
        parsed_df = _normalize_booleans(parsed_df.join(common_indices, "table"))
    keyed_df = _with_chunk_keys(parsed_df)

    distinct_keys = keyed_df.selectExpr(
        "table", "explode(array_distinct(keys))"
    ).distinct()
    file_stats_df = files.join(
        aggregate_by(distinct_keys, ["table"], key_count="count(*)"), "table", "left"
    )
    enriched_df = keyed_df.join(
        broadcast_if_small(file_stats_df.fillna({"key_count": 0})), "table"
    )
    empty_files_df = with_columns(
        files.filter("columns IS NULL"), is_first_piece="true"
    )
    return stack([enriched_df, empty_files_df])


def _with_chunk_keys(chunks: DataFrame) -> DataFrame:
    raw_keys = f"transform(rows, fields -> {cell_at('fields', 'key_index')})"
    all_numeric = (
        f"bool_and(array_min(transform({raw_keys}, text -> {is_number('text')})))"
    )
    key_kinds_df = aggregate_by(chunks, ["table"], key_kind=infer_key_kind(all_numeric))
    return chunks.join(broadcast_if_small(key_kinds_df), "table").selectExpr(
        "table",
        "key_kind",
        "first_row",
        "rows",
        "is_first_piece",
        f"transform({raw_keys}, text -> {canonicalize_key('text', 'key_kind')}) AS keys",
    )
