"""Parse chunked CSV text into record-aligned chunks (*pieces* in column names) with row offsets.

Large files are read in line-aligned chunks. Since a quoted field may span lines, a chunk can start mid-record,
which cannot be detected from the chunk alone. :func:`align_record_boundaries` resolves this in parallel,
shuffling only per-chunk metadata and the trailing fragments of split records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedfold.frames import (
    aggregate_by,
    broadcast_if_small,
    with_columns_evaluated_once,
    with_columns,
)
from feedfold.functions.csv_text import (
    Dialect,
    column_names,
    has_unclosed_quote,
    max_field_count,
)
from feedfold.functions.sql import Sql, literal
from feedfold.functions.text import natural_sort_key
from feedfold.workspace import checkpoint_rows


def align_record_boundaries(chunks: DataFrame, dialect: Dialect) -> DataFrame:
    """Move the remainder of each record that crosses a chunk boundary to the chunk where the record starts.

    The text is not materialized: the first pass keeps only per-chunk metadata, and the chunks are then reread.

    :param chunks: rows of ``file_path``, ``file_size``, ``text`` and a sortable ``position`` in the file. Must be
        deterministic across passes.
    :return: the chunks with ``piece_no`` replacing ``position``, and ``opens_file`` marking the first chunk of each
        file that contains a record.
    """
    quote = literal(dialect.quote)
    resumed_sql = f"IF(contains(text, {quote}), {dialect.split_records(f'{quote} || text')}, NULL)"
    metadata_df = with_columns_evaluated_once(chunks, resumed=resumed_sql).selectExpr(
        "file_path",
        "position",
        r"text RLIKE r'[^\r\n]' AS has_text",
        f"resumed IS NOT NULL AND {has_unclosed_quote(dialect.split_records('text'))} AS open_from_outside",
        f"resumed IS NULL OR {has_unclosed_quote('resumed')} AS open_from_inside",
        f"resumed IS NULL OR (size(resumed) = 1 AND {has_unclosed_quote('resumed')}) AS is_all_rest",
        "coalesce(length(resumed[0]) - 1, length(text)) AS rest_length",
    )
    resolved_df = chunks.join(
        broadcast_if_small(_resolve_quote_states(metadata_df)),
        ["file_path", "position"],
    )

    # An unclosed quote would turn the rest of the file into one record, so skip those fragments. The file is
    # malformed, and this is still detected in the chunk where the quote opens.
    fragments_df = resolved_df.filter(
        "starts_open AND NOT (ending.ends_open AND ending.owner = rest_owner)"
    )
    sorted_fragments = "sort_array(collect_list(struct(piece_no, left(text, rest_length) AS rest))).rest"
    remainders_df = aggregate_by(
        fragments_df,
        ["file_path", "rest_owner"],
        rest=f"array_join({sorted_fragments}, '')",
    )
    remainders_df = broadcast_if_small(
        remainders_df.withColumnRenamed("rest_owner", "piece_no")
    )
    text_sql = "concat_ws('', IF(starts_open, substr(text, rest_length + 1), text), rest) AS text"
    joined_df = resolved_df.join(remainders_df, ["file_path", "piece_no"], "left")
    return joined_df.selectExpr(
        "file_path", "file_size", "piece_no", "opens_file", text_sql
    )


def parse_chunks(
    chunks: DataFrame,
    dialect: Dialect,
    table: Sql,
    split_fields: bool = True,
    with_outline: bool = False,
) -> DataFrame | tuple[DataFrame, DataFrame]:
    """Parse record-aligned chunks and number the rows across each table's files, ordered by file name.

    Each output chunk has its ``rows`` and ``first_row``, the starting row number within its ``table``.
    ``is_first_piece`` marks one chunk per table. ``header`` and ``size_bytes`` are set only on the first chunk of
    each file. ``has_open_quote`` and ``is_utf8`` are validation flags.

    :param chunks: rows of ``file_path``, ``file_size``, ``piece_no``, ``opens_file`` and ``text``.
    :param table: SQL expression that derives a file's table from ``file_path``.
    :param split_fields: return the header and rows as arrays of fields instead of raw text.
    :param with_outline: also return the chunk metadata for :func:`summarize_tables`. Requires ``split_fields``.
        The metadata is computed in the row-numbering pass, so validating a table does not rescan its rows.
    """
    records_df = with_columns_evaluated_once(
        chunks, records=dialect.split_records("text")
    ).filter("size(records) > 0")
    parsed_df = checkpoint_rows(
        records_df.selectExpr(
            "* EXCEPT (text, records)",
            f"{table} AS table",
            "is_valid_utf8(text) AS is_utf8",
            f"{has_unclosed_quote('records')} AS has_open_quote",
            f"{dialect.split_fields('records') if split_fields else 'records'} AS records",
        )
    )
    metadata_exprs = [
        "is_utf8",
        "has_open_quote",
        "IF(opens_file, records[0], NULL) AS header",
        "IF(opens_file, file_size, NULL) AS size_bytes",
    ]
    extra_exprs = (
        [*metadata_exprs, f"{max_field_count('records')} AS width"]
        if with_outline
        else []
    )
    metadata_df = broadcast_if_small(_compute_chunk_offsets(parsed_df, *extra_exprs))
    offsets_df = metadata_df.select(
        "file_path", "piece_no", "first_row", "is_first_piece"
    )
    numbered_df = parsed_df.join(offsets_df, ["file_path", "piece_no"]).selectExpr(
        "table",
        "first_row",
        "is_first_piece",
        *metadata_exprs,
        "IF(opens_file, slice(records, 2, size(records)), records) AS rows",
    )
    return (numbered_df, metadata_df) if with_outline else numbered_df


def summarize_tables(chunk_metadata: DataFrame) -> DataFrame:
    """Return each table's ``columns``, ``row_count`` and ``size_bytes``, plus a ``fault`` message if malformed."""
    fault_sql = """CASE WHEN bool_or(has_open_quote) THEN 'has a quote that never closes'
                    WHEN NOT bool_and(is_utf8) THEN 'is not UTF-8'
                    WHEN min(names) != max(names) THEN 'has parts with different headers'
                    WHEN max(width) > size(min(names)) THEN 'has a row with more fields than the header'
               END"""
    return aggregate_by(
        with_columns(chunk_metadata, names=column_names("header")),
        ["table"],
        columns="min(names)",
        row_count="sum(row_count)",
        size_bytes="sum(size_bytes)",
        fault=fault_sql,
    )


def explode_numbered_rows(chunks: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode chunks into one row per record, with ``passthrough_columns``, ``row_no`` and ``fields``."""
    exploded_df = chunks.selectExpr(
        *passthrough_columns, "first_row", "posexplode(rows) AS (place, fields)"
    )
    return exploded_df.selectExpr(
        *passthrough_columns, "first_row + place AS row_no", "fields"
    )


def _compute_chunk_offsets(chunks: DataFrame, *extra_exprs: Sql) -> DataFrame:
    """Compute each chunk's starting row within its table, along with its ``row_count`` and ``extra_exprs``.

    The windows process one narrow row per file or chunk, comparable in size to Spark's own list of input splits.
    """
    counts = chunks.selectExpr(
        "table",
        "file_path",
        "piece_no",
        "size(records) - int(opens_file) AS row_count",
        *extra_exprs,
    )
    counts = with_columns(
        counts.repartition("table"), name_order=natural_sort_key(col("file_path"))
    )
    window = "OVER (PARTITION BY table ORDER BY name_order, file_path, piece_no)"
    return counts.selectExpr(
        "* EXCEPT (name_order)",
        f"row_number() {window} = 1 AS is_first_piece",
        f"sum(row_count) {window} - row_count + 1 AS first_row",
    )


def _resolve_quote_states(chunks: DataFrame) -> DataFrame:
    """Determine which chunks start inside quotes and in which chunk each continued record begins.

    Each chunk has been parsed for both initial states: outside and inside quotes. If both parses end in the same
    state, the chunk's end state is fixed; otherwise the chunk preserves or toggles the incoming state. The state
    after a chunk is therefore the last fixed state with all subsequent toggles applied. A chunk's ``owner`` is the
    latest chunk, up to and including itself, in which a record begins.
    """
    window = "OVER (PARTITION BY file_path ORDER BY position)"
    fixed_state = (
        "IF(open_from_outside = open_from_inside, open_from_inside != is_flipped, NULL)"
    )
    column_exprs = {
        "piece_no": f"row_number() {window}",
        "opens_file": f"has_text AND count_if(has_text) {window} = 1",
        "is_flipped": f"count_if(open_from_outside AND NOT open_from_inside) {window} % 2 = 1",
        "ends_open": f"coalesce(last({fixed_state}, true) {window}, false) != is_flipped",
        "starts_open": f"lag(ends_open, 1, false) {window}",
        "owner": f"max(IF(starts_open AND is_all_rest, NULL, piece_no)) {window}",
        "rest_owner": f"lag(owner) {window}",
        "ending": "max(struct(piece_no, ends_open, owner)) OVER (PARTITION BY file_path)",
    }
    for name, expr in column_exprs.items():
        chunks = chunks.selectExpr("*", f"{expr} AS {name}")
    return chunks.select(
        "file_path",
        "position",
        "piece_no",
        "opens_file",
        "starts_open",
        "rest_length",
        "rest_owner",
        "ending",
    )
