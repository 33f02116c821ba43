"""Pre-merge validation: find stored files that will fail and preview the results of the rest.

Each check takes the table of stored objects and the feed registry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import trim

from feedfold.feeds import MASTER, OBJECT, FeedRegistry
from feedfold.frames import (
    aggregate_by,
    with_columns_evaluated_once,
    join_null_safe,
    with_columns,
)
from feedfold.functions.csv_text import index_of, strip_bom
from feedfold.functions.sql import Sql, literal
from feedfold.functions.text import ascii_lower
from feedfold.sources.csv_objects import (
    select_csv_objects,
    parse_objects,
    filter_well_formed,
    with_key_metadata,
)
from feedfold.status import ERROR, KEY_ERROR, SUCCESS
from feedfold.workspace import checkpoint_rows

# Delimiters used by senders, most common first.
COMMON_DELIMITERS = (",", ";", "\t", "|")

_KEYED_MASTER_COLUMNS = [*MASTER, "primary_key"]


def find_csv_errors(objects: DataFrame, registry: FeedRegistry) -> DataFrame:
    """Return one row per CSV parse error, with its record number (the header is 0).

    ``no_header`` and ``open_quote`` take precedence. Otherwise, each row with more fields than the header is
    reported as a ``long_row``.
    """
    errors = """CASE
        WHEN columns IS NULL THEN array(struct(0L AS row_no, 'no_header' AS fault, int(NULL) AS surplus_fields))
        WHEN has_open_quote THEN array(struct(row_count AS row_no, 'open_quote' AS fault, int(NULL) AS surplus_fields))
        ELSE transform(rows, (fields, index) ->
            struct(index + 1L AS row_no, 'long_row' AS fault, size(fields) - size(columns) AS surplus_fields))
    END"""
    malformed = parse_objects(objects, registry).filter("is_malformed")
    return malformed.selectExpr(*OBJECT, f"inline({errors})").filter(
        "surplus_fields IS NULL OR surplus_fields > 0"
    )


def find_dialect_mismatches(objects: DataFrame, registry: FeedRegistry) -> DataFrame:
    """Find uploads whose first line contains another common delimiter more often than the feed's delimiter."""

    def count_occurrences(delimiter: Sql) -> Sql:
        return f"length(line) - length(replace(line, {delimiter}))"

    delimiters = f"array({literal(*COMMON_DELIMITERS)})"
    first_line = rf"regexp_extract({strip_bom('file_text')}, '[^\r\n]+', 0)"
    uploads = with_columns_evaluated_once(
        select_csv_objects(objects, registry).filter("is_upload"), line=first_line
    )
    with_counts = with_columns_evaluated_once(
        uploads,
        counts=f"transform({delimiters}, delimiter -> {count_occurrences('delimiter')})",
    )
    return with_counts.filter(
        f"array_max(counts) > {count_occurrences('field_delimiter')}"
    ).selectExpr(
        *OBJECT,
        "field_delimiter AS expected_delimiter",
        f"get({delimiters}, {index_of('counts', 'array_max(counts)')}) AS likely_delimiter",
    )


def inspect_masters(objects: DataFrame, registry: FeedRegistry) -> DataFrame:
    """Report the state (``absent``, ``malformed`` or ``read``) and shape of every master targeted by an upload.

    An absent master has no rows and only the key column. A malformed master has null counts and columns,
    because treating it as empty would let the next upload overwrite it.
    """
    targets = (
        select_csv_objects(objects, registry)
        .filter("is_upload")
        .select(*_KEYED_MASTER_COLUMNS)
        .distinct()
    )
    masters = parse_objects(objects, registry).filter("NOT is_upload")
    metadata = masters.selectExpr(
        *MASTER,
        "IF(is_malformed, 'malformed', 'read') AS state",
        "columns",
        "row_count",
    )
    target_metadata = targets.join(metadata, list(MASTER), "left").fillna(
        {"state": "absent"}
    )
    column_names = (
        "CASE state WHEN 'absent' THEN array(primary_key) WHEN 'read' THEN columns END"
    )
    return target_metadata.selectExpr(
        *_KEYED_MASTER_COLUMNS,
        "state AS master_state",
        "CASE state WHEN 'absent' THEN 0 WHEN 'read' THEN row_count END AS row_count",
        f"array_size({column_names}) AS column_count",
        f"{column_names} AS column_names",
    )


def check_key_columns(objects: DataFrame, registry: FeedRegistry) -> DataFrame:
    """Check whether each well-formed upload and its master contain the primary key column, by exact name.

    ``near_miss`` is the upload's first column that differs from the key only in case or surrounding spaces.
    """
    files = parse_objects(objects, registry)
    masters = files.filter("NOT is_upload").selectExpr(
        *MASTER, "struct(is_malformed, columns) AS master"
    )
    checked = with_columns(
        filter_well_formed(files)
        .filter("is_upload")
        .join(masters, list(MASTER), "left"),
        upload_has_key="array_contains(columns, primary_key)",
        master_has_key="IF(master.is_malformed, NULL, master IS NULL OR array_contains(master.columns, primary_key))",
        alike=F.filter(
            "columns",
            lambda name: ascii_lower(trim(name)) == ascii_lower(trim("primary_key")),
        ),
    )
    return checked.selectExpr(
        *OBJECT,
        "primary_key",
        "upload_has_key",
        "master_has_key",
        f"""CASE WHEN master.is_malformed THEN '{ERROR}'
                 WHEN upload_has_key AND master_has_key THEN 'OK'
                 ELSE '{KEY_ERROR}' END AS verdict""",
        "IF(upload_has_key, NULL, get(alike, 0)) AS near_miss",
    )


def check_master_keys(objects: DataFrame, registry: FeedRegistry) -> DataFrame:
    """Count null keys, duplicate keys and rows the next merge will drop in each well-formed master."""

    def matches_previous_key(offset: int) -> Sql:
        return f"(index >= {offset} AND key <=> get(sorted_keys, index - {offset}))"

    masters = with_key_metadata(
        filter_well_formed(parse_objects(objects, registry)).filter("NOT is_upload")
    )
    duplicate_keys = f"filter(sorted_keys, (key, index) -> {matches_previous_key(1)} AND NOT {matches_previous_key(2)})"
    return with_columns_evaluated_once(
        masters, sorted_keys="sort_array(keys)"
    ).selectExpr(
        *_KEYED_MASTER_COLUMNS,
        "row_count",
        "row_count - array_size(array_compact(keys)) AS null_key_rows",
        f"bigint(array_size({duplicate_keys})) AS repeated_keys",
        "row_count - key_count AS rows_at_risk",
    )


def preview_merges(objects: DataFrame, registry: FeedRegistry) -> DataFrame:
    """Dry-run each upload independently against its stored master, returning the status and, on success, row counts."""
    files = checkpoint_rows(_extract_file_keys(objects, registry))
    uploads = files.filter("is_upload")
    masters = files.filter("NOT is_upload")
    pairs = (
        uploads.selectExpr(*_KEYED_MASTER_COLUMNS, "object_key", "facts AS upload")
        .join(
            masters.selectExpr(*_KEYED_MASTER_COLUMNS, "facts AS master"),
            _KEYED_MASTER_COLUMNS,
            "left",
        )
        .join(_count_key_matches(uploads, masters), list(OBJECT), "left")
        .fillna({"matched_rows": 0, "matched_keys": 0})
    )
    status = f"""CASE WHEN upload.is_malformed OR master.is_malformed THEN '{ERROR}'
                      WHEN upload.lacks_key OR master.lacks_key THEN '{KEY_ERROR}'
                      WHEN upload.key_kind != master.key_kind THEN '{ERROR}'
                      ELSE '{SUCCESS}' END"""
    counts = {
        "stg_row_count": "upload.row_count",
        "stg_duplicates": "upload.row_count - upload.key_count",
        "update_count": "matched_rows",
        "new_record_count": "upload.key_count - matched_keys",
        "mstr_new_row_count": "zeroifnull(master.key_count) + upload.key_count - matched_keys",
    }
    count_exprs = [
        f"IF(status = '{SUCCESS}', {count}, NULL) AS {name}"
        for name, count in counts.items()
    ]
    return with_columns(pairs, status=status).selectExpr(
        *OBJECT, "status", *count_exprs
    )


def _extract_file_keys(objects: DataFrame, registry: FeedRegistry) -> DataFrame:
    """Extract each file's keys and metadata. A master appears once per key column that a feed may merge it on."""
    feed_keys = f"{registry.feeds_of_master('master_key')}.primary_key"
    master_keys = (
        f"array_union({feed_keys}, array({literal(registry.layout.default_key)}))"
    )
    files = parse_objects(objects, registry)
    files = with_columns(
        files, primary_key=f"explode(IF(is_upload, array(primary_key), {master_keys}))"
    )
    metadata = "struct(is_malformed, key_index IS NULL AS lacks_key, key_kind, row_count, key_count) AS facts"
    return with_key_metadata(files).selectExpr(
        *_KEYED_MASTER_COLUMNS, "object_key", "is_upload", "keys", metadata
    )


def _count_key_matches(uploads: DataFrame, masters: DataFrame) -> DataFrame:
    """Count the distinct keys each upload shares with its master, and the master rows with those keys."""
    join_keys = [*_KEYED_MASTER_COLUMNS, "key"]
    master_key_counts = aggregate_by(
        masters.selectExpr(*_KEYED_MASTER_COLUMNS, "explode(keys) AS key"),
        join_keys,
        copies="count(*)",
    )
    upload_keys = uploads.selectExpr(
        *_KEYED_MASTER_COLUMNS, "object_key", "explode(array_distinct(keys)) AS key"
    )
    return aggregate_by(
        join_null_safe(upload_keys, master_key_counts, join_keys),
        OBJECT,
        matched_rows="sum(copies)",
        matched_keys="count(*)",
    )
