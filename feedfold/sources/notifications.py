"""Parse object events from the JSON bodies of queue notifications."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from feedfold.frames import with_columns_evaluated_once

VALID = "valid"

_BUCKET_PATH = ".s3.bucket.name"
_KEY_PATH = ".s3.object.key"
_EVENT_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"
)


def parse_notifications(notifications: DataFrame) -> DataFrame:
    """Validate each ``body`` and extract the fields of its first record. Invalid rows are kept and never raise.

    ``verdict`` is the first match among ``blank``, ``not_json``, ``no_records`` (no non-empty ``Records``
    array), ``no_object`` (the first record lacks a bucket name or key) and ``valid``.

    ``bucket_name`` and ``object_key`` are extracted verbatim and are null unless the body is valid.
    ``event_name``, ``event_time``, ``object_size`` and ``sequencer`` are null if missing or of the wrong type.
    ``records`` holds all records as variants, and ``record_count`` is the number of records.

    Bodies are parsed as variants because a fixed schema would coerce numbers to strings and let a malformed
    later record invalidate the first. Configures the session to allow duplicate JSON keys; the last value is used.
    """
    notifications.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first JSON value, so append a sentinel to detect trailing content.
    wrapped_json = expr("try_parse_json('[' || body || ',' || xxhash64(body) || ']')")
    is_json = "try_variant_get(_wrapped, '$[1]', 'bigint') = xxhash64(body)"
    records_path = "$[0].Records"
    first_record = "$[0].Records[0]"
    field_paths = {"_bucket": _BUCKET_PATH, "_key": _KEY_PATH}
    parsed_df = with_columns_evaluated_once(
        with_columns_evaluated_once(notifications, _wrapped=wrapped_json),
        _is_json=expr(is_json),
        **{
            name: expr(_typed_value_sql("_wrapped", first_record + path))
            for name, path in field_paths.items()
        },
    )
    is_valid = "_is_json AND _bucket IS NOT NULL AND _key IS NOT NULL"
    # Cast to array<boolean> to count the records without copying them.
    record_count = (
        f"array_size(try_variant_get(_wrapped, '{records_path}', 'array<boolean>'))"
    )
    time_text = f"regexp_extract(try_variant_get(_wrapped, '{first_record}.eventTime', 'string'), r'{_EVENT_TIME_PATTERN}', 0)"
    return parsed_df.selectExpr(
        "* EXCEPT (_wrapped, _is_json, _bucket, _key)",
        rf"""CASE WHEN {is_valid} THEN '{VALID}'
                  WHEN body IS NULL OR body NOT RLIKE r'[^ \t\r\n]' THEN 'blank'
                  WHEN _is_json IS NOT TRUE THEN 'not_json'
                  WHEN {record_count} > 0 THEN 'no_object'
                  ELSE 'no_records' END AS verdict""",
        f"IF({is_valid}, _bucket, NULL) AS bucket_name",
        f"IF({is_valid}, _key, NULL) AS object_key",
        _typed_value_sql("_wrapped", f"{first_record}.eventName") + " AS event_name",
        f"try_cast({time_text} AS TIMESTAMP) AS event_time",
        _typed_value_sql("_wrapped", f"{first_record}.s3.object.size", "BIGINT")
        + " AS object_size",
        _typed_value_sql("_wrapped", f"{first_record}.s3.object.sequencer")
        + " AS sequencer",
        f"try_variant_get(_wrapped, '{records_path}', 'array<variant>') AS records",
        f"{record_count} AS record_count",
    )


def parse_object_events(notifications: DataFrame) -> DataFrame:
    """Return the valid notifications with the fields extracted by :func:`parse_notifications`."""
    return (
        parse_notifications(notifications)
        .filter("object_key IS NOT NULL")
        .drop("verdict")
    )


def is_creation_event() -> Column:
    """Return a predicate that matches ``ObjectCreated`` events."""
    return col("event_name").startswith("ObjectCreated:")


def explode_event_objects(events: DataFrame) -> DataFrame:
    """Explode events into one row per record, with ``bucket_name``, ``key`` and the zero-based index ``place``."""
    return events.selectExpr("posexplode(records) AS (place, record)").selectExpr(
        "place",
        _typed_value_sql("record", f"${_BUCKET_PATH}") + " AS bucket_name",
        _typed_value_sql("record", f"${_KEY_PATH}") + " AS key",
    )


def _typed_value_sql(variant: str, path: str, type_name: str = "STRING") -> str:
    """Build SQL that returns the value at ``path`` if its type is exactly ``type_name``, and null otherwise."""
    actual_type = f"schema_of_variant(try_variant_get({variant}, '{path}'))"
    return f"IF({actual_type} = '{type_name}', try_variant_get({variant}, '{path}', '{type_name}'), NULL)"
