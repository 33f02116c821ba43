"""Tests for parsing notification bodies. All bodies, including the malformed ones, are synthetic."""

from datetime import UTC, datetime

from pyspark.sql.functions import col

from feedfold.functions.text import decode_form_urlencoded, normalize_text
from feedfold.sources.notifications import parse_notifications
from tests.support.awkward_tables import make_notification_body
from tests.support.results import evaluate, make_df

VALID_BODY = make_notification_body("b", "k")


def parse_notification_field(spark, bodies, field):
    parsed_df = parse_notifications(
        make_df(spark, "seq int, body string", enumerate(bodies))
    )
    return parsed_df.orderBy("seq").select(field).toArrow()[field].to_pylist()


def test_valid_notification_requires_strict_json_and_object_reference(spark):
    bodies_by_verdict = {
        "blank": [None, "", " \t\r\n"],
        "not_json": [
            "\f",
            "NaN",
            "1 2",
            "1,2",
            VALID_BODY + "]",
            VALID_BODY + ",1]",
            VALID_BODY + VALID_BODY,
            VALID_BODY[:-1],
            VALID_BODY[:-1] + ",}",
            VALID_BODY.replace('"', "'"),
            "\N{BYTE ORDER MARK}" + VALID_BODY,
            VALID_BODY.replace("null", "NaN"),
            VALID_BODY.replace("null", "01"),
            VALID_BODY.replace('"k"', '"\t"'),
            VALID_BODY + "//",
        ],
        "no_records": [
            "null",
            "7",
            f"[{VALID_BODY}]",
            "{}",
            '{"Records": []}',
            '{"Records": "[1]"}',
            VALID_BODY.lower(),
            VALID_BODY[:-1] + ', "Records": 1}',
        ],
        "no_object": [
            '{"Records": [null]}',
            VALID_BODY.replace("[", "[{}, "),
            VALID_BODY.replace("key", "Key"),
            make_notification_body("b", 1),
            make_notification_body({}, "k"),
        ],
        "valid": [
            VALID_BODY,
            f"\n {VALID_BODY}\t",
            make_notification_body("", ""),
            VALID_BODY.replace("]", ", 5]"),
            '{"Records": 1, ' + VALID_BODY[1:],
            VALID_BODY.replace("null", "1e999"),
        ],
    }
    expected = {
        body: verdict
        for verdict, bodies in bodies_by_verdict.items()
        for body in bodies
    }
    assert (
        dict(zip(expected, parse_notification_field(spark, expected, "verdict")))
        == expected
    )


def test_object_key_is_preserved_and_last_duplicate_json_field_wins(spark):
    bodies = [
        make_notification_body("b", " a+b%20ä📦 "),
        VALID_BODY.replace('"key": "k"', '"key": "first", "key": "last"'),
        VALID_BODY.replace("key", "k\\u0065y"),
    ]
    assert parse_notification_field(spark, bodies, "object_key") == [
        " a+b%20ä📦 ",
        "last",
        "k",
    ]


def test_object_size_requires_64_bit_json_integer(spark):
    sizes = [0, -1, 2**63 - 1, 2**63, 5.0, "5", True, [5]]
    assert (
        parse_notification_field(
            spark,
            [make_notification_body("b", "k", size=size) for size in sizes],
            "object_size",
        )
        == sizes[:3] + [None] * 5
    )


def test_event_time_requires_valid_timestamp_in_exact_format(spark):
    invalid_times = [
        "2026-02-29T00:00:00.000Z",
        "2026-03-04T24:00:00.000Z",
        "2026-03-04T05:06:60.000Z",
        "2026-03-04T05:06:07Z",
        "2026-03-04 05:06:07.089Z",
        "2026-03-04T05:06:07.089+00:00",
        "2026-03-04T05:06:07.089Z\n",
        "0000-03-04T05:06:07.089Z",
        1772600767,
    ]
    actual = parse_notification_field(
        spark,
        [
            make_notification_body("b", "k", time=time)
            for time in ["2026-03-04T05:06:07.089Z", *invalid_times]
        ],
        "event_time",
    )
    assert actual == [datetime(2026, 3, 4, 5, 6, 7, 89_000, UTC)] + [None] * len(
        invalid_times
    )


def test_decode_form_urlencoded(spark):
    expected = {
        "a+b%2B": "a b+",
        "M%c3%A4rz": "März",
        "%2520": "%20",
        "ä%ef%bf%bd": "ä\N{REPLACEMENT CHARACTER}",
    }
    expected |= dict.fromkeys(
        ["%", "%4", "%zz", "%+1", "%FF", "%C3", "%C3x%A4", "%ED%A0%80", None]
    )
    assert evaluate(spark, decode_form_urlencoded(col("text")), expected) == list(
        expected.values()
    )


def test_normalize_text(spark):
    expected = {
        " Ab ": "ab",
        "\tA": "\ta",
        "É ": "é",
        "İI": "i̇i",
        "ΟΔΟΣ": "οδος",
        " X": " x",
        None: None,
    }
    assert evaluate(spark, normalize_text(col("text")), expected) == list(
        expected.values()
    )
