"""Tests for SQL expressions on CSV text and cell values. The malformed inputs are synthetic."""

import csv
import io
import random
from decimal import Decimal
from itertools import product

import pytest

from feedfold.functions import csv_text, values
from feedfold.functions.csv_text import Dialect
from feedfold.functions.sql import literal
from tests.support.one_at_a_time import parse_csv_text, infer_type
from tests.support.results import evaluate


@pytest.mark.parametrize("characters", [',"', "|'", "\\]", "^$", "d{", "§📦"])
def test_parsing_matches_reference_parser_on_random_text(spark, characters):
    dialect = Dialect(*characters)
    rng = random.Random(characters)
    texts = [
        "".join(
            rng.choices([*characters * 2, "a", " ", "\r", "\n"], k=rng.randrange(14))
        )
        for _ in range(3_000)
    ]
    records = dialect.split_records("text")
    actual = evaluate(
        spark,
        f"struct({dialect.split_fields(records)}, {csv_text.has_unclosed_quote(records)})",
        texts,
    )
    for text, (rows, has_unclosed_quote) in zip(texts, actual):
        expected, expected_unclosed_quote = parse_csv_text(text, *characters)
        assert (has_unclosed_quote, len(rows)) == (
            expected_unclosed_quote,
            len(expected),
        ), text
        if not has_unclosed_quote:
            reader = csv.reader(
                io.StringIO(text, newline=""),
                delimiter=dialect.delimiter,
                quotechar=dialect.quote,
            )
            assert rows == expected == [row for row in reader if row], text


def test_long_fields_and_records_do_not_overflow_stack(spark):
    texts = ['"' + 'a""\n' * 300_000 + '",b', '"x",' * 200_000]
    field_counts = evaluate(
        spark,
        csv_text.max_field_count(
            Dialect().split_fields(Dialect().split_records("text"))
        ),
        texts,
    )
    assert field_counts == [2, 200_001]


def test_renames_blank_and_duplicate_columns(spark):
    expected = {
        "a,A,NA": ["a", "A", "NA"],
        "a,a,a": ["a", "a.1", "a.2"],
        "a,a.1,a": ["a", "a.1", "a.2"],
        "a,a,a.1": ["a", "a.1", "a.1.1"],
        "Unnamed: 1,, ": ["Unnamed: 1", "Unnamed: 1.1", " "],
    }
    assert evaluate(spark, csv_text.column_names("split(text, ',')"), expected) == list(
        expected.values()
    )


def test_records_are_quoted_only_where_needed(spark):
    expected = {
        "a| b |\\": "a, b ,\\",
        'x,y|say "z"|~': '"x,y","say ""z""",',
        "a\rb|c\nd": '"a\rb","c\nd"',
        "~": '""',
        "~|~": ",",
    }
    cells = "transform(split(text, '[|]'), cell -> nullif(cell, '~'))"
    assert evaluate(spark, csv_text.format_record(cells), expected) == list(
        expected.values()
    )


def test_numbers_share_canonical_form_iff_equal(spark):
    mantissas = [
        "0",
        "00",
        "0.",
        ".0",
        "7",
        "007",
        "7.0",
        "70",
        "0.07",
        ".7",
        "107",
        "1.07",
        "7" + "0" * 17,
        "7" + "0" * 18,
    ]
    mantissas += [
        "9007199254740992",
        "9007199254740993",
        "1" * 50,
        "1" * 49 + "2",
        "0." + "0" * 60 + "7",
    ]
    numbers = [
        "".join(parts)
        for parts in product(
            ["", "+", "-"],
            mantissas,
            ["", "e0", "E+1", "e-01", "e2", "e17", "e18", "e61", "e999"],
        )
    ]
    canonical = evaluate(spark, values.canonicalize_number("text"), numbers)
    assert (
        len(set(canonical))
        == len(set(map(Decimal, numbers)))
        == len(set(zip(canonical, map(Decimal, numbers))))
    )


def test_is_number_accepts_only_decimal_and_scientific_notation(spark):
    valid = ["1", "1.", ".1", "+1e-3"]
    invalid = [
        ".",
        "e3",
        "1e",
        " 1",
        "1\n",
        "1d",
        "0x1",
        "1_0",
        "inf",
        "７",
        "--1",
        "1" * 100_000 + "x",
    ]
    assert evaluate(spark, values.is_number("text"), valid + invalid) == [True] * len(
        valid
    ) + [False] * len(invalid)


def test_infers_common_type_for_value_pairs(spark):
    samples = [
        "1",
        "-" + "0" * 30 + "1",
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        str(-(2**63) - 1),
        "9" * 50,
        "1.5",
        "true",
        "yes",
        "1 ",
    ]
    pairs = list(product(samples, repeat=2))
    actual = evaluate(
        spark,
        values.infer_common_type(values.combined_type_flags("split(text, ',')")),
        map(",".join, pairs),
    )
    assert actual == [infer_type(pair) for pair in pairs]


@pytest.mark.parametrize(
    ("type_name", "spellings"),
    [
        ("bigint", {"007": "7", "+7": "7", "-0": "0", None: None}),
        (
            "double",
            {
                "7": "7.0",
                "0": "0.0",
                "1.50": "1.5",
                "-0100.": "-100.0",
                "12345678.9": "12345678.9",
                "+.0": "0.0",
            },
        ),
        (
            "double",
            {
                "3.02e+02": "3.02e2",
                "1e999": "1.0e999",
                "10E-00": "10.0e-0",
                "0.50e10": "0.5e10",
            },
        ),
        (
            "double",
            {
                "09007199254740993": "9007199254740993.0",
                "0.1": "0.1",
                ".000001": "0.000001",
            },
        ),
        ("boolean", {"TRUE": "True", "false": "False", None: None}),
        ("string", {"007": "007", "TRUE": "TRUE"}),
    ],
)
def test_normalizes_values_by_type(spark, type_name, spellings):
    assert evaluate(
        spark, values.normalize_value("text", literal(type_name)), spellings
    ) == list(spellings.values())


def test_sql_literal_preserves_special_characters(spark):
    texts = [
        "it's",
        "back\\slash\\",
        "\\u0041",
        "${env:HOME}",
        "line\nbreak",
        "%_",
        "📦",
    ]
    assert spark.sql(f"SELECT array({literal(*texts)})").first()[0] == texts
