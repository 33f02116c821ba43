"""Tests for reading and writing CSV files on disk. The malformed files are synthetic."""

import csv
import io
import random

import pytest

from feedfold import MalformedCsvError, read_csv
from feedfold.functions.csv_text import Dialect
from feedfold.functions.values import NULL_STRINGS
from feedfold.session import using_settings
from feedfold.sinks.csv_files import write_csv
from feedfold.sources.csv_files import read_csv_or_empty, to_record_texts
from feedfold.sources.csv_pieces import explode_numbered_rows, parse_chunks
from feedfold.sources.files import ReadSizes, read_files
from tests.support.awkward_tables import TEXTS
from tests.support.files import parts, write_file, read_parts
from tests.support.one_at_a_time import parse_csv_text
from tests.support.results import assert_same_rows, make_df


def test_large_files_are_chunked_on_record_boundaries_for_any_input_split(
    spark, tmp_path
):
    rng = random.Random(3)
    texts = {
        f"garbled{number}": "".join(
            rng.choices(['"', '"', ",", "a", "é", "\n", "\n", "\r"], k=400)
        )
        for number in range(25)
    }
    valid_csv = io.StringIO()
    csv.writer(valid_csv).writerows([rng.choices(TEXTS[1:], k=3) for _ in range(300)])
    texts["regular"] = "\N{BYTE ORDER MARK}" + "\n" * 20 + valid_csv.getvalue()
    texts["tall_field"] = 'a,b\n1,"' + 'x,""y""\n' * 200 + '"\n2,z'
    texts["never_closed"] = 'a,b\n1,"' + "x,y\n" * 200
    texts["small"] = 'a\n"1\n2"\n'
    for name, text in texts.items():
        write_file(tmp_path, name, text)

    with using_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        contents = read_files(
            spark, [str(tmp_path)], ReadSizes(whole_file_bytes=50, chunk_bytes=16)
        )
    chunks_df = parse_chunks(
        to_record_texts(contents, Dialect()),
        Dialect(),
        table="substring_index(file_path, '/', -1)",
    )

    reference = {name: parse_csv_text(text) for name, text in texts.items()}
    parsed_files = {
        name: records
        for name, (records, has_unclosed_quote) in reference.items()
        if not has_unclosed_quote
    }
    assert 10 < len(parsed_files) < len(texts)
    assert {
        row.table for row in chunks_df.filter("has_open_quote").collect()
    } == texts.keys() - parsed_files.keys()
    parsed_df = chunks_df.filter(chunks_df.table.isin(*parsed_files))
    assert_same_rows(
        parsed_df.filter("header IS NOT NULL").select("table", "header"),
        [(name, rows[0]) for name, rows in parsed_files.items()],
    )
    expected = [
        (name, number, fields)
        for name, records in parsed_files.items()
        for number, fields in enumerate(records[1:], 1)
    ]
    assert_same_rows(explode_numbered_rows(parsed_df, "table"), expected)
    assert chunks_df.filter("table = 'regular'").count() > 50


def test_text_round_trips_through_multiple_part_files(spark, tmp_path):
    rng = random.Random(4)
    rows = [(number, *rng.choices(TEXTS, k=2)) for number in range(1, 2_000)]
    target = str(tmp_path / "report [1]*.csv")
    write_csv(
        make_df(spark, "place int, a string, b string", rng.sample(rows, len(rows))),
        target,
        ["place"],
        {"x,1": "a", "X,1": "b"},
    )

    assert len(parts(target)) > 1
    assert read_parts(target) == [
        ["x,1", "X,1"],
        *[[text or "" for text in row[1:]] for row in rows],
    ]
    table = read_csv(spark, target)
    assert (table.columns, table.size_bytes) == (
        ["x,1", "X,1"],
        sum(part.stat().st_size for part in parts(target)),
    )
    assert_same_rows(
        table.to_frame(),
        [[None if text in NULL_STRINGS else text for text in row] for row in rows],
    )


def test_single_column_null_row_is_preserved(spark, tmp_path):
    write_csv(
        make_df(spark, "place int, key string", [(1, None), (2, "a")]),
        f"{tmp_path}/out",
        ["place"],
        {"key": "key"},
    )
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/out").to_frame(), [(1, None), (2, "a")]
    )


def test_orders_parts_numerically_and_infers_types_across_parts(spark, tmp_path):
    write_file(tmp_path, "part-10.csv", "n;x;flag;day\n3;'0.5';false;2026-03-01\n")
    write_file(tmp_path, "part-9.csv", "n;x;flag;day\n007;2;TRUE\nNA\n")
    typed_df = read_csv(spark, str(tmp_path), Dialect(";", "'")).to_frame(
        infer_types=True
    )
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "bigint",
        "double",
        "boolean",
        "string",
    ]
    assert_same_rows(
        typed_df,
        [
            (1, 7, 2.0, True, None),
            (2, None, None, None, None),
            (3, 3, 0.5, False, "2026-03-01"),
        ],
    )


@pytest.mark.parametrize(
    ("contents", "fault"),
    [
        ([""], "no header"),
        (["\r\n\n"], "no header"),
        (['a\n"1\n'], "never closes"),
        (["a,b\n1,2,\n"], "more fields"),
        ([b"a\n\xff\n"], "not UTF-8"),
        (["a,b\n1,2\n", "b,a\n1,2\n"], "different headers"),
    ],
)
def test_malformed_master_raises_instead_of_reading_as_empty(
    spark, tmp_path, contents, fault
):
    for number, content in enumerate(contents):
        write_file(tmp_path, f"part-{number}", content)
    with pytest.raises(MalformedCsvError, match=fault):
        read_csv_or_empty(spark, str(tmp_path), "a")


def test_validates_large_file_against_header_after_leading_blank_chunks(
    spark, tmp_path
):
    sizes = ReadSizes(whole_file_bytes=50, chunk_bytes=16)
    text = "\r\n" * 40 + "k,v\n" + "1,a\n,\n2\n" * 10
    table = read_csv(spark, write_file(tmp_path, "whole.csv", text), sizes=sizes)
    assert (table.columns, table.size_bytes) == (["k", "v"], len(text))
    rows = [("1", "a"), (None, None), ("2", None)] * 10
    assert_same_rows(
        table.to_frame(), [(number, *row) for number, row in enumerate(rows, 1)]
    )
    # The malformed last row is synthetic.
    with pytest.raises(MalformedCsvError, match="more fields"):
        read_csv(
            spark, write_file(tmp_path, "broken.csv", text + "3,b,c\n"), sizes=sizes
        )


@pytest.mark.parametrize("name", ["_draft.csv", ".hidden", "at 12:30.csv"])
def test_reads_files_with_names_spark_ignores_or_rejects(spark, tmp_path, name):
    table = read_csv(
        spark,
        write_file(
            tmp_path, f"my shop/100%/user/{name}", '\N{BYTE ORDER MARK}k,v\n1,"a\nb"\n'
        ),
    )
    assert (table.columns, table.to_frame().collect()) == (
        ["k", "v"],
        [(1, "1", "a\nb")],
    )


def test_missing_master_is_empty_even_if_another_file_shares_its_prefix(
    spark, tmp_path
):
    write_file(tmp_path, "a.csv.bak", "k,v\n1,2\n")
    table = read_csv_or_empty(spark, f"{tmp_path}/a.csv", "k")
    assert (table.columns, table.size_bytes, table.to_frame().collect()) == (
        ["k"],
        0,
        [],
    )
