"""A synthetic corpus of edge-case documents."""

import pytest

from tests.llm.corpora import prose


@pytest.fixture(scope="session")
def odd_rows():
    shared_text = prose("shared", 40)
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\r\n\x0b\x0c", "a"),
        (4, "One", "b"),
        (5, prose(5, 300) + shared_text, "a"),
        (5, prose(5, 300) + shared_text, "a"),
        (6, shared_text + prose(6, 90), None),
        (None, prose(7, 60) + shared_text, "b"),
        (-8, prose(8, 80), "é"),
        (9, prose(8, 80), "b"),
        (10, "ha " * 400 + prose(10, 30), "b"),
        (
            11,
            "İ K\u00a0NON\u2003BREAKING\x00 # * $ % & | < >\nsame\n\n \nsame\nsame \n",
            "a",
        ),
        (2**62, prose(12, 70_000), "b"),
    ]
