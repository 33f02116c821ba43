"""Tests for license rules, keyword prefilters and overlap suppression, using synthetic notices."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedfold.llm.licenses import KINDS, scan_licenses, load_default_rules
from tests.llm import by_hand
from tests.llm.corpora import (
    assert_colliding_columns_unchanged,
    make_documents,
    with_colliding_columns,
)
from tests.support.recording import recorded

BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
NOTICES = {
    "Released UNDER the\n(MIT) License.": ["mit"],
    "It is not licensed under the MIT License.": ["mit"],
    "This is not licensed under the GPL.": [],
    "GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "CC BY-NC-SA 4.0": ["cc-by-nc", "cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives": ["cc-by-nc-nd"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Copyright (c) 2020 Someone. All rights reserved. GPLv3": [
        "all-rights-reserved",
        "copyright",
        "gpl-3",
    ],
    "Apache License, Version 2.0; apache license version 20": ["apache", "apache-2"],
    "Er kam mit dem Zug, without a fishing license; cc by ncé; under the MİT license": [],
}


def find_base_phrases(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", by_hand.ascii_lower(text))
    phrases = [(phrase.split(), label) for phrase, label in BASE_PHRASES.items()]
    candidates = (
        (pos, phrase, label) for pos in range(len(words)) for phrase, label in phrases
    )
    return len(words), [
        (pos, label)
        for pos, phrase, label in candidates
        if words[pos : pos + len(phrase)] == phrase
    ]


def test_finds_base_phrases_in_edge_cases_without_python_udfs_or_shuffle(
    spark, odd_rows
):
    texts = [
        *NOTICES,
        "cc by nc " * 3_000,
        "under the mit license cc by nc_apache license version 2",
    ]
    df = with_colliding_columns(
        make_documents(spark, odd_rows + [(7, text) for text in texts]), "labels"
    )
    with recorded(spark) as recording:
        result = scan_licenses(df).collect()
    recording.assert_sound()
    assert not recording.nodes("Exchange") and len(result) == len(odd_rows) + len(texts)
    for row in result:
        n_words, matches = find_base_phrases(row.text)
        starts = [start for start, _ in matches] or [None]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (
            n_words,
            len(matches),
            starts[0],
            starts[-1],
        )
        assert row.base_labels == sorted({label for _, label in matches})
        assert set(row.base_labels) <= set(row.labels) and 0 <= row.score <= 1
    assert_colliding_columns_unchanged(result)


def test_keeps_most_specific_overlapping_detection(spark):
    result = {
        row.text: row
        for row in scan_licenses(make_documents(spark, enumerate(NOTICES))).collect()
    }
    assert {text: row.labels for text, row in result.items()} == NOTICES
    assert result["CC BY-NC-SA 4.0"].detections == [("cc-by-nc-sa", 0, 3, 0.8)]
    assert result["It is not licensed under the MIT License."].score == 0
    assert result["// SPDX-License-Identifier: MIT-0"].score == 1


def test_every_rule_match_contains_a_keyword():
    @settings(
        max_examples=6,
        deadline=None,
        database=None,
        suppress_health_check=list(HealthCheck),
    )
    @given(data=st.data())
    def assert_match_contains_keyword(rule, data):
        assert set(rule.keywords) & set(
            data.draw(st.from_regex(rule.pattern, fullmatch=True)).split(" ")
        )

    rules = load_default_rules()
    assert len(rules) > 250 and {rule.kind for rule in rules} == KINDS.keys()
    for rule in rules:
        assert_match_contains_keyword(rule)


def test_handles_empty_input(spark):
    assert scan_licenses(make_documents(spark, [])).collect() == []
