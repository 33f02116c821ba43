"""Helpers for building small synthetic test corpora."""

import random

from tests.support.results import make_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Column names that the operators use internally, plus one that requires quoting.
COLLIDING_COLUMNS = [
    "row",
    "row_id",
    "node",
    "digest",
    "draw",
    "key",
    "words",
    "spans",
    "documents",
    "_salt",
    "_slice",
    "a.`b",
]


def prose(seed, words):
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "Ren", "tü", "é", "sa", "中", "vo", "ne", "📦"]
    separators = [" "] * 12 + [".\n", ", ", "\t"]
    return "".join(
        "".join(rng.choices(syllables, k=3)) + rng.choice(separators)
        for _ in range(words)
    )


def make_documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    return make_df(
        spark,
        SCHEMA,
        [
            (doc_id, text, None, *(source or ["s"]), None)
            for doc_id, text, *source in rows
        ],
    )


def with_colliding_columns(df, *output_cols):
    """Add columns whose names collide with the operators' internal columns and the given ``output_cols``."""
    return df.withColumns(
        {
            name: df[df.columns[0]].cast("string")
            for name in [*COLLIDING_COLUMNS, *output_cols]
        }
    )


def assert_colliding_columns_unchanged(result_rows, key="doc_id"):
    for row in result_rows:
        assert {row[name] for name in COLLIDING_COLUMNS} == {
            None if row[key] is None else str(row[key])
        }
