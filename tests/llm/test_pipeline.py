"""Test the corpus pipeline end to end, running each stage on the previous stage's materialized output."""

import os
from collections import Counter

import pytest

import corpus_pipeline
from feedfold.workspace import materialize
from tests.llm.corpora import make_documents, prose, with_colliding_columns

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="no folder of tokenizers is named"
)


def test_each_stage_produces_expected_output(spark, odd_rows):
    passage = prose("passage", 60)
    clean_rows = [(100 + i, prose(100 + i, 200), "ab"[i % 2]) for i in range(40)]
    overlapping_rows = [
        (200, prose(200, 3_000), "a"),
        (201, prose(200, 3_000) + "more", "a"),
    ]
    overlapping_rows += [
        (202, f"{prose(202, 200)}1{passage}", "a"),
        (203, f"{prose(203, 200)}2{passage}", "a"),
    ]
    docs_df = make_documents(spark, odd_rows + clean_rows + overlapping_rows)
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(
            stage(spark, with_colliding_columns(docs_df, "size", "kept"), ""), name
        )
        stage_outputs.append(docs_df.collect())
        assert (
            docs_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
            or stage is corpus_pipeline.pack_sequences
        )
    filtered, doc_deduped, substring_deduped, mixed, packed = stage_outputs

    def count_doc_ids(rows):
        return Counter(row.doc_id for row in rows)

    assert Counter(
        row[0] for row in odd_rows + clean_rows + overlapping_rows
    ) - count_doc_ids(filtered) == Counter([1, 2, 3, 4, 10, 11])
    assert count_doc_ids(filtered) - count_doc_ids(doc_deduped) == Counter([5, 9, 201])
    text_by_id = {row.doc_id: row.text for row in substring_deduped}
    assert all(
        text_by_id[doc_id] == text
        for doc_id, text, _ in [*clean_rows, overlapping_rows[2]]
    )
    assert text_by_id[203] == f"{prose(203, 200)}2" and all(
        row.n_chars == len(row.text) for row in substring_deduped
    )
    assert (
        set(mixed) < set(substring_deduped) and max(count_doc_ids(mixed).values()) == 3
    )
    assert count_doc_ids(row for row in packed if row.piece == 0) == count_doc_ids(
        mixed
    )


def test_handles_empty_corpus(spark, tmp_path):
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
