"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return the document columns; extra input columns are ignored regardless of name. Empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from feedfold.frames import repartition_to_cores
from feedfold.llm import host_quality, mixing, queries, repeats, simhash
from feedfold.workspace import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null or empty text) or come from a blocked source."""
    metrics_df = host_quality.with_quality_metrics(docs.select(DOCUMENT_COLUMNS))
    return (
        host_quality.evaluate_host_quality(metrics_df)
        .filter("kept")
        .select(DOCUMENT_COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates with SimHash, keeping exactly one row per group: the one with the smallest id."""
    fingerprinted_df = simhash.with_fingerprints(
        docs.select(DOCUMENT_COLUMNS), shingle_words=4
    )
    return simhash.drop_near_duplicates(fingerprinted_df, max_distance=4).select(
        DOCUMENT_COLUMNS
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate substrings of 100 bytes or more, keeping the first occurrence, and drop documents left empty."""
    deduped_df = repeats.remove_duplicate_substrings(
        docs.select(DOCUMENT_COLUMNS), min_bytes=100, whole_characters=True
    )
    text = col("kept_bytes").cast("string")
    updated_df = deduped_df.withColumns(
        {"text": text, "n_chars": length(text).cast("long")}
    )
    return updated_df.filter("text != ''").select(DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times so that each source's share of words matches its target weight."""
    sized_df = docs.select(
        *DOCUMENT_COLUMNS, mixing.word_count(col("text")).alias("size")
    )
    return mixing.repeat_rows(
        mixing.balance_sources(sized_df, queries.SOURCE_WEIGHTS)
    ).select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, treating duplicates separately, and assign each chunk a position in a sequence."""
    return queries.packing_plan(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's documents. Each result is written as Parquet to ``spark.checkpoint.dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, repartition_to_cores(docs), sf_dir), name)
    return docs
