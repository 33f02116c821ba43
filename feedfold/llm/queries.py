"""Predefined jobs that apply one operator to a whole table. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad

from feedfold.frames import repartition_to_cores
from feedfold.llm import (
    embeddings,
    host_quality,
    licenses,
    lm_scoring,
    mixing,
    packing,
    repeats,
    simhash,
    tokens,
)
from feedfold.llm.line_quality import LineQualityModel
from feedfold.llm.url_filters import ALLOW, BLOCK, apply_url_rules, create_rules_df

SOURCE_WEIGHTS = mixing.cycling_weights([5, 2, 1])
TOKENIZER = "byte_bpe_50k.json"
MIN_GOOD_SCORE = 0.7
URL_RULES = [
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
]

# DuckDB SQL equivalent of url_verdicts, evaluating every rule against every page.
URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}), places AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           row_number() OVER () AS place
    FROM pages
)
SELECT page_id, places.host, places.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM places
LEFT JOIN rules ON ends_with('.' || places.host, '.' || rules.host) AND starts_with(places.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY place ORDER BY length(rule) DESC) = 1
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence, and report removal statistics per document."""
    deduped_df = repeats.remove_duplicate_substrings(
        _read_table(spark, data_dir, "documents", "doc_id", "text")
    )
    removed_bytes_expr = (
        "aggregate(removed, 0L, (bytes, span) -> bytes + span.end - span.start)"
    )
    return deduped_df.selectExpr(
        "doc_id",
        f"length(kept_bytes) + {removed_bytes_expr} AS n_bytes",
        f"{removed_bytes_expr} AS n_removed",
        "bigint(cardinality(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings connected by a cosine similarity of at least 0.9, and keep the first of each group."""
    vectors_df = _read_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    return embeddings.group_similar_embeddings(vectors_df, min_cosine=0.9).drop(
        "embedding"
    )


def host_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and mark documents as kept if they pass all rules and their source rarely fails."""
    metrics_df = host_quality.with_quality_metrics(
        _read_table(spark, data_dir, "documents", "doc_id", "source", "text")
    )
    verdicts_df = host_quality.evaluate_host_quality(metrics_df.drop("text"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return verdicts_df.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "rule_failed",
        "host_failure_rate",
        "host_blocked",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL."""
    return apply_url_rules(
        _read_table(spark, data_dir, "pages", "page_id", "url"),
        create_rules_df(spark, URL_RULES),
    ).drop("url")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    fingerprints_df = simhash.with_fingerprints(
        _read_table(spark, data_dir, "documents", "doc_id", "text")
    )
    groups_df = simhash.group_near_duplicates(fingerprints_df.drop("text"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document as comma-separated labels."""
    scanned_df = licenses.scan_licenses(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    )
    label_cols = {name: array_join(name, ",") for name in ("base_labels", "labels")}
    return scanned_df.withColumns(label_cols).drop("text", "detections")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a line quality model on the labels, holding out one of four folds, and score every document."""
    documents = _read_table(spark, data_dir, "documents", "doc_id", "text")
    held_out = _is_held_out(folds=4)
    model = LineQualityModel.fit(
        documents,
        _read_table(spark, data_dir, "labels", "doc_id", "quality").filter(~held_out),
    )
    predicted = (col("score") >= MIN_GOOD_SCORE).cast("int")
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model, holding out one of seven folds, and score every document."""
    return lm_scoring.score_documents(
        _read_table(spark, data_dir, "documents", "doc_id", "text"),
        _is_held_out(folds=7),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with weights 5, 2, 1, and report the number of words sampled from each document."""
    documents = _read_table(spark, data_dir, "documents", "doc_id", "source", "text")
    sizes_df = documents.select(
        "doc_id", "source", mixing.word_count(col("text")).alias("size")
    )
    balanced_df = mixing.balance_sources(sizes_df, SOURCE_WEIGHTS)
    return balanced_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "rate",
        "copies",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, and return each piece's sequence and offset."""
    return packing_plan(_read_table(spark, data_dir, "documents", "doc_id", "text"))


def packing_plan(documents: DataFrame) -> DataFrame:
    """Tokenize and pack the given documents, replacing each piece's token ids with a CRC32 checksum."""
    pieces_df = tokens.tokenize_and_split(
        documents, tokens.get_tokenizer_path(TOKENIZER)
    )
    return packing.pack(pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _is_held_out(folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the held-out fold. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(2)


def _read_table(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    return repartition_to_cores(
        spark.read.parquet(f"{data_dir}/{table}.parquet").select(*columns)
    )
