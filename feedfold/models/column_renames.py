"""Detect upload columns that are likely renamed master columns.

Merging such an upload clears the old column for the uploaded keys and permanently adds a second column. Each column
that the upload adds is compared with those it omits, using four similarity metrics. Each metric represents a column
as a set of weighted features, and scores two columns by the share of one's features that also occur in the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    create_map,
    desc,
    explode,
    format_string,
    lit,
    regexp_extract_all,
    regexp_replace,
    row_number,
    size,
    transform,
    xxhash64,
)

from feedfold.feeds import MASTER, OBJECT, FeedRegistry
from feedfold.frames import aggregate_by, with_columns_evaluated_once
from feedfold.functions.text import ascii_lower, text_shape
from feedfold.sources.csv_objects import (
    explode_columns,
    parse_objects,
    filter_well_formed,
)
from feedfold.workspace import materialize

# Weight of each similarity metric in the overall score.
WEIGHTS = {
    "name_similarity": 0.35,
    "shape_similarity": 0.3,
    "value_overlap": 0.2,
    "same_position": 0.15,
}


def suggest_renames(
    objects: DataFrame, registry: FeedRegistry, min_score: float = 0.45
) -> DataFrame:
    """Match each upload's added columns to the most similar omitted master columns.

    A pair is returned if it is a mutual best match and its ``score``, between 0 and 1, exceeds
    ``min_score``. At the default threshold, matching value shape and column position alone are not enough. The
    per-metric scores are also returned for manual review.
    """
    parsed = filter_well_formed(parse_objects(objects, registry))
    files = materialize(
        parsed.select(*OBJECT, "master_key", "is_upload", "columns", "rows"),
        "parsed-files",
    )
    added, omitted = _differing_columns(files)

    upload_profiles = _profile_columns(
        added, "object_key", "omitted"
    ).withColumnRenamed("column_name", "upload_column")
    master_profiles = _profile_columns(omitted).withColumnsRenamed(
        {"column_name": "master_column", "share": "master_share"}
    )
    shared_features = upload_profiles.join(
        master_profiles, [*MASTER, "kind", "trait"]
    ).filter("array_contains(omitted, master_column)")
    similarity_exprs = {
        metric: f"round(greatest(sum(IF(kind = '{metric}', share, 0)), sum(IF(kind = '{metric}', master_share, 0))), 6)"
        for metric in WEIGHTS
    }
    pairs = aggregate_by(
        shared_features,
        [*OBJECT, "master_key", "upload_column", "master_column"],
        **similarity_exprs,
    )
    scored = pairs.withColumn(
        "score",
        F.round(sum(col(metric) * weight for metric, weight in WEIGHTS.items()), 6),
    )

    def is_best_match(partition_col: str, candidate_col: str) -> Column:
        return (
            row_number().over(
                Window.partitionBy(*OBJECT, partition_col).orderBy(
                    desc("score"), candidate_col
                )
            )
            == 1
        )

    is_mutual = is_best_match("upload_column", "master_column") & is_best_match(
        "master_column", "upload_column"
    )
    candidates = scored.filter(col("score") > min_score).withColumn(
        "is_mutual", is_mutual
    )
    return candidates.filter("is_mutual").drop("is_mutual")


def _differing_columns(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the values of added upload columns and omitted master columns, for uploads that both add and omit columns."""
    uploads = files.filter("is_upload")
    masters = files.filter("NOT is_upload")
    header_diffs = uploads.join(
        masters.selectExpr(*MASTER, "columns AS held"), list(MASTER)
    ).selectExpr(
        *OBJECT,
        "master_key",
        "array_except(columns, held) AS added",
        "array_except(held, columns) AS omitted",
    )
    drifted_headers = materialize(
        header_diffs.filter("size(added) > 0 AND size(omitted) > 0"), "drifted-headers"
    )
    omitted_by_master = aggregate_by(
        drifted_headers.selectExpr(*MASTER, "explode(omitted) AS name"),
        MASTER,
        missed="collect_set(name)",
    )
    added = explode_columns(
        uploads.join(drifted_headers, [*OBJECT, "master_key"])
    ).filter("array_contains(added, column_name)")
    omitted = explode_columns(masters.join(omitted_by_master, list(MASTER))).filter(
        "array_contains(missed, column_name)"
    )
    return added, omitted


def _profile_columns(columns_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute the relative frequency (``share``) of each feature (``trait``) per column and metric (``kind``)."""
    normalized_name = regexp_replace(
        ascii_lower(col("column_name")), r"[^\p{L}0-9]", ""
    )
    feature_exprs = {
        "name_similarity": regexp_extract_all(
            format_string("^%s$", normalized_name), lit("(?=(...))")
        ),
        "shape_similarity": transform("values", text_shape),
        "value_overlap": col("values"),
        "same_position": array(col("column_no").cast("string")),
    }
    features_by_metric = create_map(
        *[
            expr
            for metric, features in feature_exprs.items()
            for expr in (lit(metric), features)
        ]
    )
    group_keys = [*MASTER, *extra_keys, "column_name"]
    features_df = with_columns_evaluated_once(
        columns_df.select(
            *group_keys, explode(features_by_metric).alias("kind", "traits")
        ),
        total=size("traits"),
    )
    return (
        features_df.select(
            *group_keys, "kind", "total", explode("traits").alias("trait")
        )
        .groupBy(*group_keys, "kind", xxhash64("trait").alias("trait"))
        .agg((count("*") / F.max("total")).alias("share"))
    )
