"""Reports on object store inventory and feed registry coverage.

These reports do not parse files. Unless file contents are compared, ``objects`` can be a metadata-only listing.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2

from feedfold.feeds import MASTER, OBJECT, FeedRegistry
from feedfold.frames import aggregate_by, broadcast_if_small, stack
from feedfold.functions.clock import add_duration, seconds_between
from feedfold.functions.sql import total
from feedfold.functions.text import mask_digit_runs
from feedfold.operators.ordered import last_before, with_running_aggregates
from feedfold.sources.csv_objects import select_csv_objects
from feedfold.workspace import checkpoint_rows

STALE_AFTER = timedelta(days=7)


def storage_by_master(objects: DataFrame, registry: FeedRegistry) -> DataFrame:
    """Return the bytes used by each master and by its uploads, with 0 where either is absent."""
    return aggregate_by(
        select_csv_objects(objects, registry),
        MASTER,
        master_bytes=total("size_bytes", where="NOT is_upload"),
        upload_count="count_if(is_upload)",
        upload_bytes=total("size_bytes", where="is_upload"),
        largest_upload_bytes="max(IF(is_upload, size_bytes, 0))",
    )


def find_duplicate_uploads(objects: DataFrame, registry: FeedRegistry) -> DataFrame:
    """Find uploads that duplicate the content of an earlier upload to the same master, with the original's key.

    Files are compared by size and SHA-256 digest to avoid shuffling their contents.
    """
    uploads = select_csv_objects(objects, registry).filter(
        "is_upload AND size_bytes > 0"
    )
    dedup_keys = [*MASTER, "size_bytes", "digest"]
    digests = uploads.withColumn("digest", sha2("file_text", 256)).select(
        *dedup_keys, "modified_at", "object_key"
    )
    digests = checkpoint_rows(digests)

    original_key = "min_by(object_key, struct(modified_at, object_key))"
    duplicate_groups = aggregate_by(
        digests, dedup_keys, original_key=original_key, copies="count(*)"
    ).filter("copies > 1")
    duplicates = digests.join(broadcast_if_small(duplicate_groups), dedup_keys).filter(
        "object_key != original_key"
    )
    return duplicates.select(*OBJECT, "master_key", "original_key", "size_bytes")


def feed_overlap(objects: DataFrame, registry: FeedRegistry) -> DataFrame:
    """Count the objects each feed matches and those it takes precedence for, and list the feeds that shadow it."""
    matching_feeds = objects.selectExpr(
        f"{registry.matching_priorities('object_key')} AS rivals"
    )
    match_counts = aggregate_by(matching_feeds, ["rivals"], objects="count(*)")
    matches = match_counts.selectExpr(
        "objects", "get(rivals, 0) AS winner", "explode(rivals) AS priority"
    )
    return aggregate_by(
        registry.to_table(objects.sparkSession).join(matches, "priority", "left"),
        ["priority", "feed_name"],
        matched_count=total("objects"),
        won_count=total("objects", where="winner = priority"),
        shadowed_by="sort_array(collect_set(winner) FILTER (WHERE winner != priority))",
    )


def suggest_feed_patterns(objects: DataFrame, registry: FeedRegistry) -> DataFrame:
    """Group uploads routed to the default feed by a key pattern that could be registered for them."""
    unmatched_uploads = select_csv_objects(objects, registry).filter(
        "is_upload AND route = 'default'"
    )
    return aggregate_by(
        unmatched_uploads.withColumn("family", mask_digit_runs(col("object_key"))),
        ["family"],
        upload_count="count(*)",
        bucket_count="count(DISTINCT bucket_name)",
        total_bytes="sum(size_bytes)",
        example_key="min(object_key)",
    )


def compute_feed_freshness(
    objects: DataFrame, registry: FeedRegistry, stale_after: timedelta = STALE_AFTER
) -> DataFrame:
    """Report the last upload time, longest gap between uploads and staleness per bucket and registered feed.

    A feed is listed for each bucket containing one of its uploads or its master. Staleness is measured from the
    newest object in the store, so the report does not depend on when it is run.
    """
    feed_columns = ["bucket_name", "priority"]
    routed = registry.route(objects.filter(registry.layout.is_upload()))
    uploads = routed.filter("route = 'registered'").select(*feed_columns, "modified_at")
    uploads = with_running_aggregates(
        uploads,
        feed_columns,
        ["modified_at"],
        previous_at=last_before(col("modified_at")),
    )

    masters = objects.filter(
        col("object_key").isin([feed.master_key for feed in registry.feeds])
    )
    feed_priorities = (
        f"explode({registry.feeds_of_master('object_key')}.priority) AS priority"
    )
    report = aggregate_by(
        stack([uploads, masters.selectExpr("bucket_name", feed_priorities)]),
        feed_columns,
        upload_count="count(modified_at)",
        last_upload_at="max(modified_at)",
        longest_gap_seconds=F.max(seconds_between("previous_at", "modified_at")),
    )
    as_of = objects.agg(F.max("modified_at")).scalar()
    return report.withColumn(
        "is_stale",
        (col("upload_count") == 0)
        | (add_duration("last_upload_at", stale_after) < as_of),
    )
