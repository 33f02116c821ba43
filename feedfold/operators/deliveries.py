"""Routing, traffic metrics and object store reconciliation for queue notifications.

``events`` is the output of :func:`feedfold.sources.notifications.parse_object_events`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_percentile,
    array,
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    expr,
    lit,
    when,
)

from feedfold.feeds import MASTER, OBJECT, FeedRegistry, Layout
from feedfold.frames import aggregate_by, with_columns_evaluated_once, with_columns
from feedfold.functions.clock import (
    add_duration,
    truncate_to_period,
    seconds_between,
    utc_date,
)
from feedfold.functions.text import decode_form_urlencoded, hex_sort_key
from feedfold.joins import LookupTable
from feedfold.operators.ordered import max_before, with_running_aggregates
from feedfold.sources.notifications import (
    is_creation_event,
    explode_event_objects,
    parse_notifications,
)

LATE_AFTER = timedelta(minutes=15)


def route_events(events: DataFrame, registry: FeedRegistry) -> DataFrame:
    """Add each event's feed, along with the paths and display names of its upload and master."""
    layout = registry.layout
    has_feed = col("master_key").isNotNull()
    paths = {"upload_path": layout.path(), "master_path": layout.path("master_key")}
    display_names = {
        name: when(has_feed, value) for name, value in layout.display_names().items()
    }
    return registry.route(events).withColumns(paths | display_names)


def classify_notifications(
    notifications: DataFrame, registry: FeedRegistry
) -> DataFrame:
    """Classify notifications as ``rejected``, ``ignored`` or ``queued``; queued ones get a master and primary key."""
    is_upload = registry.layout.is_upload()
    return registry.route(parse_notifications(notifications)).select(
        "seq",
        when(is_upload, "queued")
        .when(~is_upload, "ignored")
        .otherwise("rejected")
        .alias("outcome"),
        *OBJECT,
        when(is_upload, col("master_key")).alias("master_key"),
        when(is_upload, col("primary_key")).alias("primary_key"),
    )


def traffic_by_folder(events: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """Count notifications and objects per bucket and top-level folder, flagging those that can trigger a merge."""
    return aggregate_by(
        with_columns(
            events,
            top_folder="left(object_key, instr(object_key, '/'))",
            is_admitted=layout.is_upload(),
        ),
        ["bucket_name", "top_folder", "is_admitted"],
        notification_count="count(*)",
        object_count="count(DISTINCT object_key)",
    )


def hourly_feed_traffic(
    events: DataFrame, registry: FeedRegistry, late_after: timedelta = LATE_AFTER
) -> DataFrame:
    """Count upload notifications, reported bytes and late deliveries per event-time hour and feed.

    All default feeds share a null ``priority``. Events without a valid event time fall back to ``received_at``.
    Sizes are sender-reported, so a sum that overflows 64 bits returns null instead of failing the job.
    """
    uploads = registry.route(
        events.filter(is_creation_event() & registry.layout.is_upload())
    )
    return aggregate_by(
        uploads.withColumn(
            "hour_start",
            truncate_to_period(
                coalesce("event_time", "received_at"), timedelta(hours=1)
            ),
        ),
        ["hour_start", "priority"],
        notification_count="count(*)",
        announced_bytes="try_cast(sum(CAST(zeroifnull(object_size) AS DECIMAL(19))) AS BIGINT)",
        late_count=count_if(
            col("received_at") > add_duration("event_time", late_after)
        ),
    )


def delivery_lag_percentiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate daily percentiles of delivery lag in seconds, with at most 0.05 percent rank error."""
    with_lag = with_columns_evaluated_once(
        events, lag=seconds_between("event_time", "received_at")
    ).filter("lag IS NOT NULL")
    daily_stats = aggregate_by(
        with_lag.withColumn("received_day", utc_date("received_at")),
        ["received_day"],
        notification_count="count(*)",
        lags=approx_percentile(
            "lag", [percent / 100 for percent in percentiles], 2_000
        ),
    )
    percentile_exprs = [
        f"lags[{index}] AS p{percent}_seconds"
        for index, percent in enumerate(percentiles)
    ]
    return daily_stats.selectExpr(
        "received_day", "notification_count", *percentile_exprs
    )


def reconcile_with_listing(events: DataFrame, listing: DataFrame) -> DataFrame:
    """Check whether each event's exact object key is in the listing and whether the object's size has changed."""
    size_lookup = LookupTable(listing.select(*OBJECT, "size_bytes"), OBJECT)
    return size_lookup.join(events, ["seq"], "left").selectExpr(
        "seq",
        "size_bytes IS NOT NULL AS is_stored",
        "zeroifnull(size_bytes) AS stored_bytes",
        "object_size != size_bytes AS size_differs",
    )


def find_missed_uploads(
    events: DataFrame, listing: DataFrame, layout: Layout = Layout()
) -> DataFrame:
    """Find stored uploads that are never merged because only a notification's first record is used, undecoded.

    ``reason`` is ``encoded_key`` if a first record has the file's key in form-urlencoded format,
    ``later_record`` if only a later record references it, and ``unannounced`` otherwise.
    """
    key_variants = create_map(
        lit(True), "key", lit(False), decode_form_urlencoded(col("key"))
    )
    event_objects = explode_event_objects(events).select(
        "*", explode(key_variants).alias("is_verbatim", "object_key")
    )
    notified_uploads = aggregate_by(
        event_objects.filter(layout.is_upload()),
        OBJECT,
        is_merged="bool_or(place = 0 AND is_verbatim)",
        in_first_record="bool_or(place = 0)",
    )
    uploads = listing.filter(layout.is_upload()).join(
        notified_uploads, list(OBJECT), "left"
    )
    reason = """CASE WHEN in_first_record THEN 'encoded_key'
                     WHEN NOT in_first_record THEN 'later_record'
                     ELSE 'unannounced' END AS reason"""
    return uploads.filter("is_merged IS NOT TRUE").selectExpr(*OBJECT, reason)


def find_out_of_order_events(events: DataFrame) -> DataFrame:
    """Find events delivered after an event with a higher sequencer for the same object.

    ``newer_seq`` is the first delivery of the event with the highest sequencer seen so far.
    """
    ranked = with_columns_evaluated_once(
        events, rank=hex_sort_key(col("sequencer"))
    ).filter("rank IS NOT NULL")
    sort_key = expr("struct(rank, ~seq AS earliness, seq)")
    with_running_max = with_running_aggregates(
        ranked.select("seq", *OBJECT, "rank"),
        OBJECT,
        ["seq"],
        newest=max_before(sort_key),
    )
    return with_running_max.filter("newest.rank > rank").selectExpr(
        "seq", *OBJECT, "newest.seq AS newer_seq"
    )


def get_master_activity(events: DataFrame, registry: FeedRegistry) -> DataFrame:
    """Map creation events to their master, with ``is_upload`` distinguishing uploads from master writes."""
    layout = registry.layout
    creation_events = events.filter(
        is_creation_event() & (layout.is_upload() | layout.is_master())
    )
    routed = registry.route(creation_events).withColumn("is_upload", layout.is_upload())
    master_key = "IF(is_upload, master_key, object_key) AS master_key"
    return routed.selectExpr(
        "seq", "bucket_name", master_key, "received_at", "is_upload"
    )


def match_uploads_to_writes(activity: DataFrame, max_wait: timedelta) -> DataFrame:
    """Match each upload from :func:`get_master_activity` to the first strictly later write of its master.

    ``write_seq`` and ``wait_seconds`` are null if no write follows within ``max_wait``. A match must fall in the
    upload's tumbling window of that length or the next, so this aggregates per master and window, which also works
    in streaming. Each upload's write is found by binary search; a range join would pair it with every nearby write.
    """
    period = truncate_to_period("received_at", max_wait)
    periods = when(col("is_upload"), array(period)).otherwise(
        array(period, add_duration(period, -max_wait))
    )
    event = "struct(received_at, seq)"
    grouped = aggregate_by(
        activity.withColumn("period", explode(periods)),
        [*MASTER, "period"],
        uploads=f"collect_set(IF(is_upload, {event}, NULL))",
        writes=f"sort_array(collect_set(IF(is_upload, NULL, {event})))",
    )
    step_sizes = "transform(sequence(int(log2(size(writes) + 1)), 0), power -> shiftleft(1, power))"
    next_offset = "IF(get(writes, passed + jump - 1).received_at <= upload.received_at, passed + jump, passed)"
    next_write = (
        f"get(writes, aggregate({step_sizes}, 0, (passed, jump) -> {next_offset}))"
    )
    pairs = f"transform(uploads, upload -> struct(upload.seq, upload.received_at, {next_write} AS write))"
    is_on_time = col("write.received_at") <= add_duration("received_at", max_wait)
    return grouped.selectExpr(*MASTER, f"inline({pairs})").select(
        "seq",
        *MASTER,
        "received_at",
        when(is_on_time, col("write.seq")).alias("write_seq"),
        when(is_on_time, seconds_between("received_at", "write.received_at")).alias(
            "wait_seconds"
        ),
    )
