"""Feed definitions and routing of object keys to feeds.

A *feed* describes a type of input file: its key pattern, CSV dialect, primary key column and target master table.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import asdict, dataclass, fields
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from feedfold.frames import with_columns_evaluated_once
from feedfold.functions.csv_text import Dialect
from feedfold.functions.globs import matches_glob
from feedfold.functions.sql import Sql, literal
from feedfold.functions.text import strip_prefix

# Key columns that identify a stored object and a master.
OBJECT = ("bucket_name", "object_key")
MASTER = ("bucket_name", "master_key")

FEED_SCHEMA = (
    "priority bigint, feed_name string, key_pattern string, master_key string, primary_key string, "
    "field_delimiter string, text_qualifier string"
)
MAX_FEEDS = 10_000

_FEEDS_TYPE = f"array<struct<{FEED_SCHEMA}>>"


@dataclass(frozen=True)
class Layout:
    """Folder layout of a bucket, and defaults for uploads that match no registered feed."""

    landing_folder: str = "user/"
    master_folder: str = "mstr/"
    default_key: str = "Id"
    storage_root: str = "s3://"

    def is_upload(self, key_col: str = "object_key") -> Column:
        """Check whether a key is in the landing folder. Masters are not, so writing one does not trigger a merge."""
        return col(key_col).startswith(self.landing_folder)

    def is_master(self, key_col: str = "object_key") -> Column:
        """Check whether a key is in the master folder."""
        return col(key_col).startswith(self.master_folder)

    def path(self, key_col: str = "object_key") -> Column:
        """Return the full path of a key in the row's bucket."""
        return concat(lit(self.storage_root), "bucket_name", lit("/"), key_col)

    def display_names(self) -> dict[str, Column]:
        """Return the upload and master file name columns used in reports."""
        return {
            "stg_file_name": strip_prefix(col("object_key"), self.landing_folder),
            "mstr_file_name": strip_prefix(col("master_key"), self.master_folder),
        }


@dataclass(frozen=True)
class Feed:
    """A registry entry. If several patterns match a key, the lowest priority value takes precedence.

    A default feed, which is derived from a key rather than registered, has no priority.
    """

    priority: int | None
    feed_name: str
    key_pattern: str
    master_key: str
    primary_key: str
    field_delimiter: str = Dialect.delimiter
    text_qualifier: str = Dialect.quote

    @property
    def dialect(self) -> Dialect:
        """The CSV dialect of the feed's uploads."""
        return Dialect(self.field_delimiter, self.text_qualifier)


class FeedRegistry:
    """The registered feeds.

    The registry is configuration and does not grow with the data. It is compiled into expressions, so routing
    needs no join or shuffle and works on both streaming and batch DataFrames.
    """

    def __init__(self, feeds: Iterable[Feed] = (), layout: Layout = Layout()) -> None:
        self.feeds = sorted(feeds, key=lambda feed: feed.priority)
        self.layout = layout
        if len({feed.priority for feed in self.feeds}) < len(self.feeds):
            raise ValueError("two feeds have the same priority")

    @classmethod
    def from_table(cls, feeds: DataFrame, layout: Layout = Layout()) -> FeedRegistry:
        """Load the registry from a DataFrame with the fields of :class:`Feed`. Null dialect fields use defaults."""
        rows = feeds.select(*[field.name for field in fields(Feed)]).take(MAX_FEEDS + 1)
        if len(rows) > MAX_FEEDS:
            raise ValueError(f"a registry holds at most {MAX_FEEDS} feeds")
        feed_configs = [
            {name: value for name, value in row.asDict().items() if value is not None}
            for row in rows
        ]
        return cls([Feed(**config) for config in feed_configs], layout)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the registry as a DataFrame."""
        return spark.range(1, numPartitions=1).selectExpr(f"inline({self._entries()})")

    def dialects(self) -> list[Dialect]:
        """List the distinct CSV dialects a stored file can use, starting with the default."""
        return list(dict.fromkeys([Dialect(), *(feed.dialect for feed in self.feeds)]))

    def feed_for(self, key: str) -> Feed | None:
        """Return the feed for a single object key, using the same rules as :meth:`route`."""
        layout = self.layout
        name = key.removeprefix(self.layout.landing_folder)
        default_feed = Feed(
            None, name, key, layout.master_folder + name, layout.default_key
        )
        matching_feeds = (
            feed for feed in self.feeds if fnmatchcase(key, feed.key_pattern)
        )
        return next(
            matching_feeds,
            default_feed if key.startswith(layout.landing_folder) else None,
        )

    def route(self, df: DataFrame) -> DataFrame:
        """Add the feed columns for each row's ``object_key``.

        ``route`` is ``registered`` if a pattern matches. Unmatched keys in the landing folder get a ``default``
        feed with a dedicated master of the same name. All other keys get ``none`` and null feed
        columns. ``priority`` is null unless the feed is registered.
        """
        return with_columns_evaluated_once(
            df, _feed=f"coalesce({self._registered_feed()}, {self._default_feed()})"
        ).selectExpr(
            "* EXCEPT (_feed)",
            """CASE WHEN _feed IS NULL THEN 'none'
                    WHEN _feed.priority IS NULL THEN 'default'
                    ELSE 'registered' END AS route""",
            "_feed.* EXCEPT (key_pattern)",
        )

    def matching_priorities(self, key: Sql) -> Sql:
        """List the priorities of all feeds whose pattern matches ``key``, in order of precedence."""
        matches = [
            f"IF({matches_glob(key, feed.key_pattern)}, {feed.priority}, NULL)"
            for feed in self.feeds
        ]
        return f"array_compact(CAST(array({', '.join(matches)}) AS array<bigint>))"

    def feeds_of_master(self, master_key: Sql) -> Sql:
        """List the feeds that are merged into a master, ordered by priority."""
        by_master = defaultdict(list)
        for feed in self.feeds:
            by_master[feed.master_key].append(asdict(feed))
        return f"coalesce(try_element_at({_json_literal(by_master, f'map<string, {_FEEDS_TYPE}>')}, {master_key}), array())"

    def key_of_master(self, master_key: Sql) -> Sql:
        """Return the primary key column name of a master's first feed, or the default key if it has no feed."""
        return f"coalesce(get({self.feeds_of_master(master_key)}, 0).primary_key, {literal(self.layout.default_key)})"

    def _registered_feed(self) -> Sql:
        conditions = [
            matches_glob("object_key", feed.key_pattern) for feed in self.feeds
        ]
        when_clauses = " ".join(
            f"WHEN {condition} THEN {index}"
            for index, condition in enumerate(conditions)
        )
        return (
            f"get({self._entries()}, CASE {when_clauses} END)"
            if when_clauses
            else "NULL"
        )

    def _default_feed(self) -> Sql:
        layout = self.layout
        name = f"substr(object_key, {len(layout.landing_folder) + 1})"
        feed = f"""struct(
            bigint(NULL) AS priority,
            {name} AS feed_name,
            object_key AS key_pattern,
            {literal(layout.master_folder)} || {name} AS master_key,
            {literal(layout.default_key)} AS primary_key,
            {literal(Dialect.delimiter)} AS field_delimiter,
            {literal(Dialect.quote)} AS text_qualifier)"""
        return f"IF(startswith(object_key, {literal(layout.landing_folder)}), {feed}, NULL)"

    def _entries(self) -> Sql:
        return _json_literal([asdict(feed) for feed in self.feeds], _FEEDS_TYPE)


def _json_literal(value: object, type_name: str) -> Sql:
    return f"from_json({literal(json.dumps(value), type_name)})"
