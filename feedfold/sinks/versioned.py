"""Atomic commits across multiple tables.

::

    <root>/<table>/version=<name>/...    data written by one commit
    <root>/commits/<shard>/<name>        empty commit marker, created last

Readers only see versions with a commit marker, so a failed job leaves only orphan files. Committed data is never
overwritten, which also makes this safe on object storage. One writer per root is assumed; a concurrent writer is
detected unless both commit at the same instant.

Commit cost does not grow with history: only the latest shard of markers is listed, and append-only tables are
compacted incrementally so that reads touch only a few directories.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedfold import filesystem
from feedfold.frames import join_null_safe, create_empty_df

_COMMITS_PER_SHELF = 256
# Compaction intervals: a commit whose number is a multiple of N compacts the last N commits, including itself.
_SPANS = (4096, 256, 16, 1)


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits during a write, making its result stale."""


@dataclass(frozen=True, order=True)
class Version:
    """Identifies a commit. ``progress`` is a writer-defined high-water mark of the input consumed."""

    number: int
    progress: int
    attempt: str

    @property
    def name(self) -> str:
        return f"{self.number:06d}_{self.progress}_{self.attempt}"

    @classmethod
    def named(cls, name: str) -> Version:
        number, progress, attempt = name.split("_")
        return cls(int(number), int(progress), attempt)


class VersionedFolder:
    """A directory of tables that are modified only through atomic commits."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._open_shelf: int | None = None

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there are no commits."""
        if (shard := self._open_shelf) is None:
            # A crash can leave the last shard empty, so start from the previous one.
            shard = (
                max(
                    [
                        1,
                        *map(
                            int,
                            filesystem.child_names(self.spark, f"{self.root}/commits"),
                        ),
                    ]
                )
                - 1
            )
        latest = max(self._shelf(shard), default=None)
        while (
            latest
            and latest.number % _COMMITS_PER_SHELF == 0
            and (next_versions := self._shelf(shard + 1))
        ):
            latest, shard = max(next_versions), shard + 1
        self._open_shelf = shard
        return latest

    def has_reached(self, progress: int) -> bool:
        """Return whether input up to ``progress`` is already committed, e.g. when a stream replays a batch."""
        latest = self.latest()
        return latest is not None and latest.progress >= progress

    @contextmanager
    def commit(self, progress: int = 0) -> Iterator[Version]:
        """Yield a new version and commit it if the ``with`` block exits without an error.

        The committed ``progress`` never decreases.
        """
        base_version = self.latest()
        number, progress = (
            (base_version.number + 1, max(progress, base_version.progress))
            if base_version
            else (1, progress)
        )
        version = Version(number, progress, uuid.uuid4().hex[:12])
        yield version
        if self.latest() != base_version:
            raise ConcurrentWriteError(f"{self.root} was changed by another writer")
        filesystem.create_marker(
            self.spark, f"{self.root}/commits/{_get_shard_index(number)}/{version.name}"
        )

    def path(self, table: str, version: Version) -> str:
        """Return the partition path of ``table`` for the given version."""
        return f"{self.root}/{table}/version={version.name}"

    def write(self, table: str, version: Version, rows: DataFrame) -> None:
        """Write a version's partition of a Parquet table."""
        rows.write.parquet(self.path(table, version))

    def append(
        self,
        table: str,
        version: Version,
        rows: DataFrame,
        condense: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append rows to a Parquet table. Every commit must append to the table.

        :param condense: drops superseded rows when earlier partitions are compacted into this one.
        """
        if versions_to_compact := self._parts(
            version.number - 1, after=version.number - _get_commit_span(version.number)
        ):
            combined_df = rows.unionByName(
                self.read(table, rows.schema, versions_to_compact)
            )
            rows = condense(combined_df) if condense else combined_df.hint("rebalance")
        self.write(table, version, rows)

    def parts(self, as_of: Version | None = None) -> list[Version]:
        """List the versions needed to read all rows appended up to ``as_of``, which defaults to the latest commit."""
        as_of = as_of or self.latest()
        return (
            [*self._parts(as_of.number - _get_commit_span(as_of.number)), as_of]
            if as_of
            else []
        )

    def read(
        self,
        table: str,
        schema: StructType | str,
        versions: Sequence[Version] | None = None,
    ) -> DataFrame:
        """Read the given versions of a Parquet table, defaulting to all appended rows.

        If ``schema`` has a ``version`` column, it is populated with the version name.
        """
        selected_versions = self.parts() if versions is None else versions
        return self.read_paths(
            table, schema, [self.path(table, version) for version in selected_versions]
        )

    def read_paths(
        self, table: str, schema: StructType | str, paths: list[str]
    ) -> DataFrame:
        """Like :meth:`read`, but for specific directories or files of the table."""
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if not paths:
            return create_empty_df(self.spark, struct_type)
        reader = (
            self.spark.read.format("parquet")
            .schema(struct_type)
            .option("basePath", f"{self.root}/{table}")
        )
        df = filesystem.load(self.spark, reader, paths)
        return df if "version" in struct_type.names else df.drop("version")

    def read_latest(
        self, table: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the latest snapshot of a Parquet table that every commit rewrites. Defaults to the stored schema."""
        latest = self.latest()
        if latest is None and schema is None:
            raise FileNotFoundError(f"nothing has been published under {self.root}")
        return self.read(
            table, schema or self.schema_of(table, latest), [latest] if latest else []
        )

    def schema_of(self, table: str, version: Version) -> StructType:
        """Return the schema of a Parquet table at the given version."""
        return filesystem.load(
            self.spark, self.spark.read.format("parquet"), [self.path(table, version)]
        ).schema

    def _shelf(self, shard: int) -> list[Version]:
        return [
            Version.named(name)
            for name in filesystem.child_names(
                self.spark, f"{self.root}/commits/{shard}"
            )
        ]

    def _parts(self, number: int, after: int = 0) -> list[Version]:
        commit_numbers = set()
        while number > after:
            commit_numbers.add(number)
            number -= _get_commit_span(number)
        shards = map(self._shelf, set(map(_get_shard_index, commit_numbers)))
        return sorted(
            version
            for shard in shards
            for version in shard
            if version.number in commit_numbers
        )


def append_if_absent(
    spark: SparkSession, root: str, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append the rows whose ``keys`` are not yet in the table at ``root``, and return the full table.

    This is idempotent: reloading the same rows adds nothing.
    """
    folder = VersionedFolder(spark, root)
    with folder.commit() as version:
        existing_keys_df = folder.read("rows", rows.schema).select(*keys)
        folder.append(
            "rows", version, join_null_safe(rows, existing_keys_df, keys, "left_anti")
        )
    return folder.read("rows", rows.schema)


def _get_shard_index(number: int) -> int:
    return (number - 1) // _COMMITS_PER_SHELF


def _get_commit_span(number: int) -> int:
    return next(span for span in _SPANS if number % span == 0)
