"""Versioned storage for masters. Each has its own directory, and only changed masters are rewritten.

::

    <root>/masters/version=<name>/master_folder=<label>/part-...
    <root>/catalog/version=<name>/...    one entry per master written by the commit; the latest is current

Masters are stored in a :class:`VersionedFolder`, so they are committed atomically with the results and
audit records that describe the change, and previous versions remain readable.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    broadcast,
    concat_ws,
    length,
    lit,
    regexp_replace,
    sha2,
    substring,
)

from feedfold import filesystem
from feedfold.compression import compression_extension
from feedfold.feeds import MASTER
from feedfold.frames import (
    aggregate_by,
    create_empty_df,
    conform_to_schema,
    stack,
    with_columns,
    with_constants,
)
from feedfold.functions.csv_text import Dialect, format_record
from feedfold.functions.sql import column, literal
from feedfold.functions.values import value_or_null
from feedfold.joins import LookupTable
from feedfold.operators.master_state import ROW_ORDER, MasterState
from feedfold.operators.upsert import (
    ARRIVAL_ORDER,
    LINE_NO,
    data_columns,
    keep_last,
    union_by_name,
)
from feedfold.session import run_concurrently, using_settings
from feedfold.sinks.csv_files import (
    FOLDER_COLUMN,
    MAX_PARALLELISM_SETTINGS,
    format_cell,
    write_compressed_parts,
    write_csv,
    write_parts,
)
from feedfold.sinks.versioned import Version, VersionedFolder
from feedfold.sources.csv_files import to_record_texts
from feedfold.sources.csv_pieces import explode_numbered_rows, parse_chunks
from feedfold.sources.files import ReadSizes, read_files
from feedfold.workspace import checkpoint_rows

MAX_NAMED_FILES = 10_000
_PART_KEYS = [*MASTER, "file_name", "split_start"]


class MasterCatalog:
    """Tracks the current location of each master. ``names`` lists the string columns that identify a master."""

    def __init__(
        self,
        folder: VersionedFolder,
        names: Sequence[str],
        metadata_fields: Sequence[str] = (),
    ) -> None:
        self.spark = folder.spark
        self.folder = folder
        self.names = list(names)
        string_fields = [
            f"{name} string" for name in (*names, FOLDER_COLUMN, "held_in")
        ]
        self._schema = ", ".join([*string_fields, "commit_no int", *metadata_fields])

    def catalog(self, master_keys_df: DataFrame | None = None) -> DataFrame:
        """Return one row per master with its version (``held_in``) and ``path``, optionally filtered by key."""
        versions = self.folder.parts()
        entries_df = self.folder.read("catalog", self._schema, versions)
        if master_keys_df is not None:
            entries_df = entries_df.join(master_keys_df, self.names, "left_semi")
        masters_root = literal(f"{self.folder.root}/masters")
        path_expr = f"{masters_root} || '/version=' || held_in || '/{FOLDER_COLUMN}=' || {FOLDER_COLUMN} AS path"
        return (
            self._newest(entries_df) if len(versions) > 1 else entries_df
        ).selectExpr("*", path_expr)

    def entry(self, *key_values: str) -> Row | None:
        """Return the catalog entry for a master, or None if it has not been published."""
        predicates = [
            f"{key_col} = {literal(value)}"
            for key_col, value in zip(self.names, key_values, strict=True)
        ]
        return self.catalog().filter(" AND ".join(predicates)).first()

    def locate(self, *key_values: str) -> str | None:
        """Return the directory containing a master's current part files, or None if it has not been published."""
        entry = self.entry(*key_values)
        return entry.path if entry else None

    def written_by(self, *versions: Version) -> DataFrame:
        """Return the catalog entries created by the given versions, even if superseded or uncommitted."""
        entries_df = self.folder.read(
            "catalog", f"{self._schema}, version string", versions
        )
        return entries_df.filter("held_in = version").drop("version")

    def holding_versions(self, entries_df: DataFrame) -> list[Version]:
        """List the distinct versions referenced by the catalog entries. Each corresponds to one path to read."""
        return sorted(
            Version.named(name)
            for (name,) in entries_df.select("held_in").distinct().collect()
        )

    def _label(self) -> Column:
        """Build a master's directory name.

        Object keys can be too long or contain unsafe characters, so they are sanitized and a hash keeps them unique.
        """
        prefix = regexp_replace(
            substring(concat_ws("_", *self.names), 1, 80), "[^A-Za-z0-9.-]", "_"
        )
        digest = sha2(concat_ws("/", *map(length, self.names), *self.names), 256)
        return concat_ws("~", prefix, substring(digest, 1, 24))

    def _newest(self, entries_df: DataFrame) -> DataFrame:
        return keep_last(entries_df, self.names, ["commit_no"])

    def _register(self, version: Version, entries_df: DataFrame) -> None:
        location_cols = {
            FOLDER_COLUMN: self._label(),
            "held_in": lit(version.name),
            "commit_no": lit(version.number),
        }
        self.folder.append(
            "catalog",
            version,
            conform_to_schema(entries_df.withColumns(location_cols), self._schema),
            self._newest,
        )


class TableMasters(MasterCatalog):
    """Typed masters, stored as Parquet to preserve types, nulls and empty strings.

    Files contain the data columns, followed by the master's key columns and each row's source upload and line.
    """

    def publish(
        self,
        version: Version,
        merged_df: DataFrame,
        entries_df: DataFrame,
        gathered: DataFrame | None = None,
    ) -> None:
        """Replace the masters listed in ``entries_df`` with their rows in ``merged_df``, which may be empty.

        :param gathered: rows of additional masters, each already in one partition and written without repartitioning.
        """
        partitioned_df = merged_df.repartitionByRange(*self.names, *ARRIVAL_ORDER)
        labelled_df = (
            partitioned_df if gathered is None else partitioned_df.unionByName(gathered)
        ).withColumn(FOLDER_COLUMN, self._label())
        output_df = labelled_df.select(
            *map(column, data_columns(merged_df, *self.names)),
            *self.names,
            *ARRIVAL_ORDER,
            FOLDER_COLUMN,
        )
        writer = output_df.sortWithinPartitions(
            FOLDER_COLUMN, *ARRIVAL_ORDER
        ).write.partitionBy(FOLDER_COLUMN)
        with using_settings(merged_df.sparkSession, MAX_PARALLELISM_SETTINGS):
            run_concurrently(
                merged_df.sparkSession,
                lambda: writer.parquet(self.folder.path("masters", version)),
                lambda: self._register(version, entries_df),
                # Empty masters produce no data files, so persist the schema as an empty table.
                lambda: self.folder.write("columns", version, output_df.limit(0)),
            )

    def read(self, entries_df: DataFrame | None = None) -> DataFrame:
        """Read the master versions listed in ``entries_df``, defaulting to the current version of every master.

        Versions written with fewer columns or narrower types are widened to a common schema.
        """
        if (latest := self.folder.latest()) is None:
            raise FileNotFoundError(
                f"no master has been published under {self.folder.root}"
            )
        if entries_df is None and latest.number == 1:
            return self._rows_of(latest)
        master_versions_df = (
            self.catalog() if entries_df is None else entries_df
        ).selectExpr(*self.names, "held_in AS _version")
        version_lookup = LookupTable(master_versions_df, master_versions_df.columns)
        versions = sorted(
            {
                latest,
                *self.holding_versions(
                    version_lookup.table.selectExpr("_version AS held_in")
                ),
            }
        )
        version_dfs = [
            with_constants(self._rows_of(version), _version=version.name)
            for version in versions
        ]
        return version_lookup.join(
            reduce(union_by_name, version_dfs), ARRIVAL_ORDER, "left_semi"
        ).drop("_version")

    def _rows_of(self, version: Version) -> DataFrame:
        df = self.folder.read(
            "masters", self.folder.schema_of("columns", version), [version]
        )
        return df.select(
            *self.names,
            *map(column, data_columns(df, *self.names, FOLDER_COLUMN)),
            *ARRIVAL_ORDER,
        )


class CsvMasters(MasterCatalog):
    """Masters published as CSV."""

    def publish_table(self, version: Version, df: DataFrame) -> None:
        """Replace the masters that have rows in a typed DataFrame. Rows are written in ``line_no`` order."""
        cell_exprs = {
            name: format_cell(df.schema[name]) for name in data_columns(df, *self.names)
        }
        labelled_df = df.withColumn(FOLDER_COLUMN, self._label())
        run_concurrently(
            self.spark,
            lambda: write_csv(
                labelled_df, self.folder.path("masters", version), [LINE_NO], cell_exprs
            ),
            lambda: self._register(version, df.select(*self.names).distinct()),
        )

    def records(self) -> DataFrame:
        """Read the current files back as ``record_text``, with the header at ``row_no`` 0."""
        return self._read_back(split_fields=False).withColumnRenamed(
            "fields", "record_text"
        )

    def cells(self) -> DataFrame:
        """Read the current files back as ``cells``, with the header at ``row_no`` 0 and missing values as null."""
        cells_expr = f"IF(row_no = 0, fields, transform(fields, text -> {value_or_null('text')})) AS cells"
        return self._read_back(split_fields=True).selectExpr(
            *self.names, "row_no", cells_expr
        )

    def _read_back(self, split_fields: bool) -> DataFrame:
        catalog_df = self.catalog()
        latest = self.folder.latest()
        is_single_version = (
            latest
            and latest.number == 1
            and filesystem.exists(self.spark, self.folder.path("masters", latest))
        )
        versions = [latest] if is_single_version else self.holding_versions(catalog_df)
        paths = [self.folder.path("masters", version) for version in versions]
        folder_expr = "regexp_extract(file_path, '([^/]+/[^/]+)/[^/]+$')"
        current_df = catalog_df.selectExpr(
            *self.names, "substring_index(path, '/', -2) AS table"
        )
        texts_df = to_record_texts(
            read_files(self.spark, paths, ReadSizes()), Dialect()
        )
        chunks_df = parse_chunks(texts_df, Dialect(), folder_expr, split_fields).join(
            current_df, "table"
        )
        with_header_df = with_columns(
            chunks_df,
            rows="IF(is_first_piece, concat(array(header), rows), rows)",
            first_row="IF(is_first_piece, 0, first_row)",
        )
        return explode_numbered_rows(with_header_df, *self.names)


class MergedMasters(CsvMasters):
    """CSV masters that each have their own schema and serve as the base for incremental merges.

    Raw rows are stored as Parquet with their lineage (source commit, turn and row), and the CSV is generated from
    them. A master whose key ends in ``.gz``, ``.bz2``, ``.xz`` or ``.zip`` is compressed in that format.
    """

    def __init__(self, folder: VersionedFolder, turn_type: str = "bigint") -> None:
        metadata_schema = (
            "columns array<string>, column_types array<string>, column_classes array<int>, primary_key string, "
            f"key_kind string, is_malformed boolean, last_turn {turn_type}, size_bytes bigint, row_files array<string>"
        )
        super().__init__(folder, MASTER, [metadata_schema])
        self._row_schema = (
            f"bucket_name string, master_key string, key_text string, source_commit int, source_turn {turn_type}, "
            "source_row bigint, cells array<string>"
        )

    def publish(self, version: Version, masters: MasterState) -> None:
        """Replace the given masters. The catalog's ``size_bytes`` is each one's size as a single uncompressed file."""
        lines_df = self._write_rows(version, masters)
        aggregations = {
            "first_place": "min(place)",
            "has_header": "bool_or(source_row IS NULL)",
            "bytes": "sum(line_bytes)",
        }
        # Checkpoint so the CSV writer and the catalog share one aggregation over the stored lines.
        parts_df = checkpoint_rows(aggregate_by(lines_df, _PART_KEYS, **aggregations))
        sizes_df = aggregate_by(
            parts_df,
            MASTER,
            size_bytes="sum(bytes)",
            row_files="collect_set(file_name)",
        )
        run_concurrently(
            self.spark,
            lambda: self._write_csv(version, lines_df, parts_df, masters.headers),
            lambda: self._register(
                version, masters.headers.drop("size_bytes").join(sizes_df, list(MASTER))
            ),
        )

    def publish_nothing(self, version: Version) -> None:
        """Write an empty catalog update for a commit that changes no masters."""
        self._register(version, create_empty_df(self.spark, self._schema))

    def open(self, master_keys_df: DataFrame | None = None) -> MasterState:
        """Load the current state of the published masters, optionally filtered to ``master_keys_df``.

        Only the files containing those masters are read, unless there are more than :data:`MAX_NAMED_FILES`.
        """
        catalog_lookup = LookupTable(self.catalog(master_keys_df), [*MASTER, "held_in"])
        entries_df = catalog_lookup.table
        files = (
            entries_df.selectExpr("held_in", "explode(row_files)")
            .distinct()
            .take(MAX_NAMED_FILES + 1)
        )
        if len(files) > MAX_NAMED_FILES:
            paths = [
                self.folder.path("rows", version)
                for version in self.holding_versions(entries_df)
            ]
        else:
            paths = [
                f"{self.folder.path('rows', Version.named(version_name))}/{file_name}"
                for version_name, file_name in files
            ]

        lines_df = self.folder.read_paths(
            "rows", f"{self._row_schema}, version string", paths
        )
        rows_df = lines_df.filter("source_row IS NOT NULL").withColumnRenamed(
            "version", "held_in"
        )
        current_df = catalog_lookup.join(rows_df, ROW_ORDER, "left_semi").drop(
            "held_in"
        )
        return MasterState(
            entries_df.drop(FOLDER_COLUMN, "path", "held_in", "commit_no", "row_files"),
            current_df,
        )

    def _write_rows(self, version: Version, masters: MasterState) -> DataFrame:
        """Write each master's header and sorted rows to Parquet, then read them back with file split metadata."""
        schema = f"{self._row_schema}, spelled array<string>"
        sort_cols = [*MASTER, *ROW_ORDER]
        rows_df = with_columns(
            masters.rows, source_commit=f"least(source_commit, {version.number})"
        )
        lines_df = conform_to_schema(
            stack([rows_df, masters.headers.selectExpr(*MASTER, "columns AS cells")]),
            schema,
        )
        output_df = with_columns(
            lines_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols),
            place="monotonically_increasing_id()",
            line_bytes=f"octet_length({format_record('coalesce(spelled, cells)')}) + 1",
        )
        with using_settings(lines_df.sparkSession, MAX_PARALLELISM_SETTINGS):
            self.folder.write("rows", version, output_df)
        written_df = self.folder.read(
            "rows", f"{schema}, place bigint, line_bytes int, version string", [version]
        )
        return written_df.selectExpr(
            "*", "_metadata.file_name", "_metadata.file_block_start AS split_start"
        )

    def _write_csv(
        self,
        version: Version,
        lines_df: DataFrame,
        parts_df: DataFrame,
        headers_df: DataFrame,
    ) -> None:
        """Write the stored lines as CSV. Each input split is read by one task and yields one part file per master."""
        path = self.folder.path("masters", version)
        extension_expr = compression_extension("master_key")
        header_lines_df = headers_df.selectExpr(
            *MASTER, f"{format_record('columns')} AS header"
        )
        # Small enough to broadcast: at most one master per split continues from the previous split.
        continuations_df = broadcast(
            parts_df.filter("NOT has_header").join(header_lines_df, list(MASTER))
        )
        record_expr = format_record("coalesce(spelled, cells)")
        records_df = with_columns(
            lines_df.join(continuations_df, _PART_KEYS, "left").withColumn(
                FOLDER_COLUMN, self._label()
            ),
            part="zeroifnull(first_place)",
            ending=extension_expr,
            text=f"concat_ws(chr(10), IF(place = first_place, header, NULL), {record_expr})",
        )
        _, all_uncompressed = run_concurrently(
            self.spark,
            lambda: write_parts(records_df.filter("ending = ''"), path),
            headers_df.filter(f"{extension_expr} != ''").isEmpty,
        )
        if not all_uncompressed:
            write_compressed_parts(records_df.filter("ending != ''"), path)
