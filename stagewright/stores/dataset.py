"""A dataset: a Spark catalog database containing Parquet tables and views."""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict, deque
from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when, xxhash64
from pyspark.sql.types import StructField, StructType

from stagewright import files
from stagewright.functions.literals import (
    column,
    columns,
    create_local_df,
    quote_identifier,
    sql_string_literal,
)
from stagewright.operators.actuals import build_current_rows_sql
from stagewright.operators.joins import is_small, filter_by_batch_keys
from stagewright.operators.key_ranges import KeyRanges
from stagewright.operators.merge import RANGE_BYTES, upsert
from stagewright.operators.schema import (
    find_added_fields,
    conform_to_schema,
    find_retyped_columns,
    union_by_name,
)
from stagewright.spec import LOAD_ID
from stagewright.stores import locations
from stagewright.stores.base import (
    DEFAULT_LAYOUT,
    Bucketing,
    Draft,
    Layout,
    Store,
    WriteHook,
    Transform,
    noop_hook,
)

_FILE = "_file"
_FOLDER_LABEL = "_apart"
_LOAD_FOLDER = re.compile(r"/version-\w+/load-([^/]+)/")
_RANGE_FOLDER = re.compile(rf"/{_FOLDER_LABEL}=(\w+)\.(-?\d+)\.(-?\d+)/")


class Dataset(Store):
    """External Parquet tables under one root folder.

    Each overwrite goes to a new folder, `<root>/<table>/version-<id>`, and publishing points the
    table at it. A merge rewrites only the files containing its keys, range-partitioned by key; the
    table location then covers both the new folder and the unchanged files.

    Dropping or truncating a table only updates the catalog. Of the folders this instance wrote, it
    retains those used by a table's last `versions_kept` versions so that in-flight reads can
    finish. `unused_folders` lists orphaned folders from earlier runs.
    """

    def __init__(
        self, spark: SparkSession, name: str, root: str, versions_kept: int = 3
    ):
        self.spark = spark
        self.name = name
        self.root = files.qualify_path(spark, root)
        self._versions_kept = max(versions_kept, 1)
        self._drafted: dict[str, files.ManagedDirectory] = {}
        self._published: dict[str, list[files.ManagedDirectory]] = defaultdict(list)
        self._shown: dict[str, deque[str]] = defaultdict(
            partial(deque, maxlen=self._versions_kept)
        )

    @classmethod
    def scratch(
        cls, spark: SparkSession, prefix: str, versions_kept: int = 3
    ) -> Dataset:
        """Create a temporary dataset in the shared folder for the lifetime of the application."""
        name = f"{prefix}_{uuid.uuid4().hex[:12]}"
        return cls(
            spark, name, files.create_scratch_dir(spark, prefix).path, versions_kept
        ).create()

    def create(self, comment: str = "") -> Dataset:
        """Create the dataset if it does not exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(self.name)} "
            f"COMMENT {sql_string_literal(comment)} LOCATION {sql_string_literal(self.root)}"
        )
        return self

    def recreate(self, comment: str = "") -> None:
        """Reset the dataset without `DROP DATABASE`, which would delete everything in the root."""
        self.create(comment)
        super().recreate()

    def reopened(self) -> Dataset:
        """Return a fresh instance with no write history, as another process would open it."""
        return Dataset(self.spark, self.name, self.root, self._versions_kept)

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return quote_identifier(self.name, name)

    def tables(self) -> list[str]:
        rows = self.spark.sql(f"SHOW TABLES IN {quote_identifier(self.name)}").collect()
        return sorted(
            {row.tableName for row in rows if not row.isTemporary} - set(self.views())
        )

    def views(self) -> list[str]:
        rows = self.spark.sql(f"SHOW VIEWS IN {quote_identifier(self.name)}").collect()
        return sorted(row.viewName for row in rows if not row.isTemporary)

    def has(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def read_loads(self, name: str, load_ids: Collection[str]) -> DataFrame:
        """Read rows from the given loads, skipping files that belong only to other loads."""
        pruned_df = self._read_folders(name, _LOAD_FOLDER, set(load_ids).__contains__)
        return pruned_df.filter(col(LOAD_ID).isin(list(load_ids)))

    def read_ranges(self, name: str, ranges: KeyRanges) -> DataFrame:
        """Read rows in the given ranges, skipping files written for other ranges of this key."""

        def should_read(key: str, lower: str, upper: str) -> bool:
            return key != ranges.name or ranges.overlap(int(lower), int(upper))

        if not ranges.are_integers:
            return super().read_ranges(name, ranges)
        return self._read_folders(name, _RANGE_FOLDER, should_read).filter(
            ranges.condition
        )

    def refresh(self) -> None:
        for name in self.tables():
            self.spark.catalog.refreshTable(self.qualified(name))

    def declare(
        self,
        name: str,
        schema: StructType,
        comment: str = "",
        bucketing: Bucketing | None = None,
    ) -> None:
        self.attach(name, self._new_version(name), schema, comment, bucketing)

    def attach(
        self,
        name: str,
        path: str,
        schema: StructType,
        comment: str = "",
        bucketing: Bucketing | None = None,
    ) -> None:
        """Create an external table over existing Parquet files without copying them.

        Files outside the root are treated as read-only. An append adds a new folder to the table
        location, or copies the files if they are on another file system. Subfolders are read
        recursively, without partition discovery.
        """
        bucket_clause = ""
        if bucketing:
            key_sql = ", ".join(
                quote_identifier(col_name) for col_name in bucketing.key
            )
            bucket_clause = f"CLUSTERED BY ({key_sql}) SORTED BY ({key_sql}) INTO {bucketing.buckets} BUCKETS"
        # Skip Hive-compatible metadata, which would prevent adding TIMESTAMP_NTZ columns later.
        self.spark.sql(
            f"CREATE TABLE {self.qualified(name)} ({_columns_ddl(schema.fields)}) "
            f"USING parquet OPTIONS (skipHiveMetadata true, recursiveFileLookup true) "
            f"{bucket_clause} COMMENT {sql_string_literal(comment)} "
            f"LOCATION {sql_string_literal(files.qualify_path(self.spark, path))}"
        )

    def create_view(self, name: str, sql: str, comment: str = "") -> None:
        """Create or replace a view with schema evolution, so it picks up new table columns."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} COMMENT {sql_string_literal(comment)} "
            f"WITH SCHEMA EVOLUTION AS {sql}"
        )

    def create_actual_view(
        self,
        name: str,
        staging_table: str,
        ledger_table: str,
        key: Sequence[str],
        comment: str,
    ) -> None:
        tables = self.qualified(staging_table), self.qualified(ledger_table)
        self.create_view(name, build_current_rows_sql(*tables, key), comment)

    def drop_view(self, name: str) -> None:
        self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(name)}")

    def append(
        self,
        name: str,
        df: DataFrame,
        write_hook: WriteHook = noop_hook,
        layout: Layout = DEFAULT_LAYOUT,
    ) -> None:
        metadata = self._describe(name)
        if not metadata:
            self.publish(self.draft(name, df, write_hook, layout))
            return
        stored_df = self.read(name)
        parts = locations.split(metadata["location"])
        df = _align_to_stored_schema(df, stored_df.schema)
        if not parts[-1].startswith(f"{self.root}/"):
            parts.append(self._new_version(name))
            if not (location := locations.join(parts)):
                self.replace(name, union_by_name([stored_df, df]), write_hook)
                return
            self.publish(Draft(name, location, stored_df.schema))
        self._add_columns(name, find_added_fields(stored_df.schema, df.schema))
        try:
            self._write(df, parts[-1], metadata, write_hook, layout)
        finally:
            self.spark.catalog.refreshTable(self.qualified(name))

    def draft(
        self,
        name: str,
        df: DataFrame,
        write_hook: WriteHook = noop_hook,
        layout: Layout = DEFAULT_LAYOUT,
    ) -> Draft:
        metadata = self._describe(name)
        folder = self._new_version(name)
        self._write(df, folder, metadata, write_hook, layout)
        if not metadata:
            return Draft(name, folder, df.schema)
        dropped_columns = [
            field.name for field in find_added_fields(df.schema, self.read(name).schema)
        ]
        return Draft(
            name,
            folder,
            df.schema,
            replaces=metadata["location"],
            drops=dropped_columns,
        )

    def draft_upsert(self, name: str, winners: DataFrame, key: Sequence[str]) -> Draft:
        if not self.has(name):
            return self.draft(name, winners, layout=Layout(key))
        filter_affected = partial(filter_by_batch_keys, batch=winners, key=key)
        use_range_merge = self.merges_in_ranges(name, winners)
        transform = partial(upsert, winners=winners, key=key, in_ranges=use_range_merge)
        layout = DEFAULT_LAYOUT if use_range_merge else Layout(key)
        return self.draft_change(name, filter_affected, transform, layout=layout)

    def merges_in_ranges(self, name: str, batch: DataFrame) -> bool:
        """Return whether to merge by key range instead of with a join.

        A join shuffles the stored rows unless the batch is small or the table is bucketed. It
        produces more evenly sized files, though, which is worth the shuffle for a small table.
        """
        if is_small(batch) or _parse_bucketing(self._describe(name)):
            return False
        return not is_small(self.read(name), RANGE_BYTES)

    def draft_change(
        self,
        name: str,
        filter_affected: Transform,
        transform: Transform,
        write_hook: WriteHook = noop_hook,
        layout: Layout = DEFAULT_LAYOUT,
    ) -> Draft:
        """Draft a copy-on-write update of the affected files, since Parquet files are immutable."""
        metadata = self._describe(name)
        stored_df = self.read(name)
        folder = self._new_version(name)
        parts = locations.split(metadata["location"])
        paths = _input_paths(stored_df)
        stale_paths = (
            _find_affected_paths(stored_df, filter_affected)
            if len(paths) > 1
            else set(paths)
        )
        location, stale_paths = locations.replace_files_in_location(
            parts, paths, stale_paths, folder
        )
        df = transform(
            stored_df
            if len(stale_paths) == len(paths)
            else self._read_files(stored_df, stale_paths)
        )
        df = _align_to_stored_schema(df, stored_df.schema)
        self._write(df, folder, metadata, write_hook, layout)
        return Draft(name, location, df.schema, replaces=metadata["location"])

    def awaits(self, draft: Draft) -> bool:
        location = self._describe(draft.table).get("location")
        if location != draft.location:
            return location == draft.replaces
        stored_schema = self.read(draft.table).schema
        return bool(
            find_added_fields(stored_schema, draft.schema)
            or set(stored_schema.names) & set(draft.drops)
        )

    def publish(self, draft: Draft) -> None:
        """Point the table at the draft in a single catalog update, without dropping the table.

        Columns are added before that update and dropped after it. A column whose type changes is
        missing in between. Retrying after a failure completes the remaining steps.
        """
        name = draft.table
        if not self.has(name):
            self.attach(name, draft.location, draft.schema)
        else:
            stored_schema = self.read(name).schema
            added = find_added_fields(stored_schema, draft.schema)
            retyped = find_retyped_columns(stored_schema, draft.schema)
            self._add_columns(name, added)
            if retyped and (
                interim_fields := [f for f in stored_schema if f.name not in retyped]
                + added
            ):
                self._set_columns(name, StructType(interim_fields))
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} SET LOCATION {sql_string_literal(draft.location)}"
            )
            if retyped or find_added_fields(draft.schema, stored_schema):
                unchanged = {f.name: f for f in stored_schema if f.name not in retyped}
                self._set_columns(
                    name, StructType([unchanged.get(f.name, f) for f in draft.schema])
                )
        self._retire_old_versions(draft)

    def discard(self, draft: Draft) -> None:
        if folder := self._drafted.pop(locations.split(draft.location)[-1], None):
            folder.remove()

    def empty(self, name: str) -> None:
        self.publish(Draft(name, self._new_version(name), self.read(name).schema))

    def drop_table(self, name: str) -> None:
        if not self.has(name):
            return
        if self._describe(name)["type"] != "EXTERNAL":
            raise ValueError(
                f"Dropping the managed table {name} would delete its files"
            )
        self.spark.sql(f"DROP TABLE {self.qualified(name)}")

    def unused_folders(self) -> list[str]:
        """List unreferenced version folders: superseded versions and drafts from failed jobs."""
        active_locations = [self._describe(name)["location"] for name in self.tables()]
        version_folders = (
            f"{self.root}/{table}/{version}"
            for table in files.list_names(self.spark, self.root)
            for version in files.list_names(self.spark, f"{self.root}/{table}")
            if version.startswith("version-")
        )
        return [
            folder
            for folder in version_folders
            if not _is_referenced(folder, active_locations)
        ]

    def _read_folders(
        self, name: str, pattern: re.Pattern, should_read: Callable
    ) -> DataFrame:
        """Read a table, skipping folders that match `pattern` but are rejected by `should_read`."""
        stored_df = self.read(name)
        paths = _input_paths(stored_df)
        selected = [
            p
            for p in paths
            if not (match := pattern.search(p)) or should_read(*match.groups())
        ]
        return (
            stored_df
            if len(selected) == len(paths)
            else self._read_files(stored_df, selected)
        )

    def _read_files(self, table_df: DataFrame, paths: Collection[str]) -> DataFrame:
        if not paths:
            return table_df.limit(0)
        escaped = (re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in sorted(paths))
        return self.spark.read.schema(table_df.schema).parquet(
            *escaped, recursiveFileLookup=True
        )

    def _write(
        self,
        df: DataFrame,
        location: str,
        metadata: dict,
        write_hook: WriteHook,
        layout: Layout,
    ) -> None:
        bucketing = _parse_bucketing(metadata)
        if metadata and not _reads_subfolders(metadata):
            layout = Layout(layout.key)
        df = write_hook(_repartition_for_write(df, bucketing, layout.key))
        if layout.load_id:
            location = f"{location}/load-{layout.load_id}"
        if not bucketing:
            if (partition_expr := _folder_label(layout)) is None:
                df.write.parquet(location, "append")
            else:
                df.withColumn(_FOLDER_LABEL, partition_expr).write.parquet(
                    location, "append", _FOLDER_LABEL
                )
            return
        # Bucketed writes must go through the catalog, so create a temporary table over the folder.
        temp_table = f"writing_{uuid.uuid4().hex}"
        self.attach(temp_table, location, df.schema, bucketing=bucketing)
        try:
            df.write.insertInto(self.qualified(temp_table))
        finally:
            self.drop_table(temp_table)

    def _describe(self, name: str) -> dict:
        """Return the table's catalog metadata, or an empty dict if it does not exist."""
        if not self.has(name):
            return {}
        metadata_df = self.spark.sql(
            f"DESCRIBE EXTENDED {self.qualified(name)} AS JSON"
        )
        return json.loads(metadata_df.collect()[0][0])

    def _add_columns(self, name: str, fields: list[StructField]) -> None:
        if fields:
            ddl = _columns_ddl(fields)
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} ADD COLUMNS ({ddl})")

    def _set_columns(self, name: str, schema: StructType) -> None:
        """Replace the table schema directly in the external catalog.

        SQL cannot drop a Parquet table's column or change its type without dropping the table.
        """
        jvm_session = self.spark._jsparkSession
        catalog = jvm_session.sharedState().externalCatalog()
        jvm_schema = jvm_session.parseDataType(schema.toNullable().json())
        catalog.alterTableDataSchema(self.name.lower(), name.lower(), jvm_schema)
        self.spark.catalog.refreshTable(self.qualified(name))

    def _new_version(self, name: str) -> str:
        folder = files.ManagedDirectory(self.spark, f"{self.root}/{name}", "version")
        self._drafted[folder.path] = folder
        return folder.path

    def _retire_old_versions(self, draft: Draft) -> None:
        published = self._published[draft.table]
        retained_locations = self._shown[draft.table]
        retained_locations.append(draft.location)
        if folder := self._drafted.pop(locations.split(draft.location)[-1], None):
            published.append(folder)
        for folder in [
            folder
            for folder in published
            if not _is_referenced(folder.path, retained_locations)
        ]:
            published.remove(folder)
            folder.remove()


def _align_to_stored_schema(df: DataFrame, stored_schema: StructType) -> DataFrame:
    """Conform `df` to the stored column order and types, with any new columns at the end."""
    return conform_to_schema(
        df,
        StructType(stored_schema.fields + find_added_fields(stored_schema, df.schema)),
    )


def _input_paths(table_df: DataFrame) -> list[str]:
    return [locations.as_path(uri) for uri in table_df.inputFiles()]


def _find_affected_paths(table_df: DataFrame, filter_affected: Transform) -> set[str]:
    """Return the paths of files containing rows selected by `filter_affected`.

    Rows are tagged with a hash of their file URI, since the full URI would be larger than the join
    keys. Files with colliding hashes are rewritten together, and an unrecognized hash triggers a
    full rewrite.
    """
    uris = [(uri.replace(":///", ":/", 1),) for uri in table_df.inputFiles()]
    uris_df = create_local_df(table_df.sparkSession, uris, "uri string")
    hash_by_uri = dict(uris_df.select("uri", xxhash64("uri")).collect())
    tagged_df = table_df.withColumn(
        _FILE, xxhash64(table_df.metadataColumn("_metadata").file_path)
    )
    affected_hashes = {
        file_hash
        for (file_hash,) in filter_affected(tagged_df)
        .select(_FILE)
        .distinct()
        .collect()
    }
    if not affected_hashes.issubset(hash_by_uri.values()):
        return set(_input_paths(table_df))
    return {
        locations.as_path(uri)
        for uri, file_hash in hash_by_uri.items()
        if file_hash in affected_hashes
    }


def _folder_label(layout: Layout) -> Column | None:
    """Return the output partition expression: the integer key range, or else `layout.apart`."""
    if not (layout.ranges and layout.ranges.are_integers):
        return layout.apart
    name = layout.ranges.name
    bounds = layout.ranges.bounds
    return coalesce(
        *(when(column(name).between(lo, hi), f"{name}.{lo}.{hi}") for lo, hi in bounds)
    )


def _reads_subfolders(metadata: dict) -> bool:
    """Return whether `recursiveFileLookup` is enabled. Tables created elsewhere may not set it."""
    options = {
        name.lower(): value
        for name, value in metadata.get("storage_properties", {}).items()
    }
    return options.get("recursivefilelookup") == "true"


def _is_referenced(folder: str, table_locations: Collection[str]) -> bool:
    """Return whether any of the locations references the folder or a path inside it."""
    return any(
        locations.covers_path(folder, part)
        for location in table_locations
        for part in locations.split(location)
    )


def _parse_bucketing(metadata: dict) -> Bucketing | None:
    if "num_buckets" not in metadata:
        return None
    return Bucketing(metadata["num_buckets"], tuple(metadata["bucket_columns"]))


def _repartition_for_write(
    df: DataFrame, bucketing: Bucketing | None, key: Sequence[str]
) -> DataFrame:
    """Repartition by bucket or key range. Small inputs are not worth range partitioning."""
    if bucketing:
        return df.repartition(bucketing.buckets, *columns(bucketing.key))
    if key and not is_small(df):
        return df.repartitionByRange(*columns(key)).sortWithinPartitions(*columns(key))
    return df


def _columns_ddl(fields: list[StructField]) -> str:
    """Return DDL column definitions, including comments, with every column nullable."""
    return StructType(fields).toNullable().toDDL()
