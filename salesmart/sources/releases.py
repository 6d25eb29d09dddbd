"""Write-audit-publish with atomic commits across multiple Parquet tables.

A job writes a *draft* to new folders that are invisible to readers. Publishing creates a numbered
manifest that lists the folders of every table; readers use the latest manifest. Nothing is
overwritten, so an aborted or rejected job needs no cleanup and earlier releases stay readable::

    <root>/releases/0000000002.json
    <root>/<table>/<write id>/...parquet
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from salesmart.operators.joins import join_null_safe
from salesmart.schema import Star
from salesmart.session import run_concurrently
from salesmart.sources.folders import Folder, escape_glob

_PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and its root-relative folders, keyed by partition value or write ID."""

    schema: dict
    folders: dict[str, str]

    @property
    def is_partitioned(self) -> bool:
        return any(
            f"/{_PARTITION_COLUMN}=" in folder for folder in self.folders.values()
        )


@dataclass
class Release:
    """A consistent snapshot of the tables under ``root``. Release 0 is the initial empty state.

    ``batch_id`` is the last micro-batch included, if a stream maintains the tables. ``layout``
    holds parameters that must not change after the first write, such as the bucket count.
    """

    spark: SparkSession
    root: str
    number: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    batch_id: int | None = None
    layout: dict[str, int] = field(default_factory=dict)

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally pruned to the given partitions."""
        if table not in self.tables:
            raise FileNotFoundError(f"{table} has not been published under {self.root}")
        metadata = self.tables[table]
        schema = StructType.fromJson(metadata.schema)
        paths = [
            f"{self.root}/{folder}"
            for partition, folder in metadata.folders.items()
            if partitions is None or partition in partitions
        ]
        if paths:
            return self.spark.read.schema(schema).parquet(*paths)
        null_cols = [
            lit(None).cast(column.dataType).alias(column.name) for column in schema
        ]
        return self.spark.range(0).select(*null_cols).filter(lit(False))

    def added_since(self, base_release: Release, table: str) -> DataFrame:
        """Return the rows appended since ``base_release``, assuming the table was not rewritten."""
        return self.read(table, self.parts(table) - base_release.parts(table))

    def parts(self, table: str) -> set[str]:
        """Return a table's partition values, or its write IDs if it is unpartitioned."""
        return set(self.tables[table].folders) if table in self.tables else set()

    @property
    def star(self) -> Star:
        return Star(self.read)

    def unused_folders(self) -> list[str]:
        """List folders from earlier releases and abandoned drafts that this release does not use.

        They are safe to delete once no writers and no readers of older releases are active.
        """
        unused = []
        for table, metadata in self.tables.items():
            used = set(metadata.folders.values())
            used_parents = {folder.rpartition("/")[0] for folder in used}
            for write_dir in self._entries(table):
                paths = (
                    self._entries(write_dir, f"{_PARTITION_COLUMN}=")
                    if write_dir in used_parents
                    else [write_dir]
                )
                unused += [f"{self.root}/{path}" for path in paths if path not in used]
        return sorted(unused)

    def _entries(self, folder: str, prefix: str = "") -> list[str]:
        names = Folder(self.spark, f"{self.root}/{folder}").names()
        return [f"{folder}/{name}" for name in names if name.startswith(prefix)]

    def create_views(self, database: str) -> None:
        """Create or replace catalog views ``<database>.<table>`` over this release, for BI tools.

        No data is copied. Call this on a later release to update the views.
        """
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", args={"name": database}
        )
        root = escape_glob(unquote(Folder(self.spark, self.root).uri)).replace(
            "`", "``"
        )
        for table, metadata in self.tables.items():
            null_cols = (
                f"CAST(NULL AS {dtype}) `{name}`"
                for name, dtype in self.read(table, ()).dtypes
            )
            empty_sql = f"SELECT {', '.join(null_cols)} LIMIT 0"
            scan_sql = f"SELECT * FROM parquet.`{root}/{{{','.join(metadata.folders.values())}}}`"
            view = ".".join(
                f"`{name.replace('`', '``')}`" for name in (database, table)
            )
            view_sql = scan_sql if metadata.folders else empty_sql
            self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {view_sql}")

    def draft(self) -> Draft:
        """Create a draft of the next release based on this one."""
        tables = dict(self.tables)
        layout = dict(self.layout)
        return Draft(
            self.spark, self.root, self.number + 1, tables, self.batch_id, layout
        )


class Draft(Release):
    """An uncommitted release. Its writes are visible only to the draft itself until ``publish``."""

    def create(self, table: str, schema: StructType) -> None:
        """Register an empty table if it does not exist."""
        self.tables.setdefault(table, StoredTable(schema.jsonValue(), {}))

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the data and schema of the given tables."""
        for table, df in tables.items():
            self.tables[table] = StoredTable(df.schema.jsonValue(), {})
        self.append(tables)

    def append(self, tables: Mapping[str, DataFrame]) -> None:
        """Append to unpartitioned tables by column name, without rewriting existing data."""
        run_concurrently(
            self.spark, [partial(self._append, *entry) for entry in tables.items()]
        )

    def _append(self, table: str, df: DataFrame) -> None:
        self.create(table, df.schema)
        metadata = self.tables[table]
        write_id = uuid4().hex
        folder = f"{table}/{write_id}"
        _cast_to_stored_schema(df, metadata).write.parquet(f"{self.root}/{folder}")
        self.tables[table] = StoredTable(
            metadata.schema, metadata.folders | {write_id: folder}
        )

    def replace_parts(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column,
        partitions: Collection[str] | None = None,
        clustered: bool = False,
    ) -> None:
        """Overwrite ``partitions`` (default: the whole table) with ``df``.

        ``partition_expr`` computes each row's partition value from dates and integers. Listed
        partitions with no rows are dropped. Unlisted partitions are neither read nor written.
        Unless ``df`` is already ``clustered`` by partition, it is rebalanced for even file sizes.
        """
        self.create(table, df.schema)
        metadata = self.tables[table]
        folder = f"{table}/{uuid4().hex}"
        output_df = _cast_to_stored_schema(df, metadata).withColumn(
            _PARTITION_COLUMN, partition_expr
        )
        if not clustered:
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        output_df.write.partitionBy(_PARTITION_COLUMN).parquet(f"{self.root}/{folder}")
        written = {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{folder}/{name}"
            for name in Folder(self.spark, f"{self.root}/{folder}").names()
            if name.startswith(f"{_PARTITION_COLUMN}=")
        }
        replaced = (
            metadata.folders.keys() | written.keys()
            if partitions is None
            else set(partitions)
        )
        if unexpected := written.keys() - replaced:
            raise ValueError(
                f"rows for {table} lie outside the replaced parts: {sorted(unexpected)}"
            )
        unchanged = {
            partition: path
            for partition, path in metadata.folders.items()
            if partition not in replaced
        }
        self.tables[table] = StoredTable(metadata.schema, unchanged | written)

    def upsert(
        self, table: str, df: DataFrame, key_cols: Sequence[str], partition_expr: Column
    ) -> set[str]:
        """Upsert rows by key, rewriting only the affected partitions, and return those partitions.

        The key must determine the partition. ``df`` is read three times, so materialize it first.
        """
        self.create(table, df.schema)
        partitions = partition_labels(df, partition_expr)
        unchanged_df = join_null_safe(
            self.read(table, partitions), df.select(*key_cols), key_cols, "left_anti"
        )
        self.replace_parts(
            table, unchanged_df.unionByName(df), partition_expr, partitions
        )
        return partitions

    def publish(self) -> Release:
        """Commit atomically. Raises ``FileExistsError`` if another job published first."""
        tables = {name: asdict(metadata) for name, metadata in self.tables.items()}
        manifest_json = json.dumps(
            {"batch_id": self.batch_id, "layout": self.layout, "tables": tables}
        )
        _manifest_folder(self.spark, self.root).create_file(
            _manifest_name(self.number), manifest_json.encode()
        )
        return _parse_manifest(self.spark, self.root, self.number, manifest_json)


def open_release(spark: SparkSession, root: str, number: int | None = None) -> Release:
    """Load the release with the given number under ``root``, or the latest one by default."""
    root, manifest_dir = str(root), _manifest_folder(spark, root)
    if number is None:
        names = [name for name in manifest_dir.names() if name.endswith(".json")]
        number = max((int(name.removesuffix(".json")) for name in names), default=0)
    if number == 0:
        return Release(spark, root)
    return _parse_manifest(
        spark, root, number, manifest_dir.read_text(_manifest_name(number))
    )


def _parse_manifest(
    spark: SparkSession, root: str, number: int, manifest_json: str
) -> Release:
    manifest = json.loads(manifest_json)
    tables = {
        name: StoredTable(**metadata) for name, metadata in manifest["tables"].items()
    }
    return Release(
        spark, root, number, tables, manifest["batch_id"], manifest.get("layout", {})
    )


def publish_tables(tables: Mapping[str, DataFrame], root: str) -> Release:
    """Atomically overwrite the given tables under ``root``, leaving other tables unchanged."""
    draft = open_release(next(iter(tables.values())).sparkSession, root).draft()
    draft.replace(tables)
    return draft.publish()


def compact(spark: SparkSession, root: str, max_folders: int = 100) -> Release:
    """Compact unpartitioned tables that have accumulated more than ``max_folders`` folders.

    Run this between runs of the appending job, which can then continue as usual.
    """
    release = open_release(spark, root)
    fragmented_tables = {
        table: release.read(table).hint("rebalance")
        for table, metadata in release.tables.items()
        if len(metadata.folders) > max_folders and not metadata.is_partitioned
    }
    if not fragmented_tables:
        return release
    draft = release.draft()
    draft.replace(fragmented_tables)
    return draft.publish()


def partition_labels(df: DataFrame, partition_expr: Column) -> set[str]:
    """Collect the distinct partition values (calendar periods or bucket numbers) in ``df``."""
    partitions_df = (
        df.select(partition_expr.cast("string").alias(_PARTITION_COLUMN))
        .dropna()
        .distinct()
    )
    return {partition for (partition,) in partitions_df.collect()}


def hash_bucket(key: str, buckets: int) -> Column:
    """Hash the key column to a deterministic bucket number."""
    return pmod(xxhash64(key), lit(buckets))


def _cast_to_stored_schema(df: DataFrame, metadata: StoredTable) -> DataFrame:
    schema = StructType.fromJson(metadata.schema)
    return df.select(*(col(column.name).cast(column.dataType) for column in schema))


def _manifest_folder(spark: SparkSession, root: str) -> Folder:
    return Folder(spark, f"{root}/releases")


def _manifest_name(number: int) -> str:
    return f"{number:010d}.json"
