"""Versioned Parquet tables with atomic writes, so an interrupted job never leaves a table partially written.

Every write goes to a new directory, ``<root>/<layer>/<table>/v<number>.<label>``, and the catalog is updated after
Spark commits it. The current version is resolved from the directories alone, so a new session can discover the tables
without a metastore. Files are never overwritten or deleted; :meth:`Warehouse.superseded` lists paths to clean up.

A table can consist of named partitions (*parts*), which are registered in the catalog. A write whose directory name
ends in ``.<part>`` replaces only the partitions it contains; all others keep their existing locations.
"""

import logging
import re
import uuid
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources import filesystem
from tillhouse.sources.scratch import new_scratch_path

PART_COLUMN = "part"
# Partition name used for a full, unpartitioned write.
DEFAULT_PART = "all"

_VERSION_DIR_PATTERN = re.compile(r"v(\d+)\.([\w-]+)(?:\.([\w-]+))?")
_DEFAULT_LABEL = "data"

log = logging.getLogger(__name__)


class TableVersion(NamedTuple):
    """A single write to a table. The label identifies its input, so a rerun can skip work that is already done."""

    number: int
    label: str
    part: str | None
    path: str


class Warehouse:
    """Manages the tables under one root directory, addressed as ``layer.table``.

    ``prefix`` is prepended to each layer's schema name so that several warehouses can share a catalog. Concurrent
    writes to the same table are not supported.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)
        self.prefix = prefix
        # Track the catalog entries this instance registered; others may be stale or belong to another warehouse root.
        self._attached: dict[str, dict[str, str]] = {}
        # Committed versions are immutable, so their directory listings and schemas can be cached.
        self._entries: dict[str, list[str]] = {}
        self._schemas: dict[str, StructType] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch directory."""
        warehouse = cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            prefix=f"run_{uuid.uuid4().hex[:12]}_",
        )
        log.info(
            "storing tables in %s, under the catalog prefix %s",
            warehouse.root,
            warehouse.prefix,
        )
        return warehouse

    def identifier(self, name: str) -> str:
        """Return the SQL identifier of a table or view in this warehouse."""
        return self.prefix + name

    def folder(self, name: str) -> str:
        """Return a table's base directory."""
        return f"{self.root}/{name.replace('.', '/')}"

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the stream that writes to a table."""
        return f"{self.root}/checkpoints/{name}"

    def current(self, name: str) -> TableVersion | None:
        """Return the latest committed version of a table, or None."""
        return next(self._committed(name), None)

    def label(self, name: str) -> str | None:
        """Return the label of a table's latest committed version, or None."""
        version = self.current(name)
        return version.label if version else None

    def version(self, name: str, label: str) -> TableVersion | None:
        """Return a table's latest committed version with the given label, or None."""
        return next(
            (version for version in self._committed(name) if version.label == label),
            None,
        )

    def parts(self, name: str) -> dict[str, str]:
        """Map each of a table's current partitions to its path."""
        partition_paths = {}
        for version in self._committed(name):
            partition_paths = self._parts_of(version) | partition_paths
            if version.part is None:
                break
        return partition_paths

    def superseded(self, name: str, keep_label: str | None = None) -> list[str]:
        """Return the obsolete paths that neither the current table nor a version labelled ``keep_label`` uses.

        They are safe to delete once any jobs still reading them have finished.
        """
        current = self.current(name)
        active_paths = set(self.parts(name).values())
        obsolete_paths = []
        for version in self._versions(name):
            if (
                current
                and version.number < current.number
                and version.label != keep_label
            ):
                paths = set(self._parts_of(version).values())
                obsolete_paths += (
                    sorted(paths - active_paths)
                    if paths & active_paths
                    else [version.path]
                )
        return obsolete_paths

    def tables(self) -> list[str]:
        """Return the names of all tables that have a committed version."""
        list_dir = partial(filesystem.list_names, self.spark)
        names = (
            f"{layer}.{table}"
            for layer in list_dir(self.root)
            for table in list_dir(self.folder(layer))
        )
        return sorted(filter(self.current, names))

    def read(self, name: str) -> DataFrame:
        """Read a view, or the current snapshot of a table. Later writes do not affect a snapshot already read."""
        partition_paths = self.parts(name)
        if partition_paths.keys() - {DEFAULT_PART}:
            schema = self._schema(self.current(name), *partition_paths.values())
            self._attach_parts(name, partition_paths, schema)
            return self.spark.read.schema(schema).parquet(*partition_paths.values())
        if partition_paths and self._attached.get(name) != partition_paths:
            self.publish(name, self.current(name))
        elif name not in self._attached and filesystem.exists(
            self.spark, self._initial_folder(name)
        ):
            self.attach(name, self._initial_folder(name))
        return self.spark.table(self.identifier(name))

    def read_version(self, version: TableVersion) -> DataFrame:
        """Read the rows written by one version, bypassing the catalog."""
        return self.spark.read.schema(self._schema(version, version.path)).parquet(
            version.path
        )

    def attach(self, name: str, path: str, schema: StructType | None = None) -> None:
        """Point a table at the Parquet files in ``path`` until it is replaced. Files are never copied or modified."""
        identifier = self.identifier(name)
        schema = (schema or self.spark.read.parquet(path).schema).toNullable()
        path = filesystem.qualify_path(self.spark, path)
        if self._catalog_columns(name) == [
            (field.name, field.dataType.simpleString()) for field in schema
        ]:
            self.spark.sql(f"ALTER TABLE {identifier} SET LOCATION ?", [path])
        else:
            self._make_room(name)
            self.spark.catalog.createTable(identifier, path, "parquet", schema)
        self._attached[name] = {DEFAULT_PART: path}

    def create_if_absent(self, name: str, schema: StructType) -> DataFrame:
        """Create an empty table and its layer if they do not exist, and return the table."""
        if name not in self._attached and not self.current(name):
            filesystem.make_folder(self.spark, self._initial_folder(name))
            self.attach(name, self._initial_folder(name), schema)
        return self.read(name)

    def replace(self, name: str, df: DataFrame, label: str | None = None) -> DataFrame:
        """Replace a table's contents with ``df`` and return the stored table. ``df`` may be derived from that table."""
        self.publish(name, self.stage(name, df, label))
        return self.spark.table(self.identifier(name))

    def stage(self, name: str, df: DataFrame, label: str | None = None) -> TableVersion:
        """Write the next full version of a table without updating the catalog."""
        return self._write(name, df, label)

    def publish(self, name: str, version: TableVersion) -> None:
        """Point the catalog at a full version of a table."""
        self.attach(name, version.path, self._schema(version, version.path))

    def append(
        self,
        name: str,
        df: DataFrame,
        label: str | None = None,
        part: str | None = None,
    ) -> DataFrame:
        """Atomically append ``df`` and return the table. If ``part`` is given, replace that partition."""
        self._write(name, df, label, part or uuid.uuid4().hex)
        return self.read(name)

    def replace_parts(
        self, name: str, df: DataFrame, label: str | None = None, whole: bool = False
    ) -> DataFrame:
        """Atomically replace the partitions in ``df``'s ``part`` column, or all if ``whole``, and return the table."""
        self._write(name, df, label, None if whole else "some", True)
        return self.read(name)

    def publish_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view and return it."""
        self.create_layer(name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.identifier(name)} AS {query}")
        return self.spark.table(self.identifier(name))

    def create_layer(self, name: str) -> None:
        """Create the catalog schema that a table belongs to, if it does not exist."""
        layer = name.partition(".")[0]
        if not self.spark.catalog.databaseExists(self.identifier(layer)):
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.identifier(layer)} LOCATION ?",
                [self.folder(layer)],
            )

    def _catalog_columns(self, name: str) -> list[tuple[str, str]]:
        """Return a catalog table's column names and types, or [] if it is missing. Raise if it is not external."""
        identifier = self.identifier(name)
        if not self.spark.catalog.tableExists(identifier):
            return []
        if self.spark.catalog.getTable(identifier).tableType != "EXTERNAL":
            raise ValueError(f"{identifier} exists and is not an external table.")
        return [
            (row.col_name, row.data_type)
            for row in self.spark.sql(f"DESCRIBE {identifier}").collect()
        ]

    def _make_room(self, name: str) -> None:
        """Drop any existing catalog entry and ensure its layer exists. Dropping an external table keeps its files."""
        if self._catalog_columns(name):
            self.spark.sql(f"DROP TABLE {self.identifier(name)}")
        self.create_layer(name)

    def _initial_folder(self, name: str) -> str:
        """Return a table's location before its first version. Tables written by Spark's file sink stay there."""
        return f"{self.folder(name)}/initial"

    def _versions(self, name: str) -> list[TableVersion]:
        """List all versions, including uncommitted ones, newest first."""
        table_dir = self.folder(name)
        matches = filter(
            None,
            map(
                _VERSION_DIR_PATTERN.fullmatch,
                filesystem.list_names(self.spark, table_dir),
            ),
        )
        return sorted(
            (
                TableVersion(int(m[1]), m[2], m[3], f"{table_dir}/{m[0]}")
                for m in matches
            )
        )[::-1]

    def _committed(self, name: str) -> Iterator[TableVersion]:
        return filter(self._committed_entries, self._versions(name))

    def _committed_entries(self, version: TableVersion) -> list[str]:
        """Return the entries in a version's directory, or an empty list if it is uncommitted."""
        if not self._entries.get(version.path):
            entries = filesystem.list_names(self.spark, version.path)
            self._entries[version.path] = entries if "_SUCCESS" in entries else []
        return self._entries[version.path]

    def _parts_of(self, version: TableVersion) -> dict[str, str]:
        entries = self._committed_entries(version)
        prefix = f"{PART_COLUMN}="
        if any(entry.endswith(".parquet") for entry in entries):
            return {version.part or DEFAULT_PART: version.path}
        return {
            entry.removeprefix(prefix): f"{version.path}/{entry}"
            for entry in entries
            if entry.startswith(prefix)
        }

    def _schema(self, version: TableVersion, *paths: str) -> StructType:
        """Return a table's schema as of a version, reading it from ``paths`` if it is not cached."""
        if version.path not in self._schemas:
            self._schemas[version.path] = self.spark.read.parquet(*paths).schema
        return self._schemas[version.path]

    def _write(
        self,
        name: str,
        df: DataFrame,
        label: str | None,
        part: str | None = None,
        partitioned: bool = False,
    ) -> TableVersion:
        next_number = 1 + max(
            (version.number for version in self._versions(name)), default=0
        )
        label = label or _DEFAULT_LABEL
        dir_match = _VERSION_DIR_PATTERN.fullmatch(
            f"v{next_number:06d}.{label}" + (f".{part}" if part else "")
        )
        if not dir_match or dir_match[2] != label:
            raise ValueError(
                f"Labels and parts hold only letters, digits, underscores and hyphens: {label}, {part}"
            )
        version = TableVersion(
            next_number, label, part, f"{self.folder(name)}/{dir_match[0]}"
        )
        writer = df.write.partitionBy(PART_COLUMN) if partitioned else df.write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            version.path
        )
        self._schemas[version.path] = (
            df.drop(PART_COLUMN) if partitioned else df
        ).schema.toNullable()
        return version

    def _attach_parts(
        self, name: str, locations: dict[str, str], schema: StructType
    ) -> None:
        """Sync a table's catalog partitions with the given partition locations."""
        identifier, registered = self.identifier(name), self._attached.get(name, {})
        if registered.keys() <= {DEFAULT_PART} or registered.keys() - locations.keys():
            self._make_room(name)
            self.spark.sql(
                f"CREATE TABLE {identifier} ({schema.toDDL()}) USING parquet "
                f"PARTITIONED BY ({PART_COLUMN} STRING) LOCATION ?",
                [self.folder(name)],
            )
            registered = {}
        if added := [part for part in locations if part not in registered]:
            clauses = " ".join(
                f"PARTITION ({PART_COLUMN} = '{part}') LOCATION ?" for part in added
            )
            self.spark.sql(
                f"ALTER TABLE {identifier} ADD IF NOT EXISTS {clauses}",
                [locations[part] for part in added],
            )
        for part in registered:
            if registered[part] != locations[part]:
                alter_sql = f"ALTER TABLE {identifier} PARTITION ({PART_COLUMN} = '{part}') SET LOCATION ?"
                self.spark.sql(alter_sql, [locations[part]])
        self._attached[name] = locations
