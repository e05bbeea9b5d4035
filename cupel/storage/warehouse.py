"""Entry point for creating, reading and managing tables."""

import json
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cupel.cluster.files import FileSystemClient
from cupel.cluster.parquet import table_encoding
from cupel.cluster.scratch import new_scratch_path
from cupel.cluster.session import get_parallelism
from cupel.operators.latest import MergeRule
from cupel.storage.catalog import CatalogRegistry, TableName, schema_to_ddl
from cupel.storage.keyed import KeyedTable
from cupel.storage.plain import PlainTable
from cupel.storage.versions import Version, VersionStore


class TableDefinitionChangedError(ValueError):
    """The requested schema or settings are incompatible with an existing streaming table."""


class Warehouse:
    """Manages the tables under ``<root>/<catalog>/<schema>/<table>`` for a single job run.

    All table metadata is stored in the table's directory, so restarts work with or without a
    persistent metastore. Replacing or rebuilding a table writes a new version directory. A run only
    deletes obsolete directories that it created itself; ``unused_folders`` lists the rest.

    Reusing a SQL name registered under another root requires ``take_over_names``.
    """

    def __init__(self, spark: SparkSession, root: str, take_over_names: bool = False):
        self.spark = spark
        self.files = FileSystemClient(spark)
        self.root = self.files.qualified(root)
        self._names = CatalogRegistry(spark, self.files, self.root, take_over_names)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark))

    def path(self, path: str) -> str:
        """Return a fully qualified URI, resolving relative paths against the warehouse root."""
        return self.files.qualified(path, base=self.root)

    def create_schema(self, catalog: str, schema: str) -> None:
        """Create the schema if it does not exist."""
        self._names.register_schema(catalog, schema)

    def table_names(self, catalog: str) -> list[TableName]:
        """Return the names of all tables that have a directory under the catalog."""
        return [
            TableName(catalog, schema, table)
            for schema in self.files.names(f"{self.root}/{catalog}")
            for table in self.files.names(f"{self.root}/{catalog}/{schema}")
        ]

    def attach(self, catalog: str) -> None:
        """Register the catalog's tables for SQL in a session without a persistent metastore."""
        for name in self.table_names(catalog):
            if table := self.find(name):
                table.register()

    def find(self, name: TableName) -> PlainTable | KeyedTable | None:
        """Return the table with this name, or None if it does not exist."""
        version = self._current(name)
        return self._open(name, version) if version else None

    def read(self, name: TableName) -> DataFrame:
        """Read a table from this warehouse, falling back to the Spark catalog."""
        table = self.find(name)
        return table.read() if table else self.spark.table(name.sql)

    def replace_table(
        self,
        name: TableName,
        df: DataFrame,
        rows_per_file: int | None = None,
        built_with: dict[str, Any] | None = None,
    ) -> PlainTable:
        """Create or replace the table with ``df``. Readers see the old data until the commit."""
        self._names.check_available(name)
        versions = self._versions(name)
        previous = versions.latest()
        version_number = versions.begin()
        writer = df.write.option("maxRecordsPerFile", rows_per_file or 0)
        with table_encoding(df.sparkSession):
            writer.parquet(f"{versions.folder(version_number)}/data")
        metadata = {"columns": schema_to_ddl(df.schema), "built_with": built_with or {}}
        table = self._registered(name, versions.commit(version_number, metadata))
        versions.retire(
            keep={version_number, previous.number if previous else version_number}
        )
        return table

    def rewrite_table(self, table: PlainTable, df: DataFrame) -> PlainTable:
        """Overwrite a table that is loaded in micro-batches, preserving the stream's checkpoint."""
        versions = self._versions(table.name)
        metadata = self._current(table.name).note
        version_number = versions.begin()
        with table_encoding(df.sparkSession):
            table.write_successor(df, versions.folder(version_number))
        new_table = self._registered(
            table.name, versions.commit(version_number, metadata)
        )
        versions.retire(keep={version_number})
        return new_table

    def append_table(
        self,
        name: TableName,
        schema: StructType,
        built_with: dict[str, Any] | None = None,
    ) -> PlainTable:
        """Open an append-only table, creating an empty one if it does not exist.

        ``built_with`` holds the settings used to produce its rows. They must not change between
        runs, or the table could mix, for example, hashed and plaintext values. Columns may be
        added, and are null in existing rows.
        """
        metadata = {"columns": schema_to_ddl(schema), "built_with": built_with or {}}
        return self._registered(name, self._defined_as(name, metadata))

    def keyed_table(
        self,
        name: TableName,
        schema: StructType,
        rule: MergeRule,
        comment: str = "gold table",
        buckets: int = 0,
    ) -> KeyedTable:
        """Open a table that keeps the latest row per key, creating it if it does not exist.

        The bucket count is fixed at creation to ``buckets``, which defaults to the session's
        ``get_parallelism``. As with append-only tables, columns may be added.
        """
        rule.check(schema.names)
        if not buckets:
            current = self._current(name)
            buckets = (
                current.note.get("buckets") if current else get_parallelism(self.spark)
            )
        metadata = {
            "columns": schema_to_ddl(schema),
            "merge_rule": asdict(rule),
            "comment": comment,
        }
        return self._registered(
            name, self._defined_as(name, metadata | {"buckets": buckets})
        )

    def start_over(self, name: TableName) -> None:
        """Reset a table and its checkpoints, so that it is empty when next opened."""
        if table := self.find(name):
            table.unregister()
            versions = self._versions(name)
            empty_version = versions.commit(versions.begin(), {})
            versions.retire(keep={empty_version.number})

    def given_up_folders(self, name: TableName) -> list[str]:
        """Return the table's obsolete version directories that still contain data."""
        return [
            path for path in self._outdated(name) if self.files.exists(f"{path}/data")
        ]

    def unused_folders(self, name: TableName) -> list[str]:
        """Return the directories that are safe to purge while no job or query uses the table."""
        table = self.find(name)
        return self._outdated(name) + (table.unused_folders() if table else [])

    def _outdated(self, name: TableName) -> list[str]:
        versions = self._versions(name)
        latest = versions.latest()
        return versions.other_than({latest.number}) if latest else []

    def _current(self, name: TableName) -> Version | None:
        """Return the table's current version, including any columns added since its creation."""
        version = self._versions(name).latest()
        if not (version and version.note):
            return None
        schema_update = self._amendments(version).latest()
        return (
            version._replace(note=version.note | schema_update.note)
            if schema_update
            else version
        )

    def _defined_as(self, name: TableName, definition: dict[str, Any]) -> Version:
        """Get or create the current version, which must match ``definition`` apart from new columns."""
        if not (version := self._current(name)):
            self._names.check_available(name)
            versions = self._versions(name)
            return versions.commit(versions.begin(), definition)
        for key, requested in json.loads(json.dumps(definition)).items():
            stored = version.note.get(key)
            if stored != requested and not (
                key == "columns" and _is_additive_schema_change(stored, requested)
            ):
                raise TableDefinitionChangedError(
                    f"{name} has {key} {stored}, not {requested}; "
                    "rebuild silver and gold with a full refresh, or bronze with a reload"
                )
        if version.note["columns"] == definition["columns"]:
            return version
        schema_updates = self._amendments(version)
        schema_updates.commit(
            schema_updates.begin(), {"columns": definition["columns"]}
        )
        return self._current(name)

    def _open(self, name: TableName, version: Version) -> PlainTable | KeyedTable:
        self.create_schema(name.catalog, name.schema)
        table_class = KeyedTable if "merge_rule" in version.note else PlainTable
        return table_class(self.spark, self.files, self._names, name, version)

    def _registered(self, name: TableName, version: Version) -> PlainTable | KeyedTable:
        table = self._open(name, version)
        table.register()
        return table

    def _amendments(self, version: Version) -> VersionStore:
        return VersionStore(self.files, f"{version.folder}/columns")

    def _versions(self, name: TableName) -> VersionStore:
        return VersionStore(
            self.files, f"{self.root}/{name.catalog}/{name.schema}/{name.table}"
        )


def _is_additive_schema_change(stored_ddl: str, requested_ddl: str) -> bool:
    """Return whether the requested schema preserves all stored columns, their types and order."""
    stored_fields, requested_fields = (
        list(StructType.fromDDL(ddl)) for ddl in (stored_ddl, requested_ddl)
    )
    return stored_fields == [
        field for field in requested_fields if field in stored_fields
    ]
