"""Table identifiers and their registration in the Spark catalog for SQL access."""

import json
import re
import threading
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from cupel.cluster.files import FileSystemClient
from cupel.cluster.scratch import is_scratch_path
from cupel.functions.names import quoted

DEFAULT_CATALOG = "test_catalog"

_CATALOG_LOCK = threading.Lock()
_COLUMNS_PROPERTY = "cupel.columns"
_HOME_PROPERTY = "cupel.home"


def validate_identifier(label: str, value: str) -> None:
    """Raise ValueError unless the value is a valid catalog identifier and a safe directory name."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_]*", value):
        raise ValueError(
            f"{label} must consist of letters, digits and underscores, got {value!r}"
        )


def resolve_schema_name(catalog: str, schema: str) -> str:
    """Return the quoted Spark schema name, prefixed with the catalog unless it is the default."""
    return quoted(schema if catalog == DEFAULT_CATALOG else f"{catalog}__{schema}")


@dataclass(frozen=True)
class TableName:
    """A fully qualified table name: ``catalog.schema.table``.

    Spark's built-in catalog has no namespace above the schema, so the SQL name is
    ``catalog__schema.table``, or just ``schema.table`` for the default catalog.
    """

    catalog: str
    schema: str
    table: str

    def __post_init__(self) -> None:
        for field_name, value in vars(self).items():
            validate_identifier(f"the {field_name} name", value)

    def __str__(self) -> str:
        return f"{self.catalog}.{self.schema}.{self.table}"

    @property
    def sql(self) -> str:
        return f"{resolve_schema_name(self.catalog, self.schema)}.{quoted(self.table)}"


def to_sql_string_literal(text: str) -> str:
    """Escape and quote the text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def schema_to_ddl(schema: StructType) -> str:
    """Convert a schema to DDL, omitting NOT NULL because files cannot enforce it."""
    return schema.toNullable().toDDL()


class CatalogRegistry:
    """Manages the Spark catalog entries for the tables under one warehouse root.

    Each entry records the root and catalog that own it. An entry owned by another root is only
    replaced if ``take_over`` is set, or if that root is a scratch path or no longer exists. On a
    name conflict, a scratch root skips registration instead of raising.
    """

    def __init__(
        self,
        spark: SparkSession,
        files: FileSystemClient,
        root: str,
        take_over: bool = False,
    ):
        self._spark = spark
        self._files = files
        self._root = root
        self._take_over = take_over

    def register_schema(self, catalog: str, schema: str) -> None:
        """Create the schema in the Spark catalog if it does not exist."""
        name = resolve_schema_name(catalog, schema)
        path = f"{self._root}/{catalog}/{schema}"
        self._spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {to_sql_string_literal(path)}"
        )

    def check_available(self, name: TableName) -> None:
        """Raise ValueError if the name conflicts with another owner's table."""
        with _CATALOG_LOCK:
            self._claim(name)

    def register_table(self, name: TableName, ddl: str, path: str) -> None:
        """Create or update an external table over a Parquet directory."""
        location = f"LOCATION {to_sql_string_literal(path)}"
        self._point(
            name,
            "EXTERNAL",
            ddl,
            alter=f"ALTER TABLE {name.sql} SET {location}",
            create=f"CREATE TABLE {name.sql} ({ddl}) USING parquet "
            f"OPTIONS (recursiveFileLookup true) {location} {self._marked(name, ddl)}",
        )

    def register_view(
        self, name: TableName, ddl: str, query: str, comment: str
    ) -> None:
        """Create or update a view. Readers see either the old definition or the new one."""
        self._point(
            name,
            "VIEW",
            ddl,
            alter=f"ALTER VIEW {name.sql} AS {query}",
            create=f"CREATE VIEW {name.sql} COMMENT {to_sql_string_literal(comment)} "
            f"{self._marked(name, ddl)} AS {query}",
        )

    def register_partitioned(
        self, name: TableName, ddl: str, path: str, layout: str
    ) -> None:
        """Create an external table, if absent, with the partition and bucket clauses in ``layout``."""
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name.sql} ({ddl}) USING parquet {layout} "
            f"LOCATION {to_sql_string_literal(path)} {self._marked(name, ddl)}"
        )

    def refresh(self, name: TableName) -> None:
        """Refresh the table so that SQL queries in this session see newly added files."""
        with _CATALOG_LOCK:
            if self._spark.catalog.tableExists(name.sql):
                self._spark.catalog.refreshTable(name.sql)

    def unregister(self, name: TableName) -> None:
        """Drop the catalog entry without deleting any files."""
        with _CATALOG_LOCK:
            self._drop(name, self._claim(name))

    def _point(
        self, name: TableName, table_type: str, ddl: str, alter: str, create: str
    ) -> None:
        with _CATALOG_LOCK:
            if (entry := self._claim(name)) is None:
                return
            properties_match = (
                self._marks(name, ddl).items()
                <= entry.get("table_properties", {}).items()
            )
            if properties_match and entry["type"] == table_type:
                self._spark.sql(alter)
            else:
                self._drop(name, entry)
                self._spark.sql(create)

    def _claim(self, name: TableName) -> dict[str, Any] | None:
        """Return the replaceable entry, ``{}`` if there is none, or None if it must be skipped."""
        if not self._spark.catalog.tableExists(name.sql):
            return {}
        entry = json.loads(
            self._spark.sql(f"DESCRIBE EXTENDED {name.sql} AS JSON").first()[0]
        )
        properties = entry.get("table_properties", {})
        owner_path = properties.get(_HOME_PROPERTY)
        if _COLUMNS_PROPERTY not in properties:
            reason = "is taken by a table that this library did not create"
        elif (
            owner_path in (None, self._home(name))
            or self._take_over
            or self._is_abandoned(owner_path)
        ):
            return entry
        else:
            reason = f"leads to a table in {owner_path}; use another catalog, or take over its names"
        if is_scratch_path(self._root):
            return None
        raise ValueError(f"{name.sql} {reason}")

    def _is_abandoned(self, owner_path: str) -> bool:
        return is_scratch_path(owner_path) or not self._files.exists(owner_path)

    def _home(self, name: TableName) -> str:
        return f"{self._root}/{name.catalog}"

    def _marks(self, name: TableName, ddl: str) -> dict[str, str]:
        return {_COLUMNS_PROPERTY: ddl, _HOME_PROPERTY: self._home(name)}

    def _marked(self, name: TableName, ddl: str) -> str:
        properties = (
            f"'{key}' = {to_sql_string_literal(value)}"
            for key, value in self._marks(name, ddl).items()
        )
        return f"TBLPROPERTIES ({', '.join(properties)})"

    def _drop(self, name: TableName, entry: dict[str, Any] | None) -> None:
        if entry:
            self._spark.sql(
                f"DROP {'VIEW' if entry['type'] == 'VIEW' else 'TABLE'} {name.sql}"
            )
