"""Merge-on-read upserts on plain Parquet, using a bucketed snapshot, patches and a view.

Spark does not support ``MERGE INTO`` on Parquet, and rewriting a large table for every batch is too
expensive. Instead, each merge writes the batch's latest row per key to a new partition of a backing
table, called a *part*. The first part is the base *snapshot* and the rest are *patches*, which are
compacted once there are too many. The table is exposed as a view over the current parts, and the
view is only updated after a part is committed.

All parts share the bucketing set at table creation, so they can be joined without a shuffle.
"""

import threading
import zlib
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.cluster.files import FileSystemClient
from cupel.cluster.parquet import table_encoding
from cupel.cluster.session import get_shuffle_partitions
from cupel.functions.names import column, columns, quoted, quote_identifiers
from cupel.operators.latest import (
    MergeRule,
    latest_per_key,
    latest_per_key_sql,
    latest_before_and_after_merge,
)
from cupel.storage.catalog import (
    CatalogRegistry,
    TableName,
    resolve_schema_name,
    to_sql_string_literal,
)
from cupel.storage.versions import Version, VersionStore

MAX_PATCHES = 32
# Compaction includes the snapshot only once the patches reach this fraction of its size.
SNAPSHOT_SHARE = 0.25

_PARTITION_COLUMN = "_part"


class KeyedTable:
    """A table that holds the latest row per key, as defined by its merge rule.

    Merges are idempotent and order-independent, so replayed and late batches need no special
    handling. Deletes are stored as tombstones and filtered out on read, so that an older version
    cannot restore a deleted key. Multiple feeds may merge through one instance, but concurrent
    writes from separate processes are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        files: FileSystemClient,
        names: CatalogRegistry,
        name: TableName,
        version: Version,
    ):
        self.name = name
        self.ddl: str = version.note["columns"]
        self.comment: str = version.note["comment"]
        self.buckets: int = version.note["buckets"]
        self.rule = MergeRule(**version.note["merge_rule"])
        self.folder = version.folder
        self._spark = spark
        self._files = files
        self._names = names
        self._schema = StructType.fromDDL(self.ddl)
        self._data_folder = f"{version.folder}/data"
        # A catalog table has one location and one schema, so its name includes a checksum of each.
        self._backing_prefix = f"{name.table}__parts_{_checksum(version.folder)}_"
        self._backing = replace(name, table=self._backing_prefix + _checksum(self.ddl))
        self._parts = VersionStore(
            files, self._data_folder, prefix=f"{_PARTITION_COLUMN}="
        )
        self._one_merge_at_a_time = threading.Lock()

    @property
    def parts(self) -> list[int]:
        """The part numbers as of the last committed merge, snapshot first."""
        latest = self._parts.latest()
        return latest.note["parts"] if latest else []

    @property
    def revision(self) -> int:
        """A number that increases with every committed merge, or 0 before the first one."""
        return max(self.parts, default=0)

    def progress_folder(self, feed: str) -> str:
        """Return the feed's checkpoint location. A new feed name starts from the beginning."""
        return f"{self.folder}/progress/{feed}"

    def read(self) -> DataFrame:
        """Read the table as of the last commit. The result stays valid through one more merge."""
        parts = self.parts
        return self._query(parts, self._current_sql(parts))

    def read_unreconciled(self) -> DataFrame:
        """Read all rows, including superseded ones, so callers can filter before deduplicating."""
        parts = self.parts
        return self._query(parts, self._stored_sql(parts))

    def merge(self, changes_df: DataFrame, digests: Collection[str] = ()) -> None:
        """Upsert ``changes_df``, inserting new keys and replacing the rows it supersedes.

        ``digests`` lists columns that contain only lowercase hex digests. They are shuffled as
        binary, which preserves sort order at half the size. Missing and key columns are ignored.
        """
        self._add(self._reduced(changes_df, digests))

    def insert_new(self, rows: DataFrame) -> None:
        """Insert only the rows returned by ``new_rows``, so that no duplicates are stored."""
        self._add(self.new_rows(rows))

    def new_rows(self, rows: DataFrame) -> DataFrame:
        """Return one row for each key not yet in the table. Keys must not be null."""
        new_df = self._reduced(rows).join(
            self.read_unreconciled(), list(self.rule.keys), "left_anti"
        )
        return new_df.select(columns(self._schema.names))

    def last_effect(self) -> DataFrame:
        """Return the keys in the last merge, with their ``old`` and ``new`` rows as structs."""
        parts = self.parts
        existing_df = self._query(parts, self._contested_sql(parts[:-1], parts[-1:]))
        incoming_df = self._spark.sql(self._stored_sql(parts[-1:])).withColumn(
            "_stored", F.lit(False)
        )
        combined_df = existing_df.withColumn("_stored", F.lit(True)).union(incoming_df)
        return latest_before_and_after_merge(
            combined_df, self.rule, stored_flag="_stored"
        )

    def write_part(self, rows: DataFrame, part: int) -> None:
        """Write one part's data files. They are not visible to readers until it is committed."""
        self._register_parts([])
        target = f"{self._backing.sql} PARTITION ({_PARTITION_COLUMN} = {part})"
        with table_encoding(rows.sparkSession):
            rows.sparkSession.sql(
                f"INSERT INTO {target} SELECT * FROM {{rows}}", rows=rows
            )

    def register(self) -> None:
        """Register the table in the Spark catalog."""
        self._files.ensure_folder(self._data_folder)
        self._publish(self.parts)

    def unregister(self) -> None:
        """Drop the view and its backing tables from the Spark catalog without deleting any files."""
        self._names.unregister(self.name)
        schema = resolve_schema_name(self.name.catalog, self.name.schema)
        pattern = to_sql_string_literal(f"{self._backing_prefix}*")
        for backing_table in self._spark.sql(
            f"SHOW TABLES IN {schema} LIKE {pattern}"
        ).collect():
            self._names.unregister(replace(self.name, table=backing_table.tableName))

    def unused_folders(self) -> list[str]:
        """Return the part directories superseded by compaction or left by a failed merge."""
        return self._parts.other_than(self.parts)

    def _reduced(
        self, changes_df: DataFrame, digests: Collection[str] = ()
    ) -> DataFrame:
        """Return the latest change per key, matching the table's column order and bucketing."""
        df = changes_df.select(columns(self._schema.names))
        digest_columns = [
            name
            for name in df.columns
            if name in digests and name not in self.rule.keys
        ]
        binary_df = df.withColumns(
            {name: F.unhex(column(name)) for name in digest_columns}
        )
        latest_df = latest_per_key(binary_df, self.rule)
        if self.buckets != get_shuffle_partitions(changes_df.sparkSession):
            latest_df = latest_df.repartition(self.buckets, *columns(self.rule.keys))
        return latest_df.withColumns(
            {name: F.lower(F.hex(column(name))) for name in digest_columns}
        )

    def _add(self, rows: DataFrame) -> None:
        with self._one_merge_at_a_time:
            previous_parts = self.parts
            retained_parts = (
                self._fold(previous_parts)
                if len(previous_parts) > MAX_PATCHES
                else previous_parts
            )
            current_parts = self._commit(rows, retained_parts, expected=retained_parts)
            self._publish(current_parts)
            # Retain the previous parts for queries that started before this merge finished.
            self._parts.retire(keep={*previous_parts, *current_parts})

    def _fold(self, parts: list[int]) -> list[int]:
        snapshot_size, *patch_sizes = (
            self._files.size(self._parts.folder(part)) for part in parts
        )
        retained_parts = (
            [] if sum(patch_sizes) >= SNAPSHOT_SHARE * snapshot_size else parts[:1]
        )
        to_compact_df = self._query(
            parts, self._stored_sql(parts[len(retained_parts) :])
        )
        return self._commit(
            latest_per_key(to_compact_df, self.rule), retained_parts, expected=parts
        )

    def _commit(
        self, rows: DataFrame, kept: list[int], expected: list[int]
    ) -> list[int]:
        part = self._parts.begin()
        self.write_part(rows, part)
        if self.parts != expected:
            raise RuntimeError(
                f"another process merged into {self.name} at the same time"
            )
        return self._parts.commit(part, {"parts": [*kept, part]}).note["parts"]

    def _stored_sql(self, parts: list[int], condition: str = "true") -> str:
        partition_filter = (
            " OR ".join(f"{_PARTITION_COLUMN} = {part}" for part in parts) or "false"
        )
        select_list = quote_identifiers(self._schema.names)
        return f"SELECT {select_list} FROM {self._backing.sql} WHERE ({partition_filter}) AND ({condition})"

    def _matched_sql(self, parts: list[int], join_type: str, patches: list[int]) -> str:
        # A null-safe join cannot use the bucketing, so rows with a null key are handled separately.
        keys = list(map(quoted, self.rule.keys))
        non_null_sql = self._stored_sql(
            parts, " AND ".join(f"{key} IS NOT NULL" for key in keys)
        )
        join_condition = " AND ".join(f"stored.{key} = patch.{key}" for key in keys)
        patches_sql = self._stored_sql(patches)
        return f"SELECT * FROM ({non_null_sql}) stored {join_type} JOIN ({patches_sql}) patch ON {join_condition}"

    def _contested_sql(self, parts: list[int], patches: list[int]) -> str:
        """Build the query for the rows in ``parts`` that a patch may supersede."""
        null_key_filter = " OR ".join(
            f"{quoted(key)} IS NULL" for key in self.rule.keys
        )
        matched_sql = self._matched_sql(parts, "SEMI", patches)
        return f"{matched_sql} UNION ALL {self._stored_sql(parts, null_key_filter)}"

    def _current_sql(self, parts: list[int]) -> str:
        """Build the merge-on-read query for the table's current rows.

        Only patched keys are deduplicated, so the rest keep predicate pushdown and column pruning.
        """
        snapshot, patches = parts[:1], parts[1:]
        rows_sql = self._stored_sql(snapshot)
        if patches:
            affected_sql = self._contested_sql(snapshot, patches)
            candidates_sql = f"{affected_sql} UNION ALL {self._stored_sql(patches)}"
            latest_sql = latest_per_key_sql(candidates_sql, self._schema, self.rule)
            rows_sql = (
                f"{self._matched_sql(snapshot, 'ANTI', patches)} UNION ALL {latest_sql}"
            )
        return f"SELECT * FROM ({rows_sql}) WHERE {self.rule.is_live_sql}"

    def _query(self, parts: list[int], sql: str) -> DataFrame:
        self._register_parts(parts)
        return self._spark.sql(sql)

    def _register_parts(self, parts: list[int]) -> None:
        keys = quote_identifiers(self.rule.keys)
        layout = (
            f"PARTITIONED BY ({_PARTITION_COLUMN} INT) "
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.buckets} BUCKETS"
        )
        self._names.register_partitioned(
            self._backing, self.ddl, self._data_folder, layout
        )
        if parts:
            partition_specs = " ".join(
                f"PARTITION ({_PARTITION_COLUMN} = {part})" for part in parts
            )
            self._spark.sql(
                f"ALTER TABLE {self._backing.sql} ADD IF NOT EXISTS {partition_specs}"
            )

    def _publish(self, parts: list[int]) -> None:
        self._register_parts(parts)
        self._names.register_view(
            self.name, self.ddl, self._current_sql(parts), self.comment
        )


def _checksum(text: str) -> str:
    return f"{zlib.crc32(text.encode()):08x}"
