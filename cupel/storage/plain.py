"""Unkeyed tables, written in a single batch or appended to by a stream."""

import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cupel.cluster.files import FileSystemClient
from cupel.sources.file_stream import create_stream_reader
from cupel.storage.catalog import CatalogRegistry, TableName
from cupel.storage.versions import Version

_BATCH_PREFIX = "batch-"


class PlainTable:
    """A directory of Parquet files, stored next to the checkpoint of the stream that writes it."""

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
        self.built_with: dict[str, Any] = version.note["built_with"]
        self.data_folder = f"{version.folder}/data"
        self._spark = spark
        self._files = files
        self._names = names
        self._folder = version.folder

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        reader = self._spark.read.schema(self.ddl).option("recursiveFileLookup", True)
        # Without a unique option, Spark treats reads of one path as identical despite new files.
        return reader.option("cupel.read", uuid.uuid4().hex).parquet(self.data_folder)

    def read_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read existing and newly appended rows as a stream."""
        reader = create_stream_reader(self._spark, self.ddl, files_per_batch)
        return reader.option("recursiveFileLookup", True).parquet(self.data_folder)

    def progress_folder(self) -> str:
        """Return the checkpoint location of the single stream that writes to this table.

        Raises if the table has data but no checkpoint: batch IDs would restart from zero, and new
        batches would be silently skipped as already written.
        """
        checkpoint_path = f"{self._folder}/progress"
        if not self._files.exists(checkpoint_path) and not self._files.is_empty(
            self.data_folder
        ):
            raise RuntimeError(
                f"{self.name} holds rows but no stream progress; rebuild it"
            )
        return checkpoint_path

    def append_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch atomically. A batch replayed after a restart is not written again."""
        if self._files.exists(f"{self.data_folder}/_spark_metadata"):
            raise RuntimeError(
                f"readers of {self.name} see only its file sink's log; rebuild it"
            )
        target_path = f"{self.data_folder}/{_BATCH_PREFIX}{batch_id}"
        if not self._files.exists(target_path):
            staging_path = f"{self._folder}/drafts/{uuid.uuid4().hex}"
            batch_df.write.parquet(staging_path)
            self._files.rename(staging_path, target_path)
        self.refresh()

    def write_successor(self, df: DataFrame, version_path: str) -> None:
        """Write ``df`` to a new table version and copy the checkpoint so the stream can resume.

        The data is written under the last batch ID, as only that batch can be replayed.
        """
        batch_dirs = [
            name
            for name in self._files.names(self.data_folder)
            if name.startswith(_BATCH_PREFIX)
        ]
        last_batch_id = max(
            (int(name.removeprefix(_BATCH_PREFIX)) for name in batch_dirs), default=-1
        )
        df.write.parquet(f"{version_path}/data/{_BATCH_PREFIX}{last_batch_id}")
        if self._files.exists(f"{self._folder}/progress"):
            self._files.copy(f"{self._folder}/progress", f"{version_path}/progress")

    def refresh(self) -> None:
        """Refresh the table so that SQL queries in this session see newly appended files."""
        self._names.refresh(self.name)

    def register(self) -> None:
        """Register the table in the Spark catalog."""
        self._files.ensure_folder(self.data_folder)
        self._names.register_table(self.name, self.ddl, self.data_folder)

    def unregister(self) -> None:
        """Drop the table from the Spark catalog without deleting any files."""
        self._names.unregister(self.name)

    def unused_folders(self) -> list[str]:
        """Return the staging directories left by failed batch writes."""
        staging_root = f"{self._folder}/drafts"
        return [f"{staging_root}/{name}" for name in self._files.names(staging_root)]
