"""File system operations that the DataFrame API does not provide."""

import uuid

from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for lightweight metadata operations on any file system the session can access.

    Each instance tracks the directories it creates with ``make_own_folder`` and only deletes those.
    """

    def __init__(self, spark: SparkSession):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._utilities = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
        self._hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._made: set[str] = set()

    def _open(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._hadoop_conf), hadoop_path

    def qualified(self, path: str, base: str | None = None) -> str:
        """Return a normalized, fully qualified URI, resolving relative paths against ``base``."""
        if base is not None:
            path = self._path_class(base, path).toString()
        fs, hadoop_path = self._open(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        """Return whether the path is a file. The path must exist."""
        fs, hadoop_path = self._open(path)
        return fs.getFileStatus(hadoop_path).isFile()

    def names(self, path: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        fs, hadoop_path = self._open(path)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def is_empty(self, path: str) -> bool:
        """Return whether the directory is missing or empty. Only one entry is fetched."""
        fs, hadoop_path = self._open(path)
        return not (
            fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext()
        )

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        fs, hadoop_path = self._open(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._open(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Atomically write a small text file. The path must not already exist."""
        temp_path = f"{path}.{uuid.uuid4().hex}"
        fs, hadoop_path = self._open(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        fs, target_path = self._open(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        if not fs.rename(self._path_class(source), target_path):
            raise OSError(f"could not rename {source} to {target}")

    def copy(self, source: str, target: str) -> None:
        """Copy a small directory within the same file system."""
        fs, source_path = self._open(source)
        self._utilities.copy(
            fs, source_path, fs, self._path_class(target), False, self._hadoop_conf
        )

    def ensure_folder(self, path: str) -> None:
        """Create the directory if it does not exist."""
        fs, hadoop_path = self._open(path)
        fs.mkdirs(hadoop_path)

    def make_own_folder(self, path: str) -> None:
        """Create a new directory and track it so that ``remove_if_own`` can delete it."""
        if self.exists(path):
            raise FileExistsError(path)
        self.ensure_folder(path)
        self._made.add(path)

    def remove_if_own(self, path: str) -> bool:
        """Delete the directory if this instance owns it, and return whether it was deleted."""
        if path not in self._made:
            return False
        self._made.remove(path)
        fs, hadoop_path = self._open(path)
        return fs.delete(hadoop_path, True)
