"""Versioned output directories, so that writes never overwrite data that is being read."""

import json
from collections.abc import Collection
from typing import Any, NamedTuple

from cupel.cluster.files import FileSystemClient

_COMMIT_FILE = "_commit.json"


class Version(NamedTuple):
    """A committed version directory and its commit metadata (``note``)."""

    number: int
    folder: str
    note: dict[str, Any]


class VersionStore:
    """Manages the version directories ``<parent>/<prefix>1``, ``<parent>/<prefix>2`` and so on.

    A version is only visible once its commit file exists. Partial output from a crash is therefore
    ignored, and the next attempt uses the next version number.
    """

    def __init__(self, files: FileSystemClient, parent: str, prefix: str = "v"):
        self._files = files
        self._parent = parent
        self._prefix = prefix

    def folder(self, number: int) -> str:
        return f"{self._parent}/{self._prefix}{number}"

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        for number in sorted(self._numbers(), reverse=True):
            commit_file = f"{self.folder(number)}/{_COMMIT_FILE}"
            if self._files.exists(commit_file):
                metadata = json.loads(self._files.read_text(commit_file))
                return Version(number, self.folder(number), metadata)
        return None

    def begin(self) -> int:
        """Create the next version directory and return its number."""
        number = max(self._numbers(), default=0) + 1
        self._files.make_own_folder(self.folder(number))
        return number

    def commit(self, number: int, metadata: dict[str, Any]) -> Version:
        """Write the commit file, which makes this the latest version."""
        metadata_json = json.dumps(metadata)
        self._files.write_text(f"{self.folder(number)}/{_COMMIT_FILE}", metadata_json)
        return Version(number, self.folder(number), json.loads(metadata_json))

    def other_than(self, excluded: Collection[int]) -> list[str]:
        """Return the directories of all versions not in ``excluded``, committed or not."""
        return [
            self.folder(number) for number in self._numbers() if number not in excluded
        ]

    def retire(self, keep: Collection[int]) -> None:
        """Delete this run's versions except ``keep``. Versions from earlier runs are retained."""
        for path in self.other_than(keep):
            self._files.remove_if_own(path)

    def _numbers(self) -> list[int]:
        names = [
            name
            for name in self._files.names(self._parent)
            if name.startswith(self._prefix)
        ]
        suffixes = [name.removeprefix(self._prefix) for name in names]
        return [int(suffix) for suffix in suffixes if suffix.isdigit()]
