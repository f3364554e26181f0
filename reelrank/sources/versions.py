"""Versioned output directories with atomic commits.

Overwriting several tables in place leaves a mix of old and new data if the job fails midway.
Instead, each write goes to a new subdirectory and is committed with an empty marker file in
``_commits`` once all its tables are complete. Readers resolve versions from the markers, so they
never see partial writes. Only one writer per directory is supported at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from itertools import count
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession


@dataclass(frozen=True, order=True)
class Version:
    number: int
    label: str
    path: str

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


class VersionedFolder:
    """Tracks the committed versions of a directory on any Hadoop file system, oldest first."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = str(folder).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.folder).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own: list[Version] = []
        markers = (
            marker.split("-", 2) for marker in self.names_in(f"{self.folder}/_commits")
        )
        self.versions = sorted(
            Version(int(number), unquote(label), f"{self.folder}/{number}-{attempt_id}")
            for number, attempt_id, label in markers
        )
        self._numbers = count(self.latest().number + 1 if self.versions else 0)

    def _marker(self, version: Version) -> Any:
        return self._path(
            f"{self.folder}/_commits/{version.name}-{quote(version.label, safe='')}"
        )

    def names_in(self, path: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it does not exist."""
        entries = (
            self._files.listStatus(self._path(path))
            if self._files.exists(self._path(path))
            else []
        )
        return [entry.getPath().getName() for entry in entries]

    def size_of(self, path: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def write_json(self, path: str, content: Any) -> None:
        """Write a small JSON metadata file alongside a version's tables without running a Spark job."""
        with closing(self._files.create(self._path(path), False)) as stream:
            stream.write(json.dumps(content).encode())

    def read_json(self, path: str) -> Any:
        with closing(self._files.open(self._path(path))) as stream:
            return json.loads(stream.readAllBytes())

    def latest(self) -> Version:
        if not self.versions:
            raise FileNotFoundError(f"{self.folder} holds no complete version.")
        return self.versions[-1]

    def current_path(self) -> str:
        """Return the latest version's path, or the root directory for unversioned data written by another tool."""
        return self.latest().path if self.versions else self.folder

    def begin(self, label: str = "run") -> Version:
        """Allocate a new version to write to. It is not visible to readers until ``commit``."""
        number = next(self._numbers)
        return Version(
            number, label, f"{self.folder}/{number:08d}-{uuid.uuid4().hex[:12]}"
        )

    def commit(self, version: Version) -> None:
        self._files.create(self._marker(version), False).close()
        self.versions.append(version)
        self._own.append(version)

    @contextmanager
    def publish(self, label: str = "run") -> Iterator[str]:
        """Yield a new version's path and commit the version if the block exits without an error."""
        version = self.begin(label)
        yield version.path
        self.commit(version)

    def discard_own_before(
        self, min_version: int, referenced_names: Collection[str] = ()
    ) -> None:
        """Delete versions before ``min_version`` that this instance committed, never those of earlier runs.

        Commit markers are removed immediately. Data is retained for versions in ``referenced_names``.
        """
        for version in [
            version for version in self._own if version.number < min_version
        ]:
            if version in self.versions:
                self.versions.remove(version)
                self._files.delete(self._marker(version), False)
            if version.name not in referenced_names:
                self._own.remove(version)
                self._files.delete(self._path(version.path), True)
