"""Atomically replace a job's output without overwriting or deleting files.

New data is staged in a new subfolder and committed by writing a numbered manifest under
`_versions/`. A job that stops before committing leaves the previous output intact, and readers
never see a partial refresh. Assumes a single writer at a time.
"""

import json
import posixpath
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from ordermart.sources.folders import Folder

_DATA_PREFIX = "data-"


@dataclass(frozen=True)
class Version:
    """The data paths and commit metadata of one version."""

    paths: list[str]
    notes: dict[str, str]

    @property
    def path(self) -> str:
        """The single data path of a version written with `draft`."""
        (path,) = self.paths
        return path


class VersionedFolder:
    """A versioned output folder on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root.rstrip("/")
        self._folder = Folder(spark, root)

    def current(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        count = self._version_count()
        if count == 0:
            return None
        manifest = json.loads(self._folder.read_text(_manifest_path(count - 1)))
        return Version(
            [self._path(name) for name in manifest["subfolders"]], manifest["notes"]
        )

    def require_current(self) -> Version:
        """Return the latest committed version, or raise FileNotFoundError if there is none."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"Nothing has been published in {self._root}.")
        return version

    @contextmanager
    def draft(self, **notes: str) -> Iterator[str]:
        """Yield a staging path for writing and validation, and commit it if the block succeeds."""
        path = self.new_path()
        yield path
        self.commit([path], **notes)

    def new_path(self) -> str:
        """Return a unique subfolder path for a write attempt."""
        return self._path(
            f"{_DATA_PREFIX}{self._version_count():08d}-{uuid.uuid4().hex[:12]}"
        )

    def commit(self, paths: Sequence[str], **notes: str) -> None:
        """Commit the given subfolders as the current version."""
        manifest = {
            "subfolders": [posixpath.basename(path) for path in paths],
            "notes": notes,
        }
        self._folder.create_text(
            _manifest_path(self._version_count()), json.dumps(manifest)
        )

    def unused_paths(self) -> list[str]:
        """List superseded and orphaned subfolders. They are safe to delete once no reader or writer is active."""
        current_paths = self.require_current().paths
        return sorted(
            set(map(self._path, self._folder.names(f"{_DATA_PREFIX}*"))).difference(
                current_paths
            )
        )

    def _version_count(self) -> int:
        """Count versions by exponential search. Manifest numbers are contiguous, so no listing is needed."""

        def is_missing(version_number: int) -> bool:
            return not self._folder.exists(_manifest_path(version_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, key=is_missing)

    def _path(self, name: str) -> str:
        return f"{self._root}/{name}"


def _manifest_path(version_number: int) -> str:
    return f"_versions/{version_number:08d}.json"
