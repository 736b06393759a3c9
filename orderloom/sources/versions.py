"""Atomic replacement of stored data, without renames.

Each write goes to its own folder and is then published by an empty marker file. Readers only follow markers, so they
never see partial writes, and a running query keeps the version it started with. There is no locking, so run one writer
at a time; a writer that detects a concurrent commit fails without publishing. Old versions are retained until their
owner deletes them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

from orderloom.sources import folders


@dataclass(frozen=True, order=True)
class Version:
    """A version of a folder's contents. Its ``path`` is immutable once published."""

    number: int
    name: str
    path: str


class VersionedFolder:
    """A folder whose content is replaced by publishing a new version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._own_paths: set[str] = set()

    def named(self, name: str) -> Version:
        """Return the version with the given name, whether or not it is published."""
        return Version(
            int(name.partition("-")[0]), name, f"{self.root}/versions/{name}"
        )

    def marker(self, version: Version) -> str:
        """Return the path of a version's marker file. Markers are sharded into folders of at most 100 entries."""
        name = version.name
        return f"{self.root}/published/{name[:2]}/{name[2:4]}/{name[4:6]}/{name}"

    def newest_first(self) -> Iterator[Version]:
        """Iterate over the published versions, newest first, listing folders lazily."""
        return self._published_in(f"{self.root}/published")

    def history(self) -> list[Version]:
        """Return the published versions, oldest first."""
        return sorted(self.newest_first())

    def written(self) -> list[Version]:
        """Return all versions that have files, including those from jobs killed before publishing."""
        return sorted(
            map(self.named, folders.names_in(self.spark, f"{self.root}/versions"))
        )

    def latest(self) -> Version | None:
        """Return the latest published version, or None if there is none."""
        return next(self.newest_first(), None)

    def current(self) -> Version:
        """Return the latest published version, or raise FileNotFoundError if there is none."""
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"Nothing has been stored at {self.root} yet.")
        return latest

    @contextmanager
    def new_version(self, number: int | None = None) -> Iterator[Version]:
        """Yield a version with an unused path. Publish it if the block succeeds, and delete it on error."""
        latest = self.latest()
        if number is None:
            number = latest.number + 1 if latest else 1
        version = self.named(f"{number:08d}-{uuid4().hex[:8]}")
        try:
            yield version
            if self.latest() != latest:
                raise RuntimeError(
                    f"Another job wrote to {self.root} meanwhile, so {version.name} was not published."
                )
        except Exception:
            folders.delete_path(self.spark, version.path)
            raise
        folders.write_text_file(self.spark, self.marker(version))
        self._own_paths |= {version.path, self.marker(version)}

    def remove_if_own(self, path: str) -> bool:
        """Delete a marker or version data only if this instance published it. Return whether it was deleted."""
        is_owned = any(
            path == owned_path or path.startswith(f"{owned_path}/")
            for owned_path in self._own_paths
        )
        if is_owned:
            folders.delete_path(self.spark, path)
        return is_owned

    def _published_in(self, folder: str) -> Iterator[Version]:
        for name in sorted(folders.names_in(self.spark, folder), reverse=True):
            if name.isdigit():
                yield from self._published_in(f"{folder}/{name}")
            else:
                yield self.named(name)
