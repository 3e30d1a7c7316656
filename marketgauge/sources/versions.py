"""Versioned directories with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist, so a failed write loses the
table. Instead, each version is a plain Spark write to a new directory, followed by a commit marker::

    seller_scores/version=00000001-5f0c9a1e-full/_COMMITTED
    seller_scores/version=00000002-b27d44c0-full/               (uncommitted: ignored by readers)
    seller_scores/_MANIFEST

The manifest tracks the active versions, so a table can be opened without listing its history.
No files are renamed, which suits object stores. Concurrent writers to a table are not supported.
"""

import logging
import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from marketgauge.sources.folders import Folder

log = logging.getLogger(__name__)

COMMIT_MARKER = "_COMMITTED"
MANIFEST = "_MANIFEST"
VERSION_NAME_PATTERN = re.compile(
    r"version=(?P<number>\d{8})-[0-9a-f]{8}-(?P<label>[\w-]+)"
    r"(\.(?P<buckets>\d+)-buckets)?(\.from-(?P<first>\d+))?"
)

# Label prefixes for full snapshots, row-level changes and partition overwrites.
FULL = "full"
CHANGE = "change"
PARTITIONS = "partitions"


class Version(NamedTuple):
    """A write covering versions ``first`` through ``number``, labeled by what produced it."""

    name: str
    number: int
    first: int
    label: str
    buckets: int
    path: str

    @property
    def is_full(self) -> bool:
        """Whether this is a full snapshot that supersedes all earlier versions."""
        return self.first == 0


class VersionedFolder:
    """A directory of numbered versions in any file format.

    If ``keep_superseded`` is set, this writer retains that many of its most recent superseded
    versions and deletes its older ones. Versions written by earlier runs are never deleted.
    """

    def __init__(
        self, spark: SparkSession, path: str, keep_superseded: int | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.folder = Folder(spark, path)
        self._keep_superseded = keep_superseded
        self._own_versions: list[Version] = []

    def versions(self) -> Iterator[Version]:
        """Return all committed versions, newest first. Requires a directory listing."""
        names = filter(VERSION_NAME_PATTERN.fullmatch, reversed(self.folder.names()))
        return (self._version(name) for name in names if self._is_finished(name))

    def live_versions(self) -> list[Version]:
        """Return the active versions that make up the current table, newest first."""
        try:
            names = self.folder.read_json(MANIFEST)
        except (ValueError, Py4JJavaError):
            log.info(
                "The manifest of %s is half written, so the folder is listed", self.path
            )
            names = None
        if names is None:
            return _get_active_versions(self.versions())
        return _get_active_versions(
            map(self._version, names if self._is_finished(names[0]) else names[1:])
        )

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(iter(self.live_versions()), None)

    def live_paths(self) -> list[str]:
        """Return the paths of the active versions."""
        return [version.path for version in self.live_versions()]

    def superseded_paths(self) -> list[str]:
        """Return the paths of inactive versions older than the latest, committed or not."""
        active_versions = self.live_versions()
        all_versions = map(
            self._version, filter(VERSION_NAME_PATTERN.fullmatch, self.folder.names())
        )
        older_versions = (
            version
            for version in all_versions
            if active_versions and version.number < active_versions[0].number
        )
        return [
            version.path for version in older_versions if version not in active_versions
        ]

    def commit(self, write_fn: Callable[[str], None], label: str = FULL) -> str:
        """Write a new version with ``write_fn``, mark it as committed and return its path."""
        active_versions = self.live_versions()
        name = f"version={active_versions[0].number + 1 if active_versions else 1:08d}-{uuid4().hex[:8]}-{label}"
        if not VERSION_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"A label takes only letters, digits, '-' and '_', got {label!r}"
            )
        new_version = self._version(name)
        write_fn(new_version.path)
        # Write the manifest before the marker so it never omits a committed version.
        self.folder.write_json(
            MANIFEST, [version.name for version in [new_version, *active_versions]]
        )
        Folder(self.spark, new_version.path).add_marker(COMMIT_MARKER)
        log.info("Stored %s", new_version.path)
        if self._keep_superseded is not None:
            self._own_versions.append(new_version)
            self._remove_own_superseded(
                _get_active_versions([new_version, *active_versions])
            )
        return new_version.path

    def _version(self, name: str) -> Version:
        match = VERSION_NAME_PATTERN.fullmatch(name)
        number = int(match["number"])
        label = match["label"]
        first = 0 if label.startswith(FULL) else int(match["first"] or number)
        buckets = int(match["buckets"] or 0)
        return Version(name, number, first, label, buckets, f"{self.path}/{name}")

    def _is_finished(self, name: str) -> bool:
        return self.folder.holds(f"{name}/{COMMIT_MARKER}")

    def _remove_own_superseded(self, active_versions: list[Version]) -> None:
        superseded = [
            version
            for version in reversed(self._own_versions)
            if version not in active_versions
        ]
        for version in superseded[self._keep_superseded :]:
            Folder(self.spark, version.path).remove()
            self._own_versions.remove(version)


def find_versioned_tables(spark: SparkSession, path: str) -> Iterator[VersionedFolder]:
    """Recursively yield every versioned table at or below ``path``."""
    names = Folder(spark, path).names()
    if any(map(VERSION_NAME_PATTERN.fullmatch, names)):
        yield VersionedFolder(spark, path)
        return
    for name in names:
        yield from find_versioned_tables(spark, f"{path}/{name}")


def _get_active_versions(versions: Iterable[Version]) -> list[Version]:
    """Return the versions that have not been superseded. The input must be sorted newest first."""
    active_versions: list[Version] = []
    for version in versions:
        if not active_versions or version.number < active_versions[-1].first:
            active_versions.append(version)
            if version.is_full:
                break
    return active_versions
