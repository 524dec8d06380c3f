"""A commit log that tracks completed writes to an output, making jobs restartable on plain files."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from waypost.sources.files import Folder

MARKER_PREFIX = "_committed/_"
LABEL_PATTERN = r"[A-Za-z0-9_.-]*"
VERSION_NAME_PATTERN = re.compile(rf"_?v(\d+)-([a-z]+)(?:-({LABEL_PATTERN}))?")


@dataclass(frozen=True, order=True)
class Version:
    """A single versioned write. Its label identifies the source delivery, batch or run."""

    number: int
    kind: str
    label: str

    @property
    def name(self) -> str:
        """The version's directory name, such as ``v000003-change-2025-01``."""
        return "-".join(filter(None, (f"v{self.number:06d}", self.kind, self.label)))


class VersionLog:
    """Track versions as numbered directories with empty commit markers. Concurrent writers are not supported.

    Markers share one directory, so they can be fetched in a single listing and remain after the data expires.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def started(self) -> list[Version]:
        """List all versions whose directories still exist, committed or not, oldest first."""
        return _parse_versions(self._folder.matches("v*"))

    def committed(self) -> list[Version]:
        """List all committed versions, oldest first."""
        return _parse_versions(self._folder.matches(f"{MARKER_PREFIX}v*"))

    def has(self, label: str) -> bool:
        """Return whether a version with this label has been committed."""
        candidates = _parse_versions(
            self._folder.matches(f"{MARKER_PREFIX}v*{_validate_label(label)}")
        )
        return any(version.label == label for version in candidates)

    @contextmanager
    def writing(self, kind: str, label: str) -> Iterator[Version]:
        """Allocate the next version and commit it only if the ``with`` block exits without an error."""
        latest_number = max((existing.number for existing in self.started()), default=0)
        version = Version(latest_number + 1, kind, _validate_label(label))
        self._folder.make_folder(version.name)
        yield version
        self._folder.make_marker(MARKER_PREFIX + version.name)


def _validate_label(label: str) -> str:
    if not re.fullmatch(LABEL_PATTERN, label):
        raise ValueError(
            f"a label may hold only letters, digits, '_', '.' and '-', not {label!r}"
        )
    return label


def _parse_versions(paths: list[str]) -> list[Version]:
    matches = (
        VERSION_NAME_PATTERN.fullmatch(path.rsplit("/", 1)[-1]) for path in paths
    )
    return sorted(
        Version(int(match[1]), match[2], match[3] or "") for match in matches if match
    )
