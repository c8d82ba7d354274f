"""Versioned output folders with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist, and its append mode
duplicates rows when a job is rerun. Here every write goes to a new subfolder and is committed by a
small numbered manifest file. A job that fails before committing has no effect on readers.

An application deletes only data it wrote itself, once no retained version references it. Data left
by earlier applications is listed by ``superseded``, for the owner's retention policy.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from lintel.sources import files


@dataclass(frozen=True)
class Version:
    """The manifest for one snapshot of an output.

    Attributes:
        number: starts at 1; 0 means the output does not exist yet.
        parts: the active subfolders, or individual files where a subfolder is partly superseded.
        made_from: a digest of the inputs and parameters, if the writer recorded one.
        details: additional writer-specific metadata.
    """

    number: int = 0
    parts: list[str] = field(default_factory=list)
    made_from: str | None = None
    details: dict[str, Any] = field(default_factory=dict)

    @property
    def subfolders(self) -> list[str]:
        return list(dict.fromkeys(map(get_subfolder, self.parts)))


def get_subfolder(part: str) -> str:
    return part.partition("/")[0]


@dataclass
class _WriteTracker:
    """The subfolders and versions this application wrote to one location and has not deleted."""

    subfolders: set[str] = field(default_factory=set)
    versions: list[Version] = field(default_factory=list)


_WRITTEN: dict[str, _WriteTracker] = defaultdict(_WriteTracker)


class VersionedFolder:
    """The data subfolders and manifests under ``location``. Assumes one writer at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def current(self) -> Version:
        latest_manifest = next(
            files.list_matching_names(self.spark, self.location, "_versions/*.json"),
            None,
        )
        return (
            self.numbered(int(latest_manifest.removesuffix(".json")))
            if latest_manifest
            else Version()
        )

    def require_current(self) -> Version:
        version = self.current()
        if not version.number:
            raise FileNotFoundError(f"nothing has been written to {self.location}")
        return version

    def numbered(self, version_number: int) -> Version:
        return Version(
            **files.read_json(self.spark, self._version_file(version_number))
        )

    def publish(self, version: Version) -> None:
        """Commit ``version``. Fails if another writer has committed the same version number."""
        files.create_json(
            self.spark, self._version_file(version.number), asdict(version)
        )
        tracker = _WRITTEN[self.location]
        tracker.versions = [
            *(v for v in tracker.versions if v.number < version.number),
            version,
        ]

    def expire(self, keep: int) -> None:
        """Delete all but this application's last ``keep`` versions, and its data that only they use."""
        tracker = _WRITTEN[self.location]
        expired, tracker.versions = tracker.versions[:-keep], tracker.versions[-keep:]
        referenced_subfolders = {
            name for version in tracker.versions for name in version.subfolders
        }
        for version in expired:
            files.remove(self.spark, self._version_file(version.number))
            for name in set(version.subfolders) - referenced_subfolders:
                self.discard(name)

    def discard(self, subfolder: str) -> None:
        """Delete a subfolder if this application created it."""
        if subfolder in _WRITTEN[self.location].subfolders:
            files.remove(self.spark, self.path(subfolder))
            _WRITTEN[self.location].subfolders.remove(subfolder)

    def superseded(self) -> list[str]:
        """List the subfolders not in the current version, including any still being written."""
        current_subfolders = self.current().subfolders
        all_subfolders = files.list_matching_names(
            self.spark, self.location, "{data,_data}-*"
        )
        return [
            self.path(part) for part in all_subfolders if part not in current_subfolders
        ]

    def path(self, part: str) -> str:
        return f"{self.location}/{part}"

    def new_part(self, hidden: bool = False) -> str:
        """Allocate a subfolder name. Spark and similar tools skip a ``hidden`` one when listing."""
        name = f"{'_' * hidden}data-{uuid.uuid4().hex}"
        _WRITTEN[self.location].subfolders.add(name)
        return name

    def _version_file(self, version_number: int) -> str:
        return f"{self.location}/_versions/{version_number:012d}.json"
