"""Numbered output versions with atomic commits.

Each version is written to a new subdirectory and becomes visible only once an empty marker file of
the same name exists in ``_committed``. Nothing is overwritten, renamed or deleted, so a job can
safely fail at any point, readers of older versions are unaffected, and object stores work as well
as HDFS. Each directory supports only one writer at a time.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from shelfcast.sources.folders import create_marker, list_names

# A version is either a full snapshot or a delta on top of earlier versions.
FULL_VERSION = "whole"
DELTA_VERSION = "part"


class Version(NamedTuple):
    number: int
    kind: str
    path: str


class VersionedFolder:
    """A directory of committed versions."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def versions(self) -> list[Version]:
        """List versions, oldest first. A delta precedes same-numbered versions, which include it."""
        versions = []
        for name in list_names(self._spark, f"{self._folder}/_committed"):
            number, kind, _ = name.split("-")
            versions.append(Version(int(number), kind, f"{self._folder}/{name}"))
        return sorted(
            versions, key=lambda v: (v.number, v.kind != DELTA_VERSION, v.kind)
        )

    def latest(self) -> Version | None:
        versions = self.versions()
        return versions[-1] if versions else None

    def next_number(self) -> int:
        latest = self.latest()
        return latest.number + 1 if latest else 1

    @contextmanager
    def commit(
        self, kind: str = FULL_VERSION, number: int | None = None
    ) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without an error."""
        if number is None:
            number = self.next_number()
        name = f"{number:010d}-{kind}-{uuid.uuid4().hex[:12]}"
        yield Version(number, kind, f"{self._folder}/{name}")
        create_marker(self._spark, f"{self._folder}/_committed/{name}")
