"""Versioned storage: immutable data directories, with numbered pointer files that list the data in each version.

A write becomes visible to readers only when its pointer is written. Nothing is renamed or overwritten, so this also
holds on object stores. A pointer truncated by an interrupted write is invalid JSON and ignored, as is unreferenced data.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from joblens import files

POINTERS_DIR = "_pointers"


class Version(NamedTuple):
    number: int
    content: Mapping[str, Any]


class WriteConflict(OSError):
    """Raised when another writer has modified the table concurrently."""


@dataclass(frozen=True)
class VersionedFolder:
    spark: SparkSession
    path: str

    def history(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for number in reversed(self._numbers()):
            try:
                yield Version(
                    number,
                    json.loads(
                        files.read_bytes(self.spark, self._pointer_path(number))
                    ),
                )
            except json.JSONDecodeError:
                continue

    def latest(self) -> Version | None:
        return next(self.history(), None)

    def find(self, number: int) -> Version:
        for version in self.history():
            if version.number == number:
                return version
        raise FileNotFoundError(f"There is no version {number} in {self.path}")

    def restore(self, number: int) -> None:
        """Restore an earlier version by committing it as a new one. No data is copied."""
        self.advance(self.latest(), self.find(number).content)

    def data_up_to(self, version: Version) -> list[str]:
        """List the names of `new_data` directories created before ``version``, whose writers can no longer commit."""
        prefixes = {
            name: name.partition("-")[0]
            for name in files.list_directory(self.spark, self.path)
        }
        return [
            name
            for name, prefix in prefixes.items()
            if prefix.isdigit() and int(prefix) <= version.number
        ]

    @contextmanager
    def new_data(self) -> Iterator[files.TempDirectory]:
        """Yield a new data directory whose name sorts after all those in use. Delete it if the block raises."""
        folder = files.TempDirectory(
            self.spark, self.path, prefix=f"{self._next_number():010d}"
        )
        try:
            yield folder
        except Exception:
            folder.remove()
            raise
        folder.keep()

    def advance(
        self, expected_version: Version | None, content: Mapping[str, Any]
    ) -> files.OwnFile:
        """Commit a new version by writing its pointer. Raise `WriteConflict` unless ``expected_version`` is the latest."""
        number = self._next_number()
        if self.latest() != expected_version:
            raise WriteConflict(
                f"Another job has written to {self.path} in the meantime; this one changed nothing"
            )
        payload = {**content, "written_at": datetime.now(timezone.utc).isoformat()}
        return files.OwnFile(
            self.spark, self._pointer_path(number), json.dumps(payload).encode()
        )

    def _numbers(self) -> list[int]:
        names = files.list_directory(self.spark, files.join(self.path, POINTERS_DIR))
        return [
            int(stem)
            for name in names
            if (stem := name.removesuffix(".json")).isdigit()
        ]

    def _next_number(self) -> int:
        return max(self._numbers(), default=0) + 1

    def _pointer_path(self, number: int) -> str:
        return files.join(self.path, POINTERS_DIR, f"{number:010d}.json")
