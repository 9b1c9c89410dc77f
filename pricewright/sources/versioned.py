"""Versioned outputs with atomic, crash-safe commits.

An overwrite deletes a table before its replacement exists, and cannot read the table it replaces.
Here every write goes to a new subdirectory and becomes visible only once its commit file exists:

    clean/v000000-1f6c09aa/part-*.parquet
    clean/v000001-83be77d2/part-*.parquet
    clean/_commits/000000.json
    clean/_commits/000001.json

Streams use the batch ID as the version number, so a replayed batch is detected and skipped.
Each output assumes a single writer at a time. An application deletes only superseded versions
that it wrote itself, never those from earlier runs.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricewright.sources.files import Folder
from pricewright.sources.workspace import stored

_COMMIT_NAME = re.compile(r"(\d+)\.json")
_FOLDER_NAME = re.compile(r"v(\d+)-\w+")

# Superseded versions may still have readers, so the latest few are always retained.
RETAINED_VERSIONS = 3
# Number of appended batches to compact into one segment of larger files.
BATCHES_PER_SEGMENT = 100

# The (number, directory name) of each version written by this process, keyed by output path.
_WRITTEN_BY_PROCESS: dict[str, list[tuple[int, str]]] = defaultdict(list)


@dataclass(frozen=True)
class Version:
    """A committed write, with its data path and commit metadata (`notes`)."""

    number: int
    path: str
    notes: Mapping[str, Any]

    @property
    def name(self) -> str:
        """The unique version name, used by downstream steps to record lineage."""
        return self.path.rpartition("/")[2]


class VersionedFolder:
    """Numbered versions of any set of files, such as trained model artifacts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._commits = Folder(spark, f"{self.path}/_commits")
        self._published_here = _WRITTEN_BY_PROCESS[self.path]

    def numbers(self) -> list[int]:
        """Return all committed version numbers in ascending order."""
        matches = map(_COMMIT_NAME.fullmatch, self._commits.names())
        return sorted(int(match[1]) for match in matches if match)

    def has(self, number: int) -> bool:
        """Return whether the given version is committed."""
        return self._commits.has(_commit_name(number))

    def version(self, number: int) -> Version:
        """Load a version from its commit file."""
        commit = json.loads(self._commits.read_text(_commit_name(number)))
        return Version(number, f"{self.path}/{commit['folder']}", commit["notes"])

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        numbers = self.numbers()
        return self.version(numbers[-1]) if numbers else None

    def current(self) -> Version:
        """Return the latest committed version, raising FileNotFoundError if there is none."""
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return latest

    def is_made_from(self, inputs: str | None) -> bool:
        """Return whether the latest version was built from `inputs`. None never matches."""
        latest = self.latest() if inputs is not None else None
        return latest is not None and latest.notes.get("inputs") == inputs

    def publish(
        self, write_fn: Callable[[str], Mapping[str, Any]], number: int | None = None
    ) -> Version:
        """Call `write_fn` with a new directory path, then commit its files and returned metadata.

        If `number` is given and that version is already committed, nothing is written.
        """
        if number is None:
            number = max(self.numbers(), default=-1) + 1
        elif self.has(number):
            return self.version(number)
        folder = f"v{number:06d}-{uuid.uuid4().hex[:8]}"
        notes = write_fn(f"{self.path}/{folder}")
        commit = json.dumps({"folder": folder, "notes": notes}, indent=1)
        self._commits.create_text(
            _commit_name(number), commit, draft_name=f"{folder}.draft"
        )
        self._published_here.append((number, folder))
        return self.version(number)

    def wrote(self, folder: str) -> bool:
        """Return whether this process wrote the given version directory."""
        return any(
            folder == published_folder for _, published_folder in self._published_here
        )

    def drop_own_superseded(self, keep: int = RETAINED_VERSIONS) -> None:
        """Delete the versions written by this process, except the latest `keep`."""
        while len(self._published_here) > keep:
            number, folder = self._published_here.pop(0)
            self._commits.remove_own(_commit_name(number))
            Folder(self.spark, self.path).remove_own(folder)


class VersionedTable(VersionedFolder):
    """A Parquet table whose versions are full snapshots (`write`) or increments (`append`)."""

    def write(
        self,
        df: DataFrame,
        number: int | None = None,
        describe: Callable[[DataFrame], Mapping[str, Any]] | None = None,
        **notes: Any,
    ) -> DataFrame:
        """Commit `df` as a version and return a DataFrame backed by the written files.

        `describe` optionally derives additional commit metadata from the written rows.
        """
        self._require_kind(appended="appended" in notes)

        def write_files(path: str) -> dict[str, Any]:
            written_df = stored(df, path)
            return {
                **notes,
                **(describe(written_df) if describe else {}),
                "schema": df.schema.json(),
            }

        version = self.publish(write_files, number)
        if "appended" not in notes:
            self.drop_own_superseded()
        return self._scan(version, [version.path])

    def refresh(
        self, inputs: str | None, compute_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        """Read the table if it was built from `inputs`; otherwise recompute and write it."""
        return (
            self.read()
            if self.is_made_from(inputs)
            else self.write(compute_fn(), inputs=inputs)
        )

    def append(self, df: DataFrame, number: int | None = None, **notes: Any) -> None:
        """Append `df` as a new version, unless version `number` is already committed."""
        if number is None or not self.has(number):
            self.write(df, number, appended=True, **notes)
        else:
            self._require_kind(appended=True)

    def compact(self, least_batches: int = BATCHES_PER_SEGMENT) -> None:
        """Merge uncompacted batches into a segment if there are at least `least_batches`."""
        segments = self._segments()
        last_compacted = max(segments.numbers(), default=-1)
        uncompacted = [number for number in self.numbers() if number > last_compacted]
        if len(uncompacted) < least_batches:
            return
        segments.append(
            self.read_versions(uncompacted).hint("rebalance"), uncompacted[-1]
        )
        # Delete only batches from earlier segments, since those just compacted may still have
        # readers. Commit files are retained.
        while self._published_here and self._published_here[0][0] <= last_compacted:
            Folder(self.spark, self.path).remove_own(self._published_here.pop(0)[1])

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._scan(self.current(), self.data_paths())

    def data_paths(self) -> list[str]:
        """Return the Parquet directories of the current snapshot, usable by external readers."""
        current = self.current()
        if "appended" not in current.notes:
            return [current.path]
        segments = self._segments()
        segment_numbers = segments.numbers()
        last_compacted = max(segment_numbers, default=-1)
        uncompacted = (number for number in self.numbers() if number > last_compacted)
        return segments._paths(segment_numbers) + self._paths(uncompacted)

    def read_versions(self, numbers: Sequence[int]) -> DataFrame:
        """Read the rows written in the given versions. `numbers` must not be empty."""
        return self._scan(self.version(numbers[-1]), self._paths(numbers))

    def _require_kind(self, appended: bool) -> None:
        latest = self.latest()
        if latest is not None and ("appended" in latest.notes) != appended:
            raise ValueError(f"{self.path} cannot be both replaced and appended to")

    def _segments(self) -> VersionedTable:
        """Return the table of compacted segments, each numbered by its last batch."""
        return VersionedTable(self.spark, f"{self.path}/segments")

    def _paths(self, numbers: Iterable[int]) -> list[str]:
        """Resolve version paths from a single directory listing.

        A commit file is read only if there is no unique match, as after an interrupted write.
        """
        folders = defaultdict(list)
        for name in Folder(self.spark, self.path).names():
            if match := _FOLDER_NAME.fullmatch(name):
                folders[int(match[1])].append(f"{self.path}/{name}")
        return [
            folders[n][0] if len(folders[n]) == 1 else self.version(n).path
            for n in numbers
        ]

    def _scan(self, latest: Version, paths: list[str]) -> DataFrame:
        schema = StructType.fromJson(json.loads(latest.notes["schema"]))
        return self.spark.read.schema(schema).parquet(*paths)


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of a versioned table, falling back to plain Parquet."""
    table = VersionedTable(spark, path)
    return table.read() if table.numbers() else spark.read.parquet(str(path))


def _commit_name(number: int) -> str:
    return f"{number:06d}.json"
