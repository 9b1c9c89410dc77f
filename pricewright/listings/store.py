"""Versioned storage for raw listings, with upsert support."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from pricewright.listings.updates import (
    VERSION_COLUMNS,
    apply_updates,
    to_initial_versions,
    get_latest_updates,
    replace_listings,
    get_applicable_updates,
)
from pricewright.operators.lookup import broadcast_if_small
from pricewright.sources.files import Folder
from pricewright.sources.tables import require_columns
from pricewright.sources.versioned import Version, VersionedFolder, VersionedTable

ROWS_PER_FILE = 1_000_000


class ListingStore:
    """A merge-on-read table: the last compacted snapshot plus the update batches committed since.

    An upsert writes only its own batch, which is immediately visible to `read`. `compact` applies
    the pending batches and rewrites only the files containing an updated listing. Each snapshot is
    a list of files, most of them shared with the previous snapshot. Applying a batch is
    idempotent, so every step can be retried after an interruption.
    """

    def __init__(self, spark: SparkSession, path: str, file_rows: int = ROWS_PER_FILE):
        self._spark = spark
        self._file_rows = file_rows
        self._listings = VersionedFolder(spark, f"{path}/listings")
        self._updates = VersionedTable(spark, f"{path}/updates")
        self._quarantine = VersionedTable(spark, f"{path}/quarantine")

    def create(self, listings: DataFrame) -> None:
        """Write the initial snapshot with any committed batches applied, unless a snapshot exists."""
        if self._listings.latest() is None:
            last_batch = self.last_batch()
            merged_df = self._with_batches(
                to_initial_versions(listings), range(last_batch + 1)
            )
            self._commit(merged_df, kept_files=[], last_batch=last_batch)

    def upsert(self, updates: DataFrame) -> None:
        """Commit a batch of updates. Those with a null `row_id` are deduplicated and quarantined."""
        require_columns(updates, VERSION_COLUMNS, "updates")
        updates = updates.select(*VERSION_COLUMNS)
        invalid_updates = updates.filter("row_id IS NULL").distinct()
        if self._quarantine.numbers():
            invalid_updates = invalid_updates.join(
                self.quarantined(), "update_id", "left_anti"
            )
        if not self._quarantine.numbers() or not invalid_updates.isEmpty():
            self._quarantine.append(
                invalid_updates.selectExpr(*VERSION_COLUMNS, "'no_row_id' AS reason")
            )
        self._updates.append(get_latest_updates(updates))

    def last_batch(self) -> int:
        """Return the number of the last committed batch, or -1 if there is none."""
        return max(self._updates.numbers(), default=-1)

    def state(self) -> str:
        """Return an identifier for the store's current state, which changes with every upsert."""
        return f"{self._listings.current().name}+{self.last_batch()}"

    def pending_batches(self) -> int:
        """Count the committed batches that have not been compacted yet."""
        return self.last_batch() - self._listings.current().notes["last_batch"]

    def read(self) -> DataFrame:
        """Return the latest version of each listing, with its applied `update_id` and `is_new`."""
        snapshot = self._listings.current()
        listings = self._scan(snapshot.notes["files"])
        pending_batch_ids = range(
            snapshot.notes["last_batch"] + 1, self.last_batch() + 1
        )
        return self._with_batches(listings, pending_batch_ids)

    def compact(self) -> None:
        """Merge the pending batches into a new snapshot so that reads need no join."""
        snapshot = self._listings.current()
        pending_batch_ids = range(
            snapshot.notes["last_batch"] + 1, self.last_batch() + 1
        )
        if not pending_batch_ids:
            return
        files = snapshot.notes["files"]
        updates = get_applicable_updates(
            self._scan(files), self._updates.read_versions(pending_batch_ids)
        )
        affected_files = self._files_holding(updates, files)
        merged_df = (
            replace_listings(self._scan(affected_files), updates)
            if affected_files
            else updates
        )
        # Range-partition new files by id so that updates to recent listings affect few files.
        n_rows = updates.count() + (
            self._scan(affected_files).count() if affected_files else 0
        )
        n_files = max(len(affected_files), math.ceil(n_rows / self._file_rows), 1)
        unchanged_files = sorted(set(files) - set(affected_files))
        self._commit(
            merged_df.repartitionByRange(n_files, "row_id"),
            unchanged_files,
            pending_batch_ids[-1],
        )
        # Data needed by readers that started before this compaction is retained until the next one.
        self._drop_own_files_replaced_by(snapshot)
        self._updates.drop_own_superseded(keep=len(pending_batch_ids))

    def quarantined(self) -> DataFrame:
        """Return the quarantined updates, each with a `reason`."""
        return self._quarantine.read()

    def _scan(self, files: list[str]) -> DataFrame:
        return self._spark.read.parquet(
            *(f"{self._listings.path}/{name}" for name in files)
        )

    def _with_batches(self, listings: DataFrame, batch_ids: range) -> DataFrame:
        if not batch_ids:
            return listings
        return apply_updates(listings, self._updates.read_versions(batch_ids))

    def _files_holding(self, listings: DataFrame, files: list[str]) -> list[str]:
        file_col = substring_index("_metadata.file_path", "/", -2).alias("file")
        row_ids = broadcast_if_small(listings.select("row_id"))
        matched_df = (
            self._scan(files)
            .select("row_id", file_col)
            .join(row_ids, "row_id", "left_semi")
        )
        return [row.file for row in matched_df.select("file").distinct().collect()]

    def _commit(self, df: DataFrame, kept_files: list[str], last_batch: int) -> None:
        def write_snapshot(path: str) -> dict:
            df.write.option("maxRecordsPerFile", 2 * self._file_rows).parquet(path)
            version_dir = path.rpartition("/")[2]
            file_names = Folder(self._spark, path).names()
            new_files = [
                f"{version_dir}/{name}"
                for name in file_names
                if name.endswith(".parquet")
            ]
            return {
                "last_batch": last_batch,
                "files": [*kept_files, *sorted(new_files)],
            }

        self._listings.publish(write_snapshot)

    def _drop_own_files_replaced_by(self, version: Version) -> None:
        if version.number == 0:
            return
        previous_version = self._listings.version(version.number - 1)
        for name in set(previous_version.notes["files"]) - set(version.notes["files"]):
            if self._listings.wrote(name.partition("/")[0]):
                Folder(self._spark, self._listings.path).remove_own(name)
