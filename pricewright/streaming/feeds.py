"""Streaming ingestion of listing feeds."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from pricewright.sources.feeds import numbered_lines, parsed_lines
from pricewright.streaming.job import StreamJob


class FeedLoader(StreamJob):
    """Appends valid records from `stream_records` to `raw` and rejected ones to `quarantine`.

    Each batch saves the next available ID in its commit metadata, where the next batch resumes.
    """

    name = "load_feeds"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.raw = self.growing_table("raw")
        self.quarantine = self.growing_table("feed_quarantine")

    def stage(
        self, batch_df: DataFrame, batch_id: int
    ) -> AbstractContextManager[DataFrame]:
        return numbered_lines(self.spark, batch_df, self._first_id(batch_id))

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        next_id = self._first_id(batch_id) + batch_df.count()
        with parsed_lines(batch_df) as parsed:
            self.quarantine.append(parsed.quarantine, batch_id)
            self.raw.append(parsed.listings, batch_id, next_id=next_id)

    def _first_id(self, batch_id: int) -> int:
        return self.raw.version(batch_id - 1).notes["next_id"] if batch_id else 0
