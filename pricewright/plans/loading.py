"""Load a directory of feeds into the raw listing table."""

from __future__ import annotations

from pyspark.sql import SparkSession

from pricewright.operators.frames import run_in_parallel
from pricewright.sources.feeds import numbered_lines, parsed_lines, read_records
from pricewright.sources.files import files_fingerprint
from pricewright.sources.versioned import VersionedTable


def load_feeds(spark: SparkSession, feed_dir: str, output_dir: str) -> VersionedTable:
    """Write the `raw` and `feed_quarantine` tables, unless the same files are already loaded."""
    raw_table = VersionedTable(spark, f"{output_dir}/raw")
    quarantine_table = VersionedTable(spark, f"{output_dir}/feed_quarantine")
    inputs = files_fingerprint(spark, feed_dir)
    if not (raw_table.is_made_from(inputs) and quarantine_table.is_made_from(inputs)):
        records = read_records(spark, feed_dir)
        with numbered_lines(spark, records) as lines, parsed_lines(lines) as parsed:
            run_in_parallel(
                spark,
                lambda: raw_table.refresh(inputs, lambda: parsed.listings),
                lambda: quarantine_table.refresh(inputs, lambda: parsed.quarantine),
            )
    return raw_table
