"""Schemas and readers for the input tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# Maps each string column of a raw listing to its header name in CSV feeds.
LISTING_HEADERS = {
    "amount_max": "prices.amountMax",
    "amount_min": "prices.amountMin",
    "item_condition": "prices.condition",
    "availability": "prices.availability",
    "is_sale": "prices.isSale",
    "shipping": "prices.shipping",
    "merchant": "prices.merchant",
    "brand": "brand",
    "item_name": "name",
    "categories": "categories",
}
LISTING_TEXT_COLUMNS = tuple(LISTING_HEADERS)

_LISTING_FIELDS = ", ".join(f"{name} STRING" for name in LISTING_TEXT_COLUMNS)
LISTING_SCHEMA = f"row_id BIGINT, {_LISTING_FIELDS}, seen_at TIMESTAMP_NTZ"
UPDATE_SCHEMA = f"update_id BIGINT, {LISTING_SCHEMA}"
REQUEST_SCHEMA = (
    "request_id BIGINT, category_number STRING, actual_price STRING, discount_percentage STRING, "
    "rating STRING, rating_count STRING, submitted_at TIMESTAMP_NTZ"
)
RULE_SCHEMA = "rule_order BIGINT, category STRING, keyword STRING"

# Approximate micro-batch size limit, so that a backlog is committed incrementally.
BATCH_BYTES = 64 * 2**30


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Fail fast if any required columns are missing, listing all of them in the error."""
    existing_columns = set(df.columns)
    missing = [name for name in columns if name not in existing_columns]
    if missing:
        raise ValueError(f"{table_name} lack the columns {', '.join(missing)}")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def file_stream_reader(
    spark: SparkSession, schema: str, batch_bytes: int
) -> DataStreamReader:
    """Create a reader for new files of any age. By default, Spark skips those over a week old."""
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="100000d"
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream rows from a single Parquet file or from files arriving in a directory."""
    parent, separator, name = str(path).rstrip("/").rpartition("/")
    reader = file_stream_reader(spark, schema, batch_bytes)
    # The file source accepts a single file only when its path is a glob pattern.
    return reader.parquet(f"{parent}{separator}{{{name}}}")
