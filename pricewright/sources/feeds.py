"""Ingest listing feeds: CSV files, usually gzipped, with varying headers and malformed records.

Spark's CSV reader applies one header to all files, and has no mode that pads short records but
rejects long ones. It is therefore used only to split files into records, which are then parsed
against their own file's header. Gzip is not splittable, so each file is read by a single task.
Records are staged first so that skewed file sizes do not affect downstream parallelism.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, monotonically_increasing_id, size, when

from pricewright.functions.csv_fields import (
    parse_field,
    split_raw_fields,
    unquote_fields,
)
from pricewright.functions.literals import sql_string_array
from pricewright.operators.frames import evaluate_once
from pricewright.operators.lookup import lookup_join
from pricewright.operators.running_totals import running_totals
from pricewright.sources.files import Folder
from pricewright.sources.tables import BATCH_BYTES, LISTING_HEADERS, file_stream_reader
from pricewright.sources.workspace import stored_briefly

# The reader preserves a record's raw text in the corrupt record column if it does not match the
# schema, so the schema deliberately has a column count that no feed uses.
_PLACEHOLDER_COLUMN_COUNT = 1021
_RECORD_SCHEMA = ", ".join(
    [*(f"f{i} STRING" for i in range(_PLACEHOLDER_COLUMN_COUNT)), "record STRING"]
)
_READER_OPTIONS = {
    "multiLine": True,
    # Auto-detection uses the first line break as the separator, even inside a quoted field.
    "lineSep": "\n",
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "record",
    "maxColumns": 1_000_000,
    "recursiveFileLookup": True,
}
_REQUIRED_HEADERS = sql_string_array(LISTING_HEADERS.values())


@dataclass(frozen=True)
class ParsedFeeds:
    """Parsed raw listings, and quarantined records with a rejection `reason`."""

    listings: DataFrame
    quarantine: DataFrame


def read_records(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Read the `file_name` and `line_text` of every record under a directory, in file order."""
    reader = spark.read.schema(_RECORD_SCHEMA).options(**_READER_OPTIONS)
    return _with_relative_file_name(reader.csv(str(feed_dir)), feed_dir)


def stream_records(
    spark: SparkSession, feed_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream records in the `read_records` format, processing each new file once."""
    reader = file_stream_reader(spark, _RECORD_SCHEMA, batch_bytes).options(
        **_READER_OPTIONS
    )
    return _with_relative_file_name(reader.csv(str(feed_dir)), feed_dir)


def _with_relative_file_name(records: DataFrame, feed_dir: str) -> DataFrame:
    """Set `file_name` to the path relative to `feed_dir`, since base names may not be unique."""
    prefix_length = len(Folder(records.sparkSession, feed_dir).uri_path().rstrip("/"))
    path_expr = (
        "url_decode(replace(parse_url(_metadata.file_path, 'PATH'), '+', '%2B'))"
    )
    # A record that matches the schema loses its raw text. Substitute a placeholder with the same
    # field count, which is quarantined later.
    padding_expr = f"repeat(',', {_PLACEHOLDER_COLUMN_COUNT - 1})"
    return records.selectExpr(
        f"substring({path_expr}, {prefix_length + 2}) AS file_name",
        f"coalesce(record, concat_ws('', f0, {padding_expr})) AS line_text",
    )


@contextmanager
def numbered_lines(
    spark: SparkSession, records: DataFrame, first_id: int = 0
) -> Iterator[DataFrame]:
    """Add a zero-based per-file `line_no` and a unique `line_id` to freshly read records.

    Empty lines are not counted. IDs increase from `first_id` in file name order, so they are
    deterministic for a given set of files. The result is valid only inside the `with` block.
    """
    # Each file is read sequentially by a single task, so its records get consecutive IDs.
    indexed_df = records.withColumn("place", monotonically_increasing_id())
    with stored_briefly(spark, indexed_df) as lines:
        file_stats = lines.groupBy("file_name").agg(
            expr("min(place) AS start"), expr("count(*) AS n")
        )
        file_stats = running_totals(file_stats, [], "file_name", ["n"])
        yield lookup_join(lines, file_stats, ["file_name"]).selectExpr(
            f"{first_id} + n_before + (place - start) AS line_id",
            "file_name",
            "place - start AS line_no",
            "line_text",
        )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return the text, column `names` and `missing` required columns of each header line."""
    strip_bom_expr = r"regexp_replace(line_text, r'^\uFEFF+', '')"
    headers = lines.filter("line_no = 0")
    fields_df = evaluate_once(headers, {"fields": split_raw_fields(strip_bom_expr)})
    return fields_df.withColumn("names", unquote_fields("fields")).selectExpr(
        "file_name",
        "line_text",
        "names",
        f"array_except({_REQUIRED_HEADERS}, names) AS missing",
    )


@contextmanager
def parsed_lines(lines: DataFrame) -> Iterator[ParsedFeeds]:
    """Parse the output of `numbered_lines` into raw listings, using `line_id` as `row_id`.

    Columns are resolved by header name; unnamed and unused ones are dropped. Short records are
    padded with nulls. Records with too many fields are misaligned and are quarantined. If a file
    lacks a required column, its header is quarantined and none of its records are loaded.

    Each record is split once for both outputs, which are valid only inside the `with` block.
    """
    headers = _parse_headers(lines)
    layouts = headers.filter("size(missing) = 0").selectExpr(
        "file_name",
        "size(names) AS width",
        f"transform({_REQUIRED_HEADERS}, name -> int(array_position(names, name)) - 1) AS places",
    )
    records = lookup_join(lines.filter("line_no != 0"), layouts, ["file_name"])
    records = evaluate_once(
        records.filter("width IS NOT NULL"), {"fields": split_raw_fields("line_text")}
    )
    split_df = records.filter("size(fields) > 0").selectExpr(
        "line_id AS row_id",
        "file_name",
        "IF(size(fields) > width, struct(line_no, line_text), NULL) AS too_long",
        *(
            f"get(fields, places[{i}]) AS {name}"
            for i, name in enumerate(LISTING_HEADERS)
        ),
    )
    invalid_headers = headers.filter("size(missing) > 0").selectExpr(
        "file_name",
        "0L AS line_no",
        "concat('missing_columns: ', array_join(missing, ', ')) AS reason",
        "line_text",
    )
    with stored_briefly(lines.sparkSession, split_df) as staged_df:
        valid_df = staged_df.filter("too_long IS NULL").drop("too_long")
        listings = valid_df.withColumns(
            {name: parse_field(name) for name in LISTING_HEADERS}
        )
        malformed_df = staged_df.filter("too_long IS NOT NULL").selectExpr(
            "file_name",
            "too_long.line_no",
            "'too_many_fields' AS reason",
            "too_long.line_text",
        )
        yield ParsedFeeds(listings, malformed_df.unionByName(invalid_headers))


def audit_files(lines: DataFrame) -> DataFrame:
    """Return per-file header statistics and counts of long, short and loadable records."""
    unnamed_count = (
        "size(filter(names, name -> name = '' OR startswith(name, 'Unnamed')))"
    )
    headers = _parse_headers(lines).selectExpr(
        "file_name",
        "size(names) AS width",
        f"{unnamed_count} AS unnamed",
        "size(missing) AS missing",
    )
    n_fields = when(col("line_no") != 0, size(split_raw_fields("line_text"))).otherwise(
        0
    )
    width_counts = lines.groupBy("file_name", n_fields.alias("n_fields")).agg(
        expr("count(*) AS n")
    )
    return (
        width_counts.join(headers, "file_name", "left")
        .fillna({"width": 0, "unnamed": 0, "missing": len(LISTING_HEADERS)})
        .groupBy("file_name")
        .agg(
            expr("max(width - unnamed) AS named_columns"),
            expr("max(unnamed) AS unnamed_columns"),
            expr("max(missing) AS missing_columns"),
            expr("sum(IF(n_fields > 0, n, 0)) AS n_records"),
            expr("sum(IF(n_fields > width, n, 0)) AS long_records"),
            expr("sum(IF(n_fields > 0 AND n_fields < width, n, 0)) AS short_records"),
            expr(
                "sum(IF(missing = 0 AND n_fields BETWEEN 1 AND width, n, 0)) AS loaded_rows"
            ),
        )
    )
