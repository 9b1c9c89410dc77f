"""Data quality reports showing where listings are dropped during cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pricewright.functions.literals import sql_double
from pricewright.functions.text import normalize_text
from pricewright.listings.cleaning import (
    IS_COMPLETE,
    HAS_VALID_PRICES,
    TrimBounds,
    with_prices,
    with_rejection_reason,
)
from pricewright.models.features import HAS_ALL_FEATURES, TEST_FRACTION
from pricewright.sources.workspace import checkpointed


def cleaning_funnel(listings: DataFrame) -> DataFrame:
    """Return one row with counts after each cleaning step, trim bounds and the clean price range.

    The listings are scanned once and aggregated by price; all metrics derive from those counts.
    """
    counts = checkpointed(
        with_prices(listings)
        .selectExpr(
            f"{IS_COMPLETE} AS is_complete",
            f"IF({HAS_VALID_PRICES}, discounted_price, NULL) AS discounted_price",
        )
        .groupBy("is_complete", "discounted_price")
        .agg(expr("count(*) AS listings"))
    )
    bounds = TrimBounds.of(counts, weight="listings")

    def count_sql(condition: str) -> str:
        return f"coalesce(sum(listings) FILTER (WHERE {condition}), 0)"

    return counts.selectExpr(
        f"{count_sql('true')} AS raw_rows",
        f"{count_sql('is_complete')} AS complete_rows",
        f"{count_sql('discounted_price IS NOT NULL')} AS priced_rows",
        f"{sql_double(bounds.low)} AS low_bound",
        f"{sql_double(bounds.high)} AS high_bound",
        f"{count_sql(bounds.condition)} AS clean_rows",
        f"min(discounted_price) FILTER (WHERE {bounds.condition}) AS min_price",
        f"max(discounted_price) FILTER (WHERE {bounds.condition}) AS max_price",
    )


def table_shape(listings: DataFrame) -> DataFrame:
    """Return one row with raw row and column counts, clean row count and train/test split sizes."""
    counts = with_rejection_reason(listings).selectExpr(
        "count(*) AS raw_rows",
        "count_if(reason IS NULL) AS clean_rows",
        f"count_if(reason IS NULL AND {HAS_ALL_FEATURES}) AS model_rows",
    )
    test_rows_sql = f"bigint(ceil(model_rows * {TEST_FRACTION}))"
    return counts.selectExpr(
        "raw_rows",
        f"{len(listings.columns)} AS raw_columns",
        "clean_rows",
        f"model_rows - {test_rows_sql} AS train_rows",
        f"{test_rows_sql} AS test_rows",
    )


def merchant_quality(listings: DataFrame) -> DataFrame:
    """Count incomplete, above-list-price, trimmed and clean listings per merchant."""
    return (
        with_rejection_reason(listings)
        .groupBy(normalize_text("merchant").alias("merchant"))
        .agg(
            expr("count(*) AS n_listings"),
            expr(
                "count_if(reason IN ('missing_amount', 'bad_amount', 'both_zero')) AS n_incomplete"
            ),
            expr("count_if(reason = 'above_list_price') AS n_above_list"),
            expr("count_if(reason IN ('too_low', 'too_high')) AS n_trimmed"),
            expr("count_if(reason IS NULL) AS n_clean"),
        )
        .selectExpr("*", "n_clean / n_listings AS clean_share")
    )


def count_records_by_file(records: DataFrame) -> DataFrame:
    """Count loaded records and records with valid prices per feed file."""
    return (
        with_prices(records)
        .groupBy("file_name")
        .agg(
            expr("count(*) AS loaded_rows"),
            expr(f"count_if({HAS_VALID_PRICES}) AS priced_rows"),
        )
    )
