"""Build the clean table used by all reports and models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from pricewright.functions.draws import DEFAULT_SEED
from pricewright.functions.parsing import parse_number
from pricewright.listings.cleaning import (
    HAS_VALID_PRICES,
    TEXT_COLUMNS,
    TRIM_QUANTILES,
    TrimBounds,
    with_normalized_text,
    with_prices,
)
from pricewright.listings.ratings import with_rating, with_rating_count
from pricewright.operators.frames import evaluate_once
from pricewright.operators.keywords import KeywordClassifier
from pricewright.operators.quantiles import distribution, quantiles_from_distribution
from pricewright.operators.ranks import with_percent_rank_lookup
from pricewright.sources.tables import require_columns

REQUIRED_COLUMNS = (
    "row_id",
    "amount_max",
    "amount_min",
    "item_condition",
    "availability",
    "is_sale",
    "brand",
    "item_name",
    "categories",
)
CLEAN_COLUMNS = (
    "row_id",
    "actual_price",
    "discounted_price",
    "discount_percentage",
    *TEXT_COLUMNS,
    "category",
    "rating",
    "rating_count",
    "log_actual_price",
    "price_disc_ratio",
)


@dataclass(frozen=True)
class PreparedListings:
    """Clean listings and the statistics needed to preprocess new offers consistently.

    `list_prices` counts all listings, clean or not, by `actual_price`. `is_stored` indicates that
    `clean` is backed by a materialized table and is cheap to reread.
    """

    clean: DataFrame
    bounds: TrimBounds
    list_prices: DataFrame
    is_stored: bool = False


def with_list_price(listings: DataFrame) -> DataFrame:
    """Add only `actual_price`, for callers that do not need the selling price."""
    return evaluate_once(listings, {"actual_price": parse_number("amount_max")})


def rate_listings(listings: DataFrame, seed: int = DEFAULT_SEED) -> PreparedListings:
    """Clean listings and add prices and synthetic ratings, preserving the raw columns.

    The price rank used for `rating_count` is computed over all listings, including dropped ones.
    A single pass counts both those list prices and the selling prices used for the trim bounds.
    """
    parsed_df = with_prices(listings)
    unpivot_sql = f"stack(2, true, actual_price, false, IF({HAS_VALID_PRICES}, discounted_price, NULL))"
    price_counts = distribution(
        parsed_df.selectExpr(f"{unpivot_sql} AS (is_list, price)"), "price", ["is_list"]
    )
    bounds = TrimBounds(
        *quantiles_from_distribution(
            price_counts.filter("NOT is_list"), "price", TRIM_QUANTILES
        )
    )
    list_prices = price_counts.filter("is_list").withColumnRenamed(
        "price", "actual_price"
    )

    clean_df = parsed_df.filter(f"{HAS_VALID_PRICES} AND {bounds.condition}")
    ranked_df = with_percent_rank_lookup(
        clean_df, list_prices, "actual_price", "price_rank"
    )
    rated_df = with_rating_count(with_rating(ranked_df, seed=seed), seed=seed)
    return PreparedListings(rated_df, bounds, list_prices.select("actual_price", "n"))


def prepare(
    listings: DataFrame, classifier: KeywordClassifier, seed: int = DEFAULT_SEED
) -> PreparedListings:
    """Clean, rate and classify raw listings. The listings themselves are never shuffled."""
    require_columns(listings, REQUIRED_COLUMNS, "listings")
    rated = rate_listings(listings.select(*REQUIRED_COLUMNS), seed)
    clean_df = with_normalized_text(classifier.classify(rated.clean)).select(
        *CLEAN_COLUMNS
    )
    return PreparedListings(clean_df, rated.bounds, rated.list_prices)
