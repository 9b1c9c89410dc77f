"""Synthetic values for two features missing from the feeds: star rating and rating count.

Both are generated as noise around a plausible baseline. They carry no information about a listing
beyond its condition and its price rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pricewright.functions.draws import DEFAULT_SEED, uniform
from pricewright.functions.literals import sql_double, sql_string
from pricewright.functions.text import normalize_text

# Base rating for each item condition, with a default for any other condition.
CONDITION_RATINGS = {
    "new": 4.3,
    "brand new": 4.4,
    "used": 3.6,
    "refurbished": 3.8,
    "manufacturer refurbished": 3.9,
    "seller refurbished": 3.7,
}
DEFAULT_RATING = 4.0


def with_rating(
    listings: DataFrame, key: str = "row_id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `base_rating`, derived from `item_condition`, and `rating`, with up to 0.5 stars of noise."""
    when_clauses = " ".join(
        f"WHEN {sql_string(condition)} THEN {sql_double(base_rating)}"
        for condition, base_rating in CONDITION_RATINGS.items()
    )
    temp_columns = {
        "normal_condition": normalize_text("item_condition", lower=True),
        "rating_draw": uniform(key, "rating", seed),
    }
    return (
        listings.withColumns(temp_columns)
        .withColumn(
            "base_rating",
            expr(f"CASE normal_condition {when_clauses} ELSE {DEFAULT_RATING} END"),
        )
        .withColumn(
            "rating",
            expr(
                "rint(10 * least(greatest(base_rating + rating_draw - 0.5, 1), 5)) / 10"
            ),
        )
        .drop(*temp_columns)
    )


def with_rating_count(
    ranked_df: DataFrame, key: str = "row_id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `base_count`, which decreases as `price_rank` rises, and `rating_count`, sampled around it."""
    sampled_count_sql = "greatest(floor(base_count * (0.5 + count_draw)), 10)"
    return (
        ranked_df.withColumns(
            {
                "base_count": expr("(1 - price_rank) * 5000 + 50"),
                "count_draw": uniform(key, "rating count", seed),
            }
        )
        .withColumn(
            "rating_count", expr(f"IF(base_count IS NULL, NULL, {sampled_count_sql})")
        )
        .drop("count_draw")
    )
