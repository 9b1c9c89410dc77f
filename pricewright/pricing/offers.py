"""Score new offers with the same preprocessing as the training listings, without refitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pricewright.listings.cleaning import with_rejection_reason
from pricewright.listings.ratings import with_rating, with_rating_count
from pricewright.models.features import FEATURES, HAS_ALL_FEATURES, TARGET
from pricewright.models.saved import SavedModels
from pricewright.operators.ranks import with_population_percent_rank
from pricewright.sources.tables import require_columns

OFFER_COLUMNS = (
    "update_id",
    "row_id",
    "seen_at",
    "amount_max",
    "amount_min",
    "item_condition",
    "categories",
)


def validate_offers(updates: DataFrame, saved_models: SavedModels) -> DataFrame:
    """Parse and classify offers, adding a rejection `reason` that is null for priceable offers."""
    require_columns(updates, OFFER_COLUMNS, "updates")
    parsed = with_rejection_reason(updates.select(*OFFER_COLUMNS), saved_models.bounds)
    classified = saved_models.classifier.classify(parsed)
    reason_expr = f"""CASE
        WHEN reason IS NOT NULL THEN reason
        WHEN NOT {HAS_ALL_FEATURES} THEN 'no_log_price'
        WHEN category_encoded IS NULL THEN 'unknown_category'
    END"""
    encoded = classified.withColumn(
        "category_encoded", saved_models.menu.code("category")
    )
    return encoded.withColumn("reason", expr(reason_expr)).drop("categories")


def unpriceable_offers(validated_offers: DataFrame) -> DataFrame:
    """Return the offers that failed validation, with the rejection reason and related columns."""
    return validated_offers.filter("reason IS NOT NULL").select(
        "update_id", "row_id", "amount_max", "amount_min", "category", "reason"
    )


def predict_offers(validated_offers: DataFrame, saved_models: SavedModels) -> DataFrame:
    """Return features and unclipped predictions for valid offers, whose IDs must be unique.

    `price_rank` is computed against the training listings, so offers are scored independently.
    """
    ranked = with_population_percent_rank(
        validated_offers.filter("reason IS NULL"),
        saved_models.list_prices,
        "actual_price",
        "price_rank",
    )
    rated = with_rating_count(with_rating(ranked, "update_id"), "update_id")
    features = rated.select(
        "update_id", "row_id", "seen_at", "category", "price_rank", *FEATURES, TARGET
    )
    return saved_models.models.predict_table(features)
