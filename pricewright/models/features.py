"""The feature table: features, target and train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when, xxhash64

from pricewright.functions.draws import DEFAULT_SEED
from pricewright.listings.categories import CategoryMenu
from pricewright.operators.sampling import build_holdout_flag
from pricewright.sources.workspace import checkpointed

TARGET = "discounted_price"
FEATURES = (
    "actual_price",
    "discount_percentage",
    "rating",
    "rating_count",
    "category_encoded",
    "log_actual_price",
    "price_disc_ratio",
)
# Number of bins per feature for tree splits. Price and discount features determine the target to
# the dollar; the others can at most shift its overall level.
FEATURE_BINS = {
    "actual_price": 24,
    "discount_percentage": 12,
    "rating": 2,
    "rating_count": 2,
    "category_encoded": 2,
    "log_actual_price": 12,
    "price_disc_ratio": 32,
}
# Target leakage: these two are derived from the target, so models that use them reconstruct the
# price rather than forecast it.
LEAKING_FEATURES = ("discount_percentage", "price_disc_ratio")
SYNTHETIC_FEATURES = ("rating", "rating_count")
ENGINEERED_FEATURES = ("log_actual_price", "price_disc_ratio")

# Columns of the clean table needed to build the feature table.
FEATURE_SOURCES = (
    "row_id",
    "category",
    *(name for name in FEATURES if name != "category_encoded"),
    TARGET,
)

TEST_FRACTION = 0.2
# The log price feature is undefined at or below this list price.
HAS_ALL_FEATURES = "actual_price > -1"


def features_without(*excluded: str) -> tuple[str, ...]:
    """Return `FEATURES` without the excluded names, preserving order."""
    return tuple(name for name in FEATURES if name not in excluded)


def model_rows(clean: DataFrame, menu: CategoryMenu, *extra_cols: str) -> DataFrame:
    """Select ID, category, features, target and `extra_cols` for listings with all features."""
    encoded_df = clean.filter(HAS_ALL_FEATURES).withColumn(
        "category_encoded", menu.code("category")
    )
    return encoded_df.select("row_id", "category", *FEATURES, TARGET, *extra_cols)


def with_split(
    df: DataFrame, fraction: float = TEST_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `is_test`, true for a random `fraction` of rows, rounding the row count up."""
    return df.withColumn(
        "is_test", build_holdout_flag(df, "row_id", fraction, "split", seed)
    )


def with_group_split(
    df: DataFrame, by: str, fraction: float = TEST_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `is_test`, true for all rows in a random `fraction` of groups, rounding the count up.

    Each row with a null in `by` forms its own group. Groups are sampled with equal probability.
    """
    keyed_df = df.withColumn("_group", xxhash64(by, when(isnull(by), col("row_id"))))
    group_keys = checkpointed(keyed_df.select("_group").distinct())
    is_test = build_holdout_flag(group_keys, "_group", fraction, "group split", seed)
    return keyed_df.withColumn("is_test", is_test).drop("_group")
