"""Price and discount reports by brand, condition and month, plus distribution drift."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pricewright.functions.metrics import zero_below
from pricewright.models.features import SYNTHETIC_FEATURES, TARGET, features_without
from pricewright.operators.boxes import trim_until_stable
from pricewright.operators.correlation import pair_correlations
from pricewright.operators.lookup import lookup_join
from pricewright.operators.quantiles import distribution, quantile
from pricewright.operators.ranks import compute_ks_distance

DRIFT_FEATURES = ("actual_price", "discounted_price", "discount_percentage")


def _price_distribution_with_discounts(clean: DataFrame, keys: list[str]) -> DataFrame:
    return distribution(
        clean, TARGET, keys, also=[expr("sum(discount_percentage) AS discounts")]
    )


def _aggregate_price_stats(price_counts: DataFrame, keys: list[str]) -> DataFrame:
    return price_counts.groupBy(keys).agg(
        expr("sum(n) AS n_listings"),
        expr(f"sum(n * {TARGET}) / sum(n) AS mean_price"),
        quantile(TARGET, 0.5).alias("median_price"),
        expr("sum(discounts) / sum(n) AS mean_discount"),
    )


def brand_price_summary(clean: DataFrame) -> DataFrame:
    """Compute price statistics per brand and category.

    `price_index` is the brand's median price divided by the category median.
    """
    keys = ["brand", "category"]
    price_counts = _price_distribution_with_discounts(clean, keys)
    category_medians = (
        distribution(price_counts, TARGET, ["category"], weight="n")
        .groupBy("category")
        .agg(quantile(TARGET, 0.5).alias("category_median"))
    )
    return lookup_join(
        _aggregate_price_stats(price_counts, keys), category_medians, ["category"]
    ).selectExpr(
        *keys,
        "n_listings",
        "mean_price",
        "median_price",
        "mean_discount",
        "try_divide(median_price, category_median) AS price_index",
    )


def monthly_price_trend(clean: DataFrame) -> DataFrame:
    """Compute price statistics per category and month.

    `median_ratio` is the median price divided by that of the previous calendar month.
    """
    keys = ["category", "month_start"]
    dated_listings = clean.filter("seen_at IS NOT NULL").selectExpr(
        "*", "trunc(date(seen_at), 'month') AS month_start"
    )

    def lag_sql(column: str) -> str:
        return f"lag({column}) OVER (PARTITION BY category ORDER BY month_start)"

    return _aggregate_price_stats(
        _price_distribution_with_discounts(dated_listings, keys), keys
    ).selectExpr(
        *keys,
        "n_listings",
        "median_price",
        "mean_discount",
        f"""IF({lag_sql('month_start')} = add_months(month_start, -1),
               try_divide(median_price, {lag_sql('median_price')}), NULL) AS median_ratio""",
    )


def discount_cube(clean: DataFrame) -> DataFrame:
    """Aggregate prices and discounts by category, condition and sale flag, with all subtotals.

    Subtotal rows have null keys. Listings are pre-aggregated at the finest grain so that the cube
    does not replicate each one for every grouping set.
    """
    keys = ["category", "item_condition", "is_sale"]
    pre_aggregated = clean.groupBy(keys).agg(
        expr("count(*) AS n"),
        expr(f"count_if({TARGET} < actual_price) AS discounted"),
        expr(f"sum({TARGET}) AS prices"),
        expr("sum(discount_percentage) AS discounts"),
    )
    return pre_aggregated.cube(keys).agg(
        expr("sum(n) AS n_listings"),
        expr("sum(discounted) AS n_discounted"),
        expr("sum(prices) / sum(n) AS mean_price"),
        expr("sum(discounts) / sum(n) AS mean_discount"),
    )


def category_correlations(clean: DataFrame) -> DataFrame:
    """Compute pairwise correlations of the observed variables within each category."""
    observed_cols = [TARGET, *features_without(*SYNTHETIC_FEATURES, "category_encoded")]
    correlations = pair_correlations(
        clean, list(combinations(observed_cols, 2)), ["category"]
    )
    return correlations.withColumn("correlation", zero_below("correlation", 1e-6))


def core_price_ranges(priced: DataFrame) -> DataFrame:
    """Summarize prices per category after iteratively removing IQR outliers until none remain."""
    return trim_until_stable(priced, TARGET, "category").toDF(
        "category",
        "priced_rows",
        "kept_rows",
        "n_rounds",
        "min_price",
        "median_price",
        "max_price",
    )


def price_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance from baseline to current per category and feature."""
    combined = baseline.selectExpr(
        "category", "false AS is_new", *DRIFT_FEATURES
    ).unionByName(current.selectExpr("category", "true AS is_new", *DRIFT_FEATURES))
    unpivoted = combined.unpivot(
        ["category", "is_new"], list(DRIFT_FEATURES), "feature", "value"
    )
    return compute_ks_distance(unpivoted, "value", "is_new", ["category", "feature"])
