"""Tables for the exploratory data analysis charts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline

from pricewright.models.features import TARGET, features_without
from pricewright.operators.binning import fit_axes, histogram, with_bins
from pricewright.operators.boxes import find_iqr_outliers, box_stats
from pricewright.operators.correlation import correlation_matrix
from pricewright.operators.frames import with_row_number
from pricewright.operators.quantiles import value_counts
from pricewright.operators.sampling import sample_per_group
from pricewright.sources.workspace import checkpointed

# Maps each missing-value chart label to its raw source column, grouped by field type.
# None marks a field that is absent from the feeds.
MISSING_VALUE_LABELS = {
    "numeric": {
        "original_price": "amount_max",
        "discounted_price": "amount_min",
        "product_rating": None,
        "total_reviews": None,
        "purchased_last_month": "shipping",
    },
    "categorical": {
        "product_category": "categories",
        "is_best_seller": "is_sale",
        "is_sponsored": "merchant",
        "has_coupon": "item_condition",
        "buy_box_availability": "availability",
    },
}


def missing_values(listings: DataFrame) -> DataFrame:
    """Count nulls in raw listings per chart label. Blank or malformed strings are not counted."""
    struct_exprs = []
    for kind, labels in MISSING_VALUE_LABELS.items():
        for label, column in labels.items():
            source_sql = f"'{column}'" if column else "string(NULL)"
            struct_exprs.append(
                f"struct('{label}' AS field_label, {source_sql} AS source_column, '{kind}' AS kind, "
                f"count_if({column or 'NULL'} IS NULL) AS missing_rows)"
            )
    return listings.selectExpr(f"array({', '.join(struct_exprs)}) AS labels").select(
        inline("labels")
    )


def category_counts(clean: DataFrame, weight: str = "1L") -> DataFrame:
    """Count listings per category, ranked in ascending order.

    Throughout this module, `weight` is a SQL expression for each row's frequency weight.
    """
    counts = clean.groupBy("category").agg(expr(f"sum({weight}) AS n_listings"))
    return with_row_number(counts, ["n_listings", "category"])


def category_mean_price(clean: DataFrame, weight: str = "1L") -> DataFrame:
    """Compute the mean selling price per category, ranked in ascending order."""
    weighted_mean = expr(f"sum({weight} * {TARGET}) / sum({weight}) AS mean_price")
    mean_prices = clean.groupBy("category").agg(weighted_mean)
    return with_row_number(mean_prices, ["mean_price", "category"])


def category_price_boxes(clean: DataFrame, weight: str = "1L") -> DataFrame:
    """Compute box plot statistics of the selling price per category, ranked by ascending median."""
    stats = box_stats(clean, TARGET, "category", weight)
    stats = stats.withColumnsRenamed({"n": "n_listings", "median": "median_price"})
    return with_row_number(stats, [F.round("median_price", 6), "category"])


def category_price_outliers(clean: DataFrame) -> DataFrame:
    """Return listings whose selling price is an IQR outlier within their category."""
    return find_iqr_outliers(
        clean.select("row_id", "category", TARGET), TARGET, "category"
    )


def _listing_histogram(
    clean: DataFrame, column: str, bins: int, weight: str = "1L"
) -> DataFrame:
    """Build a histogram of `column` from its value counts.

    Prices and ratings repeat, so the counts are computed in one pass and reused for both the
    range and the bins.
    """
    counts = checkpointed(value_counts(clean, column, weight=weight))
    return histogram(counts, column, bins, weight="n").withColumnRenamed(
        "n", "n_listings"
    )


def price_histogram(clean: DataFrame, bins: int = 60, weight: str = "1L") -> DataFrame:
    """Build a histogram of selling prices."""
    return _listing_histogram(clean, TARGET, bins, weight)


def rating_histogram(clean: DataFrame, bins: int = 20) -> DataFrame:
    """Build a histogram of ratings."""
    return _listing_histogram(clean, "rating", bins)


def discount_price_grid(clean: DataFrame, bins: int = 20) -> DataFrame:
    """Build a density grid of discount vs. price with mean ratings, omitting empty cells."""
    discount_axis, price_axis = fit_axes(clean, ["discount_percentage", TARGET], bins)
    return (
        with_bins(clean, {"discount": discount_axis, "price": price_axis})
        .groupBy("discount_bin", "price_bin")
        .agg(
            expr("count(*) AS n_listings"),
            expr("avg(discount_percentage) AS mean_discount"),
            expr(f"avg({TARGET}) AS mean_price"),
            expr("avg(rating) AS mean_rating"),
        )
    )


def feature_correlations(clean: DataFrame) -> DataFrame:
    """Compute the correlation matrix of the selling price and the numeric features."""
    return correlation_matrix(clean, [TARGET, *features_without("category_encoded")])


def scatter_sample(clean: DataFrame, per_category: int = 200) -> DataFrame:
    """Sample listings for plotting, stratified by category.

    The `weight` column is the number of listings in its category that each sampled row represents.
    """
    plot_cols = ("row_id", "discount_percentage", TARGET, "rating")
    sampled = sample_per_group(
        clean.select("category", *plot_cols), "row_id", "category", per_category
    )
    category_sizes = clean.groupBy("category").agg(expr("count(*) AS n"))
    return sampled.join(category_sizes, "category").selectExpr(
        "category",
        "sample_index",
        f"n / least(n, {per_category}) AS weight",
        *plot_cols,
    )
