"""Listing queries: chart data, market reports, keyword rule audits and approximate statistics."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.listings.categories import category_classifier
from pricewright.listings.cleaning import (
    clean_listings,
    filter_valid_prices,
    with_normalized_text,
)
from pricewright.listings.preparation import rate_listings, with_list_price
from pricewright.listings.ratings import with_rating
from pricewright.models.features import FEATURE_SOURCES
from pricewright.operators.ranks import with_approx_percent_rank
from pricewright.plans import reporting
from pricewright.queries.inputs import DataFolder
from pricewright.reports import estimates, market, overview, rules
from pricewright.sources.workspace import (
    new_work_folder,
    stored_briefly,
    summarize_staged,
)


def write_listing_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight exploratory reports and return the row and listing counts of each."""
    data = DataFolder(spark, data_dir)
    with stored_briefly(spark, data.prepared().clean.select(*FEATURE_SOURCES)) as clean:
        return reporting.write_listing_reports(
            data.listings, clean, new_work_folder(spark, "reports")
        )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the raw listings for each of the ten missing-value chart labels."""
    return overview.missing_values(DataFolder(spark, data_dir).listings)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean listings per category."""
    return overview.category_counts(DataFolder(spark, data_dir).clean())


def category_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean selling price per category after cleaning, ranked in ascending order."""
    return overview.category_mean_price(DataFolder(spark, data_dir).clean())


def category_price_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts of the selling price per category."""
    return overview.category_price_boxes(DataFolder(spark, data_dir).clean())


def category_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings whose selling price is an IQR outlier within their category."""
    prices = (
        DataFolder(spark, data_dir)
        .clean()
        .select("row_id", "category", "discounted_price")
    )
    return summarize_staged(prices, overview.category_price_outliers)


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 60-bin histogram of selling prices for clean listings."""
    return overview.price_histogram(
        clean_listings(DataFolder(spark, data_dir).listings)
    )


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 20-bin histogram of ratings for clean listings."""
    clean = clean_listings(DataFolder(spark, data_dir).listings)
    return overview.rating_histogram(with_rating(clean))


def discount_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a density grid of discount vs. selling price, with the mean rating per cell."""
    clean = clean_listings(DataFolder(spark, data_dir).listings)
    return overview.discount_price_grid(with_rating(clean))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations among the selling price and the six numeric features."""
    return overview.feature_correlations(
        rate_listings(DataFolder(spark, data_dir).listings).clean
    )


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 200 listings per category, with weights, for a discount vs. price plot."""
    rated = with_rating(DataFolder(spark, data_dir).clean())
    points = rated.select(
        "row_id", "category", "discount_percentage", "discounted_price", "rating"
    )
    return summarize_staged(points, overview.scatter_sample)


def brand_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics per brand and category."""
    return market.brand_price_summary(
        with_normalized_text(DataFolder(spark, data_dir).clean())
    )


def discount_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices and discounts by category, condition and sale flag, with all subtotals."""
    return market.discount_cube(
        with_normalized_text(DataFolder(spark, data_dir).clean())
    )


def category_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the observed variables within each category."""
    return market.category_correlations(DataFolder(spark, data_dir).clean())


def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median price and mean discount per category and month."""
    return market.monthly_price_trend(DataFolder(spark, data_dir).clean())


def repeated_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute iteratively trimmed price ranges per category, an alternative to the global trim."""
    return market.core_price_ranges(DataFolder(spark, data_dir).priced())


def price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure price and discount drift between listings and updates to inform retraining."""
    data = DataFolder(spark, data_dir)
    updates = data.classifier.classify(
        filter_valid_prices(data.table("listing_updates"))
    )
    deduplicated = updates.select(
        "update_id", "category", *market.DRIFT_FEATURES
    ).distinct()
    return market.price_drift(data.priced(), deduplicated)


def keyword_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each rule matches, applies or is overridden, to find unused or shadowed rules."""
    data = DataFolder(spark, data_dir)
    return rules.audit_rules(data.listings, data.classifier)


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the draft rules would reclassify listings."""
    data = DataFolder(spark, data_dir)
    draft_classifier = category_classifier(data.table("draft_rules"))
    return rules.rule_change_impact(data.listings, data.classifier, draft_classifier)


def unclassified_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop tags of listings that match no rule, as candidates for new keywords."""
    data = DataFolder(spark, data_dir)
    return rules.unclassified_tags(data.listings, data.classifier)


def approx_trim_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the trim bounds and count the listings within them."""
    return estimates.approx_trim_bounds(
        filter_valid_prices(DataFolder(spark, data_dir).listings)
    )


def approx_category_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quartiles per category in a single pass over the raw listings."""
    return estimates.approx_quartiles(DataFolder(spark, data_dir).priced())


def approx_price_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each listing's percent rank by list price to within 0.005, without a join."""
    prices = with_list_price(DataFolder(spark, data_dir).listings).select(
        "row_id", "actual_price"
    )
    return with_approx_percent_rank(prices, "actual_price", "price_rank")


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct product, brand and merchant counts per category."""
    data = DataFolder(spark, data_dir)
    return estimates.approx_distinct_products(
        data.classifier.classify(data.spread_listings)
    )
