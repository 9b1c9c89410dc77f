"""Queries that parse, classify, clean and update listings."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.listings.categories import CategoryMenu
from pricewright.listings.cleaning import (
    PRICE_COLUMNS,
    TEXT_COLUMNS,
    with_normalized_text,
    with_prices,
)
from pricewright.listings.preparation import with_list_price
from pricewright.listings.ratings import with_rating, with_rating_count
from pricewright.listings.store import ListingStore
from pricewright.listings.updates import VERSION_COLUMNS
from pricewright.operators.frames import run_in_parallel
from pricewright.operators.ranks import with_percent_rank
from pricewright.plans import cleaning, merging
from pricewright.queries.inputs import DataFolder
from pricewright.reports import quality
from pricewright.sources.feeds import audit_files
from pricewright.sources.workspace import new_work_folder


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return header column counts and valid and malformed record counts for each feed file."""
    return audit_files(DataFolder(spark, data_dir).table("feed_lines"))


def parse_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing's list and selling prices, and derive the discount and price features."""
    return with_prices(DataFolder(spark, data_dir).listings).select(
        "row_id", *PRICE_COLUMNS
    )


def normalize_listing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each listing's text columns and lowercase the coded fields."""
    return with_normalized_text(DataFolder(spark, data_dir).listings).select(
        "row_id", *TEXT_COLUMNS
    )


def classify_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's category and the rule that matched."""
    data = DataFolder(spark, data_dir)
    return data.classifier.decide(data.spread_listings).select(
        "row_id", "category", "rule_order"
    )


def _with_price_rank(listings: DataFrame) -> DataFrame:
    return with_percent_rank(with_list_price(listings), "actual_price", "price_rank")


def price_percent_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentile rank of each list price across all listings, as a fraction."""
    ranked = _with_price_rank(DataFolder(spark, data_dir).listings)
    return ranked.select("row_id", "actual_price", "price_rank")


def synthesize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's synthetic rating and rating count, with their pre-noise base values."""
    rated = with_rating_count(
        with_rating(_with_price_rank(DataFolder(spark, data_dir).listings))
    )
    return rated.select("row_id", "base_rating", "rating", "base_count", "rating_count")


def prepare_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the clean table used by all reports and models."""
    data = DataFolder(spark, data_dir)
    output_dir = new_work_folder(spark, "prepare")
    rules = data.table("category_rules")
    return cleaning.write_clean_listings(data.spread_listings, rules, output_dir).read()


def listing_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the listings rejected during cleaning, and return their rejection reasons."""
    listings = DataFolder(spark, data_dir).listings
    rejected = cleaning.write_rejections(listings, new_work_folder(spark, "rejections"))
    return rejected.select("row_id", "reason", "actual_price", "discounted_price")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count after each cleaning step, with the outlier bounds and price range."""
    return quality.cleaning_funnel(DataFolder(spark, data_dir).listings)


def merchant_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected listings per merchant to identify the sources of invalid prices."""
    return quality.merchant_quality(DataFolder(spark, data_dir).listings)


def category_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories of clean listings, with their menu numbers and label encodings."""
    return CategoryMenu.of(DataFolder(spark, data_dir).clean()).to_table(spark)


def merge_listing_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the listings, upsert their updates, and return the stored table."""
    data = DataFolder(spark, data_dir)
    store_dir = new_work_folder(spark, "merge")
    ListingStore(spark, store_dir).create(data.spread_listings)
    store = merging.merge_updates(
        data.spread_listings, data.table("listing_updates"), store_dir
    )
    return store.read().select(*VERSION_COLUMNS)


def refresh_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the clean table after the updates, and return the added, removed and changed rows."""
    data = DataFolder(spark, data_dir)
    rules = data.table("category_rules")
    output_dir = new_work_folder(spark, "refresh")
    listings = data.spread_listings
    updates = data.table("listing_updates")
    _, store = run_in_parallel(
        spark,
        lambda: cleaning.write_clean_listings(listings, rules, output_dir),
        lambda: merging.merge_updates(listings, updates, f"{output_dir}/store"),
    )
    return cleaning.refresh_clean_listings(store, rules, output_dir)
