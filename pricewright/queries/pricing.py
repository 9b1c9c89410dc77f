"""Queries that validate and score price requests and new offers."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.listings.categories import CategoryMenu, category_classifier
from pricewright.listings.cleaning import clean_listings
from pricewright.models.price_models import PREDICTION_COLUMNS
from pricewright.operators.frames import ensure_parallelism
from pricewright.plans import scoring
from pricewright.pricing import requests, rivals
from pricewright.queries.inputs import DataFolder
from pricewright.sources.versioned import read_output
from pricewright.sources.workspace import checkpointed, new_work_folder


def _load_parsed_requests(data: DataFolder) -> DataFrame:
    return requests.parse_unique_requests(data.table("price_requests"))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the type and range of each request's five fields, and list those that fail."""
    parsed_requests = _load_parsed_requests(DataFolder(spark, data_dir))
    return parsed_requests.selectExpr(
        "request_id", "errors IS NULL AS is_valid", "errors"
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven model features and the formula price for each valid request."""
    data = DataFolder(spark, data_dir)
    return requests.build_request_features(
        _load_parsed_requests(data), CategoryMenu.of(data.clean())
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests with the saved models; write and return predictions or validation errors."""
    data = DataFolder(spark, data_dir)
    output_dir = new_work_folder(spark, "requests")
    return scoring.score_requests(
        data.table("price_requests"), data.saved_models(), output_dir
    )


def write_request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each valid request's inputs and predicted prices, and return the written table."""
    data = DataFolder(spark, data_dir)
    output_dir = data.work_folder("answers", "price_requests")
    scoring.score_requests(
        data.table("price_requests"), data.saved_models(), output_dir
    )
    return read_output(spark, f"{output_dir}/priced_requests")


def explain_request_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each valid request's forest prediction into a base price and feature contributions."""
    data = DataFolder(spark, data_dir)
    parsed_requests = ensure_parallelism(
        checkpointed(_load_parsed_requests(data)), "request_id"
    )
    return requests.explain_prices(parsed_requests, data.saved_models())


def publish_category_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved models' menu with one built from the updated listings and draft rules."""
    data = DataFolder(spark, data_dir)
    draft_classifier = category_classifier(data.table("draft_rules"))
    category_texts = (
        clean_listings(data.merged()).select(draft_classifier.text).distinct()
    )
    next_menu = CategoryMenu.of(draft_classifier.classify(category_texts)).to_table(
        spark
    )
    next_options = next_menu.selectExpr(
        "category", "option_number AS next_option_number"
    )
    return data.saved_models().menu_table.join(next_options, "category", "full")


def recommend_offer_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the median competitor price for each merchant's latest offer of a product."""
    return rivals.recommend_prices(clean_listings(DataFolder(spark, data_dir).listings))


def request_market_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each request's formula price against the observed offers in its category."""
    data = DataFolder(spark, data_dir)
    return requests.compute_market_position(_load_parsed_requests(data), data.clean())


def request_price_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's 90% prediction intervals, calibrated on each category's test listings."""
    data = DataFolder(spark, data_dir)
    return requests.compute_price_intervals(
        _load_parsed_requests(data), data.saved_models()
    )


def predict_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the saved models' predictions for the listing updates."""
    data = DataFolder(spark, data_dir)
    output_dir = new_work_folder(spark, "offers")
    predictions = scoring.score_offers(
        data.table("listing_updates"), data.saved_models(), output_dir
    )
    return predictions.select(
        "update_id",
        "category",
        "discounted_price",
        "price_rank",
        "rating",
        "rating_count",
        *PREDICTION_COLUMNS,
    )
