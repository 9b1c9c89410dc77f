"""Queries that run a streaming job over all available input and return its final result."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.pricing.requests import build_responses
from pricewright.queries.inputs import DataFolder
from pricewright.sources.tables import LISTING_SCHEMA, REQUEST_SCHEMA, UPDATE_SCHEMA
from pricewright.sources.workspace import new_work_folder
from pricewright.streaming.job import StreamJob
from pricewright.streaming.listings import (
    CategoryPriceAggregator,
    DailyPriceAggregator,
    UpdateCleaner,
    UpdateMerger,
)
from pricewright.streaming.pricing import (
    ModelErrorMonitor,
    RequestErrorMonitor,
    RequestScorer,
)


def _run_once(job: StreamJob, stream: DataFrame) -> None:
    """Process all available input.

    These jobs are never restarted, so the state partition count can match the current parallelism.
    """
    job.catch_up(stream, state_partitions=job.spark.sparkContext.defaultParallelism)


def stream_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and classify incoming updates, using the trim bounds of the stored listings."""
    data = DataFolder(spark, data_dir)
    job = UpdateCleaner(
        data.listings, data.classifier, new_work_folder(spark, "clean-stream")
    )
    _run_once(job, data.stream("listing_updates", UPDATE_SCHEMA))
    return job.clean.read()


def stream_category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate listing counts and price statistics per category."""
    data = DataFolder(spark, data_dir)
    job = CategoryPriceAggregator(
        data.classifier, new_work_folder(spark, "category-stream")
    )
    _run_once(job, data.stream("listings", LISTING_SCHEMA))
    return job.report.read()


def stream_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily prices and discounts per category, including late-arriving updates."""
    data = DataFolder(spark, data_dir)
    job = DailyPriceAggregator(data.classifier, new_work_folder(spark, "daily-stream"))
    _run_once(job, data.stream("listing_updates", UPDATE_SCHEMA))
    return job.report.read().select(
        "seen_day",
        "category",
        "n_updates",
        "mean_price",
        "min_price",
        "max_price",
        "mean_discount",
    )


def stream_merge_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update stream and return the stored state of every listing it references."""
    data = DataFolder(spark, data_dir)
    job = UpdateMerger(spark, new_work_folder(spark, "merge-stream"))
    job.store.create(data.listings)
    _run_once(job, data.stream("listing_updates", UPDATE_SCHEMA))
    updated_row_ids = data.table("listing_updates").select("row_id").distinct()
    return (
        job.store.read()
        .join(updated_row_ids, "row_id")
        .select(
            "row_id",
            "is_new",
            "update_id",
            "amount_max",
            "amount_min",
            "availability",
            "seen_at",
        )
    )


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each incoming request once, returning predicted prices or rejection reasons."""
    data = DataFolder(spark, data_dir)
    job = RequestScorer(data.saved_models(), new_work_folder(spark, "request-stream"))
    _run_once(job, data.stream("price_requests", REQUEST_SCHEMA))
    return build_responses(job.priced.read(), job.rejected.read())


def stream_request_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and field validation failures per hour."""
    job = RequestErrorMonitor(spark, new_work_folder(spark, "request-error-stream"))
    _run_once(job, DataFolder(spark, data_dir).stream("price_requests", REQUEST_SCHEMA))
    return job.report.read()


def stream_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily error metrics for the saved models on incoming updates."""
    data = DataFolder(spark, data_dir)
    job = ModelErrorMonitor(
        data.saved_models(), new_work_folder(spark, "model-error-stream")
    )
    _run_once(job, data.stream("listing_updates", UPDATE_SCHEMA))
    return job.report.read().select(
        "seen_day", "model", "n_updates", "mean_residual", "mae", "rmse"
    )
