"""Tests for streaming jobs with out-of-order input, late duplicates and commit failures."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, sqrt

from pricewright.listings.updates import VERSION_COLUMNS
from pricewright.models.evaluation import unpivot_predictions
from pricewright.pricing.requests import build_responses
from pricewright.queries import cleaning_sql, pricing, streams, streams_sql
from pricewright.queries.inputs import DataFolder
from pricewright.sources.tables import (
    LISTING_SCHEMA,
    REQUEST_SCHEMA,
    UPDATE_SCHEMA,
    stream_parquet,
)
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
from tests.compare import assert_same_rows, run_sql
from tests.made_up import make_request, write_table

SCHEMAS = {
    "listings": LISTING_SCHEMA,
    "listing_updates": UPDATE_SCHEMA,
    "price_requests": REQUEST_SCHEMA,
}


@pytest.fixture(scope="module")
def data(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


@pytest.fixture
def run_roughly(spark, awkward_dir, tmp_path, failing_commit):
    """Stream a table in three batches. The second fails just before, then just after, a commit."""

    def run(job_factory, source_table, output_table):
        rows = pq.read_table(f"{awkward_dir}/{source_table}.parquet").to_pylist()
        random.Random(9).shuffle(rows)
        input_dir = tmp_path / "inbox"
        output_dir = tmp_path / "out"
        input_dir.mkdir()

        def process_available():
            job_factory(output_dir).catch_up(
                stream_parquet(spark, input_dir, SCHEMAS[source_table])
            )

        for batch_index in range(3):
            write_table(
                input_dir / f"{batch_index}.parquet", source_table, rows[batch_index::3]
            )
            for after_commit in (False, True) if batch_index == 1 else ():
                with failing_commit(output_table, after_commit=after_commit):
                    process_available()
            process_available()
        return job_factory(output_dir)

    return run


def assert_matches_sql(df, sql, data):
    expected = run_sql(sql, data.path)
    assert_same_rows(df.select(expected.column_names), expected)


def test_updates_are_cleaned_or_quarantined_once(data, run_roughly):
    row_limits = iter(range(1000, 0, -200))
    job = run_roughly(
        lambda output_dir: UpdateCleaner(
            data.listings.limit(next(row_limits, 1)), data.classifier, output_dir
        ),
        "listing_updates",
        "clean_updates",
    )
    assert_matches_sql(job.clean.read(), streams_sql.STREAM_CLEAN_LISTINGS, data)
    assert job.clean.read().count() + job.quarantine.read().count() == 150


def test_late_versions_do_not_overwrite_newer_records(spark, data, run_roughly):
    def create_job(output_dir):
        job = UpdateMerger(spark, output_dir, compact_every=3)
        job.store.create(data.listings)
        return job

    store = run_roughly(create_job, "listing_updates", "updates").store
    assert_matches_sql(
        store.read().select(*VERSION_COLUMNS), cleaning_sql.MERGE_LISTING_UPDATES, data
    )
    assert store.pending_batches() == 1
    null_key_df = (
        data.table("listing_updates")
        .filter("row_id IS NULL")
        .select("update_id")
        .distinct()
    )
    assert_same_rows(store.quarantined().select("update_id"), null_key_df)


def test_outlier_trimming_is_recomputed_as_listings_arrive(data, run_roughly):
    job = run_roughly(
        lambda output_dir: CategoryPriceAggregator(data.classifier, output_dir),
        "listings",
        "category_prices",
    )
    assert_matches_sql(job.report.read(), streams_sql.STREAM_CATEGORY_PRICES, data)


def test_late_offers_update_daily_aggregates(data, run_roughly):
    job = run_roughly(
        lambda output_dir: DailyPriceAggregator(data.classifier, output_dir),
        "listing_updates",
        "daily_prices",
    )
    assert_matches_sql(job.report.read(), streams_sql.STREAM_DAILY_PRICES, data)


def test_requests_are_counted_once(spark, data, run_roughly):
    job = run_roughly(
        lambda output_dir: RequestErrorMonitor(spark, output_dir),
        "price_requests",
        "request_errors",
    )
    assert_matches_sql(job.report.read(), streams_sql.STREAM_REQUEST_ERRORS, data)


def test_deduplication_uses_one_state_operator_and_preserves_session_conf(
    spark, data, tmp_path
):
    original_conf = spark.conf.getAll
    requests_df = data.stream("price_requests", REQUEST_SCHEMA)
    RequestErrorMonitor(spark, tmp_path).catch_up(requests_df, state_partitions=3)
    assert len(list(tmp_path.glob("checkpoints/*/state/*/*/1.changelog"))) == 3
    assert spark.conf.getAll == original_conf


def test_different_jobs_can_share_output_dir(data, tmp_path):
    cleaner = UpdateCleaner(data.listings, data.classifier, tmp_path)
    aggregator = DailyPriceAggregator(data.classifier, tmp_path)
    for job in (cleaner, aggregator):
        job.catch_up(data.stream("listing_updates", UPDATE_SCHEMA))
    assert_matches_sql(cleaner.clean.read(), streams_sql.STREAM_CLEAN_LISTINGS, data)
    assert_matches_sql(aggregator.report.read(), streams_sql.STREAM_DAILY_PRICES, data)


def test_running_job_picks_up_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = RequestErrorMonitor(spark, tmp_path / "out")
    query = job.start(
        stream_parquet(spark, input_dir, REQUEST_SCHEMA), "100 milliseconds", 1
    )
    try:
        for i in range(5):
            duplicates = [make_request(0, "1", "5", "0", "4", "1")] * 50
            write_table(
                tmp_path / "next",
                "price_requests",
                [make_request(i + 1, "x"), *duplicates],
            )
            (tmp_path / "next").rename(input_dir / f"{i}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    job.catch_up(stream_parquet(spark, input_dir, REQUEST_SCHEMA))
    assert job.report.read().select("n_requests", "n_invalid").collect() == [(6, 5)]
    assert len(job.report.numbers()) <= 3


def test_streaming_responses_match_batch_responses(spark, data, run_roughly):
    saved_models = data.saved_models()
    job = run_roughly(
        lambda output_dir: RequestScorer(saved_models, output_dir),
        "price_requests",
        "priced_requests",
    )
    expected = pricing.score_requests(spark, data.path)
    assert_same_rows(build_responses(job.priced.read(), job.rejected.read()), expected)
    assert_same_rows(streams.stream_score_requests(spark, data.path), expected)


def test_daily_error_metrics_match_batch_metrics(spark, data, run_roughly):
    saved_models = data.saved_models()
    job = run_roughly(
        lambda output_dir: ModelErrorMonitor(saved_models, output_dir),
        "listing_updates",
        "model_errors",
    )
    updates_df = data.table("listing_updates")
    days_df = updates_df.selectExpr("update_id", "date(seen_at) AS seen_day").distinct()
    predictions_df = pricing.predict_new_listings(spark, data.path).join(
        days_df.dropna(), "update_id"
    )
    expected = (
        unpivot_predictions(predictions_df, "seen_day")
        .groupBy("seen_day", "model")
        .agg(
            count("*").alias("n_updates"),
            avg("error").alias("mean_residual"),
            avg(F.abs("error")).alias("mae"),
            sqrt(avg(F.pow("error", 2))).alias("rmse"),
        )
    )
    assert_same_rows(job.report.read().select(expected.columns), expected)
    assert_same_rows(streams.stream_model_errors(spark, data.path), expected)
