"""The end-to-end study pipeline, from CSV feeds to priced requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewright.listings.categories import standard_rules
from pricewright.models.price_models import DEFAULT_SETTINGS, MODEL_NAMES, ModelSettings
from pricewright.models.saved import SavedModels
from pricewright.operators.frames import run_in_parallel, create_local_dataframe
from pricewright.plans.cleaning import (
    read_prepared,
    rules_fingerprint,
    write_clean_listings,
)
from pricewright.plans.loading import load_feeds
from pricewright.plans.reporting import write_listing_reports, write_model_reports
from pricewright.plans.scoring import score_requests
from pricewright.sources.files import files_fingerprint

_SUMMARY_SCHEMA = (
    "raw_rows BIGINT, clean_rows BIGINT, n_categories BIGINT, min_price DOUBLE, max_price DOUBLE, "
    "train_rows BIGINT, test_rows BIGINT, requests_priced BIGINT, requests_rejected BIGINT, "
    "best_model STRING, best_test_r2 DOUBLE"
)


def run_study(
    spark: SparkSession,
    feed_dir: str,
    requests_path: str,
    output_dir: str,
    rules: DataFrame | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run loading, cleaning, reporting, training and scoring, and return a one-row summary.

    Each output records a fingerprint of its inputs, so a rerun skips completed stages whose inputs
    are unchanged, even after an interrupted run. Changes to feeds, rules, settings or requests
    rerun only the stages that depend on them.
    """
    rules = standard_rules(spark) if rules is None else rules
    requests = spark.read.parquet(str(requests_path))
    report_dir = f"{output_dir}/reports"

    raw_table = load_feeds(spark, feed_dir, output_dir)
    listings = raw_table.read()
    clean_inputs = f"{raw_table.current().name} {rules_fingerprint(rules)}"
    clean_table = write_clean_listings(listings, rules, output_dir, clean_inputs)
    clean_version = clean_table.current()

    saved_models, _ = run_in_parallel(
        spark,
        lambda: SavedModels.train(
            read_prepared(clean_table, listings),
            rules,
            f"{output_dir}/models",
            settings,
            inputs=f"{clean_version.name} {settings}",
        ),
        lambda: write_listing_reports(
            listings, clean_table.read(), report_dir, clean_version.name
        ),
    )
    scoring_inputs = (
        f"{saved_models.version.name} {files_fingerprint(spark, requests_path)}"
    )
    responses, _ = run_in_parallel(
        spark,
        lambda: score_requests(requests, saved_models, output_dir, scoring_inputs),
        lambda: write_model_reports(saved_models, report_dir),
    )
    return _summarize(clean_version.notes, saved_models, responses)


def _summarize(
    cleaning_stats: dict, saved_models: SavedModels, responses: DataFrame
) -> DataFrame:
    scores = sorted(
        saved_models.comparison.collect(),
        key=lambda score: MODEL_NAMES.index(score.model),
    )
    best = max(
        scores,
        key=lambda score: float("-inf") if score.test_r2 is None else score.test_r2,
    )
    summary_row = (
        cleaning_stats["raw_rows"],
        cleaning_stats["clean_rows"],
        len(cleaning_stats["categories"]),
        cleaning_stats["min_price"],
        cleaning_stats["max_price"],
        best.train_rows,
        best.test_rows,
        *responses.selectExpr("count_if(errors IS NULL)", "count(errors)").first(),
        best.model,
        best.test_r2,
    )
    return create_local_dataframe(saved_models.spark, [summary_row], _SUMMARY_SCHEMA)
