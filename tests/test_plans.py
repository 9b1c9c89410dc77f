"""Tests for the batch jobs: failure recovery, idempotent reruns and the CLI."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from pricewright import cli
from pricewright.listings.preparation import prepare
from pricewright.listings.store import ListingStore
from pricewright.listings.updates import VERSION_COLUMNS
from pricewright.models.price_models import FOREST_SETTINGS, ModelSettings
from pricewright.models.saved import SavedModels
from pricewright.plans.cleaning import (
    refresh_clean_listings,
    write_clean_listings,
    write_rejections,
)
from pricewright.plans.merging import merge_updates
from pricewright.plans.reporting import write_listing_reports
from pricewright.plans.scoring import score_offers
from pricewright.plans.study import run_study
from pricewright.queries import cleaning_sql, pricing_sql, reports
from pricewright.queries.inputs import DataFolder
from pricewright.sources.versioned import read_output
from tests.compare import assert_same_rows, run_sql
from tests.made_up import write_feed

FAST_MODEL_SETTINGS = ModelSettings(forest=replace(FOREST_SETTINGS, n_trees=8))


@pytest.fixture(scope="module")
def feed_dir(typical_dir, tmp_path_factory):
    directory = tmp_path_factory.mktemp("feeds")
    lines = (
        pq.read_table(f"{typical_dir}/feed_lines.parquet")
        .to_pandas()
        .sort_values("line_no")
    )
    for file_name, file_lines in lines.groupby("file_name")["line_text"]:
        write_feed(directory / file_name, list(file_lines))
    return directory


@pytest.fixture(scope="module")
def study(spark, typical_dir, feed_dir):
    def run(output_dir, requests_dir=typical_dir):
        requests_path = f"{requests_dir}/price_requests.parquet"
        return run_study(
            spark, feed_dir, requests_path, output_dir, settings=FAST_MODEL_SETTINGS
        ).first()

    return run


@pytest.fixture(scope="module")
def unbroken(study, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("study")
    return output_dir, study(output_dir)


def list_commits(directory: Path) -> set[str]:
    return {
        str(path.relative_to(directory))
        for path in directory.glob("**/_commits/*.json")
    }


def test_study_summary_matches_outputs(spark, typical_dir, unbroken):
    output_dir, summary = unbroken
    counts = [
        read_output(spark, output_dir / name).count() for name in ("raw", "clean")
    ]
    assert [summary.raw_rows, summary.clean_rows] == counts
    assert summary.train_rows + summary.test_rows == summary.clean_rows
    valid = run_sql(pricing_sql.VALIDATE_REQUESTS, typical_dir)["is_valid"].to_pylist()
    assert (summary.requests_priced, summary.requests_rejected) == (
        sum(valid),
        valid.count(False),
    )
    scores = read_output(
        spark, output_dir / "reports/train_and_compare_models"
    ).collect()
    assert (summary.best_test_r2, summary.best_model) == max(
        (row.test_r2, row.model) for row in scores
    )
    assert len(list((output_dir / "reports").iterdir())) == 14


def test_interrupted_study_resumes_without_repeating_completed_steps(
    study, unbroken, awkward_dir, tmp_path, failing_commit
):
    for table in ("raw", "clean", "models", "priced_requests"):
        with failing_commit(table):
            study(tmp_path)
    assert study(tmp_path) == unbroken[1]
    assert list_commits(tmp_path) == list_commits(unbroken[0])

    study(tmp_path, requests_dir=awkward_dir)
    rewritten = {
        name.split("/")[0]
        for name in list_commits(tmp_path) - list_commits(unbroken[0])
    }
    assert rewritten == {"priced_requests", "rejected_requests"}


def test_saved_models_load_in_new_session(spark, awkward_dir, unbroken, tmp_path):
    session = spark.newSession()
    saved_models = SavedModels.load(session, unbroken[0] / "models")
    input_df = saved_models.predictions.drop("pred_linear", "pred_tree", "pred_forest")
    assert_same_rows(saved_models.models.predict(input_df), saved_models.predictions)

    predictions_df = score_offers(
        DataFolder(session, awkward_dir).table("listing_updates"),
        saved_models,
        tmp_path,
    )
    unpriceable_df = read_output(session, tmp_path / "unpriceable_offers")
    assert (
        predictions_df.count() + unpriceable_df.where("reason IS NOT NULL").count()
        == 150
    )


def test_reports_are_overwritten_and_match_queries(spark, awkward_dir, tmp_path):
    data = DataFolder(spark, awkward_dir)
    clean_df = write_clean_listings(
        data.listings, data.table("category_rules"), tmp_path
    ).read()
    write_listing_reports(
        data.listings.limit(9), clean_df.limit(5), tmp_path / "reports"
    )
    write_listing_reports(data.listings, clean_df, tmp_path / "reports")
    for report_dir in (tmp_path / "reports").iterdir():
        assert_same_rows(
            read_output(spark, report_dir),
            getattr(reports, report_dir.name)(spark, awkward_dir),
        )


def test_merge_handles_overlapping_batches_and_retries(
    spark, awkward_dir, tmp_path, failing_commit
):
    data = DataFolder(spark, awkward_dir)
    updates_df = data.table("listing_updates")
    merge_updates(data.listings, updates_df.where("update_id % 3 != 0"), tmp_path)
    with failing_commit("listings"):
        merge_updates(data.listings, updates_df.where("update_id % 3 != 1"), tmp_path)

    expected = run_sql(cleaning_sql.MERGE_LISTING_UPDATES, awkward_dir)
    assert_same_rows(
        ListingStore(spark, tmp_path).read().select(*VERSION_COLUMNS), expected
    )
    store = merge_updates(
        data.listings, updates_df.where("update_id % 3 != 1"), tmp_path
    )
    assert_same_rows(store.read().select(*VERSION_COLUMNS), expected)
    assert store.pending_batches() == 0
    null_key_df = updates_df.where("row_id IS NULL").select("update_id").distinct()
    assert_same_rows(store.quarantined().select("update_id"), null_key_df)


def test_small_batch_rewrites_only_affected_files(spark, awkward_dir, tmp_path):
    listings_df = DataFolder(spark, awkward_dir).listings
    store = ListingStore(spark, tmp_path, file_rows=25)
    store.create(listings_df)
    initial_files = set(store.read().inputFiles())
    for update_id in range(4):
        update_df = listings_df.where("row_id = 20000").withColumn(
            "amount_min", lit(str(update_id))
        )
        store.upsert(update_df.selectExpr("*", f"{update_id}L AS update_id"))
        store.compact()

    assert store.read().where("row_id = 20000").first().amount_min == "3"
    assert store.read().count() == listings_df.count()
    assert (
        len(initial_files) > 5
        and len(initial_files - set(store.read().inputFiles())) == 1
    )
    files_on_disk = list(tmp_path.glob("listings/*/*.parquet"))
    assert len(files_on_disk) == len(store.read().inputFiles()) + 1


def test_rejections_preserve_raw_text(spark, awkward_dir, tmp_path):
    listings_df = DataFolder(spark, awkward_dir).listings
    write_rejections(listings_df, tmp_path)
    rejected_df = read_output(spark, tmp_path / "rejections").select(
        listings_df.columns
    )
    sql = f"SELECT * FROM listings SEMI JOIN ({cleaning_sql.LISTING_REJECTIONS}) USING (row_id)"
    assert_same_rows(rejected_df, run_sql(sql, awkward_dir))


def test_refresh_matches_full_recompute_and_is_idempotent(
    spark, awkward_dir, tmp_path, failing_commit
):
    data = DataFolder(spark, awkward_dir)
    rules_df = data.table("category_rules")
    store = ListingStore(spark, tmp_path / "store")
    store.create(data.listings)
    assert refresh_clean_listings(store, rules_df, tmp_path) is None
    store.upsert(data.table("listing_updates"))
    with failing_commit("clean_changes"):
        refresh_clean_listings(store, rules_df, tmp_path)

    for _ in range(2):
        changes_df = refresh_clean_listings(store, rules_df, tmp_path)
        assert_same_rows(
            changes_df, run_sql(cleaning_sql.REFRESH_CLEAN_LISTINGS, awkward_dir)
        )
    assert len(list_commits(tmp_path / "clean")) == 2
    assert_same_rows(
        read_output(spark, tmp_path / "clean"),
        prepare(store.read(), data.classifier).clean,
    )


def test_cli_commands_run_end_to_end(spark, typical_dir, feed_dir, tmp_path, capsys):
    requests, updates = (
        f"{typical_dir}/{name}.parquet"
        for name in ("price_requests", "listing_updates")
    )
    for command in (
        f"load --feeds {feed_dir} --output {tmp_path}",
        f"train --listings {tmp_path}/raw --output {tmp_path} --leak-free",
        f"score --requests {requests} --models {tmp_path}/models --output {tmp_path}",
        f"stream-score --requests {requests} --models {tmp_path}/models --output {tmp_path}/live",
        f"merge --listings {tmp_path}/raw --updates {updates} --store {tmp_path}/store",
        f"refresh --store {tmp_path}/store --output {tmp_path}",
        f"query category_counts --data {typical_dir} --save {tmp_path}/counts",
    ):
        cli.main(command.split())
    assert "Laptops" in capsys.readouterr().out
    assert_same_rows(
        *(
            read_output(spark, output_dir / "priced_requests")
            for output_dir in (tmp_path, tmp_path / "live")
        )
    )
    assert read_output(spark, tmp_path / "clean_changes").count() > 0
    assert read_output(spark, tmp_path / "counts").count() == 15
