"""Test the physical plan properties that determine performance on large tables."""

import re
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame

from pricewright.listings.categories import CategoryMenu
from pricewright.listings.cleaning import TrimBounds, clean_listings
from pricewright.listings.preparation import prepare
from pricewright.models import boosting
from pricewright.models.evaluation import errors_by_novelty
from pricewright.models.price_models import PriceModels
from pricewright.models.saved import SavedModels
from pricewright.models.trees import TreeEnsemble
from pricewright.operators.keywords import KeywordClassifier
from pricewright.plans import promotion
from pricewright.plans.cleaning import read_prepared, write_clean_listings
from pricewright.queries import cleaning, models, pricing, reports
from pricewright.queries.inputs import DataFolder
from pricewright.reports import overview
from pricewright.streaming import pricing as monitors


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


class PlanCaptured(Exception):
    """Raised to abort a job early, carrying the plan of the intercepted input DataFrame."""


@pytest.fixture
def plan_given_to(monkeypatch, plan_of):
    def capture_input_plan(target, attr_name, job, *job_args):
        def intercept(*args):
            raise PlanCaptured(
                plan_of(next(arg for arg in args if isinstance(arg, DataFrame)))
            )

        monkeypatch.setattr(target, attr_name, intercept)
        with pytest.raises(PlanCaptured) as exc_info:
            job(*job_args)
        return str(exc_info.value)

    return capture_input_plan


def reads_staged_columns(plan):
    return "Scan parquet" in plan and "ExistingRDD" not in plan and "RLIKE" not in plan


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_clean_table_plan_has_no_shuffles_or_python_udfs(spark, typical_dir, plan_of):
    data = DataFolder(spark, typical_dir)
    plan = plan_of(prepare(data.listings, data.classifier).clean)
    assert count_shuffles(plan) == 0
    assert "BroadcastHashJoin" in plan and "Python" not in plan


def test_cleaning_reads_two_columns_and_parses_each_once(spark, typical_dir, plan_of):
    prices = clean_listings(DataFolder(spark, typical_dir).listings).select(
        "price_disc_ratio"
    )
    plan = plan_of(prices.filter("discount_percentage > 0"))
    assert "ReadSchema: struct<amount_max:string,amount_min:string>" in plan
    assert plan.count("RLIKE") == 2


def test_text_is_lowercased_once_even_when_filtered(spark, typical_dir, plan_of):
    phones = cleaning.classify_listings(spark, typical_dir).filter(
        "category = 'Phones'"
    )
    assert plan_of(phones).count("lower(") == 1


def price_outliers(spark, data_dir):
    return overview.category_price_outliers(DataFolder(spark, data_dir).clean())


@pytest.mark.parametrize(
    "query", [cleaning.price_percent_rank, price_outliers, reports.keyword_rule_audit]
)
def test_queries_use_only_equi_joins(spark, awkward_dir, either_plan, plan_of, query):
    plan = plan_of(query(spark, awkward_dir))
    assert "Join" in plan and "NestedLoop" not in plan and "Cartesian" not in plan


def test_price_pairs_are_grouped_once_for_all_models(spark, plan_of):
    predictions = spark.range(12).selectExpr(
        "id % 8 AS actual_price",
        "5D AS discounted_price",
        "id > 5 AS is_test",
        "2D AS pred_linear",
        "7D AS pred_tree",
        "4D AS pred_forest",
    )
    errors = errors_by_novelty(predictions)
    plan = plan_of(errors)
    assert plan.rindex("+- Generate") < plan.rindex("+- HashAggregate")
    assert sorted(map(tuple, errors.collect())) == [
        (model, seen, n, error, error)
        for model, error in (("forest", 1), ("linear", 3), ("tree", 2))
        for seen, n in ((False, 2), (True, 4))
    ]


def test_product_holdout_trains_on_staged_columns(spark, awkward_dir, plan_given_to):
    plan = plan_given_to(
        PriceModels, "fit", models.product_holdout_models, spark, awkward_dir
    )
    assert reads_staged_columns(plan)


@pytest.fixture
def offers_and_screening(spark, awkward_dir):
    """Return offers and a SavedModels stub with only the attributes needed to validate them."""
    data = DataFolder(spark, awkward_dir)
    bounds = TrimBounds(1, 900)
    menu = CategoryMenu(("TV",))
    saved_models = SimpleNamespace(
        spark=spark, bounds=bounds, classifier=data.classifier, menu=menu
    )
    return data.table("listing_updates"), saved_models


def test_promotion_offers_are_selected_and_validated_once(
    offers_and_screening, plan_given_to
):
    offers, saved_models = offers_and_screening
    plan = plan_given_to(
        promotion,
        "predict_offers",
        promotion._compare_models,
        offers,
        saved_models,
        saved_models,
    )
    assert "listing_updates" not in plan and "RLIKE" not in plan


def test_publish_menu_deduplicates_text_before_classifying(
    spark, awkward_dir, plan_given_to
):
    query = pricing.publish_category_menu
    plan = plan_given_to(KeywordClassifier, "classify", query, spark, awkward_dir)
    assert "Keys [1]: [categories#" in plan


def test_streaming_offers_are_validated_once(
    offers_and_screening, plan_given_to, tmp_path
):
    offers, saved_models = offers_and_screening
    job = monitors.ModelErrorMonitor(saved_models, str(tmp_path))
    assert reads_staged_columns(
        plan_given_to(monitors, "predict_offers", job.handle, offers, 0)
    )


def test_leakage_free_models_train_on_staged_columns(spark, awkward_dir, plan_given_to):
    plan = plan_given_to(
        PriceModels, "fit", models.leakage_free_models, spark, awkward_dir
    )
    assert reads_staged_columns(plan)


@pytest.fixture
def loads(monkeypatch):
    monkeypatch.setattr(TreeEnsemble, "load", Mock(wraps=TreeEnsemble.load))
    return TreeEnsemble.load


def test_feature_importance_loads_only_the_forest(
    spark, awkward_dir, small_models, loads
):
    ranked = models.forest_feature_importance(spark, awkward_dir).collect()
    assert sum(row.importance for row in ranked) == pytest.approx(1)
    loads.assert_called_once_with(spark, small_models.forest_path)


def test_interval_requests_are_validated_once(
    spark, awkward_dir, small_models, plan_given_to
):
    query = pricing.request_price_intervals
    plan = plan_given_to(TreeEnsemble, "predict_table", query, spark, awkward_dir)
    assert "RLIKE" not in plan and count_shuffles(plan) == 0


def test_model_reports_load_only_the_forest(spark, awkward_dir, small_models, loads):
    assert models.write_model_reports(spark, awkward_dir).count() == 6
    loads.assert_called_once_with(spark, small_models.forest_path)


def test_written_responses_are_read_back_without_a_copy(
    spark, awkward_dir, small_models
):
    files = pricing.write_request_answers(spark, awkward_dir).inputFiles()
    assert files and all("/priced_requests/" in path for path in files)


def test_training_reads_persisted_clean_table_directly(
    spark, awkward_dir, plan_given_to, tmp_path
):
    data = DataFolder(spark, awkward_dir)
    listings = data.listings
    rules = data.classifier.rules
    clean_table = write_clean_listings(listings, rules, str(tmp_path))
    train_args = read_prepared(clean_table, listings), rules, str(tmp_path / "models")
    assert clean_table.current().path in plan_given_to(
        PriceModels, "fit", SavedModels.train, *train_args
    )


def test_boosting_reads_staged_columns(spark, awkward_dir, plan_given_to):
    query = models.boosted_price_model
    plan = plan_given_to(boosting, "fit_boosted_trees", query, spark, awkward_dir)
    assert reads_staged_columns(plan)
