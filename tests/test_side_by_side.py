"""Tests that independent steps run concurrently."""

from threading import Barrier

import pytest

from pricewright.models import price_models
from pricewright.models.features import TARGET
from pricewright.models.price_models import ModelSettings, PriceModels
from pricewright.models.trees import TreeSettings
from pricewright.plans import scoring
from pricewright.queries import pricing, streams
from pricewright.streaming import pricing as continuous
from tests.compare import assert_same_rows

STUMP = TreeSettings(max_depth=1)


@pytest.fixture
def must_meet(monkeypatch):
    """Patch a module's named functions to share a barrier, so they fail unless run concurrently."""

    def patch(module, *names):
        barrier = Barrier(len(names), timeout=60)

        def wrap_with_barrier(func):
            def wrapper(*args):
                barrier.wait()
                return func(*args)

            return wrapper

        for name in names:
            monkeypatch.setattr(module, name, wrap_with_barrier(getattr(module, name)))

    return patch


def test_linear_fit_and_feature_binning_run_concurrently(spark, must_meet):
    must_meet(price_models, "slice_columns", "fit_linear")
    df = spark.range(9).selectExpr("id row_id", "id actual_price", f"2D * id {TARGET}")
    models = PriceModels.fit(df, ModelSettings(("actual_price",), STUMP, STUMP))
    assert models.predict(df.filter("row_id = 7")).first().pred_linear == pytest.approx(
        14
    )


def assert_all_answered(responses_df, data_dir):
    expected = pricing.validate_requests(responses_df.sparkSession, data_dir)
    actual = responses_df.selectExpr(
        "request_id", "pred_forest IS NOT NULL AS is_valid", "errors"
    )
    assert_same_rows(actual, expected)


def test_batch_scoring_prices_and_rejects_concurrently(
    spark, awkward_dir, small_models, must_meet
):
    must_meet(scoring, "rejected_requests", "priced_requests")
    assert_all_answered(pricing.score_requests(spark, awkward_dir), awkward_dir)


def test_stream_scoring_prices_and_rejects_concurrently(
    spark, awkward_dir, small_models, must_meet
):
    must_meet(continuous, "rejected_requests", "priced_requests")
    assert_all_answered(streams.stream_score_requests(spark, awkward_dir), awkward_dir)
