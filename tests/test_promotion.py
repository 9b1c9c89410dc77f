"""Tests for model retraining and promotion, using synthetic offers with increasing discounts."""

from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest

from pricewright.models.features import TARGET
from pricewright.models.price_models import FOREST_SETTINGS, MODEL_NAMES, ModelSettings
from pricewright.models.saved import SavedModels
from pricewright.plans.promotion import load_active_models, retrain_and_promote
from pricewright.plans.scoring import score_offers
from pricewright.queries.inputs import DataFolder
from tests import made_up
from tests.compare import to_pandas

SMALL_FOREST = replace(FOREST_SETTINGS, n_trees=3, max_depth=4)


def make_offer(row_id, price_ratio, day_offset):
    seen_at = None if day_offset is None else made_up.START + timedelta(day_offset)
    price = 100 + row_id * 7 % 50
    return made_up.make_listing(
        row_id, str(price), str(price_ratio * price), seen_at=seen_at
    )


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    """Build data with 201 new listings. The latest 20% are ids 100-139 and, by tie-break, 141."""
    listings = [
        make_offer(row_id, 0.1 if row_id < 3 else 1.0, 0) for row_id in range(60)
    ]
    days = {**dict.fromkeys(range(100, 140), 9), 140: 8, 141: 8, 300: None}
    offers = [
        make_offer(row_id, 0.5, days.get(row_id, 5)) for row_id in [5, *range(100, 301)]
    ]
    updates = [{"update_id": row["row_id"], **row} for row in offers]
    data_dir = tmp_path_factory.mktemp("drift")
    made_up.write_folder(data_dir, listings=listings, listing_updates=updates)
    return DataFolder(spark, str(data_dir))


@pytest.fixture(scope="module")
def current(data):
    settings = ModelSettings(("actual_price",), SMALL_FOREST, SMALL_FOREST)
    return SavedModels.train(
        data.prepared(), data.classifier.rules, f"{data.path}/saved", settings
    )


def test_better_models_are_promoted_once(
    spark, data, current, tmp_path, failing_commit
):
    def run_promotion():
        return retrain_and_promote(
            current, data.merged(), data.classifier.rules, tmp_path, "same"
        )

    with failing_commit("decisions"):
        run_promotion()
    actual = to_pandas(run_promotion(), "model")
    assert to_pandas(run_promotion(), "model").equals(actual)
    assert len(list(tmp_path.glob("*/_commits/*.json"))) == 2

    promoted = load_active_models(spark, tmp_path)
    holdout_ids = [*range(100, 140), 141]
    assert actual["promoted"].all() and promoted.version != current.version
    assert (actual["held_out_rows"] == 41).all()
    assert not set(to_pandas(promoted.predictions)["row_id"]) & set(holdout_ids)

    updates_df = data.table("listing_updates")
    old, new = (
        to_pandas(score_offers(updates_df, saved_models, tmp_path / "scored"), "row_id")
        for saved_models in (current, promoted)
    )
    eval_ids = old.index.intersection(new.index).intersection(holdout_ids)
    for name in MODEL_NAMES:
        errors = [
            (scored[TARGET] - scored[f"pred_{name}"])[eval_ids] for scored in (old, new)
        ]
        expected = [len(eval_ids), *(np.sqrt(np.mean(error**2)) for error in errors)]
        assert actual.loc[
            name, "trial_rows":"candidate_rmse"
        ].tolist() == pytest.approx(expected)


def test_current_models_stay_active_without_holdout_rows(
    spark, data, current, tmp_path
):
    existing_df = data.merged().where("NOT is_new")
    decision_df = retrain_and_promote(
        current, existing_df, data.classifier.rules, tmp_path
    )
    assert {row[2:] for row in decision_df.collect()} == {(0, 0, None, None, False)}
    assert load_active_models(spark, tmp_path).version == current.version
