"""Test features, models and model reports against pandas reference calculations."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import lit

from pricewright.models import boosting, description, trees
from pricewright.models.features import FEATURES, TARGET
from pricewright.models.linear import Scaler
from pricewright.models.price_models import MODEL_NAMES
from pricewright.models.trees import TreeEnsemble
from pricewright.queries import cleaning_sql, models, pricing, pricing_sql, streams_sql
from pricewright.queries.inputs import DataFolder
from pricewright.queries.inputs_sql import LISTING_CTES
from pricewright.sources.versioned import VersionedFolder, read_output
from tests import made_up
from tests.compare import (
    to_spark_df,
    assert_same_rows,
    reference_huber_slope,
    run_sql,
    to_pandas,
)


@pytest.fixture(scope="module", params=["typical_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    """Return every model row with its features, category, train/test flag and predictions."""
    features = to_pandas(models.assemble_features(spark, data_dir), "row_id")
    predictions = to_pandas(models.predict_listings(spark, data_dir), "row_id")
    shared_cols = [TARGET, "rating", "rating_count"]
    pd.testing.assert_frame_equal(features[shared_cols], predictions[shared_cols])
    categories = (
        run_sql(cleaning_sql.CLASSIFY_LISTINGS, data_dir)
        .to_pandas()
        .set_index("row_id")
    )
    return features.join(predictions.drop(columns=shared_cols)).join(
        categories["category"]
    )


@pytest.fixture(scope="module")
def typical_split(spark, typical_dir):
    return DataFolder(spark, typical_dir).split_rows()


@pytest.fixture
def work_folder(monkeypatch, tmp_path):
    """Redirect model query output to a temporary directory and return its path."""
    monkeypatch.setattr(models, "new_work_folder", lambda *_: str(tmp_path / "work"))
    return tmp_path / "work"


@pytest.fixture(scope="module")
def tree_prices(spark, data_dir):
    """Return a function that scores precomputed features with the saved tree and forest."""
    saved_models = DataFolder(spark, data_dir).saved_models().models
    return lambda features: to_pandas(
        saved_models.predict(to_spark_df(spark, features[list(FEATURES)])).select(
            "pred_tree", "pred_forest"
        )
    )


def predict_least_squares(train, features, input_pdf):
    def build_design_matrix(pdf):
        train_features = train[list(features)]
        scaled = (pdf[list(features)] - train_features.mean()) / train_features.std()
        return np.column_stack([np.ones(len(pdf)), scaled])

    return (
        build_design_matrix(input_pdf)
        @ np.linalg.lstsq(build_design_matrix(train), train[TARGET], rcond=None)[0]
    )


def r2(actual, predicted):
    return 100 * (1 - np.mean((actual - predicted) ** 2) / np.var(actual))


def compute_error_metrics(actual, predicted):
    abs_errors = np.abs(actual - predicted)
    return [
        abs_errors.mean(),
        np.sqrt(np.mean(abs_errors**2)),
        100 * np.mean(abs_errors / np.maximum(np.abs(actual), 2**-52)),
    ]


def test_split_holds_out_20_percent(spark, data_dir, rows):
    split = to_pandas(models.split_train_test(spark, data_dir), "row_id")
    pd.testing.assert_frame_equal(split, rows[[TARGET, "is_test"]])
    assert split["is_test"].sum() == math.ceil(len(split) / 5)


def test_category_encoding_matches_menu_index(data_dir, rows):
    menu = (
        run_sql(cleaning_sql.CATEGORY_OPTIONS, data_dir)
        .to_pandas()
        .set_index("category")
    )
    assert (
        rows["category_encoded"] == rows["category"].map(menu["category_encoded"])
    ).all()
    assert rows.notna().all().all()


def test_scaler_is_fitted_on_training_rows_only(spark, data_dir, rows, work_folder):
    scaled = to_pandas(models.standardize_features(spark, data_dir), "row_id")
    train = rows.loc[~rows["is_test"], list(FEATURES)]
    expected = (rows[list(FEATURES)] - train.mean()) / train.std(ddof=0)
    np.testing.assert_allclose(scaled.filter(regex="^z_"), expected, atol=1e-9)

    loaded_scaler = Scaler(
        **VersionedFolder(spark, work_folder).current().notes["scaler"]
    )
    rescaled = to_pandas(loaded_scaler.transform(to_spark_df(spark, rows)))
    np.testing.assert_allclose(rescaled.filter(regex="^z_"), expected, atol=1e-9)


def test_linear_model_matches_least_squares(spark, data_dir, rows):
    expected = predict_least_squares(rows[~rows["is_test"]], FEATURES, rows)
    np.testing.assert_allclose(rows["pred_linear"], expected, rtol=1e-5, atol=1e-3)

    terms = to_pandas(models.fit_linear_model(spark, data_dir), "term")
    weights = terms.loc[list(FEATURES)]
    scaled = (rows[list(FEATURES)] - weights["train_mean"]) / weights["train_scale"]
    reconstructed = (
        terms.loc["intercept", "coefficient"] + scaled @ weights["coefficient"]
    )
    np.testing.assert_allclose(reconstructed, expected, rtol=1e-5, atol=1e-3)


def test_standalone_tree_matches_saved_tree(spark, data_dir, rows):
    predictions = to_pandas(models.fit_tree_model(spark, data_dir), "row_id")
    leaves = predictions[~predictions["is_test"]].groupby("leaf_id")[TARGET]
    np.testing.assert_allclose(
        predictions["prediction"], predictions["leaf_id"].map(leaves.mean())
    )
    assert predictions["prediction"].equals(rows["pred_tree"])
    assert leaves.size().min() >= 2 and leaves.ngroups <= 4096


def test_standalone_forest_matches_saved_forest(spark, data_dir, rows):
    summary = models.fit_forest_model(spark, data_dir).first()
    train = rows[~rows["is_test"]]
    test = rows[rows["is_test"]]
    assert (summary.n_trees, summary.train_rows) == (100, len(train))
    assert 5 < summary.max_depth <= 30 and 100 < summary.total_leaves <= 50 * len(train)
    assert summary.test_r2 == pytest.approx(
        r2(test[TARGET], test["pred_forest"]), rel=1e-12
    )
    assert rows["pred_forest"].between(train[TARGET].min(), train[TARGET].max()).all()


def test_comparison_metrics_match_predictions(spark, data_dir, rows):
    comparison = to_pandas(models.train_and_compare_models(spark, data_dir), "model")
    train = rows[~rows["is_test"]]
    test = rows[rows["is_test"]]
    for name in MODEL_NAMES:
        splits = [(split[TARGET], split[f"pred_{name}"]) for split in (train, test)]
        expected = [
            len(train),
            len(test),
            r2(*splits[0]),
            r2(*splits[1]),
            *compute_error_metrics(*splits[1]),
        ]
        assert comparison.loc[name].tolist() == pytest.approx(expected)


def test_errors_by_category(spark, data_dir, rows):
    result = to_pandas(
        models.model_errors_by_category(spark, data_dir), ["model", "category"]
    )
    assert len(result) == 3 * rows["category"].nunique()
    for (name, category), metrics in result.iterrows():
        category_rows = rows[rows["category"] == category]
        test = category_rows[category_rows["is_test"]]
        actual = test[TARGET]
        predicted = test[f"pred_{name}"]
        expected = [
            len(category_rows),
            len(actual),
            (actual - predicted).mean(),
            *compute_error_metrics(actual, predicted),
        ]
        assert metrics.tolist() == pytest.approx(expected, nan_ok=True)


def test_errors_by_novelty(spark, data_dir, rows):
    result = to_pandas(
        models.model_errors_by_novelty(spark, data_dir), ["model", "seen_in_training"]
    )
    seen = ~rows.groupby(["actual_price", TARGET])["is_test"].transform("all")
    assert len(result) == 6
    for (name, was_seen), metrics in result.iterrows():
        test = rows[rows["is_test"] & (seen == was_seen)]
        mae, rmse, _ = compute_error_metrics(test[TARGET], test[f"pred_{name}"])
        assert metrics.tolist() == pytest.approx([len(test), mae, rmse])


def test_price_ratio_minimizes_huber_loss(spark, data_dir):
    result = to_pandas(models.robust_price_ratio(spark, data_dir), "category")
    clean = run_sql(f"WITH {LISTING_CTES} SELECT * FROM clean", data_dir).to_pandas()
    assert len(result) == clean["category"].nunique()
    for category, category_rows in clean.groupby("category"):
        x = category_rows["actual_price"].to_numpy()
        y = category_rows[TARGET].to_numpy()
        ratio = reference_huber_slope(x, y)
        expected = [len(x), ratio, np.abs(y - ratio * x).mean()]
        assert result.loc[category].tolist() == pytest.approx(expected, rel=1e-8)


def test_residual_charts_count_every_test_row(spark, data_dir, rows):
    test = rows[rows["is_test"]]
    bins = to_pandas(models.residual_histogram(spark, data_dir), "bin")
    assert (
        bins["n_listings"].tolist()
        == np.histogram(test["forest_residual"], 50)[0].tolist()
    )
    cells = to_pandas(
        models.residual_grid(spark, data_dir), ["prediction_bin", "residual_bin"]
    )
    expected, *_ = np.histogram2d(
        test["pred_forest"], test[TARGET] - test["pred_forest"], 20
    )
    assert cells["n_listings"].tolist() == expected.ravel().tolist()


def test_actual_vs_predicted_grid_uses_shared_axis_range(spark, data_dir, rows):
    test = rows[rows["is_test"]]
    grids = to_pandas(
        models.actual_vs_predicted_grid(spark, data_dir),
        ["model", "actual_bin", "predicted_bin"],
    )
    for name in MODEL_NAMES:
        prices = test[[TARGET, f"pred_{name}"]].to_numpy().T
        expected, *_ = np.histogram2d(*prices, 20, [[prices.min(), prices.max()]] * 2)
        assert grids.loc[name, "n_listings"].tolist() == expected.ravel().tolist()
        summary = [prices.min(), prices.max(), r2(*prices)]
        assert grids.loc[name].iloc[0, 1:].tolist() == pytest.approx(summary)


def test_sample_contains_distinct_test_rows(spark, data_dir, rows):
    sample = to_pandas(models.sample_test_predictions(spark, data_dir), "row_id")
    assert sorted(sample["sample_index"]) == list(
        range(min(200, rows["is_test"].sum()))
    )
    assert rows.loc[sample.index, "is_test"].all()
    assert sample["pred_forest"].equals(rows.loc[sample.index, "pred_forest"])


def test_model_reports_are_written(spark, data_dir, rows):
    written = to_pandas(models.write_model_reports(spark, data_dir), "report")
    n_test = rows["is_test"].sum()
    assert written["report_rows"].to_dict() == {
        "train_and_compare_models": 3,
        "sample_test_predictions": min(200, n_test),
        "forest_feature_importance": 7,
        "residual_grid": 400,
        "residual_histogram": 50,
        "actual_vs_predicted_grid": 1200,
    }
    assert (written["test_rows"] == n_test).all()


def test_ablation_refits_without_each_feature(spark, data_dir, rows):
    result = to_pandas(models.linear_feature_ablation(spark, data_dir), "dropped")
    assert len(result) == 7
    for dropped, metrics in result.iterrows():
        excluded = (
            {"log_actual_price", "price_disc_ratio"}
            if dropped == "engineered"
            else {dropped}
        )
        predicted = predict_least_squares(
            rows, sorted(set(FEATURES) - {"rating", "rating_count"} - excluded), rows
        )
        expected = [
            len(rows),
            r2(rows[TARGET], predicted),
            compute_error_metrics(rows[TARGET], predicted)[1],
        ]
        assert metrics.tolist() == pytest.approx(expected)


def test_requests_get_non_negative_predictions_or_validation_errors(
    spark, data_dir, rows, tree_prices
):
    responses = to_pandas(pricing.score_requests(spark, data_dir), "request_id")
    validation = (
        run_sql(pricing_sql.VALIDATE_REQUESTS, data_dir)
        .to_pandas()
        .set_index("request_id")
    )
    valid = (
        run_sql(pricing_sql.REQUEST_FEATURES, data_dir)
        .to_pandas()
        .set_index("request_id")
    )
    assert responses["errors"].equals(validation["errors"].sort_index())
    assert responses.drop(index=valid.index, columns="errors").isna().all().all()

    scored = responses.loc[valid.index]
    pd.testing.assert_frame_equal(
        scored[["category", "formula_price"]], valid[["category", "formula_price"]]
    )
    expected_linear = predict_least_squares(rows[~rows["is_test"]], FEATURES, valid)
    np.testing.assert_allclose(
        scored["pred_linear"], np.maximum(expected_linear, 0), rtol=1e-4, atol=1e-3
    )
    np.testing.assert_allclose(
        scored[["pred_tree", "pred_forest"]], tree_prices(valid).clip(0)
    )

    written = to_pandas(pricing.write_request_answers(spark, data_dir), "request_id")
    inputs = valid[
        ["category", "actual_price", "discount_percentage", "rating", "rating_count"]
    ]
    expected = inputs.join(scored.drop(columns=["errors", "category"])).sort_index()
    pd.testing.assert_frame_equal(written, expected)


def test_feature_contributions_sum_to_forest_prediction(spark, data_dir, tree_prices):
    result = to_pandas(
        pricing.explain_request_prices(spark, data_dir), ["request_id", "feature"]
    )
    valid = (
        run_sql(pricing_sql.REQUEST_FEATURES, data_dir)
        .to_pandas()
        .sort_values("request_id")
    )
    values = result["feature_value"].unstack()[list(FEATURES)]
    np.testing.assert_allclose(values, valid[list(FEATURES)])

    (base_price,) = result["base_price"].unique()
    reconstructed = (base_price + result["contribution"].unstack().sum(axis=1)).clip(0)
    np.testing.assert_allclose(
        reconstructed, tree_prices(valid)["pred_forest"].clip(0), atol=1e-6
    )
    np.testing.assert_allclose(
        reconstructed, result["pred_forest"].unstack()["rating"], atol=1e-6
    )
    assert "price" in result["contribution"].abs().groupby("feature").mean().idxmax()


def test_prediction_intervals_use_category_test_residuals(spark, data_dir, rows):
    result = to_pandas(pricing.request_price_intervals(spark, data_dir), "request_id")
    responses = to_pandas(
        pricing.score_requests(spark, data_dir).where("errors IS NULL"), "request_id"
    )
    abs_residuals = rows.loc[rows["is_test"], "forest_residual"].abs()
    margins = responses["category"].map(
        abs_residuals.groupby(rows["category"]).quantile(0.9)
    )
    margins = margins.fillna(abs_residuals.quantile(0.9))
    np.testing.assert_allclose(result["margin"], margins)
    np.testing.assert_allclose(
        result["low_price"], (responses["pred_forest"] - margins).clip(lower=0)
    )
    np.testing.assert_allclose(result["high_price"], responses["pred_forest"] + margins)


def test_new_offers_are_ranked_against_training_listings(
    spark, data_dir, rows, tree_prices
):
    result = to_pandas(pricing.predict_new_listings(spark, data_dir), "update_id")
    menu = run_sql(cleaning_sql.CATEGORY_OPTIONS, data_dir).to_pandas()
    offers = (
        run_sql(streams_sql.STREAM_CLEAN_LISTINGS, data_dir).to_pandas().merge(menu)
    )
    offers = offers.query("actual_price > -1").set_index("update_id").sort_index()
    assert result.index.equals(offers.index)

    reference_prices = np.sort(
        run_sql(cleaning_sql.PARSE_PRICES, data_dir)["actual_price"].drop_null()
    )
    n_below, n_at_or_below = (
        reference_prices.searchsorted(offers["actual_price"], side)
        for side in ("left", "right")
    )
    np.testing.assert_allclose(
        result["price_rank"],
        np.minimum(1, (n_below + n_at_or_below + 1) / 2 / len(reference_prices)),
    )
    offers = offers.join(result[["rating", "rating_count"]])
    expected_linear = predict_least_squares(rows[~rows["is_test"]], FEATURES, offers)
    np.testing.assert_allclose(
        result["pred_linear"], expected_linear, rtol=1e-4, atol=1e-3
    )
    np.testing.assert_allclose(
        result[["pred_tree", "pred_forest"]], tree_prices(offers)
    )


@pytest.mark.parametrize(
    "query",
    [
        pricing.score_requests,
        pricing.predict_new_listings,
        models.permutation_importance,
    ],
)
def test_scoring_is_unchanged_under_tight_limits(spark, awkward_dir, request, query):
    expected = query(spark, awkward_dir).toArrow()
    request.getfixturevalue("tight_limits")
    assert_same_rows(query(spark, awkward_dir), expected)


@pytest.mark.parametrize(
    "query",
    [
        pricing.score_requests,
        pricing.predict_new_listings,
        models.permutation_importance,
    ],
)
def test_per_cell_scoring_matches_per_row_scoring(
    spark, awkward_dir, monkeypatch, query
):
    per_row_result = query(spark, awkward_dir).toArrow()
    monkeypatch.setattr(trees, "_FEW_ROWS", 0)
    assert_same_rows(query(spark, awkward_dir), per_row_result)


def test_trees_are_accurate_on_typical_listings(spark, typical_dir):
    comparison = to_pandas(
        DataFolder(spark, typical_dir).saved_models().comparison, "model"
    )
    assert comparison.loc[["tree", "forest"], "test_r2"].min() > 99.5

    leakage_free = to_pandas(models.leakage_free_models(spark, typical_dir), "model")
    assert (leakage_free["test_r2"] > 75).all()
    assert (leakage_free["train_r2"] < comparison["train_r2"]).all()


def test_price_features_dominate_importances(spark, typical_dir):
    ranked = to_pandas(
        models.forest_feature_importance(spark, typical_dir), "sort_position"
    )
    importance = ranked.set_index("feature")["importance"]
    assert importance.is_monotonic_increasing and importance.sum() == pytest.approx(1)
    assert importance.filter(like="price").sum() > 0.9 and importance["rating"] < 0.01

    permutation = to_pandas(
        models.permutation_importance(spark, typical_dir), ["model", "feature"]
    )
    comparison = to_pandas(
        DataFolder(spark, typical_dir).saved_models().comparison, "model"
    )
    for name in MODEL_NAMES:
        np.testing.assert_allclose(
            permutation.loc[name, "base_rmse"], comparison.loc[name, "rmse"]
        )
        increase = permutation.loc[name, "rmse_increase"]
        assert (
            "price" in increase.idxmax()
            and abs(increase["rating"]) < 0.01 * increase.max()
        )
    assert (permutation["test_rows"] == comparison["test_rows"].iloc[0]).all()


def test_cross_validation_confirms_model_ranking(spark, typical_dir, typical_split):
    folds = to_pandas(
        models.cross_validate_models(spark, typical_dir), ["model", "fold"]
    )
    fold_sizes = [len(fold) for fold in np.array_split(range(typical_split.count()), 5)]
    assert folds["test_rows"].tolist() == fold_sizes * 3
    assert (folds["train_rows"] + folds["test_rows"] == sum(fold_sizes)).all()
    assert folds.loc[["tree", "forest"], "r2"].min() > max(
        99, folds.loc["linear", "r2"].max()
    )


def test_tuning_saves_the_best_candidate(
    spark, typical_dir, typical_split, work_folder
):
    candidates = to_pandas(models.tune_forest(spark, typical_dir))
    (best,) = candidates[candidates["is_best"]].itertuples()
    assert len(candidates) == 6 and candidates["test_rmse"].count() == 1
    assert best.validation_rmse == candidates["validation_rmse"].min()
    assert best.validation_rows == math.ceil(
        typical_split.where("NOT is_test").count() / 5
    )

    version = VersionedFolder(spark, work_folder).current()
    best_model = TreeEnsemble.load(spark, f"{version.path}/forest")
    predictions = to_pandas(
        best_model.predict(typical_split.where("is_test"), "prediction")
    )
    assert version.notes["settings"]["max_depth"] == best.max_depth
    assert compute_error_metrics(predictions[TARGET], predictions["prediction"])[
        1
    ] == pytest.approx(best.test_rmse)


def test_boosting_reduces_training_error_each_round(
    spark, typical_dir, typical_split, work_folder
):
    curve = to_pandas(models.boosted_price_model(spark, typical_dir), "round_no")
    saved_model = PipelineModel.load(VersionedFolder(spark, work_folder).current().path)
    predictions = to_pandas(
        saved_model.transform(typical_split).select("is_test", TARGET, "prediction")
    )
    train = predictions[~predictions["is_test"]]
    test = predictions[predictions["is_test"]]

    assert curve.index.tolist() == list(range(51))
    assert curve["train_rmse"].is_monotonic_decreasing
    assert curve.loc[0, "train_rmse"] == pytest.approx(train[TARGET].std(ddof=0))
    assert (
        95
        < curve.loc[50, "test_r2"]
        == pytest.approx(r2(test[TARGET], test["prediction"]))
    )


def test_boosting_is_independent_of_partitioning(spark, awkward_dir, tmp_path):
    split_df = DataFolder(spark, awkward_dir).split_rows()
    baseline_curve, *other_curves = (
        boosting.fit_boosted_trees(
            split_df.repartition(n_partitions), str(tmp_path), n_trees=4
        )
        for n_partitions in (1, 3, 7)
    )
    for curve in other_curves:
        assert_same_rows(curve, baseline_curve)


def test_grouped_split_holds_out_20_percent_of_products(
    spark, data_dir, rows, work_folder
):
    result = to_pandas(models.product_holdout_models(spark, data_dir), "row_id")
    titles = run_sql("SELECT row_id, item_name FROM listings", data_dir).to_pandas()
    products = titles.set_index("row_id")["item_name"][rows.index].str.strip()
    assert result["product"].fillna("").equals(products.fillna(""))

    test_flags = result.groupby(
        result["product"].fillna(result.index.to_series()), sort=False
    )["is_test"]
    assert (test_flags.nunique() == 1).all() and test_flags.all().sum() == math.ceil(
        test_flags.ngroups / 5
    )
    expected_linear = predict_least_squares(rows[~result["is_test"]], FEATURES, rows)
    np.testing.assert_allclose(
        result["pred_linear"], expected_linear, rtol=1e-5, atol=1e-3
    )
    test = result[result["is_test"]]
    written = to_pandas(read_output(spark, work_folder), "model")
    assert written.loc["forest", "test_r2"] == pytest.approx(
        r2(test[TARGET], test["pred_forest"])
    )
    assert len(rows) < 5000 or written.loc[["tree", "forest"], "test_r2"].min() > 99


def test_description_model_predicts_from_text_only(
    spark, typical_dir, typical_split, work_folder
):
    result = to_pandas(models.description_price_model(spark, typical_dir), "row_id")
    assert result["is_test"].equals(to_pandas(typical_split, "row_id")["is_test"])
    test = result[result["is_test"]]
    model_path = VersionedFolder(spark, work_folder).current().path
    accuracy = spark.read.parquet(f"{model_path}/accuracy").first()
    assert 80 < accuracy.test_r2 == pytest.approx(r2(test[TARGET], test["prediction"]))

    listings = DataFolder(spark, typical_dir).listings
    text_df = listings.select("row_id", *description.DESCRIPTION_COLUMNS)
    rescored = to_pandas(
        PipelineModel.load(f"{model_path}/pipeline").transform(text_df), "row_id"
    )
    assert rescored["prediction"][result.index].equals(result["prediction"])
    assert rescored["prediction"].between(0, 1e5).all()


def test_known_tokens_affect_predictions_for_unseen_titles(spark):
    def make_items_df(titles):
        defaults = dict.fromkeys(description.DESCRIPTION_COLUMNS, "")
        pdf = pd.DataFrame(
            {**defaults, "item_name": titles, "row_id": range(len(titles))}
        )
        return to_spark_df(
            spark, pdf.assign(**{TARGET: [900.0, 10.0] * (len(titles) // 2)})
        )

    model = description.fit_description_model(
        make_items_df(["big laptop", "red cable"] * 20)
    )
    input_df = make_items_df(
        ["new laptop", "\u3000NEW Laptop ", None, " ", "new cable", "big laptop"]
    )
    laptop, unnormalized_laptop, null, blank, cable, seen_laptop = to_pandas(
        model.transform(input_df)
    )["prediction"]
    assert seen_laptop > laptop == unnormalized_laptop > null == blank > cable


def test_each_description_is_read_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    items_df = spark.range(40).selectExpr(
        "id row_id", "id % 5 = 0 is_test", f"double(id) {TARGET}"
    )
    items_df = items_df.withColumns(
        dict.fromkeys(description.DESCRIPTION_COLUMNS, lit("red cable"))
    )
    result = description.train_description_model(
        items_df.mapInArrow(count_rows, items_df.schema), tmp_path
    )
    assert result.count() == rows_read.value == 40


def test_constant_prices_are_fitted_perfectly(spark, tmp_path):
    listings = [made_up.make_listing(row_id, "0.3", "0.1") for row_id in range(23)]
    input_dir = made_up.write_folder(tmp_path, listings=listings)
    for metrics in models.train_and_compare_models(spark, input_dir).collect():
        assert metrics[1:] == (18, 5, 100, 100, 0, 0, 0)
    assert (
        to_pandas(models.forest_feature_importance(spark, input_dir))["importance"]
        .eq(0)
        .all()
    )
    assert (
        to_pandas(models.permutation_importance(spark, input_dir))["rmse_increase"]
        .eq(0)
        .all()
    )


def test_models_without_training_rows_predict_null(spark, unpriced_dir):
    for metrics in models.train_and_compare_models(spark, unpriced_dir).collect():
        assert metrics[1:] == (0, 0, None, None, None, None, None)
    responses = to_pandas(pricing.score_requests(spark, unpriced_dir))
    assert len(responses) == 200 and responses["pred_forest"].isna().all()
