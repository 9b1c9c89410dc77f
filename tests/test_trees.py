"""Tests for tree models: split thresholds, determinism, persistence and feature contributions."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from pricewright.models.contributions import with_contributions
from pricewright.models.features import FEATURE_BINS, TARGET
from pricewright.models.layout import repartition_deterministically
from pricewright.models.price_models import ModelSettings
from pricewright.models.selection import out_of_fold_predictions
from pricewright.models.thresholds import slice_columns
from pricewright.models.trees import TreeEnsemble, TreeSettings
from tests.compare import to_spark_df, to_pandas

FEATURES = ("actual_price", "discount_percentage", "rating")
FOREST = TreeSettings(n_trees=30, max_depth=7, feature_share=0.7, resample=True)


@pytest.fixture(scope="module")
def examples():
    rng = np.random.default_rng(3)
    values = rng.uniform(0, 100, 700), 15.0 * rng.integers(0, 4, 700), rng.random(700)
    price = values[0] - values[1] + rng.normal(size=700)
    return pd.DataFrame(
        {"row_id": np.arange(700), **dict(zip(FEATURES, values)), TARGET: price}
    )


@pytest.fixture(scope="module")
def forest(spark, examples):
    return TreeEnsemble.fit(to_spark_df(spark, examples[:550]), FOREST, FEATURES)


def brute_force_tree_contributions(x, y, thresholds, depth, min_leaf):
    """Compute per-row feature contributions by evaluating every candidate split at each node."""
    splits = [
        (col, x[:, col] < value)
        for col, values in enumerate(thresholds)
        for value in values
    ]
    splits = [
        (col, left)
        for col, left in splits
        if min(left.sum(), (~left).sum()) >= min_leaf
    ]
    contributions = np.zeros(x.shape)
    if depth and splits:
        col, left = min(
            splits,
            key=lambda split: sum(
                y[mask].var() * mask.sum() for mask in (split[1], ~split[1])
            ),
        )
        for mask in (left, ~left):
            contributions[mask] = brute_force_tree_contributions(
                x[mask], y[mask], thresholds, depth - 1, min_leaf
            )
            contributions[mask, col] += y[mask].mean() - y.mean()
    return contributions


def test_tree_and_contributions_match_exhaustive_search(spark, examples, tmp_path):
    df = to_spark_df(spark, examples)
    tree = TreeEnsemble.fit(df, TreeSettings(max_depth=5, min_leaf=9), FEATURES)
    tree.save(spark, str(tmp_path))
    contributions_df = with_contributions(df, tree, str(tmp_path))
    actual = to_pandas(
        tree.predict(tree.with_leaves(contributions_df, "leaves"), "prediction"),
        "row_id",
    )

    x = examples[list(FEATURES)].to_numpy()
    y = examples[TARGET].to_numpy()
    expected = brute_force_tree_contributions(x, y, tree.grids[0].values(), 5, 9)
    np.testing.assert_allclose(np.stack(actual["contributions"]), expected, atol=1e-9)
    np.testing.assert_allclose(
        actual["prediction"], actual["base_price"] + expected.sum(axis=1)
    )
    leaves = actual.groupby(actual["leaves"].str[0])[TARGET]
    np.testing.assert_allclose(actual["prediction"], leaves.transform("mean"))
    assert (leaves.ngroups, tree.max_depth) == (
        tree.n_leaves,
        5,
    ) and leaves.size().min() >= 9


def test_thresholds_are_robust_to_long_tails_frequent_values_and_outliers(spark):
    long_tailed = np.random.default_rng(4).lognormal(4, 1, 5000)
    near_constant = [49.95] * 2 + [49.99] * 4996 + [50.0] * 2
    pdf = pd.DataFrame(
        {"tailed": [1e12, *long_tailed[1:]], "crowded": near_constant, "constant": -0.0}
    )
    slices = slice_columns(to_spark_df(spark, pdf), list(pdf))
    assert slices["crowded"].thresholds(3) == pytest.approx([49.97, 49.995])
    assert slices["constant"].thresholds(3) == []

    def compute_within_bin_variance(thresholds):
        values = pd.Series(long_tailed)
        return (
            values
            - values.groupby(np.digitize(long_tailed, thresholds)).transform("mean")
        ).var()

    quantile_variance = compute_within_bin_variance(
        np.quantile(long_tailed, np.arange(1, 16) / 16)
    )
    assert (
        compute_within_bin_variance(slices["tailed"].thresholds(16))
        < quantile_variance / 2
    )


def test_leaf_count_is_bounded_by_bin_count(spark):
    df = spark.range(20_000).selectExpr(
        "id AS row_id", "id AS actual_price", f"id AS {TARGET}"
    )
    tree = TreeEnsemble.fit(df, TreeSettings(), ["actual_price"])
    assert tree.n_leaves == FEATURE_BINS["actual_price"]
    partitions_df = (
        repartition_deterministically(df, 20_000)
        .selectExpr("spark_partition_id()")
        .distinct()
    )
    assert partitions_df.count() > 1


def test_forest_is_invariant_to_limits_row_order_and_partitioning(
    spark, examples, forest, tight_limits
):
    refitted = TreeEnsemble.fit(
        to_spark_df(spark, examples[:550][::-1]).repartition(3), FOREST, FEATURES
    )
    holdout_df = to_spark_df(spark, examples[550:])
    actual = to_pandas(refitted.predict(forest.predict(holdout_df, "first"), "second"))
    assert actual["first"].equals(actual["second"])
    assert (actual[TARGET] - actual["first"]).var() < 0.03 * actual[TARGET].var()


def test_forest_combines_distinct_tree_batches(forest):
    first, second = (
        batch.trees[0].toDebugString.splitlines()[1:] for batch in forest.batches
    )
    assert forest.n_trees == 30 and first != second
    assert sum(forest.importances) == pytest.approx(1)
    assert forest.importances == sorted(forest.importances, reverse=True)


def test_reloaded_forest_gives_same_predictions_without_shuffle(
    spark, examples, forest, tight_limits, tmp_path, capsys
):
    df = to_spark_df(spark, examples)
    forest.save(spark, str(tmp_path))
    reloaded = TreeEnsemble.load(spark, str(tmp_path))
    predictions_df = reloaded.predict(forest.predict(df, "first"), "second")
    predictions_df.explain()
    assert "Exchange" not in capsys.readouterr().out

    actual = to_pandas(with_contributions(predictions_df, reloaded, str(tmp_path)))
    assert actual["first"].equals(actual["second"])
    reconstructed = actual["base_price"] + actual["contributions"].map(sum)
    np.testing.assert_allclose(reconstructed, actual["first"], atol=1e-9)


def test_out_of_fold_predictions_have_no_target_leakage(spark, examples):
    small_forest = replace(FOREST, n_trees=2, max_depth=2)
    settings = ModelSettings(FEATURES, small_forest, small_forest)
    folds_pdf = examples.assign(fold=[1, 2] * 350)
    shifted_pdf = folds_pdf.assign(
        **{TARGET: folds_pdf[TARGET] + 1000 * (folds_pdf["fold"] == 1)}
    )
    before, after = (
        to_pandas(
            out_of_fold_predictions(to_spark_df(spark, pdf), [1, 2], settings), "row_id"
        )
        for pdf in (folds_pdf, shifted_pdf)
    )
    prediction_deltas = (after - before).filter(like="pred_")
    np.testing.assert_allclose(prediction_deltas[folds_pdf["fold"] == 1], 0, atol=1e-9)
    np.testing.assert_allclose(prediction_deltas[folds_pdf["fold"] == 2], 1000)


def test_per_fold_linear_models_need_no_extra_scans(spark, examples, monkeypatch):
    monkeypatch.delattr("pricewright.models.price_models.moments")
    stump = TreeSettings(max_depth=1)
    folds_pdf = examples.assign(fold=examples["row_id"] % 3)
    settings = ModelSettings(FEATURES, stump, stump)
    actual = to_pandas(
        out_of_fold_predictions(to_spark_df(spark, folds_pdf), [1], settings), "row_id"
    )
    x = folds_pdf[list(FEATURES)].assign(intercept=1.0)
    is_holdout = folds_pdf["fold"] == 1
    weights = np.linalg.lstsq(x[~is_holdout], folds_pdf[TARGET][~is_holdout])[0]
    np.testing.assert_allclose(
        actual["pred_linear"], x[is_holdout] @ weights, atol=1e-8
    )
