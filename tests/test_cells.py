"""Tests for tree training and prediction on feature grid cells instead of individual rows."""

from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor

from pricewright.models import trees
from pricewright.models.cells import cell_to_bins, cell_means, with_bins, with_cells
from pricewright.models.contributions import with_contributions
from pricewright.models.features import TARGET
from pricewright.models.price_models import ModelSettings, PriceModels
from pricewright.models.trees import TreeEnsemble, TreeSettings
from tests.compare import to_spark_df, to_pandas

FEATURES = ("actual_price", "rating")
FOREST = TreeSettings(n_trees=27, max_depth=3, resample=True)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(
        {"row_id": range(900), **{name: rng.random(900) for name in FEATURES}}
    )
    price = 100 * pdf["actual_price"] + 9 * pdf["rating"] + rng.normal(size=900)
    return to_spark_df(spark, pdf.assign(**{TARGET: price}))


@pytest.fixture
def on_cells(monkeypatch):
    monkeypatch.setattr(trees, "_FEW_ROWS", 0)


def spy_on_input_sizes(monkeypatch, target_class, method_name):
    input_sizes = []
    original = getattr(target_class, method_name)

    def record_input_size(self, df, *args):
        input_sizes.append(df.count())
        return original(self, df, *args)

    monkeypatch.setattr(target_class, method_name, record_input_size)
    return input_sizes


def test_tree_fits_all_rows_of_large_input_via_cell_aggregates(spark, monkeypatch):
    input_sizes = spy_on_input_sizes(monkeypatch, RandomForestRegressor, "fit")
    large_df = spark.range(300_000).selectExpr(
        "id row_id", "id % 3 actual_price", f"id {TARGET}"
    )
    tree = TreeEnsemble.fit(large_df, TreeSettings(), ["actual_price"])
    result = to_pandas(
        tree.predict(large_df.where("row_id < 3"), "prediction"), "row_id"
    )
    np.testing.assert_allclose(
        result["prediction"], [149_998.5, 149_999.5, 150_000.5], rtol=1e-12
    )
    assert max(input_sizes) <= 15


@pytest.mark.parametrize("min_leaf", [2, 60, 451])
def test_cell_level_fit_matches_row_level_fit(rows, request, min_leaf):
    settings = TreeSettings(max_depth=6, min_leaf=min_leaf)
    row_tree = TreeEnsemble.fit(rows, settings, FEATURES)
    request.getfixturevalue("on_cells")
    cell_tree = TreeEnsemble.fit(rows, settings, FEATURES)
    result = to_pandas(cell_tree.predict(row_tree.predict(rows, "expected"), "found"))
    np.testing.assert_allclose(result["found"], result["expected"], rtol=1e-11)
    assert cell_tree.importances == pytest.approx(row_tree.importances)


def test_bootstrap_weights_are_independent_per_tree_and_partition_invariant(spark):
    def compute_bootstrap_means(num_partitions):
        df = spark.range(0, 200, 1, num_partitions).selectExpr(
            "id row_id", "id x", "id / 7 label"
        )
        means_df = cell_means(
            df, 200, {"x": [i + 0.5 for i in range(199)]}, 25, True, 42
        )
        return to_pandas(means_df, ["cell", "tree"])

    result = compute_bootstrap_means(1)
    weights = result["weight"].unstack(fill_value=0).to_numpy()
    assert result.equals(compute_bootstrap_means(7)) and weights.shape == (200, 25)
    frequencies = np.bincount(weights.ravel())[:4] / weights.size
    np.testing.assert_allclose(
        frequencies, np.exp(-1) / np.array([1, 1, 2, 6]), atol=0.025
    )
    assert np.abs(np.corrcoef(weights.T) - np.eye(25)).max() < 0.35


def test_cell_level_forest_reloads_and_predicts_once_per_cell(
    spark, rows, on_cells, monkeypatch, tmp_path
):
    forest = TreeEnsemble.fit(rows, FOREST, FEATURES)
    forest.save(spark, str(tmp_path))
    reloaded = TreeEnsemble.load(spark, str(tmp_path))
    by_row_df = forest.predict(rows, "by_row")
    input_sizes = spy_on_input_sizes(
        monkeypatch, RandomForestRegressionModel, "transform"
    )
    predictions_df = reloaded.predict_table(by_row_df, "by_cell")
    result = to_pandas(with_contributions(predictions_df, reloaded, str(tmp_path)))

    assert (reloaded.n_trees, len(result)) == (27, 900) and max(input_sizes) <= 48
    assert result["by_row"].equals(result["by_cell"])
    assert (result[TARGET] - result["by_row"]).var() < 0.05 * result[TARGET].var()
    reconstructed = result["base_price"] + result["contributions"].map(sum)
    np.testing.assert_allclose(reconstructed, result["by_row"], atol=1e-9)


def test_rows_are_aggregated_before_exploding_per_tree(spark, capsys):
    df = spark.range(200).selectExpr("id row_id", "id x", "id / 7 label")
    cell_means(df, 200, {"x": [99.5]}, 25, True, 42).explain()
    pre_aggregation_plan = capsys.readouterr().out.rsplit("HashAggregate", 1)[1]
    assert (
        "explode" not in pre_aggregation_plan and "lambda" not in pre_aggregation_plan
    )


def test_cell_ids_are_contiguous_and_decode_to_bins(spark):
    grid = {"x": [0.5, 1.5], "uncut": [], "y": [0.5, 1.5, 2.5, 3.5]}
    combinations_df = spark.range(30).selectExpr(
        "id % 3 x", "id % 2 - 1 uncut", "id % 5 y"
    )
    cells_df = with_cells(with_bins(combinations_df, grid), {"cell": grid})
    result = cells_df.withColumn("again", cell_to_bins("cell", grid)).collect()
    assert sorted(row.cell for row in result) == list(range(30))
    assert all(row["_bins"] == row["again"] for row in result)


def test_fit_each_aggregates_once_and_matches_separate_fits(
    rows, on_cells, monkeypatch
):
    shallow = replace(FOREST, n_trees=2, max_depth=1)
    candidates = [shallow, replace(shallow, max_depth=3, min_leaf=150)]
    separate_fits = [
        TreeEnsemble.fit(rows, settings, FEATURES) for settings in candidates
    ]
    monkeypatch.setattr(trees, "cell_means", Mock(wraps=cell_means))
    single_pass_fits = TreeEnsemble.fit_each(rows, candidates, FEATURES)

    assert trees.cell_means.call_count == 1
    for expected, forest in zip(separate_fits, single_pass_fits, strict=True):
        result = to_pandas(forest.predict(expected.predict(rows, "expected"), "found"))
        assert result["found"].equals(result["expected"])
    with pytest.raises(ValueError, match="may differ"):
        TreeEnsemble.fit_each(rows, [shallow, replace(shallow, seed=1)], FEATURES)


@pytest.mark.parametrize(("few_cells", "remembered"), [(1000, True), (0, False)])
def test_small_grids_cache_node_ids_without_checkpointing(
    rows, on_cells, monkeypatch, few_cells, remembered
):
    monkeypatch.setattr(trees, "_FEW_CELLS", few_cells, raising=False)
    (tree,) = TreeEnsemble.fit(rows, TreeSettings(), FEATURES).batches[0].trees
    tree._transfer_params_from_java()
    assert (tree.getCacheNodeIds(), tree.getCheckpointInterval()) == (remembered, -1)
    assert tree.numNodes == 2 * 48 - 1


def test_forest_computes_cells_before_other_models_predict(rows, on_cells, monkeypatch):
    stump = TreeSettings(max_depth=1)
    models = PriceModels.fit(rows, ModelSettings(FEATURES, stump, stump))
    monkeypatch.setattr(trees, "by_cell", Mock(wraps=trees.by_cell))
    result = to_pandas(models.predict_table(rows), "row_id")
    assert result.equals(to_pandas(models.predict(rows), "row_id"))
    assert trees.by_cell.call_args.args[0] is rows
