"""Regression trees and random forests for price, trained with MLlib on pre-binned features."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, least, lit

from pricewright.models.cells import Grid, cell_to_bins, by_cell, cell_means, with_bins
from pricewright.models.features import FEATURE_BINS, FEATURES, TARGET
from pricewright.models.layout import repartition_deterministically
from pricewright.models.thresholds import MAX_BINS, QuantileBins, slice_columns
from pricewright.operators.frames import run_in_parallel
from pricewright.sources.files import Folder
from pricewright.sources.workspace import checkpointed, stored_briefly

# Much of an MLlib fit is single-threaded, so a forest is trained as concurrent batches of trees.
# Each batch has its own grid, so their average has a finer resolution than any single batch.
_TREES_PER_BATCH = 25
# Up to this size, scanning the rows at every level is cheaper than many small jobs on grid cells.
_FEW_ROWS = 250_000
_FEW_CELLS = 100_000
_MAX_CONCURRENT_TREES = 5
_GRID_FILE = "grid.json"

_Estimators = Sequence[RandomForestRegressor]


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for a tree or forest with squared-error loss.

    `resample` trains each tree on its own bootstrap sample of the training rows.
    `feature_share` is the fraction of features considered at each split (count rounded down).
    `detail` multiplies every feature's `FEATURE_BINS`.
    """

    n_trees: int = 1
    max_depth: int = 30
    min_leaf: int = 2
    feature_share: float = 1.0
    resample: bool = False
    detail: int = 1
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.n_trees, self.min_leaf, self.detail) < 1 or self.max_depth < 0:
            raise ValueError(
                "max_depth must not be negative, and the other counts be positive"
            )
        if not 0 < self.feature_share <= 1:
            raise ValueError("feature_share must be above 0 and at most 1")


@dataclass(frozen=True)
class TreeEnsemble:
    """A single tree or an average of trees. If fitted on empty data, it predicts null.

    The trees in a batch take each feature's bin index in that batch's grid as input, and predict
    the price as an offset from `lowest`.
    """

    features: Sequence[str]
    lowest: float | None = None
    highest: float | None = None
    grids: Sequence[Grid] = ()
    batches: Sequence[RandomForestRegressionModel] = ()

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        settings: TreeSettings,
        features: Sequence[str] = FEATURES,
        quantile_bins: Mapping[str, QuantileBins] | None = None,
    ) -> TreeEnsemble:
        """Fit on all rows of `train_df`. Fits on the same data can reuse `quantile_bins`."""
        return cls.fit_each(train_df, [settings], features, quantile_bins)[0]

    @classmethod
    def fit_each(
        cls,
        train_df: DataFrame,
        candidates: Sequence[TreeSettings],
        features: Sequence[str] = FEATURES,
        quantile_bins: Mapping[str, QuantileBins] | None = None,
    ) -> list[TreeEnsemble]:
        """Fit each candidate on shared bootstrap samples. Only depth and leaf size may differ."""
        if (
            len({replace(settings, max_depth=0, min_leaf=1) for settings in candidates})
            != 1
        ):
            raise ValueError("candidates may differ in max_depth and min_leaf only")
        quantile_bins = (
            slice_columns(train_df, [*features, TARGET])
            if quantile_bins is None
            else quantile_bins
        )
        if not quantile_bins:
            return [cls(features) for _ in candidates]
        n_bins = {name: FEATURE_BINS[name] * candidates[0].detail for name in features}
        batch_starts = range(0, candidates[0].n_trees, _TREES_PER_BATCH)
        grids = [
            {
                name: quantile_bins[name].thresholds(n_bins[name], variant=start)
                for name in features
            }
            for start in batch_starts
        ]
        price_bins = quantile_bins[TARGET]
        min_price = float(price_bins.lows[0])
        max_price = float(price_bins.highs[-1])
        n_rows = int(price_bins.counts.sum())
        examples = train_df.select(
            "row_id", *features, (col(TARGET) - min_price).alias("label")
        )
        learners = [
            [
                _build_estimator(settings, start, len(features), max_price - min_price)
                for settings in candidates
            ]
            for start in batch_starts
        ]
        fit_batches = _fit_on_cells if n_rows > _FEW_ROWS else _fit_on_rows
        models_by_grid = fit_batches(examples, n_rows, learners, grids)
        return [
            cls(features, min_price, max_price, grids, list(batches))
            for batches in zip(*models_by_grid)
        ]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        metadata = {
            name: value for name, value in vars(self).items() if name != "batches"
        }
        Folder(spark, path).create_text(
            _GRID_FILE, json.dumps(metadata), f"{_GRID_FILE}.draft"
        )
        save_tasks = (
            partial(batch.save, f"{path}/{i}") for i, batch in enumerate(self.batches)
        )
        run_in_parallel(spark, *save_tasks)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeEnsemble:
        """Load a model written by `save`."""
        metadata = json.loads(Folder(spark, path).read_text(_GRID_FILE))
        load_batch = RandomForestRegressionModel.load
        load_tasks = (
            partial(load_batch, f"{path}/{i}") for i in range(len(metadata["grids"]))
        )
        return cls(**metadata, batches=run_in_parallel(spark, *load_tasks))

    @property
    def n_trees(self) -> int:
        """The number of trees."""
        return sum(batch.getNumTrees for batch in self.batches)

    @property
    def n_leaves(self) -> int:
        """The total number of leaves across all trees."""
        return (sum(batch.totalNumNodes for batch in self.batches) + self.n_trees) // 2

    @property
    def max_depth(self) -> int:
        """The depth of the deepest leaf, where the root has depth 0."""
        return max(
            (tree.depth for batch in self.batches for tree in batch.trees), default=0
        )

    @property
    def importances(self) -> list[float]:
        """Normalized impurity-based feature importances, averaged over trees that have a split."""
        total = np.zeros(len(self.features))
        for batch in self.batches:
            n_split_trees = sum(tree.numNodes > 1 for tree in batch.trees)
            total += n_split_trees * batch.featureImportances.toArray()
        return (total / (total.sum() or 1)).tolist()

    def predict(self, df: DataFrame, output: str) -> DataFrame:
        """Add the prediction column. The trees are broadcast, so no shuffle is needed."""
        if not self.batches:
            return df.withColumn(output, lit(None).cast("double"))
        scored_df = df
        for grid, batch in zip(self.grids, self.batches):
            scored_df = batch.transform(with_bins(scored_df, grid)).drop("_bins")
        batch_means = [col(batch.getPredictionCol()) for batch in self.batches]
        return scored_df.select(*df.columns, self._price(batch_means).alias(output))

    def predict_table(self, df: DataFrame, output: str) -> DataFrame:
        """Like `predict`, but score large inputs once per cell. `df` should be cheap to rescan."""
        if not self.batches or df.isStreaming or df.count() <= _FEW_ROWS:
            return self.predict(df, output)

        def predict_cells(batch_index: int, cells: DataFrame) -> DataFrame:
            batch = self.batches[batch_index]
            return batch.transform(cells).select("cell", batch.getPredictionCol())

        scored_df, batch_means = by_cell(df, self.grids, predict_cells)
        return scored_df.select(*df.columns, self._price(batch_means).alias(output))

    def _price(self, batch_means: Sequence[Column]) -> Column:
        total = sum(
            mean * batch.getNumTrees for mean, batch in zip(batch_means, self.batches)
        )
        return least(self.lowest + total / self.n_trees, lit(self.highest))

    def with_leaves(self, df: DataFrame, output: str) -> DataFrame:
        """Add an array of each row's leaf index in every tree, numbered left to right."""
        transformed_df, leaves = df, array()
        for i, (grid, batch) in enumerate(zip(self.grids, self.batches)):
            param_map = {batch.leafCol: f"_leaves_{i}", batch.predictionCol: ""}
            transformed_df = batch.transform(
                with_bins(transformed_df, grid), param_map
            ).drop("_bins")
            leaves = concat(leaves, vector_to_array(col(f"_leaves_{i}")))
        return transformed_df.select(
            *df.columns, leaves.cast("array<bigint>").alias(output)
        )


def _build_estimator(
    settings: TreeSettings, batch_start: int, n_features: int, price_range: float
) -> RandomForestRegressor:
    """Build the estimator for the batch that starts at tree index `batch_start`."""
    return RandomForestRegressor(
        featuresCol="_bins",
        predictionCol=f"_mean_from_{batch_start}",
        numTrees=min(_TREES_PER_BATCH, settings.n_trees - batch_start),
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf,
        featureSubsetStrategy=str(max(1, int(settings.feature_share * n_features))),
        bootstrap=settings.resample,
        # MLlib adds the partition index to the seed, so batch seeds must be far apart.
        seed=settings.seed + batch_start * 2**32,
        maxBins=MAX_BINS,
        # Smaller gains are just rounding error in the sums of squares.
        minInfoGain=1e-14 * min(price_range, 1e150) ** 2 + 1e-300,
        cacheNodeIds=True,
        maxMemoryInMB=64,
    )


def _fit_on_rows(
    examples: DataFrame, n_rows: int, learners: Sequence[_Estimators], grids: list[Grid]
) -> list[list[RandomForestRegressionModel]]:
    """Fit once per grid and estimator. MLlib resamples the rows and scans them once per level."""
    spark = examples.sparkSession
    train_df = repartition_deterministically(examples, n_rows).drop("row_id").persist()

    def fit_grid(
        grid_learners: _Estimators, grid: Grid
    ) -> list[RandomForestRegressionModel]:
        return run_in_parallel(
            spark,
            *(
                partial(learner.fit, with_bins(train_df, grid))
                for learner in grid_learners
            ),
        )

    try:
        return run_in_parallel(
            spark, *(partial(fit_grid, *batch) for batch in zip(learners, grids))
        )
    finally:
        train_df.unpersist()


def _fit_on_cells(
    examples: DataFrame, n_rows: int, learners: Sequence[_Estimators], grids: list[Grid]
) -> list[list[RandomForestRegressionModel]]:
    """Aggregate rows into weighted cells once per grid, then fit each tree on them separately."""
    spark = examples.sparkSession

    def fit_grid(
        grid_learners: _Estimators, grid: Grid
    ) -> list[RandomForestRegressionModel]:
        sampling_args = (
            grid_learners[0].getNumTrees(),
            grid_learners[0].getBootstrap(),
            grid_learners[0].getSeed(),
        )
        with stored_briefly(
            spark, cell_means(examples, n_rows, grid, *sampling_args)
        ) as cells:
            sample_sizes = sorted(
                cells.groupBy("tree").agg(count("*"), F.sum("weight")).collect()
            )

            def fit_batch(
                learner: RandomForestRegressor,
            ) -> RandomForestRegressionModel:
                fit_tasks = (
                    partial(_fit_tree, learner, cells, grid, *row)
                    for row in sample_sizes
                )
                return _build_forest_model(
                    learner,
                    run_in_parallel(spark, *fit_tasks, at_once=_MAX_CONCURRENT_TREES),
                )

            return run_in_parallel(
                spark, *(partial(fit_batch, learner) for learner in grid_learners)
            )

    return run_in_parallel(
        spark, *(partial(fit_grid, *batch) for batch in zip(learners, grids))
    )


def _fit_tree(
    learner: RandomForestRegressor,
    cells: DataFrame,
    grid: Grid,
    tree: int,
    n_cells: int,
    n_drawn: int,
) -> DecisionTreeRegressionModel:
    """Fit one tree of the forest. The minimum leaf size counts sampled rows, not cells."""
    examples = _cells_to_examples(cells.filter(col("tree") == tree), n_cells, grid)
    min_leaf_fraction = (learner.getMinInstancesPerNode() - 0.5) / n_drawn
    can_split = min_leaf_fraction < 0.5
    param_map = {
        learner.numTrees: 1,
        learner.bootstrap: False,
        learner.seed: learner.getSeed() + tree * 2**32,
        learner.weightCol: "weight",
        learner.minInstancesPerNode: 1,
        learner.minWeightFractionPerNode: min_leaf_fraction if can_split else 0.0,
        learner.maxDepth: learner.getMaxDepth() if can_split else 0,
        # Without the node ID cache, the partial tree is sent to the tasks at every level. With few
        # cells, caching is cheaper, and the IDs are too cheap to recompute to need a checkpoint.
        learner.cacheNodeIds: n_cells <= _FEW_CELLS,
        learner.checkpointInterval: -1,
    }
    return learner.fit(examples, param_map).trees[0]


def _cells_to_examples(cells: DataFrame, n_cells: int, grid: Grid) -> DataFrame:
    """Convert one tree's cells to MLlib training examples in a deterministic order."""
    sort_keys = ["cell", "magnitude"]
    columns = ["label", "weight", cell_to_bins("cell", grid).alias("_bins")]
    if n_cells > _FEW_CELLS:
        return repartition_deterministically(
            cells, n_cells, sort_keys, least_partitions=1
        ).select(columns)
    # Truncate the lineage: MLlib evaluates its input plan twice and ships it with each level's tasks.
    return checkpointed(
        cells.coalesce(1).sortWithinPartitions(sort_keys).select(columns)
    )


def _build_forest_model(
    learner: RandomForestRegressor, trees: Sequence[DecisionTreeRegressionModel]
) -> RandomForestRegressionModel:
    """Assemble trees into a forest with the estimator's params. The constructor is JVM-only."""
    sc = SparkSession.active().sparkContext
    java_package = sc._jvm.org.apache.spark.ml.regression
    java_trees = sc._gateway.new_array(
        java_package.DecisionTreeRegressionModel, len(trees)
    )
    for i, tree in enumerate(trees):
        java_trees[i] = tree._java_obj
    java_model = java_package.RandomForestRegressionModel(
        learner.uid, java_trees, trees[0].numFeatures
    )
    forest = learner._copyValues(RandomForestRegressionModel(java_model))
    forest._transfer_params_to_java()
    return forest
