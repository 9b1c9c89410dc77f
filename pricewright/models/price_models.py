"""The three price models, fitted and applied together."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from pricewright.models.features import FEATURES, TARGET
from pricewright.models.linear import LinearModel
from pricewright.models.thresholds import slice_columns
from pricewright.models.trees import TreeEnsemble, TreeSettings
from pricewright.operators.frames import run_in_parallel
from pricewright.operators.moments import moments

MODEL_NAMES = ("linear", "tree", "forest")
PREDICTION_COLUMNS = tuple(f"pred_{name}" for name in MODEL_NAMES)

TREE_SETTINGS = TreeSettings(max_depth=12, min_leaf=2, detail=8)
FOREST_SETTINGS = TreeSettings(
    n_trees=100, max_depth=30, min_leaf=2, feature_share=0.8, resample=True
)


@dataclass(frozen=True)
class ModelSettings:
    """The model features and the hyperparameters for the tree and the forest."""

    features: tuple[str, ...] = FEATURES
    tree: TreeSettings = TREE_SETTINGS
    forest: TreeSettings = FOREST_SETTINGS


DEFAULT_SETTINGS = ModelSettings()


def fit_linear(
    train_df: DataFrame, features: tuple[str, ...] = FEATURES
) -> LinearModel:
    """Fit the least-squares price model and its scaler from the moments of `train_df`."""
    return LinearModel.fit(moments(train_df, [*features, TARGET]), features, TARGET)


@dataclass(frozen=True)
class PriceModels:
    """A linear model, a regression tree and a random forest fitted on the same rows."""

    linear: LinearModel
    tree: TreeEnsemble
    forest: TreeEnsemble

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        settings: ModelSettings = DEFAULT_SETTINGS,
        linear: LinearModel | None = None,
    ) -> PriceModels:
        """Fit on all of `train_df`. A `linear` model pre-fitted on the same rows saves a pass."""
        spark = train_df.sparkSession
        features = settings.features
        quantile_bins, linear_model = run_in_parallel(
            spark,
            lambda: slice_columns(train_df, [*features, TARGET]),
            lambda: linear or fit_linear(train_df, features),
        )
        tree_models = run_in_parallel(
            spark,
            lambda: TreeEnsemble.fit(train_df, settings.tree, features, quantile_bins),
            lambda: TreeEnsemble.fit(
                train_df, settings.forest, features, quantile_bins
            ),
        )
        return cls(linear_model, *tree_models)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add unclipped `pred_linear`, `pred_tree` and `pred_forest` columns without a shuffle."""
        return self.forest.predict(self._with_linear_and_tree(df), "pred_forest")

    def predict_table(self, df: DataFrame) -> DataFrame:
        """Like `predict`, but faster on large inputs. `df` should be cheap to rescan."""
        # The forest scans its input several times, so apply the other models after it.
        predictions = self._with_linear_and_tree(
            self.forest.predict_table(df, "pred_forest")
        )
        return predictions.select(*df.columns, *PREDICTION_COLUMNS)

    def _with_linear_and_tree(self, df: DataFrame) -> DataFrame:
        df = df.selectExpr("*", f"{self.linear.prediction()} AS pred_linear")
        return self.tree.predict(df, "pred_tree")
