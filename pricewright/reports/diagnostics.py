"""Tables for the model diagnostic charts. Prediction reports use only the test set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pricewright.functions.literals import sql_double
from pricewright.functions.metrics import r2
from pricewright.models.evaluation import unpivot_predictions
from pricewright.models.features import TARGET
from pricewright.models.price_models import MODEL_NAMES
from pricewright.models.trees import TreeEnsemble
from pricewright.operators.binning import Axis, density_grid, fit_axes, histogram
from pricewright.operators.frames import create_local_dataframe, union_all
from pricewright.operators.sampling import sample_rows


def with_forest_residual(predictions: DataFrame) -> DataFrame:
    """Add `forest_residual`, which is positive when the random forest underpredicts."""
    return predictions.selectExpr("*", f"{TARGET} - pred_forest AS forest_residual")


def sample_predictions(
    predictions: DataFrame, size: int = 200, seed: int = 0
) -> DataFrame:
    """Randomly sample test listings with their true price and random forest prediction."""
    test_df = predictions.filter("is_test").select("row_id", TARGET, "pred_forest")
    return sample_rows(test_df, "row_id", size, seed).select(
        "sample_index", *test_df.columns
    )


def feature_importance(spark: SparkSession, forest: TreeEnsemble) -> DataFrame:
    """Rank features by ascending importance (share of the forest's squared error reduction)."""
    ranked = enumerate(sorted(zip(forest.importances, forest.features)), 1)
    return create_local_dataframe(
        spark,
        [(feature, importance, position) for position, (importance, feature) in ranked],
        "feature STRING, importance DOUBLE, sort_position INT",
    )


def residual_histogram(predictions: DataFrame, bins: int = 50) -> DataFrame:
    """Build a histogram of the random forest residuals."""
    test_df = with_forest_residual(predictions.filter("is_test"))
    return histogram(test_df, "forest_residual", bins).withColumnRenamed(
        "n", "n_listings"
    )


def residual_grid(predictions: DataFrame, bins: int = 20) -> DataFrame:
    """Bin random forest residuals against predictions to show bias and spread by price level."""
    test_df = with_forest_residual(predictions.filter("is_test"))
    prediction_axis, residual_axis = fit_axes(
        test_df, ["pred_forest", "forest_residual"], bins
    )
    axes = {"prediction": prediction_axis, "residual": residual_axis}
    return density_grid(test_df, axes).selectExpr(
        "prediction_bin",
        "residual_bin",
        "prediction_low",
        "prediction_high",
        "residual_low",
        "residual_high",
        "n AS n_listings",
    )


def actual_vs_predicted_grid(predictions: DataFrame, bins: int = 20) -> DataFrame:
    """Build a density grid of actual vs. predicted prices for each model.

    Both axes share the same range, so accurate predictions lie on the diagonal.
    """
    test_df = predictions.filter("is_test")
    summaries = (
        unpivot_predictions(test_df)
        .groupBy("model")
        .agg(
            expr(f"min(least({TARGET}, prediction))"),
            expr(f"max(greatest({TARGET}, prediction))"),
            r2(TARGET, "error"),
        )
    )
    summary_by_model = {
        model_name: summary for model_name, *summary in summaries.collect()
    }

    def build_grid(model_name: str) -> DataFrame:
        low, high, test_r2 = summary_by_model.get(model_name, (None, None, None))
        axes = {
            "actual": Axis.spanning(TARGET, low, high, bins),
            "predicted": Axis.spanning(f"pred_{model_name}", low, high, bins),
        }
        return density_grid(test_df, axes).selectExpr(
            f"'{model_name}' AS model",
            "actual_bin",
            "predicted_bin",
            "n AS n_listings",
            f"{sql_double(min(axes['actual'].edges, default=None))} AS range_low",
            f"{sql_double(max(axes['actual'].edges, default=None))} AS range_high",
            f"{sql_double(test_r2)} AS test_r2",
        )

    return union_all(map(build_grid, MODEL_NAMES))
