"""Gradient-boosted tree regression, using shallow trees to keep the model small enough for MLlib."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pricewright.functions.draws import DEFAULT_SEED
from pricewright.functions.literals import sql_double
from pricewright.models.features import FEATURES, TARGET
from pricewright.models.layout import repartition_deterministically
from pricewright.operators.frames import create_local_dataframe
from pricewright.operators.moments import Moments, moments_by
from pricewright.sources.versioned import VersionedFolder

_CURVE_SCHEMA = "round_no INT, train_rows BIGINT, train_rmse DOUBLE, test_rmse DOUBLE, test_r2 DOUBLE"


def fit_boosted_trees(
    split_df: DataFrame,
    model_dir: str,
    n_trees: int = 50,
    max_depth: int = 5,
    step_size: float = 0.1,
) -> DataFrame:
    """Fit gradient-boosted trees and return train and test metrics for each iteration.

    The target is centered on the mean training price, which is the baseline at iteration 0.
    The model is saved in `model_dir` as an MLlib pipeline that adds the column `prediction`.
    """
    spark = split_df.sparkSession
    moments_by_split = moments_by(split_df, [TARGET], "is_test")
    if False not in moments_by_split:
        null_metrics = [
            (iteration, 0, None, None, None) for iteration in range(n_trees + 1)
        ]
        return create_local_dataframe(spark, null_metrics, _CURVE_SCHEMA)
    n_train = moments_by_split[False].count
    # Round the mean: floating-point sums vary with partitioning, which would affect
    # tie-breaking between tree splits.
    train_mean = float(f"{moments_by_split[False].mean[0]:.10g}")

    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    labeled_df = assembler.transform(split_df).selectExpr(
        "row_id", "is_test", "features", f"{TARGET} - {sql_double(train_mean)} AS label"
    )
    train_df = repartition_deterministically(labeled_df.filter("NOT is_test"), n_train)
    gbt_model = GBTRegressor(
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=step_size,
        maxBins=128,
        seed=DEFAULT_SEED,
        predictionCol="above_mean",
    ).fit(train_df)

    def save_model(path: str) -> dict:
        add_mean_sql = f"SELECT *, above_mean + {sql_double(train_mean)} AS prediction FROM __THIS__"
        PipelineModel(
            [assembler, gbt_model, SQLTransformer(statement=add_mean_sql)]
        ).save(path)
        return {"features": FEATURES, "n_trees": n_trees, "max_depth": max_depth}

    VersionedFolder(spark, model_dir).publish(save_model)

    def compute_mse_per_iteration(is_test: bool) -> list[float]:
        moments = moments_by_split[is_test]
        baseline_mse = moments.deviation[0] ** 2 + (moments.mean[0] - train_mean) ** 2
        eval_df = labeled_df.filter(col("is_test") == is_test)
        return [
            float(baseline_mse),
            *gbt_model.evaluateEachIteration(eval_df, "squared"),
        ]

    learning_curve = [
        (
            iteration,
            n_train,
            math.sqrt(train_mse),
            math.sqrt(test_mse),
            _r2(test_mse, moments_by_split[True]),
        )
        for iteration, (train_mse, test_mse) in enumerate(
            zip(
                compute_mse_per_iteration(is_test=False),
                compute_mse_per_iteration(is_test=True),
            )
        )
    ]
    return create_local_dataframe(spark, learning_curve, _CURVE_SCHEMA)


def _r2(mean_squared_error: float, target: Moments) -> float | None:
    if target.count < 2:
        return None
    if target.deviation[0] == 0:
        return 100.0 if mean_squared_error == 0 else 0.0
    return float(100 * (1 - mean_squared_error / target.deviation[0] ** 2))
