"""Cross-validation and hyperparameter tuning. Each experiment fits its models in parallel."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from pricewright.functions.metrics import error_metrics, r2, rmse
from pricewright.models.evaluation import unpivot_predictions
from pricewright.models.features import FEATURES, TARGET
from pricewright.models.linear import LinearModel
from pricewright.models.price_models import (
    FOREST_SETTINGS,
    MODEL_NAMES,
    ModelSettings,
    PriceModels,
)
from pricewright.models.trees import TreeEnsemble, TreeSettings
from pricewright.operators.frames import (
    run_in_parallel,
    create_local_dataframe,
    union_all,
)
from pricewright.operators.moments import Moments, moments_by
from pricewright.operators.sampling import assign_folds, build_holdout_flag
from pricewright.sources.versioned import VersionedFolder

SMALL_FOREST_SETTINGS = replace(FOREST_SETTINGS, n_trees=20, max_depth=10)
FOLD_SETTINGS = ModelSettings(forest=SMALL_FOREST_SETTINGS)
VALIDATION_FRACTION = 0.2


def out_of_fold_predictions(
    rows: DataFrame, folds: Sequence[int], settings: ModelSettings = FOLD_SETTINGS
) -> DataFrame:
    """Score each row using models fitted with that row's `fold` held out."""
    columns = [*settings.features, TARGET]
    fold_moments = moments_by(rows, columns, "fold")

    def predict_fold(fold: int) -> DataFrame:
        train_moments = (
            fold_moments[k] for k in sorted(fold_moments.keys() - {fold, None})
        )
        linear = LinearModel.fit(
            sum(train_moments, Moments.empty(columns)), settings.features, TARGET
        )
        models = PriceModels.fit(rows.filter(f"fold != {fold}"), settings, linear)
        return models.predict(rows.filter(f"fold = {fold}"))

    return union_all(
        run_in_parallel(rows.sparkSession, *(partial(predict_fold, f) for f in folds))
    )


def cross_validate(
    rows: DataFrame, n_folds: int = 5, settings: ModelSettings = FOLD_SETTINGS
) -> DataFrame:
    """Run k-fold cross-validation and return held-out error metrics per model and fold."""
    fold_col, fold_sizes = assign_folds(rows, "row_id", n_folds)
    folds = range(1, n_folds + 1)
    predictions = out_of_fold_predictions(
        rows.withColumn("fold", fold_col), folds, settings
    )
    metrics_df = (
        unpivot_predictions(predictions, "fold")
        .groupBy("model", "fold")
        .agg(r2(TARGET, "error").alias("r2"), *error_metrics(TARGET, "error"))
    )
    split_sizes = [
        (name, fold, sum(fold_sizes) - size, size)
        for name in MODEL_NAMES
        for fold, size in zip(folds, fold_sizes)
    ]
    return create_local_dataframe(
        rows.sparkSession,
        split_sizes,
        "model STRING, fold INT, train_rows BIGINT, test_rows BIGINT",
    ).join(broadcast(metrics_df), ["model", "fold"], "left")


def tune_forest(
    split_df: DataFrame,
    model_dir: str,
    depths: Sequence[int] = (4, 8, 12),
    min_leaf_sizes: Sequence[int] = (2, 20),
    base_settings: TreeSettings = SMALL_FOREST_SETTINGS,
) -> DataFrame:
    """Grid search depth and leaf size on a validation set; refit, save and test the best forest.

    Returns one row per candidate. Ties go to the simpler forest. The test set is not used for
    model selection.
    """
    train_df = split_df.filter("NOT is_test")
    train_df = train_df.withColumn(
        "validates",
        build_holdout_flag(train_df, "row_id", VALIDATION_FRACTION, "validation"),
    )
    candidates = {
        f"depth{depth}_leaf{leaf_size}": replace(
            base_settings, max_depth=depth, min_leaf=leaf_size
        )
        for depth, leaf_size in product(
            sorted(depths), sorted(min_leaf_sizes, reverse=True)
        )
    }
    fit_df = train_df.filter("NOT validates")
    val_df = train_df.filter("validates")
    forests = TreeEnsemble.fit_each(fit_df, list(candidates.values()))
    for name, forest in zip(candidates, forests):
        val_df = forest.predict(val_df, name)
    val_errors = val_df.agg(
        *(rmse(f"{TARGET} - {name}").alias(name) for name in candidates)
    ).first()
    best = min(candidates, key=lambda name: val_errors[name] or 0.0)

    def refit_and_save(path: str) -> dict:
        best_forest = TreeEnsemble.fit(train_df, candidates[best])
        best_forest.save(split_df.sparkSession, f"{path}/forest")
        test_predictions = best_forest.predict(split_df.filter("is_test"), "prediction")
        test_rmse = test_predictions.agg(rmse(f"{TARGET} - prediction")).first()[0]
        return {
            "features": FEATURES,
            "settings": asdict(candidates[best]),
            "test_rmse": test_rmse,
        }

    version = VersionedFolder(split_df.sparkSession, model_dir).publish(refit_and_save)
    split_sizes = train_df.selectExpr(
        "count_if(NOT validates)", "count_if(validates)"
    ).first()
    test_errors = {best: version.notes["test_rmse"]}
    results = [
        (
            settings.max_depth,
            settings.min_leaf,
            *split_sizes,
            val_errors[name],
            name == best,
            test_errors.get(name),
        )
        for name, settings in candidates.items()
    ]
    return create_local_dataframe(
        split_df.sparkSession,
        results,
        "max_depth INT, min_leaf INT, fit_rows BIGINT, validation_rows BIGINT, "
        "validation_rmse DOUBLE, is_best BOOLEAN, test_rmse DOUBLE",
    )
