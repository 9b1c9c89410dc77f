"""Evaluation metrics for the price models, computed from their prediction tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, expr, inline, lit, struct

from pricewright.functions.literals import sql_string_array
from pricewright.functions.metrics import error_metrics, r2, rmse
from pricewright.models.features import TARGET
from pricewright.models.price_models import MODEL_NAMES, PriceModels
from pricewright.operators.frames import create_local_dataframe, ensure_parallelism
from pricewright.operators.sampling import with_random_position
from pricewright.sources.workspace import checkpointed


def unpivot_predictions(predictions: DataFrame, *id_cols: str) -> DataFrame:
    """Return one row per prediction: `id_cols`, the target, `model`, `prediction` and `error`."""
    stack_args = ", ".join(f"'{name}', pred_{name}" for name in MODEL_NAMES)
    stack_sql = f"stack({len(MODEL_NAMES)}, {stack_args}) AS (model, prediction)"
    return predictions.selectExpr(*id_cols, TARGET, stack_sql).selectExpr(
        "*", f"{TARGET} - prediction AS error"
    )


def _test_only_sql(column: str) -> str:
    return f"IF(is_test, {column}, NULL)"


def _train_only_sql(column: str) -> str:
    return f"IF(is_test, NULL, {column})"


def compare_models(
    predictions: DataFrame, model_names: tuple[str, ...] = MODEL_NAMES
) -> DataFrame:
    """Compute split sizes, train and test R2, and test error metrics per model in a single pass."""

    def build_metrics_struct(name: str):
        error = f"{TARGET} - pred_{name}"
        return struct(
            lit(name).alias("model"),
            expr("count_if(NOT is_test) AS train_rows"),
            expr("count_if(is_test) AS test_rows"),
            r2(_train_only_sql(TARGET), _train_only_sql(error)).alias("train_r2"),
            r2(_test_only_sql(TARGET), _test_only_sql(error)).alias("test_r2"),
            *error_metrics(TARGET, _test_only_sql(error)),
        )

    metrics_df = predictions.agg(
        array(*map(build_metrics_struct, model_names)).alias("models")
    )
    return metrics_df.select(inline("models"))


def errors_by_category(predictions: DataFrame) -> DataFrame:
    """Compute test error metrics per model and category; null for categories with no test rows."""
    return (
        unpivot_predictions(predictions, "category", "is_test")
        .groupBy("model", "category")
        .agg(
            expr("count(*) AS model_rows"),
            expr("count_if(is_test) AS test_rows"),
            expr(f"avg({_test_only_sql('error')}) AS mean_residual"),
            *error_metrics(TARGET, _test_only_sql("error")),
        )
    )


def errors_by_novelty(predictions: DataFrame) -> DataFrame:
    """Compute each model's test error metrics for price pairs seen and unseen in training.

    Many offers share the same list and selling price, and trees memorize these pairs. The errors
    on unseen pairs show how well the models generalize.
    """

    def build_error_sums_sql(name: str) -> str:
        error = _test_only_sql(f"{TARGET} - pred_{name}")
        sums = f"sum(abs({error})) AS sizes, sum({error} * {error}) AS squares"
        return f"struct('{name}' AS model, {sums})"

    price_pairs = predictions.groupBy("actual_price", TARGET).agg(
        expr("bool_or(NOT is_test) AS seen_in_training"),
        expr("count_if(is_test) AS n"),
        expr(f"array({', '.join(map(build_error_sums_sql, MODEL_NAMES))}) AS models"),
    )
    return (
        price_pairs.filter("n > 0")
        .select("seen_in_training", "n", inline("models"))
        .groupBy("model", "seen_in_training")
        .agg(
            expr("sum(n) AS test_rows"),
            expr("sum(sizes) / sum(n) AS mae"),
            expr("sqrt(sum(squares) / sum(n)) AS rmse"),
        )
    )


def permutation_importance(predictions: DataFrame, models: PriceModels) -> DataFrame:
    """Compute the increase in each model's test RMSE when each feature is permuted.

    Joining two independent random orderings of the test set pairs each row with a donor row. The
    row is then scored once per feature, with that feature's value replaced by the donor's.
    """
    features = models.forest.features
    test_df = predictions.filter("is_test").selectExpr(
        "row_id",
        TARGET,
        *features,
        *(f"pred_{name} AS base_{name}" for name in MODEL_NAMES),
    )
    donor_df = with_random_position(
        test_df.select("row_id", *features), "row_id", "donor"
    )
    paired_df = with_random_position(test_df, "row_id", "receiver").join(
        donor_df.selectExpr("position", f"struct({', '.join(features)}) AS donor"),
        "position",
    )
    permuted_df = (
        ensure_parallelism(checkpointed(paired_df), "position")
        .selectExpr("*", f"explode({sql_string_array(features)}) AS feature")
        .selectExpr(
            "feature",
            TARGET,
            *(f"base_{name}" for name in MODEL_NAMES),
            *(
                f"IF(feature = '{name}', donor.{name}, {name}) AS {name}"
                for name in features
            ),
        )
    )
    stack_args = ", ".join(
        f"'{name}', {TARGET} - base_{name}, {TARGET} - pred_{name}"
        for name in MODEL_NAMES
    )
    metrics_df = (
        models.predict_table(permuted_df)
        .selectExpr(
            "feature",
            f"stack({len(MODEL_NAMES)}, {stack_args}) AS (model, base, shuffled)",
        )
        .groupBy("model", "feature")
        .agg(
            expr("count(*) AS test_rows"),
            rmse("base").alias("base_rmse"),
            rmse("shuffled").alias("shuffled_rmse"),
        )
    )
    all_pairs = [(name, feature) for name in MODEL_NAMES for feature in features]
    return (
        create_local_dataframe(
            paired_df.sparkSession, all_pairs, "model STRING, feature STRING"
        )
        .join(broadcast(metrics_df), ["model", "feature"], "left")
        .fillna(0, ["test_rows"])
        .selectExpr("*", "shuffled_rmse - base_rmse AS rmse_increase")
    )
