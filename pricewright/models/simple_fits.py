"""Baselines and simple linear fits that put the main models' accuracy in context."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    inline,
    least,
    lit,
    struct,
)

from pricewright.functions.metrics import error_metrics, r2, rmse, zero_below
from pricewright.functions.prices import formula_price
from pricewright.models.features import (
    SYNTHETIC_FEATURES,
    ENGINEERED_FEATURES,
    HAS_ALL_FEATURES,
    TARGET,
    features_without,
)
from pricewright.models.linear import LinearModel
from pricewright.operators.frames import create_local_dataframe
from pricewright.operators.huber import huber_slopes
from pricewright.operators.lookup import lookup_join
from pricewright.operators.moments import moments, moments_by
from pricewright.sources.workspace import checkpointed

HUBER_THRESHOLD = 10.0
# Per-row errors and fit statistics below these tolerances are floating-point noise.
_ERROR_TOLERANCE = 1e-6
_FIT_TOLERANCE = 1e-4


def baseline_errors(clean: DataFrame) -> DataFrame:
    """Evaluate three heuristic baselines with the same error metrics as the models.

    The 'formula' baseline is nearly exact, which shows how much the target leaks into the discount.
    """
    avg_discounts = clean.groupBy("category").agg(
        expr("avg(discount_percentage) AS usual_discount")
    )
    baselines = {
        "list_price": col("actual_price"),
        "formula": formula_price("actual_price", "discount_percentage"),
        "category_discount": formula_price("actual_price", "usual_discount"),
    }
    errors_df = (
        lookup_join(clean, avg_discounts, ["category"])
        .withColumns(baselines)
        .withColumns(
            {
                name: zero_below(f"{TARGET} - {name}", _ERROR_TOLERANCE)
                for name in baselines
            }
        )
    )
    metric_structs = [
        struct(
            lit(name).alias("baseline"),
            expr("count(*) AS n_listings"),
            r2(TARGET, name).alias("r2"),
            *error_metrics(TARGET, name),
        )
        for name in baselines
    ]
    return errors_df.agg(array(*metric_structs).alias("baselines")).select(
        inline("baselines")
    )


def feature_ablation(df: DataFrame) -> DataFrame:
    """Evaluate linear fits on all observed features and with each dropped, in two passes total."""
    observed_features = features_without(*SYNTHETIC_FEATURES)
    ablations = {
        "none": (),
        **{name: (name,) for name in observed_features},
        "engineered": ENGINEERED_FEATURES,
    }
    train_moments = moments(df, [*observed_features, TARGET])

    def build_error_sql(excluded: tuple[str, ...]) -> str:
        features = features_without(*SYNTHETIC_FEATURES, *excluded)
        return f"{TARGET} - {LinearModel.fit(train_moments, features, TARGET).prediction()}"

    errors_df = df.selectExpr(
        TARGET,
        *(
            f"{build_error_sql(excluded)} AS without_{label}"
            for label, excluded in ablations.items()
        ),
    )
    metric_structs = [
        struct(
            lit(label).alias("dropped"),
            expr("count(*) AS n_listings"),
            # Cap at the full model's R2: dropping features can only raise it through rounding.
            least(r2(TARGET, f"without_{label}"), r2(TARGET, "without_none")).alias(
                "r2"
            ),
            rmse(f"without_{label}").alias("rmse"),
        )
        for label in ablations
    ]
    metrics_df = errors_df.agg(array(*metric_structs).alias("fits")).select(
        inline("fits")
    )
    return metrics_df.withColumn("rmse", zero_below("rmse", _FIT_TOLERANCE))


def price_lines(clean: DataFrame, by: str = "category") -> DataFrame:
    """Fit and evaluate a least-squares regression of selling price on list price per group."""
    both_vary = (
        f"min(actual_price) < max(actual_price) AND min({TARGET}) < max({TARGET})"
    )
    slope = f"try_divide(covar_pop(actual_price, {TARGET}), var_pop(actual_price))"
    coefficients_df = (
        clean.groupBy(by)
        .agg(
            expr(f"IF({both_vary}, {slope}, 0) AS slope"),
            expr("avg(actual_price) AS mean_list_price"),
            expr(
                f"least(greatest(avg({TARGET}), min({TARGET})), max({TARGET})) AS mean_price"
            ),
        )
        .selectExpr(by, "slope", "mean_price - slope * mean_list_price AS intercept")
    )
    error = f"{TARGET} - (intercept + slope * actual_price)"
    metrics_df = (
        lookup_join(clean, coefficients_df, [by])
        .groupBy(by)
        .agg(
            expr("count(*) AS n_listings"),
            expr("max(slope) AS slope"),
            expr("max(intercept) AS intercept"),
            r2(TARGET, error).alias("r2"),
            rmse(error).alias("rmse"),
        )
    )
    return metrics_df.withColumns(
        {name: zero_below(name, _FIT_TOLERANCE) for name in ("intercept", "r2", "rmse")}
    )


def fit_paid_ratios(
    clean: DataFrame, by: str = "category", threshold: float = HUBER_THRESHOLD
) -> DataFrame:
    """Fit the ratio of selling price to list price per group using the Huber loss.

    The loss is linear beyond `threshold` dollars, so fake list prices cannot dominate the fit.
    """
    price_pairs = checkpointed(
        clean.groupBy(by, "actual_price", TARGET).agg(expr("count(*) AS n"))
    )
    slopes = huber_slopes(price_pairs, "actual_price", TARGET, by, threshold)
    return (
        lookup_join(price_pairs, slopes, [by])
        .groupBy(by)
        .agg(
            expr("sum(n) AS n_listings"),
            expr("max(slope) AS paid_ratio"),
            expr(
                f"sum(n * abs({TARGET} - coalesce(slope, 0) * actual_price)) / sum(n) AS mae"
            ),
        )
    )


def monthly_backtest(clean: DataFrame) -> DataFrame:
    """Backtest a leakage-free linear model on each month, training on all earlier months.

    One pass computes monthly moments, whose cumulative sums give the expanding training windows.
    A second pass evaluates each month with its own model.
    """
    features = ("actual_price", "log_actual_price")
    df = clean.filter(f"seen_at IS NOT NULL AND {HAS_ALL_FEATURES}").selectExpr(
        "trunc(date(seen_at), 'month') AS month_start", *features, TARGET
    )
    monthly_moments = dict(
        sorted(moments_by(df, [*features, TARGET], "unix_date(month_start)").items())
    )
    # Fitting three parameters requires at least three distinct list prices.
    first_seen_df = df.groupBy("actual_price").agg(
        expr("min(unix_date(month_start)) AS month")
    )
    earliest_prices = first_seen_df.orderBy("month").limit(3).collect()

    model_params = []
    for month, train_moments in zip(
        list(monthly_moments)[1:], accumulate(monthly_moments.values())
    ):
        if len(earliest_prices) == 3 and earliest_prices[-1].month < month:
            model = LinearModel.fit(train_moments, features, TARGET)
            terms = model.coefficients, model.scaler.means, model.scaler.scales
            model_params.append((month, train_moments.count, model.intercept, *terms))
    models_df = create_local_dataframe(
        df.sparkSession,
        model_params,
        "month INT, train_rows BIGINT, intercept DOUBLE, "
        "weights ARRAY<DOUBLE>, means ARRAY<DOUBLE>, scales ARRAY<DOUBLE>",
    )
    terms = " + ".join(
        f"weights[{i}] * ({name} - means[{i}]) / scales[{i}]"
        for i, name in enumerate(features)
    )
    return (
        df.join(broadcast(models_df), expr("unix_date(month_start) = month"))
        .withColumn(
            "error", zero_below(f"{TARGET} - (intercept + {terms})", _ERROR_TOLERANCE)
        )
        .groupBy("month_start", "train_rows")
        .agg(expr("count(*) AS test_rows"), *error_metrics(TARGET, "error"))
    )
