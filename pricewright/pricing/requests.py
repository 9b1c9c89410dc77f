"""Parse, validate and score pricing requests, each with five free-text input fields."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from pricewright.functions.literals import sql_double
from pricewright.functions.parsing import parse_integer, parse_number
from pricewright.functions.prices import formula_price
from pricewright.listings.categories import CategoryMenu
from pricewright.listings.cleaning import with_price_features
from pricewright.models.contributions import with_contributions
from pricewright.models.features import FEATURES, TARGET
from pricewright.models.price_models import PREDICTION_COLUMNS
from pricewright.models.saved import SavedModels
from pricewright.operators.frames import evaluate_once, run_in_parallel
from pricewright.operators.lookup import lookup_join
from pricewright.operators.quantiles import (
    distribution,
    exact_quantiles,
    quantile,
    value_counts,
)
from pricewright.operators.ranks import with_rank_counts
from pricewright.sources.tables import require_columns
from pricewright.sources.workspace import checkpointed


@dataclass(frozen=True)
class FieldRule:
    """Parser and inclusive valid range for a request field."""

    parse: Callable[[str], Column]
    low: int
    high: int | None = None

    def accepted(self, value_col: str) -> Column:
        """Return the parsed value if it is in range, otherwise null."""
        upper_bound_check = (
            "true" if self.high is None else f"{value_col} <= {self.high}"
        )
        return expr(
            f"IF({value_col} >= {self.low} AND {upper_bound_check}, {value_col}, NULL)"
        )


FIELD_RULES = {
    "category_number": FieldRule(parse_integer, 1),
    "actual_price": FieldRule(parse_number, 1),
    "discount_percentage": FieldRule(parse_number, 0, 90),
    "rating": FieldRule(parse_number, 1, 5),
    "rating_count": FieldRule(parse_integer, 0),
}
_VALUE_FIELDS = tuple(name for name in FIELD_RULES if name != "category_number")
# Prices within this tolerance count as equal, to allow for floating-point error in formula prices.
_PRICE_TOLERANCE = 1e-7


def parse_requests(requests: DataFrame) -> DataFrame:
    """Replace each raw field with its parsed value, or with null if it fails validation.

    Adds `errors`, the names of the invalid fields, and `typed`, the raw input strings. Both are
    null for a valid request.
    """
    require_columns(requests, ["request_id", *FIELD_RULES], "requests")
    raw_requests = requests.withColumn("typed", struct(*FIELD_RULES)).drop(*FIELD_RULES)
    parsed_cols = {
        name: rule.parse(f"typed.{name}") for name, rule in FIELD_RULES.items()
    }
    validated_cols = {name: rule.accepted(name) for name, rule in FIELD_RULES.items()}
    invalid_fields_sql = ", ".join(
        f"IF({name} IS NULL, '{name}', NULL)" for name in FIELD_RULES
    )
    return (
        evaluate_once(raw_requests, parsed_cols)
        .withColumns(validated_cols)
        .withColumn("errors", expr(f"nullif(concat_ws(',', {invalid_fields_sql}), '')"))
        .withColumn("typed", expr("IF(errors IS NULL, NULL, typed)"))
    )


def parse_unique_requests(requests: DataFrame) -> DataFrame:
    """Apply `parse_requests` and deduplicate the result."""
    return (
        parse_requests(requests)
        .select("request_id", *FIELD_RULES, "errors", "typed")
        .distinct()
    )


def rejected_requests(parsed_requests: DataFrame) -> DataFrame:
    """Return invalid requests with their `errors` and raw input strings."""
    return parsed_requests.filter("errors IS NOT NULL").select(
        "request_id", "errors", "typed.*"
    )


def build_request_features(parsed_requests: DataFrame, menu: CategoryMenu) -> DataFrame:
    """Return the category, model features and model-free `formula_price` of valid requests."""
    valid_requests = parsed_requests.filter("errors IS NULL")
    encoded = valid_requests.withColumn(
        "category_encoded", menu.code_of_number("category_number")
    )
    return with_price_features(encoded).select(
        "request_id",
        menu.category("category_encoded").alias("category"),
        *FEATURES,
        formula_price("actual_price", "discount_percentage").alias("formula_price"),
    )


def priced_requests(parsed_requests: DataFrame, saved_models: SavedModels) -> DataFrame:
    """Return valid requests with their values, formula price and predictions clipped at zero."""
    predictions = saved_models.models.predict_table(
        build_request_features(parsed_requests, saved_models.menu)
    )
    clipped_cols = map(_clip_at_zero, PREDICTION_COLUMNS)
    return predictions.select(
        "request_id", "category", *_VALUE_FIELDS, "formula_price", *clipped_cols
    )


def _clip_at_zero(price: str) -> Column:
    return expr(f"IF({price} < 0, 0, {price}) AS {price}")


def build_responses(priced: DataFrame, rejected: DataFrame) -> DataFrame:
    """Union the prices and errors of all requests, with nulls where a column does not apply."""
    errors = rejected.select("request_id", "errors")
    return errors.unionByName(priced.drop(*_VALUE_FIELDS), allowMissingColumns=True)


def explain_prices(parsed_requests: DataFrame, saved_models: SavedModels) -> DataFrame:
    """Return each feature's value and dollar contribution over the base price per valid request."""
    forest = saved_models.models.forest
    features = build_request_features(parsed_requests, saved_models.menu).select(
        "request_id", *forest.features
    )
    predictions = forest.predict_table(features, "pred_forest")
    explained = with_contributions(predictions, forest, saved_models.forest_path)
    stack_args = ", ".join(
        f"'{name}', double({name}), contributions[{index}]"
        for index, name in enumerate(forest.features)
    )
    return explained.select(
        "request_id",
        expr(
            f"stack({len(forest.features)}, {stack_args}) AS (feature, feature_value, contribution)"
        ),
        "base_price",
        _clip_at_zero("pred_forest"),
    )


def compute_market_position(
    parsed_requests: DataFrame, clean_listings: DataFrame
) -> DataFrame:
    """Rank each valid request against the clean listings in its category.

    `n_cheaper` counts how many of those `n_listings` sell below its formula price. `in_range`
    indicates whether its list price is within their range; outside it, the models extrapolate.
    """
    list_price_aggs = [
        expr("min(actual_price) AS low"),
        expr("max(actual_price) AS high"),
    ]
    price_counts = checkpointed(
        value_counts(clean_listings, TARGET, ["category"], also=list_price_aggs)
    )
    category_stats = price_counts.groupBy("category").agg(
        expr("sum(n) AS n_listings"), expr("min(low) AS low"), expr("max(high) AS high")
    )
    request_prices = build_request_features(
        parsed_requests, CategoryMenu.of(price_counts)
    ).selectExpr(
        "request_id",
        "category",
        "actual_price",
        "formula_price",
        f"formula_price - {_PRICE_TOLERANCE}D AS {TARGET}",
    )
    ranked = with_rank_counts(
        checkpointed(request_prices), price_counts, TARGET, ["category"]
    )
    return lookup_join(ranked, category_stats, ["category"]).selectExpr(
        "request_id",
        "category",
        "formula_price",
        "coalesce(n_listings, 0) AS n_listings",
        "coalesce(n_before, 0) AS n_cheaper",
        "(actual_price BETWEEN low AND high) IS TRUE AS in_range",
    )


def compute_price_intervals(
    parsed_requests: DataFrame, saved_models: SavedModels, coverage: float = 0.9
) -> DataFrame:
    """Compute forest prediction intervals calibrated to `coverage` on each category's test set.

    A category without test listings falls back to the margin across all test listings.
    """
    abs_errors = saved_models.predictions.filter("is_test").selectExpr(
        "category", f"abs({TARGET} - pred_forest) AS miss"
    )

    def compute_category_margins() -> DataFrame:
        by_category = distribution(abs_errors, "miss", ["category"]).groupBy("category")
        return checkpointed(by_category.agg(quantile("miss", coverage).alias("margin")))

    def predict_forest_prices() -> DataFrame:
        # Checkpoint because prediction reads the requests repeatedly and validation is expensive.
        features = checkpointed(
            build_request_features(parsed_requests, saved_models.menu).drop(
                "formula_price"
            )
        )
        return saved_models.forest.predict_table(features, "pred_forest")

    predictions, category_margins, (global_margin,) = run_in_parallel(
        saved_models.spark,
        predict_forest_prices,
        compute_category_margins,
        lambda: exact_quantiles(abs_errors, "miss", [coverage]),
    )
    with_margins = lookup_join(predictions, category_margins, ["category"])
    margin = expr(f"coalesce(margin, {sql_double(global_margin)}) AS margin")
    return with_margins.select(
        "request_id", "category", _clip_at_zero("pred_forest"), margin
    ).selectExpr(
        "*",
        "IF(pred_forest < margin, 0, pred_forest - margin) AS low_price",
        "pred_forest + margin AS high_price",
    )
