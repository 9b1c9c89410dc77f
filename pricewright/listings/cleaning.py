"""Price validation and outlier removal for listings.

A listing has *valid prices* if both amounts are numeric, not both zero, and the selling price does
not exceed the list price. It is *clean* if its selling price is also within the trim bounds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from pricewright.functions.literals import sql_double
from pricewright.functions.parsing import parse_number
from pricewright.functions.prices import (
    discount_percentage,
    log_price,
    price_discount_ratio,
)
from pricewright.functions.text import normalize_text
from pricewright.operators.frames import evaluate_once
from pricewright.operators.quantiles import exact_quantiles

TRIM_QUANTILES = (0.01, 0.99)

IS_COMPLETE = "abs(actual_price) + abs(discounted_price) > 0"
HAS_VALID_PRICES = f"{IS_COMPLETE} AND discounted_price <= actual_price"

PRICE_COLUMNS = (
    "actual_price",
    "discounted_price",
    "discount_percentage",
    "log_actual_price",
    "price_disc_ratio",
)
# Maps each text column of the clean table to (raw source column, whether to lowercase).
_TEXT_SOURCES = {
    "item_condition": ("item_condition", True),
    "availability": ("availability", True),
    "is_sale": ("is_sale", True),
    "brand": ("brand", False),
    "product_name": ("item_name", False),
    "categories_raw": ("categories", False),
}
TEXT_COLUMNS = tuple(_TEXT_SOURCES)


@dataclass(frozen=True)
class TrimBounds:
    """Inclusive selling price bounds for outlier removal. Both are None if no prices are valid."""

    low: float | None
    high: float | None

    @classmethod
    def of(
        cls,
        valid_df: DataFrame,
        probabilities: tuple[float, float] = TRIM_QUANTILES,
        weight: str = "1L",
    ) -> TrimBounds:
        """Compute bounds as exact selling price quantiles, counting each row as `weight` listings."""
        return cls(
            *exact_quantiles(valid_df, "discounted_price", probabilities, weight)
        )

    @property
    def condition(self) -> str:
        """SQL predicate matching selling prices within the bounds."""
        return f"discounted_price BETWEEN {sql_double(self.low)} AND {sql_double(self.high)}"


def with_price_features(df: DataFrame) -> DataFrame:
    """Add the features derived from `actual_price` and `discount_percentage`."""
    return df.withColumns(
        {
            "log_actual_price": log_price("actual_price"),
            "price_disc_ratio": price_discount_ratio(
                "actual_price", "discount_percentage"
            ),
        }
    )


def with_prices(listings: DataFrame) -> DataFrame:
    """Add the `PRICE_COLUMNS`, parsed and derived from the two raw amount strings."""
    parsed_df = evaluate_once(
        listings,
        {
            "actual_price": parse_number("amount_max"),
            "discounted_price": parse_number("amount_min"),
        },
    )
    discount = discount_percentage("actual_price", "discounted_price")
    return with_price_features(parsed_df.withColumn("discount_percentage", discount))


def with_normalized_text(listings: DataFrame) -> DataFrame:
    """Add or replace the `TEXT_COLUMNS`, trimming whitespace and filling nulls."""
    return listings.withColumns(
        {
            name: normalize_text(source, lower)
            for name, (source, lower) in _TEXT_SOURCES.items()
        }
    )


def filter_valid_prices(listings: DataFrame) -> DataFrame:
    """Add the `PRICE_COLUMNS` and keep only listings with valid prices."""
    return with_prices(listings).filter(HAS_VALID_PRICES)


def clean_listings(listings: DataFrame) -> DataFrame:
    """Drop listings with invalid or outlier prices. Trim bounds are computed eagerly from the input."""
    valid_df = filter_valid_prices(listings)
    return valid_df.filter(TrimBounds.of(valid_df).condition)


def rejection_reason(bounds: TrimBounds) -> Column:
    """Return the first failed check for a row from `with_prices`, or null if the row is clean."""
    return expr(f"""CASE
            WHEN amount_max IS NULL OR amount_min IS NULL THEN 'missing_amount'
            WHEN actual_price IS NULL OR discounted_price IS NULL THEN 'bad_amount'
            WHEN actual_price = 0 AND discounted_price = 0 THEN 'both_zero'
            WHEN discounted_price > actual_price THEN 'above_list_price'
            WHEN discounted_price < {sql_double(bounds.low)} THEN 'too_low'
            WHEN discounted_price > {sql_double(bounds.high)} THEN 'too_high'
            WHEN {bounds.low is None} THEN 'no_bounds'
        END""")


def with_rejection_reason(
    listings: DataFrame, bounds: TrimBounds | None = None
) -> DataFrame:
    """Add the `PRICE_COLUMNS` and a rejection `reason`, computing bounds from the input if omitted."""
    parsed_df = with_prices(listings)
    bounds = bounds or TrimBounds.of(parsed_df.filter(HAS_VALID_PRICES))
    return parsed_df.withColumn("reason", rejection_reason(bounds))
