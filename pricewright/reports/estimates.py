"""Approximate statistics from fixed-size sketches, for when exact reports are too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, percentile_approx

from pricewright.functions.literals import sql_double
from pricewright.functions.text import normalize_text
from pricewright.listings.cleaning import TRIM_QUANTILES, TrimBounds
from pricewright.models.features import TARGET

# A quantile sketch with accuracy A has a relative rank error of at most 1/A.
_BOUNDS_ACCURACY = 5000
_QUARTILE_ACCURACY = 1000
# Theta sketches of 2^14 entries count exactly up to that size, with a standard error of 0.8% above.
_SKETCH_BITS = 14


def approx_trim_bounds(priced: DataFrame) -> DataFrame:
    """Return one row with estimated trim bounds and the exact count of listings within them."""
    quantiles_expr = percentile_approx(TARGET, list(TRIM_QUANTILES), _BOUNDS_ACCURACY)
    quantiles = priced.agg(quantiles_expr).first()[0]
    bounds = TrimBounds(*(quantiles or (None, None)))
    return priced.selectExpr(
        "count(*) AS priced_rows",
        f"{sql_double(bounds.low)} AS low_bound",
        f"{sql_double(bounds.high)} AS high_bound",
        f"count_if({bounds.condition}) AS kept_rows",
    )


def approx_quartiles(priced: DataFrame, group_col: str = "category") -> DataFrame:
    """Compute approximate quartiles and exact min/max selling prices per group in one pass."""
    price_stats = priced.groupBy(group_col).agg(
        expr("count(*) AS n_listings"),
        F.min(TARGET).alias("min_price"),
        percentile_approx(TARGET, [0.25, 0.5, 0.75], _QUARTILE_ACCURACY).alias(
            "quartiles"
        ),
        F.max(TARGET).alias("max_price"),
    )
    return price_stats.selectExpr(
        group_col,
        "n_listings",
        "min_price",
        "quartiles[0] AS q1",
        "quartiles[1] AS median_price",
        "quartiles[2] AS q3",
        "max_price",
    )


def approx_distinct_products(
    listings: DataFrame, group_col: str = "category"
) -> DataFrame:
    """Estimate distinct product, brand and merchant counts per group.

    A theta sketch retains the smallest hashes it has seen, so duplicates and row order do not
    affect the estimates.
    """
    source_cols = {
        "n_products": "item_name",
        "n_brands": "brand",
        "n_merchants": "merchant",
    }
    normalized = listings.withColumns(
        {
            column: normalize_text(column, missing=None)
            for column in source_cols.values()
        }
    )

    def distinct_count_sql(column: str) -> str:
        return f"theta_sketch_estimate(theta_sketch_agg(nullif({column}, ''), {_SKETCH_BITS}))"

    return normalized.groupBy(group_col).agg(
        expr("count(*) AS n_listings"),
        *(
            expr(f"{distinct_count_sql(column)} AS {alias}")
            for alias, column in source_cols.items()
        ),
    )
