"""Exact and approximate percent ranks, and the distance between distributions."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from pricewright.operators.binning import with_step_value
from pricewright.operators.lookup import lookup_join
from pricewright.operators.quantiles import distribution
from pricewright.operators.running_totals import running_totals

# Average rank of tied values divided by the total count. Capped at 1 because a value that is
# not in the population can exceed its maximum.
_PERCENT_RANK = "least(1D, (n_before + (n + 1) / 2) / n_total)"


def with_percent_rank(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add each value's percent rank, averaging ties. Null values get a null rank.

    For 10, 20, 20, 40 this gives 0.25, 0.625, 0.625, 1, unlike `percent_rank` or `cume_dist`.
    """
    return with_percent_rank_lookup(
        df, distribution(df, value_col), value_col, output_col
    )


def with_percent_rank_lookup(
    df: DataFrame, population: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Look up percent ranks in `population`, a `distribution` that must contain every value."""
    ranks = population.selectExpr(value_col, f"{_PERCENT_RANK} AS {output_col}")
    # The population excludes nulls, so assume that null is a skewed join key.
    key_counts = population.selectExpr(value_col, "n AS key_rows")
    return lookup_join(
        df,
        ranks,
        [value_col],
        key_counts.union(population.selectExpr("NULL", "sum(n)")),
    )


def with_rank_counts(
    df: DataFrame, population: DataFrame, value_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add per-group population counts below (`n_before`) and equal to (`n`) each row's value.

    `population` is a `value_counts` result; the group size is added as `n_total`. The values of
    `df` are unioned into the population with zero weight, which avoids a range join.
    """
    join_keys = [*keys, value_col]
    lookup_values = df.filter(f"{value_col} IS NOT NULL").selectExpr(
        *join_keys, "0L AS n", "true AS asked"
    )
    combined_counts = (
        lookup_values.unionByName(
            population.selectExpr(*join_keys, "n", "false AS asked")
        )
        .groupBy(join_keys)
        .agg(expr("sum(n) AS n"), expr("bool_or(asked) AS asked"))
    )
    rank_counts = (
        running_totals(combined_counts, keys, value_col, ["n"])
        .filter("asked")
        .drop("asked")
    )
    return lookup_join(df, rank_counts, join_keys)


def with_population_percent_rank(
    df: DataFrame, population: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Add the percent rank of arbitrary values against a fixed `value_counts` population."""
    return with_rank_counts(df, population, value_col).selectExpr(
        *df.columns, f"IF(n_total > 0, {_PERCENT_RANK}, NULL) AS {output_col}"
    )


def with_approx_percent_rank(
    df: DataFrame, value_col: str, output_col: str, max_error: float = 0.004
) -> DataFrame:
    """Add an approximate percent rank using a single quantile sketch and no join.

    The sketch gives evenly spaced quantiles. A frequent value spans several of them, so its
    rank is the midpoint of that span, consistent with averaging ties.
    """
    n_quantiles = math.ceil(1 / max_error)
    probabilities_sql = ", ".join(
        f"{(i + 0.5) / n_quantiles}D" for i in range(n_quantiles)
    )
    n_values, quantiles = df.selectExpr(
        f"count({value_col})",
        f"approx_percentile({value_col}, array({probabilities_sql}), {10 * n_quantiles}) AS grid",
    ).first()
    if not n_values:
        return df.withColumn(output_col, lit(None).cast("double"))

    def estimate_rank(value: float) -> float:
        midpoint = (bisect_left(quantiles, value) + bisect_right(quantiles, value)) / 2
        return min(1.0, midpoint / n_quantiles + 0.5 / n_values)

    lower_bounds = sorted(
        {-math.inf, *quantiles, *(math.nextafter(q, math.inf) for q in quantiles)}
    )
    return with_step_value(
        df,
        value_col,
        {bound: estimate_rank(bound) for bound in lower_bounds},
        output_col,
    )


def compute_ks_distance(
    df: DataFrame, value_col: str, is_new: str, keys: Sequence[str]
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance `max_gap` between old and new rows per group.

    Also returns the sample sizes `n_old` and `n_new`. The distance is null if either is zero.
    """
    counts = df.groupBy(*keys, value_col).agg(
        expr(f"count_if(NOT {is_new}) AS old"), expr(f"count_if({is_new}) AS new")
    )
    cdf_diff = "try_divide(old_before + old, old_total) - try_divide(new_before + new, new_total)"
    return (
        running_totals(counts, keys, value_col, ["old", "new"])
        .groupBy(*keys)
        .agg(
            expr("sum(old) AS n_old"),
            expr("sum(new) AS n_new"),
            expr(f"max(abs({cdf_diff})) AS max_gap"),
        )
    )
