"""Exact, linearly interpolated quantiles.

Spark's `percentile` collects all distinct values of a group in one buffer. This module counts
values first, which collapses duplicates into one row before any shuffle, then computes each
quantile from the cumulative counts with a regular aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from pricewright.functions.literals import sql_double
from pricewright.operators.running_totals import running_totals


def value_counts(
    rows: DataFrame,
    value: str,
    keys: Sequence[str] = (),
    weight: str = "1L",
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return the row count `n` for each group and non-null value.

    `weight` is each input row's frequency weight; `also` lists additional aggregates to compute.
    """
    non_null_df = rows.filter(f"{value} IS NOT NULL")
    return non_null_df.groupBy(*keys, value).agg(expr(f"sum({weight}) AS n"), *also)


def distribution(
    rows: DataFrame,
    value: str,
    keys: Sequence[str] = (),
    weight: str = "1L",
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return `value_counts` plus per-group `n_before` (rows with a smaller value) and `n_total`."""
    return running_totals(
        value_counts(rows, value, keys, weight, also), keys, value, ["n"]
    )


def quantile(value: str, probability: float) -> Column:
    """Aggregate a `distribution` to the value at zero-based position probability * (n - 1)."""
    position = f"({sql_double(probability)} * (n_total - 1))"
    lower = f"max(IF(n_before <= floor({position}), {value}, NULL))"
    upper = f"max(IF(n_before <= ceil({position}), {value}, NULL))"
    return expr(f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))")


def quantiles_from_distribution(
    distribution_df: DataFrame, value: str, probabilities: Sequence[float]
) -> tuple[float | None, ...]:
    """Return the quantiles of a single-group `distribution`, or all None if it is empty."""
    quantile_cols = [
        quantile(value, p).alias(f"q{i}") for i, p in enumerate(probabilities)
    ]
    return tuple(distribution_df.agg(*quantile_cols).first())


def exact_quantiles(
    rows: DataFrame, value: str, probabilities: Sequence[float], weight: str = "1L"
) -> tuple[float | None, ...]:
    """Return the quantiles of an entire column, or all None if it has no non-null values."""
    return quantiles_from_distribution(
        distribution(rows, value, weight=weight), value, probabilities
    )
