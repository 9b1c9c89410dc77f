"""Box-plot statistics and outlier detection using the interquartile range (IQR)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pricewright.operators.lookup import lookup_join
from pricewright.operators.quantiles import distribution, quantile
from pricewright.sources.workspace import checkpointed

IQR_MULTIPLIER = 1.5
# Floating-point error can push a value that is exactly on a fence slightly outside it.
FENCE_TOLERANCE = 1e-6


def _compute_quartiles_and_fences(
    distribution_df: DataFrame, value_col: str, group_col: str
) -> DataFrame:
    """Compute quartiles and Tukey fences for each group of a `distribution`."""
    quartiles_df = distribution_df.groupBy(group_col).agg(
        quantile(value_col, 0.25).alias("q1"),
        quantile(value_col, 0.5).alias("median"),
        quantile(value_col, 0.75).alias("q3"),
    )
    return quartiles_df.selectExpr(
        "*",
        f"q1 - {IQR_MULTIPLIER}D * (q3 - q1) AS low_fence",
        f"q3 + {IQR_MULTIPLIER}D * (q3 - q1) AS high_fence",
    )


def _is_outlier_sql(value_col: str) -> str:
    low = f"low_fence - {FENCE_TOLERANCE}D"
    high = f"high_fence + {FENCE_TOLERANCE}D"
    return f"({value_col} < {low} OR {value_col} > {high})"


def box_stats(
    df: DataFrame, value_col: str, group_col: str, weight: str = "1L"
) -> DataFrame:
    """Compute `n`, `q1`, `median`, `q3`, `low_whisker`, `high_whisker` and `n_outliers` per group.

    Whiskers extend to the most extreme values within the fences and never end inside the box.
    Rows are weighted by `weight`.
    """
    distribution_df = distribution(df, value_col, [group_col], weight)
    inlier_filter = f"FILTER (WHERE NOT {_is_outlier_sql(value_col)})"
    return (
        lookup_join(
            distribution_df,
            _compute_quartiles_and_fences(distribution_df, value_col, group_col),
            [group_col],
        )
        .groupBy(group_col)
        .agg(
            expr("sum(n) AS n"),
            *(F.max(name).alias(name) for name in ("q1", "median", "q3")),
            expr(f"least(min({value_col}) {inlier_filter}, max(q1)) AS low_whisker"),
            expr(
                f"greatest(max({value_col}) {inlier_filter}, max(q3)) AS high_whisker"
            ),
            expr(f"sum(IF({_is_outlier_sql(value_col)}, n, 0)) AS n_outliers"),
        )
    )


def find_iqr_outliers(df: DataFrame, value_col: str, group_col: str) -> DataFrame:
    """Return the rows outside their group's fences, with the `side` and the `fence` exceeded."""
    fences_df = _compute_quartiles_and_fences(
        distribution(df, value_col, [group_col]), value_col, group_col
    )
    return (
        lookup_join(df, fences_df, [group_col])
        .filter(_is_outlier_sql(value_col))
        .selectExpr(
            *df.columns,
            f"IF({value_col} < low_fence, 'low', 'high') AS side",
            f"IF({value_col} < low_fence, low_fence, high_fence) AS fence",
        )
    )


def trim_until_stable(df: DataFrame, value_col: str, group_col: str) -> DataFrame:
    """Iteratively remove each group's outliers and recompute its fences until no outliers remain.

    Returns `n_start`, `n_kept`, `n_trims` (iterations that removed rows), and the `low`, `median`
    and `high` of the remaining values for each group.

    The remaining values are always a contiguous range of the group's sorted values. They are
    therefore counted and sorted once, and each iteration only updates a table of range bounds.
    """
    distribution_df = checkpointed(distribution(df, value_col, [group_col]))

    def filter_to_ranges(ranges_df: DataFrame) -> DataFrame:
        """Restrict the distribution to the given rank ranges."""
        return (
            lookup_join(
                distribution_df.withColumnRenamed("n_total", "n_start"),
                ranges_df,
                [group_col],
            )
            .withColumn("n_before", expr("n_before - skipped"))
            .filter("n_before >= 0 AND n_before < n_total")
        )

    ranges_df = distribution_df.filter("n_before = 0").selectExpr(
        group_col, "0L AS skipped", "n_total", "0 AS n_trims", "true AS moved"
    )
    while not ranges_df.filter("moved").isEmpty():
        remaining_df = filter_to_ranges(ranges_df)
        ranges_df = checkpointed(
            lookup_join(
                remaining_df,
                _compute_quartiles_and_fences(remaining_df, value_col, group_col),
                [group_col],
            )
            .filter(f"NOT {_is_outlier_sql(value_col)}")
            .groupBy(group_col)
            .agg(
                expr("min(skipped + n_before) AS skipped"),
                expr("sum(n) < max(n_total) AS moved"),
                expr("max(n_trims) + int(sum(n) < max(n_total)) AS n_trims"),
                expr("sum(n) AS n_total"),
            )
        )
    return (
        filter_to_ranges(ranges_df)
        .groupBy(group_col)
        .agg(
            F.max("n_start").alias("n_start"),
            F.sum("n").alias("n_kept"),
            F.max("n_trims").alias("n_trims"),
            F.min(value_col).alias("low"),
            quantile(value_col, 0.5).alias("median"),
            F.max(value_col).alias("high"),
        )
    )
