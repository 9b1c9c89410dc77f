"""Exact, non-iterative Huber regression through the origin."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pricewright.functions.literals import sql_double
from pricewright.operators.running_totals import running_totals

# A gradient this small relative to its summed terms is treated as floating-point noise.
_NUMERICAL_TOLERANCE = 1e-13


def huber_slopes(
    points_df: DataFrame, x: str, y: str, group_col: str, threshold: float
) -> DataFrame:
    """Return the `slope` b that minimizes the Huber loss of y - b * x for each group.

    Column `n` of `points_df` holds each point's row count. If the minimum spans an interval, its
    midpoint is returned. Groups where x is always zero are omitted.

    The loss is minimized where its negative gradient (`pull`), the sum of
    x * clip(y - b * x, -threshold, threshold), is zero. The gradient is piecewise linear in b, with
    breakpoints where a point's absolute residual crosses the threshold. Running totals give the
    gradient at each breakpoint, and the root is interpolated between two adjacent breakpoints.
    """
    delta = sql_double(threshold)
    # (x, y) and (-x, -y) contribute the same gradient, so x can be made positive.
    normalized_df = points_df.filter(f"{x} != 0").selectExpr(
        group_col, "n", f"abs({x}) AS x", f"sign({x}) * {y} AS y"
    )
    # Sweep the slopes in descending order. Points with extreme x have breakpoints near zero, so
    # they come last and their large terms cannot cause precision loss in the earlier sums.
    breakpoints_df = (
        normalized_df.selectExpr(
            group_col,
            f"n * x * {delta} / 2 AS reach",
            f"""stack(2,
                -(y + {delta}) / x, n * x * ({delta} + y), n * x * x,
                -(y - {delta}) / x, n * x * ({delta} - y), -n * x * x) AS (descent, level, tilt)""",
        )
        .groupBy(group_col, "descent")
        .agg(
            *(F.sum(name).alias(name) for name in ("reach", "level", "tilt")),
            expr("sum(abs(level)) AS bulk"),
        )
    )
    gradients_df = running_totals(
        breakpoints_df, [group_col], "descent", ["reach", "level", "tilt", "bulk"]
    ).selectExpr(
        group_col,
        "-descent AS b",
        "level_before + tilt_before * descent - reach_total AS pull",
        f"{_NUMERICAL_TOLERANCE}D * (bulk_before + reach_total) AS noise",
    )
    below_root = "FILTER (WHERE pull > noise)"
    above_root = "FILTER (WHERE pull < -noise)"
    at_root = "FILTER (WHERE abs(pull) <= noise)"
    return (
        gradients_df.groupBy(group_col)
        .agg(
            expr(f"(min(b) {at_root} + max(b) {at_root}) / 2 AS midpoint"),
            expr(f"max(b) {below_root} AS low"),
            expr(f"max_by(pull, b) {below_root} AS low_pull"),
            expr(f"min(b) {above_root} AS high"),
            expr(f"min_by(pull, b) {above_root} AS high_pull"),
        )
        .selectExpr(
            group_col,
            "coalesce(midpoint, low + (high - low) * low_pull / (low_pull - high_pull)) AS slope",
        )
    )
