"""Equal-width histograms and density grids."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise, product

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from pricewright.functions.literals import sql_double_array
from pricewright.operators.frames import create_local_dataframe


def with_step_value(
    df: DataFrame, value_expr: str, steps: Mapping[float, float], output: str
) -> DataFrame:
    """Add a column that evaluates a step function at `value_expr`, using binary search.

    `steps` maps inclusive lower bounds to outputs. The first step also covers all smaller values.
    """
    lower_bounds = sorted(bound for bound in steps if bound < math.inf)
    step_values = [steps[bound] for bound in lower_bounds]
    inner_splits = [bound + 0.0 for bound in lower_bounds[1:]]
    if not inner_splits:
        inner_splits, step_values = [0.0], step_values * 2
    bucketizer = Bucketizer(
        splits=[-math.inf, *inner_splits, math.inf],
        inputCol="_step_input",
        outputCol="_step",
    )
    # Adding zero normalizes -0.0 to 0.0; the binary search would otherwise treat them as distinct.
    bucketed_df = bucketizer.transform(
        df.selectExpr("*", f"{value_expr} + 0D AS _step_input")
    )
    result_expr = f"{sql_double_array(step_values)}[int(_step)]"
    return bucketed_df.selectExpr(
        "* EXCEPT (_step_input, _step)", f"{result_expr} AS {output}"
    )


@dataclass(frozen=True)
class Axis:
    """Bin edges for a column. Bins are [lower, upper), except the last, which includes both edges."""

    column: str
    edges: tuple[float, ...]

    @classmethod
    def spanning(
        cls, column: str, low: float | None, high: float | None, n_bins: int
    ) -> Axis:
        """Create equal-width bins, or none if `low` is None. A zero-width range is widened to 1."""
        if low is None:
            return cls(column, ())
        if low == high:
            low, high = low - 0.5, high + 0.5
        width = (high - low) / n_bins
        return cls(column, (low, *(low + i * width for i in range(1, n_bins)), high))

    @property
    def bins(self) -> list[tuple[int, float, float]]:
        """Each bin's index, lower edge and upper edge."""
        return [(i, *edges) for i, edges in enumerate(pairwise(self.edges))]

    def assign(self, df: DataFrame, output: str) -> DataFrame:
        """Add the bin index. Comparing values directly to `edges` keeps the two consistent."""
        steps = {lower: i for i, lower, _ in self.bins} or {0.0: None}
        binned_df = with_step_value(df, self.column, steps, output)
        return binned_df.withColumn(output, expr(f"int({output})"))


def fit_axes(df: DataFrame, columns: list[str], n_bins: int) -> list[Axis]:
    """Build an axis spanning each column's minimum to maximum, in a single pass."""
    ranges = df.selectExpr(
        *(f"array(min({name}), max({name}))" for name in columns)
    ).first()
    return [
        Axis.spanning(name, *bounds, n_bins) for name, bounds in zip(columns, ranges)
    ]


def with_bins(df: DataFrame, axes: Mapping[str, Axis]) -> DataFrame:
    """Add a `<key>_bin` column for each entry in `axes`."""
    for name, axis in axes.items():
        df = axis.assign(df, f"{name}_bin")
    return df


def density_grid(
    df: DataFrame, axes: Mapping[str, Axis], weight: str = "1L"
) -> DataFrame:
    """Return the row count `n`, weighted by `weight`, for every grid cell, including empty ones.

    Each axis contributes the columns `<key>_bin`, `<key>_low` and `<key>_high`.
    """
    bin_cols = [f"{name}_bin" for name in axes]
    schema = ", ".join(
        f"{name}_bin INT, {name}_low DOUBLE, {name}_high DOUBLE" for name in axes
    )
    all_cells = (
        sum(bins, ()) for bins in product(*(axis.bins for axis in axes.values()))
    )
    counts_df = with_bins(df, axes).groupBy(bin_cols).agg(expr(f"sum({weight}) AS n"))
    grid_df = create_local_dataframe(df.sparkSession, all_cells, schema)
    return grid_df.join(broadcast(counts_df), bin_cols, "left").fillna(0, ["n"])


def histogram(
    df: DataFrame, value_col: str, n_bins: int, weight: str = "1L"
) -> DataFrame:
    """Return `bin`, `lower_edge`, `upper_edge` and `n` per bin; empty if there are no values."""
    (axis,) = fit_axes(df, [value_col], n_bins)
    return density_grid(df, {"value": axis}, weight).toDF(
        "bin", "lower_edge", "upper_edge", "n"
    )
