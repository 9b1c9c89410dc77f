"""Means and covariances, the sufficient statistics for a least-squares fit.

Moments of disjoint groups can be merged, so one pass over a table supports fits on any union of
its groups and any subset of its columns.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pricewright.functions.literals import sql_double


@dataclass(frozen=True)
class Moments:
    """Row count, ranges, means and population covariances for a set of columns."""

    columns: tuple[str, ...]
    count: int
    low: np.ndarray
    high: np.ndarray
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def empty(cls, columns: Sequence[str]) -> Moments:
        """Return the moments of an empty dataset."""
        zeros = np.zeros(len(columns))
        return cls(tuple(columns), 0, zeros, zeros, zeros, np.diag(zeros))

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two disjoint sets of rows (Chan, Golub and LeVeque, 1979)."""
        if not self.count or not other.count:
            return self if self.count else other
        count = self.count + other.count
        other_weight = other.count / count
        self_weight = self.count / count
        delta = other.mean - self.mean
        within_covariance = (
            self_weight * self.covariance + other_weight * other.covariance
        )
        return Moments(
            self.columns,
            count,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            self.mean + other_weight * delta,
            within_covariance + self_weight * other_weight * np.outer(delta, delta),
        )

    @property
    def deviation(self) -> np.ndarray:
        """Population standard deviations; exactly 0 for constant columns."""
        return np.where(self.low < self.high, np.sqrt(np.diag(self.covariance)), 0.0)


def moments_by(
    df: DataFrame, columns: Sequence[str], group_expr: str
) -> dict[Any, Moments]:
    """Compute the moments of non-null columns for each value of `group_expr`, such as a month.

    Each covariance matrix row is aggregated as a separate group. One aggregate for the whole matrix
    compiles to a method too large for the JVM to optimize, and runs about twenty times slower.
    """
    value_exprs = ", ".join(f"double({name})" for name in columns)
    covariance_exprs = ", ".join(
        f"covar_pop(value, point[{i}])" for i in range(len(columns))
    )
    summary_df = (
        df.selectExpr(f"{group_expr} AS part", f"array({value_exprs}) AS point")
        .selectExpr("*", "posexplode(point) AS (place, value)")
        .groupBy("part", "place")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("array(min(value), max(value), avg(value)) AS levels"),
            F.expr(f"array({covariance_exprs}) AS covariances"),
        )
    )
    rows_by_group = defaultdict(list)
    for row in sorted(summary_df.collect(), key=lambda row: row.place):
        rows_by_group[row.part].append(row)
    return {
        group: _moments_from_rows(columns, group_rows)
        for group, group_rows in rows_by_group.items()
    }


def moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of non-null columns over all rows.

    The first pass computes the means and the second sums the centered products. These sums need no
    grouping, so they are cheaper than the single pass in `moments_by`.
    """
    value_exprs = [f"double({name})" for name in columns]
    summary_exprs = (
        f"array(min({expr}), max({expr}), avg({expr}))" for expr in value_exprs
    )
    count, *column_stats = df.selectExpr("count(*)", *summary_exprs).first()
    if not count:
        return Moments.empty(columns)
    low, high, mean = _compute_ranges_and_means(column_stats)
    centered_exprs = (
        f"{expr} - {sql_double(mean[i])} AS d{i}" for i, expr in enumerate(value_exprs)
    )
    pairs = np.triu_indices(len(columns))
    covariance_exprs = (
        f"sum(d{left} * d{right}) / {count}" for left, right in zip(*pairs)
    )
    covariance = np.empty((len(columns), len(columns)))
    covariance[pairs] = covariance.T[pairs] = (
        df.selectExpr(*centered_exprs).selectExpr(*covariance_exprs).first()
    )
    return Moments(tuple(columns), count, low, high, mean, covariance)


def _compute_ranges_and_means(
    column_stats: Sequence[Sequence[float]],
) -> tuple[np.ndarray, ...]:
    low, high, mean = np.array(column_stats).T
    # Rounding error can push the mean of a constant column slightly outside its range.
    return low, high, np.clip(mean, low, high)


def _moments_from_rows(columns: Sequence[str], rows: Sequence[Row]) -> Moments:
    low, high, mean = _compute_ranges_and_means([row.levels for row in rows])
    covariance = np.array([row.covariances for row in rows])
    return Moments(
        tuple(columns), rows[0].n, low, high, mean, (covariance + covariance.T) / 2
    )
