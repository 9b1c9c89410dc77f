"""Candidate split thresholds for the tree models.

The thresholds form a grid with a fixed number of bins per feature. A tree cannot have more leaves
than the grid has non-empty cells, so it stays small enough to broadcast at any training set size.
Thresholds come from exact counts, so they do not depend on partitioning or on any size limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pricewright.operators.quantiles import distribution

MAX_BINS = 256


@dataclass(frozen=True)
class QuantileBins:
    """Bounds and row counts of up to `MAX_BINS` quantile bins of a column, in ascending order."""

    lows: np.ndarray
    highs: np.ndarray
    counts: np.ndarray

    def thresholds(self, n_bins: int, variant: int = 0) -> list[float]:
        """Return the bin edges left after merging the most similar adjacent bins (Ward's method).

        Quantiles alone would leave a long tail, where the errors are largest, in one wide bin.
        A nonzero `variant` seeds random bin weights, which produce different thresholds.
        """
        edges = self.highs[:-1] / 2 + self.lows[1:] / 2
        # Represent the outer bins by their inner bounds so a few outliers do not skew the edges.
        centres = np.clip(self.lows / 2 + self.highs / 2, self.highs[0], self.lows[-1])
        weights = (
            np.random.default_rng(variant).exponential(size=len(centres))
            if variant
            else 1
        )
        counts = self.counts * weights
        while len(counts) > n_bins:
            merged_counts = counts[:-1] + counts[1:]
            idx = np.argmin(
                np.sqrt(counts[:-1] * counts[1:] / merged_counts) * np.diff(centres)
            )
            centres[idx + 1] = np.average(
                centres[idx : idx + 2], weights=counts[idx : idx + 2]
            )
            counts[idx + 1] = merged_counts[idx]
            edges, centres, counts = (
                np.delete(arr, idx) for arr in (edges, centres, counts)
            )
        return np.unique(edges).tolist()


def slice_columns(df: DataFrame, columns: Sequence[str]) -> dict[str, QuantileBins]:
    """Compute quantile bins for numeric columns in one pass. Returns `{}` if `df` is empty."""
    values_sql = ", ".join(f"double({name}) + 0D" for name in columns)
    unpivoted_df = df.selectExpr(f"posexplode(array({values_sql})) AS (place, value)")
    bin_idx = expr(f"floor({MAX_BINS} * (n_before + n / 2) / n_total)")
    bins_df = (
        distribution(unpivoted_df, "value", ["place"])
        .groupBy("place", bin_idx)
        .agg(F.min("value"), F.max("value"), F.sum("n"))
    )
    bin_stats = np.array(sorted(bins_df.collect()), float)
    return {
        name: QuantileBins(*bin_stats[bin_stats[:, 0] == col_idx, 2:].T)
        for col_idx, name in enumerate(columns)
        if len(bin_stats)
    }
