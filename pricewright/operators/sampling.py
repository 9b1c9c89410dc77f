"""Deterministic random splits, folds and samples with exact sizes.

`randomSplit` and `sample` give only approximate sizes and depend on the partitioning. Here each
row gets a pseudorandom draw from its unique integer key, and rows are selected in draw order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, shiftright

from pricewright.functions.draws import DEFAULT_SEED, draw
from pricewright.operators.frames import with_row_number
from pricewright.operators.running_totals import running_totals

_RADIX_BITS = 12
_SAMPLE_SHARDS = 256


def assign_exact_splits(
    df: DataFrame, draw_expr: Column, get_split_sizes: Callable[[int], Sequence[int]]
) -> tuple[Column, list[int]]:
    """Assign rows to splits whose exact sizes are computed from the row count.

    Returns an expression for the zero-based split index, and the split sizes. Rows are neither
    sorted nor shuffled: each cutoff is found by radix selection on counts of the draws' leading
    bits. Each pass narrows the range by a factor of 4096 and collects at most 4096 counts.
    """
    draws = df.select(draw_expr.alias("_draw"))
    shift = 64 - _RADIX_BITS
    prefix_counts = _count_by_prefix(draws, shift)
    sizes = list(get_split_sizes(sum(count for _, count in prefix_counts)))
    above_cutoff_flags = [
        (
            (draw_expr > _find_rank_cutoff(draws, end_rank, prefix_counts, shift)).cast(
                "int"
            )
            if end_rank
            else lit(1)
        )
        for end_rank in accumulate(sizes[:-1])
    ]
    return sum(above_cutoff_flags, lit(0)), sizes


def _find_rank_cutoff(
    draws: DataFrame, rank: int, prefix_counts: list[tuple[int, int]], shift: int
) -> int:
    """Return a cutoff with exactly `rank` draws at or below it, given their counts by prefix."""
    for prefix, count in prefix_counts:
        if rank <= count:
            break
        rank -= count
    if rank == count or shift == 0:
        return ((prefix + 1) << shift) - 1
    candidates = draws.filter(shiftright("_draw", shift) == prefix)
    next_shift = max(0, shift - _RADIX_BITS)
    return _find_rank_cutoff(
        candidates, rank, _count_by_prefix(candidates, next_shift), next_shift
    )


def _count_by_prefix(draws: DataFrame, shift: int) -> list[tuple[int, int]]:
    counts = draws.groupBy(shiftright("_draw", shift)).count().toArrow()
    return sorted(zip(*(column.to_pylist() for column in counts.columns)))


def build_holdout_flag(
    df: DataFrame, key_col: str, fraction: float, purpose: str, seed: int = DEFAULT_SEED
) -> Column:
    """Return an expression that is true for exactly `fraction` of the rows, rounded up."""

    def get_split_sizes(n_rows: int) -> list[int]:
        n_holdout = math.ceil(n_rows * Fraction(str(fraction)))
        return [n_holdout, n_rows - n_holdout]

    split_index, _ = assign_exact_splits(
        df, draw(key_col, purpose, seed), get_split_sizes
    )
    return split_index == 0


def assign_folds(
    df: DataFrame, key_col: str, n_folds: int, seed: int = DEFAULT_SEED
) -> tuple[Column, list[int]]:
    """Return a one-based fold expression and the fold sizes. The first folds get any remainder."""
    split_index, sizes = assign_exact_splits(
        df,
        draw(key_col, "fold", seed),
        lambda n_rows: [
            n_rows // n_folds + (fold < n_rows % n_folds) for fold in range(n_folds)
        ],
    )
    return split_index + 1, sizes


def sample_rows(
    df: DataFrame, key_col: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample `size` rows, or all if there are fewer, and add a zero-based `sample_index`."""
    sampled = (
        df.withColumn("_draw", draw(key_col, "sample", seed))
        .orderBy("_draw")
        .limit(size)
    )
    return with_row_number(sampled, ["_draw"], "sample_index", start=0).drop("_draw")


def sample_per_group(
    df: DataFrame, key_col: str, group_col: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each group like `sample_rows`, reducing by shard first to limit partition size."""

    def take_lowest_draws(
        candidates: DataFrame, *partition_cols: str | Column
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy("_draw")
        )
        return candidates.withColumn("_place", row_number).filter(f"_place <= {size}")

    with_draws = df.withColumn("_draw", draw(key_col, "group sample", seed))
    sampled = take_lowest_draws(
        take_lowest_draws(
            with_draws, group_col, expr(f"pmod(_draw, {_SAMPLE_SHARDS})")
        ),
        group_col,
    )
    return sampled.selectExpr(*df.columns, "_place - 1 AS sample_index")


def with_random_position(
    df: DataFrame, key_col: str, purpose: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `position`, a contiguous zero-based index in a random permutation of all rows."""
    with_draws = df.withColumns(
        {"_draw": draw(key_col, purpose, seed), "_place": lit(1)}
    )
    ranked = running_totals(with_draws, [], "_draw", ["_place"])
    return ranked.selectExpr(*df.columns, "_place_before AS position")
