"""Pearson correlations with pairwise deletion of missing values."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pricewright.functions.literals import sql_string_array
from pricewright.operators.frames import create_local_dataframe
from pricewright.operators.moments import Moments, moments_by


def pair_correlations(
    df: DataFrame, pairs: Sequence[tuple[str, str]], keys: Sequence[str] = ()
) -> DataFrame:
    """Return `variable_a`, `variable_b`, `n_pairs` and `correlation` per group and column pair.

    Each pair uses the rows where both columns are non-null. If either is constant over those rows,
    the correlation is null, whereas Spark's built-in `corr` would raise a division-by-zero error.
    """
    stack_args = ", ".join(
        f"{i}, double({a}), double({b})" for i, (a, b) in enumerate(pairs)
    )
    pairs_df = df.selectExpr(
        *keys, f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)"
    )
    pairs_df = pairs_df.selectExpr(
        *keys, "pair", "IF(b IS NULL, NULL, a) AS a", "IF(a IS NULL, NULL, b) AS b"
    )
    stats_df = pairs_df.groupBy(*keys, "pair").agg(
        expr("count(a) AS n_pairs"),
        expr("min(a) < max(a) AND min(b) < max(b) AS both_vary"),
        expr("try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)) AS r"),
    )
    names_a, names_b = zip(*pairs)
    return stats_df.selectExpr(
        *keys,
        f"{sql_string_array(names_a)}[pair] AS variable_a",
        f"{sql_string_array(names_b)}[pair] AS variable_b",
        "n_pairs",
        "IF(both_vary AND NOT isnan(r), sign(r) * least(abs(r), 1), NULL) AS correlation",
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the `pair_correlations` result for every ordered pair in a small set of columns.

    Moments are aggregated by null pattern. Each pair then merges the moments of the patterns where
    both its columns are non-null, which avoids duplicating the rows for every pair.
    """
    filled_exprs = [f"coalesce({name}, 0)" for name in columns]
    null_pattern = f"struct({', '.join(f'isnull({name})' for name in columns)})"
    summaries = sorted(moments_by(df, filled_exprs, null_pattern).items())

    def correlate_pair(a: int, b: int) -> tuple:
        non_null_summaries = (
            summary for is_null, summary in summaries if not (is_null[a] or is_null[b])
        )
        pair_moments = sum(non_null_summaries, Moments.empty(filled_exprs))
        scale = float(pair_moments.deviation[a] * pair_moments.deviation[b])
        ratio = (
            float(pair_moments.covariance[a, b]) / scale
            if 0 < scale < math.inf
            else math.nan
        )
        correlation = (
            None if math.isnan(ratio) else 1.0 if a == b else max(-1.0, min(ratio, 1.0))
        )
        return columns[a], columns[b], pair_moments.count, correlation

    return create_local_dataframe(
        df.sparkSession,
        [correlate_pair(a, b) for a, b in product(range(len(columns)), repeat=2)],
        "variable_a STRING, variable_b STRING, n_pairs BIGINT, correlation DOUBLE",
    )
