"""Bin rows into the cells of a threshold grid and aggregate the training data per cell.

No split can separate rows in the same cell. A squared-error tree therefore finds the same gains and
leaf means on per-cell mean labels, weighted by row count, as on the original rows.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import accumulate, pairwise
from operator import mul

from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, posexplode

from pricewright.functions.draws import draw
from pricewright.operators.frames import evaluate_once, run_in_parallel
from pricewright.operators.lookup import broadcast_if_small
from pricewright.sources.workspace import checkpointed

Grid = Mapping[str, list[float]]

# A row's count in a bootstrap sample is Poisson with mean 1. These CDF thresholds map a 64-bit hash
# to a count of one, two and so on; the probability of higher counts is below double precision.
_POISSON_THRESHOLDS = [
    int(cdf * 2**64) - 2**63
    for cdf in accumulate(math.exp(-1) / math.factorial(k) for k in range(16))
]


def with_bins(rows: DataFrame, grid: Grid) -> DataFrame:
    """Add `_bins`, a vector with the bin index of each feature."""
    binned_df, bin_cols = _with_bin_indices(rows, grid)
    # Unlike VectorAssembler, this propagates no metadata that would mark the bins as categorical.
    vector = array_to_vector(
        array(*(col(bin_col).cast("double") for bin_col in bin_cols))
    )
    return binned_df.select(*rows.columns, vector.alias("_bins"))


def with_cells(rows: DataFrame, grids: Mapping[str, Grid]) -> DataFrame:
    """Add a cell ID column per named grid, encoding the bin indices as a mixed-radix number.

    All grids must share the same features. Each value is bucketized once, against the union of
    their thresholds.
    """
    features = next(iter(grids.values()))
    merged_grid = {
        name: sorted({0.0}.union(*(grid[name] for grid in grids.values())))
        for name in features
    }
    binned_df, bin_cols = _with_bin_indices(rows, merged_grid)

    def build_cell_id(grid: Grid) -> Column:
        terms = []
        for name, bin_col, stride in zip(merged_grid, bin_cols, _grid_strides(grid)):
            bins = (
                bisect_right(grid[name] or [0.0], lower_bound)
                for lower_bound in [-math.inf, *merged_grid[name]]
            )
            offsets = ", ".join(f"{bin_index * stride}L" for bin_index in bins)
            terms.append(f"get(array({offsets}), {bin_col})")
        return expr(" + ".join(terms))

    # Each step compiles to its own method; fused, they are too large for the JVM to optimize.
    for name, grid in grids.items():
        binned_df = evaluate_once(binned_df, {name: build_cell_id(grid)})
    return binned_df.select(*rows.columns, *grids)


def cell_to_bins(cell_col: str, grid: Grid) -> Column:
    """Decode a cell ID into its `_bins` vector."""
    bin_exprs = (
        f"double({cell_col} % {next_stride}L DIV {stride}L)"
        for stride, next_stride in pairwise(_grid_strides(grid))
    )
    return array_to_vector(expr(f"array({', '.join(bin_exprs)})"))


def by_cell(
    rows: DataFrame,
    grids: Sequence[Grid],
    compute: Callable[[int, DataFrame], DataFrame],
) -> tuple[DataFrame, list[Column]]:
    """Compute a value once per non-empty cell of each grid and join it back to the rows.

    Returns the joined DataFrame and one value column per grid. `compute` takes a grid's index and
    its cells (`cell`, `_bins`), and returns `cell` and the value. The input is scanned once,
    eagerly, to find its distinct cells.
    """
    cell_cols = [f"_cell_{i}" for i in range(len(grids))]
    result_df = with_cells(rows, dict(zip(cell_cols, grids)))
    exploded_df = result_df.select(posexplode(array(*cell_cols)).alias("at", "cell"))
    cells = checkpointed(exploded_df.distinct())

    def build_lookup(i: int) -> DataFrame:
        grid_cells = cells.filter(col("at") == i).withColumn(
            "_bins", cell_to_bins("cell", grids[i])
        )
        return broadcast_if_small(
            compute(i, grid_cells).toDF(cell_cols[i], f"_of{cell_cols[i]}")
        )

    lookups = run_in_parallel(
        rows.sparkSession, *(partial(build_lookup, i) for i in range(len(grids)))
    )
    for cell_col, lookup_df in zip(cell_cols, lookups):
        result_df = result_df.join(lookup_df, cell_col, "left")
    return result_df, [col(f"_of{cell_col}") for cell_col in cell_cols]


def cell_means(
    examples: DataFrame,
    n_rows: int,
    grid: Grid,
    n_trees: int,
    resample: bool,
    seed: int,
) -> DataFrame:
    """Return the sample count (`weight`) and mean `label` per `tree`, `cell` and label `magnitude`.

    With `resample`, each tree gets its own bootstrap sample, keyed on `row_id`; otherwise it uses
    each row once. Labels are summed as fixed-point integers, so the result is independent of row
    order. Each magnitude has its own scale, so large labels do not cost small ones precision.
    """
    fraction_bits = 58 - (len(_POISSON_THRESHOLDS) * n_rows).bit_length()
    binned_df = with_cells(examples, {"cell": grid}).withColumn(
        "magnitude", expr("int(coalesce(floor(log(16, label)), 0))")
    )
    shared_exprs = {
        "units": expr(
            f"bigint(rint(label / pow(16, magnitude) * {2**fraction_bits}D))"
        ),
        "row_draw": draw("row_id", "resample", seed),
    }

    def tree_sums_sql(tree: int) -> str:
        count_sql = (
            _bootstrap_count_sql(f"xxhash64(row_draw, {tree})") if resample else "1"
        )
        return f"struct(sum({count_sql}) AS weight, sum({count_sql} * units) AS units)"

    # With a pair of sums per tree, each row needs one group lookup instead of one per tree.
    per_tree_sums = expr(
        f"array({', '.join(map(tree_sums_sql, range(n_trees)))}) AS by_tree"
    )
    mean_sql = f"drawn.units / drawn.weight / {2**fraction_bits}D * pow(16, magnitude) AS label"
    return (
        evaluate_once(binned_df, shared_exprs)
        .groupBy("cell", "magnitude")
        .agg(per_tree_sums)
        .selectExpr("cell", "magnitude", "posexplode(by_tree) AS (tree, drawn)")
        .filter("drawn.weight > 0")
        .selectExpr("tree", "cell", "magnitude", "drawn.weight", mean_sql)
    )


def _grid_strides(grid: Grid) -> list[int]:
    """Return each feature's stride in the cell ID, followed by the total number of cells.

    Cell IDs are dense, since sparse IDs collide in the hash tables of joins and aggregates.
    """
    return list(
        accumulate(
            (max(2, len(thresholds) + 1) for thresholds in grid.values()),
            mul,
            initial=1,
        )
    )


def _bootstrap_count_sql(hash_sql: str) -> str:
    """Build SQL that maps a row's hash to its count in a bootstrap sample."""
    when_clauses = " ".join(
        f"WHEN {hash_sql} < {threshold}L THEN {count}L"
        for count, threshold in enumerate(_POISSON_THRESHOLDS)
    )
    return f"CASE {when_clauses} ELSE {len(_POISSON_THRESHOLDS)}L END"


def _with_bin_indices(rows: DataFrame, grid: Grid) -> tuple[DataFrame, list[str]]:
    """Add a bin index column per feature, and return the DataFrame and the new column names."""
    input_exprs = {f"_value_{name}": col(name) + 0.0 for name in grid}
    bucket_cols = [f"_found_{name}" for name in grid]
    bin_exprs = {
        f"_bin_{name}": col(bucket_col).cast("int")
        for name, bucket_col in zip(grid, bucket_cols)
    }
    splits = [
        [-math.inf, *(thresholds or [0.0]), math.inf] for thresholds in grid.values()
    ]
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=list(input_exprs), outputCols=bucket_cols
    )
    # As a separate step, bucketizing stays small enough to optimize however many models follow.
    return evaluate_once(
        bucketizer.transform(rows.withColumns(input_exprs)), bin_exprs
    ), list(bin_exprs)
