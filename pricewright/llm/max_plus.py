"""Highest-scoring paths through long chains of steps, using a parallel max-plus semiring scan.

Each step is a sparse transition matrix holding the best score for each source and target state.
Matrix multiplication is associative, so blocks of steps are multiplied in parallel and reduced
recursively, then the best path is backtracked. Each block holds at most `fan_in` matrices.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    sort_array,
    struct,
)

from pricewright.sources.workspace import checkpointed

# A matrix is stored as a list of its finite entries. `states` is the path from source to target.
MOVES_TYPE = "ARRAY<STRUCT<score: DOUBLE, states: ARRAY<INT>>>"
MOVES_ARROW_TYPE = pa.list_(
    pa.struct([("score", pa.float64()), ("states", pa.list_(pa.int32()))])
)

Move = tuple[float, list[int]]


def find_best_path(steps: DataFrame, fan_in: int = 256) -> DataFrame:
    """Return the `source` and `target` state of every step on its chain's highest-scoring path.

    `steps` has `chain`, `position` (0, 1, 2, ... within the chain) and `moves`. The result has
    `chain`, `position`, `source` and `target`. Every chain must have an end-to-end path.
    """
    multiply_udf = arrow_udf(_multiply_blocks, MOVES_TYPE)
    ordered_matrices = sort_array(collect_list(struct("position", "moves")))["moves"]
    blocks = checkpointed(
        steps.groupBy("chain", expr(f"position DIV {fan_in}").alias("block"))
        .agg(ordered_matrices.alias("matrices"))
        .select(
            "chain",
            col("block").alias("position"),
            multiply_udf("matrices").alias("moves"),
        )
    )
    if blocks.filter("position > 0").isEmpty():
        best_paths = blocks.withColumn("states", array_max("moves")["states"])
    else:
        matches_endpoints = (
            "move -> move.states[0] = source AND element_at(move.states, -1) = target"
        )
        best_paths = blocks.join(
            find_best_path(blocks, fan_in), ["chain", "position"]
        ).withColumn("states", expr(f"filter(moves, {matches_endpoints})[0].states"))
    return best_paths.withColumn(
        "step", explode(expr("sequence(0, size(states) - 2)"))
    ).selectExpr(
        "chain",
        f"position * {fan_in} + step AS position",
        "states[step] AS source",
        "states[step + 1] AS target",
    )


def _multiply_blocks(blocks: pa.Array) -> pa.Array:
    def trim_to_endpoints(matrix: list[dict]) -> list[Move]:
        return [
            (move["score"], [move["states"][0], move["states"][-1]]) for move in matrix
        ]

    products = [
        _max_plus_product([trim_to_endpoints(matrix) for matrix in block.as_py()])
        for block in blocks
    ]
    return pa.array(products, MOVES_ARROW_TYPE)


def _max_plus_product(matrices: list[list[Move]]) -> list[Move]:
    """Compute the max-plus product, recording the intermediate states of each entry."""
    if len(matrices) == 1:
        return matrices[0]
    middle = len(matrices) // 2
    suffixes_by_source = defaultdict(list)
    for score, states in _max_plus_product(matrices[middle:]):
        suffixes_by_source[states[0]].append((score, states[1:]))
    best: dict[tuple[int, int], Move] = {}
    for score, states in _max_plus_product(matrices[:middle]):
        for suffix_score, suffix in suffixes_by_source[states[-1]]:
            endpoints = (states[0], suffix[-1])
            move = (score + suffix_score, states + suffix)
            best[endpoints] = max(best.get(endpoints, move), move)
    return list(best.values())
