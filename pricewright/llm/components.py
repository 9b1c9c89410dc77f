"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit

from pricewright.limits import TASK_ROWS
from pricewright.operators.lookup import lookup_join
from pricewright.sources.workspace import checkpointed


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return each connected `node` with its `root`, the smallest node in its component.

    `raw_edges` has the columns `a` and `b`. Duplicate edges and self-loops are ignored.

    In every iteration each node takes its smallest neighbour as parent and edges are redirected to
    parents, until only stars remain (Liu and Tarjan, SOSA 2019). The edge count never grows, long
    paths halve in each iteration, and each iteration is checkpointed.
    """
    spark = raw_edges.sparkSession
    edges = checkpointed(_canonicalize_edges(raw_edges.withColumn("moved", lit(True))))
    min_partitions = math.ceil(edges.count() / TASK_ROWS.of(spark))
    n_partitions = max(min_partitions, spark.sparkContext.defaultParallelism)
    edges = edges.coalesce(n_partitions)
    while not edges.filter("moved").isEmpty():
        parents = edges.groupBy("high").agg(F.min("low")).coalesce(n_partitions)
        edges = checkpointed(
            _shortcut_edges(edges, checkpointed(parents)).coalesce(n_partitions)
        )
    roots = edges.select("low").distinct().selectExpr("low AS node", "low AS root")
    return edges.selectExpr("high AS node", "low AS root").union(roots)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("a", "b").alias("high"), least("a", "b").alias("low")
    return edges.filter("a != b").groupBy(*endpoints).agg(F.max("moved").alias("moved"))


def _shortcut_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Redirect parent edges to grandparents, and all other edges to their endpoints' parents."""
    for endpoint in ("high", "low"):
        edges = lookup_join(
            edges, parents.toDF(endpoint, f"{endpoint}_parent"), [endpoint]
        )
    return _canonicalize_edges(
        edges.selectExpr(
            "if(low = high_parent, high, high_parent) AS a",
            "coalesce(low_parent, low) AS b",
            "low != high_parent OR low_parent IS NOT NULL AS moved",
        )
    )


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Find the roots of nodes 0 to `n_nodes - 1` in memory, so a task can emit fewer edges."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots
