"""Decompose random forest predictions into per-feature contributions.

Each split on the path from root to leaf changes the mean price, and that change is attributed to
the split feature. Contributions are aggregated once per leaf and then once per cell of each grid,
so each row only needs a lookup by its cell IDs.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode

from pricewright.models.cells import by_cell
from pricewright.models.trees import TreeEnsemble
from pricewright.operators.frames import union_all
from pricewright.operators.lookup import lookup_join
from pricewright.sources.workspace import checkpointed


def with_contributions(df: DataFrame, forest: TreeEnsemble, path: str) -> DataFrame:
    """Add `base_price` and a per-feature `contributions` array, which sum to the prediction.

    `path` is the location of the saved forest. Both columns are null if the forest has no trees.
    """
    if not forest.batches:
        return df.selectExpr(
            "*",
            "double(NULL) AS base_price",
            "CAST(NULL AS ARRAY<DOUBLE>) AS contributions",
        )
    nodes = _read_tree_nodes(df.sparkSession, forest, path)
    n_features = len(forest.features)
    root_values = sorted(node.value for node in nodes.filter("id = 0").collect())
    leaf_contribs = checkpointed(_compute_leaf_contributions(nodes, n_features))
    tree_offsets = _batch_tree_offsets(forest)

    def sum_cell_contributions(batch_idx: int, cells: DataFrame) -> DataFrame:
        batch = forest.batches[batch_idx]
        with_leaves = batch.transform(
            cells, {batch.leafCol: "leaves", batch.predictionCol: ""}
        )
        leaf_ids = vector_to_array(col("leaves")).cast("array<bigint>")
        cell_leaves = with_leaves.select(
            "cell", posexplode(leaf_ids).alias("tree", "leaf")
        )
        batch_contribs = leaf_contribs.withColumn(
            "tree", col("tree") - tree_offsets[batch_idx]
        )
        batch_contribs = batch_contribs.filter(
            col("tree").between(0, batch.getNumTrees - 1)
        )
        # A cell's leaf rows are adjacent, so partial aggregation sums them before the shuffle.
        sums = array(*(F.sum(col("credits")[i]) for i in range(n_features)))
        return (
            lookup_join(cell_leaves, batch_contribs, ["tree", "leaf"])
            .groupBy("cell")
            .agg(sums)
        )

    explained_df, sums = by_cell(df, forest.grids, sum_cell_contributions)
    means = (
        sum(batch_sum[i] for batch_sum in sums) / forest.n_trees
        for i in range(n_features)
    )
    return explained_df.select(
        *df.columns,
        array(*means).alias("contributions"),
        lit(forest.lowest + sum(root_values) / len(root_values)).alias("base_price"),
    )


def _batch_tree_offsets(forest: TreeEnsemble) -> list[int]:
    return list(
        accumulate((batch.getNumTrees for batch in forest.batches[:-1]), initial=0)
    )


def _read_tree_nodes(spark: SparkSession, forest: TreeEnsemble, path: str) -> DataFrame:
    """Read the nodes of all trees from MLlib's saved Parquet tables. Node IDs are in preorder."""
    return union_all(
        spark.read.parquet(f"{path}/{batch_idx}/data").selectExpr(
            f"treeID + {tree_offset} AS tree",
            "nodeData.id",
            "nodeData.prediction AS value",
            "nodeData.split.featureIndex AS feature",
            "array(nodeData.leftChild, nodeData.rightChild) AS children",
        )
        for batch_idx, tree_offset in enumerate(_batch_tree_offsets(forest))
    )


def _compute_leaf_contributions(nodes: DataFrame, n_features: int) -> DataFrame:
    def compute_tree_contributions(tree: pa.Table) -> pa.Table:
        nodes = tree.sort_by("id").to_pylist()
        node_contribs = np.zeros((len(nodes), n_features))
        leaf_contribs = []
        for node in nodes:
            if node["feature"] < 0:
                leaf_contribs.append(node_contribs[node["id"]])
                continue
            for child in node["children"]:
                node_contribs[child] = node_contribs[node["id"]]
                node_contribs[child, node["feature"]] += (
                    nodes[child]["value"] - node["value"]
                )
        leaf_ids = np.arange(len(leaf_contribs))
        return pa.table(
            {
                "tree": tree["tree"][: len(leaf_contribs)],
                "leaf": leaf_ids,
                "credits": leaf_contribs,
            }
        )

    schema = "tree INT, leaf BIGINT, credits ARRAY<DOUBLE>"
    return nodes.groupBy("tree").applyInArrow(compute_tree_contributions, schema)
