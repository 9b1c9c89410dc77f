"""Find near-duplicate embeddings with an inverted multi-index and exact cosine verification.

Each vector is indexed in one cell (as a *resident*) and probes the nearest few (as a *visitor*),
where it is compared with the residents. Dense clusters are handled without materializing all pairs:

- Identical vectors are deduplicated first and weighted by their number of copies.
- Vectors within half the threshold angle of a cluster centroid form a *clique*. By the triangle
  inequality they all match, so they are counted without pairwise comparison.
- A cell's visitors and residents are split into tiles, and each pair of tiles is its own group.
- Each group emits match counts and a spanning forest of its matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from pricewright.functions.draws import uniform
from pricewright.llm.batches import to_list_array
from pricewright.llm.components import connected_components, find_local_roots
from pricewright.llm.multi_index import MultiIndex, pad_or_truncate, probe_mask
from pricewright.operators.lookup import lookup_join
from pricewright.sources.workspace import checkpointed

_NO_CLIQUE = -1


@dataclass(frozen=True)
class EmbeddingSettings:
    """Similarity threshold and index parameters.

    threshold: the minimum cosine similarity for a match.
    target_recall: more cells are probed until this recall is reached, both for pairs exactly at
        the threshold and for the true matches of `recall_queries` vectors against all others.
    cell_size: the target mean number of vectors indexed per cell.
    sample_size: the maximum number of vectors used to fit codebooks and cluster centroids.
    tile_size: the approximate number of vectors on each side of one comparison group.
    """

    threshold: float = 0.95
    target_recall: float = 0.98
    recall_queries: int = 1000
    cell_size: int = 512
    sample_size: int = 30_000
    tile_size: int = 2048


@dataclass(frozen=True)
class EmbeddingGroups:
    """The grouped rows, the fitted index, and its recall against brute-force search."""

    rows: DataFrame
    index: MultiIndex
    recall: float


def group_similar_embeddings(
    embeddings: DataFrame, settings: EmbeddingSettings = EmbeddingSettings()
) -> EmbeddingGroups:
    """Group rows of `vec_id` and `embedding` by cosine similarity, computed in double precision.

    There is one result row per input row: `vec_id`, `n_links` (the number of other rows matched
    directly), `component_id` (the smallest id in the component) and `kept` (whether the row has
    that id). Vectors that are null, empty or zero, or have null or non-finite elements, never
    match, and nor do vectors of different dimensions. Rows with a duplicate or null id match like
    any other; `component_id` is null only if all ids in the group are. Empty input gives no rows.
    """
    is_valid = expr(
        "exists(embedding, x -> x != 0) AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    digest = struct(xxhash64("vector"), xxhash64(size("vector"), "vector"))
    vectors = embeddings.select(
        col("vec_id").cast("long"), when(is_valid, col("embedding")).alias("vector")
    ).withColumn("digest", digest)
    # Ids may repeat, so each distinct vector gets a surrogate key, kept stable by the checkpoint.
    distinct_df = checkpointed(
        vectors.filter("vector IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("least_id"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    index, centroids, recall = _fit_index(distinct_df, settings)
    indexed = checkpointed(
        _assign_cells_and_cliques(distinct_df, index, centroids, settings.threshold)
    )
    matches = checkpointed(
        _compare_candidates(indexed, settings).unionByName(
            _link_within_cliques(indexed)
        )
    )
    rows = (
        lookup_join(
            vectors.drop("vector"),
            _resolve_duplicate_groups(distinct_df, matches),
            ["digest"],
        )
        .selectExpr(
            "vec_id",
            "coalesce(links, 0) AS n_links",
            "coalesce(keeper, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )
    return EmbeddingGroups(rows, index, recall)


def _resolve_duplicate_groups(distinct_df: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each matched `digest` with its match count (`links`) and canonical id (`keeper`).

    Exact duplicates count as matches.
    """
    roots = connected_components(matches.selectExpr("node AS a", "partner AS b"))
    matched_nodes = (
        matches.groupBy("node").agg(F.sum("links").alias("links")).join(roots, "node")
    )
    grouped = checkpointed(
        distinct_df.join(matched_nodes, "node", "left")
        .selectExpr(
            "digest",
            "least_id",
            "coalesce(links, 0) + copies - 1 AS links",
            "coalesce(root, node) AS root",
        )
        .filter("links > 0")
    )
    canonical_ids = grouped.groupBy("root").agg(F.min("least_id").alias("keeper"))
    return lookup_join(grouped, canonical_ids, ["root"]).select(
        "digest", "links", "keeper"
    )


def _normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return valid vectors as a zero-padded, L2-normalized matrix, plus their dimensions."""
    dims = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(dims), dims.max()))
    matrix[np.arange(dims.max()) < dims[:, None]] = pc.list_flatten(vectors).to_numpy()
    # Dividing by the largest component first keeps the squares from overflowing.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True), dims


def _fit_index(
    distinct_df: DataFrame, settings: EmbeddingSettings
) -> tuple[MultiIndex, np.ndarray, float]:
    """Fit the index and return it with the dense cluster centroids and its measured recall."""
    n_vectors = distinct_df.count()
    if n_vectors == 0:
        return MultiIndex.fit(np.ones((1, 2)), 1), np.empty((0, 2)), 1.0
    sample = (
        distinct_df.withColumn("draw", uniform("digest", "index sample"))
        .filter(col("draw") * n_vectors < settings.sample_size)
        .orderBy("draw")
        .limit(settings.sample_size)
        .select("vector")
        .toArrow()["vector"]
    )
    unit_vecs, _ = _normalize_vectors(sample)
    centroids = _find_dense_centroids(
        unit_vecs[: settings.tile_size], settings.threshold
    )
    unclustered = unit_vecs[
        _assign_cliques(unit_vecs, centroids, settings.threshold) == _NO_CLIQUE
    ]
    unit_vecs = unclustered if len(unclustered) else unit_vecs

    index = MultiIndex.fit(
        unit_vecs, math.ceil(math.sqrt(n_vectors / settings.cell_size))
    )
    while (
        index.recall_at(unit_vecs[: settings.tile_size], settings.threshold)
        < settings.target_recall
    ):
        index = index.widened()
    queries = sample[: settings.recall_queries]
    while (
        recall := _measure_recall(distinct_df, queries, index, settings)
    ) < settings.target_recall:
        index = index.widened()
    return index, centroids, recall


def _find_dense_centroids(
    unit_vecs: np.ndarray, threshold: float, min_members: int = 8
) -> np.ndarray:
    """Return the normalized centroids of the largest neighbourhoods in a sample, largest first."""
    adjacency = unit_vecs @ unit_vecs.T >= threshold
    centroids = []
    while (
        members := adjacency[adjacency.sum(axis=1).argmax()].copy()
    ).sum() >= min_members:
        total = unit_vecs[members].sum(axis=0)
        centroids.append(total / np.linalg.norm(total))
        adjacency[members], adjacency[:, members] = False, False
    return np.reshape(centroids, (-1, unit_vecs.shape[1]))


def _assign_cliques(
    unit_vecs: np.ndarray, centroids: np.ndarray, threshold: float
) -> np.ndarray:
    """Assign each vector to the first centroid within half the threshold angle, or `_NO_CLIQUE`."""
    min_cosine = math.cos(math.acos(threshold) / 2) + 1e-9
    in_clique = (
        pad_or_truncate(unit_vecs, centroids.shape[1]) @ centroids.T >= min_cosine
    )
    return np.pad(in_clique, [(0, 0), (1, 0)]).argmax(axis=1) - 1


def _measure_recall(
    distinct_df: DataFrame,
    queries: pa.ChunkedArray,
    index: MultiIndex,
    settings: EmbeddingSettings,
) -> float:
    """Measure the index's recall for the queries against a brute-force search of all vectors."""
    query_vecs, query_dims = _normalize_vectors(queries)
    query_cells = index.nearest_cells(query_vecs)

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), settings.tile_size):
                unit_vecs, dims = _normalize_vectors(
                    batch["vector"][start : start + settings.tile_size]
                )
                is_match = (
                    query_vecs @ pad_or_truncate(unit_vecs, query_vecs.shape[1]).T
                    >= settings.threshold
                )
                is_match &= query_dims[:, None] == dims
                cells = index.nearest_cells(unit_vecs)
                is_candidate = (
                    probe_mask(query_cells[:, 0], cells)
                    | probe_mask(cells[:, 0], query_cells).T
                )
                yield pa.record_batch(
                    {
                        "links": [is_match.sum()],
                        "missed": [(is_match & ~is_candidate).sum()],
                    }
                )

    counts = distinct_df.select("vector").mapInArrow(
        count_matches, "links BIGINT, missed BIGINT"
    )
    n_matches, n_missed = counts.agg(F.sum("links"), F.sum("missed")).first()
    return 1 - n_missed / max(n_matches - len(query_vecs), 1)


def _assign_cells_and_cliques(
    distinct_df: DataFrame, index: MultiIndex, centroids: np.ndarray, threshold: float
) -> DataFrame:
    """Return each vector with the `cells` it probes and its `clique`."""

    def assign_batch(vectors: pa.Array) -> pa.Array:
        unit_vecs, dims = _normalize_vectors(vectors)
        cells = to_list_array(
            index.nearest_cells(unit_vecs).ravel(), [index.visits] * len(unit_vecs)
        )
        cliques = np.where(
            dims == index.width,
            _assign_cliques(unit_vecs, centroids, threshold),
            _NO_CLIQUE,
        )
        return pa.StructArray.from_arrays([cells, cliques], ["cells", "clique"])

    assignments = arrow_udf(assign_batch, "cells ARRAY<BIGINT>, clique BIGINT")(
        "vector"
    )
    return distinct_df.select("node", "copies", "vector", inline(array(assignments)))


def _link_within_cliques(indexed: DataFrame) -> DataFrame:
    members = indexed.filter(col("clique") != _NO_CLIQUE).select(
        "clique", "node", "copies"
    )
    cliques = members.groupBy("clique").agg(
        F.sum("copies").alias("members"), F.min("node").alias("partner")
    )
    joined = lookup_join(members, cliques, ["clique"])
    return joined.selectExpr("node", "members - copies AS links", "partner")


def _compare_candidates(indexed: DataFrame, settings: EmbeddingSettings) -> DataFrame:
    """Return each matched `node` per tile pair, with weighted `links` and local root `partner`."""
    probes = indexed.select("*", posexplode("cells").alias("step", "cell"))
    tiles = checkpointed(
        probes.groupBy("cell", "clique").agg(
            ceil(count("*") / settings.tile_size).alias("visitor_tiles"),
            ceil(count_if(col("step") == 0) / settings.tile_size).alias(
                "resident_tiles"
            ),
        )
    )
    clique_pairs = checkpointed(
        tiles.selectExpr("cell", "clique AS visitor_clique", "visitor_tiles")
        .join(
            tiles.selectExpr("cell", "clique AS resident_clique", "resident_tiles"),
            "cell",
        )
        .filter("resident_tiles > 0")
        .filter(f"visitor_clique != resident_clique OR visitor_clique = {_NO_CLIQUE}")
    )
    group_keys = [
        "cell",
        "visitor_clique",
        "visitor_tile",
        "resident_clique",
        "resident_tile",
    ]

    def assign_tiles(df: DataFrame, side: str, other: str) -> DataFrame:
        """Hash each row to a tile on its side and replicate it for every tile on the other side."""
        df = df.withColumnRenamed("clique", f"{side}_clique")
        return (
            lookup_join(df, clique_pairs, ["cell", f"{side}_clique"])
            .withColumn(
                f"{other}_tile", explode(expr(f"sequence(0, {other}_tiles - 1)"))
            )
            .withColumn(f"{side}_tile", expr(f"pmod(xxhash64(node), {side}_tiles)"))
            .withColumn("resides", lit(side == "resident"))
            .select(*group_keys, "resides", "node", "copies", "vector", "cells")
        )

    visitors = assign_tiles(
        probes.withColumn("cells", F.slice("cells", 1, 1)), "visitor", "resident"
    )
    residents = assign_tiles(probes.filter("step = 0"), "resident", "visitor")
    return (
        visitors.unionByName(residents)
        .groupBy(group_keys)
        .applyInArrow(
            lambda table: _compare_tiles(table, settings.threshold),
            "node BIGINT, links BIGINT, partner BIGINT",
        )
    )


def _compare_tiles(table: pa.Table, threshold: float) -> pa.Table:
    """Compare a tile of probing vectors (visitors) with a tile of indexed vectors (residents)."""
    nodes, copies, is_resident = (
        table[name].to_numpy() for name in ("node", "copies", "resides")
    )
    left = np.flatnonzero(~is_resident)
    right = np.flatnonzero(is_resident)
    is_match = np.zeros((len(left), len(right)), bool)
    if is_match.size:
        unit_vecs, dims = _normalize_vectors(table["vector"])
        primary_cells = pc.list_flatten(table["cells"].take(left)).to_numpy()
        cells = (
            pc.list_flatten(table["cells"].take(right))
            .to_numpy()
            .reshape(len(right), -1)
        )
        is_match = (unit_vecs[left] @ unit_vecs[right].T >= threshold) & (
            dims[left, None] == dims[right]
        )
        # Vectors that probe each other's cells are paired twice. Keep the smaller node's probe.
        is_match &= (nodes[left, None] < nodes[right]) | ~probe_mask(
            primary_cells, cells
        )
    left_idx, right_idx = np.nonzero(is_match)
    left, right = left[left_idx], right[right_idx]
    n_matches = np.zeros(len(nodes), np.int64)
    np.add.at(n_matches, left, copies[right])
    np.add.at(n_matches, right, copies[left])
    local_roots = nodes[find_local_roots(len(nodes), left, right)]
    return pa.table({"node": nodes, "links": n_matches, "partner": local_roots}).filter(
        n_matches > 0
    )
