"""Test connected components and SimHash and embedding deduplication against brute force."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from pricewright.llm import queries
from pricewright.llm.components import connected_components
from pricewright.llm.embedding_dedup import EmbeddingSettings, group_similar_embeddings
from pricewright.llm.multi_index import MultiIndex
from pricewright.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    simhash,
    group_by_simhash,
)
from pricewright.operators.frames import create_local_dataframe
from pricewright.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)


def find_component_roots(nodes, edges):
    parents = {node: node for node in nodes}

    def find(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parents[high] = low
    return {node: find(node) for node in nodes}


def plain_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def reference_duplicate_groups(fingerprints):
    close_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return find_component_roots(fingerprints, close_pairs)


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-30, 30), 60)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(400, 450))]
    edges += [(rng.randrange(1000, 1060), rng.randrange(1060, 1120)) for _ in range(80)]
    edges_df = create_local_dataframe(
        spark, [*edges, (7000, 7000)], "a BIGINT, b BIGINT"
    )
    actual = connected_components(edges_df).collect()
    nodes = {node for edge in edges for node in edge}
    assert sorted(actual) == sorted(find_component_roots(nodes, edges).items())


def test_simhash_matches_reference_for_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d", generate_text(1, 200_000)]
    actual = make_documents_df(spark, texts).select(simhash("text")).collect()
    assert [row[0] % 2**64 for row in actual] == list(map(plain_simhash, texts))
    single_shingle_row = (
        spark.range(1).select(simhash(lit("A b")), xxhash64(lit("a b"))).first()
    )
    assert single_shingle_row[0] == single_shingle_row[1]


@pytest.mark.parametrize("max_distance, bucket_size", [(2, 8), (3, 1000)])
def test_finds_all_close_pairs_in_skewed_buckets(spark, max_distance, bucket_size):
    rng = random.Random(2)
    varying_bits = [63, *rng.sample(range(63), 11)]
    cluster = {
        sum(1 << bit for bit in varying_bits if rng.random() < 0.3) for _ in range(150)
    }
    fingerprints = sorted(
        value - 2**63 for value in cluster | {rng.getrandbits(64) for _ in range(50)}
    )
    fingerprints_df = create_local_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint BIGINT"
    )
    actual = set(
        map(
            tuple,
            find_close_pairs(fingerprints_df, max_distance, bucket_size).collect(),
        )
    )
    pairs = combinations(fingerprints, 2)
    assert actual == {
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance
    }


def test_simhash_query(spark, typical_dir):
    docs = read_table(spark, typical_dir, "documents").collect()
    fingerprints = {row.doc_id: plain_simhash(row.text) for row in docs}
    roots = reference_duplicate_groups(fingerprints)
    expected = [
        (i, f"{fingerprints[i]:016x}", roots[i], roots[i] == i)
        for i in sorted(fingerprints)
    ]
    assert sorted(queries.simhash_duplicates(spark, typical_dir).collect()) == expected
    assert len(set(roots.values())) < len(fingerprints)


def test_simhash_grouping_is_transitive(spark):
    words = generate_text(5, 1200).split()
    texts = [" ".join(words[:stop]) for stop in range(1140, 1200)]
    fingerprints = dict(enumerate(map(plain_simhash, texts)))
    roots = reference_duplicate_groups(fingerprints)
    assert (
        max(
            (fingerprints[i] ^ fingerprints[root]).bit_count()
            for i, root in roots.items()
        )
        > 2
    )
    components_df = group_by_simhash(make_documents_df(spark, texts)).select(
        "doc_id", "component_id"
    )
    assert dict(components_df.collect()) == roots


def test_deduplication_keeps_one_row_per_group(spark, either_plan):
    base_text, unique_text, shared_id_text, null_id_text = (
        generate_text(seed, 3000) for seed in range(4)
    )
    rows = [
        (9, base_text),
        (4, base_text + " end"),
        (4, base_text + " end"),
        (None, base_text.upper()),
        (5, unique_text),
    ]
    rows += [(5, shared_id_text), (None, null_id_text), (7, None), (6, ""), (8, " ")]
    ids, texts = zip(*rows)
    docs_df = make_documents_df(spark, texts, ids)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [row for i, row in enumerate(docs_df.collect()) if i in (1, 4, 5, 6, 8)]
    assert sorted(deduplicated_df.collect(), key=str) == sorted(expected, key=str)


def test_empty_input(no_documents):
    assert group_by_simhash(no_documents).collect() == []
    assert drop_near_duplicates(no_documents).collect() == []


def make_embeddings_df(spark, vectors, ids=None):
    rows = [
        (i, vector, "x", "x") for i, vector in zip(ids or range(len(vectors)), vectors)
    ]
    schema = "vec_id BIGINT, embedding ARRAY<DOUBLE>, node STRING, n_links STRING"
    return create_local_dataframe(spark, rows, schema)


def make_clustered_vectors():
    """Generate singletons, near-threshold pairs, dense and loose clusters, and exact duplicates."""
    rng = np.random.default_rng(3)
    base = rng.normal(size=(500, 24))
    neighbours = [
        base[:200] + rng.normal(scale=0.3, size=(200, 24)),
        base[200] + rng.normal(scale=0.12, size=(300, 24)),
        base[201] + rng.normal(scale=0.25, size=(100, 24)),
        np.repeat(base[[0, 200, 300]], 5, axis=0),
    ]
    return rng.permutation(np.concatenate([base, *neighbours]))


def brute_force_links(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def test_counts_each_link_once_across_tiles_cliques_and_duplicates(spark):
    vectors = make_clustered_vectors()
    adjacency = brute_force_links(vectors)
    roots = find_component_roots(range(len(vectors)), np.argwhere(adjacency).tolist())
    settings = EmbeddingSettings(
        target_recall=1.0, recall_queries=len(vectors), cell_size=300, tile_size=200
    )
    actual = group_similar_embeddings(
        make_embeddings_df(spark, vectors.tolist()), settings
    ).rows.collect()
    assert sorted(actual) == [
        (i, adjacency[i].sum(), root, root == i) for i, root in roots.items()
    ]


def test_fine_grid_meets_target_recall_without_false_positives(spark):
    vectors = make_clustered_vectors()
    degrees = brute_force_links(vectors).sum(axis=1)
    groups = group_similar_embeddings(
        make_embeddings_df(spark, vectors.tolist()), EmbeddingSettings(cell_size=8)
    )
    actual = np.array([row.n_links for row in sorted(groups.rows.collect())])
    assert groups.index.visits < 0.2 * len(groups.index.codebooks[0]) ** 2
    assert (actual <= degrees).all() and actual.sum() % 2 == 0
    assert groups.recall >= 0.98 and actual.sum() >= 0.98 * degrees.sum()
    assert actual[degrees == 1].mean() >= 0.95


def test_cells_are_probed_in_order_of_distance():
    vectors = np.random.default_rng(4).normal(size=(200, 9))
    codebook_a, codebook_b = MultiIndex.fit(vectors, 7).codebooks
    centroids = np.array([[*a, *b] for a in codebook_a for b in codebook_b])
    order = np.argsort(((vectors[:, None] - centroids) ** 2).sum(axis=2), axis=1)
    assert (
        MultiIndex((codebook_a, codebook_b), 11).nearest_cells(vectors) == order[:, :11]
    ).all()


def test_handles_edge_case_vectors(spark):
    nan, inf = float("nan"), float("inf")
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    valid = [
        [1.0, 2.0],
        [1e300, 2e300],
        [1e-300, 2e-300],
        [1.0, 2.0, 0.0],
        [-1.0, -2.0],
    ]
    ids = [*range(17), 12, None]
    groups = group_similar_embeddings(
        make_embeddings_df(spark, [*invalid, *valid, valid[0], valid[0]], ids)
    )
    expected = [
        (i, 4, 12, i == 12) if i in (12, 13, 14, None) else (i, 0, i, True) for i in ids
    ]
    assert Counter(groups.rows.collect()) == Counter(expected)


def test_distinct_vectors_with_same_id_are_linked_independently(spark, either_plan):
    pos_x = [1.0, 0.0]
    pos_y = [0.0, 1.0]
    neg_x = [-1.0, 0.0]
    ids = [5, 5, 1, 9, None, None]
    vectors = [pos_x, pos_y, [1.0, 0.1], [0.1, 1.0], neg_x, neg_x]
    actual = group_similar_embeddings(
        make_embeddings_df(spark, vectors, ids)
    ).rows.collect()
    expected = [(5, 1, 1, False), (5, 1, 5, True), (1, 1, 1, True), (9, 1, 5, False)]
    assert Counter(actual) == Counter([*expected, *[(None, 1, None, True)] * 2])


@pytest.mark.parametrize("vectors", [[], [[3.0]]])
def test_empty_or_single_vector_input_has_no_links(spark, vectors):
    actual = group_similar_embeddings(make_embeddings_df(spark, vectors)).rows.collect()
    assert actual == [(0, 0, 0, True)] * len(vectors)


def test_embedding_query(spark, typical_dir):
    rows = sorted(read_table(spark, typical_dir, "embeddings").collect())
    degrees = brute_force_links(np.array([row.embedding for row in rows])).sum(axis=1)
    actual = sorted(queries.embedding_duplicates(spark, typical_dir).collect())
    assert [row[:2] for row in actual] == [
        (row.vec_id, n) for row, n in zip(rows, degrees)
    ]
