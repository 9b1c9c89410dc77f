"""Near-duplicate document detection with SimHash (Charikar, STOC 2002; Manku et al., WWW 2007).

Only 64-bit fingerprints are shuffled, and they are deduplicated before being compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    struct,
)
from xxhash import xxh64_intdigest

from pricewright.llm.batches import BATCH_BYTES, map_texts
from pricewright.llm.components import connected_components
from pricewright.llm.documents import (
    semi_join_documents,
    document_key,
    anti_join_documents,
)
from pricewright.operators.frames import union_all
from pricewright.operators.lookup import lookup_join
from pricewright.sources.workspace import checkpointed

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
_WHITESPACE_PATTERN = re.compile(rb"\s")


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's fingerprint: each bit is set if it is set in over half the shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Shingles are joined by spaces, hashed
    with XXH64 and weighted by frequency. A text with fewer than `shingle_words` words forms a
    single shingle. Null texts and texts with no words have a fingerprint of zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_compute_fingerprint(value, shingle_words) for value in encoded],
            pa.int64(),
        )

    return map_texts(text, lambda: fingerprint_batch, "BIGINT")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingle_batches(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def _iter_shingle_batches(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield all shingles of a text in batches to bound memory usage."""
    words, start, has_full_shingle = [], 0, False
    while start < len(text):
        separator = _WHITESPACE_PATTERN.search(text, start + BATCH_BYTES)
        stop = separator.end() if separator else len(text)
        words += text[start:stop].lower().split()
        if len(words) >= shingle_words:
            yield map(
                b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
            )
            words, has_full_shingle = words[len(words) - shingle_words + 1 :], True
        start = stop
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 256
) -> DataFrame:
    """Return all pairs `a`, `b` of distinct `fingerprint`s within Hamming distance `max_distance`.

    The bits are split into `max_distance + 1` blocks. A close pair must match on at least one
    block, so only fingerprints that share a bucket are compared. Buckets larger than
    `max_bucket_size` are split recursively, on the bits where their members differ, before the
    self-join. No pairs are missed, but the result may contain duplicates.
    """
    n_blocks = max_distance + 1
    # Buckets above this size have enough differing bits to assign at least one to each block.
    max_bucket_size = max(max_bucket_size, 2**max_distance)
    spark = fingerprints.sparkSession
    (initial_masks,) = spark.range(1).select(_block_masks("-1L", n_blocks)).first()
    masks = array(*(lit(mask).cast("long") for mask in initial_masks))
    entries = _assign_buckets(fingerprints.withColumn("masks", masks))
    small_bucket_dfs = []
    while True:
        oversized_buckets = checkpointed(
            entries.groupBy("mask", "block")
            .agg(count("*").alias("members"), _differing_bits().alias("free"))
            .filter(col("members") > max_bucket_size)
            .select("mask", "block", _block_masks("free", n_blocks).alias("masks"))
        )
        if oversized_buckets.isEmpty():
            break
        entries = lookup_join(entries, oversized_buckets, ["mask", "block"])
        small_bucket_dfs.append(entries.filter("masks IS NULL").drop("masks"))
        entries = checkpointed(_assign_buckets(entries).distinct())

    entries = union_all([*small_bucket_dfs, entries])
    left, right = (entries.withColumnRenamed("fingerprint", side) for side in "ab")
    is_close = expr(f"a < b AND bit_count(a ^ b) <= {max_distance}")
    return left.join(right, ["mask", "block"]).filter(is_close).select("a", "b")


def _differing_bits() -> Column:
    return bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))


def _block_masks(free_mask: str, n_blocks: int) -> Column:
    """Build one mask per block: its subset of the `free_mask` bits, plus all bits outside it."""
    free_bits = f"filter(sequence(0, 63), bit -> bit_get({free_mask}, bit) = 1)"
    block_bits = f"filter({free_bits}, (bit, place) -> place % {n_blocks} = number)"
    mask = f"aggregate({block_bits}, ~({free_mask}), (bits, bit) -> bits | shiftleft(1L, bit))"
    return expr(f"transform(sequence(0, {n_blocks - 1}), number -> {mask})")


def _assign_buckets(df: DataFrame) -> DataFrame:
    exploded = df.select("fingerprint", explode("masks").alias("mask"))
    return exploded.withColumn("block", expr("fingerprint & mask"))


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id`, `kept` and `doc_key` for every input row.

    Documents are connected if their fingerprints differ in at most `max_distance` bits.
    `component_id` is the smallest id in the connected component, and `kept` marks that document.
    Texts with no words form one group. Null ids sort last, and ties are broken by text hash.
    """
    doc_fingerprints = checkpointed(
        docs.select(
            document_key(docs), simhash("text", shingle_words).alias("fingerprint")
        )
    )
    sort_key = struct(isnull("doc_key.doc_id").alias("no_id"), "doc_key")
    unique_fingerprints = checkpointed(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("copies")
        )
    )
    components = connected_components(
        find_close_pairs(unique_fingerprints.select("fingerprint"), max_distance)
    )
    duplicate_groups = checkpointed(
        unique_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("root IS NOT NULL OR copies > 1")
        .select("fingerprint", "first", coalesce("root", "fingerprint").alias("root"))
    )
    canonical_docs = duplicate_groups.groupBy("root").agg(
        F.min("first")["doc_key"].alias("keeper")
    )
    canonical_lookup = lookup_join(duplicate_groups, canonical_docs, ["root"]).select(
        "fingerprint", "keeper"
    )
    canonical_key = coalesce("keeper", "doc_key")
    return lookup_join(doc_fingerprints, canonical_lookup, ["fingerprint"]).select(
        "doc_key.doc_id",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == col("doc_key")).alias("kept"),
        "doc_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per `group_by_simhash` group, preserving all columns.

    If several rows share the canonical document's id and text, an arbitrary one is kept.
    """
    groups = group_by_simhash(docs, shingle_words, max_distance)
    duplicate_keys = checkpointed(
        groups.groupBy("doc_key", "kept").count().filter("NOT kept OR count > 1")
    )
    row_struct = struct("*").alias("row")
    canonical_copies = semi_join_documents(docs, duplicate_keys.filter("kept")).select(
        document_key(docs), row_struct
    )
    return anti_join_documents(docs, duplicate_keys).union(
        canonical_copies.dropDuplicates(["doc_key"]).select("row.*")
    )
