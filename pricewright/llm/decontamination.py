"""Detect benchmark passages in documents by winnowing (Schleimer et al., SIGMOD 2003).

In each window of words, the n-gram with the smallest hash is selected as a *seed*. The selection
depends only on the window, so a window shared by a document and a benchmark item produces the same
seed in both. Seeds are joined on their hash and then extended word by word, which finds every
shared window with no false positives.

Each seed includes its context words, so documents are read once and never shuffled. A bounded-size
bitset of the benchmark's seeds filters out most document seeds before the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    flatten,
    sort_array,
)

from pricewright.llm.batches import to_list_array, slice_text_batches, sanitize_utf8
from pricewright.llm.documents import document_key, anti_join_documents
from pricewright.llm.words import WordBatch, hash_ngrams
from pricewright.operators.lookup import lookup_join
from pricewright.sources.workspace import checkpointed

WINDOW_WORDS = 10
NGRAM_WORDS = 5

# Bitset size per benchmark seed, capped at 2^29 bits (64 MiB) in total.
_BITS_PER_SEED = 512
_MAX_ADDRESS_BITS = 29

_SEEDS_PER_BATCH = 2**15
_SEED_SCHEMA = "span INT, fingerprint BIGINT, place BIGINT, before ARRAY<STRING>, onward ARRAY<STRING>"
_SEED_ARROW_SCHEMA = pa.schema(
    [
        ("span", pa.int32()),
        ("fingerprint", pa.int64()),
        ("place", pa.int64()),
        ("before", pa.list_(pa.string())),
        ("onward", pa.list_(pa.string())),
    ]
)


def find_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    ngram_size: int = NGRAM_WORDS,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `hit_words`, `item_ids` and `doc_key` for each input row.

    `benchmark` has `item_id` and `text`. Words are runs of digits, ASCII letters and non-ASCII
    characters, with A-Z lowercased; null text has no words. A window is `window` consecutive words
    of an item, or all words of a shorter item. `hit_words` holds the zero-based positions of the
    document's words inside a matching window, and `item_ids` the matching items, both ascending.
    Duplicate items count once. An item with a null id contributes only to `hit_words`.
    """
    items = benchmark.select("item_id", sanitize_utf8("text").alias("text"))
    item_seeds = checkpointed(
        _winnow_texts(items, window, ngram_size).filter("span IS NOT NULL")
    )
    keyed = docs.select(document_key(docs), sanitize_utf8("text").alias("text"))
    scanned = checkpointed(
        _winnow_texts(keyed, window, ngram_size, _build_seed_filter(item_seeds))
    )

    seed_lookup = item_seeds.selectExpr(
        "span",
        "fingerprint",
        "item_id",
        "before AS item_before",
        "onward AS item_onward",
    )
    matches = (
        lookup_join(
            scanned.filter("span IS NOT NULL"), seed_lookup, ["span", "fingerprint"]
        )
        .filter("item_onward IS NOT NULL")
        .withColumn(
            "start", col("place") - _common_prefix_length("before", "item_before")
        )
        .withColumn(
            "stop", col("place") + _common_prefix_length("onward", "item_onward")
        )
        .filter("stop - start >= span")
    )
    matched_positions = flatten(collect_set(expr("sequence(start, stop - 1)")))
    hits = matches.groupBy("doc_key").agg(
        sort_array(array_distinct(matched_positions)).alias("hit_words"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return (
        scanned.filter("span IS NULL")
        .join(hits, "doc_key", "left")
        .select(
            "doc_key.doc_id",
            "n_words",
            coalesce("hit_words", array()).alias("hit_words"),
            coalesce("item_ids", array()).alias("item_ids"),
            "doc_key",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows in which `find_benchmark_hits` finds a match, preserving all columns."""
    return anti_join_documents(
        docs, find_benchmark_hits(docs, benchmark, window).filter("size(hit_words) > 0")
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the common prefix of two word arrays."""
    equal_expr = f"zip_with({left_col}, {right_col}, (our, their) -> coalesce(our = their, false))"
    return expr(f"array_position(concat({equal_expr}, array(false)), false) - 1")


@dataclass(frozen=True)
class _SeedFilter:
    """A benchmark's window lengths and a bitset filter of its seeds, with no false negatives."""

    spans: list[int]
    address_bits: int
    slots: Broadcast

    def admits(self, fingerprints: np.ndarray) -> np.ndarray:
        bit_indices = fingerprints >> (64 - self.address_bits)
        return (self.slots.value[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1


def _build_seed_filter(item_seeds: DataFrame) -> _SeedFilter:
    n_seeds, spans = item_seeds.agg(count("*"), collect_set("span")).first()
    address_bits = min(((n_seeds + 1) * _BITS_PER_SEED).bit_length(), _MAX_ADDRESS_BITS)
    bit_index = f"shiftrightunsigned(fingerprint, {64 - address_bits})"
    nonzero_slots = (
        item_seeds.groupBy(expr(f"{bit_index} DIV 64").alias("slot"))
        .agg(expr(f"bit_or(shiftleft(1L, int({bit_index} % 64)))").alias("bits"))
        .toArrow()
    )
    slots = np.zeros(2**address_bits // 64, np.int64)
    slots[nonzero_slots["slot"].to_numpy()] = nonzero_slots["bits"].to_numpy()
    sc = item_seeds.sparkSession.sparkContext
    return _SeedFilter(sorted(spans), address_bits, sc.broadcast(slots.view(np.uint64)))


def _winnow_texts(
    texts: DataFrame,
    window: int,
    ngram_size: int,
    seed_filter: _SeedFilter | None = None,
) -> DataFrame:
    """Emit one `n_words` row per text and one row per seed, each with the text's key.

    Without `seed_filter`, the texts are benchmark items, each winnowed with its own window length
    (`span`). With it, they are documents, winnowed with every window length in the benchmark.
    """
    key_field = texts.schema[0]

    def winnow_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        keys = batch.column(0)
        words = WordBatch(batch["text"])
        names = ["key", "n_words", *_SEED_ARROW_SCHEMA.names]
        word_counts = np.diff(words.bounds)
        codes = words.codes()
        null_seed_columns = [
            pa.nulls(len(keys), dtype) for dtype in _SEED_ARROW_SCHEMA.types
        ]
        yield pa.record_batch([keys, word_counts, *null_seed_columns], names)

        text_idx = np.repeat(np.arange(len(keys)), word_counts)
        spans = np.minimum(word_counts, window)
        for span in seed_filter.spans if seed_filter else set(spans.tolist()) - {0}:
            hashes = hash_ngrams(codes, min(ngram_size, span))
            offsets = _find_window_minimizers(hashes, text_idx, span)
            mask = (
                seed_filter.admits(hashes[offsets])
                if seed_filter
                else spans[text_idx[offsets]] == span
            )
            offsets = offsets[mask]
            for start in range(0, len(offsets), _SEEDS_PER_BATCH):
                chunk = offsets[start : start + _SEEDS_PER_BATCH]
                seeds = _build_seed_columns(
                    words, span, hashes[chunk], chunk, text_idx[chunk]
                )
                null_n_words = pa.nulls(len(chunk), pa.int64())
                yield pa.record_batch(
                    [keys.take(text_idx[chunk]), null_n_words, *seeds], names
                )

    def winnow_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_text_batches(batch["text"]):
                yield from winnow_batch(batch[batch_slice])

    schema = f"{key_field.name} {key_field.dataType.simpleString()}, n_words BIGINT, {_SEED_SCHEMA}"
    return texts.mapInArrow(winnow_partition, schema)


def _find_window_minimizers(
    hashes: np.ndarray, text_idx: np.ndarray, span: int
) -> np.ndarray:
    """Return the offsets of the minimum-hash n-grams of all `span`-word windows within a text."""
    n_windows = len(text_idx) - span + 1
    if n_windows <= 0:
        return np.empty(0, np.int64)
    # Pack the offset into the low 32 bits, so each minimum includes it and the leftmost wins ties.
    packed = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    shifts = range(len(hashes) - n_windows + 1)
    minima = reduce(np.minimum, (packed[shift : shift + n_windows] for shift in shifts))
    in_same_text = text_idx[:n_windows] == text_idx[span - 1 :]
    offsets = (minima[in_same_text] & 0xFFFFFFFF).astype(np.int64)
    return offsets[np.diff(offsets, prepend=-1) > 0]


def _build_seed_columns(
    words: WordBatch,
    span: int,
    fingerprints: np.ndarray,
    offsets: np.ndarray,
    text_idx: np.ndarray,
) -> list:
    """Build the columns of `_SEED_ARROW_SCHEMA`.

    `before` (in reverse order) and `onward` hold all words that can share a window with the seed.
    """

    def get_context_words(relative_offsets: np.ndarray) -> pa.ListArray:
        word_idx = offsets[:, None] + relative_offsets
        in_bounds = (word_idx >= start[:, None]) & (word_idx < stop[:, None])
        return to_list_array(words.spelled(word_idx[in_bounds]), in_bounds.sum(axis=1))

    start = words.bounds[text_idx]
    stop = words.bounds[text_idx + 1]
    spans = np.full(len(offsets), span, np.int32)
    before = get_context_words(-np.arange(1, span))
    onward = get_context_words(np.arange(span))
    return [spans, fingerprints.view(np.int64), offsets - start, before, onward]
