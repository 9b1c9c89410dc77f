"""Language identification with a nearest-centroid classifier and multiple centroids per language.

Each text is an L2-normalised TF-IDF vector of hashed character 1-, 2- and 3-grams. Each language's
examples are clustered by spherical k-means, since a language can have several scripts and registers.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    percentile,
    when,
    xxhash64,
)

from pricewright.llm.batches import BATCH_BYTES, map_texts, to_list_array
from pricewright.llm.samples import sample_per_label
from pricewright.sources.workspace import checkpointed

UNDETERMINED = "und"

_FEATURE_BITS = 15
_N_FEATURES = 2**_FEATURE_BITS
# Odd 32-bit hash multipliers, one for each n-gram length.
_HASH_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)

# About one in N examples is held out from clustering to validate the centroids.
_VALIDATION_INTERVAL = 4

# Rejection threshold, as a fraction of the 1st-percentile cosine similarity of the same-language
# examples assigned to a centroid.
_REJECTION_RATIO = 0.8

_PREDICTION_SCHEMA = "nearest STRING, score DOUBLE, rejected BOOLEAN, language STRING"
_PREDICTION_ARROW_TYPE = pa.struct(
    {
        "nearest": pa.string(),
        "score": pa.float64(),
        "rejected": pa.bool_(),
        "language": pa.string(),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """A matrix of centroids (one per column), each with a language and a similarity threshold."""

    alphabet: Broadcast
    idf: np.ndarray
    centroids: Broadcast
    languages: list[str]
    least_cosines: list[float]

    def identify(self, text: Column | str) -> Column:
        """Return a struct column with the language prediction for the full text.

        `nearest` is the language of the closest centroid and `score` its cosine similarity; ties
        are broken by language name. `rejected` is true if the score is below that centroid's
        threshold. `language` is `nearest`, or `und` if rejected. If the text is null or has no
        letters, or the model has no languages, both fields are `und` and the score is 0.
        """

        def predict(value: str) -> tuple[str, float, bool, str]:
            ngrams, counts = _count_ngrams(value, self.alphabet.value)
            if not len(ngrams) or not self.languages:
                return UNDETERMINED, 0.0, True, UNDETERMINED
            centroid, cosine = _find_nearest_centroid(
                ngrams, counts, self.idf, self.centroids.value
            )
            nearest = self.languages[centroid]
            rejected = cosine < self.least_cosines[centroid]
            return nearest, cosine, rejected, UNDETERMINED if rejected else nearest

        def predict_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [predict(value) for value in texts.to_pylist()], _PREDICTION_ARROW_TYPE
            )

        return map_texts(text, lambda: predict_batch, _PREDICTION_SCHEMA)


def train_language_model(
    docs: DataFrame,
    per_language: int = 2000,
    n_clusters: int = 4,
    max_languages: int = 500,
) -> LanguageModel:
    """Train on at most `per_language` documents (`doc_id`, `text`, `lang`) of each language.

    Rows with no id, language or letters are ignored, and examples are deduplicated. The model is
    broadcast and takes 128 KiB per centroid, so more than `max_languages` labels raise ValueError.
    """
    sc = docs.sparkSession.sparkContext
    alphabet = sc.broadcast(_build_alphabet())
    sample = sample_per_label(
        docs, docs.selectExpr("doc_id", "string(lang) AS label"), per_language
    )
    examples = checkpointed(_featurize_examples(sample, alphabet))
    n_examples, n_languages = examples.agg(count("*"), count_distinct("label")).first()
    if n_languages > max_languages:
        raise ValueError(
            f"{n_languages} languages are more than max_languages={max_languages}"
        )

    doc_counts = (
        examples.select(explode("grams").alias("gram"))
        .groupBy("gram")
        .count()
        .toArrow()
    )
    doc_freqs = np.bincount(
        doc_counts["gram"].to_numpy(), doc_counts["count"].to_numpy(), _N_FEATURES
    )
    idf = (1 + np.log((1 + n_examples) / (1 + doc_freqs))).astype(np.float32)

    centroid_table = (
        examples.groupBy("label")
        .applyInArrow(
            lambda group: _fit_centroids(group, idf, n_clusters),
            "label STRING, number BIGINT, centroid ARRAY<FLOAT>",
        )
        .toArrow()
        .sort_by([("label", "ascending"), ("number", "ascending")])
    )
    languages = centroid_table["label"].to_pylist()
    centroids = (
        pc.list_flatten(centroid_table["centroid"])
        .to_numpy()
        .reshape(-1, _N_FEATURES)
        .T
    )
    p01_by_centroid = _select_reliable_centroids(
        examples, idf, sc.broadcast(centroids.copy()), languages
    )
    return LanguageModel(
        alphabet,
        idf,
        sc.broadcast(np.ascontiguousarray(centroids[:, list(p01_by_centroid)])),
        [languages[centroid] for centroid in p01_by_centroid],
        [_REJECTION_RATIO * cosine for cosine in p01_by_centroid.values()],
    )


def _build_alphabet() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps the rest to 0."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    is_letter_or_mark = np.char.isalpha(characters)
    is_letter_or_mark[:0x20000] |= [
        unicodedata.category(chr(cp))[0] == "M" for cp in range(0x20000)
    ]
    table = np.zeros(len(characters), np.uint32)
    table[is_letter_or_mark] = (
        np.char.lower(characters[is_letter_or_mark]).astype("U1").view(np.uint32)
    )
    return table


def _count_ngrams(text: str, alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's hashed n-grams and their counts. Both are empty if it has no letters."""
    counts = np.zeros(_N_FEATURES, np.int64)
    lookback = len(_HASH_MULTIPLIERS) - 1
    letters = np.zeros(lookback, np.uint32)
    text = f"{text} " if any(map(str.isalpha, text)) else ""
    for start in range(0, len(text), BATCH_BYTES):
        code_points = np.frombuffer(
            text[start : start + BATCH_BYTES].encode("utf-32-le"), "<u4"
        )
        letters = np.concatenate([letters[-lookback:], alphabet[code_points]])
        hashes = np.zeros((len(_HASH_MULTIPLIERS), len(code_points)), np.uint32)
        for lag, multiplier in enumerate(_HASH_MULTIPLIERS):
            lagged = letters[lookback - lag : len(letters) - lag]
            hashes[lag] = (hashes[lag - 1] + lagged) * np.uint32(multiplier)
        counts += np.bincount(
            hashes.ravel() >> (32 - _FEATURE_BITS), minlength=_N_FEATURES
        )
    # Skip bucket 0, since n-grams with no letters hash to zero.
    ngrams = np.flatnonzero(counts[1:] > 0) + 1
    return ngrams, counts[ngrams]


def _normalized_tfidf(
    ngrams: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[ngrams]
    return weights / np.sqrt(weights @ weights)


def _find_nearest_centroid(
    ngrams: np.ndarray, counts: np.ndarray, idf: np.ndarray, centroids: np.ndarray
) -> tuple[int, float]:
    cosines = _normalized_tfidf(ngrams, counts, idf) @ centroids.take(ngrams, axis=0)
    nearest = int(cosines.argmax())
    return nearest, min(float(cosines[nearest]), 1.0)


def _featurize_examples(sample: DataFrame, alphabet: Broadcast) -> DataFrame:
    """Return `label`, `grams`, `counts` and a text hash (`draw`) for examples that have letters."""

    def featurize_batch(texts: pa.Array) -> pa.Array:
        ngrams, counts = zip(
            *(_count_ngrams(text, alphabet.value) for text in texts.to_pylist())
        )
        lengths = list(map(len, ngrams))
        columns = [
            to_list_array(np.concatenate(column), lengths)
            for column in (ngrams, counts)
        ]
        return pa.StructArray.from_arrays(columns, ["grams", "counts"])

    features = map_texts(
        "text", lambda: featurize_batch, "grams ARRAY<BIGINT>, counts ARRAY<BIGINT>"
    )
    featurized = sample.select(
        "label", xxhash64("text").alias("draw"), inline(array(features))
    )
    return featurized.filter("size(grams) > 0")


def _iter_sparse_vectors(
    ngrams: pa.Array, counts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return ((g.values.to_numpy(), c.values.to_numpy()) for g, c in zip(ngrams, counts))


def _fit_centroids(
    examples: pa.Table, idf: np.ndarray, n_clusters: int, n_iter: int = 8
) -> pa.Table:
    """Fit spherical k-means for one language: at most one centroid per ten examples, minimum one."""
    train_examples = examples.filter(
        examples["draw"].to_numpy() % _VALIDATION_INTERVAL != 0
    )
    examples = (train_examples or examples).sort_by("draw")
    vectors = list(_iter_sparse_vectors(examples["grams"], examples["counts"]))
    ngrams = np.concatenate([indices for indices, _ in vectors])
    weights = np.concatenate([_normalized_tfidf(*vector, idf) for vector in vectors])
    row_ids = np.repeat(
        np.arange(len(vectors)), [len(indices) for indices, _ in vectors]
    )
    assignments = np.arange(len(vectors)) % np.clip(len(vectors) // 10, 1, n_clusters)
    for _ in range(n_iter):
        sums = np.bincount(
            assignments[row_ids] * _N_FEATURES + ngrams,
            weights,
            n_clusters * _N_FEATURES,
        )
        sums = sums.reshape(n_clusters, _N_FEATURES)[np.unique(assignments)]
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        cosines = [
            np.bincount(row_ids, centroid[ngrams] * weights) for centroid in centroids
        ]
        assignments = np.argmax(cosines, axis=0)
    return pa.table(
        {
            "label": examples["label"][: len(centroids)],
            "number": np.arange(len(centroids)),
            "centroid": list(centroids),
        }
    )


def _select_reliable_centroids(
    examples: DataFrame, idf: np.ndarray, centroids: Broadcast, languages: list[str]
) -> dict[int, float]:
    """Map each retained centroid to the 1st-percentile similarity of its same-language examples.

    A cluster of mislabelled texts mostly matches validation examples from other languages, so it
    is dropped. Every language retains at least its best-scoring centroid.
    """

    def assign_centroids(ngrams: pa.Array, counts: pa.Array) -> pa.Array:
        matches = [
            _find_nearest_centroid(*vector, idf, centroids.value)
            for vector in _iter_sparse_vectors(ngrams, counts)
        ]
        return pa.array(
            matches, pa.struct({"centroid": pa.int32(), "cosine": pa.float64()})
        )

    assignment = arrow_udf(assign_centroids, "centroid INT, cosine DOUBLE")(
        "grams", "counts"
    )
    is_correct = col("label") == lit(languages).cast("array<string>")[col("centroid")]
    vote = (
        when(col("draw") % _VALIDATION_INTERVAL != 0, 0)
        .when(is_correct, 1)
        .otherwise(-1)
    )
    centroid_stats = (
        examples.select("label", "draw", inline(array(assignment)))
        .groupBy("centroid")
        .agg(
            F.sum(vote).alias("surplus"),
            percentile(when(is_correct, col("cosine")), 0.01).alias("reach"),
        )
        .dropna()
        .collect()
    )
    best_by_language = {
        languages[row.centroid]: row
        for row in sorted(centroid_stats, key=lambda row: row[1::-1])
    }
    retained = [
        row
        for row in sorted(centroid_stats)
        if row.surplus > 0 or row in best_by_language.values()
    ]
    return {row.centroid: row.reach for row in retained}
