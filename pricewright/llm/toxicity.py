"""Compression-based toxicity classification using a toxic and a non-toxic dictionary.

One Zstandard dictionary is trained per class. A text is split into windows, each window is
compressed with both, and a window is flagged if the toxic dictionary saves enough bytes. That
threshold, and the mapping from flagged windows to a probability, are calibrated on held-out texts.

Toxic text consists mostly of ordinary words, so dictionaries of the most frequent strings would be
the same for both classes. Training therefore selects the discriminative words of each class.
Words are encoded as 8-byte hashes, so that a match saves the same number of bytes regardless of
word length, and substrings of words do not match by accident.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    row_number,
    struct,
    xxhash64,
)

from pricewright.llm.batches import map_texts, to_list_array
from pricewright.llm.samples import sample_per_label
from pricewright.llm.words import WordBatch, hash_ngrams, mix64
from pricewright.sources.workspace import checkpointed

TOXICITY_THRESHOLD = 0.5

_WINDOW_BYTES = 32 * 8
# Flags are also counted over spans of this many windows, so a long text cannot dilute a passage.
_PASSAGE_WINDOWS = 8
# Candidate thresholds, in bytes saved, for flagging a window; calibration selects one.
_THRESHOLDS = (1, 2, 4, 8)
_N_FOLDS = 5
_N_MINHASHES = 3

# Minimum lift and log-likelihood ratio for a word to count as discriminative for a class.
_MIN_LIFT = 20
_MIN_EVIDENCE = 9

# Zstandard leaves a block uncompressed unless it can save several bytes. Padding ensures it can.
_PADDING = bytes(64)


@dataclass(frozen=True)
class CompressionDictionaries:
    """The raw contents of the two Zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries, the bytes-saved threshold for flagging, and logistic regression weights."""

    dictionaries: CompressionDictionaries
    threshold: int
    weights: tuple[float, ...]

    def score(self, text: Column | str) -> Column:
        """Return the probability that each text is toxic. Null and empty texts have no flags."""

        def make_scorer():
            scorer = _CompressionScorer(self.dictionaries)

            def score_batch(texts: pa.Array) -> pa.Array:
                features = [
                    _extract_flag_features(scorer.savings(codes) >= self.threshold)
                    for codes in _encode_words(texts)
                ]
                return pa.array(_sigmoid(np.array(features) @ self.weights))

            return score_batch

        return map_texts(text, make_scorer, "DOUBLE")


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 10_000,
    max_words: int = 8192,
) -> ToxicityModel:
    """Train on at most `max_per_class` documents per class, given `labels` (`doc_id`, `toxic`).

    Null labels are ignored, and exact and near-duplicates count once. Without toxic examples, no
    text reaches `TOXICITY_THRESHOLD`. Each dictionary holds at most `max_words` words.
    """
    labels = labels.select("doc_id", col("toxic").cast("boolean").alias("label"))
    sample = _encode_and_deduplicate(sample_per_label(docs, labels, max_per_class))
    *fold_dictionaries, final_dictionaries = _train_dictionaries(sample, max_words)
    return ToxicityModel(final_dictionaries, *_calibrate(sample, fold_dictionaries))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows whose `text` scores below `TOXICITY_THRESHOLD`, preserving all columns."""
    return docs.filter(model.score("text") < TOXICITY_THRESHOLD)


def _encode_words(texts: pa.Array) -> list[np.ndarray]:
    """Encode each text as the hash codes of its lower-cased words."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]+", " "
    )
    words = WordBatch(normalized)
    codes = words.codes()
    return [codes[start:stop] for start, stop in pairwise(words.bounds)]


class _CompressionScorer:
    """Per-task scorer that compresses windows with both dictionaries."""

    def __init__(self, dictionaries: CompressionDictionaries):
        # Faster strategies skip over input that does not match, and would miss single words.
        parameters = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY, min_match=5, search_log=4, window_log=18
        )

        def build_compressor(content: bytes):
            dictionary = zstandard.ZstdCompressionDict(
                _PADDING + content + _PADDING, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=parameters)
            return zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=parameters
            )

        self._toxic = build_compressor(dictionaries.toxic).compress
        self._ordinary = build_compressor(dictionaries.ordinary).compress

    def savings(self, codes: np.ndarray) -> np.ndarray:
        """Return the bytes saved per window by the toxic dictionary over the non-toxic one."""
        encoded = codes.tobytes()
        compress_toxic = self._toxic
        compress_ordinary = self._ordinary
        starts = range(0, max(len(encoded), 1), _WINDOW_BYTES)
        windows = (
            encoded[start : start + _WINDOW_BYTES] + _PADDING for start in starts
        )
        return np.array(
            [
                len(compress_ordinary(window)) - len(compress_toxic(window))
                for window in windows
            ]
        )


def _extract_flag_features(flags: np.ndarray) -> list[float]:
    """Return [intercept, any window flagged, log of max flags per passage, fraction flagged]."""
    if not flags.any():
        return [1.0, 0.0, 0.0, 0.0]
    max_passage_flags = np.convolve(flags, np.ones(_PASSAGE_WINDOWS)).max()
    return [1.0, 1.0, np.log(max_passage_flags), flags.mean()]


def _encode_and_deduplicate(sample: DataFrame) -> DataFrame:
    """Encode the sample as `codes`, drop near-duplicates by MinHash, and assign each a `fold`.

    A text is dropped if it shares a MinHash with one of the same label that has a lower text hash.
    Otherwise, many near-duplicates of one toxic text would make each of its rare words look toxic.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        codes = _encode_words(texts)
        shingles = (
            hash_ngrams(text_codes, min(len(text_codes), 3)) for text_codes in codes
        )
        salts = range(_N_MINHASHES)
        sketches = [
            [mix64(hashes + salt).min() for salt in salts] for hashes in shingles
        ]
        columns = (
            to_list_array(np.concatenate(codes).view(np.int64), list(map(len, codes))),
            pa.array(np.array(sketches).view(np.int64).tolist()),
        )
        return pa.StructArray.from_arrays(columns, ["codes", "sketch"])

    encoded_col = map_texts(
        "text", lambda: encode_batch, "codes ARRAY<BIGINT>, sketch ARRAY<BIGINT>"
    )
    encoded_df = checkpointed(
        sample.select(
            "label",
            "weight",
            xxhash64("text").alias("draw"),
            encoded_col.alias("words"),
        ).select("label", "weight", "draw", "words.*")
    )
    canonical_keys = (
        encoded_df.select(
            "label", "draw", posexplode("sketch").alias("place", "min_hash")
        )
        .groupBy("label", "place", "min_hash")
        .agg(F.min("draw").alias("draw"))
        .groupBy("label", "draw")
        .count()
        .filter(col("count") == _N_MINHASHES)
    )
    deduplicated_df = encoded_df.join(
        broadcast(canonical_keys), ["label", "draw"], "left_semi"
    )
    return deduplicated_df.select(
        "label", "weight", "codes", pmod("draw", lit(_N_FOLDS)).alias("fold")
    )


def _train_dictionaries(
    sample: DataFrame, max_words: int
) -> list[CompressionDictionaries]:
    """Train one dictionary pair per held-out fold, followed by one on the full sample."""
    words = sample.select(
        "label", "fold", explode(array_distinct("codes")).alias("code")
    )
    run_ids = range(_N_FOLDS + 1)
    count_exprs = [
        struct(
            expr(f"count_if(fold != {held_out_fold} AND label)").alias("toxic"),
            expr(f"count_if(fold != {held_out_fold} AND NOT label)").alias("ordinary"),
        )
        for held_out_fold in run_ids
    ]
    totals = words.agg(*count_exprs).first()
    toxic_priors = lit(
        [(n_toxic + 1) / (n_toxic + n_ordinary + 2) for n_toxic, n_ordinary in totals]
    )

    def llr_term_sql(count: str, prior: str) -> str:
        return f"if({count} > 0, {count} * ln({count} / (toxic + ordinary) / ({prior})), 0)"

    rank_window = Window.partitionBy("training", "is_toxic").orderBy(
        desc("evidence"), "code"
    )
    top_words = (
        words.groupBy("code")
        .agg(array(*count_exprs).alias("tallies"))
        .select("code", posexplode("tallies").alias("training", "tally"))
        .select(
            "code", "training", "tally.*", toxic_priors[col("training")].alias("share")
        )
        .selectExpr(
            "code",
            "training",
            f"toxic / share > {_MIN_LIFT} * ordinary / (1 - share) AS is_toxic",
            f"ordinary / (1 - share) > {_MIN_LIFT} * toxic / share AS is_ordinary",
            f"{llr_term_sql('toxic', 'share')} + {llr_term_sql('ordinary', '1 - share')} AS evidence",
        )
        .filter(f"(is_toxic OR is_ordinary) AND evidence >= {_MIN_EVIDENCE}")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= max_words)
    )
    contents = defaultdict(list)
    for run_id, is_toxic, code in sorted(
        top_words.select("training", "is_toxic", "code").collect()
    ):
        contents[run_id, is_toxic].append(np.int64(code).tobytes())
    return [
        CompressionDictionaries(
            b"".join(contents[run_id, True]), b"".join(contents[run_id, False])
        )
        for run_id in run_ids
    ]


def _calibrate(
    sample: DataFrame, fold_dictionaries: list[CompressionDictionaries]
) -> tuple[int, tuple]:
    """Return the threshold and weights with the lowest log loss on out-of-fold features."""

    def extract_features(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        scorers = [
            _CompressionScorer(dictionaries) for dictionaries in fold_dictionaries
        ]
        for folds, encoded_texts in batches:
            rows = []
            for fold, codes in zip(folds.to_pylist(), encoded_texts):
                savings = scorers[fold].savings(codes.values.to_numpy())
                rows.append(
                    [
                        _extract_flag_features(savings >= threshold)
                        for threshold in _THRESHOLDS
                    ]
                )
            yield pa.array(rows)

    features_col = arrow_udf(extract_features, "ARRAY<ARRAY<DOUBLE>>")("fold", "codes")
    # A synthetic non-toxic row with no flags keeps the fit well-defined when the sample is empty.
    synthetic_row = (
        False,
        1.0,
        [_extract_flag_features(np.zeros(1, bool))] * len(_THRESHOLDS),
    )
    rows = sorted(
        [
            synthetic_row,
            *map(tuple, sample.select("label", "weight", features_col).collect()),
        ]
    )
    labels, sample_weights, features = map(np.array, zip(*rows))
    fits = {
        threshold: _fit_logistic(
            features[:, i], labels, sample_weights / sample_weights.mean()
        )
        for i, threshold in enumerate(_THRESHOLDS)
    }
    best_threshold = min(fits, key=lambda threshold: fits[threshold][0])
    return best_threshold, tuple(fits[best_threshold][1].tolist())


def _fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float = 0.3,
) -> tuple[float, np.ndarray]:
    """Fit a ridge logistic regression by Newton's method and return its log loss and weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        probabilities = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (probabilities - labels))
            + l2_penalty * weights
        )
        hessian = (
            features.T
            * (sample_weights * probabilities * (1 - probabilities))
            @ features
        )
        weights -= np.linalg.solve(
            hessian + l2_penalty * np.eye(len(weights)), gradient
        )
    margins = np.where(labels, 1, -1) * (features @ weights)
    return sample_weights @ np.logaddexp(0, -margins), weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
