"""Queries that run the corpus operators with production settings on a data directory's full tables.

Vocabulary files are loaded from the directory set in the `TOKENIZER_DIR` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    format_string,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from pricewright.llm.batches import limit_arrow_batches, sanitize_utf8
from pricewright.llm.chat_format import format_chats
from pricewright.llm.decontamination import find_benchmark_hits
from pricewright.llm.documents import ensure_document_parallelism
from pricewright.llm.embedding_dedup import group_similar_embeddings
from pricewright.llm.language_id import train_language_model
from pricewright.llm.sentence_pieces import SentencePieceTokenizer
from pricewright.llm.simhash import group_by_simhash
from pricewright.llm.token_counts import count_tokens
from pricewright.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    train_toxicity_model,
)
from pricewright.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    mentions_spam,
)
from pricewright.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_VOCABULARY = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to its URL template's spam rate."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(pages, mentions_spam(pages["html"]), URL_RULES)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% marked `held_out` are excluded from training."""
    is_held_out = _fold_id(4) == 2
    model = train_language_model(
        read_table(spark, data_dir, "documents").filter(~is_held_out)
    )
    predictions = _read_documents(spark, data_dir).select(
        "doc_id", model.identify("text").alias("guess")
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("guess.nearest").alias("lang_pred"),
        "guess.score",
        "guess.rejected",
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    return encode_and_verify(_read_documents(spark, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    counts = _read_documents(spark, data_dir).select(
        "doc_id",
        octet_length(sanitize_utf8("text")).cast("long").alias("n_bytes"),
        count_tokens(spark, "text", vocabulary_path(TOKEN_VOCABULARY)).alias(
            "n_tokens"
        ),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate group, along with the measured index recall."""
    groups = group_similar_embeddings(read_table(spark, data_dir, "embeddings"))
    return groups.rows.withColumn("index_recall", lit(groups.recall))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation's roles and render it as ChatML."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. The 20% marked `held_out` are excluded from training."""
    score = train_default_toxicity_model(spark, data_dir).score("text")
    scores = _read_documents(spark, data_dir).select(
        "doc_id", (_fold_id(5) == 0).alias("held_out"), score.alias("score")
    )
    return scores.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate group."""
    return group_by_simhash(_read_documents(spark, data_dir)).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
        "kept",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matched item ids."""
    hits = find_benchmark_hits(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return hits.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def train_default_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on `data_dir`, holding out 20% of the labels for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(_fold_id(5) != 0)
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def encode_and_verify(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `piece_ids`, `n_pieces` and `round_trip` (whether ids decode to the text)."""
    tokenizer = SentencePieceTokenizer(docs.sparkSession, vocabulary_path(PIECE_MODEL))
    return tokenizer.encode(docs).select(
        "doc_id",
        "piece_ids",
        size("piece_ids").cast("long").alias("n_pieces"),
        "round_trip",
    )


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. `directory` defaults to `TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_arrow_batches(spark)
    return ensure_document_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
