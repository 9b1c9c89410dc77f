"""Corpus pipeline: filter toxic documents, deduplicate, decontaminate, redact secrets and tokenize.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the tables `documents`, `labels`
and `benchmark`. All stages but the last preserve the input columns, including any extra ones.
Null text is treated as empty and passed through as null. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewright.llm.batches import limit_arrow_batches
from pricewright.llm.decontamination import drop_contaminated
from pricewright.llm.documents import ensure_document_parallelism
from pricewright.llm.queries import encode_and_verify, train_default_toxicity_model
from pricewright.llm.secret_scan import redact_secrets
from pricewright.llm.simhash import drop_near_duplicates
from pricewright.llm.toxicity import drop_toxic
from pricewright.sources.files import Folder
from pricewright.sources.tables import read_table
from pricewright.sources.workspace import new_work_folder, stored


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the `labels` table."""
    limit_arrow_batches(spark)
    return drop_toxic(
        ensure_document_parallelism(docs), train_default_toxicity_model(spark, sf_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or a shorter item in full."""
    limit_arrow_batches(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, since the rest of the document is still useful."""
    return redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and verify that they decode to the original text."""
    limit_arrow_batches(spark)
    return encode_and_verify(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scan", remove_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is materialized to a new path in the shared work directory. It is deleted
    as soon as the next output is written, so at most two copies of the corpus exist.
    """
    work_dir = new_work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    previous_stage = None
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
        if previous_stage:
            Folder(spark, work_dir).remove_own(previous_stage)
        previous_stage = name
    return docs
