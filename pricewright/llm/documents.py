"""Helpers for keying, repartitioning and filtering documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import spark_partition_id, struct, xxhash64

from pricewright.llm.batches import sanitize_utf8
from pricewright.operators.lookup import broadcast_if_small


def document_key(docs: DataFrame) -> Column:
    """Build the `doc_key` join key from the document id and a hash of the text.

    It distinguishes rows even with duplicate or null ids. Using a struct makes joins null-safe.
    """
    text_hash = xxhash64(sanitize_utf8(docs["text"])).alias("text_hash")
    return struct(docs["doc_id"], text_hash).alias("doc_key")


def ensure_document_parallelism(docs: DataFrame) -> DataFrame:
    """Repartition Parquet documents by id if at least half the cores would otherwise be idle.

    A row group is read by one task however many splits it spans, so for a table with few files this
    counts the non-empty partitions. The count reads no columns.
    """
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    if 2 * len(docs.inputFiles()) > n_cores:
        return docs
    n_nonempty_partitions = docs.select(spark_partition_id()).distinct().count()
    return (
        docs.repartition(n_cores, "doc_id")
        if 2 * n_nonempty_partitions <= n_cores
        else docs
    )


def semi_join_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows whose key is in the `doc_key` column of `doc_keys`."""
    return _join_on_document_key(docs, doc_keys, "left_semi")


def anti_join_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows whose key is not in the `doc_key` column of `doc_keys`."""
    return _join_on_document_key(docs, doc_keys, "left_anti")


def _join_on_document_key(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    keys = broadcast_if_small(doc_keys.select("doc_key"))
    return docs.join(keys, document_key(docs) == keys["doc_key"], how)
