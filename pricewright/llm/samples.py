"""Deterministic, size-bounded sampling for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, row_number

from pricewright.functions.draws import uniform
from pricewright.llm.batches import sanitize_utf8
from pricewright.operators.lookup import broadcast_if_small, lookup_join


def sample_per_label(
    docs: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    """Sample up to `max_per_label` distinct full texts per label, as `label`, `text` and `weight`.

    `labels` has `doc_id` and `label`; rows with a null in either are ignored. Sampling is done on
    ids, so only the selected texts are shuffled. If an id has several texts, the lexicographically
    largest is used. `weight` is the inverse of the sampling probability.
    """
    labels = labels.select("doc_id", "label").dropna()
    weight = greatest(count("*") / max_per_label, lit(1.0)).alias("weight")
    weighted_labels = lookup_join(
        labels, labels.groupBy("label").agg(weight), ["label"]
    )
    sample_key = uniform("doc_id", "labelled sample")
    sampled_labels = (
        weighted_labels.filter(sample_key * col("weight") < 1)
        .distinct()
        .withColumn(
            "place", row_number().over(Window.partitionBy("label").orderBy(sample_key))
        )
        .filter(col("place") <= max_per_label)
    )
    return (
        docs.select("doc_id", sanitize_utf8("text").alias("text"))
        .join(broadcast_if_small(sampled_labels), "doc_id")
        .groupBy("doc_id", "label", "weight")
        .agg(F.max("text").alias("text"))
        .select("label", "text", "weight")
        .distinct()
    )
