"""Skew-aware joins to lookup tables that are usually, but not always, small enough to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
)
from pyspark.sql.types import BooleanType, NumericType

from pricewright.limits import BROADCAST_BYTES, BROADCAST_ROWS
from pricewright.sources.workspace import checkpointed


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame is within the broadcast row and byte limits."""
    spark = df.sparkSession
    byte_lengths = (
        coalesce(octet_length(df[i].cast("string")), lit(0))
        for i, field in enumerate(df.schema)
        if not isinstance(field.dataType, NumericType | BooleanType)
    )
    row_bytes = sum(byte_lengths, lit(8 * len(df.columns)).cast("long"))
    n_rows, total_bytes = df.agg(count("*"), F.sum(row_bytes)).first()
    return n_rows <= BROADCAST_ROWS.of(spark) and (
        total_bytes or 0
    ) <= BROADCAST_BYTES.of(spark)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame and add a broadcast hint if it is within the limits."""
    df = checkpointed(df)
    return broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    key_counts_df: DataFrame | None = None,
) -> DataFrame:
    """Left-join a possibly skewed DataFrame to a lookup table with few rows per key.

    The lookup table is broadcast if it is within the limits. Otherwise, only its hot keys are
    broadcast and only rows with other keys are shuffled. To save a pass over `df`, provide
    precomputed per-key row counts in the `key_rows` column of `key_counts_df`.
    """
    join_keys = list(join_keys)
    lookup_df = checkpointed(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), join_keys, "left")

    if key_counts_df is None:
        key_counts_df = checkpointed(
            df.groupBy(join_keys).agg(count("*").alias("key_rows"))
        )
    aliases = {key: f"frequent_{key}" for key in join_keys}
    hot_entries_df = (
        _find_hot_keys(key_counts_df)
        .select(join_keys)
        .join(lookup_df, join_keys, "left")
    )
    hot_lookup_df = broadcast_if_small(hot_entries_df.withColumnsRenamed(aliases))
    # Use null-safe equality, since null may be the most frequent key.
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    cold_joined_df = df.join(hot_lookup_df, join_condition, "left_anti").join(
        lookup_df, join_keys, "left"
    )
    return cold_joined_df.unionByName(
        df.join(hot_lookup_df, join_condition).drop(*aliases.values())
    )


def _find_hot_keys(key_counts_df: DataFrame, max_keys: int = 100_000) -> DataFrame:
    """Return keys with more than 1/`max_keys` of all rows. Fewer than `max_keys` can qualify."""
    total_rows = key_counts_df.agg(F.sum("key_rows")).first()[0] or 0
    max_keys = min(max_keys, BROADCAST_ROWS.of(key_counts_df.sparkSession))
    return key_counts_df.filter(col("key_rows") > total_rows / max_keys)
