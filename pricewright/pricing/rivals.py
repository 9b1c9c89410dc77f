"""Recommend prices to merchants from competitor offers for the same product and condition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, struct, xxhash64

from pricewright.functions.text import strip_to_null, normalize_text
from pricewright.limits import TASK_ROWS
from pricewright.models.features import TARGET
from pricewright.operators.lookup import lookup_join
from pricewright.operators.quantiles import distribution
from pricewright.sources.workspace import checkpointed

_MARKET_KEYS = ["product", "item_condition"]
# Zero-based positions of the lowest and the two middle prices among an offer's competitors.
_PRICE_POSITIONS = {
    "lowest": "0",
    "lower": "(n_total - 2) DIV 2",
    "upper": "(n_total - 1) DIV 2",
}
# Keeps a bucket of small markets well below the row limit for a single task's sort.
_BUCKETS_PER_TASK = 100


def get_latest_offers(clean_listings: DataFrame) -> DataFrame:
    """Return the latest offer per merchant, product and condition; ties go to the highest `row_id`.

    Null timestamps sort as oldest. Offers without a title or merchant are dropped.
    """
    normalized = clean_listings.select(
        strip_to_null("item_name").alias("product"),
        normalize_text("item_condition", lower=True).alias("item_condition"),
        strip_to_null("merchant").alias("merchant"),
        struct("seen_at", "row_id", TARGET).alias("offer"),
    )
    latest = (
        normalized.dropna()
        .groupBy(*_MARKET_KEYS, "merchant")
        .agg(F.max("offer").alias("offer"))
    )
    return latest.select("offer.row_id", *_MARKET_KEYS, "merchant", f"offer.{TARGET}")


def recommend_prices(clean_listings: DataFrame) -> DataFrame:
    """Return each latest offer with the count, minimum and exact median of competitor prices.

    Avoids a pairwise self-join. An offer's competitors are the rest of its market, so their k-th
    price is the market's k-th or (k + 1)-th, and only a few prices per market are needed.
    """
    offers = checkpointed(get_latest_offers(clean_listings))
    small_market_offers, large_market_offers = _split_by_market_size(offers)
    return _recommend_for_small_markets(small_market_offers).unionByName(
        _recommend_for_large_markets(large_market_offers)
    )


def _split_by_market_size(offers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split offers into those whose market is guaranteed to fit in one task, and the rest.

    Offers are counted by hash bucket of the market key to avoid shuffling titles. A small market
    that shares a bucket with a large one is treated as large, which does not change its results.
    """
    max_task_rows = TASK_ROWS.of(offers.sparkSession)
    n_buckets = _BUCKETS_PER_TASK * (offers.count() // max_task_rows + 1)
    bucketed = offers.withColumn(
        "bucket", pmod(xxhash64(*_MARKET_KEYS), lit(n_buckets))
    )
    bucket_sizes = bucketed.groupBy("bucket").agg(count("*").alias("crowd"))
    flagged = lookup_join(
        bucketed, bucket_sizes.filter(col("crowd") > max_task_rows), ["bucket"]
    )
    return (
        flagged.filter("crowd IS NULL").select(offers.columns),
        flagged.filter("crowd IS NOT NULL").select(offers.columns),
    )


def _recommend_for_small_markets(offers: DataFrame) -> DataFrame:
    """Compute recommendations in one shuffle, using windows partitioned by market."""
    window_spec = f"PARTITION BY {', '.join(_MARKET_KEYS)} ORDER BY {TARGET}"
    full_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    ranked = offers.selectExpr(
        "*",
        f"rank() OVER ({window_spec}) - 1L AS n_before",
        f"count(*) {full_window} AS n_total",
    )
    return _build_recommendations(
        ranked.select("*", *_market_price_aggregates(full_window)), offers.columns
    )


def _recommend_for_large_markets(offers: DataFrame) -> DataFrame:
    """Compute recommendations from counts by price, distributing large markets across tasks."""
    price_distribution = checkpointed(distribution(offers, TARGET, _MARKET_KEYS))
    market_stats = price_distribution.groupBy(_MARKET_KEYS).agg(
        *_market_price_aggregates()
    )
    join_keys = [*_MARKET_KEYS, TARGET]
    recommendations = _build_recommendations(
        lookup_join(price_distribution, market_stats, _MARKET_KEYS), join_keys
    )
    return lookup_join(
        offers,
        recommendations,
        join_keys,
        price_distribution.selectExpr(*join_keys, "n AS key_rows"),
    )


def _market_price_aggregates(over_clause: str = "") -> list[Column]:
    """Build aggregates for a market's price at each of `_PRICE_POSITIONS` and the next position."""

    def build_price_expr(position: str) -> str:
        # Adding zero normalizes -0.0 to 0.0, as grouping by price does.
        return f"max(IF(n_before <= {position} AND n_total > 1, {TARGET} + 0D, NULL)) {over_clause}"

    return [
        expr(
            f"array({build_price_expr(position)}, {build_price_expr(f'{position} + 1')}) AS {name}"
        )
        for name, position in _PRICE_POSITIONS.items()
    ]


def _build_recommendations(ranked: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    """Select `passthrough_cols` and competitor stats; `ranked` needs `_market_price_aggregates`."""

    def build_competitor_price_expr(name: str) -> str:
        return f"{name}[int({_PRICE_POSITIONS[name]} >= n_before)]"

    return ranked.selectExpr(
        *passthrough_cols,
        "n_total - 1 AS n_rivals",
        "n_before AS n_cheaper",
        f"{build_competitor_price_expr('lowest')} AS lowest_rival_price",
        f"({build_competitor_price_expr('lower')} + {build_competitor_price_expr('upper')}) / 2 AS recommended_price",
    )
