"""Streaming jobs that clean, upsert and aggregate listings and their updates."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from pricewright.listings.cleaning import (
    PRICE_COLUMNS,
    TrimBounds,
    filter_valid_prices,
    with_rejection_reason,
)
from pricewright.listings.store import ListingStore
from pricewright.operators.keywords import KeywordClassifier
from pricewright.sources.versioned import VersionedFolder
from pricewright.streaming.job import StreamJob, merge_running_aggregates


class UpdateCleaner(StreamJob):
    """Appends valid, classified updates to `clean` and rejected ones to `quarantine` with a reason.

    The trim bounds are computed from `listings` on the first run and persisted, so they stay
    fixed across batches and restarts.
    """

    name = "clean_updates"
    id_column = "update_id"

    def __init__(
        self, listings: DataFrame, classifier: KeywordClassifier, output_dir: str
    ):
        super().__init__(listings.sparkSession, output_dir)
        self.classifier = classifier
        self.clean = self.growing_table("clean_updates")
        self.quarantine = self.growing_table("update_quarantine")
        bounds_version = VersionedFolder(self.spark, f"{output_dir}/bounds").publish(
            lambda _: asdict(TrimBounds.of(filter_valid_prices(listings))), number=0
        )
        self.bounds = TrimBounds(**bounds_version.notes)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = with_rejection_reason(batch_df, self.bounds)
        rejected_df = validated_df.filter("reason IS NOT NULL").select(
            *batch_df.columns, "reason"
        )
        self.quarantine.append(rejected_df, batch_id)
        clean_df = self.classifier.classify(validated_df.filter("reason IS NULL"))
        self.clean.append(
            clean_df.select("update_id", "row_id", *PRICE_COLUMNS, "category"), batch_id
        )


class UpdateMerger(StreamJob):
    """Upserts updates into a `ListingStore`, where a late version never replaces a newer one.

    Upserts are idempotent, so this job needs no deduplication state.
    """

    name = "merge_updates"

    def __init__(self, spark: SparkSession, store_dir: str, compact_every: int = 50):
        super().__init__(spark, store_dir)
        self.store = ListingStore(spark, store_dir)
        self.compact_every = compact_every

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.upsert(batch_df)
        if self.store.pending_batches() >= self.compact_every:
            self.store.compact()


class CategoryPriceAggregator(StreamJob):
    """Maintains running listing counts and price statistics per category in `report`.

    The trim bounds are recomputed for every batch, so an excluded outlier may be included later.
    Storing counts per category and price lets the job apply new bounds without the raw listings.
    """

    name = "category_prices"

    def __init__(self, classifier: KeywordClassifier, output_dir: str):
        super().__init__(classifier.rules.sparkSession, output_dir)
        self.classifier = classifier
        self.report = self.table("category_prices")
        self._counts = self.table("price_counts")

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_prices(stream_df).select("categories", "discounted_price")

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = merge_running_aggregates(
            self._counts,
            batch_id,
            self.classifier.classify(batch_df).withColumn("n", lit(1)),
            keys=["category", "discounted_price"],
            measures={"n": "sum"},
        )
        trimmed_counts = counts.filter(TrimBounds.of(counts, weight="n").condition)
        report = trimmed_counts.groupBy("category").agg(
            expr("sum(n) AS n_listings"),
            expr("sum(n * discounted_price) / sum(n) AS mean_price"),
            expr("min(discounted_price) AS min_price"),
            expr("max(discounted_price) AS max_price"),
        )
        self.report.write(report, batch_id)


class DailyPriceAggregator(StreamJob):
    """Maintains price and discount statistics per day and category in `report`.

    Late-arriving rows update the aggregates for their event date.
    """

    name = "daily_prices"
    id_column = "update_id"

    def __init__(self, classifier: KeywordClassifier, output_dir: str):
        super().__init__(classifier.rules.sparkSession, output_dir)
        self.classifier = classifier
        self.report = self.table("daily_prices")

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        valid_df = filter_valid_prices(stream_df.filter("seen_at IS NOT NULL"))
        return valid_df.select(
            "update_id",
            "seen_at",
            "categories",
            "discounted_price",
            "discount_percentage",
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        measures_df = self.classifier.classify(batch_df).selectExpr(
            "date(seen_at) AS seen_day",
            "category",
            "1L AS n_updates",
            "discounted_price AS price_total",
            "discounted_price AS min_price",
            "discounted_price AS max_price",
            "discount_percentage AS discount_total",
        )
        merge_running_aggregates(
            self.report,
            batch_id,
            measures_df,
            keys=["seen_day", "category"],
            measures={
                "n_updates": "sum",
                "price_total": "sum",
                "min_price": "min",
                "max_price": "max",
                "discount_total": "sum",
            },
            derived=[
                "price_total / n_updates AS mean_price",
                "discount_total / n_updates AS mean_discount",
            ],
        )
