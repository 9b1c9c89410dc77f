"""Load the queries' input tables from a data folder, at each stage of preparation."""

from __future__ import annotations

import threading
import zlib
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pricewright.listings.categories import CategoryMenu, category_classifier
from pricewright.listings.cleaning import TrimBounds, filter_valid_prices
from pricewright.listings.preparation import PreparedListings, prepare
from pricewright.listings.updates import apply_updates, to_initial_versions
from pricewright.models.features import FEATURE_SOURCES, model_rows, with_split
from pricewright.models.price_models import DEFAULT_SETTINGS
from pricewright.models.saved import SavedModels
from pricewright.operators.frames import run_in_parallel, ensure_parallelism
from pricewright.operators.keywords import KeywordClassifier
from pricewright.sources.files import files_fingerprint
from pricewright.sources.tables import read_table, stream_parquet, table_path
from pricewright.sources.versioned import VersionedFolder
from pricewright.sources.workspace import (
    checkpointed,
    summarize_staged,
    get_workspace_root,
)

# Queries on different threads share a model directory that does not support concurrent writes.
_TRAINING_LOCK = threading.RLock()


class DataFolder:
    """A folder of `<table>.parquet` files: listings, their updates, keyword rules and requests."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def table(self, name: str) -> DataFrame:
        """Read a table without transforming it."""
        return read_table(self.spark, self.path, name)

    def stream(self, name: str, schema: str) -> DataFrame:
        """Read a table as a streaming DataFrame."""
        return stream_parquet(self.spark, table_path(self.path, name), schema)

    @cached_property
    def listings(self) -> DataFrame:
        """The raw listings."""
        return self.table("listings")

    @cached_property
    def spread_listings(self) -> DataFrame:
        """Raw listings partitioned across all cores, as classifying costs far more than reading."""
        return ensure_parallelism(self.listings, "row_id")

    @cached_property
    def classifier(self) -> KeywordClassifier:
        """The classifier built from the active category rules."""
        return category_classifier(self.table("category_rules"))

    def priced(self) -> DataFrame:
        """Return listings with valid prices, including raw columns, parsed prices and category."""
        return self.classifier.classify(filter_valid_prices(self.spread_listings))

    def clean(self) -> DataFrame:
        """Return clean listings with raw columns, parsed prices and category, but no ratings."""
        unclassified = filter_valid_prices(self.listings)
        priced, bounds = run_in_parallel(
            self.spark, self.priced, lambda: TrimBounds.of(unclassified)
        )
        return priced.filter(bounds.condition)

    def prepared(self) -> PreparedListings:
        """Build the fully prepared clean table."""
        return prepare(self.spread_listings, self.classifier)

    def merged(self) -> DataFrame:
        """Return the raw listings with all updates applied."""
        return apply_updates(
            to_initial_versions(self.spread_listings), self.table("listing_updates")
        )

    def model_rows(self) -> DataFrame:
        """Return the feature table, checkpointed because models read it many times."""
        clean = checkpointed(self.prepared().clean.select(*FEATURE_SOURCES))
        return model_rows(clean, CategoryMenu.of(clean))

    def split_rows(self) -> DataFrame:
        """Return the feature table with the train/test split flag `is_test`."""
        return with_split(self.model_rows())

    def summarize_model_rows(
        self, summarize: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Compute a small multi-pass summary of the feature table, staged for column pruning."""
        return summarize_staged(
            self.prepared().clean.select(*FEATURE_SOURCES),
            lambda clean: summarize(model_rows(clean, CategoryMenu.of(clean))),
        )

    def train_models(self) -> SavedModels:
        """Train the three models and save them to the directory that `saved_models` reads."""
        with _TRAINING_LOCK:
            return SavedModels.train(
                self.prepared(), self.classifier.rules, self._model_dir
            )

    def saved_models(self) -> SavedModels:
        """Load this application's models for the current input files, training them if missing."""
        with _TRAINING_LOCK:
            version = VersionedFolder(self.spark, self._model_dir).latest()
            return (
                self.train_models()
                if version is None
                else SavedModels(self.spark, version)
            )

    def work_folder(self, prefix: str, *tables: str) -> str:
        """Return a working directory keyed by application ID and the tables' file fingerprint."""
        fingerprint = files_fingerprint(
            self.spark, *(table_path(self.path, name) for name in tables)
        )
        return f"{get_workspace_root(self.spark)}/{prefix}-{self.spark.sparkContext.applicationId}-{fingerprint}"

    @cached_property
    def _model_dir(self) -> str:
        settings_hash = zlib.crc32(repr(DEFAULT_SETTINGS).encode())
        return self.work_folder(
            f"models-{settings_hash:08x}", "listings", "category_rules"
        )
