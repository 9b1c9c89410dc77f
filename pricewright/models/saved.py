"""Save and load a training run's models together with their preprocessing artifacts."""

from __future__ import annotations

from contextlib import nullcontext
from dataclasses import asdict
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pricewright.listings.categories import CategoryMenu, category_classifier
from pricewright.listings.cleaning import TrimBounds
from pricewright.listings.preparation import PreparedListings
from pricewright.models.evaluation import compare_models
from pricewright.models.features import FEATURE_SOURCES, model_rows, with_split
from pricewright.models.linear import LinearModel
from pricewright.models.price_models import DEFAULT_SETTINGS, ModelSettings, PriceModels
from pricewright.models.trees import TreeEnsemble, TreeSettings
from pricewright.operators.frames import run_in_parallel, in_short_tasks
from pricewright.operators.keywords import KeywordClassifier
from pricewright.sources.versioned import Version, VersionedFolder
from pricewright.sources.workspace import stored, stored_briefly


class SavedModels:
    """An immutable model version that any Spark session can load.

    The version metadata (`notes`) holds the trim bounds, category menu, scaler and linear model.
    Its directory holds the tree and forest, the menu table, the keyword rules, the list prices used
    to rank new offers, the predictions for the whole feature table, and the model comparison.
    """

    def __init__(self, spark: SparkSession, version: Version):
        self.spark = spark
        self.version = version
        self.bounds = TrimBounds(**version.notes["bounds"])
        self.menu = CategoryMenu(tuple(version.notes["categories"]))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> SavedModels:
        """Load the latest completed training run from `model_dir`."""
        return cls(spark, VersionedFolder(spark, model_dir).current())

    @classmethod
    def train(
        cls,
        prepared: PreparedListings,
        rules: DataFrame,
        model_dir: str,
        settings: ModelSettings = DEFAULT_SETTINGS,
        inputs: str | None = None,
    ) -> SavedModels:
        """Split the clean listings, fit on the training set, evaluate, and save a new version.

        If the latest version has the same `inputs` identifier, it is loaded instead.
        """
        spark = prepared.clean.sparkSession
        folder = VersionedFolder(spark, model_dir)
        if folder.is_made_from(inputs):
            return cls(spark, folder.current())

        def write_version(path: str) -> dict:
            source_df = prepared.clean.select(*FEATURE_SOURCES)
            staging = (
                nullcontext(source_df)
                if prepared.is_stored
                else stored_briefly(spark, source_df)
            )
            with staging as clean:
                menu = CategoryMenu.of(clean)
                split_df = with_split(model_rows(clean, menu))
                models = PriceModels.fit(split_df.filter("NOT is_test"), settings)
                predictions, *_ = run_in_parallel(
                    spark,
                    lambda: stored(
                        models.predict_table(split_df), f"{path}/predictions"
                    ),
                    lambda: models.tree.save(spark, f"{path}/tree"),
                    lambda: models.forest.save(spark, f"{path}/forest"),
                )
            run_in_parallel(
                spark,
                lambda: compare_models(predictions).write.parquet(f"{path}/comparison"),
                lambda: prepared.list_prices.write.parquet(f"{path}/list_prices"),
                lambda: rules.write.parquet(f"{path}/rules"),
                lambda: menu.to_table(spark).write.parquet(f"{path}/menu"),
            )
            return {
                "inputs": inputs,
                "settings": asdict(settings),
                "bounds": asdict(prepared.bounds),
                "categories": menu.categories,
                "linear": asdict(models.linear),
            }

        with in_short_tasks(spark):
            return cls(spark, folder.publish(write_version))

    @property
    def settings(self) -> ModelSettings:
        """The settings of the training run."""
        saved_settings = self.version.notes["settings"]
        tree_settings = (
            TreeSettings(**saved_settings[name]) for name in ("tree", "forest")
        )
        return ModelSettings(tuple(saved_settings["features"]), *tree_settings)

    @property
    def forest_path(self) -> str:
        """The directory of the saved forest."""
        return f"{self.version.path}/forest"

    @cached_property
    def forest(self) -> TreeEnsemble:
        """The forest, loaded separately for callers that do not need the other models."""
        return TreeEnsemble.load(self.spark, self.forest_path)

    @cached_property
    def models(self) -> PriceModels:
        """The three fitted models, loaded once and reused across batches."""
        tree_models = run_in_parallel(
            self.spark,
            lambda: TreeEnsemble.load(self.spark, f"{self.version.path}/tree"),
            lambda: self.forest,
        )
        return PriceModels(
            LinearModel.from_dict(self.version.notes["linear"]), *tree_models
        )

    @cached_property
    def menu_table(self) -> DataFrame:
        """Each category with its menu number for requests and its encoded value for the models."""
        return self._table("menu")

    @cached_property
    def classifier(self) -> KeywordClassifier:
        """The category classifier built from the keyword rules saved at training time."""
        return category_classifier(self._table("rules"))

    @cached_property
    def list_prices(self) -> DataFrame:
        """The number `n` of raw listings at each `actual_price`."""
        return self._table("list_prices")

    @cached_property
    def predictions(self) -> DataFrame:
        """The feature table with its `is_test` flag and the predictions of all three models."""
        return self._table("predictions")

    @cached_property
    def comparison(self) -> DataFrame:
        """The evaluation metrics for each model."""
        return self._table("comparison")

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.version.path}/{name}")
