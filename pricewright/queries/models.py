"""Queries for feature engineering, model training and evaluation.

Queries that evaluate the three standard models read the application's saved training run.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from pricewright.functions.text import strip_to_null
from pricewright.listings.categories import CategoryMenu
from pricewright.listings.cleaning import PRICE_COLUMNS, clean_listings
from pricewright.listings.preparation import rate_listings
from pricewright.models import boosting, description, evaluation, selection, simple_fits
from pricewright.models.features import (
    SYNTHETIC_FEATURES,
    FEATURE_SOURCES,
    FEATURES,
    HAS_ALL_FEATURES,
    LEAKING_FEATURES,
    TARGET,
    features_without,
    model_rows,
    with_group_split,
    with_split,
)
from pricewright.models.linear import Scaler
from pricewright.models.price_models import (
    FOREST_SETTINGS,
    PREDICTION_COLUMNS,
    TREE_SETTINGS,
    ModelSettings,
    PriceModels,
    fit_linear,
)
from pricewright.models.trees import TreeEnsemble
from pricewright.operators.moments import moments
from pricewright.plans import promotion, reporting
from pricewright.queries.inputs import DataFolder
from pricewright.reports import diagnostics, quality
from pricewright.sources.versioned import VersionedTable
from pricewright.sources.workspace import (
    checkpointed,
    new_work_folder,
    stored_briefly,
    summarize_staged,
)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven features and the target for each row of the feature table."""
    return DataFolder(spark, data_dir).model_rows().select("row_id", *FEATURES, TARGET)


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature row's assignment in the deterministic 80/20 train/test split."""
    return _split_listings(spark, data_dir)


def _split_listings(spark: SparkSession, data_dir: str, *kept: str) -> DataFrame:
    clean = clean_listings(DataFolder(spark, data_dir).listings)
    return with_split(
        checkpointed(clean.filter(HAS_ALL_FEATURES).select("row_id", TARGET, *kept))
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the raw table's dimensions and the clean, train and test row counts."""
    return quality.table_shape(DataFolder(spark, data_dir).listings)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the training set's means and standard deviations, and return every row's z-scores."""
    dataset = DataFolder(spark, data_dir).split_rows()
    scaler = Scaler.fit(moments(dataset.filter("NOT is_test"), FEATURES), FEATURES)
    VersionedTable(spark, new_work_folder(spark, "scaler")).write(
        scaler.to_table(spark), scaler=asdict(scaler)
    )
    return scaler.transform(dataset).select(
        "row_id", "is_test", TARGET, *(f"z_{name}" for name in FEATURES)
    )


def fit_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the least-squares model, and return its coefficients."""
    model = fit_linear(DataFolder(spark, data_dir).split_rows().filter("NOT is_test"))
    table = VersionedTable(spark, new_work_folder(spark, "linear"))
    return table.write(model.to_table(spark), linear=asdict(model))


def fit_tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the regression tree, and return each row's leaf ID and prediction."""
    dataset = DataFolder(spark, data_dir).split_rows()
    tree = TreeEnsemble.fit(dataset.filter("NOT is_test"), TREE_SETTINGS)
    tree.save(spark, new_work_folder(spark, "tree"))
    predictions = tree.predict(tree.with_leaves(dataset, "leaves"), "prediction")
    return predictions.selectExpr(
        "row_id", "is_test", TARGET, "get(leaves, 0) AS leaf_id", "prediction"
    )


def fit_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a random forest of 100 full-depth trees, and return its size and R2 scores."""
    dataset = DataFolder(spark, data_dir).split_rows()
    forest = TreeEnsemble.fit(dataset.filter("NOT is_test"), FOREST_SETTINGS)
    forest.save(spark, new_work_folder(spark, "forest"))
    predictions = forest.predict_table(dataset, "pred_forest")
    return evaluation.compare_models(predictions, ("forest",)).selectExpr(
        f"{forest.n_trees} AS n_trees",
        "train_rows",
        f"{forest.max_depth} AS max_depth",
        f"{forest.n_leaves}L AS total_leaves",
        "train_r2",
        "test_r2",
    )


def train_and_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the linear, tree and forest models, and return their evaluation metrics."""
    return DataFolder(spark, data_dir).train_models().comparison


def write_model_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six model reports, and return their row counts."""
    saved_models = DataFolder(spark, data_dir).saved_models()
    return reporting.write_model_reports(
        saved_models, new_work_folder(spark, "reports")
    )


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).saved_models().predictions


def predict_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all three models' predictions for every training and test listing."""
    return diagnostics.with_forest_residual(_load_predictions(spark, data_dir)).select(
        "row_id",
        "is_test",
        TARGET,
        *SYNTHETIC_FEATURES,
        *PREDICTION_COLUMNS,
        "forest_residual",
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the seven features by how much they reduce the forest's squared error."""
    forest = DataFolder(spark, data_dir).saved_models().forest
    return diagnostics.feature_importance(spark, forest)


def sample_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 200 test listings with their observed price and the forest's prediction."""
    return diagnostics.sample_predictions(_load_predictions(spark, data_dir))


def residual_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 2D histogram of the forest's test residuals against its predictions."""
    return diagnostics.residual_grid(_load_predictions(spark, data_dir))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 50-bin histogram of the forest's test residuals."""
    return diagnostics.residual_histogram(_load_predictions(spark, data_dir))


def actual_vs_predicted_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 2D histogram of observed against predicted test prices for each model."""
    return diagnostics.actual_vs_predicted_grid(_load_predictions(spark, data_dir))


def model_errors_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's test error per category to show where its predictions are reliable."""
    return evaluation.errors_by_category(_load_predictions(spark, data_dir))


def model_errors_by_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's test error on prices seen and unseen during training."""
    return evaluation.errors_by_novelty(_load_predictions(spark, data_dir))


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's permutation feature importance on the test set."""
    saved_models = DataFolder(spark, data_dir).saved_models()
    return evaluation.permutation_importance(
        saved_models.predictions, saved_models.models
    )


def leakage_free_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate the three models without the features derived from the target."""
    settings = ModelSettings(features=features_without(*LEAKING_FEATURES))

    def fit_and_compare(features: DataFrame) -> DataFrame:
        dataset = with_split(features)
        models = PriceModels.fit(dataset.filter("NOT is_test"), settings)
        return evaluation.compare_models(models.predict_table(dataset))

    return DataFolder(spark, data_dir).summarize_model_rows(fit_and_compare)


def product_holdout_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's predictions using a train/test split grouped by product.

    Also writes a model comparison, which measures performance on unseen products.
    """
    data = DataFolder(spark, data_dir)
    classified = data.classifier.classify(rate_listings(data.spread_listings).clean)
    product = strip_to_null("item_name").alias("product")
    with stored_briefly(spark, classified.select(*FEATURE_SOURCES, product)) as clean:
        dataset = with_group_split(
            model_rows(clean, CategoryMenu.of(clean), "product"), "product"
        )
        predictions = PriceModels.fit(dataset.filter("NOT is_test")).predict_table(
            dataset
        )
        result = checkpointed(
            predictions.select(
                "row_id", "product", "is_test", TARGET, *PREDICTION_COLUMNS
            )
        )
    comparison = VersionedTable(spark, new_work_folder(spark, "product-holdout"))
    comparison.write(evaluation.compare_models(result))
    return result


def description_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model that needs no list price, and return each row's prediction."""
    dataset = _split_listings(spark, data_dir, *description.DESCRIPTION_COLUMNS)
    return description.train_description_model(
        dataset, new_work_folder(spark, "description")
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the updated listings, and promote the new models if they beat the saved ones."""
    data = DataFolder(spark, data_dir)
    service_dir = data.work_folder(
        "service", "listings", "listing_updates", "category_rules"
    )
    return promotion.retrain_and_promote(
        data.saved_models(),
        data.merged(),
        data.classifier.rules,
        service_dir,
        inputs=service_dir,
    )


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 5-fold cross-validation to check whether the three models rank consistently."""
    return DataFolder(spark, data_dir).summarize_model_rows(selection.cross_validate)


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the forest's depth and leaf size on a validation set, and save the best model."""
    return DataFolder(spark, data_dir).summarize_model_rows(
        lambda df: selection.tune_forest(
            with_split(df), new_work_folder(spark, "tuned-forest")
        )
    )


def boosted_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save boosted trees, and return the errors after each boosting iteration."""
    return DataFolder(spark, data_dir).summarize_model_rows(
        lambda df: boosting.fit_boosted_trees(
            with_split(df), new_work_folder(spark, "boosted")
        )
    )


def _load_clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).clean().select("category", *PRICE_COLUMNS)


def baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error metrics for three heuristic baselines to benchmark the models against."""
    return summarize_staged(
        _load_clean_prices(spark, data_dir), simple_fits.baseline_errors
    )


def linear_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the linear model without each observed feature in turn to measure its contribution."""

    def run_ablation(clean: DataFrame) -> DataFrame:
        encoded = clean.withColumn(
            "category_encoded", CategoryMenu.of(clean).code("category")
        )
        return simple_fits.feature_ablation(encoded.filter(HAS_ALL_FEATURES))

    return summarize_staged(_load_clean_prices(spark, data_dir), run_ablation)


def category_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of selling price on list price for each category."""
    return summarize_staged(
        _load_clean_prices(spark, data_dir), simple_fits.price_lines
    )


def robust_price_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of the list price that is paid per category, robust to made-up list prices."""
    return simple_fits.fit_paid_ratios(DataFolder(spark, data_dir).clean())


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's errors for a leakage-free linear model fitted on all prior months."""
    clean = clean_listings(DataFolder(spark, data_dir).listings)
    price_history = clean.select("seen_at", "actual_price", "log_actual_price", TARGET)
    return summarize_staged(price_history, simple_fits.monthly_backtest)
