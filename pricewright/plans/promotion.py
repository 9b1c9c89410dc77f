"""Retrain on updated listings and promote the new models only if they perform better.

The active model version is stored in the metadata of the latest `decisions` table version. It is
committed atomically with the evaluation results, so an interrupted run always leaves one complete
version active. Models are never deleted, so previous versions can still be loaded.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from pricewright.functions.metrics import rmse
from pricewright.listings.categories import category_classifier
from pricewright.listings.preparation import prepare
from pricewright.models.evaluation import unpivot_predictions
from pricewright.models.price_models import MODEL_NAMES
from pricewright.models.saved import SavedModels
from pricewright.operators.frames import create_local_dataframe
from pricewright.operators.lookup import broadcast_if_small
from pricewright.operators.running_totals import running_totals
from pricewright.pricing.offers import OFFER_COLUMNS, predict_offers, validate_offers
from pricewright.sources.versioned import Version, VersionedTable
from pricewright.sources.workspace import checkpointed

HOLDOUT_DIVISOR = 5


def load_active_models(spark: SparkSession, folder: str) -> SavedModels:
    """Load the active models from the latest decision, falling back to the latest training run."""
    decision = VersionedTable(spark, f"{folder}/decisions").latest()
    if decision is None:
        return SavedModels.load(spark, folder)
    return SavedModels(spark, Version(**decision.notes["active"]))


def retrain_and_promote(
    current: SavedModels,
    merged: DataFrame,
    rules: DataFrame,
    service_dir: str,
    inputs: str | None = None,
) -> DataFrame:
    """Train candidates with the settings of `current`, compare both, and record the decision.

    `merged` holds the listings with their updates applied. The latest fifth of the new listings is
    held out, and both versions are evaluated on the holdout rows that both can price. Candidates
    are promoted if their forest has a lower RMSE. Returns one row per model. If the latest decision
    has the same `inputs` fingerprint, it is returned without retraining.
    """
    decisions_table = VersionedTable(current.spark, f"{service_dir}/decisions")
    if decisions_table.is_made_from(inputs):
        return decisions_table.read()

    holdout_ids = broadcast_if_small(_select_holdout_ids(merged))
    training_data = prepare(
        merged.join(holdout_ids, "row_id", "left_anti"), category_classifier(rules)
    )
    candidate = SavedModels.train(
        training_data, rules, f"{service_dir}/candidates", current.settings, inputs
    )
    metrics = _compare_models(
        merged.join(holdout_ids, "row_id", "left_semi"), current, candidate
    )
    n_evaluated, current_rmse, candidate_rmse = metrics["forest"]
    promoted = n_evaluated > 0 and candidate_rmse < current_rmse

    row_counts = candidate.comparison.first().train_rows, holdout_ids.count()
    comparison = create_local_dataframe(
        current.spark,
        [(name, *row_counts, *metrics[name], promoted) for name in MODEL_NAMES],
        "model STRING, train_rows BIGINT, held_out_rows BIGINT, trial_rows BIGINT, "
        "current_rmse DOUBLE, candidate_rmse DOUBLE, promoted BOOLEAN",
    )
    active, inactive = (candidate, current) if promoted else (current, candidate)
    return decisions_table.write(
        comparison,
        inputs=inputs,
        active=asdict(active.version),
        inactive=asdict(inactive.version),
    )


def _select_holdout_ids(merged: DataFrame) -> DataFrame:
    """Return the IDs of the latest fifth of new listings, rounded up. Null times sort as oldest."""
    new_listings = merged.filter("is_new").selectExpr(
        "struct(seen_at, row_id) AS recency", "1L AS n"
    )
    ranked = running_totals(new_listings, [], "recency", ["n"])
    return ranked.filter(
        f"(n_total - n_before - 1) * {HOLDOUT_DIVISOR} < n_total"
    ).select("recency.row_id")


def _compare_models(
    offers: DataFrame, current: SavedModels, candidate: SavedModels
) -> dict[str, tuple]:
    """Return (count, current RMSE, candidate RMSE) per model, on offers both versions can price."""
    # Checkpoint because prediction reads the offers repeatedly, and each read scans all listings.
    offers = checkpointed(offers.select(*OFFER_COLUMNS))

    def compute_errors(saved_models: SavedModels, error_col: str) -> DataFrame:
        predictions = predict_offers(
            checkpointed(validate_offers(offers, saved_models)), saved_models
        )
        return unpivot_predictions(predictions, "row_id").selectExpr(
            "row_id", "model", f"error AS {error_col}"
        )

    paired_errors = compute_errors(current, "old").join(
        compute_errors(candidate, "new"), ["row_id", "model"]
    )
    metrics = (
        paired_errors.groupBy("model")
        .agg(count("*"), rmse("old"), rmse("new"))
        .collect()
    )
    return dict.fromkeys(MODEL_NAMES, (0, None, None)) | {
        row[0]: row[1:] for row in metrics
    }
