"""Batch scoring of pricing requests and new offers with saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricewright.models.saved import SavedModels
from pricewright.operators.frames import run_in_parallel, ensure_parallelism
from pricewright.pricing.offers import (
    predict_offers,
    validate_offers,
    unpriceable_offers,
)
from pricewright.pricing.requests import (
    build_responses,
    parse_unique_requests,
    priced_requests,
    rejected_requests,
)
from pricewright.sources.versioned import VersionedTable
from pricewright.sources.workspace import stored_briefly


def score_requests(
    requests: DataFrame,
    saved_models: SavedModels,
    output_dir: str,
    inputs: str | None = None,
) -> DataFrame:
    """Overwrite the `priced_requests` and `rejected_requests` tables and return all responses."""
    priced_table = VersionedTable(saved_models.spark, f"{output_dir}/priced_requests")
    rejected_table = VersionedTable(
        saved_models.spark, f"{output_dir}/rejected_requests"
    )
    if not (priced_table.is_made_from(inputs) and rejected_table.is_made_from(inputs)):
        with stored_briefly(
            saved_models.spark, parse_unique_requests(requests)
        ) as parsed_requests:
            repartitioned = ensure_parallelism(parsed_requests, "request_id")
            run_in_parallel(
                saved_models.spark,
                lambda: rejected_table.refresh(
                    inputs, lambda: rejected_requests(parsed_requests)
                ),
                lambda: priced_table.refresh(
                    inputs, lambda: priced_requests(repartitioned, saved_models)
                ),
            )
    return build_responses(priced_table.read(), rejected_table.read())


def score_offers(
    updates: DataFrame, saved_models: SavedModels, output_dir: str
) -> DataFrame:
    """Overwrite `offer_predictions` and `unpriceable_offers`, and return the predictions."""
    validated_offers = validate_offers(updates, saved_models).distinct()
    with stored_briefly(saved_models.spark, validated_offers) as offers:
        unpriceable_table = VersionedTable(
            saved_models.spark, f"{output_dir}/unpriceable_offers"
        )
        unpriceable_table.write(unpriceable_offers(offers))
        predictions_table = VersionedTable(
            saved_models.spark, f"{output_dir}/offer_predictions"
        )
        return predictions_table.write(
            predict_offers(ensure_parallelism(offers, "update_id"), saved_models)
        )
