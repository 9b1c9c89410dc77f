"""Streaming jobs that score pricing requests and monitor validation and prediction errors."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from pricewright.models.evaluation import unpivot_predictions
from pricewright.models.saved import SavedModels
from pricewright.operators.frames import run_in_parallel
from pricewright.pricing.offers import OFFER_COLUMNS, predict_offers, validate_offers
from pricewright.pricing.requests import (
    FIELD_RULES,
    parse_requests,
    priced_requests,
    rejected_requests,
)
from pricewright.sources.workspace import stored_briefly
from pricewright.streaming.job import StreamJob, merge_running_aggregates


class RequestScorer(StreamJob):
    """Processes each request once, writing prices to `priced` or errors to `rejected`."""

    name = "score_requests"
    id_column = "request_id"

    def __init__(self, saved_models: SavedModels, output_dir: str):
        super().__init__(saved_models.spark, output_dir)
        self.saved = saved_models
        self.priced = self.growing_table("priced_requests")
        self.rejected = self.growing_table("rejected_requests")

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        return parse_requests(stream_df).drop("submitted_at")

    @contextmanager
    def stage(self, batch_df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        # Loading the models leaves most cores idle, so validate the first batch concurrently.
        staging_context = super().stage(batch_df, batch_id)
        with ExitStack() as stack:
            staged_df, _ = run_in_parallel(
                self.spark,
                lambda: stack.enter_context(staging_context),
                lambda: self.saved.models,
            )
            yield staged_df

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        priced_df, _ = run_in_parallel(
            self.spark,
            lambda: priced_requests(batch_df, self.saved),
            lambda: self.rejected.append(rejected_requests(batch_df), batch_id),
        )
        self.priced.append(priced_df, batch_id, models=self.saved.version.name)


class RequestErrorMonitor(StreamJob):
    """Maintains hourly request and invalid field counts in `report` to detect faulty producers."""

    name = "request_errors"
    id_column = "request_id"
    _COUNTED = {
        "n_requests": "true",
        "n_invalid": "errors IS NOT NULL",
        **{f"bad_{name}": f"{name} IS NULL" for name in FIELD_RULES},
    }

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.report = self.table("request_errors")

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        return parse_requests(stream_df.filter("submitted_at IS NOT NULL")).selectExpr(
            "request_id",
            "date(submitted_at) AS request_day",
            "hour(submitted_at) AS request_hour",
            *(
                f"int({condition}) AS {name}"
                for name, condition in self._COUNTED.items()
            ),
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = ["request_day", "request_hour"]
        merge_running_aggregates(
            self.report, batch_id, batch_df, keys, dict.fromkeys(self._COUNTED, "sum")
        )


class ModelErrorMonitor(StreamJob):
    """Maintains each saved model's daily error metrics on incoming offers in `report`."""

    name = "model_errors"
    id_column = "update_id"

    def __init__(self, saved_models: SavedModels, output_dir: str):
        super().__init__(saved_models.spark, output_dir)
        self.saved = saved_models
        self.report = self.table("model_errors")

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter("seen_at IS NOT NULL").select(*OFFER_COLUMNS)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Prediction reads the offers several times, so stage them to run the costly validation once.
        with stored_briefly(
            self.spark, validate_offers(batch_df, self.saved)
        ) as validated_df:
            self._add_errors(predict_offers(validated_df, self.saved), batch_id)

    def _add_errors(self, predictions: DataFrame, batch_id: int) -> None:
        measure_exprs = {
            "n_updates": "1L",
            "error_total": "error",
            "size_total": "abs(error)",
            "square_total": "error * error",
        }
        measures_df = unpivot_predictions(
            predictions, "date(seen_at) AS seen_day"
        ).selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in measure_exprs.items())
        )
        merge_running_aggregates(
            self.report,
            batch_id,
            measures_df,
            keys=["seen_day", "model"],
            measures=dict.fromkeys(measure_exprs, "sum"),
            derived=[
                "error_total / n_updates AS mean_residual",
                "size_total / n_updates AS mae",
                "sqrt(square_total / n_updates) AS rmse",
            ],
        )
