"""Write the report tables for the fourteen charts, each to its own directory."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pricewright.models.features import TARGET
from pricewright.models.saved import SavedModels
from pricewright.operators.frames import run_in_parallel, union_all
from pricewright.operators.quantiles import value_counts
from pricewright.reports import diagnostics, overview
from pricewright.sources.versioned import VersionedTable
from pricewright.sources.workspace import checkpointed

# These reports only need listing counts by category and price.
_PRICE_REPORTS = {
    "category_counts": overview.category_counts,
    "category_mean_price": overview.category_mean_price,
    "category_price_boxes": overview.category_price_boxes,
    "price_histogram": overview.price_histogram,
}
_CLEAN_REPORTS = {
    "rating_histogram": overview.rating_histogram,
    "discount_price_grid": overview.discount_price_grid,
    "correlation_matrix": overview.feature_correlations,
}
_PREDICTION_REPORTS = {
    "sample_test_predictions": diagnostics.sample_predictions,
    "residual_grid": diagnostics.residual_grid,
    "residual_histogram": diagnostics.residual_histogram,
    "actual_vs_predicted_grid": diagnostics.actual_vs_predicted_grid,
}


def write_reports(
    spark: SparkSession,
    report_builders: Mapping[str, Callable[[], DataFrame]],
    report_dir: str,
    inputs: str | None = None,
) -> dict[str, DataFrame]:
    """Compute and overwrite the reports in parallel, and return the written tables by name."""
    write_tasks = [
        partial(VersionedTable(spark, f"{report_dir}/{name}").refresh, inputs, builder)
        for name, builder in report_builders.items()
    ]
    return dict(zip(report_builders, run_in_parallel(spark, *write_tasks)))


def write_listing_reports(
    listings: DataFrame,
    clean_listings: DataFrame,
    report_dir: str,
    inputs: str | None = None,
) -> DataFrame:
    """Write the eight exploratory reports. Materialize `clean_listings`, as it is read repeatedly.

    Returns each report's `report_rows` and `listings_covered`, computed from the written tables.
    """
    price_counts = checkpointed(value_counts(clean_listings, TARGET, ["category"]))
    report_builders = {
        "missing_value_profile": partial(overview.missing_values, listings),
        **{
            name: partial(builder, price_counts, weight="n")
            for name, builder in _PRICE_REPORTS.items()
        },
        **{
            name: partial(builder, clean_listings)
            for name, builder in _CLEAN_REPORTS.items()
        },
    }
    reports = write_reports(listings.sparkSession, report_builders, report_dir, inputs)
    # The mean price report has no counts, so take its coverage from the category counts.
    reports["category_mean_price"] = reports["category_mean_price"].join(
        reports["category_counts"], "category", "left"
    )
    # The max gives the coverage: labels with no source are missing from every listing, and the
    # price is present in every pair.
    coverage_exprs = {
        "missing_value_profile": "max(missing_rows)",
        "correlation_matrix": "max(n_pairs)",
    }
    return union_all(
        report.selectExpr(
            f"'{name}' AS report",
            "count(*) AS report_rows",
            f"coalesce({coverage_exprs.get(name, 'sum(n_listings)')}, 0) AS listings_covered",
        )
        for name, report in reports.items()
    )


def write_model_reports(saved_models: SavedModels, report_dir: str) -> DataFrame:
    """Write the six model reports for a training run, unless they are already up to date.

    Returns each report's `report_rows` and the `test_rows`, computed from the written tables.
    """
    report_builders = {
        "train_and_compare_models": lambda: saved_models.comparison,
        "forest_feature_importance": lambda: diagnostics.feature_importance(
            saved_models.spark, saved_models.forest
        ),
        **{
            name: partial(builder, saved_models.predictions)
            for name, builder in _PREDICTION_REPORTS.items()
        },
    }
    reports = write_reports(
        saved_models.spark, report_builders, report_dir, saved_models.version.name
    )
    test_rows = reports["train_and_compare_models"].first().test_rows
    return union_all(
        report.selectExpr(
            f"'{name}' AS report",
            "count(*) AS report_rows",
            f"{test_rows}L AS test_rows",
        )
        for name, report in reports.items()
    )
