"""Write the clean table and refresh it as updates arrive."""

from __future__ import annotations

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from pricewright.listings.categories import category_classifier
from pricewright.listings.cleaning import TrimBounds, with_rejection_reason
from pricewright.listings.preparation import PreparedListings, prepare, with_list_price
from pricewright.listings.store import ListingStore
from pricewright.listings.updates import clean_changes
from pricewright.operators.quantiles import value_counts
from pricewright.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

# These metrics are observed during the write to avoid rereading the clean table.
_CLEAN_SUMMARY_EXPRS = (
    "count(*) AS clean_rows",
    "sort_array(collect_set(category)) AS categories",
    "min(discounted_price) AS min_price",
    "max(discounted_price) AS max_price",
)


def write_clean_listings(
    listings: DataFrame, rules: DataFrame, output_dir: str, inputs: str | None = None
) -> VersionedTable:
    """Overwrite the `clean` table, recording trim bounds, row counts, categories and price range."""
    table = VersionedTable(listings.sparkSession, f"{output_dir}/clean")
    if not table.is_made_from(inputs):
        prepared = prepare(listings, category_classifier(rules))
        observation = Observation()
        table.write(
            prepared.clean.observe(observation, *map(expr, _CLEAN_SUMMARY_EXPRS)),
            describe=lambda _: _summarize(listings, observation),
            inputs=inputs,
            bounds=asdict(prepared.bounds),
        )
    return table


def _summarize(listings: DataFrame, observation: Observation) -> dict:
    summary = {"raw_rows": listings.count(), **observation.get}
    logger.info("cleaned listings: %s", summary)
    return summary


def read_prepared(clean_table: VersionedTable, listings: DataFrame) -> PreparedListings:
    """Build the training input from a stored clean table and its raw source listings."""
    list_prices = value_counts(with_list_price(listings), "actual_price")
    return PreparedListings(
        clean_table.read(),
        TrimBounds(**clean_table.current().notes["bounds"]),
        list_prices,
        is_stored=True,
    )


def write_rejections(listings: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the `rejections` table with each rejected listing, its raw text and `reason`."""
    rejected = with_rejection_reason(listings).filter("reason IS NOT NULL")
    table = VersionedTable(listings.sparkSession, f"{output_dir}/rejections")
    return table.write(
        rejected.select(*listings.columns, "reason", "actual_price", "discounted_price")
    )


def refresh_clean_listings(
    store: ListingStore, rules: DataFrame, output_dir: str
) -> DataFrame | None:
    """Refresh the `clean` table from the store and return its latest changes.

    Any update can shift the trim bounds and price ranks, which affects unchanged listings too,
    so the table is fully recomputed. Version n of `clean_changes` is the diff between versions
    n - 1 and n of the clean table. Returns None for the first version.
    """
    store.compact()
    inputs = f"{store.state()} {rules_fingerprint(rules)}"
    clean_table = write_clean_listings(store.read(), rules, output_dir, inputs)
    *previous_versions, latest_version = clean_table.numbers()
    if not previous_versions:
        return None
    changes = clean_changes(
        clean_table.read_versions(previous_versions[-1:]),
        clean_table.read_versions([latest_version]),
    )
    return VersionedTable(clean_table.spark, f"{output_dir}/clean_changes").write(
        changes, latest_version
    )


def rules_fingerprint(rules: DataFrame) -> str:
    """Return a short hash that changes whenever a rule changes."""
    digest_expr = "hex(coalesce(bit_xor(xxhash64(rule_order, category, keyword)), 0))"
    return rules.selectExpr(digest_expr).first()[0]
