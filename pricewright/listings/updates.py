"""Upsert listing updates and compute the resulting changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from pricewright.operators.lookup import broadcast_if_small
from pricewright.sources.tables import LISTING_TEXT_COLUMNS
from pricewright.sources.workspace import checkpointed

VERSION_COLUMNS = ("row_id", "update_id", *LISTING_TEXT_COLUMNS, "seen_at")

# Sort key for listing versions. Nulls sort first, so a version without a timestamp is the
# oldest, and an initial version, which has no update_id, loses every tie.
_VERSION_ORDER = "struct(seen_at, update_id)"


def to_initial_versions(listings: DataFrame) -> DataFrame:
    """Convert raw listings to initial versions. Listings from feeds have a null `seen_at`."""
    if "seen_at" not in listings.columns:
        listings = listings.withColumn("seen_at", lit(None).cast("timestamp_ntz"))
    versions = listings.withColumn("update_id", lit(None).cast("bigint"))
    return versions.select(*VERSION_COLUMNS, lit(False).alias("is_new"))


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per `row_id`, using partial aggregation before the shuffle."""
    latest_expr = (
        f"max_by(struct({', '.join(VERSION_COLUMNS[1:])}), {_VERSION_ORDER}) AS newest"
    )
    keyed_updates = updates.filter("row_id IS NOT NULL")
    return (
        keyed_updates.groupBy("row_id")
        .agg(expr(latest_expr))
        .select("row_id", "newest.*")
    )


def get_applicable_updates(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each listing's latest update if it is an insert or newer than the current version.

    `is_new` marks listings first inserted by an update. From `current`, only the keys and
    timestamps of the matched listings are shuffled, as long as their ids can be broadcast.
    """
    latest = checkpointed(get_latest_updates(updates))
    matched = current.join(
        broadcast_if_small(latest.select("row_id")), "row_id", "left_semi"
    )
    current_versions = matched.selectExpr(
        "row_id", "is_new", f"{_VERSION_ORDER} AS to_beat"
    )
    return checkpointed(
        latest.join(current_versions, "row_id", "left")
        .filter(f"to_beat IS NULL OR {_VERSION_ORDER} > to_beat")
        .selectExpr(*VERSION_COLUMNS, "coalesce(is_new, true) AS is_new")
    )


def replace_listings(current: DataFrame, replacements: DataFrame) -> DataFrame:
    """Upsert `replacements` into `current` by `row_id`, without comparing versions."""
    replaced_ids = broadcast_if_small(replacements.select("row_id"))
    return current.join(replaced_ids, "row_id", "left_anti").unionByName(replacements)


def apply_updates(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert updates, keeping the entire row of each listing's latest version.

    Idempotent and independent of update order and batching. Updates without `row_id` are ignored.
    """
    return replace_listings(current, get_applicable_updates(current, updates))


def clean_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the clean listings that were added, removed, or changed in price or category."""

    def select_compared_fields(listings: DataFrame, alias: str) -> DataFrame:
        fields_sql = "actual_price AS list_price, discounted_price AS price, category"
        return listings.selectExpr("row_id", f"struct({fields_sql}) AS {alias}")

    fields = ("list_price", "price", "category")
    return (
        select_compared_fields(before, "old")
        .join(select_compared_fields(after, "new"), "row_id", "full")
        .filter(
            " OR ".join(f"old.{field} IS DISTINCT FROM new.{field}" for field in fields)
        )
        .selectExpr(
            "row_id",
            """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END
               AS change_kind""",
            *(
                f"{side}.{field} AS {side}_{field}"
                for side in ("old", "new")
                for field in fields
            ),
        )
    )
