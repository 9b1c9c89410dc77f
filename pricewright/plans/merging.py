"""Merge a batch of updates into the listing store."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricewright.listings.store import ListingStore


def merge_updates(
    listings: DataFrame, updates: DataFrame, store_dir: str
) -> ListingStore:
    """Upsert `updates` into the store, creating it from `listings` if it does not exist.

    The upsert runs first so that a new store is written only once, with the updates applied.
    """
    store = ListingStore(listings.sparkSession, store_dir)
    store.upsert(updates)
    store.create(listings)
    store.compact()
    return store
