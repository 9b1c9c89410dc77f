"""Tests for merging updates and rebuilding the clean table, on synthetic listings and updates."""

from datetime import timedelta

import pytest

from pricewright.listings.store import ListingStore
from pricewright.listings.updates import to_initial_versions
from pricewright.plans.cleaning import write_clean_listings
from pricewright.plans.merging import merge_updates
from pricewright.queries import cleaning
from pricewright.queries.inputs import DataFolder
from pricewright.sources import versioned
from tests.compare import assert_same_rows
from tests.made_up import START, make_listing, write_folder

LATER = START + timedelta(days=1)
# Expected (row_id, update_id, amount_min, is_new) for `odd_data` after applying all updates.
EXPECTED_MERGED_ROWS = [
    (None, None, "10", False),
    (1, 2, "21", False),
    (2, None, "12", False),
    (3, 4, None, False),
    (4, None, "14", False),
    (4, None, "14", False),
    (5, 5, "25", False),
    (5, 5, "25", False),
    (9, 6, "29", True),
]


@pytest.fixture(scope="module")
def odd_data(spark, tmp_path_factory):
    """Build listings and updates that cover merge edge cases.

    Includes null and duplicate ids, missing and tied timestamps, and duplicate, late and
    null-key updates.
    """
    listings = [
        make_listing(None, "99", "10"),
        make_listing(1, "99", "11", seen_at=START),
        make_listing(2, "99", "12", seen_at=LATER),
        make_listing(3, "99", "13"),
        *[make_listing(4, "99", "14", categories="Laptops")] * 2,
        *[make_listing(5, "99", "15", seen_at=START)] * 2,
    ]
    updates = [
        make_listing(1, "99", "20", update_id=1, seen_at=LATER),
        *[make_listing(1, "99", "21", update_id=2, seen_at=LATER)] * 2,
        make_listing(2, "99", "22", update_id=3, seen_at=START),
        make_listing(3, None, None, update_id=4),
        make_listing(5, "99", "25", update_id=5, seen_at=START),
        make_listing(9, "99", "29", update_id=6),
        make_listing(None, "99", "30", update_id=7, seen_at=LATER),
    ]
    data_dir = tmp_path_factory.mktemp("updates")
    return DataFolder(
        spark, write_folder(data_dir, listings=listings, listing_updates=updates)
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("empty"))


def collect_versions(merged_df):
    versions_df = merged_df.select(
        "row_id", "update_id", "amount_min", "is_new"
    ).orderBy("row_id")
    return list(map(tuple, versions_df.collect()))


@pytest.mark.parametrize("exists", [False, True])
def test_merge_handles_edge_cases_in_new_and_existing_stores(
    odd_data, tmp_path, either_plan, exists
):
    if exists:
        ListingStore(odd_data.spark, tmp_path).create(odd_data.listings)
    store = merge_updates(
        odd_data.listings, odd_data.table("listing_updates"), tmp_path
    )
    assert collect_versions(store.read()) == EXPECTED_MERGED_ROWS
    assert [row.update_id for row in store.quarantined().collect()] == [7]
    assert store.pending_batches() == 0


def test_new_store_is_written_once(spark, odd_data, tmp_path):
    merge_updates(odd_data.listings, odd_data.table("listing_updates"), tmp_path)
    files_on_disk = map(str, tmp_path.glob("listings/*/*.parquet"))
    assert spark.read.parquet(*files_on_disk).count() == len(EXPECTED_MERGED_ROWS)


def test_empty_first_batch_preserves_original_listings(odd_data, tmp_path):
    store = merge_updates(
        odd_data.listings, odd_data.table("listing_updates").limit(0), tmp_path
    )
    assert_same_rows(store.read(), to_initial_versions(odd_data.listings))


def test_failed_initial_merge_can_be_retried(odd_data, tmp_path, failing_commit):
    args = odd_data.listings, odd_data.table("listing_updates"), tmp_path
    with failing_commit("listings"):
        merge_updates(*args)
    assert collect_versions(merge_updates(*args).read()) == EXPECTED_MERGED_ROWS


def test_merge_query_commits_listings_before_updates(
    odd_data, tmp_path, failing_commit, monkeypatch
):
    monkeypatch.setattr(cleaning, "new_work_folder", lambda *_: str(tmp_path))
    with failing_commit("updates"):
        cleaning.merge_listing_updates(odd_data.spark, odd_data.path)
    assert_same_rows(
        ListingStore(odd_data.spark, tmp_path).read(),
        to_initial_versions(odd_data.listings),
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "unpriced_dir", "empty_dir"])
def test_clean_table_stats_are_computed_without_rereading_output(
    spark, request, tmp_path, monkeypatch, either_plan, folder
):
    monkeypatch.setattr(versioned, "stored", lambda df, path: df.write.parquet(path))
    data = DataFolder(spark, request.getfixturevalue(folder))
    table = write_clean_listings(
        data.spread_listings, data.table("category_rules"), tmp_path
    )
    clean_rows = table.read().collect()
    metadata = table.current().notes
    prices = [row.discounted_price for row in clean_rows]
    expected = {
        "raw_rows": data.listings.count(),
        "clean_rows": len(clean_rows),
        "categories": sorted({row.category for row in clean_rows}),
        "min_price": min(prices, default=None),
        "max_price": max(prices, default=None),
    }
    assert {name: metadata[name] for name in expected} == expected
