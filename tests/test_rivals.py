"""Tests for price recommendations. All products, merchants and prices are synthetic."""

import re
from datetime import timedelta
from statistics import median

import pytest

from pricewright.operators.frames import create_local_dataframe
from pricewright.pricing import rivals
from tests.made_up import START

SCHEMA = (
    "row_id BIGINT, item_name STRING, item_condition STRING, merchant STRING, "
    "discounted_price DOUBLE, seen_at TIMESTAMP_NTZ"
)
MARKETS = {
    "alone": [5],
    "pair": [5, 7],
    "all equal": [3, 3, 3],
    "tied lowest": [2, 2, 9, 4],
    "tied middle": [1, 6, 6, 8, 6],
    "free": [-0.0, 0.0, -0.0, 1],
    "crowded": [i * 37 % 71 for i in range(150)],
}


@pytest.fixture(scope="module")
def offers():
    pairs = [
        (product, float(price))
        for product, prices in MARKETS.items()
        for price in prices
    ]
    return [
        (row_id, product, "new", f"shop {row_id}", price, START)
        for row_id, (product, price) in enumerate(pairs)
    ]


def collect_recommendations(spark, offers):
    return sorted(
        map(
            tuple,
            rivals.recommend_prices(
                create_local_dataframe(spark, offers, SCHEMA)
            ).collect(),
        )
    )


def test_recommendations_match_pairwise_comparison(spark, offers, either_plan):
    def build_expected_row(offer):
        prices = [
            other[4] + 0.0
            for other in offers
            if other[1] == offer[1] and other is not offer
        ]
        stats = (min(prices), median(prices)) if prices else (None, None)
        return (
            *offer[:5],
            len(prices),
            sum(price < offer[4] for price in prices),
            *stats,
        )

    # Compare reprs to distinguish -0.0 from 0.0.
    assert list(map(repr, collect_recommendations(spark, offers))) == [
        repr(build_expected_row(offer)) for offer in offers
    ]


def test_handles_nulls_blanks_and_duplicate_ids(spark, either_plan):
    offers = [
        (1, "lamp", None, "a", 10.0, START),
        (1, "lamp", None, "a", 10.0, START),
        (1, "lamp", " NaN", "b", 20.0, None),
        (2, " lamp", None, "c", 30.0, START + timedelta(days=1)),
        (3, "lamp", None, "c ", 99.0, None),
        (4, None, None, "d", 1.0, START),
        (5, "lamp", None, None, 1.0, START),
        (6, "lamp", None, " ", 1.0, START),
        (7, "lamp", "", "a", 1.0, START),
    ]
    assert collect_recommendations(spark, offers) == [
        (1, "lamp", "nan", "a", 10.0, 2, 0, 20.0, 25.0),
        (1, "lamp", "nan", "b", 20.0, 2, 1, 10.0, 20.0),
        (2, "lamp", "nan", "c", 30.0, 2, 2, 10.0, 15.0),
        (7, "lamp", "", "a", 1.0, 0, 0, None, None),
    ]


def test_empty_input_returns_no_recommendations(spark):
    assert collect_recommendations(spark, []) == []


def test_price_distribution_is_computed_only_for_large_markets(
    spark, offers, tight_limits, monkeypatch
):
    aggregated_products = set()
    original_distribution = rivals.distribution

    def spy_distribution(df, *args):
        aggregated_products.update(row.product for row in df.collect())
        return original_distribution(df, *args)

    monkeypatch.setattr(rivals, "distribution", spy_distribution)
    rivals.recommend_prices(create_local_dataframe(spark, offers, SCHEMA))
    assert aggregated_products == {"crowded"}


def test_latest_offers_in_small_markets_are_shuffled_once(
    spark, offers, tight_limits, capsys
):
    small_market_offers = [offer for offer in offers if offer[1] != "crowded"]
    result_df = rivals.recommend_prices(
        create_local_dataframe(spark, small_market_offers, SCHEMA)
    )
    result_df.collect()
    result_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert len(re.findall(r"\bExchange\b", final_plan)) == 1
