"""Tests for the clean table and the listing reports that use randomness or approximation."""

import numpy as np
import pandas as pd
import pytest

from pricewright.listings.categories import category_classifier, standard_rules
from pricewright.listings.preparation import prepare
from pricewright.queries import cleaning, cleaning_sql, reports
from pricewright.queries.inputs import DataFolder
from pricewright.queries.inputs_sql import LISTING_CTES
from pricewright.reports import estimates
from tests import made_up
from tests.compare import assert_same_rows, run_sql, to_pandas


@pytest.fixture(scope="module", params=["typical_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def clean(spark, data_dir):
    return to_pandas(cleaning.prepare_listings(spark, data_dir), "row_id")


def query_expected_rows(sql, data_dir):
    return run_sql(sql, data_dir).to_pandas().set_index("row_id").sort_index()


def stage(cte_name, data_dir):
    return query_expected_rows(
        f"WITH {LISTING_CTES} SELECT * FROM {cte_name}", data_dir
    )


def assert_near_quantile(values, estimate, probability, tolerance):
    assert (values < estimate).sum() <= (probability + tolerance) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - tolerance) * len(values) - 1


def test_clean_table_combines_prices_text_and_ratings(spark, data_dir, clean):
    stage_outputs = [
        query_expected_rows(cleaning_sql.PARSE_PRICES, data_dir),
        query_expected_rows(cleaning_sql.NORMALIZE_LISTING_TEXT, data_dir),
        to_pandas(cleaning.synthesize_ratings(spark, data_dir), "row_id"),
    ]
    expected = stage("clean", data_dir)[["category"]].join(stage_outputs)
    pd.testing.assert_frame_equal(clean, expected[clean.columns], check_dtype=False)


def test_clean_table_is_independent_of_row_order_and_query_plan(
    spark, awkward_dir, request
):
    data = DataFolder(spark, awkward_dir)
    expected = data.prepared().clean.toArrow()
    request.getfixturevalue("tight_limits")
    classifier = category_classifier(data.table("category_rules"))
    assert_same_rows(prepare(data.listings.repartition(5), classifier).clean, expected)


def test_prepare_error_lists_missing_columns(spark, awkward_dir):
    listings_df = DataFolder(spark, awkward_dir).listings.drop("brand", "amount_min")
    with pytest.raises(ValueError, match="amount_min, brand"):
        prepare(listings_df, category_classifier(standard_rules(spark)))


def test_standard_rules_match_rule_table_classification(spark, typical_dir):
    data = DataFolder(spark, typical_dir)
    df = data.listings.select("categories").distinct()
    assert_same_rows(
        category_classifier(standard_rules(spark)).classify(df),
        data.classifier.classify(df),
    )


def test_synthetic_ratings_are_distributed_around_base_values(spark, data_dir):
    ratings = to_pandas(cleaning.synthesize_ratings(spark, data_dir), "row_id")
    conditions = query_expected_rows(cleaning_sql.NORMALIZE_LISTING_TEXT, data_dir)[
        "item_condition"
    ]
    base_ratings = ratings.groupby(conditions)["base_rating"].unique().map(list)
    condition_names = ["new", "brand new", "used", "refurbished", "nan"]
    assert base_ratings[condition_names].sum() == [4.3, 4.4, 3.6, 3.8, 4.0]

    noise = ratings["rating"] - ratings["base_rating"]
    assert ratings["rating"].equals(ratings["rating"].round(1))
    assert noise.abs().max() == pytest.approx(0.5) and abs(noise.mean()) < 0.05

    ranks = query_expected_rows(cleaning_sql.PRICE_PERCENT_RANK, data_dir)["price_rank"]
    np.testing.assert_allclose(ratings["base_count"], (1 - ranks) * 5000 + 50)
    factor = ratings["rating_count"] / ratings["base_count"]
    assert factor.isna().equals(ranks.isna())
    assert 0.48 < factor.min() < 0.55 and 1.45 < factor.max() < 1.5


def test_base_rating_depends_on_refurbisher(spark, tmp_path):
    listings = [
        made_up.make_listing(
            row_id, "5", "4", item_condition=f"{refurbisher} Refurbished"
        )
        for row_id, refurbisher in enumerate(["Manufacturer", "Seller", "Badly"])
    ]
    ratings = cleaning.synthesize_ratings(
        spark, made_up.write_folder(tmp_path, listings=listings)
    )
    assert to_pandas(ratings, "row_id")["base_rating"].tolist() == [3.9, 3.7, 4.0]


def test_rating_histogram(spark, data_dir, clean):
    bins = to_pandas(reports.rating_histogram(spark, data_dir), "bin")
    assert bins["n_listings"].tolist() == np.histogram(clean["rating"], 20)[0].tolist()


def test_discount_price_grid(spark, data_dir, clean):
    axes = ["discount_percentage", "discounted_price"]
    cells = clean.groupby(
        [
            np.digitize(clean[axis], np.histogram_bin_edges(clean[axis], 20)[1:-1])
            for axis in axes
        ]
    )
    result = to_pandas(
        reports.discount_price_grid(spark, data_dir), ["discount_bin", "price_bin"]
    )
    assert result["n_listings"].to_dict() == cells.size().to_dict()
    np.testing.assert_allclose(
        result.filter(like="mean_"), cells[[*axes, "rating"]].mean()
    )


def test_correlation_matrix(spark, data_dir, clean):
    result = to_pandas(
        reports.correlation_matrix(spark, data_dir), ["variable_a", "variable_b"]
    )
    expected = clean.select_dtypes("number").corr().stack().sort_index()
    assert result["correlation"].to_dict() == pytest.approx(
        expected.to_dict(), abs=1e-9
    )


def test_scatter_sample_is_stratified_and_weighted_by_category(spark, data_dir, clean):
    sample = to_pandas(reports.scatter_sample(spark, data_dir), "row_id")
    plot_columns = ["category", "discount_percentage", "discounted_price", "rating"]
    pd.testing.assert_frame_equal(
        sample[plot_columns], clean.loc[sample.index, plot_columns]
    )
    for category, size in clean["category"].value_counts().items():
        category_sample = sample[sample["category"] == category]
        assert sorted(category_sample["sample_index"]) == list(range(min(size, 200)))
        assert category_sample["weight"].sum() == pytest.approx(size)


def test_listing_reports_are_written(spark, data_dir, clean):
    summary = to_pandas(reports.write_listing_reports(spark, data_dir), "report")
    n_categories = clean["category"].nunique()
    assert summary["report_rows"].to_dict() == {
        "missing_value_profile": 10,
        "category_counts": n_categories,
        "category_mean_price": n_categories,
        "category_price_boxes": n_categories,
        "price_histogram": 60,
        "rating_histogram": 20,
        "discount_price_grid": reports.discount_price_grid(spark, data_dir).count(),
        "correlation_matrix": 49,
    }
    listing_counts = summary["listings_covered"]
    assert listing_counts["missing_value_profile"] == len(stage("parsed", data_dir))
    assert (listing_counts.drop("missing_value_profile") == len(clean)).all()


def test_approx_trim_bounds(spark, data_dir):
    result = reports.approx_trim_bounds(spark, data_dir).first()
    prices = stage("priced", data_dir)["discounted_price"]
    assert_near_quantile(prices, result.low_bound, 0.01, 0.001)
    assert_near_quantile(prices, result.high_bound, 0.99, 0.001)
    assert result.priced_rows == len(prices)
    assert result.kept_rows == prices.between(result.low_bound, result.high_bound).sum()


def test_approx_category_quartiles(spark, data_dir):
    result = to_pandas(reports.approx_category_quartiles(spark, data_dir), "category")
    for category, prices in stage("priced", data_dir).groupby("category")[
        "discounted_price"
    ]:
        count, min_price, *quartiles, max_price = result.loc[category]
        assert (count, min_price, max_price) == (
            len(prices),
            prices.min(),
            prices.max(),
        )
        for estimate, probability in zip(quartiles, [0.25, 0.5, 0.75]):
            assert_near_quantile(prices, estimate, probability, 0.005)


def test_approx_price_rank(spark, data_dir):
    result = to_pandas(reports.approx_price_rank(spark, data_dir), "row_id")
    np.testing.assert_allclose(
        result,
        query_expected_rows(cleaning_sql.PRICE_PERCENT_RANK, data_dir),
        atol=0.005,
    )


def test_approx_distinct_counts(spark, data_dir):
    result = to_pandas(reports.approx_distinct_products(spark, data_dir), "category")
    listings = stage("parsed", data_dir)
    names = listings[["item_name", "brand", "merchant"]].apply(
        lambda column: column.str.strip()
    )
    exact = names.where(names != "").groupby(listings["category"]).nunique()
    np.testing.assert_allclose(
        result[["n_products", "n_brands", "n_merchants"]], exact, rtol=0.05
    )


def test_large_distinct_counts_ignore_duplicates_and_row_order(spark):
    df = spark.range(120_000, numPartitions=1).selectExpr(
        "'all' AS category",
        "string(id) AS item_name",
        "string(id % 20000) AS brand",
        "'' AS merchant",
    )
    baseline = estimates.approx_distinct_products(df).first()
    with_duplicates = estimates.approx_distinct_products(
        df.union(df).repartition(9)
    ).first()
    assert (
        baseline[2:]
        == with_duplicates[2:]
        == pytest.approx((120_000, 20_000, 0), rel=0.03)
    )
