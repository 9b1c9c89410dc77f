"""Test generic operators against brute-force references, using small- and large-table plans."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricewright.listings.categories import category_classifier, standard_rules
from pricewright.operators import sampling
from pricewright.operators.binning import histogram
from pricewright.operators.boxes import box_stats, trim_until_stable
from pricewright.operators.correlation import correlation_matrix
from pricewright.operators.frames import create_local_dataframe
from pricewright.operators.huber import huber_slopes
from pricewright.operators.lookup import lookup_join
from pricewright.operators.moments import Moments, moments, moments_by
from pricewright.operators.quantiles import exact_quantiles, value_counts
from pricewright.operators.ranks import (
    with_approx_percent_rank,
    with_percent_rank,
    with_population_percent_rank,
)
from pricewright.operators.running_totals import running_totals
from tests.compare import (
    to_spark_df,
    assert_same_rows,
    reference_huber_slope,
    to_pandas,
)


@pytest.fixture(scope="module")
def skewed():
    """Return skewed data: one dominant group, one value in about a third of rows, ~10% nulls."""
    rng = np.random.default_rng(1)
    values = np.where(rng.random(900) < 0.33, 49.99, rng.normal(60, 50, 900).round(2))
    return pd.DataFrame(
        {
            "id": np.arange(900) * 2**31,
            "part": rng.choice(["big"] * 6 + ["small", None], 900),
            "value": np.where(rng.random(900) < 0.1, np.nan, values),
            "other": rng.normal(size=900) + values / 50,
        }
    )


def make_values_df(spark, values):
    return create_local_dataframe(
        spark, [("all", float(value)) for value in values], "part STRING, value DOUBLE"
    )


def test_running_totals_are_computed_per_group(spark, skewed, either_plan):
    totals = to_pandas(
        running_totals(to_spark_df(spark, skewed), ["part"], "id", ["other"]), "id"
    )
    groups = skewed.set_index("id").groupby("part", dropna=False)["other"]
    np.testing.assert_allclose(
        totals["other_before"] + totals["other"], groups.cumsum()
    )
    np.testing.assert_allclose(totals["other_total"], groups.transform("sum"))


def test_lookup_join_matches_left_join(spark, skewed, either_plan):
    df = to_spark_df(spark, skewed)
    lookup_df = df.where("value > 0").groupBy("value").agg(F.max("id").alias("found"))
    assert_same_rows(
        lookup_join(df, lookup_df, ["value"]), df.join(lookup_df, "value", "left")
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.one_of(st.floats(-1e6, 1e6), st.sampled_from([0.0, -0.0, 49.99])), min_size=1
    )
)
def test_quantiles_are_interpolated(spark, values):
    probabilities = [0, 0.01, 0.25, 0.5, 0.99, 1]
    result = exact_quantiles(make_values_df(spark, values), "value", probabilities)
    assert result == pytest.approx(np.quantile(values, probabilities), abs=1e-8)


def test_percent_rank_averages_ties(spark, skewed, either_plan):
    ranked = to_pandas(
        with_percent_rank(to_spark_df(spark, skewed), "value", "rank"), "id"
    )
    np.testing.assert_allclose(ranked["rank"], skewed["value"].rank(pct=True))


def test_percent_rank_against_reference_population(spark, either_plan):
    population = value_counts(make_values_df(spark, [10, 20, 20, 40]), "value")
    ranked = with_population_percent_rank(
        make_values_df(spark, [5, 20, 20, 30, 50]), population, "value", "rank"
    )
    assert sorted(row["rank"] for row in ranked.collect()) == [
        0.125,
        0.625,
        0.625,
        0.875,
        1.0,
    ]


@pytest.mark.parametrize("size", [1, 4, 900])
def test_approx_percent_rank_is_accurate_and_monotonic(spark, skewed, size):
    pdf = skewed.head(size)
    ranked = to_pandas(
        with_approx_percent_rank(to_spark_df(spark, pdf), "value", "rank"), "id"
    )
    np.testing.assert_allclose(ranked["rank"], pdf["value"].rank(pct=True), atol=0.004)
    assert (
        ranked.dropna(subset="value")
        .sort_values("value")["rank"]
        .is_monotonic_increasing
    )


@pytest.mark.parametrize(
    "values, bins",
    [
        ([0, 1, 5, 10], 5),
        ([7, 7], 4),
        (np.arange(31, 50) / 10, 18),
        ([-1, -0.0, 0.0, 1], 2),
        ([1, 2], 1),
    ],
)
def test_only_last_histogram_bin_includes_upper_edge(spark, values, bins):
    result = to_pandas(histogram(make_values_df(spark, values), "value", bins), "bin")
    counts, edges = np.histogram(values, bins)
    assert result["n"].tolist() == counts.tolist()
    assert [*result["lower_edge"], result["upper_edge"].iloc[-1]] == edges.tolist()


@pytest.mark.parametrize(
    "values, expected",
    [
        ([1, 2, 3, 4, 100], (5, 2, 3, 4, 1, 4, 1)),
        ([0, 0, 0, 100], (4, 0, 0, 25, 0, 25, 1)),
    ],
)
def test_whiskers_extend_at_least_to_quartiles(spark, values, expected):
    assert (
        box_stats(make_values_df(spark, values), "value", "part").first()[1:]
        == expected
    )


def test_outlier_trimming_iterates_until_convergence(spark, either_plan):
    values = np.concatenate([1.3 ** np.arange(90), np.linspace(-3, 3, 20)])
    inliers = values
    for n_rounds in range(len(values)):
        q1, q3 = np.quantile(inliers, [0.25, 0.75])
        is_inlier = np.abs(inliers - (q1 + q3) / 2) <= 2 * (q3 - q1) + 1e-6
        if is_inlier.all():
            break
        inliers = inliers[is_inlier]
    result = trim_until_stable(make_values_df(spark, values), "value", "part").first()
    assert n_rounds > 2
    assert result[1:] == pytest.approx(
        (110, len(inliers), n_rounds, min(inliers), np.median(inliers), max(inliers))
    )


def test_correlations_use_complete_pairs_and_handle_constant_columns(spark, skewed):
    pdf = skewed.assign(constant=0.1)[["value", "other", "constant"]]
    result = to_pandas(
        correlation_matrix(to_spark_df(spark, pdf).repartition(7), pdf.columns)
    )
    for cell in result.itertuples():
        pair = [cell.variable_a, cell.variable_b]
        expected = math.nan if "constant" in pair else pdf[pair[0]].corr(pdf[pair[1]])
        assert cell.n_pairs == len(pdf[pair].dropna())
        assert cell.correlation == pytest.approx(expected, nan_ok=True)
    assert len(result) == 9


def test_merged_group_moments_match_global_moments(spark, skewed):
    pdf = skewed.dropna(subset="value")
    columns = ["value", "other"]
    group_moments = moments_by(to_spark_df(spark, pdf), columns, "part")
    merged = sum(group_moments.values(), Moments.empty(columns))
    assert merged.count == len(pdf)
    np.testing.assert_allclose(merged.mean, pdf[columns].mean())
    np.testing.assert_allclose(merged.covariance, pdf[columns].cov(ddof=0))


def test_huber_slope_minimizes_loss(spark, either_plan):
    rng = np.random.default_rng(2)
    list_prices = rng.lognormal(5, 1, 200).round(2)
    paid_prices = list_prices * rng.choice([1, 0.8, 0.5], 200)
    groups = {
        "typical": (list_prices, paid_prices),
        "made-up list price": (
            np.append(list_prices, 9999),
            np.append(paid_prices, 50),
        ),
        "absurd list price": (np.append(list_prices, 1e14), np.append(paid_prices, 50)),
        "flat": (np.array([100.0, 100.0]), np.array([20.0, 100.0])),
        "mixed signs": (np.array([-5.0, 0.0, 40.0]), np.array([-70.0, -3.0, -20.0])),
        "single": (np.array([8.0]), np.array([6.0])),
    }
    points = [
        (name, *point, 1) for name, (x, y) in groups.items() for point in zip(x, y)
    ]
    points_df = create_local_dataframe(
        spark, [*points, ("zero", 0.0, -1.0, 1)], "g STRING, x DOUBLE, y DOUBLE, n INT"
    )
    expected = {name: reference_huber_slope(x, y) for name, (x, y) in groups.items()}
    result = dict(huber_slopes(points_df, "x", "y", "g", 10).collect())
    assert result == pytest.approx(expected, rel=1e-9, abs=0)


@pytest.mark.parametrize(
    "total, held", [(0, 0), (1, 1), (11, 3), (15, 3), (200_001, 40_001)]
)
def test_holdout_size_is_exact(spark, total, held):
    df = spark.range(total)
    assert df.where(sampling.build_holdout_flag(df, "id", 0.2, "test")).count() == held


@pytest.mark.parametrize(
    "total, sizes", [(3, [1, 1, 1, 0, 0]), (50_002, [10_001] * 2 + [10_000] * 3)]
)
def test_folds_have_exact_sizes(spark, total, sizes):
    df = spark.range(total)
    fold_col, reported_sizes = sampling.assign_folds(df, "id", 5)
    counts = dict(df.groupBy(fold_col).count().collect())
    assert [counts.get(fold, 0) for fold in range(1, 6)] == reported_sizes == sizes


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: df.withColumn(
            "held", sampling.build_holdout_flag(df, "id", 0.2, "test")
        ),
        lambda df: sampling.sample_rows(df, "id", 50),
        lambda df: sampling.sample_per_group(df, "id", "part", 50),
        lambda df: sampling.with_random_position(df, "id", "test"),
    ],
)
def test_sampling_is_independent_of_row_order_and_partitioning(spark, skewed, operator):
    reversed_df = to_spark_df(spark, skewed[::-1]).repartition(5)
    assert_same_rows(operator(to_spark_df(spark, skewed)), operator(reversed_df))


def test_random_positions_are_a_permutation(spark, either_plan):
    result = to_pandas(sampling.with_random_position(spark.range(1000), "id", "test"))
    assert sorted(result["position"]) == list(range(1000))
    assert abs(result["id"].corr(result["position"])) < 0.1


def test_classifier_matches_substrings_in_rule_order(spark, either_plan):
    expected = {
        "Phones,LAPTOPS": "Laptops",
        "Audio,Headphones": "Phones",
        "Earbuds": "Headphones",
        "Security Cameras": "Cameras",
        "USB Drives": "Chargers & Cables",
        "Nintendo Switch": "Networking",
        "Guitar Pickups": "Power & Batteries",
        "😀" * 5000 + "doorbell": "Smart Home",
        "Wall Mounts": "Other Electronics",
        None: "Other Electronics",
    }
    text_df = create_local_dataframe(
        spark, [(text,) for text in expected], "categories STRING"
    )
    assert (
        dict(category_classifier(standard_rules(spark)).classify(text_df).collect())
        == expected
    )


def test_classifier_without_rules_returns_default_category(spark):
    text_df = create_local_dataframe(spark, [("Laptops",)], "categories STRING")
    classified_df = category_classifier(standard_rules(spark).limit(0)).decide(text_df)
    assert classified_df.collect() == [("Laptops", "Other Electronics", None)]


@pytest.mark.parametrize(
    "keywords", [["zw", "ü", "to", ""], ["tea", "tin"], list("bdfghjkmpquvwxyz")]
)
def test_prefilter_skips_keywords_with_characters_missing_from_text(
    spark, keywords, capsys
):
    keywords = [
        *(f"{word}{'s' * n}" for n in (5, 4, 3) for word in keywords),
        *keywords,
    ]
    rule_rows = [(order, f"kind {order}", word) for order, word in enumerate(keywords)]
    rules_df = create_local_dataframe(
        spark, rule_rows, "rule_order INT, category STRING, keyword STRING"
    )
    texts = [
        None,
        "",
        "wz",
        "ZW Ü",
        "MÜTTER",
        *(f"A{word.upper()}" for word in keywords),
    ]
    text_df = create_local_dataframe(
        spark, [(text,) for text in texts], "categories STRING"
    )
    classified_df = category_classifier(rules_df).decide(text_df)

    for row in classified_df.collect():
        text = row.categories
        matches = (
            order
            for order, word in enumerate(keywords)
            if text is not None and word in text.lower()
        )
        assert row.rule_order == next(matches, None)
    classified_df.explain()
    assert "_lacking" in capsys.readouterr().out


def test_global_moments_avoid_grouped_aggregation(spark, monkeypatch):
    monkeypatch.delattr("pricewright.operators.moments.moments_by")
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        {"far": 1e9 + rng.random(500), "whole": range(500), "constant": 0.1}
    )
    df = to_spark_df(spark, pdf)
    result = moments(df, list(pdf))
    np.testing.assert_allclose(
        result.covariance, pdf.cov(ddof=0), rtol=1e-8, atol=1e-12
    )
    np.testing.assert_allclose(result.mean, pdf.mean(), rtol=1e-13)
    assert (result.count, result.deviation[2]) == (500, 0)
    assert moments(df.where("whole < 0"), list(pdf)).count == 0
