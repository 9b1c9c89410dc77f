"""Tests for column expressions on hand-picked values. The malformed strings are synthetic."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from pricewright.functions import metrics, prices
from pricewright.functions.draws import uniform
from pricewright.functions.literals import sql_double, sql_string
from pricewright.functions.parsing import parse_integer, parse_number
from pricewright.functions.text import distinct_tags, normalize_text
from pricewright.operators.frames import create_local_dataframe
from tests.compare import to_pandas


def evaluate_on_texts(spark, expression, texts):
    df = create_local_dataframe(spark, [(text,) for text in texts], "text STRING")
    return dict(df.select("text", expression).collect())


def test_numbers_are_parsed_strictly(spark):
    expected = {
        "5": 5.0,
        " +5.50\t": 5.5,
        ".5": 0.5,
        "5.": 5.0,
        "-1E+2": -100.0,
        "007": 7.0,
        "1e-999": 0.0,
        **dict.fromkeys(
            [None, "", ".", "$5", "1,299", "12d", "1f", "nan", "inf", "Infinity"]
        ),
        **dict.fromkeys(
            ["1e999", "0x10", "1e", "--1", "４９", "\xa05", "5\n6", "9" * 20_000 + "x"]
        ),
    }
    assert evaluate_on_texts(spark, parse_number("text"), expected) == expected


def test_integers_must_fit_64_bits(spark):
    expected = {
        " +3\n": 3,
        "-0": 0,
        "0" * 40 + "7": 7,
        str(2**63 - 1): 2**63 - 1,
        **dict.fromkeys([None, "", "3.0", "1e3", "3L", str(2**63)]),
    }
    assert evaluate_on_texts(spark, parse_integer("text"), expected) == expected


def test_normalize_text_trims_only_leading_and_trailing_unicode_whitespace(spark):
    expected = {
        "\u3000 Brand  NEW\xa0\n": "brand  new",
        "\u200bÉ\u200b": "\u200bé\u200b",
        "ΟΔΟΣ": "οδος",
        "\t\u2028": "",
        None: "nan",
    }
    assert (
        evaluate_on_texts(spark, normalize_text("text", lower=True), expected)
        == expected
    )


def test_tags_are_distinct_and_not_empty(spark):
    expected = {"TV, tv ,,Audio,\xa0": ["tv", "audio"], "": [], None: None}
    assert evaluate_on_texts(spark, distinct_tags("text"), expected) == expected


@pytest.mark.parametrize(
    "list_price, paid, discount",
    [(200, 150, 25), (100, 1, 95), (100, 120, 0), (-4, -5, 0), (0, 5, 0), (0, -5, 95)]
    + [(0, 0, None), (100, None, None), (None, 5, None)],
)
def test_discount_is_clamped_and_preserves_nulls(spark, list_price, paid, discount):
    expression = prices.discount_percentage(sql_double(list_price), sql_double(paid))
    assert spark.range(1).select(expression).first()[0] == discount


def test_sql_literals_round_trip(spark):
    texts = [
        "",
        "it's",
        "a\\b\\",
        "${env:HOME}",
        "100%_",
        "家電 😀",
        "a\nb",
        "\\u0041",
        "--",
    ]
    doubles = [0.1, -1e-300, 5e-324, 1.7976931348623157e308, math.inf, None]
    row = (
        spark.range(1)
        .selectExpr(*map(sql_string, texts), *map(sql_double, doubles))
        .first()
    )
    assert list(row) == texts + doubles


@pytest.mark.parametrize(
    "actual, predicted, expected",
    [
        (
            [100, 200, 300, 400],
            [110, 190, 330, 400],
            (97.8, 12.5, math.sqrt(275), 6.25),
        ),
        ([5, 5], [5, 5], (100, 0, 0, 0)),
        ([5, 5], [5, 7], (0, 1, math.sqrt(2), 20)),
        ([0], [1], (None, 1, 1, 100 * 2**52)),
        ([], [], (None, None, None, None)),
    ],
)
def test_regression_metrics(spark, actual, predicted, expected):
    df = create_local_dataframe(spark, zip(actual, predicted), "y DOUBLE, p DOUBLE")
    result = df.agg(
        metrics.r2("y", "y - p"), *metrics.error_metrics("y", "y - p")
    ).first()
    assert tuple(result) == pytest.approx(expected)


def test_draws_are_uniform_and_independent(spark):
    draws = to_pandas(
        spark.range(40_000).select(
            (col("id") / 40_000).alias("id"),
            uniform("id", "one purpose").alias("first"),
            uniform("id", "another").alias("other_purpose"),
            uniform("id", "one purpose", seed=1).alias("other_seed"),
            uniform("id + 1", "one purpose").alias("neighbour"),
        )
    )
    assert np.abs(draws.corr() - np.eye(5)).max().max() < 0.02
    assert draws["first"].between(0, 1, inclusive="left").all()
    assert np.abs(np.sort(draws["first"]) - draws["id"]).max() < 0.01
