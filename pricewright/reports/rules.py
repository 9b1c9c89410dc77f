"""Keyword rule reports: unused and shadowed rules, draft rule impact and unmatched tags.

Listings of the same product share their tag text, so each distinct text is evaluated only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from pricewright.functions.text import distinct_tags
from pricewright.operators.keywords import KeywordClassifier


def _count_by_text(listings: DataFrame, classifier: KeywordClassifier) -> DataFrame:
    return listings.groupBy(classifier.text).agg(expr("count(*) AS n"))


def audit_rules(listings: DataFrame, classifier: KeywordClassifier) -> DataFrame:
    """Count each rule's matches, those it classifies and those assigned to another category."""
    rule_counts = (
        classifier.with_matches(_count_by_text(listings, classifier))
        .selectExpr("n", "get(matches, 0) AS winner", "inline(matches)")
        .groupBy("rule_order")
        .agg(
            expr("sum(n) AS n_matched"),
            expr("sum(IF(rule_order = winner.rule_order, n, 0)) AS n_decided"),
            expr("sum(IF(category != winner.category, n, 0)) AS n_lost"),
        )
    )
    return classifier.rules.join(rule_counts, "rule_order", "left").fillna(0)


def rule_change_impact(
    listings: DataFrame,
    current_classifier: KeywordClassifier,
    draft_classifier: KeywordClassifier,
) -> DataFrame:
    """Count listings per pair of current and draft categories, including unchanged ones."""
    classified = current_classifier.classify(
        _count_by_text(listings, current_classifier), "old_category"
    )
    return (
        draft_classifier.classify(classified, "new_category")
        .groupBy("old_category", "new_category")
        .agg(expr("sum(n) AS n_listings"))
        .selectExpr(
            "*",
            "n_listings / sum(n_listings) OVER (PARTITION BY old_category) AS share_of_old",
        )
    )


def unclassified_tags(listings: DataFrame, classifier: KeywordClassifier) -> DataFrame:
    """Return the tags of listings that match no rule, with unclassified and total counts."""
    return (
        classifier.decide(_count_by_text(listings, classifier))
        .select("n", "rule_order", explode(distinct_tags(classifier.text)).alias("tag"))
        .groupBy("tag")
        .agg(
            expr("sum(IF(rule_order IS NULL, n, 0)) AS n_unclassified"),
            expr("sum(n) AS n_listings"),
        )
        .filter("n_unclassified > 0")
        .selectExpr("*", "n_unclassified / n_listings AS unclassified_share")
    )
