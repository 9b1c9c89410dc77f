"""Tests that lowercasing is independent of the JVM's default locale."""

import pytest

from pricewright.queries import cleaning, reports
from tests import made_up


@pytest.fixture
def turkish_jvm(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr-TR"))
    yield
    locale_class.setDefault(original_locale)


def test_text_tags_and_categories_under_a_turkish_locale(spark, tmp_path, turkish_jvm):
    listings = [
        made_up.make_listing(
            1, "5", "4", availability="IN STOCK É", categories="É,WIFI"
        ),
        made_up.make_listing(2, "5", "4", categories="ÉTUI"),
    ]
    rules = made_up.rules(("Networking", "wifi"))
    folder = made_up.write_folder(tmp_path, listings=listings, category_rules=rules)
    normalized = min(cleaning.normalize_listing_text(spark, folder).collect())
    assert normalized.availability == "in stock é"
    assert (
        min(cleaning.classify_listings(spark, folder).collect()).category
        == "Networking"
    )
    assert reports.unclassified_tags(spark, folder).first().tag == "étui"
