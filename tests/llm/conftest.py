"""Shared fixtures for the corpus operator tests."""

import pytest

from tests.llm.corpora import make_documents_df


@pytest.fixture
def no_documents(spark):
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def large_dir(typical_dir):
    return typical_dir.removesuffix("sf0.01") + "sf0.1"
