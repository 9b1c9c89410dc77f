"""Tests that each query with reference SQL matches it in every data scenario."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pricewright.queries import (
    cleaning,
    cleaning_sql,
    models,
    models_sql,
    pricing,
    pricing_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)
from tests.compare import assert_same_rows, run_sql
from tests.conftest import TIGHT_LIMITS

SQL_MODULES = {
    cleaning: cleaning_sql,
    reports: reports_sql,
    models: models_sql,
    pricing: pricing_sql,
    streams: streams_sql,
}
QUERY_CASES = {
    name.lower(): (getattr(queries, name.lower()), sql)
    for queries, statements in SQL_MODULES.items()
    for name, sql in vars(statements).items()
    if name.isupper() and hasattr(queries, name.lower())
}
SCENARIOS = {
    "typical": ("typical_dir", {}),
    "awkward": ("awkward_dir", {}),
    "awkward under tight limits": ("awkward_dir", TIGHT_LIMITS),
    "unpriced": ("unpriced_dir", {}),
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected cases concurrently, since each mostly waits on small Spark stages."""

    def run_case(name, data_dir, limits):
        session = spark.newSession()
        for limit, value in limits.items():
            session.conf.set(limit.setting, value)
        query, sql = QUERY_CASES[name]
        return query(session, data_dir).toArrow(), run_sql(sql, data_dir)

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool, futures = ThreadPoolExecutor(6), {}
    for case in selected:
        fixture_name, limits = SCENARIOS[case["situation"]]
        future = pool.submit(
            run_case, case["name"], request.getfixturevalue(fixture_name), limits
        )
        futures[case["name"], case["situation"]] = future
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("situation", SCENARIOS)
@pytest.mark.parametrize("name", QUERY_CASES)
def test_query_matches_reference_sql(results, name, situation):
    assert_same_rows(*results[name, situation].result())
