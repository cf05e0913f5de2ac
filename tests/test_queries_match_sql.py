"""Check that every built-in query with an exact result matches its DuckDB reference SQL."""

from importlib import import_module

import pytest

from duebook.catalog import discover_queries
from tests.support import assert_matches_sql, checks_in_advance

# Estimates and forecasts are tested for accuracy instead, alongside their other tests.
APPROXIMATE_QUERIES = {
    "active_customers_estimate",
    "days_to_pay_forecast",
    "slow_payment_risk",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    def compare(name):
        query = discover_queries()[name]
        sql_module = import_module(query.__module__.replace(".queries", ".sql"))
        assert_matches_sql(
            query(spark, data_dir), getattr(sql_module, name.upper()), data_dir
        )

    with checks_in_advance(request, compare) as futures:
        yield futures


@pytest.mark.parametrize(
    "name", [name for name in discover_queries() if name not in APPROXIMATE_QUERIES]
)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
