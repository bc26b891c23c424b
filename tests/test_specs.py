"""Test every query that has a SQL spec against that spec, using sample, edge-case and empty tables."""

import pytest

from starmart.registry import discover_queries
from starmart.specs import list_spec_names
from tests.compare import assert_matches_sql

SPEC_BY_QUERY = {
    name: name for name in discover_queries() if name in list_spec_names()
} | {
    "run_silver": "sales_with_attributes",
    "run_gold": "core_kpi_rows",
    "run_custom_kpi": "sales_by_region_weekday",
}


@pytest.mark.parametrize("name", SPEC_BY_QUERY)
def test_query_matches_sql_spec(spark, data_dir, name):
    assert_matches_sql(
        discover_queries()[name](spark, data_dir),
        data_dir,
        f"SELECT * FROM {SPEC_BY_QUERY[name]}",
    )
