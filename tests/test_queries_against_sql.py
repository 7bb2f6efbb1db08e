"""Compare every query that has an exact result against independent reference SQL run in DuckDB."""

import pytest

from tests.helpers import assert_matches_sql
from transitpulse.operators import hot_keys
from transitpulse.queries.catalog import get_all_queries, get_equivalent_sql


@pytest.mark.parametrize("name", get_equivalent_sql())
@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
def test_query_matches_reference_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(get_all_queries()[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "call_estimate_history",
        "delay_by_mode",
        "estimate_error_by_horizon",
        "latest_call_estimates",
    ],
)
def test_hot_key_plan_matches_reference_sql(spark, awkward_tables, monkeypatch, name):
    monkeypatch.setattr(hot_keys, "MAX_KEY_ROWS", 3)
    assert_matches_sql(
        get_all_queries()[name](spark, awkward_tables), name, awkward_tables
    )
