"""Run every query on edge-case, typical and empty datasets, and compare it with the same-named DuckDB SQL, if any."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from rxtally.cli import get_query_registry
from tests.helpers import assert_matches_sql

QUERIES = get_query_registry()
# Together, these queries cover every code path that depends on data size.
SIZE_DEPENDENT_QUERIES = [
    "apply_factors",
    "build_star_schema",
    "clean_sales",
    "conform_sales",
    "consolidate_sales",
    "duplicate_count",
    "iqr_profile",
    "master_data_violations",
    "number_sales",
    "reconcile_deliveries",
    "rep_pareto",
    "rep_performance",
    "running_drug_revenue",
    "sale_history",
    "sale_id_conflicts",
]


def check(spark, data_dir, name):
    query = QUERIES[name]
    sql_module = importlib.import_module(
        query.__module__.rpartition(".")[0] + ".duckdb_sql"
    )
    if reference_sql := getattr(sql_module, name.upper(), None):
        assert_matches_sql(query(spark, data_dir), data_dir, reference_sql)
    else:
        query(spark, data_dir).collect()


@pytest.fixture(scope="module", params=["odd_dir", "medium_dir", "empty_dir"])
def outcomes(spark, request):
    """Return a future per selected query on one dataset. Checks run concurrently, since each leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if getattr(item, "function", None) is test_query
    ]
    query_names = [
        params["name"]
        for params in selected_params
        if params["outcomes"] == request.param
    ]
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(check, spark, data_dir, name) for name in query_names}


@pytest.mark.parametrize("name", QUERIES)
def test_query(outcomes, name):
    outcomes[name].result()


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_data_code_paths_match_duckdb(spark, odd_dir, at_scale, name):
    check(spark, odd_dir, name)
