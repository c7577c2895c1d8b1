"""Every query with a DuckDB statement returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from compare import diff, duckdb_connection
from visitflow.plans import jobs
from visitflow.duckdb_statements import all_duckdb_statements

STATEMENTS = all_duckdb_statements()


@pytest.fixture(scope="module")
def connections(data_dir):
    return {store: duckdb_connection(f"{data_dir}/{store}") for store in ("sf0.01", "odd")}


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_duckdb(spark, data_dir, connections, store, name):
    result = getattr(jobs, name)(spark, f"{data_dir}/{store}")
    problem = diff(result, connections[store], STATEMENTS[name])
    assert problem is None, problem
