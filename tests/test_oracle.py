"""Every query with a DuckDB statement of its result, compared on real and odd tables."""

import os

import pytest

from compare import diff_rows, duckdb_rows
from reqlens.plans import queries as Q
from reqlens.plans.oracle import oracle_statements

STATEMENTS = oracle_statements()
# Reports whose row order is part of the result.
ORDERED = {
    "endpoint_error_rates",
    "endpoint_latency",
    "status_counts",
    "status_distribution",
    "traffic_by_hour",
    "top_error_clients",
}
# Weighted means are sums of doubles, whose last bits depend on summation order.
LOOSE = {"summary_rollup": 1e-9}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_statement(spark, data_root, name, folder):
    root = os.path.join(data_root, folder)
    if not os.path.isdir(root):
        root = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} folder")
    df = getattr(Q, name)(spark, root)
    got = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(STATEMENTS[name], root)
    assert df.columns == cols
    problem = diff_rows(got, expected, ordered=name in ORDERED, rel_tol=LOOSE.get(name, 1e-12))
    assert problem is None, problem
