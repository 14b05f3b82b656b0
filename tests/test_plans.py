"""Physical plans: no Python evaluation, filters reach the scan, top-k and broadcast where expected."""

import os

import pytest

from reqlens.plans import jobs as J
from reqlens.plans import queries as Q
from reqlens.sources.tables import read_table

BATCH_QUERIES = [
    "endpoint_error_rates", "endpoint_stats", "endpoint_latency", "endpoint_batch_summary",
    "status_counts", "status_distribution", "traffic_by_hour", "top_error_clients",
    "client_error_counts", "overall_error_rate", "flag_errors", "slow_requests",
    "invalid_timestamps", "batch_row_counts", "hourly_endpoint_backfill", "late_rows_dropped",
    "endpoint_latency_quantiles", "approx_top_error_clients", "decode_messages",
    "undecodable_messages", "message_roundtrip", "encode_messages", "read_raw_files",
    "raw_file_quarantine", "current_raw_versions", "raw_files_batch_summary",
    "latest_batch_summary", "endpoint_alerts", "health_status", "alert_history",
    "batch_health_history", "empty_batches", "summary_rollup",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_evaluation(spark, root, name):
    plan = _plan(getattr(Q, name)(spark, root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_slow_filter_reaches_scan(spark, root):
    df = Q.slow_requests(spark, root)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(response_time_ms), GreaterThan(response_time_ms,500)]" in plan


def test_column_pruning(spark, root):
    df = Q.status_counts(spark, root)
    plan = _plan(df)
    assert "ReadSchema: struct<status_code:bigint>" in plan


def test_top_clients_is_top_k(spark, root):
    assert "TakeOrderedAndProject" in _plan(Q.top_error_clients(spark, root))


def test_aggregates_are_partial_then_final(spark, root):
    plan = _plan(Q.endpoint_error_rates(spark, root))
    assert "partial_count" in plan and "HashAggregate" in plan


def test_latest_batch_is_a_scalar_filter(spark, root):
    plan = _plan(Q.latest_batch_summary(spark, root))
    assert "Subquery" in plan and "Join" not in plan


def test_status_total_is_a_subquery_not_a_window(spark, root):
    plan = _plan(Q.status_distribution(spark, root))
    assert "Window" not in plan and "Subquery" in plan


def test_copies_are_dealt_out_before_they_are_held(spark, root):
    plan = _plan(J._without_copies(read_table(spark, root, "request_logs")))
    assert plan.count("Exchange") == 1
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange") :]
