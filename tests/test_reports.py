"""Reports on the sample requests (hand-derived results) and on edge-case rows."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reqlens.operators import reports as R
from reqlens.operators import sketches as S
from reqlens.schema import RAW_LOG, REQUEST_LOGS
from sample import SAMPLE_REQUESTS, with_batch


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(SAMPLE_REQUESTS, RAW_LOG)


@pytest.fixture(scope="module")
def logs(raw):
    return R.api_logs(raw)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_endpoint_error_rates(logs):
    assert rows(R.endpoint_error_rates(logs)) == [
        ("/v2/upload", 3, 2, 66.67, 1000.0),
        ("/v2/search", 3, 1, 33.33, 250.0),
        ("/v2/health", 2, 0, 0.0, 6.0),
    ]


def test_endpoint_stats_and_latency(logs):
    stats = {r[0]: r[1:] for r in rows(R.endpoint_stats(logs))}
    assert stats["/v2/search"] == (3, 1, 250.0)
    assert rows(R.endpoint_latency(logs)) == [
        ("/v2/upload", 1000.0, 1800, 300),
        ("/v2/search", 250.0, 620, 40),
        ("/v2/health", 6.0, 7, 5),
    ]


def test_status_reports(logs):
    assert rows(R.status_counts(logs)) == [(200, 4), (201, 1), (413, 1), (502, 1), (503, 1)]
    assert rows(R.status_distribution(logs)) == [
        (200, 4, 50.0), (201, 1, 12.5), (413, 1, 12.5), (502, 1, 12.5), (503, 1, 12.5)
    ]


def test_overall_traffic_clients_slow(logs):
    assert rows(R.overall_error_rate(logs)) == [(8, 3, 37.5)]
    assert rows(R.traffic_by_hour(logs)) == [(7, 3, 115.0), (8, 3, 536.67), (9, 2, 903.5)]
    assert rows(R.top_error_clients(logs)) == [("10.1.0.2", 3, 3)]
    assert sorted(r[4] for r in rows(R.slow_requests(logs))) == [620, 900, 1800]


def test_error_and_slow_boundaries(spark):
    data = [
        ("2026-03-01T00:00:00", "/a", "GET", 399, 500, "h", "r"),
        ("2026-03-01T00:00:00", "/a", "GET", 400, 501, "h", "r"),
        ("2026-03-01T00:00:00", "/a", "GET", None, None, "h", "r"),
    ]
    logs = R.api_logs(spark.createDataFrame(data, RAW_LOG))
    assert [r.is_error for r in R.flag_errors(logs).collect()] == [0, 1, 0]
    assert [r.response_time_ms for r in R.slow_requests(logs).collect()] == [501]
    # A null status counts as a request but not an error; a null latency is outside the mean.
    assert rows(R.endpoint_stats(logs)) == [("/a", 3, 1, 500.5)]


def test_rounding_edges(spark):
    # 1 error in 32 requests; latency sum 100,001 over 200 rows.
    data = [("2026-03-01T00:00:00", "/a", "GET", 500 if i == 0 else 200, 500, "h", "r") for i in range(32)]
    data += [("2026-03-01T00:00:00", "/b", "GET", 200, 501 if i == 0 else 500, "h", "r") for i in range(200)]
    raw = spark.createDataFrame(with_batch(data), REQUEST_LOGS)
    rates = {r.endpoint: r for r in R.endpoint_error_rates(raw).collect()}
    assert rates["/a"].error_rate_pct == 3.13
    assert rates["/b"].avg_response_time_ms == 500.01
    stored = {r.endpoint: r for r in R.endpoint_batch_summary(raw).collect()}
    assert stored["/a"].error_rate == 3.12
    assert stored["/b"].avg_response_time_ms == 500.0


def test_empty_input(spark):
    empty = spark.createDataFrame([], RAW_LOG)
    assert rows(R.overall_error_rate(empty)) == [(0, None, None)]
    assert rows(R.endpoint_error_rates(empty)) == []
    assert rows(R.status_distribution(empty)) == []


def test_null_keys_and_ties(spark):
    # Twelve clients tied on one error each, one client with no error, one null client.
    data = [("2026-03-01T00:00:00", "/a", "GET", 500, 10, f"10.0.0.{i:02d}", "r") for i in range(12)]
    data += [("2026-03-01T00:00:00", "/a", "GET", 200, 10, "10.0.9.9", "r")]
    data += [("2026-03-01T00:00:00", None, "GET", 500, 10, None, "r")]
    raw = spark.createDataFrame(data, RAW_LOG)
    top = rows(R.top_error_clients(raw))
    assert top[0] == (None, 1, 1) and len(top) == 10
    assert [r[0] for r in top[1:]] == [f"10.0.0.{i:02d}" for i in range(9)]
    endpoints = {r[0] for r in rows(R.endpoint_stats(raw))}
    assert endpoints == {"/a", None}


def test_traffic_folds_dates(spark):
    data = [
        ("2026-03-01T10:05:00", "/a", "GET", 200, 10, "h", "r"),
        ("2026-03-02T10:55:00", "/a", "GET", 200, 20, "h", "r"),
        ("bad", "/a", "GET", 200, 30, "h", "r"),
    ]
    logs = R.api_logs(spark.createDataFrame(data, RAW_LOG))
    assert rows(R.traffic_by_hour(logs)) == [(None, 1, 30.0), (10, 2, 15.0)]
    assert len(R.hourly_endpoint_summary(logs).collect()) == 2


def test_strict_parsing_fails(spark):
    raw = spark.createDataFrame([("2026-03-32T10:00:00", "/a", "GET", 200, 1, "h", "r")], RAW_LOG)
    with pytest.raises(Exception, match="unreadable request time"):
        R.parse_timestamps(raw, strict=True).count()
    fine = spark.createDataFrame([(None, "/a", "GET", 200, 1, "h", "r")], RAW_LOG)
    assert R.parse_timestamps(fine, strict=True).count() == 1


def test_late_rows(spark):
    data = [
        ("b1", "2026-03-01T10:10:00", "/a", "GET", 200, 1, "h", "r"),
        ("b1", "2026-03-01T11:30:00", "/a", "GET", 200, 1, "h", "r"),
        ("b2", "2026-03-01T10:20:00", "/a", "GET", 200, 1, "h", "r"),
        ("b2", "2026-03-01T13:00:00", "/a", "GET", 200, 1, "h", "r"),
        ("b3", "2026-03-01T11:59:00", "/a", "GET", 200, 1, "h", "r"),
        ("b3", None, "/a", "GET", 200, 1, "h", "r"),
    ]
    late = R.late_rows(spark.createDataFrame(data, REQUEST_LOGS))
    assert sorted((r.batch_id, r.timestamp) for r in late.collect()) == [
        ("b2", "2026-03-01T10:20:00"), ("b3", "2026-03-01T11:59:00")
    ]


def test_approximate_reports_are_close(spark, data_root):
    import os

    from reqlens.sources.tables import request_logs

    raw = request_logs(spark, os.path.join(data_root, "sf0.01"))
    exact = {r.client_ip: (r.total_requests, r.error_count) for r in R.client_error_counts(raw).collect()}
    total_rows = raw.count()
    total_errors = sum(e for _, e in exact.values())
    tenth = sorted((e for _, e in exact.values()), reverse=True)[9]
    approx = S.approx_top_error_clients(raw).collect()
    assert len(approx) == 10
    for r in approx:
        n, e = exact[r.client_ip]
        assert abs(r.error_count - e) <= 0.01 * total_errors
        assert abs(r.total_requests - n) <= 0.01 * total_rows
        assert e >= tenth - 0.01 * total_errors
    quantiles = S.endpoint_latency_quantiles(raw).collect()
    by_endpoint = {}
    for r in raw.select("endpoint", "response_time_ms").collect():
        if r.response_time_ms is not None:
            by_endpoint.setdefault(r.endpoint, []).append(r.response_time_ms)
    for q in quantiles:
        values = sorted(by_endpoint[q.endpoint])
        n = len(values)
        assert q.n_requests == n
        for level, got in ((0.5, q.p50_ms), (0.95, q.p95_ms), (0.99, q.p99_ms)):
            first = values.index(got) + 1
            last = n - values[::-1].index(got)
            distance = 0 if first <= level * n <= last else min(abs(first - level * n), abs(last - level * n))
            assert distance <= max(1.0, 0.01 * n)


def test_totals_add_up_and_ignore_partitioning(spark, data_root):
    import os

    from reqlens.sources.tables import request_logs

    raw = request_logs(spark, os.path.join(data_root, "sf0.001"))
    overall = R.overall_error_rate(raw).first()
    stats = R.endpoint_stats(raw).collect()
    assert sum(r.total_requests for r in stats) == overall.total_requests
    assert sum(r.error_count for r in stats) == overall.total_errors
    assert sum(r["count"] for r in R.status_counts(raw).collect()) == overall.total_requests
    for report in (R.endpoint_error_rates, R.endpoint_latency, R.traffic_by_hour, R.top_error_clients):
        one = [tuple(r) for r in report(R.api_logs(raw.coalesce(1))).collect()]
        many = [tuple(r) for r in report(R.api_logs(raw.repartition(7))).collect()]
        assert one == many


def test_sketch_top_k_keeps_k_rows_when_counts_are_flat(spark):
    # 300 clients with one error each, tracked by a sketch of only 8 items.
    data = [("2026-03-01T00:00:00", "/a", "GET", 500, 10, f"10.0.{i // 256}.{i % 256}", "r") for i in range(300)]
    raw = spark.createDataFrame(data, RAW_LOG)
    got = S.approx_top_error_clients(raw, k=10, candidates=4, tracked=8).collect()
    assert len(got) == 10 and all(r.error_count == 1 for r in got)
    few = S.approx_top_error_clients(raw.limit(3), k=10).collect()
    assert len(few) == 3


def test_reports_ignore_session_zone_and_ansi(spark, data_root):
    import os

    from reqlens.sources.tables import request_logs

    raw = request_logs(spark, os.path.join(data_root, "sf0.001"))

    def run():
        logs = R.api_logs(raw)
        return (
            [tuple(r) for r in R.traffic_by_hour(logs).collect()],
            sorted(map(tuple, R.daily_endpoint_summary(logs).collect()), key=repr),
            sorted(map(tuple, R.late_rows(raw).collect()), key=repr),
        )

    expected = run()
    zone, ansi = spark.conf.get("spark.sql.session.timeZone"), spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        assert run() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.ansi.enabled", ansi)


def _late_by_simulation(rows, delay=dt.timedelta(minutes=10)):
    """Replay batches in id order, tracking the watermark as a stream would."""
    late, seen_max = [], None
    for batch in sorted({r[0] for r in rows}):
        watermark = seen_max - delay if seen_max is not None else None
        for r in rows:
            if r[0] != batch or r[1] is None:
                continue
            t = dt.datetime.fromisoformat(r[1])
            end = t.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)
            if watermark is not None and end <= watermark:
                late.append(r)
        times = [dt.datetime.fromisoformat(r[1]) for r in rows if r[0] == batch and r[1] is not None]
        if times:
            seen_max = max([seen_max, *times]) if seen_max else max(times)
    return late


@settings(max_examples=15, deadline=None)
@given(st.lists(
    st.tuples(
        st.sampled_from(["2026-03-01-00-00", "2026-03-01-00-05", "2026-03-02-10-00", "2026-03-02-11-30"]),
        st.one_of(st.none(), st.integers(0, 3 * 24 * 60).map(
            lambda m: (dt.datetime(2026, 3, 1) + dt.timedelta(minutes=m)).isoformat())),
    ),
    min_size=1, max_size=40,
))
def test_late_rows_match_a_replay(spark, pairs):
    rows = [(b, t, "/a", "GET", 200, 1, "h", f"r{i}") for i, (b, t) in enumerate(pairs)]
    got = sorted(tuple(r) for r in R.late_rows(spark.createDataFrame(rows, REQUEST_LOGS)).collect())
    assert got == sorted(_late_by_simulation(rows))
