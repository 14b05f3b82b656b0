"""Breakdown reports on a few made-up requests, with results derived by hand."""

from reqlens.functions import batch_name
from reqlens.operators import breakdowns as B
from reqlens.operators import reports as R
from reqlens.schema import RAW_LOG, REQUEST_LOGS


def _logs(spark, rows):
    return spark.createDataFrame([(t, e, m, s, ms, ip, "r") for t, e, m, s, ms, ip in rows], RAW_LOG)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_methods_and_status_classes(spark):
    logs = _logs(spark, [
        ("2026-05-01T03:10:00", "/a", "PUT", 503, 1, "x"),
        ("2026-05-01T03:59:59", "/a", "PUT", 204, 1, "x"),
        ("2026-05-01T04:00:00Z", "/a", "put", None, 1, "x"),
        ("2026-05-01T04:00:01", "/a", None, 700, 1, "x"),
        ("never", "/a", "PUT", 404, 1, "x"),
    ])
    assert _rows(B.method_error_rates(logs)) == [("PUT", 3, 2, 66.67), ("put", 1, 0, 0.0), (None, 1, 1, 100.0)]
    got = {(r.window_start.hour, r.status_class): r.request_count for r in B.status_class_trend(logs).collect()}
    assert got == {(3, "5xx"): 1, (3, "2xx"): 1, (4, "other"): 2}


def test_outliers_are_above_twice_the_mean(spark):
    # Mean of /a is 100: one client is at exactly twice, which is no outlier; /b's mean is 0.
    even = [("t", "/a", "GET", 200, ms, ip) for ms, ip in ((200, "x"), (50, "y"), (50, "y"), (None, "y"))]
    logs = _logs(spark, even + [("t", "/b", "GET", 200, 9, None), ("t", "/b", "GET", 200, -9, "y")])
    assert _rows(B.client_latency_outliers(logs)) == []
    logs = _logs(spark, [("t", None, "GET", 200, 10, "y")] * 3 + [("t", None, "GET", 200, 90, None)])
    assert _rows(B.client_latency_outliers(logs)) == [(None, None, 1, 90.0, 30.0)]


def test_baseline_covers_seven_days_before(spark):
    day = lambda n: f"2026-05-{n:02d}T12:00:00"
    logs = _logs(spark, [
        (day(1), "/a", "GET", 500, 10, "x"), (day(2), "/a", "GET", 200, 20, "x"),
        (day(8), "/a", "GET", 200, 60, "x"), (day(9), "/a", "GET", 200, None, "x"),
    ])
    got = {r[0].day: tuple(r)[3:] for r in B.endpoint_week_baseline(logs).collect()}
    assert got == {
        1: (100.0, None, 10.0, None), 2: (0.0, 100.0, 20.0, 10.0),
        8: (0.0, 50.0, 60.0, 15.0), 9: (0.0, 0.0, None, 40.0),
    }


def test_incidents_join_hours_over_midnight(spark):
    hours = ["2026-05-01T22:30:00", "2026-05-01T23:10:00", "2026-05-02T00:20:00", "2026-05-02T02:00:00"]
    logs = _logs(spark, [(t, "/a", "GET", 500, 100 + n, "x") for n, t in enumerate(hours)])
    got = B.endpoint_incidents(R.hourly_endpoint_summary(R.api_logs(logs))).orderBy("first_hour").collect()
    assert [(r.rule, r.first_hour.hour, r.last_hour.hour, r.hour_count, r.peak_value) for r in got] == [
        ("high_error_rate", 22, 0, 3, 100.0), ("high_error_rate", 2, 2, 1, 100.0)
    ]


def test_batch_names_differ_when_the_clocks_go_back(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.createDataFrame([(1793511000,), (1793514600,)], "s long").selectExpr("timestamp_seconds(s) AS t")
        assert [r[0] for r in times.select(batch_name("t")).collect()] == ["2026-11-01-05-30", "2026-11-01-06-30"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_late_rows_see_batches_landed_from_outside(spark, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq

    def land(name, batch, time):
        row = {"batch_id": batch, "timestamp": time, "endpoint": "/a", "method": "GET", "status_code": 200}
        row |= {"response_time_ms": 1, "client_ip": "x", "request_id": "r"}
        pq.write_table(pa.Table.from_pylist([row]), f"{scratch}/{name}.parquet")

    late = lambda: R.late_rows(spark.read.schema(REQUEST_LOGS).parquet(scratch)).count()
    land("one", "b1", "2026-05-01T12:30:00")
    assert late() == 0
    land("two", "b2", "2026-05-01T09:00:00")
    assert late() == 1
