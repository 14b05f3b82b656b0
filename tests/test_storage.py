"""Round trips through the storage zones, and reruns that replace only their own batches."""

import json
import os

from hypothesis import given, settings
from hypothesis import strategies as st

from reqlens.operators import messages as M
from reqlens.operators import reports as R
from reqlens.plans import jobs as J
from reqlens.schema import ENDPOINT_SUMMARIES, RAW_LOG, REQUEST_LOGS
from reqlens.sources import zones as Z
from reqlens.sources.topic import publish_logs, read_topic
from sample import SAMPLE_REQUESTS, with_batch

# Made-up records with odd text: Unicode, white space, a long query string and nulls.
ODD = [
    ("2026-03-01T00:00:00.123456", "/api/v1/search?q=l%C3%A4mpa", "get", 200, 5, " 10.0.0.1 ", "req_1"),
    ("2026-03-01T00:00:00Z", "/API/V1/Users/ ", None, None, None, None, None),
    (None, "/x?" + "a" * 3000, "PATCH", 0, -1, "::1", "req_1"),
    ("2026-03-01T00:00:00", "/ünï/\"quote\"\n", "GET", 503, 120000, "unknown", "req_2"),
]


def _raw(spark, batch="2026-03-01-00-00"):
    return spark.createDataFrame(with_batch(SAMPLE_REQUESTS + ODD, batch), REQUEST_LOGS)


def test_raw_zone_roundtrip_and_rewrite(spark, scratch):
    first = _raw(spark, "2026-03-01-00-00").unionByName(_raw(spark, "2026-03-01-00-01"))
    back = J.raw_json_roundtrip(first, scratch)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, first.collect()), key=repr)
    # Writing one batch again replaces that batch only.
    again = spark.createDataFrame(with_batch(SAMPLE_REQUESTS[:2], "2026-03-01-00-01"), REQUEST_LOGS)
    Z.write_raw_logs(again, scratch)
    counts = {r.batch_id: r["count"] for r in Z.read_raw_logs(spark, scratch).groupBy("batch_id").count().collect()}
    assert counts == {"2026-03-01-00-00": 12, "2026-03-01-00-01": 2}


def test_landed_records_take_less_space_than_their_json(spark, scratch):
    raw = spark.createDataFrame(with_batch(SAMPLE_REQUESTS * 200, "b1"), REQUEST_LOGS)
    assert J.raw_json_roundtrip(raw, scratch).exceptAll(raw).isEmpty()
    folder = os.path.join(scratch, "raw", "batch_id=b1")
    stored = sum(os.path.getsize(os.path.join(folder, name)) for name in os.listdir(folder))
    assert stored < sum(len(line) for line in raw.drop("batch_id").toJSON().collect()) / 3


def test_summary_roundtrip_records_ids(spark, scratch):
    rows = [("b1", "/a", 2, 1, 50.0, 0.1 + 0.2), ("b1", "/a", 2, 1, 50.0, 0.1 + 0.2), ("b2", None, 1, 0, 0.0, None)]
    df = spark.createDataFrame(rows, ENDPOINT_SUMMARIES)
    back = J.summary_roundtrip(df, scratch)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    assert sorted(r.batch_id for r in Z.read_batches(spark, scratch).collect()) == ["b1", "b2"]


def test_message_roundtrip_is_identity(spark):
    raw = spark.createDataFrame(SAMPLE_REQUESTS + ODD, RAW_LOG)
    back = M.message_roundtrip(raw)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, raw.collect()), key=repr)
    values = [bytes(r.value).decode("utf-8") for r in M.encode_messages(raw).collect()]
    assert all(v.count('"request_id"') == 1 and v.startswith("{") for v in values)
    assert '"method":null' in values[9]


def test_publish_to_topic_folder(spark, scratch):
    raw = spark.createDataFrame(SAMPLE_REQUESTS + ODD, RAW_LOG)
    topic = os.path.join(scratch, "topic")
    publish_logs(raw, path=topic)
    messages = read_topic(spark, path=topic)
    assert messages.filter("key IS NOT NULL").count() == 0
    assert {r.topic for r in messages.collect()} == {"api-logs"}
    decoded = M.decode_messages(messages, keep=())
    assert sorted(map(tuple, decoded.collect()), key=repr) == sorted(map(tuple, raw.collect()), key=repr)
    offsets = messages.groupBy("partition").agg({"offset": "max", "*": "count"}).collect()
    assert all(r["max(offset)"] == r["count(1)"] - 1 for r in offsets)


def test_reports_job_overwrites(spark, scratch):
    raw = _raw(spark)
    first = {r.report: r.row_count for r in J.log_reports_job(raw, scratch).collect()}
    assert first == {"error_rates": 7, "status_codes": 7, "slow_requests": 4}
    smaller = spark.createDataFrame(with_batch(SAMPLE_REQUESTS[:3]), REQUEST_LOGS)
    second = {r.report: r.row_count for r in J.log_reports_job(smaller, scratch).collect()}
    assert second == {"error_rates": 3, "status_codes": 2, "slow_requests": 0}


def test_analytics_export_counts(spark, scratch):
    got = {r.report: r.row_count for r in J.analytics_export(_raw(spark), scratch).collect()}
    assert got == {
        "overall_error_rate": 1,
        "endpoint_error_rates": 7,
        "endpoint_latency": 7,
        "status_distribution": 7,
        "traffic_by_hour": 5,
        "top_error_clients": 2,
    }
    assert spark.sql("SELECT count(*) AS n FROM api_logs").first().n == len(SAMPLE_REQUESTS + ODD)


def test_daily_export_rerun_replaces_only_its_days(spark, scratch):
    path = os.path.join(scratch, "daily")
    two_days = [("b", "2026-03-01T10:00:00", "/a", "GET", 500, 10, "h", "r"),
                ("b", "2026-03-02T10:00:00", "/a", "GET", 200, 30, "h", "r")]
    J.daily_summary_export(spark.createDataFrame(two_days, REQUEST_LOGS), path)
    rerun = [("b", "2026-03-02T11:00:00", "/b", "GET", 200, 50, "h", "r")]
    stored = J.daily_summary_export(spark.createDataFrame(rerun, REQUEST_LOGS), path)
    got = sorted((str(r.day), r.endpoint, r.total_requests) for r in stored.collect())
    assert got == [("2026-03-01", "/a", 1), ("2026-03-02", "/b", 1)]


def test_hourly_batch_job_alerts_latest_batch(spark, scratch):
    older = spark.createDataFrame(with_batch(SAMPLE_REQUESTS, "2026-03-08-09-00"), REQUEST_LOGS)
    latest = spark.createDataFrame(with_batch(SAMPLE_REQUESTS[:3], "2026-03-08-10-00"), REQUEST_LOGS)
    alerts = J.hourly_batch_job(older.unionByName(latest), scratch).collect()
    assert alerts == []  # the latest batch has no errors and no slow endpoint
    stored = Z.read_summaries(spark, scratch)
    assert stored.select("batch_id").distinct().count() == 2
    assert R.endpoint_batch_summary(older).count() == stored.filter("batch_id = '2026-03-08-09-00'").count()


def test_zone_health_follows_recorded_batches(spark, scratch):
    assert [tuple(r) for r in J.zone_health(spark, scratch).collect()] == [(None, "no_data", 0)]
    alerting = spark.createDataFrame(with_batch(SAMPLE_REQUESTS, "2026-03-08-10-00"), REQUEST_LOGS)
    J.hourly_batch_job(alerting, scratch)
    assert [tuple(r) for r in J.zone_health(spark, scratch).collect()] == [("2026-03-08-10-00", "alerting", 3)]
    # A newer batch recorded with no summary rows is the latest and reads as healthy.
    Z.record_batches(spark.createDataFrame([("2026-03-08-11-00",)], "batch_id string"), scratch)
    assert [tuple(r) for r in J.zone_health(spark, scratch).collect()] == [("2026-03-08-11-00", "healthy", 0)]


def test_flat_files_read_with_the_batch_of_their_name(spark, scratch):
    # Made-up files, one JSON array each.
    request = {"endpoint": "/a", "status_code": 500, "response_time_ms": 900}
    summary = {"endpoint": "/a", "total_requests": 1, "error_count": 1, "error_rate": 100.0, "avg_response_time_ms": 900.0}
    files = {"raw/logs_b1": [request, request], "processed/results_b1": [summary], "processed/results_b2": []}
    for name, rows in files.items():
        os.makedirs(os.path.join(scratch, os.path.dirname(name)), exist_ok=True)
        with open(os.path.join(scratch, f"{name}.json"), "w", encoding="utf-8") as file:
            json.dump(rows, file)
    assert [(r.batch_id, r.endpoint) for r in Z.read_raw_logs(spark, scratch).collect()] == [("b1", "/a")] * 2
    assert Z.read_raw_logs(spark, scratch, "b1").count() == 2 and Z.read_raw_logs(spark, scratch, ["b2"]).count() == 0
    assert [(r.batch_id, r.error_count) for r in Z.read_summaries(spark, scratch).collect()] == [("b1", 1)]
    assert [tuple(r) for r in J.zone_health(spark, scratch).collect()] == [("b2", "healthy", 0)]


def test_curated_requests_drop_copies_and_keep_lookalikes(spark, scratch):
    rows = [("b", "2026-03-01T10:00:00", "/a?x=1", " get", 200, 5, "h ", "r")] * 2
    rows += [("b", "2026-03-01T10:00:00Z", "/a", "GET", 200, 5, "h", "r"), ("b", "soon", "/a", None, None, None, None, None)]
    for _ in range(2):
        got = J.curated_requests_job(spark.createDataFrame(rows, REQUEST_LOGS), scratch).collect()
        assert [tuple(r)[3:] for r in got] == [("/a", "GET", 200, 5, "h", "r")] * 2
        assert [str(r.day) for r in got] == ["2026-03-01"] * 2
    assert [r.timestamp for r in spark.read.parquet(os.path.join(scratch, "quarantine")).collect()] == ["soon"]


_text = st.one_of(st.none(), st.text(max_size=30))
_long = st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1))


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(_text, _text, _text, _long, _long, _text, _text), min_size=1, max_size=30))
def test_encode_then_decode_is_identity(spark, records):
    # Made-up records: arbitrary Unicode text, quotes, control characters and nulls.
    raw = spark.createDataFrame(records, RAW_LOG)
    back = M.message_roundtrip(raw)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, raw.collect()), key=repr)


def test_parsed_times_are_encoded_to_the_microsecond(spark, scratch):
    parsed = R.parse_timestamps(_raw(spark))
    assert R.parse_timestamps(M.message_roundtrip(parsed)).exceptAll(parsed.drop("batch_id")).isEmpty()
    Z.write_raw_logs(parsed, scratch)
    times = {r.timestamp for r in Z.read_raw_logs(spark, scratch).collect()}
    assert "2026-03-01T00:00:00.123456" in times and None in times
    assert R.parse_timestamps(Z.read_raw_logs(spark, scratch)).exceptAll(parsed).isEmpty()
