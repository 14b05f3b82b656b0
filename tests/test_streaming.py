"""Streaming jobs on file sources: stream equals batch, restarts add nothing, late rows drop."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from reqlens.operators import reports as R
from reqlens.operators.rawfiles import read_raw_files
from reqlens.plans.jobs import zone_health
from reqlens.schema import MESSAGES, RAW_FILES
from reqlens.streaming import jobs as SJ
from reqlens.schema import REQUEST_LOGS
from reqlens.sources.zones import write_raw_logs
from reqlens.streaming.sources import (
    message_stream,
    raw_file_version_stream,
    raw_zone_changes,
    raw_zone_stream,
    stream_raw_logs,
)
from sample import SAMPLE_REQUESTS, with_batch


def _record(ts, endpoint="/a", status=200, latency=100):
    return {"timestamp": ts, "endpoint": endpoint, "method": "GET", "status_code": status,
            "response_time_ms": latency, "client_ip": "10.0.0.1", "request_id": "req_1"}


def _write_messages(spark, folder, name, records, start_offset=0, extra_values=()):
    rows = []
    offset = start_offset
    for rec in records:
        value = json.dumps(rec).encode("utf-8")
        rows.append((None, bytearray(value), "api-logs", 0, offset, dt.datetime(2026, 3, 1), 0))
        offset += 1
    for value in extra_values:
        rows.append((None, bytearray(value) if value is not None else None, "api-logs", 0, offset, dt.datetime(2026, 3, 1), 0))
        offset += 1
    # Each call lands one more file in the topic folder, named after ``name`` for clarity.
    spark.createDataFrame(rows, MESSAGES).coalesce(1).write.mode("append").parquet(folder)


def test_hourly_summary_drops_late_rows_across_triggers(spark, scratch):
    src = os.path.join(scratch, "topic")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _write_messages(spark, src, "part1", [_record("2026-03-01T10:10:00"), _record("2026-03-01T11:30:00")])
    first = SJ.hourly_stream_summary(message_stream(spark, path=src), out, ck)
    assert [r.window_start for r in first.collect()] == [dt.datetime(2026, 3, 1, 10)]
    # A second run: 10:20 is late (hour 10 closed), 13:00 advances the watermark.
    _write_messages(spark, src, "part2", [_record("2026-03-01T10:20:00"), _record("2026-03-01T13:00:00")], 2)
    second = SJ.hourly_stream_summary(message_stream(spark, path=src), out, ck)
    got = sorted((r.window_start, r.total_requests) for r in second.collect())
    assert got == [(dt.datetime(2026, 3, 1, 10), 1), (dt.datetime(2026, 3, 1, 11), 1)]


def test_topic_ingest_restart_repeats_nothing(spark, scratch):
    src = os.path.join(scratch, "topic")
    root, ck = os.path.join(scratch, "zone"), os.path.join(scratch, "ck")
    # Made-up message values; the last two are deliberately broken.
    _write_messages(spark, src, "part1", [_record("2026-03-01T10:10:00"), _record("2026-03-01T10:10:00")],
                    extra_values=[b'{"timestamp": "2026-03-01T1', None])
    first = SJ.topic_ingest(message_stream(spark, path=src), root, ck)
    assert first.count() == 2
    assert SJ.quarantined_messages(spark, root).count() == 2
    again = SJ.topic_ingest(message_stream(spark, path=src), root, ck)
    assert again.count() == 2
    _write_messages(spark, src, "part2", [_record("2026-03-01T11:00:00")], start_offset=4)
    third = SJ.topic_ingest(message_stream(spark, path=src), root, ck)
    assert sorted(r.offset for r in third.collect()) == [0, 1, 4]
    batches = spark.read.text(os.path.join(root, "raw")).inputFiles()
    assert len({p.split("batch_id=")[1].split("/")[0] for p in batches}) == 2


def test_running_totals_equal_batch_stats(spark, scratch):
    src = os.path.join(scratch, "topic")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    recs = [_record("2026-03-01T10:00:00", "/a", 500, 10), _record("2026-03-01T10:00:00", None, 200, None)]
    _write_messages(spark, src, "part1", recs)
    SJ.streaming_endpoint_totals(message_stream(spark, path=src), out, ck)
    _write_messages(spark, src, "part2", [_record("2026-03-01T11:00:00", "/a", 200, 30)], 2)
    totals = SJ.streaming_endpoint_totals(message_stream(spark, path=src), out, ck)
    got = sorted(map(tuple, totals.collect()), key=repr)
    assert got == sorted([("/a", 2, 1, 20.0), (None, 1, 0, None)], key=repr)


def test_slow_request_feed_appends_once(spark, scratch):
    src = os.path.join(scratch, "topic")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _write_messages(spark, src, "part1", [_record("2026-03-01T10:00:00", latency=501), _record("x", latency=500)])
    SJ.slow_requests_stream(message_stream(spark, path=src), out, ck)
    feed = SJ.slow_requests_stream(message_stream(spark, path=src), out, ck)
    assert [(r.offset, r.response_time_ms) for r in feed.collect()] == [(0, 501)]


def _files(spark, folder, name, rows):
    spark.createDataFrame(rows, RAW_FILES).coalesce(1).write.mode("append").parquet(folder)


def test_incremental_alerts_replace_rewritten_batches(spark, scratch):
    src = os.path.join(scratch, "files")
    root, ck = os.path.join(scratch, "zone"), os.path.join(scratch, "ck")
    t0 = dt.datetime(2026, 4, 1, 10)
    # Made-up batch files; the third is deliberately cut short.
    bad = json.dumps([_record("2026-04-01T10:00:00", "/a", 500, 900)] * 2)
    good = "\n".join(json.dumps(_record("2026-04-01T10:00:00", "/b", 200, 10)) for _ in range(3))
    _files(spark, src, "part1", [
        ("s3a://bucket/raw/logs_2026-04-01-10-00.json", "v1", t0, len(bad), bad),
        ("s3a://bucket/raw/logs_2026-04-01-10-05.json", "v1", t0, len(good), good),
        ("s3a://bucket/raw/logs_2026-04-01-10-09.json", "v1", t0, 12, '[{"timesta'),
        ("s3a://bucket/raw/", "v0", t0, 0, ""),
    ])
    first = SJ.incremental_batch_alerts(raw_file_version_stream(spark, src), root, ck)
    assert sorted((r.batch_id, r.rule) for r in first.collect()) == [
        ("2026-04-01-10-00", "high_error_rate"), ("2026-04-01-10-00", "slow_endpoint")
    ]
    assert [r.batch_id for r in SJ.incremental_quarantine(spark, root).collect()] == ["2026-04-01-10-09"]
    rerun = SJ.incremental_batch_alerts(raw_file_version_stream(spark, src), root, ck)
    assert sorted(map(tuple, rerun.collect())) == sorted(map(tuple, first.collect()))
    # A newer, clean version of the alerting batch replaces its summary.
    _files(spark, src, "part2", [
        ("s3a://bucket/raw/logs_2026-04-01-10-00.json", "v2", t0 + dt.timedelta(hours=1), 2, "[]"),
    ])
    third = SJ.incremental_batch_alerts(raw_file_version_stream(spark, src), root, ck)
    assert third.count() == 0
    stored = SJ.incremental_summaries(spark, root).collect()
    assert [(r.batch_id, r.endpoint, r.total_requests) for r in stored] == [("2026-04-01-10-05", "/b", 3)]
    # The batch reader agrees with the incremental job on current versions.
    all_files = spark.read.schema(RAW_FILES).parquet(src)
    batch = R.endpoint_batch_summary(read_raw_files(all_files)).collect()
    assert [(r.batch_id, r.endpoint, r.total_requests) for r in batch] == [("2026-04-01-10-05", "/b", 3)]


def test_raw_file_stream_takes_each_version_once(spark, scratch):
    src = os.path.join(scratch, "files")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    t0 = dt.datetime(2026, 4, 1, 10)
    content = json.dumps([_record("2026-04-01T10:00:00")])
    _files(spark, src, "part1", [("s3a://b/raw/logs_x.json", "v1", t0, len(content), content)])
    SJ.stream_raw_files(raw_file_version_stream(spark, src), out, ck)
    _files(spark, src, "part2", [("s3a://b/raw/logs_x.json", "v2", t0, len(content), content)])
    got = SJ.stream_raw_files(raw_file_version_stream(spark, src), out, ck)
    assert sorted(r.version_id for r in got.collect()) == ["v1", "v2"]
    assert got.filter(F.col("batch_id") != "x").count() == 0


def test_streams_over_a_raw_zone_folder(spark, scratch):
    zone_root = os.path.join(scratch, "zone")
    write_raw_logs(spark.createDataFrame(with_batch(SAMPLE_REQUESTS, "2026-03-08-10-00"), REQUEST_LOGS), zone_root)
    landed = stream_raw_logs(spark, zone_root)
    query = landed.writeStream.format("memory").queryName("landed_rows").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("landed_rows").count() == 8
    # Files written by the report job's JSON writer are JSON Lines; a raw-zone
    # folder of original batch files (one JSON array each) streams the same way.
    raw_dir = os.path.join(scratch, "bucket", "raw")
    os.makedirs(raw_dir)
    with open(os.path.join(raw_dir, "logs_2026-03-08-10-00.json"), "w", encoding="utf-8") as fh:
        json.dump([_record("2026-03-08T10:00:00")] * 3, fh)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    got = SJ.stream_raw_files(raw_zone_stream(spark, raw_dir), out, ck)
    assert [(r.batch_id, r.endpoint) for r in got.collect()] == [("2026-03-08-10-00", "/a")] * 3


def test_incremental_run_over_the_raw_zone(spark, scratch):
    zone_root, ck = os.path.join(scratch, "zone"), os.path.join(scratch, "ck")
    first = spark.createDataFrame(with_batch(SAMPLE_REQUESTS[:5], "2026-03-08-10-00"), REQUEST_LOGS)
    write_raw_logs(first, zone_root)
    alerts = SJ.run_incremental(stream_raw_logs(spark, zone_root), zone_root, ck)
    assert sorted(r.endpoint for r in alerts.collect()) == ["/v2/search", "/v2/upload", "/v2/upload"]
    # More rows for the same batch arrive later: the batch is summarised whole again.
    more = spark.createDataFrame(with_batch(SAMPLE_REQUESTS[5:], "2026-03-08-10-00"), REQUEST_LOGS)
    more.write.mode("append").json(os.path.join(zone_root, "raw", "batch_id=2026-03-08-10-00"))
    again = SJ.run_incremental(stream_raw_logs(spark, zone_root), zone_root, ck)
    assert len(again.collect()) == 3
    rerun = SJ.run_incremental(stream_raw_logs(spark, zone_root), zone_root, ck)
    assert sorted(map(tuple, rerun.collect())) == sorted(map(tuple, again.collect()))


def test_incremental_run_from_file_names(spark, scratch):
    zone_root, ck = os.path.join(scratch, "zone"), os.path.join(scratch, "ck")
    write_raw_logs(spark.createDataFrame(with_batch(SAMPLE_REQUESTS, "2026-03-08-10-00"), REQUEST_LOGS), zone_root)
    alerts = SJ.run_incremental(raw_zone_changes(spark, zone_root), zone_root, ck)
    assert len(alerts.collect()) == 3
    rerun = SJ.run_incremental(raw_zone_changes(spark, zone_root), zone_root, ck)
    assert len(rerun.collect()) == 3


def test_batch_rewritten_without_records_loses_its_alerts(spark, scratch):
    zone_root, ck = os.path.join(scratch, "zone"), os.path.join(scratch, "ck")
    write_raw_logs(spark.createDataFrame(with_batch(SAMPLE_REQUESTS, "2026-03-08-10-00"), REQUEST_LOGS), zone_root)
    assert SJ.run_incremental(raw_zone_changes(spark, zone_root), zone_root, ck).count() == 3
    for batch in ("2026-03-08-10-00", "2026-03-08-11-00"):
        folder = os.path.join(zone_root, "raw", f"batch_id={batch}")
        os.makedirs(folder, exist_ok=True)
        for name in os.listdir(folder):
            if name.endswith(".json"):
                os.remove(os.path.join(folder, name))
        with open(os.path.join(folder, "rewritten.json"), "w", encoding="utf-8") as file:
            file.write("[]")
    assert SJ.run_incremental(raw_zone_changes(spark, zone_root), zone_root, ck).count() == 0
    assert [tuple(r) for r in zone_health(spark, zone_root).collect()] == [("2026-03-08-11-00", "healthy", 0)]


def test_running_totals_store_only_what_a_trigger_saw(spark, scratch):
    src = os.path.join(scratch, "topic")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for n, endpoint in enumerate(("/a", "/b")):
        _write_messages(spark, src, "part", [_record("2026-03-01T10:00:00", endpoint)], n)
        SJ.streaming_endpoint_totals(message_stream(spark, path=src), out, ck)
    stored = spark.read.parquet(os.path.join(out, "totals"))
    assert sorted((r.epoch, r.endpoint, r.n) for r in stored.collect()) == [(0, "/a", 1), (1, "/b", 1)]
