"""Threshold alerts, the latest batch and batch health over hand-made stored summaries."""

from reqlens.operators import alerts as A
from reqlens.schema import ENDPOINT_SUMMARIES, SUMMARY_LISTING


def _summaries(spark, rows):
    return spark.createDataFrame(rows, ENDPOINT_SUMMARIES)


def _listing(spark, ids):
    rows = [(f"processed/results_{b}.json" if b else "processed/", b, 2 if b else 0, None) for b in ids]
    return spark.createDataFrame(rows, SUMMARY_LISTING)


SAMPLE = [
    ("2026-05-11-10-00", "/v2/upload", 3, 2, 66.67, 1000.0),
    ("2026-05-11-10-00", "/v2/search", 3, 1, 33.33, 250.0),
    ("2026-05-11-10-00", "/v2/health", 2, 0, 0.0, 6.0),
]


def test_sample_alerts_and_messages(spark):
    alerts = A.endpoint_alerts(_summaries(spark, SAMPLE), _listing(spark, ["2026-05-11-10-00", None]))
    messages = sorted(r.message for r in alerts.collect())
    assert messages == [
        "HIGH ERROR RATE: /v2/search has 33.33% error rate",
        "HIGH ERROR RATE: /v2/upload has 66.67% error rate",
        "SLOW ENDPOINT: /v2/upload avg response 1000.0ms",
    ]
    health = A.health_status(_summaries(spark, SAMPLE), _listing(spark, ["2026-05-11-10-00"])).collect()
    assert [tuple(r) for r in health] == [("2026-05-11-10-00", "alerting", 3)]


def test_thresholds_compare_stored_values(spark):
    rows = [
        ("b", "/a", 10, 3, 30.0, 500.0),  # an exact 30.004% is stored as 30.0
        ("b", "/b", 1, 1, 30.01, 500.01),
        ("b", None, 1, 1, None, None),
        ("b", None, 3, 3, 100.0, None),
    ]
    alerts = A.alert_history(_summaries(spark, rows)).collect()
    got = sorted((r.endpoint or "", r.rule, r.value, r.threshold) for r in alerts)
    assert got == [
        ("", "high_error_rate", 100.0, 30.0),
        ("/b", "high_error_rate", 30.01, 30.0),
        ("/b", "slow_endpoint", 500.01, 500.0),
    ]
    null_message = [r.message for r in alerts if r.endpoint is None]
    assert null_message == ["HIGH ERROR RATE: null has 100.0% error rate"]


def test_repeated_rows_count_once(spark):
    rows = [SAMPLE[0], SAMPLE[0], SAMPLE[1]]
    listing = _listing(spark, ["2026-05-11-10-00"])
    assert A.latest_batch_summary(_summaries(spark, rows), listing).count() == 2
    assert A.endpoint_alerts(_summaries(spark, rows), listing).count() == 3


def test_empty_latest_batch_is_healthy(spark):
    listing = _listing(spark, ["2026-05-11-10-00", "2026-05-11-11-00", None])
    summaries = _summaries(spark, SAMPLE)
    assert A.latest_batch_summary(summaries, listing).count() == 0
    assert A.endpoint_alerts(summaries, listing).count() == 0
    assert [tuple(r) for r in A.health_status(summaries, listing).collect()] == [
        ("2026-05-11-11-00", "healthy", 0)
    ]
    history = {r.batch_id: (r.status, r.alert_count) for r in A.batch_health_history(summaries, listing).collect()}
    assert history == {"2026-05-11-10-00": ("alerting", 3), "2026-05-11-11-00": ("healthy", 0)}
    empty = [tuple(r) for r in A.empty_batches(summaries, listing).collect()]
    assert empty == [("2026-05-11-11-00", "processed/results_2026-05-11-11-00.json", 2)]


def test_no_batch_gives_no_data(spark):
    listing = _listing(spark, [None])
    assert [tuple(r) for r in A.health_status(_summaries(spark, SAMPLE), listing).collect()] == [
        (None, "no_data", 0)
    ]


def test_rollup_weights_means(spark):
    rows = [("b1", "/a", 1, 1, 100.0, 100.0), ("b2", "/a", 3, 0, 0.0, 200.0), ("b2", "/a", 3, 0, 0.0, 200.0)]
    got = [tuple(r) for r in A.summary_rollup(_summaries(spark, rows)).collect()]
    assert got == [("/a", 2, 4, 1, 25.0, 175.0)]
