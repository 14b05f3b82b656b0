"""Stored sketches against exact figures."""

import bisect

from reqlens.plans import queries as Q
from reqlens.plans import sketch_store as S
from reqlens.schema import REQUEST_LOGS
from reqlens.sources.tables import request_logs


def test_quantile_ranks_are_within_the_bound(spark, data_root):
    folder = f"{data_root}/sf0.01"
    groups = {}
    for r in request_logs(spark, folder).filter("response_time_ms is not null").collect():
        for key in ((("day"), r.batch_id[:10], r.endpoint), ("all", None, r.endpoint)):
            groups.setdefault(key, []).append(r.response_time_ms)
    got = Q.batch_range_latency_quantiles(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[r.span, r.day, r.endpoint])
        n = len(values)
        assert r.request_count == n
        for share, value in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            low, high = bisect.bisect_left(values, value) + 1, bisect.bisect_right(values, value)
            assert low <= high and low - 0.01 * n - 1 <= share * n <= high + 0.01 * n + 1


def test_a_batch_stored_again_replaces_its_sketches(spark, scratch):
    row = lambda batch, ms: (batch, None, "/a", "GET", 200, ms, "h", "r")
    first = spark.createDataFrame([row("b1", 5), row("b1", 7), row("b2", 9)], REQUEST_LOGS)
    S.store_latencies(first, scratch)
    S.store_latencies(spark.createDataFrame([row("b1", None)], REQUEST_LOGS), scratch)
    got = S.batch_range_quantiles(spark, scratch).filter("span = 'all'").collect()
    assert [tuple(r)[3:] for r in got] == [(1, 9, 9, 9)]
