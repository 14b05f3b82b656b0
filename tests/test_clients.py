"""Streams about clients: any split into triggers, and for visits any order, gives the same result."""

import datetime as dt
import os

import pytest

from reqlens.schema import GATEWAY_REQUESTS, MESSAGES
from reqlens.streaming import clients as C
from reqlens.streaming.sources import gateway_stream, message_stream

START = dt.datetime(2026, 5, 1, 10)


def _request(number, seconds, status=200, client="h", endpoint="/a"):
    time = START + dt.timedelta(seconds=seconds)
    return (number, time, endpoint, "GET", status, 5, 10, client, "made-up agent")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _in_parts(spark, parts, schema, folder, read, job, root):
    """The job's result after each of ``parts`` arrived in a run of its own, and one run without new rows."""
    for rows in (*parts, []):
        if rows:
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        result = job(read(folder), root, f"{root}/checkpoint")
    return _rows(result)


def test_copies_count_again_after_an_hour(spark, scratch):
    values = [(0, b'{"endpoint": "/a"}'), (50, b'{"endpoint": "/a"}'), (110, b'{"endpoint": "/a"}'), (110, b'{"endpoint":"/a"}')]
    values += [(170, b'{"endpoint": "/a"}'), (231, b'{"endpoint": "/a"}'), (232, b"cut sh"), (300, b'{"endpoint":"/a"}')]
    rows = [(None, bytearray(v), "t", 0, i, START + dt.timedelta(minutes=m), 0) for i, (m, v) in enumerate(values)]
    for name, parts in {"one": [rows], "three": [rows[:2], rows[2:5], rows[5:]]}.items():
        root = os.path.join(scratch, name)
        got = _in_parts(spark, parts, MESSAGES, f"{root}/in", lambda p: message_stream(spark, path=p), C.unique_messages, root)
        assert [r[2] for r in got] == [0, 3, 5, 7], name


@pytest.mark.parametrize("cut", [1, 4, 7])
def test_failures_meet_the_next_success(spark, scratch, cut):
    rows = [_request(1, 0, 500), _request(2, 10, 404), _request(3, 20, 200), _request(5, 290, 503), _request(9, 590, 302)]
    rows += [_request(8, 590, 200), _request(10, 590, 500), _request(11, 891, 200), _request(12, 892, 500, None)]
    rows += [_request(13, 893, 200, None), _request(14, 3599, 500), _request(15, 3601, 200), _request(16, 3602, None)]
    read = lambda p: gateway_stream(spark, p)
    got = _in_parts(spark, [rows[:cut], rows[cut:5], rows[5:]] if cut < 5 else [rows[:5], rows[5:cut], rows[cut:]],
                    GATEWAY_REQUESTS, f"{scratch}/in", read, C.repaired_failures, scratch)
    assert [(r[0], r[6], r[7]) for r in got] == [(1, 3, 20_000), (14, 15, 2000), (2, 3, 10_000), (5, 8, 300_000)]


def test_a_late_row_joins_two_visits(spark, scratch):
    late = [_request(9, 1800, 404)]
    parts = [[_request(1, 0), _request(2, 3601), _request(3, 60, 500)], [_request(4, 20_000, None)], [_request(5, 0, 200, None)]]
    read = lambda p: gateway_stream(spark, p)
    root = f"{scratch}/first"
    before = _in_parts(spark, parts, GATEWAY_REQUESTS, f"{root}/in", read, C.client_sessions, root)
    assert [r[3:] for r in before] == [(2, 1), (1, 0), (1, 0)]
    second = [_request(8, 1801)]
    after = _in_parts(spark, [late, second], GATEWAY_REQUESTS, f"{root}/in", read, C.client_sessions, root)
    assert [(r[1], r[3], r[4]) for r in after] == [(START, 5, 2), (START + dt.timedelta(seconds=20_000), 1, 0)]
