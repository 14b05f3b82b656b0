"""Column expressions against plain Python: rounding, float text, time parsing, JSON decoding."""

import datetime as dt
import math
import struct
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reqlens.functions import (
    error_flag,
    hour_start,
    parse_iso_utc,
    python_float_text,
    ratio_half_up,
    rate_binary2,
    mean_binary2,
    record_columns,
    round2_binary,
    utc_date,
    utc_hour,
    utf8_json_variant,
)
from reqlens.functions.records import allow_repeated_keys, is_object


def _half_up(numerator: int, denominator: int) -> float:
    q = Fraction(numerator, denominator)
    k = (abs(q) * 100 + Fraction(1, 2)).__floor__()
    return float((k if q >= 0 else -k) / Fraction(100))


def test_half_up_examples(spark):
    pairs = [(1, 32), (23, 160), (3, 10), (7501, 25000), (100001, 200), (-1, 8), (0, 5), (5, 0)]
    rows = spark.createDataFrame(pairs, "a long, b long").select(
        ratio_half_up("a", "b", 100).alias("pct"), ratio_half_up("a", "b").alias("mean")
    ).collect()
    assert [r.pct for r in rows][:4] == [3.13, 14.38, 30.0, 30.0]
    assert rows[4].mean == 500.01
    assert rows[5].mean == -0.13
    assert rows[7].pct is None and rows[7].mean is None


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**7)), min_size=1, max_size=200))
def test_half_up_matches_exact_fractions(spark, pairs):
    rows = spark.createDataFrame(pairs, "a long, b long").select(
        "a", "b", ratio_half_up("a", "b").alias("r")
    ).collect()
    for r in rows:
        assert r.r == _half_up(r.a, r.b)


def test_python_rounding_examples(spark):
    cases = [(1, 32), (23, 160), (20003, 40), (100001, 200), (3, 10), (7501, 25000)]
    rows = spark.createDataFrame(cases, "a long, b long").select(
        rate_binary2("a", "b").alias("rate"), mean_binary2("a", "b").alias("mean")
    ).collect()
    assert rows[0].rate == 3.12 and rows[1].rate == 14.37
    assert rows[2].mean == 500.07 and rows[3].mean == 500.0
    assert rows[4].rate == 30.0 and rows[5].rate == 30.0


_doubles = st.one_of(
    st.floats(allow_nan=False, allow_infinity=False, min_value=-1e15, max_value=1e15),
    st.integers(0, 10**7).map(lambda k: k / 1000),
    st.integers(0, 2**63 - 1).map(lambda b: struct.unpack("d", struct.pack("Q", b))[0]).filter(
        lambda x: math.isfinite(x)
    ),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(_doubles, min_size=1, max_size=300))
def test_round2_binary_matches_python(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "v double").select(
        "v", round2_binary("v").alias("r")
    ).collect()
    for r in rows:
        if 4.5e13 <= abs(r.v) < 2**50:
            continue  # documented: above 2**52 / 100 the product is no longer exact
        assert r.r == round(r.v, 2), r.v


@settings(max_examples=25, deadline=None)
@given(st.lists(_doubles, min_size=1, max_size=300))
def test_float_text_matches_repr(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "v double").select(
        "v", python_float_text("v").alias("s")
    ).collect()
    for r in rows:
        if abs(r.v) >= 1e17:
            continue  # 17-digit values may have two shortest candidates
        assert r.s == repr(r.v)


def test_float_text_special_values(spark):
    vals = [50.0, 30.01, 100.0, 0.0, -0.0, 1e16, 1e-5, 123456789.0, None]
    rows = spark.createDataFrame([(v,) for v in vals], "v double").select(python_float_text("v").alias("s")).collect()
    assert [r.s for r in rows] == ["50.0", "30.01", "100.0", "0.0", "-0.0", "1e+16", "1e-05", "123456789.0", None]


def test_timestamp_parsing(spark):
    texts = [
        "2026-03-07T10:15:00", "2026-03-07T10:15:00.5", "2026-03-07T10:15:00.123456",
        "2026-03-07T10:15:00Z", "2026-03-32T10:00:00", "2026-03-07T25:61:00", "2026-02-29T00:00:00",
        "", None, "1741343700", "07/03/2026 10:15:00", "2026-03-07T10:15:00+0x",
        "2026-03-07T10:15:00.1234567", "2026-03-07 10:15:00",
    ]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        parse_iso_utc("t").alias("ts")
    ).collect()
    got = [r.ts for r in rows]
    assert got[0] == dt.datetime(2026, 3, 7, 10, 15)
    assert got[1] == dt.datetime(2026, 3, 7, 10, 15, 0, 500000)
    assert got[2] == dt.datetime(2026, 3, 7, 10, 15, 0, 123456)
    assert got[3] == dt.datetime(2026, 3, 7, 10, 15)
    assert all(v is None for v in got[4:])


def test_times_ignore_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        row = spark.createDataFrame([("2026-03-07T23:45:00",)], "t string").select(
            F.unix_micros(parse_iso_utc("t")).alias("us"),
            utc_hour(parse_iso_utc("t")).alias("h"),
            utc_date(parse_iso_utc("t")).alias("d"),
            F.unix_micros(hour_start(parse_iso_utc("t"))).alias("start"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    expected = int(dt.datetime(2026, 3, 7, 23, 45, tzinfo=dt.timezone.utc).timestamp()) * 10**6
    assert row.us == expected and row.h == 23 and row.d == dt.date(2026, 3, 7)
    assert row.start == expected - 45 * 60 * 10**6


def test_error_flag_boundaries(spark):
    rows = spark.createDataFrame([(399,), (400,), (599,), (None,), (0,)], "s long").select(
        error_flag("s").alias("e")
    ).collect()
    assert [r.e for r in rows] == [0, 1, 1, 0, 0]


def test_record_decoding(spark):
    # Made-up message values: typed fields, wrong types, extra keys, broken JSON.
    values = [
        b'{"timestamp": "2026-03-01T00:00:00", "endpoint": "/x", "method": "GET", "status_code": 200,'
        b' "response_time_ms": 12, "client_ip": "10.0.0.1", "request_id": "req_1", "extra": [1]}',
        b'{"status_code": "204", "response_time_ms": 12.5, "endpoint": 5, "method": null}',
        b'{"Endpoint": "/case"}',
        b"[1, 2]",
        b'"text"',
        b"",
        None,
        b'{"timestamp": "2026-03-12T02:47:53.42',
        b"\xff\xfe not json",
        "{\"endpoint\": \"/café \"}".encode("utf-8"),
        b'{"endpoint": "/a"} xyz',
        b'{"endpoint": "/a"}{"endpoint": "/b"}',
        b'{"endpoint": "/a"},{"endpoint": "/b"}',
        b'{"endpoint": "/first", "endpoint": "/last"}',
        b"{'endpoint': '/a'}",
        b'{"response_time_ms": NaN}',
        b'{"x": -Infinity}',
    ]
    allow_repeated_keys(spark)
    df = spark.createDataFrame([(bytearray(v) if v is not None else None,) for v in values], "value binary")
    v = utf8_json_variant("value")
    rows = df.select(is_object(v).alias("ok"), *record_columns(v)).collect()
    assert [r.ok for r in rows] == [True, True, True, False, False, False, False, False, False, True] + [False] * 3 + [True] + [False] * 3
    assert tuple(rows[0])[1:] == ("2026-03-01T00:00:00", "/x", "GET", 200, 12, "10.0.0.1", "req_1")
    assert tuple(rows[1])[1:] == (None,) * 7
    assert rows[2].endpoint is None
    assert rows[9].endpoint == "/café "
    assert rows[13].endpoint == "/last"
