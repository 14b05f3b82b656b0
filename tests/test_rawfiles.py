"""Raw batch files: current versions, readable layouts and the quarantine, on made-up files."""

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from reqlens.operators import rawfiles as RF
from reqlens.schema import RAW_FILES

T0 = dt.datetime(2026, 4, 1, 10)


def _rec(endpoint, status=200):
    return {"timestamp": "2026-04-01T10:00:00", "endpoint": endpoint, "method": "GET",
            "status_code": status, "response_time_ms": 5, "client_ip": "h", "request_id": "r"}


def _files(spark, rows):
    return spark.createDataFrame(rows, RAW_FILES)


def _row(name, version, content, when=T0):
    return (f"s3a://bucket/raw/logs_{name}.json", version, when, len(content.encode()), content)


def test_layouts(spark):
    # Made-up batch files in every layout the raw zone may hold.
    rows = [
        _row("array", "v1", json.dumps([_rec("/a"), _rec("/a")])),
        _row("lines", "v1", json.dumps(_rec("/b")) + "\r\n\n" + json.dumps(_rec("/b")) + "\n"),
        _row("empty", "v1", "[]"),
        _row("cut", "v1", json.dumps([_rec("/c")])[:-5]),
        _row("mixed", "v1", json.dumps([_rec("/d"), 5])),
        _row("scalar", "v1", "42"),
        _row("one", "v1", json.dumps(_rec("/e"))),
        _row("pretty", "v1", json.dumps([_rec("/f")], indent=2)),
        _row("after", "v1", json.dumps([_rec("/g")]) + " xyz"),
        _row("two", "v1", json.dumps([_rec("/h")]) + json.dumps([_rec("/h")])),
        _row("again", "v1", '[{"endpoint": "/i", "endpoint": "/j"}]'),
        _row("quotes", "v1", "[{'endpoint': '/k'}]"),
        _row("numbers", "v1", '{"response_time_ms": Infinity}'),
        ("s3a://bucket/raw/", "v0", T0, 0, ""),
        ("s3a://bucket/other/logs_x.json", "v1", T0, 2, "[]"),
    ]
    files = _files(spark, rows)
    records = {}
    for r in RF.read_raw_files(files).collect():
        records[r.batch_id] = records.get(r.batch_id, 0) + 1
    assert records == {"array": 2, "lines": 2, "one": 1, "pretty": 1, "again": 1}
    bad = sorted(r.batch_id for r in RF.raw_file_quarantine(files).collect())
    assert bad == ["after", "cut", "mixed", "numbers", "quotes", "scalar", "two"]


def test_current_version_wins(spark):
    old, new = json.dumps([_rec("/old")]), json.dumps([_rec("/new"), _rec("/new")])
    rows = [
        _row("b1", "v1", old, T0),
        _row("b1", "v2", new, T0 + dt.timedelta(minutes=1)),
        _row("b2", "a", old, T0),
        _row("b2", "b", new, T0),  # same time: the greater version id wins
    ]
    files = _files(spark, rows)
    versions = {r.batch_id: (r.version_id, r.version_count) for r in RF.current_raw_versions(files).collect()}
    assert versions == {"b1": ("v2", 2), "b2": ("b", 2)}
    endpoints = sorted((r.batch_id, r.endpoint) for r in RF.read_raw_files(files).collect())
    assert endpoints == [("b1", "/new"), ("b1", "/new"), ("b2", "/new"), ("b2", "/new")]


def test_typed_fields_and_repeats(spark):
    recs = [_rec("/a"), _rec("/a"), {"status_code": "500", "endpoint": ["x"], "extra": True}]
    files = _files(spark, [_row("t", "v1", json.dumps(recs))])
    got = [tuple(r)[1:] for r in RF.read_raw_files(files).collect()]
    assert got.count(("2026-04-01T10:00:00", "/a", "GET", 200, 5, "h", "r")) == 2
    assert (None,) * 7 in got


_FIELDS = ("timestamp", "endpoint", "method", "status_code", "response_time_ms", "client_ip", "request_id")
_INTS = ("status_code", "response_time_ms")
_value = st.one_of(
    st.none(), st.text(max_size=12), st.integers(-(2**63), 2**63 - 1), st.booleans(),
    st.floats(allow_nan=False, allow_infinity=False), st.lists(st.integers(), max_size=2),
)
_record = st.dictionaries(st.sampled_from(_FIELDS + ("extra",)), _value, max_size=8)


def _expected(rec):
    """The reader's field typing rules, written out in plain Python."""
    out = []
    for name in _FIELDS:
        v = rec.get(name)
        if name in _INTS:
            out.append(v if isinstance(v, int) and not isinstance(v, bool) else None)
        else:
            out.append(v if isinstance(v, str) else None)
    return tuple(out)


@settings(max_examples=15, deadline=None)
@given(st.lists(_record, max_size=12))
def test_reader_matches_a_plain_decoder(spark, records):
    # Made-up records with values of every JSON type in every field.
    as_array = json.dumps(records)
    as_lines = "\n".join(json.dumps(r) for r in records)
    files = _files(spark, [_row("array", "v1", as_array), _row("lines", "v1", as_lines)])
    got = {"array": [], "lines": []}
    for r in RF.read_raw_files(files).collect():
        got[r.batch_id].append(tuple(r)[1:])
    expected = sorted(map(_expected, records), key=repr)
    assert sorted(got["array"], key=repr) == expected
    assert sorted(got["lines"], key=repr) == expected
