"""Eight made-up requests of a file service, for results that can be checked by hand."""

SAMPLE_REQUESTS = [
    ("2026-05-11T07:15:20", "/v2/health", "HEAD", 200, 5, "10.1.0.4", "req_20417"),
    ("2026-05-11T07:41:00", "/v2/search", "GET", 200, 40, "10.1.0.1", "req_51022"),
    ("2026-05-11T07:59:59", "/v2/upload", "PUT", 201, 300, "10.1.0.3", "req_33870"),
    ("2026-05-11T08:00:00", "/v2/upload", "PUT", 413, 900, "10.1.0.2", "req_90125"),
    ("2026-05-11T08:20:30", "/v2/search", "GET", 503, 620, "10.1.0.2", "req_18834"),
    ("2026-05-11T08:30:00", "/v2/search", "GET", 200, 90, "10.1.0.1", "req_74410"),
    ("2026-05-11T09:05:00", "/v2/health", "HEAD", 200, 7, "10.1.0.4", "req_60291"),
    ("2026-05-11T09:06:00", "/v2/upload", "PUT", 502, 1800, "10.1.0.2", "req_42768"),
]


def with_batch(rows, batch_id="2026-05-11-10-00"):
    return [(batch_id,) + tuple(r) for r in rows]
