"""Reports on the gateway's log over a few made-up requests."""

from datetime import datetime, timedelta, timezone

from reqlens.operators import gateway
from reqlens.schema import GATEWAY_REQUESTS

START = datetime(2026, 5, 1, 9, 59, 50, tzinfo=timezone.utc)


def _requests(spark, rows):
    """Requests from (seconds after the start, endpoint, status, client, user agent)."""
    return spark.createDataFrame(
        [(n, START + timedelta(seconds=s), e, "GET", code, 600, 10, ip, agent) for n, (s, e, code, ip, agent) in enumerate(rows)],
        GATEWAY_REQUESTS,
    )


def test_guessing_runs_cross_the_hour_and_end_after_a_minute(spark):
    tries = lambda ip, n, gap, at=0: [(at + gap * k, gateway.SIGN_IN, 401, ip, None) for k in range(n)]
    success = lambda ip, at: [(at, gateway.SIGN_IN, 200, ip, None)]
    rows = tries("in", 20, 60) + success("in", 19 * 60 + 60) + success("in", -1)
    rows += tries("late", 20, 1) + success("late", 80) + tries("few", 19, 1) + tries("slow", 30, 61)
    rows += tries("twice", 20, 0) + tries("twice", 25, 2, at=61) + success("twice", 61) + tries(None, 40, 1)
    got = gateway.password_guessing(_requests(spark, rows)).orderBy("client_ip", "first_failure").collect()
    assert [(r.client_ip, r.failure_count, r.got_in) for r in got] == [
        ("in", 20, True), ("late", 20, False), ("twice", 20, False), ("twice", 25, True)
    ]


def test_client_types(spark):
    agents = [None, " - ", "", "Mozilla/5.0 Googlebot", " mozilla/5.0", "curl/8", "x Mozilla/5.0"]
    reports = gateway.client_type_reports(_requests(spark, [(0, "/a", 500 if a else None, "x", a) for a in agents]))
    got = {r.client_type: (r.total_requests, r.error_count) for r in reports["error_rates"].collect()}
    assert got == {"unknown": (3, 1), "bot": (1, 1), "browser": (1, 1), "program": (2, 2)}
    assert reports["slow_requests"].count() == len(agents)
