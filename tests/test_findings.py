"""Latency shifts and failing URL parts against plain restatements, on made-up requests."""

import datetime as dt
import random
from statistics import fmean, stdev

from reqlens.operators.latency_shifts import latency_shifts
from reqlens.operators.url_parts import failing_url_parts
from reqlens.schema import GATEWAY_REQUESTS

START = dt.datetime(2026, 5, 1)


def _requests(spark, rows):
    """Requests from (hour, endpoint, status, latency)."""
    full = [(i, START + dt.timedelta(hours=h, seconds=i % 3600), e, "GET", s, ms, 1, "h", "made-up") for i, (h, e, s, ms) in enumerate(rows)]
    return spark.createDataFrame(full, GATEWAY_REQUESTS)


def _plain_shifts(series):
    """The rule for one endpoint, hour by hour, from its (hour, mean) pairs."""
    found, base, up, down = [], [], 0.0, 0.0
    since = {}
    for n, (hour, m) in enumerate(series):
        if len(base) < 24:
            base.append(m)
            continue
        b, s = fmean(base), max(1.0, stdev(base))
        z = min(4.0, max(-4.0, (m - b) / s))
        since["up"] = n if up == 0 else since["up"]
        since["down"] = n if down == 0 else since["down"]
        up, down = max(0.0, up + z - 0.5), max(0.0, down - z - 0.5)
        if up > 5 or down > 5:
            side = "up" if up > 5 else "down"
            first = since[side]
            found.append((hour, side, series[first][0], b, fmean(x for _, x in series[first : n + 1])))
            base, up, down = [m], 0.0, 0.0
    return found


def test_shifts_match_an_hour_by_hour_replay(spark):
    draw = random.Random(3)
    rows, series = [], {}
    for endpoint, steps in {"/a": {60: 80, 130: -70}, "/b": {}, None: {40: 300}, "/short": {}}.items():
        level = 100
        for hour in range(20 if endpoint == "/short" else 200):
            level += steps.get(hour, 0)
            if draw.random() < 0.1:
                continue
            values = [max(1, int(draw.gauss(level, 15))) for _ in range(3)]
            rows += [(hour, endpoint, 200, ms) for ms in [*values, None]]
            series.setdefault(endpoint, []).append((START + dt.timedelta(hours=hour), sum(values) / 3))
    expected = {(e, *found[:3]): found[3:] for e, s in series.items() for found in _plain_shifts(s)}
    got = {tuple(r)[:4]: tuple(r)[4:] for r in latency_shifts(_requests(spark, rows)).collect()}
    assert got.keys() == expected.keys() and {k[0] for k in got} >= {"/a", None}
    assert all(abs(a - b) < 1e-9 for k in got for a, b in zip(got[k], expected[k]))
    # The planted shifts are found within a few hours.
    hours = {(k[0], k[2], (k[1] - START) // dt.timedelta(hours=1)) for k in got}
    assert any(("/a", "up", h) in hours for h in (60, 61, 62)) and any(("/a", "down", h) in hours for h in (130, 131, 132))


def _plain_parts(rows):
    """Heavy parts by going through all parts from the longest, with the set of paths under each."""
    paths = [(e.split("?")[0], s >= 400) for _, e, s, _ in rows if e is not None]
    under = lambda path: {"", path, *(path[:i] for i, c in enumerate(path) if c == "/")}
    total, found, claimed = sum(bad for _, bad in paths), [], set()
    for part in sorted({p for path, _ in paths for p in under(path)}, key=len, reverse=True):
        mine = [i for i, (path, _) in enumerate(paths) if part in under(path)]
        own = [i for i in mine if paths[i][1] and i not in claimed]
        if own and len(own) * 100 >= 2 * total:
            found.append((part, len(mine), sum(paths[i][1] for i in mine), len(own)))
            claimed.update(mine)
    return sorted(found)


def test_heavy_parts_match_brute_force(spark):
    draw = random.Random(9)
    names = ["a", "b", "", "ü", "v1", "a b"]
    rows = []
    for _ in range(1500):
        path = "/".join(draw.choices(names, weights=(9, 4, 2, 1, 3, 1), k=draw.randint(1, 5)))
        rows.append((0, draw.choice((path, f"/{path}", f"/{path}?q=/x")), draw.choice((200, 200, 500)), 1))
    rows += [(0, None, 500, 1), (0, "", 404, 1)]
    got = sorted(map(tuple, failing_url_parts(_requests(spark, rows)).collect()))
    assert got == _plain_parts(rows) and len(got) > 5
    assert failing_url_parts(_requests(spark, rows).filter("status_code < 400")).collect() == []
