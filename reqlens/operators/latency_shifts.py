"""Lasting rises and falls of an endpoint's latency, by cumulative sums.

The hourly means of an endpoint are compared with those of a baseline, in standard
deviations. Small deviations on one side add up until they cross a limit, so a lasting
shift is found although no hour alone stands out. The log is reduced to one row for each
endpoint and hour before the sums, which go through an endpoint's hours in order.
"""

import sys
from collections.abc import Iterator
from statistics import fmean, stdev

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqlens.functions import hour_start

# Tasks receive the search with its code, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BASELINE_HOURS = 24
# In standard deviations: what an hour counts at most, what is taken off, and what a sum must exceed.
MOST, SLACK, LIMIT = 4.0, 0.5, 5.0
LEAST_DEVIATION = 1.0
_FOUND = pa.schema(
    [
        ("endpoint", pa.string()),
        ("detected_hour", pa.int64()),
        ("direction", pa.string()),
        ("started_hour", pa.int64()),
        ("before_ms", pa.float64()),
        ("after_ms", pa.float64()),
    ]
)


def find_shifts(means: list[float]) -> Iterator[tuple[int, str, int, float]]:
    """Shifts in a series: where it is found, ``up`` or ``down``, where it began, and the mean before."""
    begin = 0
    while begin + BASELINE_HOURS < len(means):
        baseline = means[begin : begin + BASELINE_HOURS]
        before, deviation = fmean(baseline), max(stdev(baseline), LEAST_DEVIATION)
        sums, starts = {"up": 0.0, "down": 0.0}, {}
        for at in range(begin + BASELINE_HOURS, len(means)):
            z = max(-MOST, min(MOST, (means[at] - before) / deviation))
            for side, change in (("up", z), ("down", -z)):
                if sums[side] == 0:
                    starts[side] = at
                sums[side] = max(0.0, sums[side] + change - SLACK)
            found = next((side for side in sums if sums[side] > LIMIT), None)
            if found:
                yield at, found, starts[found], before
                begin = at
                break
        else:
            return


def _shifts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shifts of each endpoint, from rows (endpoint, hours, means) with the hours in order."""
    for batch in batches:
        rows = []
        for endpoint, hours, means in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            for at, side, start, before in find_shifts(means):
                rows.append((endpoint, hours[at], side, hours[start], before, fmean(means[start : at + 1])))
        columns = zip(*rows, strict=True) if rows else [[]] * len(_FOUND)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _FOUND, strict=True)], schema=_FOUND)


def latency_shifts(requests: DataFrame) -> DataFrame:
    """Each shift of an endpoint's mean latency: when it was found and began, its direction, and the means around it.

    The first 24 hours with latencies are an endpoint's baseline, and after a shift the
    24 from the hour in which it was found. Hours without latencies are skipped.
    """
    hourly = (
        requests.filter("response_time_ms is not null and timestamp is not null")
        .groupBy("endpoint", hour_start("timestamp").alias("hour"))
        .agg((F.sum("response_time_ms") / F.count("*")).cast("double").alias("mean"))
    )
    # Hours travel as microseconds, so no time zone touches them.
    series = hourly.groupBy("endpoint").agg(F.sort_array(F.collect_list(F.struct(F.unix_micros("hour").alias("at"), "mean"))).alias("hours"))
    series = series.filter(F.size("hours") > BASELINE_HOURS).select("endpoint", "hours.at", "hours.mean")
    found = series.mapInArrow(
        _shifts,
        "endpoint string, detected_hour long, direction string, started_hour long, before_ms double, after_ms double",
    )
    return found.withColumns({c: F.timestamp_micros(c) for c in ("detected_hour", "started_hour")})
