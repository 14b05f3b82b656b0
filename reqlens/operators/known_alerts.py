"""The alerts that were known when a request arrived.

A batch is known one minute after the minute that its id names. Which batch was known
last for a request's endpoint is found by merging batches and requests in the order of
time, in spans of an hour. Each span starts with what was known at its beginning, so a
busy endpoint's requests spread over as many tasks as there are hours.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reqlens.functions import parse_iso_utc
from reqlens.functions.timestamps import MICROS_PER_HOUR
from reqlens.operators.alerts import MAX_ERROR_PCT, MAX_MEAN_MS
from reqlens.operators.binding import with_bound
from reqlens.operators.reports import endpoint_batch_summary

MINUTE = 60_000_000
_OWN = ("status_code", "client_ip", "request_id")


def known_batches(summaries: DataFrame) -> DataFrame:
    """When each stored summary became known, as ``at`` in epoch microseconds, with its alerts as ``known``."""
    zoned = F.when(F.col("batch_id").rlike(r"^\d{4}(-\d{2}){4}$"), F.concat("batch_id", F.lit("Z")))
    minute = F.unix_micros(F.try_to_timestamp(zoned, F.lit("yyyy-MM-dd-HH-mmX")))
    known = F.struct(
        F.col("batch_id"),
        F.coalesce(F.col("error_rate") > MAX_ERROR_PCT, F.lit(False)).alias("high_error_rate"),
        F.coalesce(F.col("avg_response_time_ms") > MAX_MEAN_MS, F.lit(False)).alias("slow_endpoint"),
    )
    return summaries.select("endpoint", (minute + MINUTE).alias("at"), known.alias("known")).filter("at is not null")


def alert_at_request(raw: DataFrame) -> DataFrame:
    """Every request with a readable time, beside the alerts known for its endpoint when it arrived.

    Returns ``timestamp``, ``endpoint``, ``status_code``, ``client_ip``, ``request_id``,
    ``known_batch_id`` (the latest known batch with requests for the endpoint, or null),
    ``high_error_rate`` and ``slow_endpoint``.
    """
    span = F.floor(F.col("at") / MICROS_PER_HOUR).alias("span")
    batches = known_batches(endpoint_batch_summary(raw)).select("*", span)
    timed = with_bound(raw, "at", F.unix_micros(parse_iso_utc("timestamp"))).filter("at is not null")
    requests = timed.select("endpoint", "at", *_OWN, span, F.lit(True).alias("request"))

    last = batches.groupBy("endpoint", "span").agg(F.max_by("known", "at").alias("known"))
    spans = requests.select("endpoint", "span").distinct().unionByName(last, allowMissingColumns=True)
    spans = spans.groupBy("endpoint", "span").agg(F.max("known").alias("known"))
    earlier = Window.partitionBy("endpoint").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    starts = spans.withColumn("known", F.last("known", ignorenulls=True).over(earlier)).filter("known is not null")

    merged = requests.unionByName(batches, allowMissingColumns=True).unionByName(starts, allowMissingColumns=True)
    # What a span starts with has no time and comes first; a batch comes before the requests of its moment.
    in_order = Window.partitionBy("endpoint", "span").orderBy(F.asc_nulls_first("at"), F.asc_nulls_first("request"))
    known = F.last("known", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return merged.withColumn("known", known).filter("request").select(
        F.timestamp_micros("at").alias("timestamp"),
        "endpoint",
        *_OWN,
        F.col("known.batch_id").alias("known_batch_id"),
        F.coalesce("known.high_error_rate", F.lit(False)).alias("high_error_rate"),
        F.coalesce("known.slow_endpoint", F.lit(False)).alias("slow_endpoint"),
    )
