"""Reports over the request log.

Every function takes a DataFrame of request records and returns a lazy
DataFrame; nothing triggers an action. Text keys (endpoint, client address)
are grouped exactly as stored: case, white space and Unicode count, and null
is a group of its own. Every row counts, repeated rows and repeated request
ids included.

All aggregates are hash aggregates built from Spark built-ins, so each runs as
a partial aggregate before the shuffle and a final aggregate after it. A hot
key (one endpoint, one client) is absorbed by the partial phase: each task
ships one row per key, whatever the key's share of the data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqlens.functions import (
    error_flag,
    hour_start,
    is_error,
    mean_binary2,
    parse_iso_utc,
    rate_binary2,
    ratio_half_up,
    utc_date,
    utc_hour,
)
from reqlens.operators.binding import with_bound
from reqlens.schema import LOG_FIELDS
from reqlens.session import ensure_checkpoint_dir

# A request above this latency is slow.
SLOW_REQUEST_MS = 500
# The number of clients in the failing-clients report.
TOP_CLIENTS = 10


# --- parsing and flags --------------------------------------------------------------


def parse_timestamps(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Replace the ISO-8601 text ``timestamp`` with a UTC timestamp.

    Lenient parsing gives null for an unreadable time. Strict parsing fails
    the query on the first non-null text that cannot be read.
    """
    if not strict:
        return raw.withColumn("timestamp", parse_iso_utc("timestamp"))
    # The check is a filter that keeps every row or raises, so it runs even
    # when no later step reads the time.
    text = F.col("timestamp")
    unreadable = text.isNotNull() & parse_iso_utc(text).isNull()
    checked = raw.filter(
        F.when(unreadable, F.raise_error(F.concat(F.lit("unreadable request time: "), text)))
        .otherwise(F.lit(True))
    )
    return checked.withColumn("timestamp", parse_iso_utc("timestamp"))


def api_logs(raw: DataFrame) -> DataFrame:
    """The parsed log table: the seven record columns with a UTC timestamp."""
    return parse_timestamps(raw).select(*LOG_FIELDS)


def flag_errors(logs: DataFrame, min_status: int = 400) -> DataFrame:
    """Add ``is_error``: 1 for status ``min_status`` and above, else 0 (null status: 0)."""
    return logs.withColumn("is_error", error_flag("status_code", min_status))


def slow_requests(logs: DataFrame, threshold_ms: int = SLOW_REQUEST_MS) -> DataFrame:
    """Requests strictly slower than ``threshold_ms``, with time, endpoint, method and status.

    The filter is on a stored column, so it reaches the Parquet scan.
    """
    return logs.filter(F.col("response_time_ms") > F.lit(threshold_ms)).select(
        "timestamp", "endpoint", "method", "status_code", "response_time_ms"
    )


def invalid_timestamps(raw: DataFrame) -> DataFrame:
    """Raw records whose time is null or unreadable, all columns as stored."""
    return raw.filter(parse_iso_utc("timestamp").isNull())


# --- the shared aggregate -----------------------------------------------------------


def request_totals() -> list[Column]:
    """Counters every endpoint report is derived from.

    ``n`` rows, ``errors`` error rows, and sum, count, max and min of the
    non-null latencies. Sums are exact integers; rounding happens afterwards.
    """
    rt = F.col("response_time_ms")
    return [
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_error("status_code")).alias("errors"),
        F.sum(rt).alias("rt_sum"),
        F.count(rt).alias("rt_count"),
        F.max(rt).alias("rt_max"),
        F.min(rt).alias("rt_min"),
    ]


def totals_by(logs: DataFrame, *keys) -> DataFrame:
    """:func:`request_totals` per group of ``keys``."""
    return logs.groupBy(*keys).agg(*request_totals())


def stored_summary_columns() -> list[Column]:
    """Summary columns from :func:`request_totals`, rounded as Python rounds doubles."""
    return [
        F.col("n").alias("total_requests"),
        F.col("errors").alias("error_count"),
        rate_binary2("errors", "n").alias("error_rate"),
        mean_binary2("rt_sum", "rt_count").alias("avg_response_time_ms"),
    ]


def summarise(totals: DataFrame, *keys: str) -> DataFrame:
    """Stored-summary columns for totals grouped by ``keys`` and endpoint."""
    return totals.select(*keys, "endpoint", *stored_summary_columns())


# --- endpoint reports ---------------------------------------------------------------


def endpoint_stats(logs: DataFrame) -> DataFrame:
    """Per endpoint: requests, errors and the unrounded mean latency (null without latency)."""
    return endpoint_stats_of(totals_by(logs, "endpoint"))


def endpoint_stats_of(totals: DataFrame) -> DataFrame:
    """:func:`endpoint_stats` from totals already grouped by endpoint."""
    mean = F.when(F.col("rt_count") > 0, F.col("rt_sum") / F.col("rt_count"))
    return totals.select(
        "endpoint",
        F.col("n").alias("total_requests"),
        F.col("errors").alias("error_count"),
        mean.cast("double").alias("avg_response_time_ms"),
    )


def endpoint_error_rates(logs: DataFrame) -> DataFrame:
    """Per endpoint: requests, errors, error percentage and mean latency, worst first.

    Both ratios are rounded half up to two decimals from their exact value.
    Ties in the percentage are broken by endpoint.
    """
    return endpoint_error_rates_of(totals_by(logs, "endpoint"))


def endpoint_error_rates_of(totals: DataFrame) -> DataFrame:
    """:func:`endpoint_error_rates` from totals already grouped by endpoint."""
    return totals.select(
        "endpoint",
        F.col("n").alias("total_requests"),
        F.col("errors").alias("error_count"),
        ratio_half_up("errors", "n", 100).alias("error_rate_pct"),
        ratio_half_up("rt_sum", "rt_count").alias("avg_response_time_ms"),
    ).orderBy(F.desc_nulls_last("error_rate_pct"), F.asc_nulls_first("endpoint"))


def endpoint_latency(logs: DataFrame) -> DataFrame:
    """Per endpoint: rounded mean, max and min latency, slowest mean first; no limit."""
    return endpoint_latency_of(totals_by(logs, "endpoint"))


def endpoint_latency_of(totals: DataFrame) -> DataFrame:
    """:func:`endpoint_latency` from totals already grouped by endpoint."""
    return totals.select(
        "endpoint",
        ratio_half_up("rt_sum", "rt_count").alias("avg_response_time_ms"),
        F.col("rt_max").alias("max_response_time_ms"),
        F.col("rt_min").alias("min_response_time_ms"),
    ).orderBy(F.desc_nulls_last("avg_response_time_ms"), F.asc_nulls_first("endpoint"))


def endpoint_batch_summary(logs: DataFrame, by: tuple = ("batch_id",)) -> DataFrame:
    """Per group of ``by`` and endpoint: the summary the scheduled job stores.

    ``error_rate`` is errors / requests * 100 and the mean is sum / count of
    the non-null latencies, both as doubles rounded as Python's ``round``.
    """
    keys = list(by)
    return summarise(totals_by(logs, *keys, "endpoint"), *keys)


def hourly_endpoint_summary(logs: DataFrame) -> DataFrame:
    """The stored summary per UTC hour window and endpoint; rows without time are left out."""
    timed = with_bound(logs, "window_start", hour_start("timestamp"))
    return endpoint_batch_summary(timed.filter(F.col("window_start").isNotNull()), by=("window_start",))


def daily_endpoint_summary(logs: DataFrame) -> DataFrame:
    """The stored summary per UTC day and endpoint; rows without time are left out."""
    timed = with_bound(logs, "day", utc_date("timestamp"))
    return endpoint_batch_summary(timed.filter(F.col("day").isNotNull()), by=("day",))


# --- status, time and client reports ------------------------------------------------


def status_counts(logs: DataFrame) -> DataFrame:
    """Requests per status code (null its own row), ascending by code."""
    return status_counts_of(logs.groupBy("status_code").agg(F.count(F.lit(1)).alias("count")))


def status_counts_of(counts: DataFrame) -> DataFrame:
    """:func:`status_counts` from counts already grouped by status code."""
    return counts.select("status_code", "count").orderBy(F.asc_nulls_first("status_code"))


def status_distribution(logs: DataFrame) -> DataFrame:
    """Requests per status code and each code's share of all rows, in percent.

    Each share is rounded half up on its own, so shares need not sum to 100.
    The total is a scalar subquery over the grouped counts, computed once and
    used as a constant: no single-partition window, no join.
    """
    counts = logs.groupBy("status_code").agg(F.count(F.lit(1)).alias("count"))
    return status_distribution_of(counts)


def status_distribution_of(counts: DataFrame) -> DataFrame:
    """:func:`status_distribution` from counts already grouped by status code."""
    total = counts.agg(F.sum("count")).scalar()
    return (
        counts.withColumn("_total", total)
        .select("status_code", "count", ratio_half_up("count", "_total", 100).alias("percentage"))
        .orderBy(F.asc_nulls_first("status_code"))
    )


def overall_error_rate(logs: DataFrame) -> DataFrame:
    """One row: requests, errors and the error percentage; (0, null, null) on empty input."""
    return overall_error_rate_of(
        logs.agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(error_flag("status_code").cast("long")).alias("errors"),
        )
    )


def overall_error_rate_of(totals: DataFrame) -> DataFrame:
    """:func:`overall_error_rate` from one row of totals ``n`` and ``errors``."""
    return totals.select(
        F.col("n").alias("total_requests"),
        F.col("errors").alias("total_errors"),
        ratio_half_up("errors", "n", 100).alias("error_rate_pct"),
    )


def traffic_by_hour(logs: DataFrame) -> DataFrame:
    """Requests and rounded mean latency per UTC hour of day; all dates fold together.

    Rows without a time form one row with a null hour.
    """
    hourly = logs.groupBy(utc_hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("response_time_ms").alias("rt_sum"),
        F.count("response_time_ms").alias("rt_count"),
    )
    return traffic_by_hour_of(hourly)


def traffic_by_hour_of(hourly: DataFrame) -> DataFrame:
    """:func:`traffic_by_hour` from totals already grouped by hour."""
    return hourly.select(
        F.col("hour").cast("int").alias("hour"),
        F.col("n").alias("request_count"),
        ratio_half_up("rt_sum", "rt_count").alias("avg_response_time_ms"),
    ).orderBy(F.asc_nulls_first("hour"))


def client_error_counts(logs: DataFrame) -> DataFrame:
    """Every client address with at least one error: its requests and errors; no order."""
    return client_error_counts_of(
        logs.groupBy("client_ip").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(is_error("status_code")).alias("errors")
        )
    )


def client_error_counts_of(totals: DataFrame) -> DataFrame:
    """:func:`client_error_counts` from totals already grouped by client."""
    return totals.filter(F.col("errors") > 0).select(
        "client_ip", F.col("n").alias("total_requests"), F.col("errors").alias("error_count")
    )


def top_error_clients(logs: DataFrame, k: int = TOP_CLIENTS) -> DataFrame:
    """The ``k`` clients with most errors, with their requests; clients without error never.

    Ties go to the smaller address in code-point order, a null client first.
    Sort and limit together plan as a top-k (``TakeOrderedAndProject``): each
    task keeps ``k`` rows, so no full sort runs.
    """
    return top_error_clients_of(client_error_counts(logs), k)


def top_error_clients_of(clients: DataFrame, k: int) -> DataFrame:
    """:func:`top_error_clients` from the client error counts."""
    return clients.orderBy(F.desc("error_count"), F.asc_nulls_first("client_ip")).limit(k)


def batch_row_counts(raw: DataFrame) -> DataFrame:
    """Landing check per batch: rows, rows without a readable time, earliest and latest time."""
    ts = parse_iso_utc("timestamp")
    return raw.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(ts.isNull()).alias("invalid_timestamp_count"),
        F.min(ts).alias("min_timestamp"),
        F.max(ts).alias("max_timestamp"),
    )


# --- late rows of an event-time summary ---------------------------------------------


def late_rows(raw: DataFrame, delay_minutes: int = 10, prefix_length: int = 10) -> DataFrame:
    """Rows an hourly event-time summary with a watermark drops when batches arrive in order.

    Batches arrive in ascending ``batch_id`` order. Before a batch the
    watermark is the latest time of all earlier batches minus the delay; a row
    is late when the end of its hour window is at or before that watermark.
    Rows without a readable time are never late.

    The running maximum over batches is a two-level prefix scan. Batch ids are
    grouped by their first ``prefix_length`` characters (a landing day for
    minute names); since string order keeps prefixes in order, the maximum of
    all earlier batches is the larger of the maximum of earlier groups and the
    running maximum inside the batch's own group. The window that runs over
    groups sees one row per group, not one per batch or per request. The
    per-batch maxima (one row per batch) are checkpointed, so both levels share one
    aggregation of the log, and every call reads the log anew.
    """
    ts = parse_iso_utc("timestamp")
    # One row per batch, used by both levels of the scan: kept so the log is
    # aggregated once rather than once per level.
    per_batch = (
        raw.groupBy("batch_id")
        .agg(F.max(ts).alias("batch_max"))
        .withColumn("bucket", F.substring("batch_id", 1, prefix_length))
    )
    ensure_checkpoint_dir(raw.sparkSession)
    per_batch = per_batch.checkpoint()
    earlier_in_bucket = Window.partitionBy("bucket").orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_batch = per_batch.withColumn("bucket_prior", F.max("batch_max").over(earlier_in_bucket))
    per_bucket = per_batch.groupBy("bucket").agg(F.max("batch_max").alias("bucket_max"))
    earlier_buckets = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("buckets_prior", F.max("bucket_max").over(earlier_buckets))
    watermarks = per_batch.join(per_bucket, "bucket").select(
        "batch_id",
        (
            F.greatest("bucket_prior", "buckets_prior") - F.expr(f"INTERVAL {delay_minutes} MINUTES")
        ).alias("watermark"),
    )
    # A null time gives a null window end, which the comparison rejects.
    window_end = hour_start(ts) + F.expr("INTERVAL 1 HOUR")
    return (
        with_bound(raw, "_window_end", window_end)
        .join(watermarks, "batch_id")
        .filter(F.col("_window_end") <= F.col("watermark"))
        .select(*raw.columns)
    )
