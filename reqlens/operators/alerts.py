"""Threshold alerts and batch health over stored endpoint summaries.

Two rules, each applied on its own to every summary row:

* ``high_error_rate`` when the stored ``error_rate`` is above 30 (percent);
* ``slow_endpoint`` when the stored mean latency is above 500 (ms).

Stored values are compared as they are (they are already rounded), with no
minimum request count; a null value fires nothing. Messages print the value
the way Python prints a float and a null endpoint as ``null``.

The latest batch is the greatest batch id among the listed batches, so a
batch stored with no summary rows is still the newest data: it selects no
rows and reads as healthy.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqlens.functions import python_float_text, ratio_half_up

# Alert thresholds: error percentage and mean latency in milliseconds.
MAX_ERROR_PCT = 30.0
MAX_MEAN_MS = 500.0

HIGH_ERROR_RATE = "high_error_rate"
SLOW_ENDPOINT = "slow_endpoint"


def _alert(rule: str, value: Column, threshold: float, message: Column) -> Column:
    return F.when(
        value > F.lit(threshold),
        F.struct(
            F.lit(rule).alias("rule"),
            value.cast("double").alias("value"),
            F.lit(float(threshold)).alias("threshold"),
            message.alias("message"),
        ),
    )


def _endpoint_text() -> Column:
    return F.coalesce(F.col("endpoint"), F.lit("null"))


def high_error_message(value: Column) -> Column:
    """``HIGH ERROR RATE: <endpoint> has <value>% error rate``."""
    return F.concat(
        F.lit("HIGH ERROR RATE: "), _endpoint_text(), F.lit(" has "),
        python_float_text(value), F.lit("% error rate"),
    )


def slow_endpoint_message(value: Column) -> Column:
    """``SLOW ENDPOINT: <endpoint> avg response <value>ms``."""
    return F.concat(
        F.lit("SLOW ENDPOINT: "), _endpoint_text(), F.lit(" avg response "),
        python_float_text(value), F.lit("ms"),
    )


def threshold_alerts(
    summaries: DataFrame,
    key: str = "batch_id",
    max_error_pct: float = MAX_ERROR_PCT,
    max_mean_ms: float = MAX_MEAN_MS,
    rules: tuple = (HIGH_ERROR_RATE, SLOW_ENDPOINT),
) -> DataFrame:
    """Zero, one or two alerts per summary row, in one pass with no shuffle.

    Output columns: ``key, endpoint, rule, value, threshold, message``.
    """
    rate = F.col("error_rate")
    mean = F.col("avg_response_time_ms")
    candidates = []
    if HIGH_ERROR_RATE in rules:
        candidates.append(_alert(HIGH_ERROR_RATE, rate, max_error_pct, high_error_message(rate)))
    if SLOW_ENDPOINT in rules:
        candidates.append(_alert(SLOW_ENDPOINT, mean, max_mean_ms, slow_endpoint_message(mean)))
    fired = F.array_compact(F.array(*candidates))
    return summaries.select(key, "endpoint", F.inline(fired)).select(
        key, "endpoint", "rule", "value", "threshold", "message"
    )


def distinct_summaries(summaries: DataFrame) -> DataFrame:
    """Stored summaries with identical repeated rows counted once."""
    return summaries.distinct()


# --- latest batch -------------------------------------------------------------------


def latest_batch(listing: DataFrame) -> DataFrame:
    """Exactly one row: the greatest listed ``batch_id``, null when no batch is listed."""
    return listing.agg(F.max("batch_id").alias("batch_id"))


def latest_batch_summary(summaries: DataFrame, listing: DataFrame) -> DataFrame:
    """The stored summary rows of the latest listed batch, repeats counted once.

    An empty latest batch gives no rows; an older batch is never used instead.
    The latest id is a scalar subquery, computed once and compared as a
    constant: no join, and when the summaries are stored partitioned by batch
    id the comparison prunes the read to that batch's folder. De-duplication
    runs only over the selected batch.
    """
    latest = latest_batch(listing).scalar()
    return distinct_summaries(summaries.filter(F.col("batch_id") == latest))


def endpoint_alerts(summaries: DataFrame, listing: DataFrame, **thresholds) -> DataFrame:
    """Both alerts for every endpoint of the latest listed batch."""
    return threshold_alerts(latest_batch_summary(summaries, listing), **thresholds)


def high_error_alerts(summaries: DataFrame, listing: DataFrame, **thresholds) -> DataFrame:
    """Only the error-rate alerts of the latest listed batch."""
    return threshold_alerts(
        latest_batch_summary(summaries, listing), rules=(HIGH_ERROR_RATE,), **thresholds
    )


def slow_endpoint_alerts(summaries: DataFrame, listing: DataFrame, **thresholds) -> DataFrame:
    """Only the mean-latency alerts of the latest listed batch."""
    return threshold_alerts(
        latest_batch_summary(summaries, listing), rules=(SLOW_ENDPOINT,), **thresholds
    )


def health_status(summaries: DataFrame, listing: DataFrame, **thresholds) -> DataFrame:
    """Always one row: ``no_data``, ``healthy`` or ``alerting`` for the latest batch."""
    counts = (
        endpoint_alerts(summaries, listing, **thresholds)
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("alert_count"))
    )
    # Both sides hold at most one row: the latest batch and its alert count.
    joined = latest_batch(listing).join(F.broadcast(counts), "batch_id", "left")
    alert_count = F.coalesce(F.col("alert_count"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("batch_id").isNull(), F.lit("no_data"))
        .when(alert_count > 0, F.lit("alerting"))
        .otherwise(F.lit("healthy"))
    )
    return joined.select(
        "batch_id",
        status.alias("status"),
        F.when(F.col("batch_id").isNull(), F.lit(0).cast("long"))
        .otherwise(alert_count)
        .alias("alert_count"),
    )


# --- every batch --------------------------------------------------------------------


def alert_history(summaries: DataFrame, **thresholds) -> DataFrame:
    """Alerts for every stored batch, each with its own batch id."""
    return threshold_alerts(distinct_summaries(summaries), **thresholds)


def batch_health_history(summaries: DataFrame, listing: DataFrame, **thresholds) -> DataFrame:
    """A verdict per listed batch; a batch with no summary rows is healthy."""
    listed = listing.filter(F.col("batch_id").isNotNull()).select("batch_id").distinct()
    counts = (
        alert_history(summaries.join(listed, "batch_id", "left_semi"), **thresholds)
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("alert_count"))
    )
    alert_count = F.coalesce(F.col("alert_count"), F.lit(0)).cast("long")
    return listed.join(counts, "batch_id", "left").select(
        "batch_id",
        F.when(alert_count > 0, F.lit("alerting")).otherwise(F.lit("healthy")).alias("status"),
        alert_count.alias("alert_count"),
    )


def empty_batches(summaries: DataFrame, listing: DataFrame) -> DataFrame:
    """Listed batches with no summary rows: ``batch_id, key, size`` as listed."""
    stored = summaries.select("batch_id").distinct()
    return (
        listing.filter(F.col("batch_id").isNotNull())
        .join(stored, "batch_id", "left_anti")
        .select("batch_id", "key", "size")
    )


def summary_rollup(summaries: DataFrame) -> DataFrame:
    """One row per endpoint over all stored batches.

    Sums of requests and errors, the number of distinct batches, the error
    percentage rounded half up from the exact ratio, and the mean latency
    weighted by each row's requests, over rows with a stored mean.
    """
    rows = distinct_summaries(summaries)
    has_mean = F.col("avg_response_time_ms").isNotNull()
    weighted = F.when(has_mean, F.col("avg_response_time_ms") * F.col("total_requests"))
    weight = F.when(has_mean, F.col("total_requests"))
    totals = rows.groupBy("endpoint").agg(
        F.count_distinct("batch_id").alias("batch_count"),
        F.sum("total_requests").alias("total_requests"),
        F.sum("error_count").alias("error_count"),
        F.sum(weighted).alias("weighted_sum"),
        F.sum(weight).alias("weight"),
    )
    return totals.select(
        "endpoint",
        "batch_count",
        "total_requests",
        "error_count",
        ratio_half_up("error_count", "total_requests", 100).alias("error_rate_pct"),
        F.when(F.col("weight") > 0, F.col("weighted_sum") / F.col("weight"))
        .cast("double")
        .alias("avg_response_time_ms"),
    )
