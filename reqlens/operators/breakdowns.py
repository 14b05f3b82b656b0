"""Reports that separate kinds of failure: by method, by status class, by slow caller, by day and by incident."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reqlens.functions import hour_start, is_error, parse_iso_utc, ratio_half_up, utc_date
from reqlens.operators.alerts import HIGH_ERROR_RATE, MAX_ERROR_PCT, MAX_MEAN_MS, SLOW_ENDPOINT
from reqlens.operators.binding import with_bound


def method_error_rates(logs: DataFrame) -> DataFrame:
    """Requests, errors and error percentage per HTTP method as stored; null is a method of its own."""
    totals = logs.groupBy("method").agg(
        F.count(F.lit(1)).alias("total_requests"), F.count_if(is_error("status_code")).alias("error_count")
    )
    return totals.withColumn("error_rate_pct", ratio_half_up("error_count", "total_requests", 100))


def status_class_trend(logs: DataFrame) -> DataFrame:
    """Requests per UTC hour and status class; ``other`` holds null and codes outside 200 to 599.

    ``timestamp`` is the text as sent; rows without a readable time are left out.
    """
    hundreds = F.floor(F.col("status_code") / 100)
    status_class = F.when(hundreds.between(2, 5), F.concat(hundreds.cast("string"), F.lit("xx"))).otherwise("other")
    hours = with_bound(logs, "window_start", hour_start(parse_iso_utc("timestamp")))
    hours = hours.select("window_start", status_class.alias("status_class"))
    return (
        hours.filter(F.col("window_start").isNotNull())
        .groupBy("window_start", "status_class")
        .agg(F.count(F.lit(1)).alias("request_count"))
    )


def client_latency_outliers(logs: DataFrame, factor: int = 2) -> DataFrame:
    """Clients whose mean latency on an endpoint is more than ``factor`` times the endpoint's.

    Null latencies are outside the means; null is one endpoint and one client. An
    endpoint whose mean is not positive has no outliers. Clients are totalled
    first, so the endpoints' means add up one row for each client.
    """
    clients = (
        logs.filter(F.col("response_time_ms").isNotNull())
        .groupBy("endpoint", "client_ip")
        .agg(F.count(F.lit(1)).alias("request_count"), F.sum("response_time_ms").alias("total_ms"))
    )
    endpoints = clients.groupBy(F.col("endpoint").alias("of")).agg(
        F.sum("request_count").alias("all_count"), F.sum("total_ms").alias("all_ms")
    )
    wide = lambda name: F.col(name).cast("decimal(38,0)")
    slower = wide("total_ms") * F.col("all_count") > wide("all_ms") * F.col("request_count") * factor
    return (
        clients.join(endpoints, F.col("endpoint").eqNullSafe(F.col("of")))
        .filter((F.col("all_ms") > 0) & slower)
        .select(
            "endpoint",
            "client_ip",
            "request_count",
            ratio_half_up("total_ms", "request_count").alias("client_avg_ms"),
            ratio_half_up("all_ms", "all_count").alias("endpoint_avg_ms"),
        )
    )


def endpoint_week_baseline(logs: DataFrame, days: int = 7) -> DataFrame:
    """Each endpoint's day beside its own preceding ``days`` calendar days, pooled.

    ``timestamp`` is the text as sent; rows without a readable time are left out.
    Figures with nothing to divide by are null.
    """
    daily = (
        with_bound(logs, "day", utc_date(parse_iso_utc("timestamp")))
        .filter(F.col("day").isNotNull())
        .groupBy("day", "endpoint")
        .agg(
            F.count(F.lit(1)).alias("total_requests"),
            F.count_if(is_error("status_code")).alias("errors"),
            F.count("response_time_ms").alias("timed"),
            F.sum("response_time_ms").alias("total_ms"),
        )
    )
    before = Window.partitionBy("endpoint").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    sums = {f"prior_{name}": F.sum(name).over(before) for name in ("total_requests", "errors", "timed", "total_ms")}
    return daily.withColumns(sums).select(
        "day",
        "endpoint",
        "total_requests",
        ratio_half_up("errors", "total_requests", 100).alias("error_rate_pct"),
        ratio_half_up("prior_errors", "prior_total_requests", 100).alias("prior_error_rate_pct"),
        ratio_half_up("total_ms", "timed").alias("avg_response_time_ms"),
        ratio_half_up("prior_total_ms", "prior_timed").alias("prior_avg_response_time_ms"),
    )


def endpoint_incidents(hourly: DataFrame) -> DataFrame:
    """Unbroken runs of hours in which an alert rule fires for an endpoint.

    ``hourly`` has ``window_start``, ``endpoint``, ``error_rate`` and
    ``avg_response_time_ms``. Hours in a run differ from their rank by a constant.
    """
    rule = lambda name, value, most: F.struct(
        F.lit(name).alias("rule"), F.col(value).alias("value"), F.lit(most).alias("most")
    )
    rules = F.array(
        rule(HIGH_ERROR_RATE, "error_rate", MAX_ERROR_PCT), rule(SLOW_ENDPOINT, "avg_response_time_ms", MAX_MEAN_MS)
    )
    fired = hourly.select("endpoint", "window_start", F.inline(rules)).filter(F.col("value") > F.col("most"))
    rank = F.row_number().over(Window.partitionBy("endpoint", "rule").orderBy("window_start"))
    hour = (F.unix_seconds("window_start") / 3600).cast("long")
    return (
        fired.withColumn("run", hour - rank)
        .groupBy("endpoint", "rule", "run")
        .agg(
            F.min("window_start").alias("first_hour"),
            F.max("window_start").alias("last_hour"),
            F.count(F.lit(1)).alias("hour_count"),
            F.max("value").alias("peak_value"),
        )
        .drop("run")
    )
