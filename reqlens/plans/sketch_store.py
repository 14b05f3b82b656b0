"""Stored sketches that answer later questions without reading the log again.

* Latency: one KLL sketch for each batch and endpoint. Sketches merge, so those of any
  range of batches give its quantiles. A quantile is a latency that occurred.
* Failing clients: one theta sketch for each week. Their intersection and differences
  tell how many clients kept failing, are new or recovered. A sketch's size is bounded,
  however many clients there are, and it is exact while they are few.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqlens.functions import is_error, parse_iso_utc, utc_date
from reqlens.operators.binding import with_bound
from reqlens.operators.sketches import QUANTILES
from reqlens.plans.jobs import write_by

# Items kept at the top of a KLL sketch. A quantile's rank is then off by less than 0.4% of the latencies.
LATENCY_ITEMS = 1000
# Binary logarithm of the clients that a theta sketch keeps. Its counts deviate by 0.4% (one standard deviation).
CLIENTS_LOG2 = 16

_LATENCIES = "endpoint string, latencies binary, batch_id string"


def store_latencies(logs: DataFrame, path: str) -> None:
    """Store a latency sketch of each batch and endpoint; a batch that is stored again replaces its sketches."""
    timed = logs.filter("response_time_ms is not null")
    sketches = timed.groupBy("batch_id", "endpoint").agg(
        F.kll_sketch_agg_bigint("response_time_ms", LATENCY_ITEMS).alias("latencies")
    )
    # A batch that has lost all its latencies is stored as a row without a sketch, which replaces older ones.
    batches = logs.select("batch_id").distinct()
    write_by(batches.join(sketches, "batch_id", "left").select("endpoint", "latencies", "batch_id"), path, "batch_id")


def latency_quantiles(sketches: DataFrame, *keys: str, quantiles: tuple = QUANTILES) -> DataFrame:
    """Number of latencies and their quantiles for each of ``keys``, from stored sketches alone."""
    merged = sketches.filter("latencies is not null").groupBy(*keys).agg(
        F.kll_merge_agg_bigint("latencies", LATENCY_ITEMS).alias("latencies")
    )
    return merged.select(
        *keys,
        F.kll_sketch_get_n_bigint("latencies").alias("request_count"),
        *(F.kll_sketch_get_quantile_bigint("latencies", F.lit(q)).alias(f"p{round(q * 100)}_ms") for q in quantiles),
    )


def batch_range_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Latency quantiles by endpoint over the batches of each day and over all batches.

    Returns ``span`` (``day`` or ``all``), ``day`` (the first ten characters of the batch ids, or null),
    ``endpoint``, ``request_count``, ``p50_ms``, ``p95_ms`` and ``p99_ms``.
    """
    stored = spark.read.schema(_LATENCIES).parquet(path).withColumn("day", F.left("batch_id", F.lit(10)))
    days = latency_quantiles(stored, "day", "endpoint").select(F.lit("day").alias("span"), "*")
    whole = latency_quantiles(stored, "endpoint").select(F.lit("all").alias("span"), F.lit(None).cast("string").alias("day"), "*")
    return days.unionByName(whole)


def store_failing_clients(logs: DataFrame, path: str) -> None:
    """Store one sketch of the clients that fail in each week, named by its Monday; a week stored again is replaced."""
    failed = logs.filter(is_error("status_code") & F.col("client_ip").isNotNull())
    failed = with_bound(failed, "time", parse_iso_utc("timestamp")).filter("time is not null")
    day = utc_date("time")
    # 1 January 1970 was a Thursday, the fourth day of its week.
    week = F.date_from_unix_date((F.unix_date(day) - F.pmod(F.unix_date(day) + 3, F.lit(7))).cast("int"))
    sketches = failed.groupBy(week.alias("week_start")).agg(F.theta_sketch_agg("client_ip", CLIENTS_LOG2).alias("clients"))
    write_by(sketches, path, "week_start")


def failing_client_changes(spark: SparkSession, path: str) -> DataFrame:
    """Clients failing in each stored week, and how many keep failing, are new or have recovered since the week before."""
    weeks = spark.read.schema("clients binary, week_start date").parquet(path)
    before = weeks.select(F.date_add("week_start", 7).alias("week_start"), F.col("clients").alias("earlier"))
    both = weeks.join(before, "week_start", "left")
    count, nobody = F.theta_sketch_estimate, F.lit(0).cast("long")
    return both.select(
        "week_start",
        count("clients").alias("failing_clients"),
        F.coalesce(count(F.theta_intersection("clients", "earlier")), nobody).alias("still_failing"),
        F.coalesce(count(F.theta_difference("clients", "earlier")), count("clients")).alias("newly_failing"),
        F.coalesce(count(F.theta_difference("earlier", "clients")), nobody).alias("recovered"),
    )
