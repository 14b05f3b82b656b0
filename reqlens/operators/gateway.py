"""Reports on the gateway's own request log: bytes sent, client types and password guessing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqlens.functions import error_flag
from reqlens.functions.rounding import ratio_half_up

SLOW_MS = 500
SIGN_IN = "/api/v1/auth/login"
MIN_FAILURES = 20


def bytes_served(requests: DataFrame) -> DataFrame:
    """Requests and bytes per UTC day and endpoint, with the endpoint's share of its day's bytes in percent.

    The days' totals are sums over one row per day and endpoint. The share is
    null on days without any bytes.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("timestamp") / 86_400).cast("int"))
    sums = requests.groupBy(day.alias("day"), "endpoint").agg(
        F.count("*").alias("total_requests"), F.coalesce(F.sum("response_bytes"), F.lit(0)).alias("total_bytes")
    )
    of_day = F.sum("total_bytes").over(Window.partitionBy("day"))
    return sums.withColumn("of_day", of_day).select(
        "day", "endpoint", "total_requests", "total_bytes", ratio_half_up("total_bytes", "of_day", 100).alias("percentage")
    )


def client_type(user_agent: str = "user_agent") -> Column:
    """``unknown``, ``bot``, ``browser`` or ``program``, by the text that the client sent about itself."""
    agent = F.lower(F.trim(user_agent))
    return (
        F.when(agent.isNull() | agent.isin("", "-"), "unknown")
        .when(agent.rlike("bot|crawler|spider"), "bot")
        .when(agent.startswith("mozilla/"), "browser")
        .otherwise("program")
    )


def client_type_reports(requests: DataFrame) -> dict[str, DataFrame]:
    """Error rates, status codes and slow requests, each split by client type."""
    typed = requests.withColumn("client_type", client_type())
    return {
        "error_rates": typed.groupBy("client_type", "endpoint").agg(
            F.count("*").alias("total_requests"),
            F.sum(error_flag("status_code")).cast("long").alias("error_count"),
            F.avg("response_time_ms").alias("avg_response_time_ms"),
        ),
        "status_codes": typed.groupBy("client_type", "status_code").agg(F.count("*").alias("request_count")),
        "slow_requests": typed.filter(F.col("response_time_ms") > SLOW_MS).select(
            "client_type", "timestamp", "endpoint", "method", "status_code", "response_time_ms"
        ),
    }


def _joined_runs(runs: DataFrame, *keys: str) -> DataFrame:
    """Runs of failures joined where the next begins at most a minute after the last ended."""
    in_time = Window.partitionBy(*keys).orderBy("first_failure", "last_failure")
    before = F.lag("last_failure").over(in_time)
    begins = F.coalesce(F.col("first_failure") > before + F.expr("INTERVAL 60 SECONDS"), F.lit(True)).cast("int")
    return (
        runs.withColumn("begins", begins)
        .withColumn("run", F.sum("begins").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "run")
        .agg(F.min("first_failure").alias("first_failure"), F.max("last_failure").alias("last_failure"), F.sum("failures").alias("failures"))
        .drop("run")
    )


def password_guessing(requests: DataFrame) -> DataFrame:
    """Clients that fail to sign in at least 20 times, each within a minute of the failure before.

    ``got_in`` tells whether a sign-in succeeded from the first failure to a
    minute after the last. Failures are joined within each hour first, which leaves
    at most 60 runs an hour for the busiest client. Of its successes, the first and last
    of every minute are enough, as the time searched is at least a minute long.
    """
    sign_ins = requests.filter((F.col("endpoint") == SIGN_IN) & F.col("client_ip").isNotNull())
    at, seconds = F.col("timestamp"), F.unix_seconds("timestamp")
    failed = sign_ins.filter(F.col("status_code").isin(401, 403)).select(
        "client_ip", F.floor(seconds / 3600).alias("hour"), at.alias("first_failure"), at.alias("last_failure"), F.lit(1).alias("failures")
    )
    attacks = _joined_runs(_joined_runs(failed, "client_ip", "hour"), "client_ip").filter(F.col("failures") >= MIN_FAILURES)
    successes = (
        sign_ins.filter(F.col("status_code").between(200, 299))
        .groupBy("client_ip", F.floor(seconds / 60).alias("minute"))
        .agg(F.array(F.min(at), F.max(at)).alias("ends"))
        .select("client_ip", F.explode("ends").alias("success"))
    )
    both = attacks.withColumn("at", F.col("first_failure")).unionByName(
        successes.withColumn("at", F.col("success")), allowMissingColumns=True
    )
    backwards = Window.partitionBy("client_ip").orderBy(F.col("at").desc(), F.col("success").desc_nulls_last())
    following = F.last("success", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0))
    got_in = F.coalesce(F.col("following") <= F.col("last_failure") + F.expr("INTERVAL 60 SECONDS"), F.lit(False))
    return (
        both.withColumn("following", following)
        .filter("failures is not null")
        .select("client_ip", "first_failure", "last_failure", F.col("failures").alias("failure_count"), got_in.alias("got_in"))
    )
