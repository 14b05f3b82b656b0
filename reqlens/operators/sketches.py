"""Approximate reports for very large logs, built on Spark's mergeable sketches.

* Latency quantiles per endpoint use ``percentile_approx`` (a Greenwald-Khanna
  summary per group, merged across tasks); rank error is at most n / accuracy.
* The failing-clients top-k uses ``approx_top_k`` (a frequent-items sketch of
  bounded size per task) to pick a bounded candidate set, then counts the
  candidates exactly. The shuffle carries sketches and at most
  ``candidates + spares + 1`` groups, not one row per distinct client.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqlens.functions import is_error

QUANTILES = (0.50, 0.95, 0.99)
# Rank accuracy of the latency quantiles: rank error at most n / 1000.
QUANTILE_ACCURACY = 1000
# Candidates taken from the sketch and the sketch's tracked items.
TOP_K_CANDIDATES = 100
TOP_K_TRACKED = 10000
# Hash buckets of failing clients that each give one more candidate.
SPARE_CANDIDATES = 1000


def endpoint_latency_quantiles(
    logs: DataFrame, quantiles: tuple = QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per endpoint with latencies: the count and approximate p50, p95 and p99 latency."""
    rt = F.col("response_time_ms")
    per_endpoint = logs.groupBy("endpoint").agg(
        F.count(rt).alias("n_requests"),
        F.percentile_approx(rt, list(quantiles), accuracy).alias("q"),
    )
    return per_endpoint.filter(F.col("n_requests") > 0).select(
        "endpoint",
        "n_requests",
        *[F.col("q")[i].cast("long").alias(f"p{round(q * 100)}_ms") for i, q in enumerate(quantiles)],
    )


def approx_top_error_clients(
    logs: DataFrame,
    k: int = 10,
    candidates: int = TOP_K_CANDIDATES,
    tracked: int = TOP_K_TRACKED,
    spares: int = SPARE_CANDIDATES,
) -> DataFrame:
    """About the ``k`` clients with most errors, with counts exact for the returned clients.

    Phase one feeds the client of every error row into ``approx_top_k`` and
    keeps its ``candidates`` heaviest items. Phase two counts requests and
    errors exactly for those candidates only: the candidate list (at most
    ``candidates + spares + 1`` rows, the null client always among them) is broadcast
    and semi-joined to the log, so the aggregate has at most that many groups. The ``k`` candidates with most exact errors are returned.

    With ``tracked`` items the sketch's count error is a small fraction of the
    errors (about 3.5 / tracked), so any client left out has at most that many
    more errors than the ``k``-th returned one.

    When very many clients have nearly equal counts the sketch may keep few
    items. The smallest failing client of each of ``spares`` hash buckets is
    therefore always a candidate too, so that ``k`` failing clients are found
    unless fewer exist or, improbably, they share buckets.
    """
    sketch = logs.filter(is_error("status_code")).agg(
        F.expr(f"approx_top_k(client_ip, {int(candidates)}, {int(tracked)})").alias("top")
    )
    picked = sketch.select(F.explode("top").alias("c")).select(F.col("c.item").alias("client_ip"))
    spare = (
        logs.filter(is_error("status_code"))
        .groupBy(F.pmod(F.xxhash64("client_ip"), F.lit(spares)))
        .agg(F.min("client_ip").alias("client_ip"))
        .select("client_ip")
    )
    picked = picked.unionByName(spare).unionByName(sketch.select(F.lit(None).cast("string").alias("client_ip")))
    keyed = picked.select(F.coalesce("client_ip", F.lit("")).alias("_ck"), F.col("client_ip").isNull().alias("_cn"))
    rows = logs.select(
        "client_ip",
        "status_code",
        F.coalesce("client_ip", F.lit("")).alias("_ck"),
        F.col("client_ip").isNull().alias("_cn"),
    )
    # The candidate list holds at most ``candidates + spares + 1`` rows, so broadcasting it is bounded.
    matched = rows.join(F.broadcast(keyed.distinct()), ["_ck", "_cn"], "left_semi")
    exact = matched.groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(is_error("status_code")).alias("error_count"),
    )
    failing = exact.filter(F.col("error_count") > 0)
    return failing.orderBy(F.desc("error_count"), F.asc_nulls_first("client_ip")).limit(k)
