"""Multi-step jobs: the report job, the SQL analytics job, the scheduled batch
job, the daily export and the storage round trips.

Jobs that derive several reports from one table compute a single grouped
aggregate with grouping sets, which reads the table once: each input row is
expanded once per grouping, partially aggregated in its task and shuffled as
one row per group and task. The small aggregate is checkpointed to the
session's checkpoint folder, so every report reads it back instead of
rescanning the log, and a lost executor does not force the scan again.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reqlens.functions import is_error, parse_iso_utc, utc_date, utc_hour
from reqlens.operators import reports as R
from reqlens.operators.alerts import health_status, threshold_alerts
from reqlens.schema import REQUEST_LOGS
from reqlens.session import ensure_checkpoint_dir
from reqlens.sources.zones import (
    read_batches,
    read_raw_logs,
    read_summaries,
    write_analytics,
    write_raw_logs,
    write_report,
    write_summaries,
    zone,
)

API_LOGS_VIEW = "api_logs"


def register_logs(logs: DataFrame, name: str = API_LOGS_VIEW) -> DataFrame:
    """Expose the parsed log table to SQL as a temporary view; returns the view's table."""
    logs.createOrReplaceTempView(name)
    return logs.sparkSession.table(name)


def _checkpointed(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _stored_counts(spark: SparkSession, paths: dict) -> DataFrame:
    """One row per report: its name and the rows read back from its Parquet folder."""
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report"), "row_count"
        )
        for name, path in paths.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# --- grouped totals for several reports in one scan ---------------------------------

# Grouping id of each grouping set over (endpoint, status_code, hour, client_ip):
# a bit is set for every column the set does not group by.
BY_ENDPOINT, BY_STATUS, BY_HOUR, BY_CLIENT = 0b0111, 0b1011, 0b1101, 0b1110


def grouped_totals(logs: DataFrame, sets=("endpoint", "status_code", "hour", "client_ip")) -> DataFrame:
    """Request totals per endpoint, per status, per UTC hour and per client, in one scan."""
    keys = ["endpoint", "status_code", "hour", "client_ip"]
    base = logs.select(
        "endpoint", "status_code", utc_hour("timestamp").alias("hour"), "client_ip", "response_time_ms"
    )
    return base.groupingSets([[k] for k in sets], *keys).agg(
        *R.request_totals(), F.grouping_id().alias("gid")
    )


def _part(totals: DataFrame, gid: int) -> DataFrame:
    return totals.filter(F.col("gid") == F.lit(gid))


def merged_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Request totals of separate parts of the log, added up by ``keys``."""
    return totals.groupBy(*keys).agg(
        *(F.sum(c).alias(c) for c in ("n", "errors", "rt_sum", "rt_count")),
        F.max("rt_max").alias("rt_max"),
        F.min("rt_min").alias("rt_min"),
    )


def analytics_reports(logs: DataFrame) -> dict:
    """The six SQL analytics reports from one grouped aggregate."""
    return analytics_reports_of(grouped_totals(logs))


def analytics_reports_of(totals: DataFrame) -> dict:
    """:func:`analytics_reports` from :func:`grouped_totals`, which is checkpointed first."""
    totals = _checkpointed(totals)
    endpoints = _part(totals, BY_ENDPOINT)
    statuses = _part(totals, BY_STATUS).select("status_code", F.col("n").alias("count"))
    overall = statuses.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("n"),
        F.sum(F.when(is_error("status_code"), F.col("count")).otherwise(F.lit(0))).alias("errors"),
    )
    clients = _part(totals, BY_CLIENT).select("client_ip", "n", "errors")
    return {
        "overall_error_rate": R.overall_error_rate_of(overall),
        "endpoint_error_rates": R.endpoint_error_rates_of(endpoints),
        "endpoint_latency": R.endpoint_latency_of(endpoints),
        "status_distribution": R.status_distribution_of(statuses),
        "traffic_by_hour": R.traffic_by_hour_of(_part(totals, BY_HOUR)),
        "top_error_clients": R.top_error_clients_of(R.client_error_counts_of(clients), R.TOP_CLIENTS),
    }


def analytics_export(raw: DataFrame, root: str) -> DataFrame:
    """The SQL analytics job: register ``api_logs``, store six reports under ``analytics/``.

    Returns each report's name and the rows stored, read back from storage.
    """
    logs = register_logs(R.api_logs(raw))
    return _stored_counts(logs.sparkSession, write_analytics(analytics_reports(logs), root))


def log_reports_job(raw: DataFrame, root: str) -> DataFrame:
    """The batch report job: three Parquet reports, each replacing earlier output.

    ``error_rates`` is the endpoint stats report, ``status_codes`` the status
    counts and ``slow_requests`` the slow requests. Returns rows written per report.
    """
    logs = R.parse_timestamps(raw)
    totals = _checkpointed(grouped_totals(logs, sets=("endpoint", "status_code")))
    reports = {
        "error_rates": R.endpoint_stats_of(_part(totals, BY_ENDPOINT)),
        "status_codes": R.status_counts_of(
            _part(totals, BY_STATUS).select("status_code", F.col("n").alias("count"))
        ),
        "slow_requests": R.slow_requests(logs),
    }
    paths = {}
    for name, report in reports.items():
        paths[name] = zone(root, name)
        write_report(report, paths[name])
    return _stored_counts(raw.sparkSession, paths)


# --- the scheduled batch job --------------------------------------------------------


def hourly_batch_job(raw: DataFrame, root: str, **thresholds) -> DataFrame:
    """Land every batch, summarise and store it, then alert on the latest batch.

    A batch is all rows with one ``batch_id``. Each lands as JSON under
    ``raw/`` and its endpoint summary is stored under ``processed/``; both
    replace an earlier copy of the same batch only. The latest batch is the
    greatest stored id; its stored summary rows are read back and alerted on.
    """
    spark = raw.sparkSession
    write_raw_logs(raw, root, compression="gzip")
    summaries = _checkpointed(R.endpoint_batch_summary(raw))
    write_summaries(summaries, root)
    # The latest id is a scalar subquery, so only its batch folder is read back.
    latest = read_batches(spark, root).agg(F.max("batch_id")).scalar()
    return threshold_alerts(read_summaries(spark, root, latest), **thresholds)


def zone_health(spark: SparkSession, root: str, **thresholds) -> DataFrame:
    """The health verdict of the latest batch stored under ``root``.

    The stored batch ids are the listing, so a batch recorded with no summary
    rows is still the latest; an empty processed zone gives ``no_data``.
    """
    return health_status(read_summaries(spark, root), read_batches(spark, root), **thresholds)


def raw_json_roundtrip(raw: DataFrame, root: str) -> DataFrame:
    """Land records as JSON partitioned by batch id and read the raw zone back."""
    write_raw_logs(raw, root, compression="gzip")
    return read_raw_logs(raw.sparkSession, root)


def summary_roundtrip(summaries: DataFrame, root: str) -> DataFrame:
    """Store summaries by batch (recording their ids) and read the processed zone back."""
    write_summaries(summaries, root)
    return read_summaries(summaries.sparkSession, root)


def parquet_report_roundtrip(raw: DataFrame, uri: str, single_file: bool = False) -> DataFrame:
    """Overwrite the endpoint stats report at a filesystem URI and read it back."""
    write_report(R.endpoint_stats(raw), uri, single_file=single_file)
    return raw.sparkSession.read.parquet(uri)


def write_by(df: DataFrame, path: str, by: str) -> None:
    """Write Parquet partitioned by ``by``, replacing only the partitions written; heavy ones are split over tasks."""
    writer = df.hint("rebalance", by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(by).parquet(path)


DAILY_SUMMARY = T.StructType(
    [
        T.StructField("endpoint", T.StringType()),
        T.StructField("total_requests", T.LongType()),
        T.StructField("error_count", T.LongType()),
        T.StructField("error_rate", T.DoubleType()),
        T.StructField("avg_response_time_ms", T.DoubleType()),
        T.StructField("day", T.DateType()),
    ]
)


def daily_summary_export(raw: DataFrame, path: str) -> DataFrame:
    """Per UTC day and endpoint summary, written partitioned by day.

    Dynamic partition overwrite replaces exactly the days written. Returns the
    stored table read back.
    """
    daily = R.daily_endpoint_summary(R.parse_timestamps(raw))
    write_by(daily, path, "day")
    stored = raw.sparkSession.read.schema(DAILY_SUMMARY).parquet(path)
    return stored.select("day", "endpoint", "total_requests", "error_count", "error_rate", "avg_response_time_ms")


CURATED = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        *(f for f in REQUEST_LOGS.fields if f.name not in ("batch_id", "timestamp")),
    ]
)


def _without_copies(df: DataFrame) -> DataFrame:
    """Rows equal in all columns once each.

    They are dealt out by their columns first, so a task holds one shuffle partition's
    rows in memory and never all rows of a large file.
    """
    return df.repartition(*df.columns).dropDuplicates()


def curated_requests_job(raw: DataFrame, root: str) -> DataFrame:
    """The cleaned request table that reports should read, stored by UTC day under ``curated/``.

    Rows equal in all columns are copies of a retried landing and count once.
    Endpoints lose their query string; endpoint, method and client address lose
    outer spaces, and methods are in upper case. Records without a readable time
    go to ``quarantine/`` by batch, as stored. A rerun replaces the days and
    batches that it holds, so ``raw`` should hold them whole. Returns the stored table.
    """
    stored = raw.select(*REQUEST_LOGS.fieldNames())
    time = parse_iso_utc("timestamp")
    write_by(_without_copies(stored.filter(time.isNull())), zone(root, "quarantine"), "batch_id")
    letters = "abcdefghijklmnopqrstuvwxyz"
    curated = _without_copies(stored.filter(time.isNotNull())).withColumns(
        {
            "timestamp": time,
            "endpoint": F.trim(F.substring_index("endpoint", "?", 1)),
            "method": F.translate(F.trim("method"), letters, letters.upper()),
            "client_ip": F.trim("client_ip"),
        }
    )
    write_by(curated.withColumn("day", utc_date("timestamp")), zone(root, "curated"), "day")
    return raw.sparkSession.read.schema(CURATED).parquet(zone(root, "curated")).select(*CURATED.fieldNames())
