"""Every query of the library as a function of ``(spark, root)``.

``root`` is a folder holding the log tables as Parquet
(``request_logs``, ``log_messages``, ``raw_log_files``, ``endpoint_summaries``
and ``summary_listing``). Each function reads what it needs from there and
returns a DataFrame. Jobs that write take a new run folder under the
session's checkpoint folder (``spark.checkpoint.dir``) for their zones,
reports and stream checkpoints.
"""

from pyspark.sql import DataFrame, SparkSession

from reqlens.operators import alerts as A
from reqlens.operators import breakdowns as B
from reqlens.operators import gateway
from reqlens.operators import messages as M
from reqlens.operators import rawfiles as RF
from reqlens.operators import reports as R
from reqlens.operators import sketches as S
from reqlens.operators import latency_shifts as shifts
from reqlens.operators import url_parts
from reqlens.operators.known_alerts import alert_at_request as known_alerts
from reqlens.plans import jobs as J
from reqlens.plans import sketch_store
from reqlens.session import new_run_dir
from reqlens.sources import tables as T
from reqlens.sources.topic import publish_logs, read_topic
from reqlens.sources.zones import zone
from reqlens.streaming import alert_path, clients
from reqlens.streaming import jobs as SJ
from reqlens.sources.zones import write_raw_logs, write_report
from reqlens.streaming.sources import gateway_stream, message_stream, raw_file_version_stream, raw_zone_changes


def _logs(spark: SparkSession, root: str) -> DataFrame:
    return R.api_logs(T.read_table(spark, root, "request_logs"))


def _stream_location(spark: SparkSession, root: str, name: str):
    """Where a file stream finds a table: (folder, file-name filter or None).

    A table stored as one Parquet file is streamed from the folder with a
    filter on its file name; a table stored as a directory is streamed from
    the directory itself.
    """
    files = T.read_table(spark, root, name).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return root, f"{name}.parquet"
    return T.table_path(root, name), None


def _messages_stream(spark: SparkSession, root: str) -> DataFrame:
    path, file_name = _stream_location(spark, root, "log_messages")
    return message_stream(spark, path=path, file_name=file_name)


def _files_stream(spark: SparkSession, root: str) -> DataFrame:
    path, file_name = _stream_location(spark, root, "raw_log_files")
    return raw_file_version_stream(spark, path, file_name=file_name)


def _gateway_stream(spark: SparkSession, root: str) -> DataFrame:
    path, file_name = _stream_location(spark, root, "gateway_requests")
    return gateway_stream(spark, path, file_name=file_name)


# --- request-log reports ------------------------------------------------------------


def parse_timestamps_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Request records with the time parsed as UTC; null where it cannot be read."""
    return R.parse_timestamps(T.read_table(spark, root, "request_logs"))


def parse_timestamps_strict(spark: SparkSession, root: str) -> DataFrame:
    """Request records with the time parsed as UTC; any unreadable time fails the query."""
    return R.parse_timestamps(T.request_logs(spark, root), strict=True)


def api_logs_view(spark: SparkSession, root: str) -> DataFrame:
    """The parsed request table, registered as the SQL view ``api_logs``."""
    J.register_logs(_logs(spark, root))
    return spark.sql(f"SELECT * FROM {J.API_LOGS_VIEW}")


def flag_errors(spark: SparkSession, root: str) -> DataFrame:
    """The parsed request table with ``is_error``."""
    return R.flag_errors(_logs(spark, root))


def slow_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests slower than 500 ms."""
    return R.slow_requests(_logs(spark, root))


def invalid_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Request records without a readable time, as stored."""
    return R.invalid_timestamps(T.read_table(spark, root, "request_logs"))


def overall_error_rate(spark: SparkSession, root: str) -> DataFrame:
    """Requests, errors and error percentage over all requests."""
    return R.overall_error_rate(T.request_logs(spark, root))


def endpoint_error_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per endpoint requests, errors, error percentage and mean latency, worst first."""
    return R.endpoint_error_rates(T.request_logs(spark, root))


def endpoint_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per endpoint requests, errors and unrounded mean latency."""
    return R.endpoint_stats(T.request_logs(spark, root))


def endpoint_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per endpoint mean, max and min latency, slowest first."""
    return R.endpoint_latency(T.request_logs(spark, root))


def endpoint_batch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per batch and endpoint summary, rounded as the stored summaries are."""
    return R.endpoint_batch_summary(T.request_logs(spark, root))


def status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests per status code."""
    return R.status_counts(T.request_logs(spark, root))


def status_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Requests and share per status code."""
    return R.status_distribution(T.request_logs(spark, root))


def traffic_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Requests and mean latency per UTC hour of day."""
    return R.traffic_by_hour(_logs(spark, root))


def top_error_clients(spark: SparkSession, root: str) -> DataFrame:
    """The ten clients with most errors."""
    return R.top_error_clients(T.request_logs(spark, root))


def client_error_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every client with an error, with requests and errors."""
    return R.client_error_counts(T.request_logs(spark, root))


def approx_top_error_clients(spark: SparkSession, root: str) -> DataFrame:
    """About the ten clients with most errors, from a frequent-items sketch."""
    return S.approx_top_error_clients(T.request_logs(spark, root))


def endpoint_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p95 and p99 latency per endpoint."""
    return S.endpoint_latency_quantiles(T.request_logs(spark, root))


def batch_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Landing check per batch: rows, unreadable times, time range."""
    return R.batch_row_counts(T.read_table(spark, root, "request_logs"))


def hourly_endpoint_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Hourly endpoint summary over the whole request table, every hour window."""
    return R.hourly_endpoint_summary(_logs(spark, root))


def late_rows_dropped(spark: SparkSession, root: str) -> DataFrame:
    """Rows an hourly event-time summary with a 10-minute watermark drops as late."""
    return R.late_rows(T.read_table(spark, root, "request_logs"))


def method_error_rates(spark: SparkSession, root: str) -> DataFrame:
    """Error rates per HTTP method, to see whether writes fail more than reads."""
    return B.method_error_rates(T.read_table(spark, root, "request_logs"))


def status_class_trend(spark: SparkSession, root: str) -> DataFrame:
    """Requests per hour and status class, to tell client from server failures."""
    return B.status_class_trend(T.read_table(spark, root, "request_logs"))


def client_latency_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Clients more than twice as slow on an endpoint as its mean."""
    return B.client_latency_outliers(T.read_table(spark, root, "request_logs"))


def endpoint_week_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Each endpoint's day beside its own preceding week."""
    return B.endpoint_week_baseline(T.read_table(spark, root, "request_logs"))


def endpoint_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive hours in which an alert rule fires for an endpoint."""
    return B.endpoint_incidents(hourly_endpoint_backfill(spark, root))


# --- stored summaries and alerts ----------------------------------------------------


def _stored(spark: SparkSession, root: str):
    return T.endpoint_summaries(spark, root), T.summary_listing(spark, root)


def latest_batch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stored summary rows of the latest listed batch."""
    return A.latest_batch_summary(*_stored(spark, root))


def endpoint_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Both alerts for the latest listed batch."""
    return A.endpoint_alerts(*_stored(spark, root))


def high_error_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Error-rate alerts for the latest listed batch."""
    return A.high_error_alerts(*_stored(spark, root))


def slow_endpoint_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Mean-latency alerts for the latest listed batch."""
    return A.slow_endpoint_alerts(*_stored(spark, root))


def health_status(spark: SparkSession, root: str) -> DataFrame:
    """One verdict on the latest listed batch."""
    return A.health_status(*_stored(spark, root))


def alert_history(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for every stored batch."""
    return A.alert_history(T.endpoint_summaries(spark, root))


def batch_health_history(spark: SparkSession, root: str) -> DataFrame:
    """A verdict per listed batch."""
    return A.batch_health_history(*_stored(spark, root))


def empty_batches(spark: SparkSession, root: str) -> DataFrame:
    """Listed batches stored with no summary rows."""
    return A.empty_batches(*_stored(spark, root))


def summary_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Stored summaries rolled up per endpoint over all batches."""
    return A.summary_rollup(T.endpoint_summaries(spark, root))


# --- raw zone files -----------------------------------------------------------------


def current_raw_versions(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every raw batch file."""
    return RF.current_raw_versions(T.raw_log_files(spark, root))


def read_raw_files(spark: SparkSession, root: str) -> DataFrame:
    """Records of the current raw batch files."""
    return RF.read_raw_files(T.read_table(spark, root, "raw_log_files"))


def raw_file_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Current raw batch files that cannot be read."""
    return RF.raw_file_quarantine(T.read_table(spark, root, "raw_log_files"))


def raw_files_batch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per batch and endpoint summary of the current raw batch files."""
    return R.endpoint_batch_summary(RF.read_raw_files(T.read_table(spark, root, "raw_log_files")))


# --- messages -----------------------------------------------------------------------


def encode_messages(spark: SparkSession, root: str) -> DataFrame:
    """One JSON message value per request record."""
    return M.encode_messages(T.read_table(spark, root, "request_logs"))


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Decodable topic messages as records with partition and offset."""
    return M.decode_messages(T.read_table(spark, root, "log_messages"))


def undecodable_messages(spark: SparkSession, root: str) -> DataFrame:
    """Topic messages that are not one JSON object."""
    return M.undecodable_messages(T.read_table(spark, root, "log_messages"))


def message_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Request records encoded as messages and decoded again."""
    return M.message_roundtrip(T.read_table(spark, root, "request_logs"))


def log_publish_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish every request record to a topic folder and read back what was stored."""
    topic_dir = zone(new_run_dir(spark, "log_publish_job"), "topic")
    publish_logs(T.read_table(spark, root, "request_logs"), path=topic_dir)
    return read_topic(spark, path=topic_dir).select("key", "value", "topic")


# --- storage jobs -------------------------------------------------------------------


def raw_json_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Land every request record as JSON by batch and read the raw zone back."""
    return J.raw_json_roundtrip(T.request_logs(spark, root), new_run_dir(spark, "raw_json_roundtrip"))


def summary_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Store the endpoint summaries as JSON by batch and read them back."""
    return J.summary_roundtrip(
        T.endpoint_summaries(spark, root), new_run_dir(spark, "summary_roundtrip")
    )


def parquet_report_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the endpoint stats report as Parquet to a file URI and read it back."""
    run = new_run_dir(spark, "parquet_report_roundtrip")
    uri = run if "://" in run or run.startswith("file:") else f"file://{run}"
    return J.parquet_report_roundtrip(T.request_logs(spark, root), f"{uri}/error_rates")


def log_reports_job(spark: SparkSession, root: str) -> DataFrame:
    """The batch report job over the request table."""
    return J.log_reports_job(T.request_logs(spark, root), new_run_dir(spark, "log_reports_job"))


def analytics_export(spark: SparkSession, root: str) -> DataFrame:
    """The SQL analytics job over the request table."""
    return J.analytics_export(
        T.read_table(spark, root, "request_logs"), new_run_dir(spark, "analytics_export")
    )


def hourly_batch_job(spark: SparkSession, root: str) -> DataFrame:
    """The scheduled job over every batch of the request table."""
    return J.hourly_batch_job(T.request_logs(spark, root), new_run_dir(spark, "hourly_batch_job"))


def daily_summary_export(spark: SparkSession, root: str) -> DataFrame:
    """Per day and endpoint summary, stored partitioned by day."""
    run = new_run_dir(spark, "daily_summary_export")
    return J.daily_summary_export(T.read_table(spark, root, "request_logs"), zone(run, "daily"))


def curated_requests_job(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned request table, copies removed, stored by day."""
    run = new_run_dir(spark, "curated_requests_job")
    return J.curated_requests_job(T.read_table(spark, root, "request_logs"), run)


# --- streaming ----------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, job: str):
    run = new_run_dir(spark, job)
    return run, zone(run, "out"), zone(run, "checkpoint")


def topic_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the topic into the raw zone, undecodable messages quarantined."""
    run, _, checkpoint = _stream_dirs(spark, "topic_ingest_job")
    return SJ.topic_ingest(_messages_stream(spark, root), run, checkpoint)


def hourly_stream_summary(spark: SparkSession, root: str) -> DataFrame:
    """Closed hourly endpoint windows over the topic, 10-minute watermark."""
    _, out, checkpoint = _stream_dirs(spark, "hourly_stream_summary")
    return SJ.hourly_stream_summary(_messages_stream(spark, root), out, checkpoint)


def hourly_window_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts over the closed hourly windows of the topic."""
    _, out, checkpoint = _stream_dirs(spark, "hourly_window_alerts")
    return SJ.hourly_window_alerts(_messages_stream(spark, root), out, checkpoint)


def streaming_endpoint_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running per-endpoint totals over the topic."""
    _, out, checkpoint = _stream_dirs(spark, "streaming_endpoint_totals")
    return SJ.streaming_endpoint_totals(_messages_stream(spark, root), out, checkpoint)


def slow_requests_stream(spark: SparkSession, root: str) -> DataFrame:
    """Slow requests taken from the topic as they arrive."""
    _, out, checkpoint = _stream_dirs(spark, "slow_requests_stream")
    return SJ.slow_requests_stream(_messages_stream(spark, root), out, checkpoint)


def stream_raw_files(spark: SparkSession, root: str) -> DataFrame:
    """Records of every raw batch file version as it lands."""
    _, out, checkpoint = _stream_dirs(spark, "stream_raw_files")
    return SJ.stream_raw_files(_files_stream(spark, root), out, checkpoint)


def incremental_batch_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Summaries of new raw batch files and alerts over all stored summaries."""
    run, _, checkpoint = _stream_dirs(spark, "incremental_batch_alerts")
    return SJ.incremental_batch_alerts(_files_stream(spark, root), run, checkpoint)


def incremental_raw_zone_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Land every request batch in a raw zone, summarise it incrementally, alert over the store."""
    run, _, checkpoint = _stream_dirs(spark, "incremental_raw_zone_alerts")
    write_raw_logs(T.request_logs(spark, root), run, compression="gzip")
    return SJ.run_incremental(raw_zone_changes(spark, run), run, checkpoint)


def topic_to_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole path from the topic to alerts and analytics reports, with one ledger row per hourly batch."""
    run, _, checkpoint = _stream_dirs(spark, "topic_to_alerts_job")
    return alert_path.topic_to_alerts(_messages_stream(spark, root), run, checkpoint)


def unique_messages_stream(spark: SparkSession, root: str) -> DataFrame:
    """Decoded messages of the topic without the copies that a retrying producer sends."""
    run, _, checkpoint = _stream_dirs(spark, "unique_messages_stream")
    return clients.unique_messages(_messages_stream(spark, root), run, checkpoint)


def repaired_failures(spark: SparkSession, root: str) -> DataFrame:
    """Failed requests that the client's own retry repaired within five minutes."""
    run, _, checkpoint = _stream_dirs(spark, "repaired_failures")
    return clients.repaired_failures(_gateway_stream(spark, root), run, checkpoint)


def client_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits of each client, with their requests and errors."""
    run, _, checkpoint = _stream_dirs(spark, "client_sessions")
    return clients.client_sessions(_gateway_stream(spark, root), run, checkpoint)


# --- stored sketches and known alerts -----------------------------------------------


def batch_range_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Latency quantiles over the batches of each day and over all, from sketches stored by batch."""
    path = zone(new_run_dir(spark, "batch_range_latency_quantiles"), "latencies")
    sketch_store.store_latencies(T.request_logs(spark, root), path)
    return sketch_store.batch_range_quantiles(spark, path)


def failing_client_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per week, how many clients keep failing, newly fail or have recovered."""
    path = zone(new_run_dir(spark, "failing_client_changes"), "clients")
    sketch_store.store_failing_clients(T.request_logs(spark, root), path)
    return sketch_store.failing_client_changes(spark, path)


def alert_at_request(spark: SparkSession, root: str) -> DataFrame:
    """Every request beside the alerts known for its endpoint when it arrived."""
    return known_alerts(T.request_logs(spark, root))


def latency_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Lasting rises and falls of each endpoint's latency."""
    return shifts.latency_shifts(T.read_table(spark, root, "gateway_requests"))


def failing_url_parts(spark: SparkSession, root: str) -> DataFrame:
    """The parts of the URL tree where errors gather."""
    return url_parts.failing_url_parts(T.read_table(spark, root, "gateway_requests"))


def bytes_served(spark: SparkSession, root: str) -> DataFrame:
    """Bytes sent per UTC day and endpoint, with each endpoint's share of its day."""
    return gateway.bytes_served(T.read_table(spark, root, "gateway_requests"))


def client_type_reports_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the batch reports split by client type; returns the stored error rates."""
    run = new_run_dir(spark, "client_type_reports_job")
    for name, report in gateway.client_type_reports(T.read_table(spark, root, "gateway_requests")).items():
        write_report(report, zone(run, name))
    return spark.read.parquet(zone(run, "error_rates"))


def password_guessing(spark: SparkSession, root: str) -> DataFrame:
    """Clients that fail to sign in many times in quick succession, and whether they got in."""
    return gateway.password_guessing(T.read_table(spark, root, "gateway_requests"))
