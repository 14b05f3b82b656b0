"""Structured Streaming jobs over the request topic and the raw zone.

Each job takes a streaming DataFrame and the folders it owns (output and
checkpoint), runs with ``trigger(availableNow=True)`` by default (all data
available now, in as many micro-batches as the source allows, then stop) and
returns a batch DataFrame over what it stored. Run it again with the same
folders and it continues where it stopped: the checkpoint holds the source
positions, the state and the sink's commit log, so nothing is lost or taken
twice.

Sinks are exactly-once in effect: the file sink commits each micro-batch
through its metadata log, and every ``foreachBatch`` writer overwrites only
the partitions it derives from its input (named after the micro-batch or
after the batch ids it summarises), so a replayed micro-batch rewrites the
same files instead of adding to them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from reqlens.functions import batch_name, is_error, parse_iso_utc
from reqlens.operators.alerts import threshold_alerts
from reqlens.operators.binding import with_bound
from reqlens.operators.messages import decode_messages, parse_messages, split_messages
from reqlens.operators.rawfiles import batch_files, current_raw_versions, file_records, with_file_records
from reqlens.operators.reports import endpoint_batch_summary, stored_summary_columns
from reqlens.schema import LOG_FIELDS, RAW_LOG, SUMMARY
from reqlens.sources.zones import read_raw_logs, read_summaries, write_partitioned_json, write_summaries, zone


def run_stream(writer, checkpoint: str, available_now: bool = True, processing_time: str | None = None):
    """Start a stream; with ``available_now`` it takes all data there is and ends before this returns."""
    writer = writer.option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now and not processing_time:
        query.awaitTermination()
    return query


def _overwrite_partition(df: DataFrame, path: str, *by: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def stored_or_empty(spark, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Files under ``path``; no rows when nothing was stored there yet."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def _read_sink(spark, out: str, schema: T.StructType) -> DataFrame:
    """Rows committed by a file sink; empty with the stream's schema before any commit."""
    return stored_or_empty(spark, out, schema)


# --- topic to raw zone --------------------------------------------------------------

LANDED = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())]
    + RAW_LOG.fields
    + [T.StructField("batch_id", T.StringType())]
)
QUARANTINE = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("batch_id", T.StringType()),
    ]
)


def landing_batch_name(messages: DataFrame, epoch_id: int) -> str | None:
    """Name of a micro-batch's landed batch: its latest broker minute and its number.

    Replaying a micro-batch gives the same messages and number, hence the same
    name; two micro-batches never share one. None for an empty micro-batch.
    """
    row = messages.agg(batch_name(F.max("timestamp")).alias("minute")).first()
    if row is None or row.minute is None:
        return None
    return f"{row.minute}-{epoch_id:09d}"


def topic_ingest(stream: DataFrame, root: str, checkpoint: str, **trigger) -> DataFrame:
    """Land decoded topic messages under ``raw/`` and quarantine the rest.

    Every micro-batch is split once into decoded records and undecodable
    messages; records land as JSON Lines under ``raw/batch_id=<name>`` with
    their partition and offset, the rest as Parquet under ``quarantine/``.
    Returns the landed records: partition, offset and the seven fields.
    """

    def land(batch: DataFrame, epoch_id: int) -> None:
        batch = parse_messages(batch).persist()
        try:
            name = landing_batch_name(batch, epoch_id)
            if name is None:
                return
            good, bad = split_messages(batch)
            write_partitioned_json(good.withColumn("batch_id", F.lit(name)), zone(root, "raw"), rebalance=False)
            _overwrite_partition(
                bad.withColumn("batch_id", F.lit(name)), zone(root, "quarantine"), "batch_id"
            )
        finally:
            batch.unpersist()

    run_stream(stream.writeStream.foreachBatch(land), checkpoint, **trigger)
    return landed_records(stream.sparkSession, root)


def landed_records(spark, root: str) -> DataFrame:
    """Records the topic ingest has landed: partition, offset and the seven fields."""
    landed = stored_or_empty(spark, zone(root, "raw"), LANDED, "json")
    return landed.select("partition", "offset", *LOG_FIELDS)


def quarantined_messages(spark, root: str) -> DataFrame:
    """Messages the topic ingest could not decode: partition, offset and value."""
    return stored_or_empty(spark, zone(root, "quarantine"), QUARANTINE).select(
        "partition", "offset", "value"
    )


# --- event-time hourly summary ------------------------------------------------------


def hourly_stream_summary(
    stream: DataFrame, out: str, checkpoint: str, watermark: str = "10 minutes", **trigger
) -> DataFrame:
    """Hourly endpoint summaries on event time, appended once their hour has closed.

    Records are decoded, times parsed and rows without a time dropped. An hour
    window is emitted when the watermark (latest time seen minus the delay)
    passes its end; a row for a window already closed is late and dropped.
    State holds only the open windows.
    """
    decoded = with_bound(decode_messages(stream), "event_time", parse_iso_utc("timestamp"))
    timed = decoded.filter(F.col("event_time").isNotNull()).withWatermark("event_time", watermark)
    rt = F.col("response_time_ms")
    windows = timed.groupBy(F.window("event_time", "1 hour"), "endpoint").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_error("status_code")).alias("errors"),
        F.sum(rt).alias("rt_sum"),
        F.count(rt).alias("rt_count"),
    )
    rows = windows.select(
        F.col("window.start").alias("window_start"), "endpoint", *stored_summary_columns()
    )
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", out)
    run_stream(writer, checkpoint, **trigger)
    return _read_sink(stream.sparkSession, out, rows.schema)


def hourly_window_alerts(
    stream: DataFrame, out: str, checkpoint: str, watermark: str = "10 minutes", **thresholds
) -> DataFrame:
    """Threshold alerts over the closed hourly windows of :func:`hourly_stream_summary`."""
    windows = hourly_stream_summary(stream, out, checkpoint, watermark)
    return threshold_alerts(windows, key="window_start", **thresholds)


# --- running totals and the slow-request feed ---------------------------------------

_TOTALS = T.StructType(
    [
        T.StructField("endpoint", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("errors", T.LongType()),
        T.StructField("rt_sum", T.LongType()),
        T.StructField("rt_count", T.LongType()),
        T.StructField("epoch", T.LongType()),
    ]
)


def streaming_endpoint_totals(stream: DataFrame, out: str, checkpoint: str, **trigger) -> DataFrame:
    """Running per-endpoint totals over the topic, updated as messages arrive.

    Each micro-batch stores the totals of its own messages, one row for each
    endpoint it saw, under ``epoch=<micro-batch>``; readers add them up. A
    replayed micro-batch rewrites its own folder, so nothing counts twice.
    """
    rt = F.col("response_time_ms")

    def store(batch: DataFrame, epoch_id: int) -> None:
        totals = batch.groupBy("endpoint").agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(is_error("status_code")).alias("errors"),
            F.sum(rt).alias("rt_sum"),
            F.count(rt).alias("rt_count"),
        )
        _overwrite_partition(totals.withColumn("epoch", F.lit(epoch_id).cast("long")), zone(out, "totals"), "epoch")

    run_stream(decode_messages(stream).writeStream.foreachBatch(store), checkpoint, **trigger)
    return current_endpoint_totals(stream.sparkSession, out)


def current_endpoint_totals(spark, out: str) -> DataFrame:
    """Totals per endpoint over all stored micro-batches, as the endpoint stats report."""
    stored = stored_or_empty(spark, zone(out, "totals"), _TOTALS)
    totals = stored.groupBy("endpoint").agg(*(F.sum(c).alias(c) for c in ("n", "errors", "rt_sum", "rt_count")))
    return totals.select(
        "endpoint",
        F.col("n").alias("total_requests"),
        F.col("errors").alias("error_count"),
        F.when(F.col("rt_count") > 0, F.col("rt_sum") / F.col("rt_count"))
        .cast("double")
        .alias("avg_response_time_ms"),
    )


def slow_requests_stream(
    stream: DataFrame, out: str, checkpoint: str, threshold_ms: int = 500, **trigger
) -> DataFrame:
    """Every decoded message slower than ``threshold_ms``, appended once."""
    slow = decode_messages(stream).filter(F.col("response_time_ms") > F.lit(threshold_ms))
    rows = slow.select(
        "partition",
        "offset",
        parse_iso_utc("timestamp").alias("timestamp"),
        "endpoint",
        "method",
        "status_code",
        "response_time_ms",
    )
    run_stream(rows.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint, **trigger)
    return _read_sink(stream.sparkSession, out, rows.schema)


# --- raw zone -----------------------------------------------------------------------


def stream_raw_files(stream: DataFrame, out: str, checkpoint: str, **trigger) -> DataFrame:
    """Records of every newly landed raw batch file version, with batch and version id."""
    records = file_records(batch_files(stream), keep=("batch_id", "version_id"))
    run_stream(records.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint, **trigger)
    return _read_sink(stream.sparkSession, out, records.schema)


_VERSIONS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("version_id", T.StringType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("readable", T.BooleanType()),
        T.StructField("epoch", T.LongType()),
    ]
)
_FILE_SUMMARIES = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("total_requests", T.LongType()),
        T.StructField("error_count", T.LongType()),
        T.StructField("error_rate", T.DoubleType()),
        T.StructField("avg_response_time_ms", T.DoubleType()),
    ]
)


def incremental_batch_summaries(stream: DataFrame, root: str, checkpoint: str, **trigger) -> None:
    """Summarise every raw batch file version that becomes current.

    Per micro-batch: the newest version of each path in it is compared with
    the versions stored by earlier micro-batches; only a newer one is taken.
    Its records are summarised per endpoint and stored by batch id and file, so a
    newer version replaces the file's summary. A version that yields no records
    is stored as one row without values. The versions seen are stored under
    ``epoch=<micro-batch>``; undecodable ones are marked as unreadable there,
    which is the quarantine.
    """
    spark = stream.sparkSession
    versions_path = zone(root, "processed/versions")
    summaries_path = zone(root, "processed/summaries")

    def process(batch: DataFrame, epoch_id: int) -> None:
        files = batch_files(batch)
        newest = current_raw_versions(files)
        earlier = stored_or_empty(spark, versions_path, _VERSIONS).filter(F.col("epoch") < epoch_id)
        known = earlier.groupBy("path").agg(F.max(F.struct("last_modified", "version_id")).alias("k"))
        fresh = newest.join(known, "path", "left").filter(
            F.col("k").isNull()
            | (F.struct("last_modified", "version_id") > F.col("k"))
        )
        taken = with_file_records(files.join(fresh.select("path", "version_id"), ["path", "version_id"], "left_semi"))
        taken = taken.persist()
        try:
            taken_versions = taken.select(
                "path", "batch_id", "version_id", "last_modified", "length", "readable",
                F.lit(epoch_id).cast("long").alias("epoch"),
            )
            summary = endpoint_batch_summary(file_records(taken, keep=("path", "batch_id")), by=("path", "batch_id"))
            summary = taken.select("path", "batch_id").join(summary, ["path", "batch_id"], "left")
            summary = summary.withColumn("file", F.hex(F.xxhash64("path"))).select(*_FILE_SUMMARIES.fieldNames())
            _overwrite_partition(summary, summaries_path, "batch_id", "file")
            _overwrite_partition(taken_versions, versions_path, "epoch")
        finally:
            taken.unpersist()

    run_stream(stream.writeStream.foreachBatch(process), checkpoint, **trigger)


def _current_versions(spark, root: str) -> DataFrame:
    versions = stored_or_empty(spark, zone(root, "processed/versions"), _VERSIONS)
    latest = versions.groupBy("path").agg(
        F.max(F.struct("last_modified", "version_id", "batch_id", "length", "readable")).alias("v")
    )
    return latest.select(
        "path",
        F.col("v.batch_id").alias("batch_id"),
        F.col("v.version_id").alias("version_id"),
        F.col("v.length").alias("length"),
        F.col("v.readable").alias("readable"),
    )


def incremental_summaries(spark, root: str) -> DataFrame:
    """Stored summaries of the current version of every raw batch file."""
    stored = stored_or_empty(spark, zone(root, "processed/summaries"), _FILE_SUMMARIES)
    return stored.filter("total_requests is not null").drop("file").select("batch_id", *SUMMARY.fieldNames())


def incremental_quarantine(spark, root: str) -> DataFrame:
    """Current raw batch file versions that could not be read."""
    return _current_versions(spark, root).filter(~F.col("readable")).select(
        "path", "batch_id", "version_id", "length"
    )


def incremental_batch_alerts(stream: DataFrame, root: str, checkpoint: str, **thresholds) -> DataFrame:
    """Summarise new raw batch files, then alert over every stored current summary."""
    incremental_batch_summaries(stream, root, checkpoint)
    return threshold_alerts(incremental_summaries(stream.sparkSession, root), **thresholds)


# --- the scheduled flow on the JSON raw zone ----------------------------------------


def run_incremental(stream: DataFrame, root: str, checkpoint: str, **thresholds) -> DataFrame:
    """Summarise every raw batch that received new files, store it, alert over the store.

    ``stream`` is any stream over ``root``'s raw zone with a ``batch_id``
    column: :func:`reqlens.streaming.sources.raw_zone_changes` (file names
    only) or :func:`reqlens.streaming.sources.stream_raw_logs` (records). A
    micro-batch only tells which batch ids changed: their raw
    folders are read again in full (so a batch spread over several triggers
    is summarised whole) and their summaries replace the stored ones. A batch
    rewritten without records loses its summary and is recorded as a batch all
    the same, if the stream tells file names, which such a file has too. A
    replayed micro-batch writes the same summaries again. Alerts are derived
    from the stored summaries on every run, so nothing stored goes stale.
    """
    spark = stream.sparkSession

    def summarise(batch: DataFrame, epoch_id: int) -> None:
        # A trigger takes a bounded number of files, so its ids are a short list.
        # Passed as literals they prune the raw zone to those folders; a join
        # with the micro-batch would scan every batch folder.
        changed = [r.batch_id for r in batch.select("batch_id").distinct().collect()]
        if not changed:
            return
        summaries = endpoint_batch_summary(read_raw_logs(spark, root, batch_id=changed))
        batches = spark.createDataFrame([(batch_id,) for batch_id in changed], "batch_id string")
        write_summaries(summaries, root, batches=batches)

    run_stream(stream.writeStream.foreachBatch(summarise), checkpoint)
    return threshold_alerts(read_summaries(spark, root), **thresholds)
