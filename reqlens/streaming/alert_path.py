"""The whole path from the request topic to alerts, as one streaming job with a ledger.

Messages are batched by the UTC hour in which the broker took them. A late message
reopens its batch: the trigger that brings it adds its counts to those stored for the
batch, and writes the batch's summary, alerts and ledger row anew. No record is read
twice for that.

Every table but the landed records and the summaries is stored by trigger. A batch's
ledger row names the last trigger that touched it, and that trigger's folder holds the
batch's current totals and alerts. A replayed trigger looks at earlier triggers only
and replaces its own folders, so nothing counts twice.

Under the job's root:

* ``raw/``         decoded records as JSON, by batch id and trigger;
* ``quarantine/``  undecodable messages with partition, offset and value;
* ``totals/``      request totals by batch and endpoint; ``report_totals/`` those of the reports;
* ``processed/``   endpoint summaries by batch id;
* ``alerts/``      alerts with their messages;
* ``analytics/``   the six analytics reports over all landed records;
* ``ledger/``      one row for each batch, from its last trigger.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reqlens.functions.records import struct_columns
from reqlens.functions.timestamps import utc_wall_clock
from reqlens.operators import reports as R
from reqlens.operators.alerts import threshold_alerts
from reqlens.operators.messages import parse_messages
from reqlens.plans.jobs import analytics_reports_of, grouped_totals, merged_totals
from reqlens.schema import ALERTS
from reqlens.sources.zones import write_analytics, write_summaries, zone
from reqlens.streaming.jobs import run_stream, stored_or_empty

_LONG, _TEXT = T.LongType(), T.StringType()
_COUNTERS = ("n", "errors", "rt_sum", "rt_count", "rt_max", "rt_min")


def _schema(**kinds: T.DataType) -> T.StructType:
    """A table stored by trigger."""
    return T.StructType([T.StructField(name, kind) for name, kind in (*kinds.items(), ("trigger", _LONG))])


LEDGER = _schema(
    batch_id=_TEXT, record_count=_LONG, undecodable_count=_LONG, alert_count=_LONG, status=_TEXT
)
TOTALS = _schema(batch_id=_TEXT, endpoint=_TEXT, **dict.fromkeys(_COUNTERS, _LONG))
REPORT_KEYS = {"endpoint": _TEXT, "status_code": _LONG, "hour": T.IntegerType(), "client_ip": _TEXT, "gid": _LONG}
REPORT_TOTALS = _schema(**REPORT_KEYS, **dict.fromkeys(_COUNTERS, _LONG))


def hour_batch(ts) -> Column:
    """Batch id ``yyyy-MM-dd-HH-00`` of the UTC hour that holds a time."""
    return F.coalesce(F.concat(F.date_format(utc_wall_clock(ts), "yyyy-MM-dd-HH"), F.lit("-00")), F.lit("undated"))


def _store(df: DataFrame, path: str, *by: str, fmt: str = "parquet") -> None:
    writer = df.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*by).format(fmt).save(path)


def ledger(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The current row of every batch, or the row it had before a trigger."""
    rows = stored_or_empty(spark, zone(root, "ledger"), LEDGER)
    if before is not None:
        rows = rows.filter(F.col("trigger") < before)
    latest = rows.groupBy("batch_id").agg(F.max_by(F.struct(*LEDGER.fieldNames()), "trigger").alias("row"))
    return latest.select("row.*")


def current_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts on the current summaries of all batches."""
    alerts = stored_or_empty(spark, zone(root, "alerts"), T.StructType(ALERTS.fields).add("trigger", _LONG))
    return alerts.join(ledger(spark, root).select("batch_id", "trigger"), ["batch_id", "trigger"]).drop("trigger")


def _store_trigger(messages: DataFrame, root: str, trigger: int, **thresholds) -> None:
    spark, number = messages.sparkSession, F.lit(trigger).cast("long").alias("trigger")
    parsed = parse_messages(messages.withColumn("batch_id", hour_batch("timestamp"))).persist()
    try:
        decoded = F.col("_record").isNotNull()
        records = parsed.filter(decoded).select("batch_id", "partition", "offset", *struct_columns("_record"))
        undecodable = parsed.filter(~decoded).select("batch_id", "partition", "offset", "value", number)
        _store(records.select("*", number), zone(root, "raw"), "batch_id", "trigger", fmt="json")
        _store(undecodable, zone(root, "quarantine"), "trigger")
        report_totals = grouped_totals(R.parse_timestamps(records))
        _store(report_totals.select("*", number), zone(root, "report_totals"), "trigger")

        # The batches that this trigger touches, with what the ledger knew of them before.
        earlier = ledger(spark, root, before=trigger)
        known = earlier.select("batch_id", "trigger", F.col("undecodable_count").alias("before"))
        counts = parsed.groupBy("batch_id").agg(F.count_if(~decoded).alias("undecodable"))
        touched = counts.join(known, "batch_id", "left").persist()
        past = stored_or_empty(spark, zone(root, "totals"), TOTALS).join(
            touched.select("batch_id", "trigger"), ["batch_id", "trigger"], "left_semi"
        )
        keys = ["batch_id", "endpoint"]
        totals = R.totals_by(records, *keys).unionByName(past.drop("trigger"))
        _store(merged_totals(totals, *keys).select("*", number), zone(root, "totals"), "trigger")

        stored = stored_or_empty(spark, zone(root, "totals"), TOTALS).filter(F.col("trigger") == trigger)
        summaries = R.summarise(stored, "batch_id")
        write_summaries(summaries, root, batches=touched)
        alerts = threshold_alerts(summaries, **thresholds).persist()
        _store(alerts.select("*", number), zone(root, "alerts"), "trigger")
        row = (
            touched.drop("trigger")
            .join(stored.groupBy("batch_id").agg(F.sum("n").alias("records")), "batch_id", "left")
            .join(alerts.groupBy("batch_id").agg(F.count("*").alias("alerts")), "batch_id", "left")
        )
        alert_count = F.coalesce("alerts", F.lit(0))
        row = row.select(
            "batch_id",
            F.coalesce("records", F.lit(0)).alias("record_count"),
            (F.col("undecodable") + F.coalesce("before", F.lit(0))).alias("undecodable_count"),
            alert_count.alias("alert_count"),
            F.when(alert_count > 0, "alerting").otherwise("healthy").alias("status"),
            number,
        )
        # Last of all, as it makes the trigger's tables the current ones.
        _store(row, zone(root, "ledger"), "trigger")
        alerts.unpersist()
        touched.unpersist()
    finally:
        parsed.unpersist()


def topic_to_alerts(stream: DataFrame, root: str, checkpoint: str, thresholds: dict | None = None, **trigger) -> DataFrame:
    """Land, summarise and alert on every message of the topic, then store the analytics reports.

    ``stream`` has Kafka's message layout. Run it again with the same folders and it
    goes on where it stopped. Returns the ledger: ``batch_id``, ``record_count``,
    ``undecodable_count``, ``alert_count`` and ``status`` (``alerting`` or ``healthy``)
    of every batch that has a message. It does not depend on how messages are
    dealt over triggers.
    """
    spark = stream.sparkSession

    def store(batch: DataFrame, number: int) -> None:
        _store_trigger(batch, root, number, **(thresholds or {}))

    run_stream(stream.writeStream.foreachBatch(store), checkpoint, **trigger)
    store_reports(spark, root)
    return ledger(spark, root).drop("trigger")


def store_reports(spark: SparkSession, root: str) -> dict:
    """Overwrite the six analytics reports with those of all landed records, from the stored totals."""
    totals = stored_or_empty(spark, zone(root, "report_totals"), REPORT_TOTALS)
    return write_analytics(analytics_reports_of(merged_totals(totals, *REPORT_KEYS)), root)
