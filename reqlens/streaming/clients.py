"""What clients do over time, from streams: retried messages, repaired failures and visits.

Each trigger stores its result in a folder of its own, ``trigger=<number>``, together
with the few rows that later triggers still need. A trigger that is replayed reads
what the one before it left and replaces its own folders, so a restart changes nothing.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reqlens.functions import is_error, utc_date
from reqlens.functions.records import struct_columns
from reqlens.operators.messages import parse_messages
from reqlens.schema import LOG_FIELDS, RAW_LOG
from reqlens.sources.zones import zone
from reqlens.streaming.jobs import run_stream, stored_or_empty

HOUR_MS, COPY_MS, REPAIR_MS, VISIT_MS = 3_600_000, 3_600_000, 300_000, 1_800_000


def store_by_trigger(df: DataFrame, path: str, trigger: int) -> None:
    """Write ``df`` as the trigger's part of the table at ``path``, in place of what the trigger stored before."""
    df.write.mode("overwrite").parquet(f"{path}/trigger={trigger}")


def left_by(spark: SparkSession, path: str, schema: T.StructType, trigger: int) -> DataFrame:
    """The part of a table that a trigger stored; no rows for the trigger before the first."""
    return stored_or_empty(spark, f"{path}/trigger={trigger}", schema)


def _micros(time) -> Column:
    return F.unix_micros(time)


def _latest(df: DataFrame) -> DataFrame:
    """One row with the latest time of ``df``, so that older rows can be forgotten."""
    return df.agg(F.max("timestamp").alias("latest"))


# --- retried messages ---------------------------------------------------------------

_SEEN = T.StructType([T.StructField("digest", T.BinaryType()), T.StructField("timestamp", T.TimestampType())])
UNIQUE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        *RAW_LOG.fields,
    ]
)


def unique_messages(stream: DataFrame, root: str, checkpoint: str, within_ms: int = COPY_MS, **trigger) -> DataFrame:
    """Decoded messages of the topic without the copies that a retrying producer sends.

    A message is a copy if the same value, byte for byte, came at most ``within_ms``
    before it, so a chain of copies counts once however long it lasts. A value is
    remembered by its hash until no copy can follow. Returns ``topic``, ``partition``,
    ``offset`` and the record fields of each message that is no copy.
    """
    spark, seen = stream.sparkSession, zone(root, "seen")

    def store(batch: DataFrame, number: int) -> None:
        digest = F.unhex(F.sha2("value", 256)).alias("digest")
        messages = batch.select("topic", "partition", "offset", "timestamp", "value", digest).persist()
        order = [F.asc_nulls_first(c) for c in ("timestamp", "topic", "partition", "offset")]
        times = messages.drop("value").unionByName(left_by(spark, seen, _SEEN, number - 1), allowMissingColumns=True)
        before = F.lag(_micros("timestamp")).over(Window.partitionBy("digest").orderBy(*order))
        times = times.withColumn("since", _micros("timestamp") - before)
        first = times.filter(F.col("offset").isNotNull() & (F.col("since").isNull() | (F.col("since") > within_ms * 1000)))
        keys = ["topic", "partition", "offset"]
        decoded = parse_messages(messages.join(first.select(keys), keys, "left_semi"))
        decoded = decoded.filter(F.col("_record").isNotNull()).select(*keys, *struct_columns("_record"))
        store_by_trigger(decoded, zone(root, "unique"), number)
        last = times.groupBy("digest").agg(F.max("timestamp").alias("timestamp")).join(F.broadcast(_latest(times)))
        recent = last.filter(_micros("latest") - _micros("timestamp") <= within_ms * 1000).drop("latest")
        store_by_trigger(recent, seen, number)
        messages.unpersist()

    run_stream(stream.writeStream.foreachBatch(store), checkpoint, **trigger)
    return stored_or_empty(spark, zone(root, "unique"), UNIQUE).select("topic", "partition", "offset", *LOG_FIELDS)


# --- repaired failures --------------------------------------------------------------

_CALL = ["client_ip", "endpoint", "method"]
_FAILURE = ["access_id", "timestamp", *_CALL, "status_code"]


def next_success(requests: DataFrame, within_ms: int = REPAIR_MS) -> DataFrame:
    """Failed requests with ``repaired``, the time and id of the same call's next success, or null.

    Calls are split into spans of time, and a success also counts in the span
    before if a failure there may still meet it. So a busy client's calls spread over many tasks.
    """
    width = max(HOUR_MS, within_ms) * 1000
    micros, failed = _micros("timestamp"), F.col("status_code") >= 400
    span = F.floor(micros / width)
    spans = F.when(failed, F.array(span)).otherwise(F.array_distinct(F.array(span, F.floor((micros - within_ms * 1000) / width))))
    calls = requests.filter(
        (failed | F.col("status_code").between(200, 399)) & reduce(Column.__and__, (F.col(c).isNotNull() for c in _CALL))
    ).select(*_FAILURE, F.explode(spans).alias("span"))
    # From the latest call back, the last success met is the next one. Successes of one moment
    # come after its failures, the smallest id last.
    latest_first = Window.partitionBy(*_CALL, "span").orderBy(F.desc("timestamp"), F.desc(failed), F.desc("access_id"))
    success = F.when(~failed, F.struct("timestamp", "access_id"))
    found = calls.withColumn("repaired", F.last(success, ignorenulls=True).over(latest_first)).filter(failed)
    close = _micros("repaired.timestamp") - micros <= within_ms * 1000
    return found.select(*_FAILURE, F.when(close, F.col("repaired")).alias("repaired"))


def repaired_failures(stream: DataFrame, root: str, checkpoint: str, within_ms: int = REPAIR_MS, **trigger) -> DataFrame:
    """Failed requests that the same client's same call repaired by succeeding within ``within_ms``.

    Failures are remembered until no success can repair them any more. Returns the
    failure's fields with ``repaired_by`` (id of the earliest such success) and ``wait_ms``.
    """
    spark, waiting = stream.sparkSession, zone(root, "waiting")
    fields = T.StructType([stream.schema[name] for name in _FAILURE])

    def store(batch: DataFrame, number: int) -> None:
        requests = batch.select(*_FAILURE).unionByName(left_by(spark, waiting, fields, number - 1)).persist()
        found = next_success(requests, within_ms).join(F.broadcast(_latest(requests))).persist()
        store_by_trigger(found.filter("repaired is not null").drop("latest"), zone(root, "repaired"), number)
        # A success of the latest moment may still be followed by another of that moment with a smaller id.
        still = F.col("repaired").isNull() | (F.col("repaired.timestamp") >= F.col("latest"))
        still &= _micros("latest") - _micros("timestamp") <= within_ms * 1000
        store_by_trigger(found.filter(still).select(*_FAILURE), waiting, number)
        found.unpersist()
        requests.unpersist()

    run_stream(stream.writeStream.foreachBatch(store), checkpoint, **trigger)
    success = T.StructType([fields["timestamp"], fields["access_id"]])
    found = stored_or_empty(spark, zone(root, "repaired"), T.StructType(fields.fields).add("repaired", success))
    found = found.groupBy(*_FAILURE).agg(F.min("repaired").alias("repaired"))
    wait = F.floor((_micros("repaired.timestamp") - _micros("timestamp")) / 1000)
    return found.select(*_FAILURE, F.col("repaired.access_id").alias("repaired_by"), wait.alias("wait_ms"))


# --- visits -------------------------------------------------------------------------

_VISIT = T.StructType(
    [
        T.StructField("client_ip", T.StringType()),
        T.StructField("session_start", T.TimestampType()),
        T.StructField("session_end", T.TimestampType()),
        T.StructField("request_count", T.LongType()),
        T.StructField("error_count", T.LongType()),
    ]
)


def joined_visits(visits: DataFrame, *keys: str, gap_ms: int = VISIT_MS) -> DataFrame:
    """Visits of each of ``keys`` with those joined that lie at most ``gap_ms`` apart or overlap."""
    by_start = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    reached = F.max("session_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(_micros("session_start") - _micros(reached) > gap_ms * 1000, F.lit(True))
    numbered = visits.withColumn("apart", apart.cast("int"))
    numbered = numbered.withColumn("visit", F.sum("apart").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "visit").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("request_count").alias("request_count"),
        F.sum("error_count").alias("error_count"),
    ).drop("visit")


def client_sessions(stream: DataFrame, root: str, checkpoint: str, gap_ms: int = VISIT_MS, **trigger) -> DataFrame:
    """Visits of each client: requests that follow each other by at most ``gap_ms``.

    A trigger stores the visits that its own rows make, and reading joins those of all
    triggers. So a row may come at any time: it extends a visit, or closes the gap
    between two, which then are one. A client's days are joined last, so that a busy
    client's requests spread over many tasks.
    """
    spark = stream.sparkSession

    def store(batch: DataFrame, number: int) -> None:
        errors = F.when(is_error("status_code"), 1).otherwise(0).cast("long")
        rows = batch.filter(F.col("client_ip").isNotNull() & F.col("timestamp").isNotNull()).select(
            "client_ip",
            F.col("timestamp").alias("session_start"),
            F.col("timestamp").alias("session_end"),
            F.lit(1).cast("long").alias("request_count"),
            errors.alias("error_count"),
            utc_date("timestamp").alias("day"),
        )
        days = joined_visits(rows, "client_ip", "day", gap_ms=gap_ms).drop("day")
        store_by_trigger(joined_visits(days, "client_ip", gap_ms=gap_ms), zone(root, "visits"), number)

    run_stream(stream.writeStream.foreachBatch(store), checkpoint, **trigger)
    return joined_visits(stored_or_empty(spark, zone(root, "visits"), _VISIT), "client_ip", gap_ms=gap_ms)
