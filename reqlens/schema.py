"""Declared schemas of the tables the jobs read and write.

Every reader passes one of these schemas, so no job depends on schema
inference. All fields are nullable: the data is dirty and the operators are
written to accept nulls anywhere except where a table promises otherwise.
"""

from pyspark.sql import types as T

# The seven fields of one request record, in the producer's field order.
LOG_FIELDS = (
    "timestamp",
    "endpoint",
    "method",
    "status_code",
    "response_time_ms",
    "client_ip",
    "request_id",
)

# Text fields and integer fields of a record, as a JSON decoder must type them.
TEXT_FIELDS = ("timestamp", "endpoint", "method", "client_ip", "request_id")
INTEGER_FIELDS = ("status_code", "response_time_ms")

# A raw record: the time is still ISO-8601 text.
RAW_LOG = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("status_code", T.LongType()),
        T.StructField("response_time_ms", T.LongType()),
        T.StructField("client_ip", T.StringType()),
        T.StructField("request_id", T.StringType()),
    ]
)

# A raw record as landed in a batch.
REQUEST_LOGS = T.StructType([T.StructField("batch_id", T.StringType())] + RAW_LOG.fields)

# The parsed log table: the time is a UTC timestamp.
API_LOGS = T.StructType(
    [T.StructField("timestamp", T.TimestampType())] + RAW_LOG.fields[1:]
)

# Records of the request topic, in the layout a Kafka source gives them.
MESSAGES = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# One object version of the raw zone: a whole batch file as text.
RAW_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("version_id", T.StringType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.StringType()),
    ]
)

# Stored per-batch endpoint summaries.
SUMMARY_FIELDS = (
    "endpoint",
    "total_requests",
    "error_count",
    "error_rate",
    "avg_response_time_ms",
)
SUMMARY = T.StructType(
    [
        T.StructField("endpoint", T.StringType()),
        T.StructField("total_requests", T.LongType()),
        T.StructField("error_count", T.LongType()),
        T.StructField("error_rate", T.DoubleType()),
        T.StructField("avg_response_time_ms", T.DoubleType()),
    ]
)
ENDPOINT_SUMMARIES = T.StructType([T.StructField("batch_id", T.StringType())] + SUMMARY.fields)

# Listing of the processed zone.
SUMMARY_LISTING = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("last_modified", T.TimestampType()),
    ]
)

# Ids of stored batches, written after their summaries.
BATCHES = T.StructType([T.StructField("batch_id", T.StringType())])

# Threshold alerts; the first column names what was summarised (a batch or a window).
ALERT_TAIL = T.StructType(
    [
        T.StructField("endpoint", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("message", T.StringType()),
    ]
)
ALERTS = T.StructType([T.StructField("batch_id", T.StringType())] + ALERT_TAIL.fields)

# Requests as the gateway in front of the API logs them.
GATEWAY_REQUESTS = T.StructType(
    [
        T.StructField("access_id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("status_code", T.LongType()),
        T.StructField("response_time_ms", T.LongType()),
        T.StructField("response_bytes", T.LongType()),
        T.StructField("client_ip", T.StringType()),
        T.StructField("user_agent", T.StringType()),
    ]
)

# The tables of a log folder and their schemas.
TABLES = {
    "request_logs": REQUEST_LOGS,
    "log_messages": MESSAGES,
    "raw_log_files": RAW_FILES,
    "endpoint_summaries": ENDPOINT_SUMMARIES,
    "summary_listing": SUMMARY_LISTING,
    "gateway_requests": GATEWAY_REQUESTS,
}

# The fixed layout of Spark's binaryFile source.
BINARY_FILE = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)
