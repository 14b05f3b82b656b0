"""Readers for a folder of log tables stored as Parquet.

A log folder holds one Parquet table per name of :data:`reqlens.schema.TABLES`
(``<root>/<name>.parquet``). Each is read with its declared schema, so column
pruning and filter pushdown reach the scan and nothing is inferred.
"""

from pyspark.sql import DataFrame, SparkSession

from reqlens.schema import RAW_LOG, TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of a log folder, with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def request_logs(spark: SparkSession, root: str) -> DataFrame:
    """Raw request records as landed, with ``batch_id``; the time is text."""
    return read_table(spark, root, "request_logs")


def log_messages(spark: SparkSession, root: str) -> DataFrame:
    """Records of the request topic in Kafka's record layout."""
    return read_table(spark, root, "log_messages")


def raw_log_files(spark: SparkSession, root: str) -> DataFrame:
    """Object versions of the raw zone: path, version, time, length and text."""
    return read_table(spark, root, "raw_log_files")


def endpoint_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Stored per-batch endpoint summaries."""
    return read_table(spark, root, "endpoint_summaries")


def summary_listing(spark: SparkSession, root: str) -> DataFrame:
    """The listing of the processed zone, one row per object."""
    return read_table(spark, root, "summary_listing")


def logs_from_records(spark: SparkSession, records) -> DataFrame:
    """A raw log table from in-memory records: dicts keyed by field, or tuples in field order."""
    rows = [
        tuple(r.get(name) for name in RAW_LOG.fieldNames()) if isinstance(r, dict) else tuple(r)
        for r in records
    ]
    return spark.createDataFrame(rows, RAW_LOG)
