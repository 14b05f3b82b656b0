"""Streaming sources: the request topic and the raw zone.

The topic is read with Spark's Kafka source, or, for files, from Parquet
files with Kafka's record layout. The raw zone is read as new object
versions: either rows of a listing table with the file text, or the files of
a folder through the ``binaryFile`` source. A file source remembers the files
it has taken in its checkpoint, so a restart takes no file twice.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reqlens.operators.messages import TOPIC
from reqlens.schema import BINARY_FILE, GATEWAY_REQUESTS, MESSAGES, RAW_FILES, RAW_LOG

FILES_PER_TRIGGER = 10_000


def message_stream(
    spark: SparkSession,
    servers: str | None = None,
    topic: str = TOPIC,
    path: str | None = None,
    file_name: str | None = None,
    max_files_per_trigger: int | None = None,
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as a stream from the earliest offset.

    For Kafka, ``min_partitions`` splits the offset ranges of a trigger over
    at least that many tasks, so a topic with few partitions still decodes
    on the whole cluster, and ``max_offsets_per_trigger`` bounds a trigger's
    size when a backlog is replayed.
    """
    if servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("failOnDataLoss", "true")
        )
        if min_partitions:
            reader = reader.option("minPartitions", min_partitions)
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return reader.load()
    reader = spark.readStream.schema(MESSAGES)
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def raw_file_version_stream(
    spark: SparkSession, path: str, file_name: str | None = None
) -> DataFrame:
    """New raw object versions, one row per version, from Parquet listing files."""
    reader = spark.readStream.schema(RAW_FILES)
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    return reader.parquet(path)


def gateway_stream(
    spark: SparkSession, path: str, file_name: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """New requests of the gateway's log, from Parquet files."""
    reader = spark.readStream.schema(GATEWAY_REQUESTS)
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def raw_zone_stream(spark: SparkSession, raw_root: str) -> DataFrame:
    """New files of a raw zone folder, in the layout of the raw object versions.

    The file's modification time stands in for its version id.
    """
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE)
        .option("pathGlobFilter", "logs_*.json")
        .option("recursiveFileLookup", "true")
        .load(raw_root)
    )
    return files.select(
        "path",
        F.date_format("modificationTime", "yyyyMMddHHmmssSSS").alias("version_id"),
        F.col("modificationTime").alias("last_modified"),
        "length",
        F.col("content").cast("string").alias("content"),
    )


def stream_raw_logs(spark: SparkSession, root: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Records landed under ``<root>/raw/`` (JSON by batch id folder), each new file once.

    The batch id comes from the folder name. The schema is declared, so a new
    batch folder never changes what the stream reads.
    """
    schema = T.StructType(RAW_LOG.fields + [T.StructField("batch_id", T.StringType())])
    reader = spark.readStream.schema(schema)
    reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(f"{root.rstrip('/')}/raw").select("batch_id", *RAW_LOG.fieldNames())


def raw_zone_changes(spark: SparkSession, root: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The batch id of every new file under ``<root>/raw/``, without reading the files.

    The ``binaryFile`` source lists new files and, since only the batch id
    (the partition folder name) is selected, never opens them. A consumer
    that re-reads whole batches therefore reads each new file once.
    """
    schema = T.StructType(BINARY_FILE.fields + [T.StructField("batch_id", T.StringType())])
    reader = spark.readStream.format("binaryFile").schema(schema).option("pathGlobFilter", "*.json{,.gz}")
    reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(f"{root.rstrip('/')}/raw").select("batch_id")
