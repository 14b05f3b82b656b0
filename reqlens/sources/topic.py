"""The request topic: Kafka, or a folder of records in Kafka's layout.

With ``servers`` the Kafka connector is used (``format("kafka")``), which must
be on the classpath. Without it the topic is a folder of Parquet files whose
rows have the Kafka record layout (key, value, topic, partition, offset,
timestamp, timestampType); the same jobs then run on files, which is how they
are tested.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqlens.operators.messages import TOPIC, publishable_messages
from reqlens.schema import MESSAGES


def read_topic(
    spark: SparkSession,
    servers: str | None = None,
    topic: str = TOPIC,
    path: str | None = None,
    file_name: str | None = None,
) -> DataFrame:
    """All records of the topic, from the earliest offset, as a batch."""
    if servers:
        return (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .load()
        )
    reader = spark.read.schema(MESSAGES)
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    return reader.parquet(path)


def publish_logs(
    raw: DataFrame,
    servers: str | None = None,
    topic: str = TOPIC,
    path: str | None = None,
) -> None:
    """Send one keyless JSON message per record and wait for every acknowledgement.

    Kafka's batch sink returns only after its producers have flushed, and with
    ``acks=all`` every message is then acknowledged by all in-sync replicas.
    Without ``servers`` the messages are written to a new Parquet topic folder
    ``path``: each Spark partition becomes a topic partition, and offsets
    count its rows from 0 without gaps.
    """
    messages = publishable_messages(raw, topic)
    if servers:
        (
            messages.write.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("kafka.acks", "all")
            .save()
        )
        return
    if path is None:
        raise ValueError("give Kafka servers or a topic folder path")
    (
        messages.withColumn("partition", F.spark_partition_id())
        # The generated id is the partition number shifted left by 33 bits plus
        # the row's index in the partition; the index is the offset.
        .withColumn(
            "offset",
            F.monotonically_increasing_id() - F.shiftleft(F.col("partition").cast("long"), 33),
        )
        .withColumn("timestamp", F.current_timestamp())
        .withColumn("timestampType", F.lit(0))
        .select(*MESSAGES.fieldNames())
        .write.mode("errorifexists")
        .parquet(path)
    )
