"""Request records as topic messages.

A message value is one UTF-8 JSON object with the seven record fields; the
producer sends no key. Decoding keeps the message's partition and offset,
keeps repeated values under other offsets, and sets undecodable values apart.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqlens.functions import iso_text, record_message_value, utf8_json_variant
from reqlens.functions.records import allow_repeated_keys, record_struct, struct_columns
from reqlens.operators.binding import with_bound
from reqlens.schema import LOG_FIELDS

TOPIC = "api-logs"


def with_text_time(logs: DataFrame) -> DataFrame:
    """The records with their time as text; parsed times are written as ISO-8601 in UTC."""
    if logs.schema["timestamp"].dataType.typeName() == "timestamp":
        return logs.withColumn("timestamp", iso_text("timestamp"))
    return logs


def encode_messages(logs: DataFrame) -> DataFrame:
    """One keyless message value per record, raw or parsed: UTF-8 JSON with all seven fields (nulls kept)."""
    return with_text_time(logs).select(record_message_value().alias("value"))


def publishable_messages(raw: DataFrame, topic: str = TOPIC) -> DataFrame:
    """The rows a Kafka sink takes: a null key, the JSON value and the topic name."""
    return with_text_time(raw).select(
        F.lit(None).cast("binary").alias("key"),
        record_message_value().alias("value"),
        F.lit(topic).alias("topic"),
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``_record`` to each message: its record, or null where the value is not one UTF-8 JSON object."""
    allow_repeated_keys(messages.sparkSession)
    return with_bound(messages, "_record", record_struct(utf8_json_variant("value")))


def decode_messages(messages: DataFrame, keep: tuple = ("partition", "offset")) -> DataFrame:
    """Decodable messages as records, timestamp kept as text, with the ``keep`` columns."""
    parsed = parse_messages(messages)
    return parsed.filter(F.col("_record").isNotNull()).select(*keep, *struct_columns("_record"))


def undecodable_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value is not one UTF-8 JSON object: partition, offset and value."""
    parsed = parse_messages(messages)
    return parsed.filter(F.col("_record").isNull()).select("partition", "offset", "value")


def split_messages(parsed: DataFrame, keep: tuple = ("partition", "offset")):
    """Decoded records and the quarantine of undecodable messages, from :func:`parse_messages`."""
    good = parsed.filter(F.col("_record").isNotNull()).select(*keep, *struct_columns("_record"))
    bad = parsed.filter(F.col("_record").isNull()).select("partition", "offset", "value")
    return good, bad


def message_roundtrip(raw: DataFrame) -> DataFrame:
    """Encode every record and decode it again; the result equals the input's seven columns."""
    return decode_messages(encode_messages(raw), keep=()).select(*LOG_FIELDS)
