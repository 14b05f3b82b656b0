"""Shuffled shards by a two-pass external shuffle.

A document's shard is the one that draws the highest number for its id, so the
id and the number of shards decide alone. With one more shard, a document stays
or moves into the new one, and the shards stay even.

The first pass scatters the rows of a shard over buckets that fit in memory, by
a seeded hash. The second shuffles each bucket (Fisher-Yates) and writes it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqlens.llm.storage import row_key, stored


def shard_of(id_: Column, shards: int) -> Column:
    """The shard from 0 to ``shards`` - 1 that draws the highest number for an id."""
    draws = [F.struct(F.xxhash64(id_, F.lit(k)).alias("drawn"), F.lit(k).alias("shard")) for k in range(shards)]
    return F.greatest(*draws)["shard"]


def shuffle_into_shards(
    docs: DataFrame,
    shards: int = 16,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = 8 << 20,
    seed: int = 17,
) -> DataFrame:
    """Every row of ``docs`` in a random order within its shard.

    Returns ``shard``, ``slot`` (place in the shard, gapless from 0) and ``row``,
    a struct of all columns of ``docs``. Rows that repeat an id share a shard;
    null is an id like any other. ``bucket_bytes`` is the text that one task
    holds while it shuffles; a longer single text is a bucket's only limit. ``seed``
    settles shards and buckets; the order within a bucket also depends on how Spark
    deals the buckets over tasks.
    """
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    buckets = max(1, round(total / bucket_bytes / shards))
    id_, text = F.col(id_col), F.col(text_col)
    key = row_key(id_, F.substring(text, 1, 64))
    places = (shard_of(id_, shards).alias("shard"), F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(buckets)).alias("bucket"))
    rows = docs.select(*places, key.alias("key"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        rows.groupBy("shard", "bucket")
        .count()
        .select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    )
    # The bucket's first slot travels as a row of its own, so the texts are neither joined nor shuffled again.
    kind = rows.schema["row"].dataType
    scattered = rows.withColumn("first", F.lit(None).cast("long")).unionByName(
        firsts.withColumns({"key": F.lit(None).cast("long"), "row": F.lit(None).cast(kind)})
    )
    held = F.collect_list(F.when(F.col("first").isNull(), F.struct("key", "row")))
    return (
        scattered.groupBy("shard", "bucket")
        .agg(held.alias("rows"), F.max("first").alias("first"))
        .select("shard", "first", F.posexplode(F.shuffle("rows", F.lit(seed))).alias("place", "held"))
        .select("shard", (F.col("first") + F.col("place")).alias("slot"), "held.row")
    )


def write_shards(docs: DataFrame, path: str, **options) -> None:
    """Write the shuffled shards as Parquet folders ``shard=<n>``.

    A shard's files, in the order of their names, hold its rows in the order of their slots.
    """
    rows = shuffle_into_shards(docs, **options).select("shard", "slot", "row")
    # Stored first: sorting by range reads its input twice, and a second shuffle could give another order.
    rows = stored(rows, "shuffled-shards").repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    rows.write.partitionBy("shard").parquet(path)
