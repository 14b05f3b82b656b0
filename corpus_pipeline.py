"""A pipeline from raw documents to packed training sequences.

Each stage is a function of (session, documents, folder). Its result is written
as a Parquet table, which the next stage reads.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqlens.llm.exact_dedup import duplicate_groups
from reqlens.llm.language_id import UNKNOWN, identify_languages
from reqlens.llm.mixing import mix_sources
from reqlens.llm.near_dedup import near_duplicates
from reqlens.llm.packing import pack_documents
from reqlens.llm.storage import repeat_rows, stored
from reqlens.sources.tables import table_path

# A label less likely than this says nothing about the language.
LEAST_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told."""
    found = identify_languages(docs, F.lit(True))
    return found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of those with equal texts."""
    kept = duplicate_groups(docs).filter("kept")
    return repeat_rows(docs, kept.select("row_key", F.lit(1).alias("copies")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    # The document that lends the group its id stays, and of several such rows the one with the smallest key.
    kept = near_duplicates(docs).groupBy("component_key").agg(F.min(F.struct(~F.col("kept"), "row_key")).alias("first"))
    kept = kept.select("first.row_key")
    return repeat_rows(docs, kept.select("row_key", F.lit(1).alias("copies")))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out, so that sources reach their weights."""
    return repeat_rows(docs, mix_sources(docs).select("row_key", "copies"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all pieces of the documents in training sequences."""
    return pack_documents(docs).drop("row_key")


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    *stages, (_, last) = STAGES
    for name, stage in stages:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return last(spark, docs, folder)
